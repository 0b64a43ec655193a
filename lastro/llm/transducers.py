"""Weighted finite-state transducers that emit one output symbol per input symbol.

The weight of a path is the product of its arc weights, and the weight of an input is its maximum path weight.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

State = Hashable

# (output symbol, weight, next state)
Arc = tuple[str, float, State]


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer state IDs and start state 0. ``arcs[state][symbol]`` lists the arcs for that input."""

    arcs: list[dict[str, list[Arc]]]
    accepting: frozenset[int]

    @classmethod
    def explored(
        cls,
        alphabet: Iterable[str],
        start: State,
        transitions: Callable[[State, str], Iterable[Arc]],
        accepts: Callable[[State], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start`` through ``transitions``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_or_assign_id(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        def build_arcs(state: State, symbol: str) -> list[Arc]:
            return [
                (output, weight, get_or_assign_id(next_state))
                for output, weight, next_state in transitions(state, symbol)
            ]

        for state in states:
            arcs.append({symbol: build_arcs(state, symbol) for symbol in alphabet})
        return cls(
            arcs, frozenset(state_ids[state] for state in states if accepts(state))
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the transducer equivalent to applying this one and then ``other``."""

        def compose_arcs(state_pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, next_state in self.arcs[state_pair[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[state_pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def accepts(state_pair: tuple[int, int]) -> bool:
            return state_pair[0] in self.accepting and state_pair[1] in other.accepting

        return self.explored(self.arcs[0], (0, 0), compose_arcs, accepts)

    def best_weight(self, lattice: Iterable[Iterable[tuple[str, float]]]) -> float:
        """Return the maximum weight of an accepting path (Viterbi), or 0 if there is none.

        ``lattice`` holds the candidate (symbol, weight) pairs for each input position.
        """
        state_weights = {0: 1.0}
        for candidates in lattice:
            next_weights: dict[int, float] = {}
            for state, weight in state_weights.items():
                for symbol, symbol_weight in candidates:
                    for _, arc_weight, next_state in self.arcs[state][symbol]:
                        if (
                            path_weight := weight * symbol_weight * arc_weight
                        ) > next_weights.get(next_state, 0.0):
                            next_weights[next_state] = path_weight
            state_weights = next_weights
        return max(
            (
                weight
                for state, weight in state_weights.items()
                if state in self.accepting
            ),
            default=0.0,
        )
