"""A pattern grammar for abusive clauses, composed of five weighted transducers.

The first two select the single insult or threat that the clause is scored on. The other three adjust its weight
for context: whether it is targeted, negated, or reported speech. A clause with neither has no accepting path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

from lastro.llm.transducers import Arc, Transducer

PLAIN, INSULT, THREAT, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE = ALPHABET = (
    "plain",
    "insult",
    "threat",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
    "pause",
)

# Words and punctuation for each grammatical role, in English, German, French and Spanish.
ROLE_WORDS = {
    THREAT: """beat burn destroy hang hurt kill murder punch shoot stab strangle
        erschiessen töten umbringen verprügeln   étrangler frapper tuer   apuñalar golpear matar mataré""",
    INTENT: "going gonna i'll shall we'll will   werde werden   allons vais   vamos voy",
    TARGET: "u you you're your yourself   dich dir du euch   te toi tu vous   eres tú usted",
    NEGATION: """ain't aren't didn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie   jamais pas   jamás nunca""",
    REPORT: """alleged called calls claimed quoted reported said says shouted told wrote
        nannte sagte schrieb   dit écrit traité   dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but however   aber sondern   mais   pero sino",
}

# Common insults in the same languages. Training on labelled documents extends the list and adjusts the weights.
SEED_INSULTS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers
    moron morons pathetic scum stupid trash ugly useless vermin worthless
    abschaum arschloch dummkopf trottel versager   abruti connard crétin imbécile ordure
    estúpido gilipollas idiota imbécil inútil
""".split()

# Window size of each cue, in words, and the multiplier it applies to the clause weight.
_INTENT_REACH, _INTENDED = 3, 1.5
_TARGET_REACH = 4
_AIMED = 2.0
_THREAT_TO_NOBODY = 0.05
_NEGATION_REACH, _NEGATED = 3, 0.1
_REPORTED_SPEECH_WEIGHT = 0.1


def _insult_arcs(found: bool, symbol: str) -> Iterator[Arc]:
    """Accept exactly one insult or threat per path. The lexicon also lets each of them match as a plain word."""
    if symbol not in (INSULT, THREAT):
        yield symbol, 1.0, found
    elif not found:
        yield symbol, 1.0, True


def _threat_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Upweight a violent verb that closely follows an intent word, as in "I will hurt"."""
    if symbol == INTENT:
        yield PLAIN, 1.0, _INTENT_REACH
    else:
        yield symbol, _INTENDED if symbol == THREAT and reach else 1.0, max(
            reach - 1, 0
        )


def _target_arcs(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
    """Upweight abuse near an addressee. A path may assume that one follows, and is rejected if none does."""
    reach, lookahead = state
    next_reach = max(reach - 1, 0)
    if symbol == TARGET:
        yield PLAIN, 1.0, (_TARGET_REACH, 0)
    elif symbol in (INSULT, THREAT):
        yield symbol, _AIMED, (next_reach, 0 if reach else _TARGET_REACH)
        yield symbol, 1.0 if symbol == INSULT else _THREAT_TO_NOBODY, (next_reach, 0)
    elif lookahead != 1:
        yield symbol, 1.0, (next_reach, max(lookahead - 1, 0))


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Downweight abuse in the few words after a negation. A comma or "but" ends the negation scope."""
    if symbol in (NEGATION, PAUSE):
        yield PLAIN, 1.0, _NEGATION_REACH if symbol == NEGATION else 0
    else:
        yield symbol, _NEGATED if symbol in (INSULT, THREAT) and reach else 1.0, max(
            reach - 1, 0
        )


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Downweight abuse after a reporting verb, until a quotation closes or the clause ends."""
    if symbol == REPORT:
        yield PLAIN, 1.0, "reported" if voice == "own" else voice
    elif symbol == QUOTE:
        yield PLAIN, 1.0, "quoted" if voice == "reported" else "own"
    else:
        yield symbol, (
            _REPORTED_SPEECH_WEIGHT
            if symbol in (INSULT, THREAT) and voice != "own"
            else 1.0
        ), voice


def stages() -> list[Transducer]:
    return [
        Transducer.explored(ALPHABET, False, _insult_arcs, accepts=bool),
        Transducer.explored(ALPHABET, 0, _threat_arcs),
        Transducer.explored(
            ALPHABET, (0, 0), _target_arcs, accepts=lambda state: not state[1]
        ),
        Transducer.explored(ALPHABET, 0, _negation_arcs),
        Transducer.explored(ALPHABET, "own", _reported_speech_arcs),
    ]


@cache
def grammar() -> Transducer:
    return reduce(Transducer.compose, stages())
