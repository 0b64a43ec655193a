"""Subword segmentation lattices and the forward-backward algorithm in log space.

See Kudo, "Subword Regularization". The nodes of a word's lattice are its byte boundaries, and each edge is a
vocabulary piece that spans two of them. Words are processed in batches, one position at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from lastro.llm.tokens import flatten_bytes


@dataclass(frozen=True)
class PieceVocabulary:
    """Distinct byte strings with their natural log probabilities. A word's first piece begins with a space."""

    spellings: list[bytes]
    scores: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> PieceVocabulary:
        """Normalise the weights, adding missing single bytes at the minimum weight so every word can be segmented."""
        all_weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        values = np.array(list(all_weights.values()))
        return cls(list(all_weights), np.log(values / values.sum()))

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        """Load the vocabulary from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces,
        most frequent first, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        pieces = (
            model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
        )
        return cls.of(dict(zip(pieces, weights, strict=True)))

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie transition keys (``parent * 256 + byte``) and piece ids (-1 if none). Entry n describes node n + 1."""
        transitions: dict[int, int] = {}
        terminal_indices = []
        for piece in self.spellings:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_indices.append(node - 1)
        piece_ids = np.full(len(transitions), -1, np.int32)
        piece_ids[terminal_indices] = np.arange(len(terminal_indices))
        return pd.Index(np.array(list(transitions))), piece_ids


def _group_edges_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group edge indices by depth, in ascending order."""
    order = depths.astype(np.min_scalar_type(depths.max(initial=0))).argsort(
        kind="stable"
    )
    return [
        order[start:stop]
        for start, stop in pairwise([0, *np.bincount(depths).cumsum()])
        if stop > start
    ]


class Lattice:
    """Segmentation lattices for a batch of words."""

    def __init__(self, words: pa.Array, vocab: PieceVocabulary) -> None:
        data, bounds = flatten_bytes(words)
        trie_keys, piece_ids = vocab.trie
        byte_to_word = np.arange(len(words)).repeat(np.diff(bounds))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        edges = [np.empty((3, 0), int)]
        while len(starts):
            nodes = trie_keys.get_indexer(nodes * 256 + data[starts + length]) + 1
            length = length + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            is_terminal = piece_ids[nodes - 1] >= 0
            edges.append(
                np.stack(
                    [
                        starts[is_terminal],
                        starts[is_terminal] + length,
                        piece_ids[nodes[is_terminal] - 1],
                    ]
                )
            )
            can_extend = starts + length < bounds[byte_to_word[starts] + 1]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, ends, self.pieces = np.concatenate(edges, axis=1)
        self.words, self.scores = byte_to_word[starts], vocab.scores[self.pieces]
        self.tails, self.heads = starts + self.words, ends + self.words
        self.firsts = bounds[:-1] + np.arange(len(words))
        self.lasts = bounds[1:] + np.arange(len(words))
        self.nodes = len(data) + len(words)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths from its word's origin."""
        log_probs = np.full(self.nodes, -np.inf)
        log_probs[origins] = 0
        for edges in _group_edges_by_depth(np.abs(sources - origins[self.words])):
            next_nodes = targets[edges]
            log_probs[next_nodes] = np.logaddexp(
                log_probs[next_nodes], log_probs[sources[edges]] + self.scores[edges]
            )
        return log_probs

    def log_marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations with the forward algorithm."""
        return self._sweep(self.firsts, self.tails, self.heads)[self.lasts]

    def expected_uses(self, word_counts: np.ndarray, vocab_size: int) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        forward = self._sweep(self.firsts, self.tails, self.heads)
        backward = self._sweep(self.lasts, self.heads, self.tails)
        posteriors = np.exp(
            forward[self.tails]
            + self.scores
            + backward[self.heads]
            - forward[self.lasts][self.words]
        )
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], minlength=vocab_size
        )
