"""Shingle sets, MinHash signatures, and the pruning and verification of candidate pairs within a tile.

Pruning uses the sequential test from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search". Signatures keep one byte of each minimum hash (Li and König, "b-Bit Minwise Hashing").
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm.tokens import (
    counts_to_offsets,
    ngram_hashes,
    mix_hashes,
    sum_segments,
    split_words,
)

# The band index and the band's bytes fit in one bigint, which serves as the LSH bucket key.
BAND_BYTES = 6

# Number of signature values compared per batch, and minimum number of batches per signature.
_BATCH, _LEAST_BATCHES = 32, 8


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    The false negative rate for a pair exactly at the threshold is about ``miss_probability``, split evenly between
    banding and pruning. It is lower for more similar pairs. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.4 <= self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Expected shingle_words >= 1, 0.4 <= threshold <= 1 and 0 < miss_probability < 1."
            )

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**BAND_BYTES
        return (
            math.ceil(math.log(self.miss_probability / 2, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def length(self) -> int:
        return _BATCH * max(_LEAST_BATCHES, math.ceil(self.bands * BAND_BYTES / _BATCH))

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return the probability that a pair meets the threshold given 0, 1, ..., ``num_compared`` matching values.

        With a uniform prior, the Beta tail reduces to a binomial sum. Unequal minima collide with probability 1/256.
        """
        match_prob = min(self.threshold + (1 - self.threshold) / 256, 1 - 1e-12)
        hits = np.arange(num_compared + 1)
        trials = num_compared + 1
        log_binom = np.array([math.log(math.comb(trials, count)) for count in hits])
        return np.exp(
            log_binom
            + hits * math.log(match_prob)
            + (trials - hits) * math.log1p(-match_prob)
        ).cumsum()

    @cached_property
    def least_agreements(self) -> tuple[int, ...]:
        """Minimum cumulative number of matching values a pair needs after each batch to avoid being pruned."""
        checkpoints = range(_BATCH, self.length + 1, _BATCH)
        alpha = (
            self.miss_probability
            / 2
            / len(checkpoints)
            * max(1 - self.threshold, 1e-12)
        )
        return tuple(
            min(int(self.posterior(n).searchsorted(alpha)), n) for n in checkpoints
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle counts as one shingle."""
        words = split_words(pc.ascii_lower(texts))
        counts, offsets = words.counts, words.bounds
        sets = [np.empty(0, np.uint64)] * len(texts)
        for length, ngrams in ngram_hashes(words.hashes(), self.shingle_words):
            for text_idx in np.flatnonzero(
                np.minimum(counts, self.shingle_words) == length
            ):
                sorted_hashes = np.sort(
                    ngrams[offsets[text_idx] : offsets[text_idx + 1] - length + 1]
                )
                sets[text_idx] = sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of signature bytes per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        shingles = (mix_hashes(np.concatenate(sets)) >> 32).astype(np.uint32)
        starts = counts_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(shingles)
        masks, factors = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.length), dtype=np.uint32
        )
        signatures = np.zeros((len(sets), self.length), np.uint8)
        for position, (mask, factor) in enumerate(zip(masks, factors | 1, strict=True)):
            np.multiply(
                np.bitwise_xor(shingles, mask, out=permuted), factor, out=permuted
            )
            signatures[non_empty, position] = (
                mix_hashes(np.minimum.reduceat(permuted, starts).astype(np.uint64))
                >> 56
            )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket key for each signature and band: the band index followed by the band's bytes."""
        banded = signatures[:, : self.bands * BAND_BYTES].reshape(
            len(signatures), self.bands, BAND_BYTES
        )
        return banded @ (256 ** np.arange(BAND_BYTES)[::-1]) + (
            np.arange(self.bands) << 8 * BAND_BYTES
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices that pass the sequential pruning test."""
        match_counts = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.least_agreements):
            batch = signatures[:, batch_idx * _BATCH : (batch_idx + 1) * _BATCH]
            match_counts += (batch[left] == batch[right]).sum(axis=1)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
            if not len(left):
                break
        return left, right

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold with integer arithmetic, so that a pair exactly at the threshold matches."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator

    def confirmed(
        self,
        sets: list[np.ndarray],
        left: np.ndarray,
        right: np.ndarray,
        components: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Verify candidate pairs by exact Jaccard similarity and return a spanning forest of the matches.

        The sets must hold small integer codes. Rows with the same value in ``components`` are already connected.
        """
        _, parents = np.unique(components, return_inverse=True)
        roots = np.arange(len(sets))
        sizes = np.array([len(shingles) for shingles in sets])
        in_pivot = np.zeros(sizes.sum(), bool)
        order = np.argsort(left, kind="stable")
        left, right, edges = left[order], right[order], []
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            pivot, candidates = left[start], right[start:stop]
            candidates = candidates[roots[parents[candidates]] != roots[parents[pivot]]]
            if not len(candidates):
                continue
            in_pivot[sets[pivot]] = True
            overlap = sum_segments(
                in_pivot[np.concatenate([sets[row] for row in candidates])],
                counts_to_offsets(sizes[candidates]),
            )
            in_pivot[sets[pivot]] = False
            matches = candidates[
                self.reaches_threshold(
                    overlap, sizes[pivot] + sizes[candidates] - overlap
                )
            ]
            if len(matches):
                merged_roots, first_indices = np.unique(
                    roots[parents[matches]], return_index=True
                )
                roots[np.isin(roots, merged_roots)] = roots[parents[pivot]]
                edges += [(pivot, neighbour) for neighbour in matches[first_indices]]
        return edges
