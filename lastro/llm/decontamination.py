"""Detect benchmark contamination in documents, allowing for word substitutions, deletions and insertions.

An item with a budget of k edits is split into k + 1 pieces. Each edit affects at most one piece, so every
match within the budget contains at least one piece exactly. Tasks look up each document's word n-grams in an
index of the pieces, then compute the edit distance around each hit with Myers' bit-vector algorithm
("A fast bit-vector algorithm for approximate string matching based on dynamic programming").

Items are broadcast in size-bounded blocks to avoid shuffling the corpus, which is scanned once per block.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.tasks import as_valid_utf8, make_unique_column_name, with_text_results
from lastro.llm.tokens import Tokens, counts_to_offsets, ngram_hashes, split_case_folded
from lastro.operators.frames import repartition_small_scan, union_by_name
from lastro.operators.joins import anti_join, lookup
from lastro.sources.workspace import materialized

BLOCK_BYTES = 16 * 2**20

# Kana and Chinese characters are written without spaces, so each character counts as one word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_PREFILTER_BITS = 22


def _tokenize(texts: pa.Array) -> Tokens:
    """Split texts into NFKC-normalised, case-folded alphanumeric tokens, dropping punctuation."""
    return split_case_folded(
        texts,
        lambda text: _WORD_PATTERN.findall(
            unicodedata.normalize("NFKC", text).casefold()
        ),
    )


def find_best_fuzzy_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring of the text, and the first such substring's end."""
    symbol_masks: dict = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


@dataclass(frozen=True)
class ErrorBudget:
    """Allows edits to a fraction ``rate`` of an item's words, provided at least ``least_words`` remain unchanged.

    Shorter items would cause false positives, so they only match a document with exactly the same word sequence.
    """

    rate: float = 0.2
    least_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.rate < 1 or self.least_words < 1:
            raise ValueError("Expected 0 <= rate < 1 and least_words >= 1.")

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.floor(word_counts * self.rate + 1e-9).astype(np.int64),
            word_counts - self.least_words,
        ).clip(0)


class PieceIndex:
    """Index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(
        self, ids: list[int | None], texts: pa.Array, budget: ErrorBudget
    ) -> None:
        tokens = _tokenize(texts)
        self.ids = ids
        self.words = tokens.hashes()
        self.bounds = tokens.bounds
        self.edits = budget.edits(tokens.counts)
        self.least_words = budget.least_words
        piece_counts = np.where(tokens.counts > 0, self.edits + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = np.arange(len(item_idx)) - counts_to_offsets(piece_counts)[item_idx]
        start, stop = (
            idx * tokens.counts[item_idx] // piece_counts[item_idx]
            for idx in (piece_idx, piece_idx + 1)
        )
        self.lengths = set((stop - start).tolist())
        hashes = np.zeros(len(item_idx), np.uint64)
        for length, ngrams in ngram_hashes(self.words, max(self.lengths, default=0)):
            length_mask = stop - start == length
            hashes[length_mask] = ngrams[(self.bounds[item_idx] + start)[length_mask]]
        order = hashes.argsort()
        self.hashes = hashes[order]
        self.places = np.column_stack([item_idx, start])[order]
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[hashes >> (64 - _PREFILTER_BITS)] = True

    def _piece_hits(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start positions for each (text, item) pair, assuming no edits before the matched piece."""
        starts = defaultdict(set)
        for length, ngrams in ngram_hashes(word_hashes, max(self.lengths, default=0)):
            if length in self.lengths:
                positions = np.flatnonzero(self.sieve[ngrams >> (64 - _PREFILTER_BITS)])
                left, right = (
                    self.hashes.searchsorted(ngrams[positions], side)
                    for side in ("left", "right")
                )
                hits = np.stack(
                    [
                        positions,
                        bounds.searchsorted(positions, "right") - 1,
                        left,
                        right,
                    ],
                    axis=1,
                )
                for position, text_idx, low, high in hits[right > left].tolist():
                    for item_idx, offset in self.places[low:high].tolist():
                        starts[text_idx, item_idx].add(position - offset)
        return starts

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return (item id, edit distance, end offset) for every item found in each text."""
        tokens = _tokenize(texts)
        word_hashes = tokens.hashes()
        bounds = tokens.bounds.tolist()
        matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in self._piece_hits(
            word_hashes, tokens.bounds
        ).items():
            pattern = self.words[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            max_edits = int(self.edits[item_idx])
            text_start = bounds[text_idx]
            text_end = bounds[text_idx + 1]
            if len(pattern) < self.least_words and text_end - text_start != len(
                pattern
            ):
                continue
            best = max_edits + 1, 0
            for low, high in _merge_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            ):
                low = max(low, text_start)
                high = min(high, text_end)
                distance, end = find_best_fuzzy_match(
                    pattern, word_hashes[low:high].tolist()
                )
                best = min(best, (distance, low - text_start + end))
            if best[0] <= max_edits:
                matches_by_text[text_idx].append((self.ids[item_idx], *best))
        return matches_by_text


def _merge_windows(
    starts: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield search windows around sorted positions, merging overlaps so that no word is checked twice."""
    low = starts[0] - before
    for start, next_start in zip(starts, [*starts[1:], None], strict=True):
        if next_start is None or next_start - before > start + after:
            yield low, start + after
            low = None if next_start is None else next_start - before


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and yield them in blocks of about ``block_bytes``, one at a time."""
    distinct_items = items.select(
        F.col("item_id").cast("bigint"), as_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = distinct_items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        yield distinct_items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()


def _row_key() -> Column:
    return F.xxhash64("doc_id", as_valid_utf8("text"))


def _find_matches(
    documents: DataFrame, items: DataFrame, budget: ErrorBudget, block_bytes: int
) -> DataFrame:
    """Materialize one row per (document, item) match. ``row_key`` distinguishes rows that share a ``doc_id``."""
    texts = repartition_small_scan(documents.select("doc_id", "text"))
    block_matches = []
    for block in _iter_item_blocks(items, block_bytes):
        piece_index = PieceIndex(
            block["item_id"].to_pylist(), block["text"].combine_chunks(), budget
        )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(piece_index)
        with_matches = with_text_results(
            texts,
            "text",
            lambda batch, index=broadcast_index: [index.value.matches(batch)],
            "found array<struct<item_id bigint, distance int, end_word int>>",
        )
        block_matches.append(
            materialized(
                with_matches.select(
                    "doc_id", _row_key().alias("row_key"), F.inline("found")
                )
            )
        )
        broadcast_index.unpersist()
    return union_by_name(block_matches)


def build_contamination_report(
    documents: DataFrame,
    items: DataFrame,
    budget: ErrorBudget = ErrorBudget(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` for every document row.

    ``items`` must have ``item_id`` and ``text``. Each match has the item id, the minimum word-level edit distance,
    and the end offset in words of the first occurrence at that distance. Matches are sorted by item id.
    Documents and items with no words never match, and duplicate items count once. Rows with a duplicate or
    null ``doc_id`` are each evaluated on their own text.
    """
    matches = _find_matches(documents, items, budget, block_bytes).select(
        F.struct("doc_id", "row_key").alias("key"),
        F.struct("item_id", "distance", "end_word").alias("match"),
    )
    matches_by_key = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    keyed = documents.select(
        "doc_id", F.struct("doc_id", _row_key().alias("row_key")).alias("key")
    )
    joined = lookup(keyed, matches_by_key, "key", "left").selectExpr(
        "doc_id", "coalesce(matches, array()) AS matches"
    )
    return joined.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    budget: ErrorBudget = ErrorBudget(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` flags as contaminated, preserving all columns."""
    key_col = make_unique_column_name(documents, "_key")
    row_col = make_unique_column_name(documents, "_row")
    contaminated_keys = _find_matches(documents, items, budget, block_bytes).select(
        F.struct("doc_id", "row_key").alias(key_col)
    )
    keyed = documents.select(
        F.struct("doc_id", _row_key().alias("row_key")).alias(key_col),
        F.struct("*").alias(row_col),
    )
    return anti_join(keyed, materialized(contaminated_keys.distinct()), key_col).select(
        f"{row_col}.*"
    )
