"""Document quality ranking with a Bradley-Terry model.

Each document has a strength, and document A is preferred to document B with probability
``sigmoid(strength_a - strength_b)``. Strengths are linear in the text features, so they are learned by logistic
regression on the feature differences of preference pairs. The threshold between poor and good documents is a
quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.fitting import (
    MAX_LABELLED,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from lastro.llm.tasks import as_valid_utf8, with_text_results
from lastro.llm.tokens import (
    build_byte_table,
    classify_bytes,
    flatten_bytes,
    ngram_hashes,
    mix_hashes,
    sum_segments,
    split_words,
)
from lastro.operators.frames import repartition_small_scan
from lastro.sources.workspace import materialized

_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_KIND_OF_BYTE = build_byte_table(*map(str.encode, _CHARACTER_KINDS))
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])

_FEATURES = len(_CHARACTER_KINDS) + 11

# Each feature lies in [0, 1] and is encoded as this many piecewise-linear segments to allow a nonlinear effect.
_RAMPS = 8

# Bin width of the strength histogram used to find the quantile. Strengths are bounded, so the bin count is too.
_STEP = 2**-7


def _count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(flags).searchsorted(offsets))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return length, composition and repetition features in [0, 1], suitable for any space-delimited language."""
    data, offsets = flatten_bytes(texts)
    byte_kinds = classify_bytes(data, _KIND_OF_BYTE)
    sizes = np.maximum(np.diff(offsets), 1)
    ratios = [
        _count_flags_per_segment(byte_kinds == kind, offsets) / sizes
        for kind in range(1, len(_CHARACTER_KINDS) + 1)
    ]

    words = split_words(texts)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    lengths = np.diff(vocab_offsets)
    text_idx = words.owners
    counts = np.maximum(words.counts, 1)
    word_masks = (
        lengths <= 3,
        lengths >= 20,
        sum_segments(_IS_LETTER[vocab_bytes], vocab_offsets) == 0,
        np.isin(vocab_bytes[vocab_offsets[1:] - 1], list(b".!?")),
    )
    ratios += [
        _count_flags_per_segment(mask[words.codes], words.bounds) / counts
        for mask in word_masks
    ]

    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    ratios.append(
        np.bincount(text_idx[1:][repeats_previous], minlength=len(texts)) / counts
    )
    text_prefixes = text_idx.astype(np.uint64) << 42
    for length, ngrams in ngram_hashes(
        mix_hashes(np.arange(1, len(lengths) + 1, dtype=np.uint64))[words.codes], 5
    ):
        if length != 4:
            within_text = text_idx[: len(ngrams)] == text_idx[length - 1 :]
            sorted_keys = np.sort(
                (text_prefixes[: len(ngrams)] | ngrams >> 22)[within_text]
            )
            repeat_text_idx = (
                sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 42
            ).astype(np.int64)
            ratios.append(np.bincount(repeat_text_idx, minlength=len(texts)) / counts)

    mean_length = sum_segments(lengths[words.codes], words.bounds) / counts
    return np.column_stack(
        [*np.sqrt(ratios), np.log1p(words.counts) / 12, np.log1p(mean_length) / 4]
    ).clip(0, 1)


def _encode_piecewise_linear(features: np.ndarray) -> np.ndarray:
    return (
        (features[:, :, None] * _RAMPS - np.arange(_RAMPS))
        .clip(0, 1)
        .reshape(len(features), _FEATURES * _RAMPS)
    )


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model weights. If fitted on labels, ``calibration`` holds the intercept and slope for P(good)."""

    weights: np.ndarray
    calibration: np.ndarray | None = None

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (_encode_piecewise_linear(features) * self.weights).sum(axis=1)


def _collect_features(
    texts: DataFrame, sort_columns: Sequence
) -> tuple[pa.Table, np.ndarray]:
    """Collect the features and non-text columns of a bounded DataFrame. The text itself stays on the executors."""
    with_features = with_text_results(
        texts,
        "text",
        lambda batch: [list(extract_text_features(batch))],
        "features array<double>",
    )
    table = with_features.withColumn("hash", F.xxhash64("text")).drop("text").toArrow()
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    return table, table["features"].combine_chunks().flatten().to_numpy().reshape(
        len(table), _FEATURES
    )


def _fit_ranker(winners: np.ndarray, losers: np.ndarray, ridge: float) -> Ranker:
    return Ranker(
        fit_logistic(
            _encode_piecewise_linear(winners) - _encode_piecewise_linear(losers),
            np.ones(len(winners)),
            ridge,
        )
    )


def fit_from_preferences(
    preferences: DataFrame, max_pairs: int = 2 * MAX_LABELLED, ridge: float = 1.0
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct (``better``, ``worse``) text pairs, sampled by hash."""
    pairs = preferences.select(
        F.array(as_valid_utf8("better"), as_valid_utf8("worse")).alias("texts")
    )
    pairs = pairs.withColumn("pair", F.xxhash64("texts"))
    sample = pairs.select("pair").distinct().orderBy("pair").limit(max_pairs)
    texts = (
        pairs.join(F.broadcast(sample), "pair")
        .distinct()
        .selectExpr("pair", "posexplode(texts) AS (place, text)")
    )
    _, features = _collect_features(texts, ["pair", "place"])
    return _fit_ranker(features[0::2], features[1::2], ridge)


def fit_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    ridge: float = 1.0,
) -> Ranker:
    """Fit a ranker to ``labels.quality`` on a sample of at most ``max_labelled`` documents.

    Each document is randomly paired at least twice with one of the opposite label, and label 1 is preferred.
    If either label is absent there are no pairs, and all texts get the same strength.
    """
    table, features = _collect_features(
        sample_labelled_documents(documents, labels, "quality", max_labelled), ["hash"]
    )
    is_good = table["label"].to_numpy() == 1
    rng = np.random.default_rng(0)
    num_pairs = 2 * len(is_good) if 0 < is_good.sum() < len(is_good) else 0
    winners, losers = (
        rng.permutation(np.resize(np.flatnonzero(mask), num_pairs))
        for mask in (is_good, ~is_good)
    )
    ranker = _fit_ranker(features[winners], features[losers], ridge)
    design_matrix = np.column_stack([np.ones(len(is_good)), ranker.strengths(features)])
    return replace(
        ranker,
        calibration=fit_logistic(
            design_matrix, is_good, 0.01, prior=np.array([5.0, 1.0])
        ),
    )


def _compute_quantile_threshold(
    ranked: DataFrame, ranker: Ranker, poor_share: float | None
) -> float:
    """Return the strength threshold with a ``poor_share`` fraction of rows below it, as closely as ties allow."""
    histogram = sorted(
        ranked.groupBy(F.floor(F.col("strength") / _STEP)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram, float).T
    strengths = (bins + 0.5) * _STEP
    if poor_share is None:
        poor_share = 1 - np.average(
            sigmoid(ranker.calibration[0] + ranker.calibration[1] * strengths),
            weights=counts,
        )
    split_idx = np.abs(
        np.append(0, counts.cumsum()) - poor_share * counts.sum()
    ).argmin()
    padded = np.concatenate([[strengths[0] - 2], strengths, [strengths[-1] + 2]])
    return float(padded[split_idx : split_idx + 2].mean())


def rank_quality(
    documents: DataFrame,
    ranker: Ranker,
    poor_share: float | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``strength``, ``score`` and ``good`` to the documents, optionally keeping only the given input ``columns``.

    The lowest-ranked ``poor_share`` fraction of rows is not ``good``. By default, this fraction is estimated for
    the corpus from the ranker's label calibration. ``score`` is the probability of being preferred to a document
    exactly at the threshold, so it is at least 0.5 for good rows. Identical texts get the same score and
    classification, and every row counts towards the quantile. An empty text has all-zero features and strength 0.
    """
    if poor_share is None and ranker.calibration is None:
        raise ValueError("A ranker learned from preferences alone needs a poor_share.")
    with_strength = with_text_results(
        repartition_small_scan(documents),
        "text",
        lambda texts: [ranker.strengths(extract_text_features(texts))],
        "strength double",
    )
    ranked = materialized(
        with_strength if columns is None else with_strength.select(*columns, "strength")
    )
    score = 1 / (
        1
        + F.exp(
            _compute_quantile_threshold(ranked, ranker, poor_share) - F.col("strength")
        )
    )
    return (
        ranked.drop("score", "good")
        .withColumn("score", score)
        .withColumn("good", F.col("score") >= 0.5)
    )
