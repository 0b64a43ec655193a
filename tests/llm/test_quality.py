from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lastro.llm.fitting import fit_logistic, sample_labelled_documents, sigmoid
from lastro.llm.jobs import document_quality
from lastro.llm.quality import (
    fit_from_labels,
    fit_from_preferences,
    rank_quality,
    extract_text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    compute_held_out_recalls,
    generate_words,
    stored,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def spoiled(rng: random.Random, fraction: float) -> str:
    """Generate synthetic text with the given fraction of words corrupted."""
    return " ".join(
        f"{word}$$$" if i < 200 * fraction else word
        for i, word in enumerate(generate_words(rng, 200))
    )


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < sigmoid(feature_diffs @ weights)
    fitted_weights = fit_logistic(
        np.where(first_preferred[:, None], feature_diffs, -feature_diffs),
        np.ones(20_000),
        ridge=0.01,
    )
    assert fitted_weights == pytest.approx(weights, abs=0.08)


def test_text_features_are_independent_of_batching():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS, pa.string()))
    assert np.array_equal(
        batch_features,
        np.vstack(
            [
                extract_text_features(pa.array([text], pa.string()))
                for text in EDGE_CASE_TEXTS
            ]
        ),
    )
    assert not batch_features[:2].any() and np.isfinite(batch_features).all()


def test_preference_ranker_orders_by_quality_and_applies_quantile_threshold(spark):
    rng = random.Random(2)
    pairs = [
        tuple(
            spoiled(rng, fraction) for fraction in sorted([rng.random(), rng.random()])
        )
        for _ in range(600)
    ]
    ranker = fit_from_preferences(
        spark.createDataFrame([*pairs, (None, None)], "better string, worse string")
    )
    corpus_df = documents(
        spark, [spoiled(rng, percent / 100) for percent in range(100)]
    )
    ranked = sorted(rank_quality(corpus_df, ranker, poor_share=0.3).collect())
    assert np.corrcoef(range(100), [row.strength for row in ranked])[0, 1] < -0.97
    assert sum(not row.good for row in ranked) == 30 and all(
        row.good for row in ranked[:65]
    )
    with pytest.raises(ValueError):
        rank_quality(corpus_df, ranker)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 1), (4, None), (None, 0)],
        [(0, 0), (3, 1), (3, 1), (9, 0), (10, 1), (99, 1)],
    ],
)
def test_ranks_edge_cases_with_few_or_no_labels(spark, labels):
    corpus_df = documents(
        spark, EDGE_CASE_TEXTS, score="old", strength="old", label="kept"
    )
    ranker = fit_from_labels(corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    ranked = index_by_id(rank_quality(corpus_df, ranker))
    assert len(ranked) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row["score"] <= 1
        and row["good"] == (row["score"] >= 0.5)
        and row["label"] == "kept"
        for row in ranked.values()
    )
    assert (
        ranked[0]["score"] == ranked[1]["score"]
        and ranked[11]["score"] == ranked[12]["score"]
    )
    assert rank_quality(documents(spark, []), ranker).collect() == []


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    corpus_df = documents(spark, ["copy"] * 3 + [f"text {n}" for n in range(40)])
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id > 0)) for doc_id in range(43)], LABELS_SCHEMA
    )
    assert dict(
        sample_labelled_documents(corpus_df, labels_df, "quality", 100).collect()
    ) == {"copy": 1} | {f"text {n}": 1 for n in range(40)}
    assert sample_labelled_documents(corpus_df, labels_df, "quality", 10).count() <= 10


def test_held_out_recall_per_class(spark, large_dir):
    assert (
        min(
            compute_held_out_recalls(
                index_by_id(document_quality(spark, large_dir)),
                stored(large_dir, "labels"),
                "quality",
            )
        )
        > 0.97
    )
