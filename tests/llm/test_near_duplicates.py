from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lastro.llm.jobs import document_duplicates
from lastro.llm.minhash import MinHash
from lastro.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from lastro.specs import get_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_case_words,
    generate_words,
)


def brute_force_groups(texts: list[str | None], minhash: MinHash) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        size = min(minhash.shingle_words, len(words))
        return {
            tuple(words[start : start + size])
            for start in range(len(words) - size + 1)
            if words
        }

    shingle_sets, roots = [
        build_shingles(lower_case_words(text)) for text in texts
    ], list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(minhash.threshold)) * (
            len(left) + len(right) - len(left & right)
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate a large near-threshold cluster, an edit chain with dissimilar ends, and texts sharing a long prefix."""
    rng = random.Random(5)
    original = generate_words(rng, 120)
    chain_words = generate_words(rng, 120)
    shared_prefix = generate_words(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(220)]
    for _ in range(25):
        texts.append(chain_words := apply_random_edits(rng, chain_words, 1))
    texts += [
        shared_prefix + generate_words(rng, rng.randrange(4, 30)) for _ in range(60)
    ] + [generate_words(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "method, slice_documents", [(MinHash(3, 0.85), 256), (MinHash(5, 0.8), 8)]
)
def test_groups_match_brute_force_regardless_of_bucket_slice_size(
    spark, method, slice_documents
):
    texts = EDGE_CASE_TEXTS + make_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts, id="clash", signature="clash"), method, slice_documents
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(texts, method)


def test_jaccard_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    groups_df = find_near_duplicate_groups(
        documents(
            spark,
            [
                make_text("a", 19),
                make_text("a", 22),
                make_text("b", 171),
                make_text("b", 202),
            ],
        ),
        MinHash(3, 0.85),
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (0, 17, 0, True),
        (1, 20, 0, False),
        (2, 169, 2, True),
        (3, 200, 3, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        "a b c d e f",
        "A  b c d e f",
        "a b c d e f",
        "other",
        "other",
        "short",
        "the longer text",
        None,
        "",
        "lone",
    ]
    corpus_df = documents(
        spark, texts, [5, 3, None, 8, 8, 9, 9, 10, 11, None], _key="k", rank="r"
    )
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    expected = [
        (3, texts[1]),
        (8, "other"),
        (9, "the longer text"),
        (10, None),
        (11, ""),
        (None, "lone"),
    ]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        ((*row, "k", "r") for row in expected), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "shared, own, survivors", [(160, 20, (1, 1)), (8, 1, (1, 1)), (100, 50, (0, 0.001))]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, survivors
):
    minhash, num_pairs = MinHash(1, 0.8), 1_500
    texts = [
        " ".join(
            [
                *(f"{pair}s{n}" for n in range(shared)),
                *(f"{pair}{side}{n}" for n in range(own)),
            ]
        )
        for pair in range(num_pairs)
        for side in "ab"
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    jaccard = shared / (shared + 2 * own)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.005)
    assert match_rates.std() == pytest.approx(
        (jaccard * (1 - jaccard) / minhash.length) ** 0.5, rel=0.1
    )
    candidates, _ = minhash.plausible(
        signatures, np.arange(0, 2 * num_pairs, 2), np.arange(1, 2 * num_pairs, 2)
    )
    assert survivors[0] <= len(candidates) / num_pairs <= survivors[1]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for num_matches in (20, 26, 32):
        density = grid**num_matches * (1 - grid) ** (32 - num_matches)
        tail_prob = density[grid >= 0.8 + 0.2 / 256].sum() / density.sum()
        assert MinHash(5, 0.8).posterior(32)[num_matches] == pytest.approx(
            tail_prob, rel=1e-3
        )


def test_report_matches_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
    expected = sorted(conn.execute(get_spec_sql("document_duplicates")).fetchall())
    assert (
        sorted(map(tuple, document_duplicates(spark, medium_dir).collect())) == expected
    )
