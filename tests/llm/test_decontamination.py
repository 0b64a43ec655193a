from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm.decontamination import (
    ErrorBudget,
    find_best_fuzzy_match,
    build_contamination_report,
    drop_contaminated,
)
from lastro.llm.jobs import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    generate_words,
    stored,
)

# A synthetic benchmark question.
QUESTION = "Which river flows through the old town of Examplia, and where does it end?"


def reference_best_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        next_column = [0]
        for i, pattern_symbol in enumerate(pattern):
            next_column.append(
                min(
                    column[i] + (pattern_symbol != text_symbol),
                    column[i + 1] + 1,
                    next_column[-1] + 1,
                )
            )
        column = next_column
        best = min(best, (next_column[-1], end))
    return best


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_fuzzy_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("vocabulary, block_bytes", [(5_000, 2**20), (3, 300)])
def test_report_matches_brute_force_alignment(spark, vocabulary, block_bytes):
    rng = random.Random(vocabulary)
    patterns = [
        generate_words(rng, num_words, vocabulary)
        for num_words in (8, 9, 10, 15, 24, 40, 70)
    ]
    texts = [
        generate_words(rng, rng.randrange(30), vocabulary)
        + apply_random_edits(rng, pattern, num_edits)
        + generate_words(rng, rng.randrange(9), vocabulary)
        for pattern in patterns
        for num_edits in range(len(pattern) // 3 + 1)
        for _ in range(2)
    ]
    expected = [
        [
            (item_id, *best_match)
            for item_id, pattern in enumerate(patterns)
            if (best_match := reference_best_match(pattern, text))[0]
            <= min(len(pattern) // 5, len(pattern) - 8)
        ]
        for text in texts
    ]
    corpus_df = documents(spark, list(map(" ".join, texts)))
    benchmark_df = items(spark, list(map(" ".join, patterns)))
    report = sorted(
        build_contamination_report(
            corpus_df, benchmark_df, block_bytes=block_bytes
        ).collect()
    )
    assert [list(map(tuple, row.matches)) for row in report] == expected
    assert 0 < sum(row.contaminated for row in report) < len(texts)


def test_edge_case_rows_text_normalization_and_short_items(spark):
    contaminated = [
        "Quiz:\n" + QUESTION.upper().replace(" ", " | "),
        EDGE_CASE_TEXTS[10] + " " + QUESTION,
        "Forty-two!",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "It is forty two, I think.",
        QUESTION[:36],
        QUESTION[36:],
    ]
    corpus_df = documents(
        spark,
        contaminated + clean,
        [None, 1, 2, None, 1, *[3] * (len(clean) - 2)],
        found="f",
        _key="k",
    )
    benchmark_df = items(spark, [QUESTION, QUESTION, None, "", "?!", "forty two"])
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert sorted((row.text for row in clean_df.collect()), key=str) == sorted(
        clean, key=str
    )
    report = build_contamination_report(
        corpus_df, benchmark_df.union(benchmark_df)
    ).collect()
    assert len(report) == len(contaminated + clean)
    assert {row.doc_id: row.n_items for row in report if row.contaminated} == {
        None: 2,
        1: 2,
        2: 1,
    }


def test_drops_contaminated_rows_when_matches_exceed_broadcast_threshold(
    spark, monkeypatch, setting
):
    monkeypatch.setattr("lastro.operators.frames._SMALL_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    corpus_df = documents(
        spark,
        [QUESTION, QUESTION, "clean", "clean", None],
        [None, 1, None, 1, 2],
        _word="w",
        _bits="b",
    )
    clean_df = drop_contaminated(corpus_df, items(spark, [QUESTION]))
    assert sorted(((row.doc_id, row.text) for row in clean_df.collect()), key=str) == [
        (1, "clean"),
        (2, None),
        (None, "clean"),
    ]


def test_empty_tables(spark):
    assert (
        build_contamination_report(
            documents(spark, []), items(spark, [QUESTION])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [QUESTION]), items(spark, [])).count() == 1
    )


def test_error_budget_rejects_rate_of_one():
    with pytest.raises(ValueError):
        ErrorBudget(rate=1.0)


def test_finds_every_verbatim_benchmark_item_in_corpus(spark, medium_dir):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    benchmark = [
        (row["item_id"], normalize_text(row["text"]))
        for row in stored(medium_dir, "benchmark")
    ]
    report = index_by_id(benchmark_leaks(spark, medium_dir))
    for row in stored(medium_dir, "documents"):
        text, matches = normalize_text(row["text"]), report[row["doc_id"]]["matches"]
        assert [match["item_id"] for match in matches if not match["distance"]] == [
            item_id for item_id, item_text in benchmark if item_text in text
        ]
    assert 0 < sum(row["contaminated"] for row in report.values()) < len(report) / 10
