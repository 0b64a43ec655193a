from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastro.llm.jobs import SUBWORD_MODEL, document_likelihood
from lastro.llm.lattice import Lattice, PieceVocabulary
from lastro.llm.lm_scoring import score_documents
from lastro.llm.tables import in_fold, read_table, resolve_tokenizer_path
from lastro.specs import get_spec_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, lower_case_words

PIECES = PieceVocabulary.of(
    {
        b"a": 30,
        b"b": 20,
        b"ab": 25,
        b"ba": 5,
        b"aba": 9,
        b" a": 40,
        b" ": 7,
        "é".encode(): 3,
        b"?": 1,
    }
)
PIECE_PROBABILITIES = dict(zip(PIECES.spellings, np.exp(PIECES.scores), strict=True))
WORDS = [
    "".join(letters) for length in range(6) for letters in product("ab", repeat=length)
] + [" aéb", "日a"]


def segmentations(word: bytes) -> Iterator[list[bytes]]:
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in PIECE_PROBABILITIES:
            yield from ([word[:end], *rest] for rest in segmentations(word[end:]))


def probability(word: str, factor: float = 1.0) -> float:
    return sum(
        math.prod(PIECE_PROBABILITIES[piece] * factor for piece in pieces)
        for pieces in segmentations(word.encode())
    )


def test_forward_algorithm_sums_over_all_segmentations():
    assert np.exp(Lattice(pa.array(WORDS), PIECES).log_marginals()) == pytest.approx(
        list(map(probability, WORDS)), rel=1e-12
    )


def test_expected_piece_counts_match_brute_force():
    expected = dict.fromkeys(PIECES.spellings, 0.0)
    for count, word in enumerate(WORDS):
        for pieces in segmentations(word.encode()):
            for piece in pieces:
                expected[piece] += (
                    count
                    * math.prod(map(PIECE_PROBABILITIES.get, pieces))
                    / probability(word)
                )
    actual = Lattice(pa.array(WORDS), PIECES).expected_uses(
        np.arange(len(WORDS)), len(expected)
    )
    assert actual == pytest.approx(list(expected.values()))


def test_long_word_does_not_underflow():
    assert Lattice(pa.array(["b" * 20_000]), PIECES).log_marginals() == pytest.approx(
        [20_000 * math.log(PIECE_PROBABILITIES[b"b"])]
    )


def test_document_score_matches_full_text_lattice(spark):
    scored = index_by_id(
        score_documents(documents(spark, [None, "ABa \n ab\tbé"]), PIECES, passes=0)
    )
    eos_prob = 10 ** scored[0]["score"]
    assert scored[1]["score"] == pytest.approx(
        math.log10(probability(" aba ab bé", 1 - eos_prob) * eos_prob)
    )


@pytest.mark.parametrize("trains", [True, None])
def test_scores_edge_cases_with_and_without_training(spark, trains):
    corpus_df = documents(
        spark, EDGE_CASE_TEXTS, score="old", counted="kept", value="kept"
    )
    scored = index_by_id(
        score_documents(
            corpus_df, PIECES, F.lit(trains).cast("boolean"), passes=1, block_bytes=500
        )
    )
    token_counts = [len(lower_case_words(text)) + 1 for text in EDGE_CASE_TEXTS]
    assert [
        scored[doc_id]["n_tokens"] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == token_counts
    for row in scored.values():
        assert (row["n_known"], row["train_tokens"]) == (
            (row["n_tokens"], sum(token_counts)) if trains else (0, 0)
        )
        assert (
            -math.inf < row["score"] < 0
            and -math.inf < row["base_score"] <= 0
            and row["value"] == "kept"
        )
    assert (
        scored[0]["score"] == scored[2]["score"]
        and scored[4]["score"] == scored[5]["score"]
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), PIECES).collect() == []


def test_report_matches_reference_sql_and_adaptation_improves_held_out_likelihood(
    spark, medium_dir
):
    report = index_by_id(document_likelihood(spark, medium_dir))
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in report}
    conn.register(
        "folds",
        pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())}),
    )
    expected = conn.execute(get_spec_sql("whole_word_likelihood")).fetchall()
    assert len(expected) == conn.execute("SELECT count(*) FROM documents").fetchone()[0]
    for row in expected:
        assert list(report[row[0]].values())[:6] == [
            *row[:5],
            pytest.approx(row[5], rel=1e-9),
        ]

    vocabulary = PieceVocabulary.read(resolve_tokenizer_path(SUBWORD_MODEL))
    baseline = index_by_id(
        score_documents(
            read_table(spark, medium_dir, "documents"),
            vocabulary,
            ~in_fold(2, 7),
            passes=0,
        )
    )
    adapted_total, baseline_total = (
        sum(rows[doc_id]["score"] for doc_id in report if held_out[doc_id])
        for rows in (report, baseline)
    )
    assert adapted_total > 0.9 * baseline_total
