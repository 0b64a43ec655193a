"""Corpus pipeline tests. The insults, benchmark item and credential are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lastro.llm import bpe
from lastro.llm.jobs import BPE_RANKS
from lastro.llm.tables import SCHEMAS, read_table, resolve_tokenizer_path
from lastro.sources.workspace import materialized
from tests.llm.corpus import apply_random_edits, generate_words


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_tables(**tables: list[tuple]) -> str:
        for name in ("documents", "labels", "benchmark"):
            spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(
                1
            ).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_targeted_content(spark, corpus_dir):
    rng = random.Random(0)
    original = generate_words(rng, 300)
    benchmark_item = generate_words(rng, 30)
    secret = "AKIA" + "MADEUP12" * 2
    texts = {
        0: " ".join(original) + ". You idiot! You stupid loser! I will hurt you.",
        1: " ".join(original),
        2: " ".join(apply_random_edits(rng, original, 2)),
        3: " ".join(
            generate_words(rng, 40) + apply_random_edits(rng, benchmark_item, 4)
        ),
        4: f"use {secret} to sign in",
        5: None,
        6: "",
        None: "a text without an id",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    data_dir = corpus_dir(
        documents=[*rows, rows[4]], benchmark=[(0, " ".join(benchmark_item))]
    )
    corpus_df, ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert corpus_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        corpus_df = materialized(stage(spark, corpus_df, data_dir))
        ids_by_stage.append(
            "".join(
                sorted(
                    str(row.doc_id)[0] for row in corpus_df.select("doc_id").collect()
                )
            )
        )
    assert ids_by_stage == ["1234456N", "13456N", "1456N", "1456N", "1456N"]
    decoded = bpe.decode(
        corpus_df,
        bpe.token_table(spark, bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS))),
    ).collect()
    expected = {
        1: texts[1],
        4: "use [SECRET] to sign in",
        5: "",
        6: "",
        None: texts[None],
    }
    assert {row.doc_id: row.decoded.decode() for row in decoded} == expected


def test_empty_tables(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir()).collect() == []
