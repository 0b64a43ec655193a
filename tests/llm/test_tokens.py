from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lastro.llm.tasks import map_groups, ensure_deterministic, slices, with_text_results
from lastro.llm.tokens import (
    Tokens,
    counts_to_offsets,
    split_pretokens,
    split_case_folded,
    split_words,
)
from lastro.llm.word_blocks import pack_codes, unpack_codes
from tests.llm.corpus import documents

TEXTS = st.lists(st.one_of(st.none(), st.text("ab \t\n é日'")), min_size=1)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def decode_tokens(tokens: Tokens) -> list[list[str]]:
    return [
        list(tokens.strings()[tokens.codes[start:stop]])
        for start, stop in pairwise(tokens.bounds)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert decode_tokens(split_words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_pretokenization_is_lossless(texts):
    pretokens = split_pretokens(pa.array(texts, pa.string()))
    assert ["".join(parts) for parts in decode_tokens(pretokens)] == [
        text or "" for text in texts
    ]
    assert decode_tokens(pretokens.split_again(list)) == [
        list(text or "") for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aZ9 _.,\n'éÉß日“"), min_size=1))
def test_vectorized_case_folding_matches_python_reference(texts):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+(?:'[^\W_]+)?|[.\n“]", text.casefold())

    assert decode_tokens(
        split_case_folded(pa.array(texts), tokenize, marks=b".\n", inner=b"'")
    ) == list(map(tokenize, texts))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 127, 128, 16_383, 16_384, 2**21, 2**31 - 1]))
    )
)
def test_pack_codes_round_trip(sequences):
    codes = np.array(sum(sequences, []), np.int32)
    offsets = counts_to_offsets([len(sequence) for sequence in sequences])
    unpacked = unpack_codes(pack_codes(codes, offsets))
    assert [part.tolist() for part in unpacked] == [codes.tolist(), offsets.tolist()]


def test_slice_ends_with_row_that_reaches_size_limit():
    assert list(slices(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slices(np.array([], int))) == []


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    keys_df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    counts_df = map_groups(
        keys_df,
        "key",
        lambda batch: np.unique(batch["key"], return_counts=True),
        "key bigint, n bigint",
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (key, 2 * key + 1) for key in range(20)
    ]


def test_python_udf_is_evaluated_once_when_result_is_filtered(spark):
    lengths_df = with_text_results(
        documents(spark, ["ab", None]),
        "text",
        lambda texts: [[len(t) for t in texts.to_pylist()]],
        "n int",
    )
    filtered_df = lengths_df.filter("n > 0").select(
        "n", (F.col("n") * 2).alias("twice")
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )
    assert filtered_df.collect() == [(2, 4)]


def test_ensure_deterministic_materializes_unless_input_is_simple_scan(
    spark, small_dir
):
    scan_df = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .filter("doc_id > 3")
        .select("text")
    )
    assert ensure_deterministic(scan_df) is scan_df
    assert ensure_deterministic(scan_df.distinct()).inputFiles() != scan_df.inputFiles()
