from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import bpe
from lastro.llm.jobs import BPE_RANKS, token_round_trip
from lastro.llm.tables import resolve_tokenizer_path
from lastro.llm.word_blocks import WordBlocks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, stored


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def local_ids(ranks):
    pre_tokenizer = bpe.PreTokenizer()

    def encode(text: str) -> list[int]:
        tokens = pre_tokenizer(pa.array([text]))
        return [
            token_id
            for word in tokens.strings()[tokens.codes]
            for token_id in bpe.merge(word.encode(), ranks)
        ]

    return encode


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.one_of(st.text(), st.text(" \n\t  \x85'stlrevd1!é"), st.text("ab", max_size=200))
)
def test_pre_tokenization_and_merges_match_tiktoken(local_ids, expected_ids, text):
    assert local_ids(text) == expected_ids(text)


def test_tokenization_of_recent_unicode_letters_matches_tiktoken(
    local_ids, expected_ids
):
    text = " ".join(
        f"a{chr(code_point)}'s"
        for code_point in [
            *range(0x500, 0x900),
            *range(0x11D00, 0x11E00),
            *range(0x323A0, 0x323C0),
        ]
    )
    assert local_ids(text) == expected_ids(text)


@pytest.mark.parametrize("block_bytes", [2**25, 2_000])
def test_edge_case_rows_round_trip_regardless_of_block_size(
    spark, setting, ranks, expected_ids, block_bytes
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(rng, rng.randrange(80))) for _ in range(300)
    ]
    df = documents(
        spark,
        texts,
        [None, *[1] * (len(texts) - 1)],
        block="b",
        row="r",
        token_ids="old",
    ).selectExpr("*", "text AS copy")
    decoded_df = bpe.decode(
        bpe.encode(df.repartition(3), ranks, block_bytes), bpe.token_table(spark, ranks)
    )
    assert decoded_df.columns == [
        "doc_id",
        "block",
        "row",
        "copy",
        "token_ids",
        "decoded",
    ]
    rows = decoded_df.collect()
    assert Counter(row.copy for row in rows) == Counter(texts)
    assert all(
        row.token_ids == expected_ids(row.copy or "")
        and row.decoded.decode() == (row.copy or "")
        for row in rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_handles_corpora_without_words(spark, ranks, texts):
    assert bpe.encode(documents(spark, texts).select("text"), ranks).collect() == [
        ([],)
    ] * len(texts)


def test_frequent_word_is_shuffled_once_per_block_and_encoded_once(spark, ranks):
    words_df = WordBlocks(
        documents(spark, ["the" + " the" * 999] * 50).repartition(2), bpe.PreTokenizer()
    ).words()
    assert sorted(row["count"] for row in words_df.collect()) == [
        25,
        25,
        24_975,
        24_975,
    ]
    encoded = sorted(bpe.encode_words(words_df, ranks).collect())
    assert encoded == [(" the", struct.pack("H", 262)), ("the", struct.pack("H", 1169))]


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    df = spark.createDataFrame(
        enumerate([None, [], [262, 10**6], [None], [262]]),
        "doc_id int, token_ids array<int>",
    )
    decoded = sorted(bpe.decode(df, bpe.token_table(spark, ranks)).collect())
    assert [row.decoded for row in decoded] == [b"", b"", None, None, b" the"]


def test_corpus_report_matches_tiktoken(spark, medium_dir, expected_ids):
    def build_expected_row(row: dict) -> tuple:
        ids = expected_ids(row["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    assert sorted(map(tuple, token_round_trip(spark, medium_dir).collect())) == sorted(
        map(build_expected_row, stored(medium_dir, "documents"))
    )
