"""Byte-level BPE encoding with an existing vocabulary, using a global shuffle to deduplicate pre-tokens.

Merging is the expensive step of BPE, and pre-tokens repeat thousands of times in a corpus. Each distinct pre-token is
encoded once, its token IDs are joined back, and documents are reassembled by position (see ``word_blocks``).
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    release_memory,
    ship_library,
    slices,
    materialize_result,
)
from lastro.llm.tokens import Tokens, unflatten_bytes, flatten_bytes, split_pretokens
from lastro.llm.word_blocks import BLOCK_BYTES, WordBlocks
from lastro.sources.workspace import materialized

# GPT-2 pre-tokenization pattern. Matches never cross a ``split_pretokens`` boundary or depend on text beyond it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The full vocabulary is broadcast to every task. Public vocabularies are at most a tenth of this limit.
_MAX_TOKENS = 2**22

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a tiktoken file, where each line holds a Base64-encoded token and its rank, which is also its ID."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if len(ranks) > _MAX_TOKENS or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"{path} must hold all 256 single bytes, and at most {_MAX_TOKENS} tokens."
        )
    return ranks


def token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Return the vocabulary as a DataFrame with ``token_id`` and ``bytes`` columns."""
    return spark.createDataFrame(
        pa.table(
            {"token_id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
    )


def merge(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token as token IDs by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap avoids quadratic time on very long words.
    """
    if (token_id := ranks.get(word)) is not None:
        return [token_id]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if middle > start and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return token_ids


@cache
def _build_unicode_substitutions() -> dict[int, str]:
    """Map characters that ``regex`` and tiktoken classify differently to substitutes from tiktoken's character class.

    The two libraries may use different Unicode versions, and the token IDs must match tiktoken's.
    """
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only = {}
    tiktoken_only = {}
    for pattern, substitute in ((r"\p{L}", "x"), (r"\p{N}", "0")):
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_matches = set(probe.decode(probe.encode_ordinary(chars)))
        regex_matches = set(regex.findall(pattern, chars))
        regex_only |= dict.fromkeys(map(ord, regex_matches - tiktoken_matches), "#")
        tiktoken_only |= dict.fromkeys(
            map(ord, tiktoken_matches - regex_matches), substitute
        )
    return regex_only | tiktoken_only


class PreTokenizer:
    """Splits texts into pre-tokens using ``SPLIT_PATTERN``."""

    def __init__(self) -> None:
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.stand_ins = _build_unicode_substitutions()
        self.disputed = frozenset(map(chr, self.stand_ins))

    def matches(self, chunk: str) -> list[str]:
        if chunk.isascii() or self.disputed.isdisjoint(chunk):
            return self.pattern.findall(chunk)
        return [
            chunk[slice(*match.span())]
            for match in self.pattern.finditer(chunk.translate(self.stand_ins))
        ]

    def __call__(self, texts: pa.Array) -> Tokens:
        return split_pretokens(texts).split_again(
            self.matches, whole=" ?[A-Za-zÀ-ÖØ-öø-ɏ]+"
        )


def _get_id_typecode(ranks: Ranks) -> str:
    """Return the ``array``/NumPy typecode of the narrowest integer type that fits all token IDs."""
    return "H" if max(ranks.values()) < 2**16 else "i"


def encode_words(words: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each distinct ``word``, packing its token IDs into the binary column ``value``."""
    broadcast_ranks = words.sparkSession.sparkContext.broadcast(ranks)
    typecode = _get_id_typecode(ranks)

    def encode_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            word_bytes, local_ranks = (
                batch["word"].cast(pa.large_binary()).to_numpy(zero_copy_only=False),
                broadcast_ranks.value,
            )
            yield batch["word"], [
                array(typecode, merge(word, local_ranks)).tobytes()
                for word in word_bytes
            ]

    return map_batches(
        words.select("word").distinct(), encode_batches, "word string, value binary"
    )


def encode(
    documents: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching tiktoken's output without special tokens.

    Null or empty text produces no IDs, long texts are never truncated, and duplicate rows are preserved.
    ``block_bytes`` does not affect the result.
    """
    blocks = WordBlocks(documents, PreTokenizer(), block_bytes=block_bytes)
    id_dtype = np.dtype(_get_id_typecode(ranks))

    def encode_blocks() -> DataFrame:
        words = materialized(blocks.words().drop("count"))
        return blocks.joined(words, materialized(encode_words(words, ranks)))

    def concat_token_ids(packed_ids: pa.Array, doc_offsets: np.ndarray) -> Sequence:
        data, byte_offsets = flatten_bytes(packed_ids)
        return [
            pa.ListArray.from_arrays(
                byte_offsets[doc_offsets] // id_dtype.itemsize,
                data.view(id_dtype).astype(np.int32),
            )
        ]

    return blocks.reassembled(
        materialize_result(documents.sparkSession, encode_blocks),
        concat_token_ids,
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, using a vocabulary from ``token_table``.

    The vocabulary is broadcast and each task looks up IDs locally, since exploding them in Spark would
    shuffle one row per token. Null ``token_ids`` decode to empty bytes; an unknown ID makes ``decoded`` null.
    """
    vocab_table = (
        vocab.select(F.col("token_id").cast("int"), "bytes")
        .limit(_MAX_TOKENS + 1)
        .toArrow()
    )
    if len(vocab_table) > _MAX_TOKENS:
        raise ValueError(f"A token table may have at most {_MAX_TOKENS} rows.")
    ship_library(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in vocab_table.columns]
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocab_ids, vocab_bytes = broadcast_vocab.value
        lengths = (
            pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        decoded_chunks = []
        for row_slice in slices(lengths, SLICE_BYTES // 4):
            offsets = np.append(0, lengths[row_slice].cumsum())
            token_bytes = vocab_bytes.take(
                pc.index_in(id_lists[row_slice].flatten(), vocab_ids)
            )
            data, byte_offsets = flatten_bytes(token_bytes)
            num_unknown = np.diff(
                pc.indices_nonzero(token_bytes.is_null())
                .to_numpy()
                .searchsorted(offsets.astype(np.uint64))
            )
            decoded_chunks.append(
                pc.if_else(
                    num_unknown == 0,
                    unflatten_bytes(data, byte_offsets[offsets]).cast(pa.binary()),
                    None,
                )
            )
        release_memory()
        return pa.concat_arrays(decoded_chunks)

    return encoded.withColumn(
        "decoded",
        F.arrow_udf(decode_batch, "binary")(F.col("token_ids").cast("array<int>")),
    )
