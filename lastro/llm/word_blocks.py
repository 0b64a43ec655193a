"""Compute a value once per distinct word in a corpus and join it back to every occurrence of that word.

One row per occurrence would be many times the size of the text and heavily skewed towards the most frequent word,
so occurrences are aggregated before any shuffle. Each task tokenizes a block of consecutive documents and
dictionary-encodes its distinct words in frequency order. A word is then shuffled once per block, as (block, code,
word). Each document is shuffled with its sequence of codes, at under two bytes per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from lastro.llm.tasks import (
    SLICE_BYTES,
    Batches,
    byte_sizes,
    map_batches,
    ensure_deterministic,
    release_memory,
    slices,
    as_valid_utf8,
)
from lastro.llm.tokens import Tokens, counts_to_offsets, unflatten_bytes, flatten_bytes
from lastro.operators.joins import lookup

BLOCK_BYTES = 32 * 2**20

# A block ID packs the partition ID, the block's index in that partition and a checksum of its words.
# These are the bit widths of the last two.
_NUMBER_BITS, _CHECKSUM_BITS = 16, 22


def pack_codes(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of codes as varints: seven data bits per byte, with the high bit marking continuation."""
    widths = 1 + np.searchsorted(128 ** np.arange(1, 5), codes, "right")
    starts = counts_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    for byte_index in range(widths.max(initial=0)):
        active = np.flatnonzero(widths > byte_index)
        has_more = widths[active] > byte_index + 1
        data[starts[active] + byte_index] = (
            codes[active] >> 7 * byte_index
        ) & 127 | has_more * 128
    return unflatten_bytes(data, starts[offsets])


def unpack_codes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(packed)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    widths = np.diff(starts)
    codes = np.zeros(len(starts) - 1, np.int64)
    for byte_index in range(widths.max(initial=0)):
        active = np.flatnonzero(widths > byte_index)
        codes[active] |= (data[starts[active] + byte_index] & 127).astype(
            np.int64
        ) << 7 * byte_index
    return codes, starts.searchsorted(byte_offsets)


@dataclass
class _Block:
    """Dictionary-encoded words of consecutive document slices. ``name`` includes their checksum to detect mismatches."""

    name: int
    words: pa.Array
    counts: np.ndarray
    parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, block_index: int, parts: list[tuple[pa.Array, np.ndarray, Tokens]]
    ) -> _Block:
        merged = pa.concat_arrays(
            [tokens.vocabulary for _, _, tokens in parts]
        ).dictionary_encode()
        vocab_size = len(merged.dictionary)
        vocab_offsets = counts_to_offsets(
            [len(tokens.vocabulary) for _, _, tokens in parts]
        )
        code_maps = np.split(merged.indices.to_numpy(), vocab_offsets[1:-1])
        total_counts, counts = np.zeros((2, vocab_size), np.int64)
        for (_, counted, tokens), code_map in zip(parts, code_maps, strict=True):
            total_counts[code_map] += np.bincount(tokens.codes, minlength=len(code_map))
            counts[code_map] += np.bincount(
                tokens.codes[counted.repeat(tokens.counts)], minlength=len(code_map)
            )
        order = np.argsort(-total_counts, kind="stable")
        words = merged.dictionary.take(order)
        codes = order.argsort().astype(np.int32)
        checksum = sum(map(xxh3_64_intdigest, flatten_bytes(words))) % 2**_CHECKSUM_BITS
        block_id = (
            TaskContext.get().partitionId() * 2**_NUMBER_BITS + block_index
        ) * 2**_CHECKSUM_BITS + checksum
        encoded_parts = [
            (rows, codes[code_map][tokens.codes], tokens.bounds)
            for (rows, _, tokens), code_map in zip(parts, code_maps, strict=True)
        ]
        return cls(block_id, words, counts[order], encoded_parts)


def _blocks(
    batches: Batches, tokenize: Callable[[pa.Array], Tokens], block_bytes: int
) -> Iterator[_Block]:
    parts, buffered_bytes, block_index = [], 0, 0
    for batch in batches:
        row_sizes = byte_sizes(batch["text"]) + 64
        for row_slice in slices(row_sizes, min(SLICE_BYTES, block_bytes)):
            rows = batch["row"].take(np.arange(row_slice.start, row_slice.stop))
            parts.append(
                (
                    rows,
                    batch["counted"][row_slice].to_numpy(zero_copy_only=False),
                    tokenize(batch["text"][row_slice]),
                )
            )
            buffered_bytes += row_sizes[row_slice].sum() + rows.nbytes
            if buffered_bytes >= block_bytes:
                yield _Block.of(block_index, parts)
                parts = []
                buffered_bytes = 0
                block_index = block_index + 1
                release_memory()
    if parts:
        yield _Block.of(block_index, parts)


class WordBlocks:
    """Documents split into words by ``tokenize``. Only rows where ``counted`` is true contribute to word counts."""

    def __init__(
        self,
        documents: DataFrame,
        tokenize: Callable[[pa.Array], Tokens],
        counted: Column | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        non_text_cols = [
            documents[index]
            for index, name in enumerate(documents.columns)
            if name.lower() != "text"
        ]
        counted = F.lit(True) if counted is None else counted.eqNullSafe(True)
        row = F.struct(*non_text_cols or [F.lit(True).alias("text")]).alias("row")
        self._rows = ensure_deterministic(
            documents.select(
                row, as_valid_utf8("text").alias("text"), counted.alias("counted")
            )
        )
        self._blocks = lambda batches: _blocks(batches, tokenize, block_bytes)

    def words(self) -> DataFrame:
        """Return ``block``, ``code``, ``word`` and ``count`` for each distinct word in each block."""
        build_blocks = self._blocks

        def explode_words(batches: Batches) -> Iterator[Sequence]:
            for block in build_blocks(batches):
                yield np.full(len(block.words), block.name), np.arange(
                    len(block.words)
                ), block.words, block.counts

        return map_batches(
            self._rows,
            explode_words,
            "block bigint, code int, word string, count bigint",
        )

    @staticmethod
    def joined(words: DataFrame, values: DataFrame) -> list[DataFrame]:
        """Join ``words`` to ``values`` (one row per distinct ``word``), returning ``block``, ``code`` and ``value``.

        This join uses more disk than any other step, so it is split by hash into two halves for ``materialize_result``.
        """
        in_first_half = F.xxhash64("word") < 0
        return [
            lookup(words.filter(predicate), values.filter(predicate), "word").select(
                "block", "code", "value"
            )
            for predicate in (in_first_half, ~in_first_half)
        ]

    def reassembled(
        self,
        joined: DataFrame,
        combine: Callable[[pa.Array, np.ndarray], Sequence],
        result_schema: str,
    ) -> DataFrame:
        """Return the documents with their text replaced by the columns in ``result_schema``.

        ``combine`` receives the word values for a batch of documents, in token order, and the document offsets.
        """
        build_blocks = self._blocks
        row_field = self._rows.schema["row"]
        result_type = StructType.fromDDL(result_schema)
        empty_values = (
            joined.select("value").limit(0).toArrow()["value"].combine_chunks()
        )

        def encode_documents(batches: Batches) -> Iterator[Sequence]:
            for block in build_blocks(batches):
                for rows, codes, offsets in block.parts:
                    yield np.full(len(rows), block.name), pack_codes(
                        codes, offsets
                    ), rows

        def assemble(batches: Batches) -> Iterator[Sequence]:
            current_block_id, values = None, [empty_values]
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                for start, stop in pairwise(
                    [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
                ):
                    if block_ids[start] != current_block_id:
                        current_block_id = block_ids[start]
                        values = [empty_values]
                    documents_start = stop - batch["code"][start:stop].null_count
                    if documents_start > start:
                        values.append(
                            batch["value"][start:documents_start].cast(
                                empty_values.type
                            )
                        )
                    documents = batch[documents_start:stop]
                    for row_slice in slices(
                        byte_sizes(documents["codes"]), SLICE_BYTES // 4
                    ):
                        values = (
                            [pa.concat_arrays(values)] if len(values) > 1 else values
                        )
                        codes, offsets = unpack_codes(documents["codes"][row_slice])
                        if len(codes) and not len(values[0]):
                            raise RuntimeError(
                                "The documents changed between the two passes over them."
                            )
                        yield documents["row"][row_slice], *combine(
                            values[0].take(codes), offsets
                        )

        encoded = map_batches(
            self._rows,
            encode_documents,
            StructType.fromDDL("block bigint, codes binary").add(row_field),
        )
        # Blocks are few and large, so hash partitioning would cause skew. Route each to its source partition instead.
        source_partition = F.shiftright("block", _NUMBER_BITS + _CHECKSUM_BITS).cast(
            "int"
        )
        num_partitions = max(1, self._rows._jdf.rdd().getNumPartitions())
        colocated = encoded.unionByName(
            joined, allowMissingColumns=True
        ).repartitionById(num_partitions, source_partition)
        ordered = colocated.sortWithinPartitions(
            "block", F.col("code").asc_nulls_last()
        )
        assembled = map_batches(
            ordered, assemble, StructType([row_field, *result_type])
        )
        passthrough_cols = [
            name
            for name in row_field.dataType.names
            if name.lower() not in ("text", *result_type.names)
        ]
        return assembled.select(
            *[assembled["row"][name].alias(name) for name in passthrough_cols],
            *result_type.names,
        )
