"""Represent texts as dictionary-encoded tokens, so per-token work is vectorized in numpy and Arrow.

Python code iterates over at most the distinct tokens of a batch, never over individual occurrences.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"

# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = ASCII_WHITESPACE + b"\xc2\xe1\xe2\xe3"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_ONE, _MIX_TWO = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens. The tokens of text i are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def strings(self) -> np.ndarray:
        """Return the vocabulary as Python objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
        )[self.codes]

    def split_again(
        self, split: Callable[[str], list[str]], whole: str | None = None
    ) -> Tokens:
        """Replace each token with the zero or more subtokens that ``split`` returns for it.

        ``whole`` is an RE2 pattern for tokens that ``split`` would leave unchanged. Those bypass the Python call.
        """
        vocabulary_size = len(self.vocabulary)
        subtokens = []
        subtoken_offsets = [0]
        is_unsplit = (
            pc.match_substring_regex(self.vocabulary, f"^(?:{whole})$")
            if whole
            else pa.repeat(False, vocabulary_size)
        )
        for token in self.vocabulary.filter(pc.invert(is_unsplit)).to_numpy(
            zero_copy_only=False
        ):
            subtokens += split(token)
            subtoken_offsets.append(len(subtokens))
        unsplit_tokens = self.vocabulary.filter(is_unsplit)
        encoded = pa.concat_arrays(
            [pa.array(subtokens, pa.large_string()), unsplit_tokens]
        ).dictionary_encode()
        offsets = np.append(
            subtoken_offsets, len(subtokens) + 1 + np.arange(len(unsplit_tokens))
        )
        code_lists = pa.LargeListArray.from_arrays(offsets, encoded.indices)
        is_unsplit = is_unsplit.to_numpy(zero_copy_only=False)
        list_indices = (
            np.where(
                is_unsplit,
                len(subtoken_offsets) - 1 + is_unsplit.cumsum(),
                (~is_unsplit).cumsum(),
            )
            - 1
        )
        expanded = code_lists.take(list_indices[self.codes])
        return Tokens(
            encoded.dictionary,
            expanded.values.to_numpy(),
            expanded.offsets.to_numpy()[self.bounds],
        )

    def distinct(self) -> tuple[Tokens, np.ndarray]:
        """Return each text's distinct tokens and their frequencies within that text."""
        stride = max(len(self.vocabulary), 1)
        pair_keys, frequencies = np.unique(
            self.owners * stride + self.codes, return_counts=True
        )
        offsets = np.searchsorted(pair_keys, np.arange(len(self.bounds)) * stride)
        return Tokens(self.vocabulary, pair_keys % stride, offsets), frequencies


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _dictionary_encode(
    data: np.ndarray, token_starts: np.ndarray, text_offsets: np.ndarray
) -> Tokens:
    encoded = unflatten_bytes(
        data, np.append(token_starts, len(data)), pa.large_string()
    ).dictionary_encode()
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def build_byte_table(*byte_classes: bytes) -> bytes:
    """Build a lookup table for ``classify_bytes`` mapping each byte to its one-based class index, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, members in enumerate(byte_classes, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    )


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: pa.Array, delimiters: bytes = ASCII_WHITESPACE, marks: bytes = b""
) -> Tokens:
    """Split texts on the ASCII ``delimiters``. Each ASCII character in ``marks`` becomes a separate token."""
    data, offsets = flatten_bytes(texts)
    class_ids = classify_bytes(data, build_byte_table(marks, delimiters))
    is_token_byte = class_ids != 2
    follows_boundary = np.append(True, class_ids != 0)
    follows_boundary[offsets] = True
    is_token_start = is_token_byte & follows_boundary[:-1] | (class_ids == 1)
    return _dictionary_encode(
        data[is_token_byte],
        np.flatnonzero(is_token_start[is_token_byte]),
        np.flatnonzero(is_token_start).searchsorted(offsets),
    )


def split_case_folded(
    texts: pa.Array,
    split: Callable[[str], list[str]],
    marks: bytes = b"",
    inner: bytes = b"",
) -> Tokens:
    """Tokenize texts into lowercase alphanumeric words and the characters in ``marks``.

    Plain Latin text takes the vectorized path. Tokens containing other non-ASCII characters, or any character
    in ``inner``, fall back to ``split``.
    """
    delimiters = bytes(
        byte for byte in range(128) if not chr(byte).isalnum() and byte not in inner
    )
    return split_words(pc.ascii_lower(texts), delimiters, marks).split_again(
        split, whole="[0-9a-zà-öø-ÿ]+"
    )


def split_pretokens(texts: pa.Array) -> Tokens:
    """Pre-tokenize losslessly, splitting between an ASCII letter and non-letter ASCII, and before most single spaces."""
    data, offsets = flatten_bytes(texts)
    class_ids = classify_bytes(
        data, build_byte_table(_WHITESPACE_LEAD_BYTES, string.ascii_letters.encode())
    )
    is_token_start = np.zeros(len(data) + 1, bool)
    is_token_start[:-2] = (data[:-1] == ord(" ")) & (class_ids[1:] != 1)
    is_token_start[offsets - 1] = False
    is_token_start[1:-1] |= (
        (class_ids[:-1] == 2) & (class_ids[1:] != 2) & (data[1:] < 128)
    )
    is_token_start[offsets] = True
    token_starts = np.flatnonzero(is_token_start[:-1])
    return _dictionary_encode(data, token_starts, token_starts.searchsorted(offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so every output bit depends on all 64 input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_ONE
    hashes = (hashes ^ (hashes >> 27)) * _MIX_TWO
    return hashes ^ (hashes >> 31)


def ngram_hashes(
    hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (n, hashes) for n from 1 to ``max_length``, with a hash for each position that starts a full n-gram."""
    rolling_hashes = hashes
    for length in range(1, max_length + 1):
        yield length, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * _GOLDEN + hashes[length:]
