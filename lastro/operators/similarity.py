"""An exact self-join on edit distance up to 2, without comparing all pairs.

Split the shorter of two strings into k segments. Two edits affect at most two segments, so the strings
match everywhere else. Each string is indexed by signatures: hashes of the text left after removing a
pair of segments. It probes the index with the same signatures, with the two gaps widened or
narrowed to allow for insertions and deletions. Only strings that share a signature are compared.

More segments leave more text in each signature, which reduces false positives but generates more signatures.
k therefore grows with the size of the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.joins import lookup
from lastro.sources.workspace import materialized

MAX_EDITS = 2

# Possible changes in the width of the two gaps, for a string of equal or greater length.
_WIDENINGS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS and first + second >= 0
]

_MIN_SEGMENTS = MAX_EDITS + 1


def _generate_signatures(
    df: DataFrame,
    blocking_keys: list[str],
    gap_deltas: list[tuple[int, int]],
    alias: str,
) -> DataFrame:
    def offset_sql(boundary: str) -> str:
        return f"int(({boundary}) * shorter DIV segments)"

    deltas_sql = ", ".join(f"struct({first}, {second})" for first, second in gap_deltas)
    prefix = f"left(text, {offset_sql('i')})"
    middle = f"substr(text, 1 + {offset_sql('i + 1')} + first, {offset_sql('j')} - {offset_sql('i + 1')})"
    suffix = f"substr(text, 1 + {offset_sql('j + 1')} + first + second)"
    return (
        df.selectExpr("*", "explode(sequence(0, segments - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, segments - 1)) AS j")
        .selectExpr("*", f"inline(array({deltas_sql})) AS (first, second)")
        .filter("j > i + 1 OR second = 0")
        .selectExpr("*", "length(text) - first - second AS shorter")
        .filter("shorter >= 0")
        .selectExpr(
            f"xxhash64(shorter, i, j, {prefix}, {middle}, {suffix}) AS remainder",
            *blocking_keys,
            f"text AS {alias}",
        )
    )


def find_similar_texts(
    df: DataFrame, blocking_keys: list[str], text_col: str, segments: int | None = None
) -> DataFrame:
    """Find all pairs of strings in the same block with a Levenshtein distance of 1 or 2.

    Returns the blocking keys, ``a``, ``b`` and ``edits``, with one row per pair. An edit inserts, deletes
    or replaces one code point. ``segments`` (at least 3) overrides the segment count derived from block size.
    """
    distinct_df = df.select(*blocking_keys, F.col(text_col).alias("text")).distinct()
    default_segments = F.greatest(
        F.lit(_MIN_SEGMENTS), F.ceil(F.log10(F.count("*")))
    ).cast("int")
    segment_counts = distinct_df.groupBy(*blocking_keys).agg(
        (F.lit(segments) if segments else default_segments).alias("segments")
    )
    texts_df = materialized(lookup(distinct_df, segment_counts, blocking_keys))

    index_df = _generate_signatures(texts_df, blocking_keys, [(0, 0)], "a")
    probe_df = _generate_signatures(texts_df, blocking_keys, _WIDENINGS, "b")
    return (
        probe_df.join(index_df.hint("merge"), ["remainder", *blocking_keys])
        .filter("length(a) < length(b) OR a < b")
        .select(
            *blocking_keys, "a", "b", F.levenshtein("a", "b", MAX_EDITS).alias("edits")
        )
        .filter("edits > 0")
        .distinct()
    )
