"""Joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.frames import is_small
from lastro.sources.workspace import materialized

TILE_SIDE = 512

# The Bloom filter stores one row of two bigints for every few keys, for a false positive rate under 1%.
# Its row count is capped regardless of the number of keys.
_KEYS_PER_WORD = 4
_FILTER_WORDS = 2**21


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that has at most one row per key.

    Spark broadcasts the dimension if its size is under the session's threshold. Otherwise adaptive query
    execution splits skewed partitions across tasks, but only when the join introduces both of its
    shuffles. It skips this if a side is already partitioned by the key, or if a downstream operator relies
    on that partitioning. Adding the key's hash to the join keys gives the join a distinct partitioning.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.expr(f"hash({', '.join(keys)})")
    joined = facts.withColumn("_route", key_hash).join(
        dimension.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def _build_bloom_filter(keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter over the keys and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = (
        f"pmod({key_hash}, {min(_FILTER_WORDS, keys_df.count() // _KEYS_PER_WORD + 1)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = keys_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bitmask})").alias("_bits")
    )
    return F.broadcast(bloom_filter), F.expr(
        f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"
    )


def semi_join(table: DataFrame, batch: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows of a large table whose keys occur in a much smaller batch, without a full table shuffle.

    Spark broadcasts the keys of a small batch. For a larger batch, a bounded-size Bloom filter
    prefilters the table, and only the rows that pass it are shuffled for the exact join.
    """
    keys = [on] if isinstance(on, str) else on
    batch_keys = batch.select(keys)
    if not is_small(batch_keys):
        table = table.join(*_build_bloom_filter(batch_keys), "left_semi")
    return lookup(table, batch_keys, keys, "left_semi")


def anti_join(table: DataFrame, batch: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, also without a full table shuffle.

    If the batch is too large to broadcast, the table is scanned twice: once for rows the Bloom filter
    rules out as matches, and once for the few possible matches that need an exact join.
    """
    keys = [on] if isinstance(on, str) else on
    batch_keys = batch.select(keys)
    if is_small(batch_keys):
        return lookup(table, batch_keys, keys, "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(batch_keys)
    candidates, unmatched = (
        table.join(bloom_filter, might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return lookup(candidates, batch_keys, keys, "left_anti").unionByName(unmatched)


def tiled_self_join(
    members: DataFrame, group: list[str], member_col: str, side: int | None = TILE_SIDE
) -> DataFrame:
    """Pair distinct members of each group as structs ``a`` and ``b``, where ``a`` has the smaller ``member_col``.

    Use this for inherently pairwise results, after pruning members that cannot contribute.
    A large group's Cartesian product is split into tiles of about ``side`` by ``side``, each
    with its own join key, to spread it across tasks. Pass None to disable tiling only if all
    groups have been measured and are small.
    """
    payload = F.struct(*[name for name in members.columns if name not in group])
    if side is None:
        tile_keys = []
        left, right = (members.select(*group, payload.alias(name)) for name in "ab")
    else:
        tile_keys = ["_row", "_column"]
        group_sizes = (
            members.groupBy(*group).agg(F.count("*").alias("_size")).filter("_size > 1")
        )
        with_sizes = lookup(members, group_sizes, group)
        num_salts = F.ceil(F.col("_size") / side).cast("int")
        salt = F.pmod(F.hash(member_col), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        left = with_sizes.select(
            *group, salt.alias("_row"), all_salts.alias("_column"), payload.alias("a")
        )
        right = with_sizes.select(
            *group, all_salts.alias("_row"), salt.alias("_column"), payload.alias("b")
        )
    pairs = left.join(right.hint("merge"), [*group, *tile_keys])
    return pairs.filter(F.col("a")[member_col] < F.col("b")[member_col]).drop(
        *tile_keys
    )


def expand_matches(
    matches: DataFrame,
    members: DataFrame,
    group: list[str],
    label: str,
    member_col: str,
) -> DataFrame:
    """Expand each match of labels ``a`` and ``b`` into all pairs of members with those labels, as structs.

    Like ``tiled_self_join``, this splits the pairs of two frequent labels into tiles to spread them across tasks.
    """
    keys = [*group, label]
    payload = F.struct(*[name for name in members.columns if name not in keys])
    salt_counts = members.groupBy(keys).agg(
        F.ceil(F.count("*") / TILE_SIDE).cast("int").alias("bands")
    )
    for side in "ab":
        matches = lookup(
            matches, salt_counts.toDF(*group, side, f"_bands_{side}"), [*group, side]
        )
    matches = materialized(matches)

    def build_salted_side(side: str, other_side: str, pairs: DataFrame) -> DataFrame:
        side_members = members.select(
            *group, F.col(label).alias(side), payload.alias(f"_member_{side}")
        )
        salt = F.pmod(
            F.hash(F.col(f"_member_{side}")[member_col]), f"_bands_{side}"
        ).alias(f"_band_{side}")
        all_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"_bands_{other_side}") - 1)
        ).alias(f"_band_{other_side}")
        return (
            pairs.join(side_members, [*group, side])
            .select("*", salt, all_salts)
            .drop("_bands_a", "_bands_b")
        )

    join_keys = [*group, "a", "b", "_band_a", "_band_b"]
    right = build_salted_side(
        "b", "a", matches.select(*group, "a", "b", "_bands_a", "_bands_b")
    )
    paired = (
        build_salted_side("a", "b", matches)
        .join(right.hint("merge"), join_keys)
        .drop(*join_keys[len(group) :])
    )
    return paired.withColumnsRenamed({"_member_a": "a", "_member_b": "b"})
