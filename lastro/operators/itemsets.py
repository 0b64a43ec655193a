"""Exact frequent itemset mining, extending itemsets one item at a time by joining (basket, item) rows.

Baskets are never aggregated into a single row, and items are never collected to the driver. An itemset is
extended only in baskets where it and another itemset with the same prefix are both frequent (Zaki's Eclat).

Oversized baskets (``giant``) would still have quadratic cost, so they are counted with bitmasks. Each item
has one bit per oversized basket containing it. An itemset's mask is the AND of its items' masks, and the
bit count is added to its support. Oversized baskets are searched only for itemsets they could make frequent
on their own, so none is searched when there are fewer of them than the minimum support.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.numbers import zero_if_null
from lastro.operators.iteration import step
from lastro.operators.joins import TILE_SIDE, lookup, tiled_self_join
from lastro.session import run_concurrently
from lastro.sources.workspace import materialized

# Limited by the width of a bigint mask. Any further oversized baskets use the regular tiled search.
_MAX_LARGE_BASKETS = 63


class Baskets:
    """Deduplicated, materialized (basket, item) rows with summary statistics.

    ``count`` is the number of baskets, and ``item_supports`` has each ``item`` with its ``support``,
    the number of baskets that contain it.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_cols: list[str],
        item_col: str,
        giant_above: int = TILE_SIDE,
    ):
        self._basket = basket_cols
        self._rows = materialized(
            rows.select(*basket_cols, F.col(item_col).alias("item")).distinct()
        )
        self._sizes = self._rows.groupBy(*basket_cols).agg(F.count("*").alias("size"))
        (self.count, max_size), self.item_supports = run_concurrently(
            rows.sparkSession,
            self._sizes.agg(F.count("*"), zero_if_null(F.max("size"))).first,
            lambda: materialized(
                self._rows.groupBy("item").agg(F.count("*").alias("support"))
            ),
        )
        self._tile_side = giant_above if max_size > giant_above else None

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs found in at least ``min_support`` baskets, as ``items`` (ascending) and ``support``."""
        return self._frequent(
            self._extended(self._frequent_singles(min_support), min_support),
            min_support,
        )

    def frequent_sets(self, min_support: int) -> Iterator[DataFrame]:
        """Yield frequent itemsets by increasing size, starting at two, until no larger ones are possible."""
        occurrences = self._frequent_singles(min_support)
        for size in itertools.count(2):
            candidates = materialized(self._extended(occurrences, min_support))
            frequent, metrics = step(
                self._frequent(candidates, min_support), sets=F.count("*")
            )
            yield frequent
            # Apriori property: a frequent itemset at the next level needs size + 1 frequent subsets at this one.
            if metrics["sets"] <= size:
                return
            occurrences = lookup(candidates, frequent, "items", "left_semi")

    def _frequent_singles(self, min_support: int) -> DataFrame:
        """Return frequent item occurrences: basket keys, ``giant`` bit index if any, ``items`` and ``bits``."""
        df = lookup(
            self._rows,
            self.item_supports.filter(F.col("support") >= min_support),
            "item",
            "left_semi",
        )
        if self._tile_side:
            oversized = (
                self._sizes.filter(F.col("size") > self._tile_side)
                .orderBy(F.desc("size"))
                .limit(_MAX_LARGE_BASKETS)
            )
            by_size = oversized.agg(
                F.sort_array(F.collect_list(F.struct("size", *self._basket))).alias(
                    "all"
                )
            )
            bit_indexes = by_size.select(
                F.posexplode("all").alias("giant", "basket")
            ).select("giant", "basket.*")
            df = df.join(
                F.broadcast(materialized(bit_indexes.drop("size"))),
                self._basket,
                "left",
            )
            bitmasks = (
                df.filter(F.isnotnull("giant"))
                .groupBy("item")
                .agg(F.expr("bit_or(shiftleft(1L, giant)) AS bits"))
            )
            df = lookup(df, bitmasks, "item", "left").fillna({"bits": 0})
        else:
            df = df.selectExpr("*", "int(NULL) AS giant", "0L AS bits")
        return df.select(*self._basket, "giant", F.array("item").alias("items"), "bits")

    def _extended(self, occurrences: DataFrame, min_support: int) -> DataFrame:
        """Generate next-level candidates by joining a basket's itemsets that differ only in their last item."""
        # An itemset that is frequent in oversized baskets alone is found in the smallest one containing it.
        search_filter = (
            f"giant IS NULL OR bit_count(shiftright(bits, giant)) >= {min_support}"
        )
        itemsets = occurrences.filter(search_filter).select(
            *self._basket,
            F.expr("slice(items, 1, size(items) - 1)").alias("stem"),
            F.element_at("items", -1).alias("last"),
            "giant",
            "bits",
        )
        pairs = tiled_self_join(
            itemsets, [*self._basket, "stem"], "last", self._tile_side
        )
        candidates = pairs.select(
            *self._basket,
            "a.giant",
            F.concat("stem", F.array("a.last", "b.last")).alias("items"),
            F.expr("a.bits & b.bits").alias("bits"),
        )
        return candidates.filter(search_filter)

    @staticmethod
    def _frequent(occurrences: DataFrame, min_support: int) -> DataFrame:
        support = F.count_if(F.isnull("giant")) + F.bit_count(F.max("bits"))
        return (
            occurrences.groupBy("items")
            .agg(support.alias("support"))
            .filter(F.col("support") >= min_support)
        )
