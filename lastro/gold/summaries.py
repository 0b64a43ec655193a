"""Sales summary tables, incrementally updated for late-arriving rows, corrections and cancellations in Silver.

Only the groups affected by a change are recomputed. Counts and sums can be updated from the change feed
alone. Silver is rescanned only for aggregates that subtraction cannot reverse: distinct counts and maxima.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.functions.dates import utc_date
from lastro.functions.labels import value_segment
from lastro.gold.views import build_view
from lastro.operators.frames import union_by_name
from lastro.operators.iteration import step
from lastro.operators.joins import semi_join
from lastro.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP, schema_of
from lastro.silver.rules import filter_sales
from lastro.silver.store import UNCHANGED, TableVersion, SilverTable, get_change_images
from lastro.sources import files
from lastro.sources.stores import Partitioning, partition_by_period
from lastro.sources.upserts import KeyedTable
from lastro.sources.workspace import materialized, saved

_SIGNS = {"antes": -1, "depois": 1}


class SalesSummary(ABC):
    """An aggregate table with one row per group of sales, kept in sync with the Silver transactions table."""

    name: str
    key: str
    schema: StructType

    def __init__(self, silver: SilverTable, location: str):
        self.silver = silver
        self.table = KeyedTable(
            silver.spark,
            f"{location}/{self.name}",
            self.schema,
            [self.key],
            self.partitioning(),
        )

    @abstractmethod
    def partitioning(self) -> Partitioning:
        """Return the partitioning scheme of the summary table."""

    @abstractmethod
    def summarize(self, transactions: DataFrame) -> DataFrame:
        """Aggregate transactions into summary rows."""

    @abstractmethod
    def restated(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return updated rows for groups affected by Silver's net changes, and keys covering all now-empty groups."""

    def read(self) -> DataFrame:
        return self.table.read()

    def absorb(self, bronze: DataFrame) -> None:
        """Merge new Bronze transactions into Silver and bring the summary up to date."""
        self.silver.merge(bronze)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all Silver changes since the last checkpoint, regardless of which writer made them.

        Updated rows are staged, the Silver version is checkpointed as pending, and only then are the rows upserted.
        An interrupted run is therefore either retried or resumed, and no change is counted twice.
        """
        checkpoint_version = self._settled_position()
        current_version = self.silver.position()
        if (
            checkpoint_version is None
            or checkpoint_version.refresh != current_version.refresh
        ):
            self.table.overwrite(self.summarize(self.silver.read()))
            self._note(current_version, is_applied=True)
        elif checkpoint_version != current_version:
            upserts, delete_keys = self.restated(
                self.silver.net_changes(after_merges=checkpoint_version.merges)
            )
            saved(
                union_by_name(
                    [upserts, delete_keys.selectExpr(self.key, "true AS gone")]
                ),
                f"{self.table.path}/_restated/rows",
            )
            self._note(current_version, is_applied=False)
            self._settled_position()

    def _note(self, version: TableVersion, is_applied: bool) -> None:
        files.write_note(
            self.silver.spark,
            f"{self.table.path}/_position",
            json.dumps([*version, is_applied]),
        )

    def _settled_position(self) -> TableVersion | None:
        """Apply any pending staged rows and return the checkpointed Silver version, or None if there is none."""
        if not (
            checkpoint := files.read_metadata_file(
                self.silver.spark, f"{self.table.path}/_position"
            )
        ):
            return None
        *version, is_applied = json.loads(checkpoint)
        if not is_applied:
            staged = self.silver.spark.read.parquet(f"{self.table.path}/_restated/rows")
            self.table.upsert(
                staged.filter("gone IS NULL"), dropping=staged.filter("gone")
            )
            self._note(TableVersion(*version), is_applied=True)
        return TableVersion(*version)


class DailySales(SalesSummary):
    """The ``vendas_diarias`` view materialized as a table. Recomputing a day reads only its Silver partition."""

    name = "vendas_diarias"
    key = "data_venda"
    schema = schema_of(
        data_venda=DATE,
        total_transacoes=BIGINT,
        clientes_unicos=BIGINT,
        receita_total=DOUBLE,
        itens_totais_vendidos=BIGINT,
        valor_medio_transacao=DOUBLE,
    )

    def partitioning(self) -> Partitioning:
        return partition_by_period(F.col("data_venda"), "year")

    def summarize(self, transactions: DataFrame) -> DataFrame:
        return build_view("vendas_diarias", transacoes=transactions)

    def restated(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        changed_sales = filter_sales(get_change_images(changes))
        sale_date = utc_date("data_transacao")
        source = self.silver.table
        affected_dates = materialized(
            changed_sales.select(sale_date.alias(self.key)).distinct()
        )
        candidates = source.read(source.settled.periods_of(changed_sales)).withColumn(
            self.key, sale_date
        )
        return (
            self.summarize(semi_join(candidates, affected_dates, self.key)),
            affected_dates,
        )


class CustomerValue(SalesSummary):
    """Lifetime value and segment of every buyer, including those missing from the customer table.

    Partitioned by month of last purchase, which separates active buyers from inactive ones
    whose partitions rarely need rewriting.
    """

    name = "valor_clientes"
    key = "id_cliente"
    schema = schema_of(
        id_cliente=TEXT,
        numero_transacoes=BIGINT,
        valor_vida=DOUBLE,
        ultima_compra=TIMESTAMP,
        segmento_valor_cliente=TEXT,
    )

    def partitioning(self) -> Partitioning:
        return partition_by_period(utc_date("ultima_compra"), "month")

    def summarize(self, transactions: DataFrame) -> DataFrame:
        totals = (
            filter_sales(transactions)
            .groupBy(self.key)
            .agg(
                F.count("*").alias("numero_transacoes"),
                F.sum("valor_total").alias("valor_vida"),
                F.max("data_transacao").alias("ultima_compra"),
            )
        )
        return totals.withColumn(
            "segmento_valor_cliente", value_segment("numero_transacoes")
        )

    def restated(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Update each buyer's totals by adding after-images and subtracting before-images of changed sales.

        A buyer is recomputed from Silver only if their latest sale was retracted with no equally recent or newer
        sale added, or if so much value was retracted that floating-point error would dominate the remainder.
        """
        changed = changes.filter(F.col("acao") != UNCHANGED)
        signed_images = union_by_name(
            changed.selectExpr(f"{image}.*", f"{sign} AS sign")
            for image, sign in _SIGNS.items()
        )
        deltas = materialized(
            filter_sales(signed_images)
            .groupBy(self.key)
            .agg(
                F.sum("sign").alias("sales"),
                F.expr("sum(sign * valor_total) AS value"),
                F.expr("max(data_transacao) FILTER (WHERE sign > 0) AS latest_in"),
                F.expr("max(data_transacao) FILTER (WHERE sign < 0) AS latest_out"),
            )
        )
        latest_retracted = (
            "latest_out = ultima_compra AND (latest_in >= ultima_compra) IS NOT TRUE"
        )
        updated = deltas.join(self.table.matching(deltas), self.key, "left").selectExpr(
            self.key,
            "nvl(numero_transacoes, 0) + sales AS numero_transacoes",
            "nvl(valor_vida, 0) + value AS valor_vida",
            "greatest(ultima_compra, latest_in) AS ultima_compra",
            f"(numero_transacoes + sales > 0 AND ({latest_retracted} OR value < -0.999 * valor_vida)) IS TRUE AS unsure",
        )
        updated, metrics = step(updated, unsure=F.count_if("unsure"))
        upserts = updated.filter("numero_transacoes > 0 AND NOT unsure").drop("unsure")
        upserts = upserts.withColumn(
            "segmento_valor_cliente", value_segment("numero_transacoes")
        )
        if metrics["unsure"]:
            upserts = union_by_name(
                [
                    upserts,
                    self.summarize(
                        semi_join(
                            self.silver.read(), updated.filter("unsure"), self.key
                        )
                    ),
                ]
            )
        return upserts, updated.filter("numero_transacoes = 0")
