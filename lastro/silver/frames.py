"""The three Silver tables as lazy DataFrames, read from storage or computed from Bronze."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lastro.functions.dates import utc_month
from lastro.schemas import CLIENTES, ENTITIES, PRODUTOS, TRANSACOES, Entity
from lastro.silver.rules import get_current_rows, filter_sales
from lastro.silver.store import SilverTable
from lastro.sources.tables import SILVER, read_bronze


@dataclass(frozen=True)
class Silver:
    spark: SparkSession
    location: str
    is_stored: bool

    @classmethod
    def from_bronze(cls, spark: SparkSession, location: str) -> Silver:
        """Compute Silver from Bronze as part of the query plan, without materializing it."""
        return cls(spark, location, is_stored=False)

    @classmethod
    def stored(cls, spark: SparkSession, location: str) -> Silver:
        """Read Silver as of the last refresh or merge, which avoids deduplicating in every analysis."""
        return cls(spark, location, is_stored=True)

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Silver:
        """Use stored Silver if ``data_dir`` is a lakehouse root that has it; otherwise compute it from Bronze."""
        location = f"{data_dir}/{SILVER}"
        if all(SilverTable(spark, location, entity).exists() for entity in ENTITIES):
            return cls.stored(spark, location)
        return cls.from_bronze(spark, data_dir)

    def table(self, entity: Entity, through: str | None = None) -> DataFrame:
        """Return the entity's table, optionally limited to the columns up to and including ``through``.

        Spark cannot prune the trailing Bronze columns itself because deduplication uses them as tiebreakers.
        """
        if self.is_stored:
            df = SilverTable(self.spark, self.location, entity).read()
        else:
            df = get_current_rows(
                read_bronze(self.spark, self.location, entity), entity, through
            )
        return df.selectExpr(
            *(entity.columns_through(through) if through else entity.silver_columns)
        )

    @property
    def clientes(self) -> DataFrame:
        return self.table(CLIENTES)

    @property
    def produtos(self) -> DataFrame:
        return self.table(PRODUTOS)

    @property
    def transacoes(self) -> DataFrame:
        return self.table(TRANSACOES)

    def by_month(self, through: str | None = None) -> DataFrame:
        """Return transactions with their UTC month in ``mes``, which enables partition pruning in stored Silver."""
        if not self.is_stored:
            return self.table(TRANSACOES, through).withColumn(
                "mes", utc_month("data_transacao")
            )
        columns = TRANSACOES.columns_through(through) if through else TRANSACOES.columns
        return (
            SilverTable(self.spark, self.location, TRANSACOES)
            .read_by_month()
            .select(*columns, "mes")
        )

    @property
    def catalog(self) -> DataFrame:
        """Each product's id, name, category and subcategory."""
        return self.table(PRODUTOS, through="subcategoria")

    @property
    def sales(self) -> DataFrame:
        """The completed transactions, without their payment method."""
        return filter_sales(self.table(TRANSACOES, through="status"))
