"""The Bronze, Silver and Gold layers under one root, and the batch jobs that build them in order."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.bronze.store import BronzeStore, LoadResult
from lastro.functions.numbers import total
from lastro.gold.catalog import GoldSchema
from lastro.operators.frames import repartition_small_scan
from lastro.operators.totals import ControlTotalCheck, control_totals
from lastro.periods import LANDING_END, QUARTER_END
from lastro.schemas import CLIENTES, ENTITIES, PRODUTOS, Entity
from lastro.session import map_concurrently, run_concurrently
from lastro.silver.refresh import refresh_all
from lastro.silver.store import SilverTable, silver_sql
from lastro.sources.catalog import ViewSchema
from lastro.sources.files import read_metadata_file, write_note
from lastro.sources.tables import BRONZE, GOLD, SILVER, read_bronze, read_landing
from lastro.sources.workspace import new_output_folder


def _control_total(entity: Entity) -> Column:
    if entity is CLIENTES:
        return F.count_distinct("id_cliente")
    return total("quantidade_estoque" if entity is PRODUTOS else "valor_total")


@dataclass(frozen=True)
class Lakehouse:
    """Bronze and Silver as directories under ``root``, and Gold as views over them.

    The layers are registered as the catalog schemas ``bronze``, ``silver`` and ``analytics``. A schema
    name ``prefix`` lets several lakehouses share one catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lakehouse:
        """Return the lakehouse at ``root`` or, if unset, a scratch one prefixed to avoid replacing production views."""
        return (
            cls(spark, root)
            if root
            else cls(spark, new_output_folder(spark, "lakehouse"), "ensaio_")
        )

    def folder(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    @property
    def bronze(self) -> BronzeStore:
        return BronzeStore(self.spark, self.folder(BRONZE))

    @property
    def silver_location(self) -> str:
        return self.folder(SILVER)

    def silver(self, entity: Entity) -> SilverTable:
        return SilverTable(self.spark, self.silver_location, entity)

    def starting_silver(self, data_dir: str, entity: Entity) -> SilverTable:
        """Return the Silver table, bootstrapping it from the Bronze data in ``data_dir`` if it does not exist."""
        silver = self.silver(entity)
        if not silver.exists():
            silver.refresh(read_bronze(self.spark, data_dir, silver.entity))
        return silver

    @property
    def gold(self) -> GoldSchema:
        return GoldSchema(self.spark, self.prefix + GOLD, self.folder(GOLD))

    def has_silver(self) -> bool:
        return all(self.silver(entity).exists() for entity in ENTITIES)

    def register(self, as_of: date | None = None) -> None:
        """Register all three layers in the catalog, so that SQL can query tables such as ``silver.clientes``."""
        if not self.has_silver():
            raise FileNotFoundError(
                f"There are no Silver tables in {self.silver_location}."
            )
        layers = {
            BRONZE: self.bronze.sql(),
            SILVER: silver_sql(self.spark, self.silver_location),
        }
        for layer, view_definitions in layers.items():
            ViewSchema(self.spark, self.prefix + layer, self.folder(layer)).define(
                view_definitions
            )
        self.publish(as_of)

    def publish(self, as_of: date | None = None) -> None:
        self.gold.publish(self.silver_location, as_of)

    def rebuild(self, as_of: date | None = None) -> None:
        """Fully refresh Silver from Bronze, then publish the views. Missing tables are created empty."""
        map_concurrently(
            self.spark, lambda entity: self.update(entity, in_full=True), ENTITIES
        )
        self.publish(as_of)

    def update(self, entity: Entity, in_full: bool = False) -> bool:
        """Sync a Silver table with Bronze, whichever job loaded it, and return whether a refresh or merge ran.

        If the table has a checkpoint, only later batches are merged. Without one, or with ``in_full``, the
        table is rebuilt. The checkpoint is written last, so an interrupted update is retried on the next run.
        """
        silver = self.silver(entity)
        bronze_table = self.bronze.table(entity)
        bronze_table.finish_amendment()
        checkpoint_path = f"{silver.path}/_changes/absorbed"
        progress = self.bronze.progress(entity)
        if in_full or not (
            silver.exists()
            and (checkpoint := read_metadata_file(self.spark, checkpoint_path))
        ):
            bronze_table.create()
            silver.refresh(
                bronze_table.read().select(silver.entity.bronze_schema.names)
            )
        elif batches := self.bronze.batches_with_rows(json.loads(checkpoint), progress):
            silver.merge(bronze_table.read_batch(*batches))
        else:
            return False
        write_note(self.spark, checkpoint_path, json.dumps(progress))
        return True

    def catch_up(self) -> bool:
        """Run ``update`` on all three tables and return whether any was updated."""
        return any(map_concurrently(self.spark, self.update, ENTITIES))

    def run(
        self, files: DataFrame, as_of: date | None = None, strict: bool = False
    ) -> LoadResult:
        """Load new landing files, then rebuild. A failed stage raises, and later stages do not run.

        The rebuild runs even if there are no new files, because an earlier run may have been interrupted
        between the two stages.
        """
        load_result = self.bronze.load(files, strict)
        self.rebuild(as_of)
        return load_result

    def compact(self) -> None:
        """Compact all pending merge changes into the Silver base tables."""
        map_concurrently(
            self.spark, lambda entity: self.silver(entity).table.compact(), ENTITIES
        )

    def report(self) -> DataFrame:
        """Return row counts and control totals for all six tables and six views, as currently stored."""
        table_checks = [
            ControlTotalCheck(
                layer, entity.name, get_table(entity).read, _control_total(entity)
            )
            for layer, get_table in ((BRONZE, self.bronze.table), (SILVER, self.silver))
            for entity in ENTITIES
        ]
        return control_totals(self.spark, table_checks + self.gold.checks())


def publish_gold_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = QUARTER_END,
) -> DataFrame:
    """Build Silver from the Bronze data in ``data_dir``, publish the six views and report control totals."""
    lakehouse = Lakehouse.at(spark, output)
    refresh_all(spark, data_dir, lakehouse.silver_location)
    lakehouse.publish(as_of)
    return lakehouse.gold.control_totals()


def landing_to_gold_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = LANDING_END,
) -> DataFrame:
    """Append the landing files to the Bronze history, rebuild Silver, publish Gold and report on each layer.

    Rejected files are recorded in the Bronze audit log and quarantined.
    """
    lakehouse = Lakehouse.at(spark, output)
    bronze = lakehouse.bronze
    files = repartition_small_scan(read_landing(spark, data_dir))
    run_concurrently(
        spark, lambda: bronze.import_history(data_dir), lambda: bronze.load(files)
    )
    lakehouse.rebuild(as_of)
    return lakehouse.report()
