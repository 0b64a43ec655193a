"""Jobs that modify existing lakehouse data: load rollback, personal data erasure and schema evolution.

``output`` is the lakehouse root. Missing tables are bootstrapped from the Bronze tables in ``data_dir``, which
are not modified. Each job can be rerun after an interruption to complete its work.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.bronze.documents import extract_bronze_rows, judge
from lastro.functions.dates import utc_date
from lastro.operators.frames import repartition_small_scan, union_by_name
from lastro.operators.joins import semi_join, lookup
from lastro.periods import BAD_EXPORT_DAYS, QUARTER_END
from lastro.plans.lakehouse import Lakehouse
from lastro.schemas import CLIENTES, DATE, ENTITIES, TEXT, TRANSACOES, Entity, schema_of
from lastro.session import map_concurrently
from lastro.silver.store import REMOVED, UPDATED, get_rollback_log
from lastro.sources.stores import BatchLog
from lastro.sources.tables import (
    save_promoted_columns,
    load_promoted_columns,
    read_bronze,
    read_landing,
)
from lastro.sources.workspace import materialized

REVERTED = "revertido"

INACTIVE_DAYS = 365

# Replacement values for PII columns. Required columns get a placeholder so that Silver keeps the customer.
_ERASURE_VALUES = {
    "nome": "removido",
    "email": "removido",
    "telefone": None,
    "endereco": None,
}

# Columns to add, as NAME=PATH, where PATH is a dotted key path in a landing record.
SALES_KEYS = ("canal=canal", "cupom=cupom.codigo")


def _read_all_bronze(lakehouse: Lakehouse, data_dir: str, entity: Entity) -> DataFrame:
    """Union the Bronze rows in ``data_dir`` with those in the lakehouse. The result may contain duplicates."""
    source_df = read_bronze(lakehouse.spark, data_dir, lakehouse.silver(entity).entity)
    return union_by_name([source_df, lakehouse.bronze.table(entity).read()]).select(
        source_df.columns
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = BAD_EXPORT_DAYS,
) -> DataFrame:
    """Permanently roll back the given UTC days' loads from Silver and report every id changed by a rollback.

    Bronze keeps the rows, but later refreshes and merges exclude them. Each id reverts to its latest remaining
    version ('revertido', or 'inalterado' if the values are identical), or is deleted ('removido').
    """
    lakehouse = Lakehouse.at(spark, output)
    silver_tables = map_concurrently(
        spark, lambda entity: lakehouse.starting_silver(data_dir, entity), ENTITIES
    )
    bronze_dfs = {
        entity: _read_all_bronze(lakehouse, data_dir, entity) for entity in ENTITIES
    }
    loads = union_by_name(df.select("carregado_em") for df in bronze_dfs.values())
    rollback_log = get_rollback_log(spark, lakehouse.silver_location)
    rollback_log.write(
        rollback_log.next_batch("retirada"),
        loads.filter(utc_date("carregado_em").isin(*days)).distinct(),
    )
    map_concurrently(
        spark, lambda silver: silver.roll_back(bronze_dfs[silver.entity]), silver_tables
    )

    # Merges only move a row to the same or a later load, so any other change comes from a rollback.
    is_rollback = F.expr(
        f"acao = '{REMOVED}' OR depois.carregado_em < antes.carregado_em"
    )
    changes = (
        silver.net_changes(only=is_rollback).withColumn(
            "tabela", F.lit(silver.entity.name)
        )
        for silver in silver_tables
    )
    return union_by_name(changes).selectExpr(
        "tabela",
        "id",
        f"IF(acao = '{UPDATED}', '{REVERTED}', acao) AS acao",
        "antes.carregado_em AS carga_retirada",
        "depois.carregado_em AS carga_restaurada",
    )


def get_last_activity(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each customer's latest sign-up or purchase date across all Bronze rows, including invalid ones."""
    signups = customers.selectExpr(
        "id_cliente", "data_cadastro AS day", "true AS is_customer"
    )
    purchases = transactions.select(
        "id_cliente", utc_date("data_transacao").alias("day")
    )
    by_customer = (
        union_by_name([signups, purchases])
        .filter("id_cliente IS NOT NULL")
        .groupBy("id_cliente")
    )
    latest_df = by_customer.agg(
        F.max("day").alias("ultima_atividade"),
        F.bool_or("is_customer").alias("is_customer"),
    )
    return latest_df.filter("is_customer").drop("is_customer")


def erase_customers(
    lakehouse: Lakehouse, customer_ids: DataFrame, erasure_date: date
) -> None:
    """Log the ids in ``bronze/apagados``, redact their PII in every Bronze version, and rebuild Silver.

    The rebuild also clears Silver's pending changes and change feed. Landing files and the quarantine are not modified.
    """
    table = lakehouse.bronze.table(CLIENTES)
    log = BatchLog(
        lakehouse.spark,
        f"{lakehouse.bronze.location}/apagados",
        schema_of(id_cliente=TEXT, data=DATE),
    )
    batch_id, customer_ids = log.next_batch("apagamento"), customer_ids.select(
        "id_cliente"
    )
    unlogged_ids = materialized(
        customer_ids.join(log.read(without=batch_id), "id_cliente", "left_anti")
    )
    log.write(batch_id, unlogged_ids.withColumn("data", F.lit(erasure_date)))

    redactions = {
        name: F.when(F.isnotnull(name), F.lit(value).cast(TEXT))
        for name, value in _ERASURE_VALUES.items()
    }

    def redact_pii(df: DataFrame) -> DataFrame:
        flagged_df = lookup(
            df, customer_ids.withColumn("goes", F.lit(True)), "id_cliente", "left"
        )
        return flagged_df.withColumns(
            {
                name: F.when(F.col("goes"), redacted).otherwise(F.col(name))
                for name, redacted in redactions.items()
            }
        )

    table.finish_amendment()
    unredacted_df = table.read_by_batch().filter(
        F.array(*redactions) != F.array(*redactions.values())
    )
    table.amend(semi_join(unredacted_df, customer_ids, "id_cliente"), redact_pii)
    lakehouse.update(CLIENTES, in_full=True)


def customer_data_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = QUARTER_END,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Erase the names and contact data of long-inactive customers from Bronze and Silver; return the Bronze rows.

    Ids and all other columns are preserved, so sales metrics are unaffected.
    """
    lakehouse = Lakehouse.at(spark, output)
    lakehouse.bronze.import_history(data_dir, [CLIENTES])
    lakehouse.starting_silver(data_dir, CLIENTES)
    table = lakehouse.bronze.table(CLIENTES)
    activity_df = get_last_activity(
        table.read(), _read_all_bronze(lakehouse, data_dir, TRANSACOES)
    )
    is_inactive = F.datediff(F.lit(as_of), "ultima_atividade") > inactive_days
    activity_df = materialized(activity_df.withColumn("apagado", is_inactive))
    erase_customers(lakehouse, activity_df.filter("apagado"), as_of)
    result_df = lookup(table.read(), activity_df, "id_cliente", "left").fillna(
        {"apagado": False}
    )
    return result_df.select(
        *CLIENTES.bronze_schema.names, "ultima_atividade", "apagado"
    )


def promote_keys(
    lakehouse: Lakehouse, entity: Entity, paths: dict[str, str], files: DataFrame
) -> None:
    """Promote JSON keys dropped at ingestion to nullable string columns in Bronze and Silver, for past and future loads.

    ``paths`` maps each column to its dotted path in a landing record. Existing rows are backfilled from the
    landing ``files``; rows whose source file no longer exists keep their current values.
    """
    spark = lakehouse.spark
    join_keys = ["arquivo", "carregado_em", "posicao"]
    current_entity = load_promoted_columns(spark, lakehouse.bronze.location, entity)
    new_columns = {
        name: path
        for name, path in paths.items()
        if (name, path) not in current_entity.promoted
    }
    reserved_names = *current_entity.silver_schema.names, *join_keys
    if invalid_names := [
        name
        for name in new_columns
        if name.lower() in reserved_names or not name.isidentifier()
    ]:
        raise ValueError(
            f"These names are taken or not allowed: {', '.join(invalid_names)}."
        )
    lakehouse.bronze.table(entity).finish_amendment()
    evolved_entity = current_entity.with_promoted(new_columns)
    for location in (lakehouse.bronze.location, lakehouse.silver_location):
        save_promoted_columns(spark, location, evolved_entity)

    table = lakehouse.bronze.table(entity)
    landed_df = extract_bronze_rows(
        judge(files, declared=[evolved_entity]), evolved_entity
    ).filter(F.coalesce(*paths).isNotNull())
    backfill_df = materialized(
        landed_df.select(*join_keys, F.struct(*paths).alias("landed"))
    )
    updates = {name: F.coalesce(f"landed.{name}", name) for name in paths}
    stale_df = lookup(table.read_by_batch(), backfill_df, join_keys).filter(
        F.array(*updates) != F.array(*updates.values())
    )
    table.amend(
        stale_df,
        lambda df: lookup(df, backfill_df, join_keys, "left").withColumns(updates),
    )
    lakehouse.update(entity, in_full=True)


def transacoes_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = SALES_KEYS,
) -> DataFrame:
    """Add the sales channel and coupon code to stored transactions, backfill them, and return the Silver rows.

    Each entry in ``columns`` has the form NAME=PATH, where PATH is a dotted key path in a landing record.
    """
    lakehouse = Lakehouse.at(spark, output)
    files = repartition_small_scan(read_landing(spark, data_dir))
    lakehouse.bronze.import_history(data_dir, [TRANSACOES])
    lakehouse.bronze.load(files)
    if not lakehouse.silver(TRANSACOES).exists():
        lakehouse.update(TRANSACOES)
    promote_keys(
        lakehouse, TRANSACOES, dict(column.split("=", 1) for column in columns), files
    )
    silver = lakehouse.silver(TRANSACOES)
    return silver.read().select(silver.entity.columns)
