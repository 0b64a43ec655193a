"""Inventory analytics: stock coverage, stockout periods and stock movement reconciliation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import utc_midnight, shift_timestamp, utc_date
from lastro.functions.numbers import total
from lastro.operators.asof import total_until
from lastro.operators.sequences import (
    SkewCondition,
    following,
    last_known,
    previous,
    timeline,
)
from lastro.periods import QUARTER_END
from lastro.schemas import PRODUTOS
from lastro.silver.frames import Silver
from lastro.silver.history import history_for_sales
from lastro.sources.workspace import materialized

DEMAND_DAYS = 90
REORDER_DAYS = 30
STOCKOUT_LOOKBACK = timedelta(days=30)


def compute_stock_coverage(
    sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compare each product's stock with its daily demand over the 90 days through ``as_of``.

    Days without sales count as zero demand. They do not affect the sums used for the mean and
    standard deviation, so no gap filling is needed.
    """
    end = as_of + timedelta(days=1)
    sale_ts = F.col("data_transacao")
    demand = (
        sales.filter(
            (sale_ts >= utc_midnight(end - timedelta(days=DEMAND_DAYS)))
            & (sale_ts < utc_midnight(end))
        )
        .groupBy("id_produto", utc_date("data_transacao"))
        .agg(F.sum("quantidade").alias("units"))
        .groupBy("id_produto")
        .agg(F.sum("units").alias("vendido"), F.sum(F.pow("units", 2)).alias("squares"))
    )
    stock = F.col("quantidade_estoque")
    units_sold = F.col("vendido")
    stddev = (
        F.sqrt(
            F.greatest(
                DEMAND_DAYS * F.col("squares") - F.pow(units_sold, 2), F.lit(0.0)
            )
        )
        / DEMAND_DAYS
    )
    return (
        products.join(demand, "id_produto", "left")
        .fillna(0, ["vendido", "squares"])
        .select(
            "id_produto",
            stock,
            units_sold,
            (units_sold / DEMAND_DAYS).alias("demanda_media"),
            stddev.alias("demanda_desvio"),
            F.try_divide(stock, units_sold / DEMAND_DAYS).alias("dias_cobertura"),
            F.greatest(
                F.ceil(units_sold / (DEMAND_DAYS / REORDER_DAYS)) - stock, F.lit(0)
            ).alias("repor"),
            ((stock > 0) & (units_sold == 0)).alias("parado"),
        )
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return each product's days of supply, reorder quantity for 30 days and dead stock flag."""
    silver = Silver.at(spark, data_dir)
    return compute_stock_coverage(silver.sales, silver.produtos, as_of)


def _find_stockout_periods(
    product_versions: DataFrame, skewed: SkewCondition
) -> DataFrame:
    product_timeline = timeline(["id_produto"], ["carregado_em"], skewed)
    snapshots = product_versions.selectExpr(
        "id_produto", "carregado_em", "quantidade_estoque = 0 AS out"
    )
    with_lag_lead = product_timeline.scan(
        snapshots,
        was_out=previous("out"),
        stays_out=following("out"),
        next_load=following("carregado_em"),
    )
    stockout_start = F.expr("IF(was_out, NULL, carregado_em)")
    return (
        product_timeline.scan(
            with_lag_lead.filter("out"), opened=last_known(stockout_start)
        )
        .groupBy("id_produto", F.coalesce(stockout_start, "opened").alias("inicio"))
        .agg(
            F.expr("max(IF(stays_out, NULL, next_load))").alias("fim"),
            F.count("*").alias("cargas"),
        )
    )


def summarize_stockouts(
    sales: DataFrame, product_versions: DataFrame, skewed: SkewCondition = True
) -> DataFrame:
    """Return each period of consecutive zero-stock snapshots, with the units sold before and during it.

    Lookback windows can overlap, so a sale may count toward several stockouts. Each metric is therefore
    the difference between the product's cumulative units sold at two timestamps.
    """
    boundaries = {
        "run_up": shift_timestamp("inicio", -STOCKOUT_LOOKBACK),
        "start": F.col("inicio"),
        "end": F.coalesce("fim", utc_midnight(date.max)),
    }
    boundary_map = F.create_map(
        *[col for name, ts in boundaries.items() for col in (F.lit(name), ts)]
    )
    stockouts = materialized(_find_stockout_periods(product_versions, skewed))
    boundary_rows = stockouts.select(
        "*", F.explode(boundary_map).alias("reading", "time")
    )
    units_at = {
        name: total("quantidade", F.col("reading") == name) for name in boundaries
    }
    return (
        total_until(
            boundary_rows,
            "time",
            sales,
            "data_transacao",
            "id_produto",
            "quantidade",
            skewed,
        )
        .groupBy(stockouts.columns)
        .agg(
            (units_at["start"] - units_at["run_up"]).alias("vendido_antes"),
            (units_at["end"] - units_at["start"]).alias("vendido_durante"),
        )
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods, with demand during the stockout and in the preceding 30 days."""
    snapshots, skewed = history_for_sales(
        spark, data_dir, PRODUTOS, through="quantidade_estoque"
    )
    return summarize_stockouts(Silver.at(spark, data_dir).sales, snapshots, skewed)


def reconcile_stock_movements(
    sales: DataFrame, product_versions: DataFrame, skewed: SkewCondition = True
) -> DataFrame:
    """Reconcile opening and closing stock for each product with more than one snapshot.

    Any change between consecutive snapshots that sales do not explain is recorded as ``entradas`` if
    stock is higher than expected and as ``perdas`` if it is lower. A sale with the same timestamp as a
    snapshot is counted after that snapshot.
    """
    snapshots = product_versions.select(
        "id_produto", "carregado_em", F.col("quantidade_estoque").alias("stock")
    )
    running_totals = total_until(
        snapshots,
        "carregado_em",
        sales,
        "data_transacao",
        "id_produto",
        "quantidade",
        skewed,
    )
    units_sold = F.col("quantidade") - F.col("sold_before")
    discrepancy = F.col("stock") - F.col("stock_before") + units_sold
    return (
        timeline(["id_produto"], ["carregado_em"], skewed)
        .scan(
            running_totals,
            stock_before=previous("stock"),
            sold_before=previous("quantidade"),
        )
        .filter(F.isnotnull("stock_before"))
        .groupBy("id_produto")
        .agg(
            F.min_by("stock_before", "carregado_em").alias("estoque_inicial"),
            total(discrepancy, discrepancy > 0).alias("entradas"),
            F.sum(units_sold).alias("vendido"),
            total(-discrepancy, discrepancy < 0).alias("perdas"),
            F.max_by("stock", "carregado_em").alias("estoque_final"),
        )
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's stock with its sales to identify restocking and shrinkage."""
    snapshots, skewed = history_for_sales(
        spark, data_dir, PRODUTOS, through="quantidade_estoque"
    )
    return reconcile_stock_movements(
        Silver.at(spark, data_dir).sales, snapshots, skewed
    )
