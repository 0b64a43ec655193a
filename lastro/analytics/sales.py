"""Revenue over time and across categories, states and loyalty levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import utc_date, utc_month
from lastro.functions.numbers import round_to_cents, total
from lastro.operators.asof import as_of_join
from lastro.operators.joins import lookup
from lastro.operators.sequences import SkewCondition
from lastro.operators.series import period_window, fill_missing_periods
from lastro.schemas import CLIENTES, PRODUTOS
from lastro.silver.frames import Silver
from lastro.silver.history import history_for_sales


def sale_month() -> Column:
    return utc_month("data_transacao").alias("mes")


def with_category(df: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Add each product's ``categoria``. Rows with no matching product are dropped unless ``how`` is 'left'."""
    return lookup(df, products.select("id_produto", "categoria"), "id_produto", how)


def cube(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a sales cube by month, category and state; ``nivel`` is the grouping id (bits 4, 2, 1 respectively).

    Each buyer has one state, so exact buyer counts are additive across states. One row per buyer is flagged for
    each month and category subtotal, which avoids both expanding buyer-level rows and running a distinct count.
    """

    def is_first_in_group(dimension: str) -> Column:
        return F.rank().over(buyer_window.orderBy(dimension)) == F.row_number().over(
            buyer_window.orderBy(dimension)
        )

    buyer_window = Window.partitionBy("id_cliente")
    dimensions = ["mes", "categoria", "estado"]
    sums = [F.sum(name).alias(name) for name in ("vendas", "quantidade", "receita")]
    distinct_buyer_flags = {
        "buyers_0": F.lit(True),
        "buyers_2": is_first_in_group("mes"),
        "buyers_4": is_first_in_group("categoria"),
        "buyers_6": F.row_number().over(buyer_window.orderBy("mes")) == 1,
    }
    base_aggregates = (
        with_category(sales.withColumn("mes", sale_month()), products, "left")
        .withColumns({"vendas": F.lit(1), "receita": F.col("valor_total")})
        .groupBy("id_cliente", "mes", "categoria")
        .agg(*sums)
        .withColumns(distinct_buyer_flags)
        .join(customers.select("id_cliente", "estado"), "id_cliente", "left")
        .groupBy(dimensions)
        .agg(*sums, *[F.count_if(name).alias(name) for name in distinct_buyer_flags])
    )
    totals = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("nivel"),
        *sums,
        F.array(*map(F.sum, distinct_buyer_flags)).alias("buyers"),
    )
    buyer_count = F.expr("buyers[shiftright(nivel, 1)] AS clientes_unicos")
    return totals.select(
        "nivel", *dimensions, "vendas", "quantidade", "receita", buyer_count
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and exact distinct buyer counts by month, category and state, with all subtotals."""
    silver = Silver.at(spark, data_dir)
    return cube(silver.sales, silver.catalog, silver.table(CLIENTES, through="estado"))


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute revenue for every day from first to last sale. A moving average is null until its window is full."""
    daily = sales.groupBy(utc_date("data_transacao").alias("data_venda")).agg(
        F.sum("valor_total").alias("receita")
    )
    date_window = period_window("data_venda")

    def moving_average(num_days: int) -> Column:
        rolling_window = date_window.rowsBetween(1 - num_days, 0)
        return F.when(
            F.count("*").over(rolling_window) == num_days,
            F.avg("receita").over(rolling_window),
        )

    return fill_missing_periods(daily, "data_venda").withColumns(
        {
            "media_7_dias": moving_average(7),
            "media_30_dias": moving_average(30),
            "acumulado_ano": F.sum("receita").over(
                date_window.partitionBy(F.year("data_venda"))
            ),
            "receita_364_dias_antes": F.lag("receita", 364).over(date_window),
        }
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with moving averages, YTD total and revenue on the same weekday a year ago."""
    return compute_revenue_trend(Silver.at(spark, data_dir).sales)


def compute_category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category. A growth ratio is null if the comparison month had no sales."""
    per_product = sales.groupBy("id_produto", sale_month()).agg(
        F.sum("valor_total").alias("receita")
    )
    monthly = (
        with_category(per_product, products)
        .groupBy("categoria", "mes")
        .agg(F.sum("receita").alias("receita"))
    )
    category_window = Window.partitionBy("categoria").orderBy(
        F.year("mes") * 12 + F.month("mes")
    )
    comparison_windows = {
        "participacao": Window.partitionBy("mes"),
        "razao_mes_anterior": category_window.rangeBetween(-1, -1),
        "razao_ano_anterior": category_window.rangeBetween(-12, -12),
    }
    return monthly.withColumns(
        {
            name: F.col("receita") / F.sum("receita").over(window)
            for name, window in comparison_windows.items()
        }
    )


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue, revenue share, and month-over-month and year-over-year ratios."""
    silver = Silver.at(spark, data_dir)
    return compute_category_growth(silver.sales, silver.catalog)


def compute_gross_profit(
    sales: DataFrame, product_versions: DataFrame, skewed: SkewCondition = True
) -> DataFrame:
    """Compute gross profit using the product version as of each sale. Sales with no prior version have no category."""
    enriched = as_of_join(
        sales.select("id_produto", "data_transacao", "quantidade", "valor_total"),
        "data_transacao",
        product_versions.select(
            "id_produto", "carregado_em", "categoria", "preco", "custo"
        ),
        "carregado_em",
        "id_produto",
        skewed,
    )
    return enriched.groupBy(sale_month(), "categoria").agg(
        F.count("*").alias("vendas"),
        F.sum("valor_total").alias("receita"),
        total(F.col("quantidade") * F.col("preco")).alias("valor_de_tabela"),
        F.count_if(F.isnull("custo")).alias("vendas_sem_custo"),
        total(F.col("quantidade") * F.col("custo")).alias("custo_total"),
        round_to_cents("nvl(sum(valor_total - quantidade * custo), 0)").alias(
            "lucro_bruto"
        ),
    )


def gross_profit_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross profit and list value per category, using the cost and price in effect at each sale."""
    snapshots, skewed = history_for_sales(spark, data_dir, PRODUTOS, through="custo")
    return compute_gross_profit(Silver.at(spark, data_dir).sales, snapshots, skewed)


def aggregate_sales_by_level(
    sales: DataFrame, customer_versions: DataFrame, skewed: SkewCondition = True
) -> DataFrame:
    """Aggregate sales by loyalty level as of each sale. The level is null if there is no prior customer version."""
    enriched = as_of_join(
        sales.select("id_cliente", "data_transacao", "valor_total"),
        "data_transacao",
        customer_versions.select("id_cliente", "carregado_em", "segmento_cliente"),
        "carregado_em",
        "id_cliente",
        skewed,
    )
    return enriched.groupBy(sale_month(), "segmento_cliente").agg(
        F.count("*").alias("vendas"),
        F.sum("valor_total").alias("receita"),
        F.count_distinct("id_cliente").alias("clientes_unicos"),
    )


def loyalty_level_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the buyer's loyalty level at the time of sale rather than their current level."""
    history, skewed = history_for_sales(spark, data_dir, CLIENTES)
    return aggregate_sales_by_level(Silver.at(spark, data_dir).sales, history, skewed)
