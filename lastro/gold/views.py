"""The six analytic views.

Each is defined in Spark SQL so that one definition serves both as a DataFrame and as a catalog view.
``{clientes}``, ``{produtos}`` and ``{transacoes}`` are placeholders for the Silver tables, and ``:as_of``
for the reference date. The transactions table includes the month column ``mes``.

Sales are pre-aggregated by customer or product before joining the dimension. This reduces skewed keys,
such as best sellers or resellers, to one row before the shuffle and makes each such join one-to-one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.functions.dates import utc_date_sql
from lastro.functions.labels import STOCK_LEVELS, VALUE_SEGMENTS, label_sql
from lastro.periods import QUARTER_END
from lastro.schemas import CLIENTES, PRODUTOS
from lastro.silver.frames import Silver
from lastro.silver.rules import COMPLETED

_SALES = f"(SELECT * FROM {{transacoes}} WHERE status = '{COMPLETED}')"

_CUSTOMERS_WITH_PURCHASES = f"""
    {{clientes}} LEFT JOIN (
        SELECT id_cliente, count(*) AS compras, sum(valor_total) AS gasto,
               min(data_transacao) AS primeira, max(data_transacao) AS ultima
        FROM {_SALES} GROUP BY id_cliente
    ) USING (id_cliente)
"""

_CUSTOMER_SUMMARY = f"""
    SELECT id_cliente, nome, email, cidade, estado, segmento_cliente, data_cadastro,
           nvl(compras, 0) AS total_transacoes, nvl(gasto, 0) AS valor_total_gasto,
           gasto / compras AS valor_medio_transacao, ultima AS ultima_transacao, primeira AS primeira_transacao
    FROM {_CUSTOMERS_WITH_PURCHASES}
"""

_LIFETIME_VALUE = f"""
    SELECT id_cliente, nome, segmento_cliente, data_cadastro,
           nvl(compras, 0) AS numero_transacoes, nvl(gasto, 0) AS valor_vida,
           gasto / compras AS valor_medio_pedido, ultima AS ultima_compra,
           bigint(datediff(:as_of, data_cadastro)) AS dias_desde_cadastro,
           bigint(datediff(:as_of, {utc_date_sql("ultima")})) AS dias_desde_ultima_compra,
           {label_sql("nvl(compras, 0)", VALUE_SEGMENTS)} AS segmento_valor_cliente
    FROM {_CUSTOMERS_WITH_PURCHASES}
"""

_PRODUCT_PERFORMANCE = f"""
    SELECT id_produto, nome, categoria, subcategoria, preco, custo, margem_lucro, quantidade_estoque, fornecedor,
           nvl(vendas, 0) AS total_vendas, nvl(unidades, 0) AS quantidade_vendida, nvl(receita, 0) AS receita_total,
           preco_medio_vendido, ultima_venda
    FROM {{produtos}} LEFT JOIN (
        SELECT id_produto, count(*) AS vendas, sum(quantidade) AS unidades, sum(valor_total) AS receita,
               avg(preco_unitario) AS preco_medio_vendido, max(data_transacao) AS ultima_venda
        FROM {_SALES} GROUP BY id_produto
    ) USING (id_produto)
"""

# On persisted Silver, the month filter prunes partitions and the timestamp filter skips row groups. There is no upper bound.
_STOCK_STATUS = f"""
    SELECT id_produto, nome, categoria, quantidade_estoque, fornecedor,
           {label_sql("quantidade_estoque", STOCK_LEVELS)} AS status_estoque,
           nvl(unidades, 0) AS vendido_ultimos_30_dias
    FROM {{produtos}} LEFT JOIN (
        SELECT id_produto, sum(quantidade) AS unidades
        FROM {_SALES}
        WHERE mes >= trunc(date_sub(:as_of, 30), 'month')
          AND data_transacao >= timestamp_seconds(86400L * (unix_date(:as_of) - 30))
        GROUP BY id_produto
    ) USING (id_produto)
"""

# Counting distinct buyers requires unaggregated sales. The hash in the join condition lets adaptive query
# execution split partitions skewed by a best seller, as in ``lastro.operators.joins.lookup``.
_SALES_BY_CATEGORY = f"""
    SELECT categoria, subcategoria, count(*) AS total_transacoes, sum(quantidade) AS quantidade_total_vendida,
           sum(valor_total) AS receita_total, sum(valor_total) / count(*) AS valor_medio_transacao,
           count(DISTINCT id_cliente) AS clientes_unicos
    FROM {_SALES} AS venda JOIN {{produtos}} AS produto
      ON hash(venda.id_produto) = hash(produto.id_produto) AND venda.id_produto = produto.id_produto
    GROUP BY ALL
"""

_DAILY_SALES = f"""
    SELECT {utc_date_sql("data_transacao")} AS data_venda, count(*) AS total_transacoes,
           count(DISTINCT id_cliente) AS clientes_unicos, sum(valor_total) AS receita_total,
           sum(quantidade) AS itens_totais_vendidos, sum(valor_total) / count(*) AS valor_medio_transacao
    FROM {_SALES}
    GROUP BY ALL
"""

VIEWS = {
    "resumo_clientes": _CUSTOMER_SUMMARY,
    "performance_produtos": _PRODUCT_PERFORMANCE,
    "vendas_por_categoria": _SALES_BY_CATEGORY,
    "vendas_diarias": _DAILY_SALES,
    "valor_vida_cliente": _LIFETIME_VALUE,
    "status_inventario": _STOCK_STATUS,
}


def render_view_sql(name: str, as_of: date | None = None) -> str:
    """Return the view's SQL with ``as_of`` substituted, defaulting to the current UTC date at query time."""
    as_of_sql = (
        f"DATE '{as_of:%Y-%m-%d}'" if as_of else utc_date_sql("current_timestamp()")
    )
    return VIEWS[name].replace(":as_of", as_of_sql)


def build_view(name: str, as_of: date | None = None, **tables: DataFrame) -> DataFrame:
    """Build the view as a lazy DataFrame over the given Silver DataFrames, passed by table name."""
    return tables["transacoes"].sparkSession.sql(render_view_sql(name, as_of), **tables)


def view(name: str, silver: Silver, as_of: date | None = None) -> DataFrame:
    """Build the view as a lazy DataFrame, loading only the Silver tables it references."""
    dimensions = [
        entity for entity in (CLIENTES, PRODUTOS) if f"{{{entity.name}}}" in VIEWS[name]
    ]
    tables = {entity.name: silver.table(entity) for entity in dimensions}
    return build_view(
        name, as_of, transacoes=silver.by_month(through="status"), **tables
    )


def resumo_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase count, total and average spend, and first and last purchase."""
    return view("resumo_clientes", Silver.at(spark, data_dir))


def performance_produtos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's margin, stock, sales count, units sold, revenue, average price and last sale."""
    return view("performance_produtos", Silver.at(spark, data_dir))


def vendas_por_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units, revenue and distinct buyers by category and subcategory for known products."""
    return view("vendas_por_categoria", Silver.at(spark, data_dir))


def vendas_diarias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, distinct buyers, revenue and units for each UTC day with at least one sale."""
    return view("vendas_diarias", Silver.at(spark, data_dir))


def valor_vida_cliente(
    spark: SparkSession, data_dir: str, as_of: date | None = QUARTER_END
) -> DataFrame:
    """Return each customer's lifetime value, tenure, days since last purchase and value segment."""
    return view("valor_vida_cliente", Silver.at(spark, data_dir), as_of)


def status_inventario(
    spark: SparkSession, data_dir: str, as_of: date | None = QUARTER_END
) -> DataFrame:
    """Return each product's stock, stock level and units sold since 30 days before ``as_of``."""
    return view("status_inventario", Silver.at(spark, data_dir), as_of)
