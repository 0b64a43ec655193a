"""Bronze-to-Silver rules: normalize text, drop invalid rows and keep the latest row per id.

Validation runs before deduplication, so a newer invalid row never supersedes an older valid
one. All Silver reports, merges and streams use the rules defined here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.numbers import cents_sql
from lastro.functions.text import trim_sql
from lastro.operators.frames import first_per_group, is_small
from lastro.operators.sequences import SkewCondition
from lastro.schemas import CLIENTES, PRODUTOS, TEXT, TRANSACOES, Entity

# The statuses that Silver accepts (exact, case-sensitive match).
COMPLETED, PENDING, CANCELLED = STATUSES = ("completed", "pending", "cancelled")

# Maximum difference between quantity * unit price and the total, both rounded to cents and compared as doubles.
TOTAL_TOLERANCE = 0.01


def _not_null_rules(*columns: str) -> dict[str, str]:
    return {name: f"{name} IS NOT NULL" for name in columns}


def _positive_rules(*columns: str) -> dict[str, str]:
    """Build rules requiring positive values. NaN is excluded explicitly, as Spark orders it above every number."""
    return {name: f"{name} > 0 AND NOT isnan({name})" for name in columns}


_TOTAL_DIFFERENCE_SQL = f"{cents_sql('quantidade * preco_unitario')} / 100 - {cents_sql('valor_total')} / 100"

# Non-id text columns are trimmed by default; these columns use a custom expression.
_CLEANING_SQL = {
    "email": f"lower({trim_sql('email')})",
    "estado": f"upper({trim_sql('estado')})",
    "status": trim_sql("status", usual=STATUSES),
}

# Named validation rules for raw Bronze rows. A rule that evaluates to null counts as a violation.
RULES = {
    CLIENTES: _not_null_rules("id_cliente", "nome", "email"),
    PRODUTOS: {
        **_not_null_rules("id_produto", "nome", "categoria"),
        **_positive_rules("preco"),
        "quantidade_estoque": "quantidade_estoque >= 0",
    },
    TRANSACOES: {
        **_not_null_rules("id_transacao", "id_cliente", "id_produto"),
        "quantidade": "quantidade > 0",
        **_positive_rules("preco_unitario", "valor_total"),
        "status": f"{_CLEANING_SQL['status']} IN {STATUSES}",
        "consistencia": f"abs({_TOTAL_DIFFERENCE_SQL}) <= {TOTAL_TOLERANCE}D",
    },
}

_DERIVED_COLUMNS = {"margem_lucro": "round((preco - custo) / preco, 4)"}


def _meets_all_rules(entity: Entity) -> str:
    return " AND ".join(RULES[entity].values())


def is_valid(entity: Entity) -> Column:
    """Return a non-null boolean column that is true when a raw Bronze row passes all rules."""
    return F.expr(f"({_meets_all_rules(entity)}) IS TRUE")


def build_violation_flags(entity: Entity) -> dict[str, Column]:
    """Return a non-null boolean column per rule that is true when a raw Bronze row violates it."""
    return {
        name: F.expr(f"({rule}) IS NOT TRUE") for name, rule in RULES[entity].items()
    }


def get_valid_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that pass all rules, with text normalized. Ids are matched exactly and left unchanged."""
    text_cols = [
        field.name
        for field in entity.fields
        if field.dataType == TEXT and not field.name.startswith("id_")
    ]
    cleaning_exprs = [
        f"{_CLEANING_SQL.get(name) or trim_sql(name)} AS {name}" for name in text_cols
    ]
    return bronze_df.filter(_meets_all_rules(entity)).selectExpr(
        f"* EXCEPT ({', '.join(text_cols)})", *cleaning_exprs
    )


def deduplicate_latest(
    rows: DataFrame, entity: Entity, *extra_keys: str, last_resort: str | None = None
) -> DataFrame:
    """Deduplicate validated rows, keeping the latest per id, or per id and ``extra_keys``.

    Ties within a load are broken by sorting on the entity's columns, so the result does not depend
    on read order. A column only breaks ties between rows that match on all preceding columns, so
    ``rows`` may omit trailing columns that are not needed. The sort key ``last_resort`` is the
    final tiebreaker for rows that match on all of them.
    """
    order_by = [
        "carregado_em DESC",
        *[f"{name} NULLS LAST" for name in entity.columns[1:] if name in rows.columns],
    ]
    return first_per_group(
        rows,
        [entity.key, *extra_keys],
        [*order_by, last_resort] if last_resort else order_by,
    )


def precedence(entity: Entity, row: str) -> Column:
    """Build the ``deduplicate_latest`` sort key for the struct column ``row``. The smaller key takes precedence."""
    tiebreakers = [
        part
        for name in entity.columns[1:]
        for part in (f"{row}.{name} IS NULL", f"{row}.{name}")
    ]
    return F.expr(f"struct(-unix_micros({row}.carregado_em), {', '.join(tiebreakers)})")


def _prepare_dedup_candidates(
    bronze_df: DataFrame,
    entity: Entity,
    through: str | None,
    crowded: SkewCondition = True,
) -> DataFrame:
    """Return the valid rows to pass to ``deduplicate_latest``, with the columns up to and including ``through``.

    Spark deduplicates both before and after the shuffle, which shrinks skewed keys early. Small or
    unskewed inputs are repartitioned first instead, so that they are sorted only once.
    """
    df = (
        bronze_df.repartition(entity.key)
        if crowded is False or is_small(bronze_df)
        else bronze_df
    )
    columns = entity.columns_through(through) if through else entity.columns
    return get_valid_rows(df, entity).selectExpr(*columns, "carregado_em")


def get_version_history(
    bronze_df: DataFrame,
    entity: Entity,
    crowded: SkewCondition = True,
    through: str | None = None,
) -> DataFrame:
    """Return the version history of each id: one valid, cleaned row per load."""
    return deduplicate_latest(
        _prepare_dedup_candidates(bronze_df, entity, through, crowded),
        entity,
        "carregado_em",
    )


def get_current_rows(
    bronze_df: DataFrame, entity: Entity, through: str | None = None
) -> DataFrame:
    """Return the latest valid row per id with its load time, optionally limited to the columns up to ``through``."""
    latest_df = deduplicate_latest(
        _prepare_dedup_candidates(bronze_df, entity, through), entity
    )
    derived_exprs = [
        f"{_DERIVED_COLUMNS[field.name]} AS {field.name}" for field in entity.derived
    ]
    return (
        latest_df
        if through
        else latest_df.selectExpr(*entity.columns, *derived_exprs, "carregado_em")
    )


def filter_sales(transactions_df: DataFrame) -> DataFrame:
    """Keep only completed transactions; pending and cancelled ones never count toward revenue."""
    return transactions_df.filter(f"status = '{COMPLETED}'")
