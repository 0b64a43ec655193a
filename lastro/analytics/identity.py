"""Identity resolution: find accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.numbers import total
from lastro.operators.components import connected_components
from lastro.operators.frames import union_by_name
from lastro.operators.joins import lookup, expand_matches, tiled_self_join
from lastro.operators.similarity import find_similar_texts
from lastro.schemas import CLIENTES
from lastro.silver.frames import Silver
from lastro.sources.workspace import materialized

_CITY_COLUMNS = ["cidade", "estado"]


def _build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the smallest account id with the same contact. A star graph avoids all-pairs edges."""
    digits = F.regexp_replace("telefone", "[^0-9]", "")
    email = F.when(F.col("email") != "", F.concat(F.lit("email:"), "email"))
    phone = F.when(digits.rlike("[1-9]"), F.concat(F.lit("phone:"), digits))
    contacts = accounts.select(
        "id_cliente", F.explode(F.array(email, phone)).alias("contact")
    ).dropna()
    contact_hubs = contacts.groupBy("contact").agg(
        F.min("id_cliente").alias("hub"), F.count("*").alias("accounts")
    )
    return lookup(contacts, contact_hubs.filter("accounts > 1"), "contact")


def resolve_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign each account a person id (the smallest account id in its cluster) and add per-person totals.

    Empty e-mails and all-zero phone numbers are placeholders and are excluded from matching.
    """
    accounts = materialized(customers.select("id_cliente", "email", "telefone"))
    components = connected_components(
        _build_contact_edges(accounts), "id_cliente", "hub"
    ).toDF("id_cliente", "root")
    identity_map = accounts.join(components, "id_cliente", "left").select(
        "id_cliente", F.coalesce("root", "id_cliente").alias("id_pessoa")
    )
    spend = sales.groupBy("id_cliente").agg(F.sum("valor_total").alias("spend"))
    totals = (
        identity_map.join(spend, "id_cliente", "left")
        .groupBy("id_pessoa")
        .agg(F.count("*").alias("contas"), total("spend").alias("valor_vida_pessoa"))
    )
    return lookup(identity_map, totals, "id_pessoa").select(
        "id_cliente", *totals.columns
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by e-mail or phone, and sum lifetime value per person."""
    silver = Silver.at(spark, data_dir)
    return resolve_identities(silver.table(CLIENTES, through="telefone"), silver.sales)


def find_fuzzy_name_matches(customers: DataFrame) -> DataFrame:
    """Find all account pairs in the same city whose lowercased names have an edit distance of at most 2.

    Fuzzy matching runs on distinct names, and the matches are then joined back to accounts.
    """
    accounts = materialized(
        customers.filter("nome != '' AND cidade != '' AND estado != ''").select(
            F.lower("cidade").alias("cidade"),
            "estado",
            F.lower("nome").alias("nome"),
            "id_cliente",
            "endereco",
        )
    )
    exact_matches = tiled_self_join(
        accounts, [*_CITY_COLUMNS, "nome"], "id_cliente"
    ).withColumn("edits", F.lit(0))
    fuzzy_matches = expand_matches(
        find_similar_texts(accounts, _CITY_COLUMNS, "nome"),
        accounts,
        _CITY_COLUMNS,
        "nome",
        "id_cliente",
    )
    return union_by_name([exact_matches, fuzzy_matches]).selectExpr(
        "least(a.id_cliente, b.id_cliente) AS id_cliente_a",
        "greatest(a.id_cliente, b.id_cliente) AS id_cliente_b",
        "edits AS distancia",
        "(a.endereco = b.endereco AND a.endereco != '') IS TRUE AS mesmo_endereco",
    )


def customer_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: customers in the same city whose names match apart from typos."""
    return find_fuzzy_name_matches(
        Silver.at(spark, data_dir).table(CLIENTES, through="estado")
    )
