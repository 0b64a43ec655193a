"""Schema definitions for the shop's three entities and their source tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def required(name: str, kind: DataType = TEXT) -> StructField:
    return StructField(name, kind, nullable=False)


def optional(name: str, kind: DataType = TEXT) -> StructField:
    return StructField(name, kind, nullable=True)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [optional(name, data_type) for name, data_type in columns.items()]
    )


LOADED_AT = required("carregado_em", TIMESTAMP)
REFRESHED_AT = required("atualizado_em", TIMESTAMP)


@dataclass(frozen=True)
class Entity:
    """A record type ingested from the shop.

    ``fields`` are the fields of a landing record, id first. Their order is also the tie-breaking order
    for deduplication. ``derived`` are the columns that Silver adds. ``promoted`` lists the trailing
    fields added by a lakehouse through schema evolution, each with its key path in the landing record.
    """

    name: str
    fields: tuple[StructField, ...]
    derived: tuple[StructField, ...] = ()
    promoted: tuple[tuple[str, str], ...] = ()

    def __eq__(self, other: object) -> bool:
        """Compare by name only, so that promoting columns does not affect equality."""
        return isinstance(other, Entity) and self.name == other.name

    def __hash__(self) -> int:
        return hash(self.name)

    def with_promoted(self, paths: dict[str, str]) -> Entity:
        """Return a copy of the entity with the promoted columns appended as nullable strings."""
        return replace(
            self,
            fields=(*self.fields, *map(optional, paths)),
            promoted=(*self.promoted, *paths.items()),
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def columns_through(self, last_col: str) -> list[str]:
        return self.columns[: self.columns.index(last_col) + 1]

    @property
    def silver_columns(self) -> list[str]:
        return [field.name for field in self.fields + self.derived]

    @property
    def bronze_schema(self) -> StructType:
        return StructType([*self.fields, LOADED_AT])

    @property
    def silver_schema(self) -> StructType:
        """The schema of the stored Silver table. It includes the load time so that merges can order versions."""
        return StructType([*self.fields, *self.derived, LOADED_AT, REFRESHED_AT])


CLIENTES = Entity(
    "clientes",
    (
        required("id_cliente"),
        required("nome"),
        required("email"),
        optional("telefone"),
        optional("endereco"),
        optional("cidade"),
        optional("estado"),
        optional("pais"),
        required("data_cadastro", DATE),
        optional("segmento_cliente"),
    ),
)

PRODUTOS = Entity(
    "produtos",
    (
        required("id_produto"),
        required("nome"),
        required("categoria"),
        optional("subcategoria"),
        required("preco", DOUBLE),
        optional("custo", DOUBLE),
        required("quantidade_estoque", BIGINT),
        optional("fornecedor"),
        required("criado_em", TIMESTAMP),
    ),
    derived=(optional("margem_lucro", DOUBLE),),
)

TRANSACOES = Entity(
    "transacoes",
    (
        required("id_transacao"),
        required("id_cliente"),
        required("id_produto"),
        required("quantidade", BIGINT),
        required("preco_unitario", DOUBLE),
        required("valor_total", DOUBLE),
        required("data_transacao", TIMESTAMP),
        required("status"),
        optional("metodo_pagamento"),
    ),
)

ENTITIES = (CLIENTES, PRODUTOS, TRANSACOES)

LANDING_FILES = StructType(
    [required("arquivo"), required("recebido_em", TIMESTAMP), optional("conteudo")]
)

UPLOAD_EVENTS = StructType(
    [
        required("id_evento", BIGINT),
        optional("bucket"),
        optional("arquivo"),
        optional("tamanho", BIGINT),
        required("ocorrido_em", TIMESTAMP),
    ]
)

FRAUD_CONFIRMATIONS = StructType(
    [
        required("id_confirmacao", BIGINT),
        optional("id_transacao"),
        required("confirmado_em", TIMESTAMP),
    ]
)
