"""Parsing and validation of landing documents.

A document is one JSON object with the arrays ``clientes``, ``produtos`` and ``transacoes``. Loading
is all-or-nothing, so validation runs while the document is still a single row. This avoids a
shuffle and lets files be validated in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lastro.functions.json_text import (
    parse_array_sql,
    cast_value_sql,
    is_flat_sql,
    is_single_json_value_sql,
    mark_strings_sql,
    parse_members_sql,
    parse_root_sql,
    string_at_sql,
    string_marked_elements_sql,
)
from lastro.operators.frames import block_filter_pushdown
from lastro.schemas import ENTITIES, TEXT, Entity

# File load statuses.
LOADED = "sucesso"
EMPTY = "vazio"
IGNORED = "ignorado"
REJECTED = "erro"

# Rejection reasons, in the order they are checked.
BAD_JSON = "json_invalido"
BAD_STRUCTURE = "estrutura_invalida"
MISSING_FIELD = "campo_obrigatorio"
BAD_TYPE = "tipo_invalido"

IS_JSON_NAME = "endswith(arquivo, '.json')"
ROOT_LEVEL = "raiz"
ARRAYS = [entity.name for entity in ENTITIES]
COUNT_COLUMNS = [f"quantidade_{name}" for name in ARRAYS]


def _string_struct_ddl(field_names: list[str]) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in field_names)}>"


def _with_marked_text(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", f"IF({IS_JSON_NAME}, {mark_strings_sql('conteudo')}, NULL) AS text"
    )


def _parse_documents(files: DataFrame) -> DataFrame:
    """Add ``is_json`` and, per entity, ``raw_NAME``: elements with string fields, or null if not an array of objects.

    Most documents parse in a single pass. The rest are reparsed level by level, which distinguishes
    syntax errors from structural errors and tolerates an invalid value overridden by a duplicate key.
    """
    element_ddls = {
        entity.name: _string_struct_ddl(entity.columns) for entity in ENTITIES
    }
    document_ddl = f"struct<{', '.join(f'{name}: array<{ddl}>' for name, ddl in element_ddls.items())}>"
    array_exprs = [
        f"IF(whole.unparsed IS NULL, whole.object.{name}, {parse_array_sql(f'root.object.{name}', ddl)}) AS raw_{name}"
        for name, ddl in element_ddls.items()
    ]
    return (
        _with_marked_text(files)
        .selectExpr("*", f"{parse_root_sql('text', document_ddl)} AS whole")
        .selectExpr(
            "*",
            f"IF(whole.unparsed IS NULL, NULL, {parse_root_sql('text', _string_struct_ddl(ARRAYS))}) AS root",
        )
        .selectExpr(
            "*", f"{is_single_json_value_sql('text', 'root')} AS is_json", *array_exprs
        )
    )


def _typed_elements_sql(entity: Entity) -> str:
    fields = [
        f"{cast_value_sql(f'raw.{field.name}', field.dataType)} AS {field.name}"
        for field in entity.fields
    ]
    return f"transform(raw_{entity.name}, raw -> struct({', '.join(fields)})) AS {entity.name}"


def _is_not_object_array_sql(entity: Entity) -> str:
    return f"forall(raw_{entity.name}, raw -> raw IS NOT NULL) IS NOT TRUE"


def _missing_required_field_sql(entity: Entity) -> str:
    is_missing = " OR ".join(
        f"raw.{field.name} IS NULL" for field in entity.fields if not field.nullable
    )
    return f"exists(raw_{entity.name}, raw -> {is_missing})"


def _has_cast_failure_sql(entity: Entity) -> str:
    cast_failed = " OR ".join(
        f"typed.{name} IS NULL AND raw.{name} IS NOT NULL" for name in entity.columns
    )
    return f"array_contains(zip_with(raw_{entity.name}, {entity.name}, (raw, typed) -> {cast_failed}), true)"


def _any_entity_sql(build_predicate: Callable[[Entity], str]) -> str:
    return " OR ".join(map(build_predicate, ENTITIES))


_REASON_SQL = f"""CASE
    WHEN NOT {IS_JSON_NAME} THEN NULL
    WHEN NOT is_json THEN '{BAD_JSON}'
    WHEN {_any_entity_sql(_is_not_object_array_sql)} THEN '{BAD_STRUCTURE}'
    WHEN {_any_entity_sql(_missing_required_field_sql)} THEN '{MISSING_FIELD}'
    WHEN {_any_entity_sql(_has_cast_failure_sql)} THEN '{BAD_TYPE}'
END"""

_STATUS_SQL = f"""CASE
    WHEN NOT {IS_JSON_NAME} THEN '{IGNORED}'
    WHEN motivo IS NOT NULL THEN '{REJECTED}'
    WHEN linhas_carregadas = 0 THEN '{EMPTY}'
    ELSE '{LOADED}'
END"""


def _accepted_elements_sql(entity: Entity) -> str:
    """Select an accepted file's typed elements and add the promoted columns, which never cause a rejection."""
    elements = entity.name
    if entity.promoted:
        paths = dict(entity.promoted)
        base_fields = [
            f"typed.{name} AS {name}" for name in entity.columns if name not in paths
        ]
        promoted_fields = [
            f"{string_at_sql('raw', path)} AS {name}" for name, path in paths.items()
        ]
        raw = string_marked_elements_sql("conteudo", entity.name, list(paths.values()))
        elements = f"zip_with({entity.name}, {raw}, (typed, raw) -> struct({', '.join(base_fields + promoted_fields)}))"
    return f"IF(motivo IS NULL, {elements}, NULL) AS {entity.name}"


def judge(
    files: DataFrame, keep_content: bool = False, declared: Sequence[Entity] = ()
) -> DataFrame:
    """Validate landing files and return one result row per file.

    Columns: ``arquivo``, ``recebido_em``, ``status``; ``motivo`` and ``conteudo`` for rejected
    files; one array of typed rows per entity for accepted files; and the row counts. With
    ``keep_content``, accepted files also retain ``conteudo``. Rows of the entities in ``declared``
    include their promoted columns.
    """
    entities = {entity.name: entity for entity in (*ENTITIES, *declared)}.values()
    validated = block_filter_pushdown(
        _parse_documents(files)
        .selectExpr("*", *map(_typed_elements_sql, ENTITIES))
        .selectExpr("*", f"{_REASON_SQL} AS motivo")
        .selectExpr(
            "arquivo",
            "recebido_em",
            "motivo",
            (
                "conteudo"
                if keep_content
                else "IF(motivo IS NULL, NULL, conteudo) AS conteudo"
            ),
            *map(_accepted_elements_sql, entities),
        )
    )
    count_exprs = [
        f"bigint(nvl(array_size({name}), 0)) AS {alias}"
        for name, alias in zip(ARRAYS, COUNT_COLUMNS)
    ]
    return (
        validated.selectExpr("*", *count_exprs)
        .selectExpr("*", f"{' + '.join(COUNT_COLUMNS)} AS linhas_carregadas")
        .selectExpr("*", f"{_STATUS_SQL} AS status")
    )


def _element_error_sql(entity: Entity) -> str:
    def cast_failed_sql(value: str, data_type: DataType) -> str:
        return f"{value} IS NOT NULL AND {cast_value_sql(value, data_type)} IS NULL"

    raw_fields = [(f"raw.{field.name}", field) for field in entity.fields]
    is_missing = " OR ".join(
        f"{value} IS NULL" for value, field in raw_fields if not field.nullable
    )
    string_values = ", ".join(
        value for value, field in raw_fields if field.dataType == TEXT
    )
    cast_failures = [
        cast_failed_sql(value, field.dataType)
        for value, field in raw_fields
        if field.dataType != TEXT
    ]
    cast_failures.append(
        f"NOT is_flat AND exists(array({string_values}), member -> {cast_failed_sql('member', TEXT)})"
    )
    return f"CASE WHEN {is_missing} THEN '{MISSING_FIELD}' WHEN {' OR '.join(cast_failures)} THEN '{BAD_TYPE}' END"


def validate_elements(elements: DataFrame) -> DataFrame:
    """Apply the ``judge`` checks element by element, for documents too large to fit in one row.

    Each input row has an ``element`` (text starting with a brace) and the name of its array in ``holder``.
    Adds ``raw``, the element's fields as strings for ``cast_value_sql`` to cast to numbers and dates, and
    ``motivo``, the reason the element invalidates its document, if any.
    """
    field_names = list(
        dict.fromkeys(name for entity in ENTITIES for name in entity.columns)
    )
    is_json = f"raw.unparsed IS NULL AND (is_flat OR {is_single_json_value_sql('text', parse_root_sql('text', 'string'))})"
    error_cases = " ".join(
        f"WHEN holder = '{entity.name}' THEN {_element_error_sql(entity)}"
        for entity in ENTITIES
    )
    return (
        elements.selectExpr("*", f"{is_flat_sql('element')} AS is_flat")
        .selectExpr("*", f"IF(is_flat, element, {mark_strings_sql('element')}) AS text")
        .selectExpr("*", f"{parse_members_sql('text', field_names)} AS raw")
        .selectExpr(
            *elements.columns,
            "raw",
            f"CASE WHEN NOT ({is_json}) THEN '{BAD_JSON}' {error_cases} END AS motivo",
        )
    )


def extract_bronze_rows(documents: DataFrame, entity: Entity) -> DataFrame:
    """Explode validated documents into entity rows with their source file, position and load timestamp."""
    elements = documents.selectExpr(
        "arquivo", "recebido_em", f"posexplode({entity.name}) AS (posicao, element)"
    )
    return elements.selectExpr(
        "arquivo", "posicao", "element.*", "recebido_em AS carregado_em"
    )


# Maps parsed by ``from_json`` retain duplicate keys; keep only the last entry for each key.
_DEDUPLICATE_KEYS_SQL = """IF(
    size(array_distinct(map_keys(membros))) = size(membros),
    membros,
    map_from_entries(filter(
        map_entries(membros),
        (entry, place) -> array_position(reverse(map_keys(membros)), entry.key) = size(membros) - place
    ))
)"""


def extract_json_objects(files: DataFrame) -> DataFrame:
    """Extract the root object and array elements of structurally valid files, including unknown keys.

    Returns one row per object: ``nivel`` is the array name or 'raiz', ``posicao`` is the object's
    index, and ``membros`` maps each key to its marked text, or to null for a JSON null.
    """
    map_ddl = "map<string, string>"
    levels = [f"'{ROOT_LEVEL}', array(membros)"]
    levels += [
        f"'{name}', {parse_array_sql(f'membros.{name}', map_ddl)}" for name in ARRAYS
    ]
    return (
        _with_marked_text(files)
        .selectExpr("*", f"from_json(text, '{map_ddl}') AS membros")
        .withColumn("membros", F.expr(_DEDUPLICATE_KEYS_SQL))
        .selectExpr(
            "arquivo",
            "recebido_em",
            f"explode(map({', '.join(levels)})) AS (nivel, found)",
        )
        .selectExpr(
            "arquivo", "recebido_em", "nivel", "posexplode(found) AS (posicao, membros)"
        )
        .withColumn("membros", F.expr(_DEDUPLICATE_KEYS_SQL))
    )
