"""Tests for landing document validation, checked against Python's strict JSON parser.

The malformed and randomly mutated documents are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
import re
from datetime import date, datetime, timezone

import pytest

from lastro.bronze.documents import extract_bronze_rows, judge
from lastro.quality.landing import find_field_errors, compute_key_usage
from lastro.schemas import BIGINT, CLIENTES, DATE, DOUBLE, ENTITIES, TEXT, TRANSACOES
from tests.shop import (
    at,
    customer,
    document,
    create_df,
    landing_file,
    product,
    collect_records,
    sale,
)

EMPTY_DOCUMENT = document()


def make_document_with_member(array_name: str, row: dict, member: str) -> str:
    """Build a single-element document with the raw JSON ``member`` appended to that element."""
    return document(**{array_name: [row | {"here": 0}]}).replace('"here": 0', member)


def sale_with(member: str) -> str:
    return make_document_with_member("transacoes", sale(), member)


def make_customer_document(member: str) -> str:
    return make_document_with_member("clientes", customer(), member)


def create_landing_files_df(spark, texts):
    return create_df(
        spark,
        "landing_files",
        [landing_file(f"{index:05d}.json", text) for index, text in enumerate(texts)],
    )


def collect_sorted_by_file(df) -> list[dict]:
    return sorted(collect_records(df), key=lambda row: row["arquivo"])


DOCUMENTS_BY_REJECT_REASON = {
    "json_invalido": [
        None,
        "",
        " \n",
        "﻿" + EMPTY_DOCUMENT,
        EMPTY_DOCUMENT[:-1],
        EMPTY_DOCUMENT.replace('"', "'"),
        *[
            EMPTY_DOCUMENT + suffix
            for suffix in (
                " fim",
                EMPTY_DOCUMENT,
                "}",
                "]",
                ",",
                ", 1",
                ', "x": 1',
                f', "object": {EMPTY_DOCUMENT}',
                "\xa0",
            )
        ],
        *map(
            sale_with,
            [
                '"x": NaN',
                '"x": Infinity',
                '"x": 01',
                '"x": 1,',
                '"x": "a\tb"',
                r'"x": "\q"',
                "x: 1",
            ],
        ),
    ],
    "estrutura_invalida": [
        "null",
        "7",
        f"[{EMPTY_DOCUMENT}]",
        json.dumps(EMPTY_DOCUMENT),
        EMPTY_DOCUMENT.replace("clientes", "Clientes"),
        *[
            EMPTY_DOCUMENT.replace("[]", replacement, 1)
            for replacement in (
                "null",
                "{}",
                '"[]"',
                r'"\u005b]"',
                "[null]",
                "[1]",
                "[[]]",
            )
        ],
        EMPTY_DOCUMENT.replace("[]", '["{}"]', 1),
        EMPTY_DOCUMENT[:-1] + ', "clientes": 1}',
    ],
    "campo_obrigatorio": [
        EMPTY_DOCUMENT.replace("[]", "[{}]", 1),
        sale_with('"status": null'),
        sale_with('"status": null, "quantidade": "duas"'),
        document(clientes=[customer()]).replace("email", "EMAIL"),
    ],
    "tipo_invalido": [
        *[
            sale_with(f'"quantidade": {value}')
            for value in ("2.5", "2.0", '" 2"', '"2\\n"', "true", 2**63, '""', "[2]")
        ],
        *[
            sale_with(f'"valor_total": {value}')
            for value in ('"12,90"', '"NaN"', '"Infinity"', "1e999", '"1d"', '"0x1p3"')
        ],
        *[
            sale_with(f'"data_transacao": "{value}"')
            for value in (
                "2025-01-01",
                "2025-02-30T00:00:00",
                "2025-01-01T24:00:00",
                "2025-01-01T10:00:00 UTC",
            )
        ],
        *[
            make_customer_document(f'"data_cadastro": {value}')
            for value in ('"2023-02-29"', '"2024-1-5"', '"2024-01-05T00"', 20240105)
        ],
        *[
            make_customer_document(f'"endereco": {value}')
            for value in ("{}", '["Rua A"]')
        ],
    ],
    None: [
        f"\r\n\t {EMPTY_DOCUMENT} \n",
        '{"clientes": [7], ' + EMPTY_DOCUMENT[1:],
        EMPTY_DOCUMENT.replace("clientes", r"\u0063lientes"),
        EMPTY_DOCUMENT[:-1] + ', "unparsed": "x", "object": {"a": 1, "a": 2}}',
        sale_with(
            '"Status": null, "cupom": {"status": null}, "metodo_pagamento": null'
        ),
        sale_with('"quantidade": "x", "quantidade": 3'),
    ],
}


@pytest.mark.parametrize("reason", DOCUMENTS_BY_REJECT_REASON)
def test_reports_reject_reason(spark, reason):
    texts = DOCUMENTS_BY_REJECT_REASON[reason]
    results = collect_sorted_by_file(judge(create_landing_files_df(spark, texts)))
    assert [(text, row["motivo"]) for text, row in zip(texts, results)] == [
        (text, reason) for text in texts
    ]
    if reason:
        assert [row["conteudo"] for row in results] == texts
        assert {(row["status"], row["linhas_carregadas"]) for row in results} == {
            ("erro", 0)
        }


def test_text_values_are_preserved(spark):
    texts = [
        "",
        "  a\t",
        "{x}",
        "[1]",
        "~",
        "~~{",
        '"{',
        '\\"[',
        "\\",
        "João 😀",
        "null",
    ]
    expected_by_literal = {
        json.dumps(text, ensure_ascii=ascii_only): text
        for text in texts
        for ascii_only in (True, False)
    }
    expected_by_literal |= {
        r'"\u007Bx"': "{x",
        r'"\u007ex"': "~x",
        "true": "true",
        "9" * 45: "9" * 45,
    }
    documents_df = judge(
        create_landing_files_df(
            spark,
            [
                make_customer_document(f'"endereco": {raw}')
                for raw in expected_by_literal
            ],
        )
    )
    assert [
        row["endereco"]
        for row in collect_sorted_by_file(extract_bronze_rows(documents_df, CLIENTES))
    ] == list(expected_by_literal.values())


def test_numbers_and_timestamps_are_converted(spark):
    cases = [
        ("quantidade", '"-3"', -3),
        ("quantidade", 2**63 - 1, 2**63 - 1),
        ("valor_total", '"1e2"', 100.0),
        ("valor_total", 7, 7.0),
        ("valor_total", "0.30000000000000004", 0.1 + 0.2),
        ("data_transacao", '"2025-09-28 02:30:00"', at("2025-09-28 02:30")),
        (
            "data_transacao",
            '"2025-01-01T22:00:00.5-03:00"',
            at("2025-01-02 01:00:00.5"),
        ),
        (
            "data_transacao",
            '"2024-02-29T00:00:00.123456789Z"',
            at("2024-02-29 00:00:00.123456"),
        ),
    ]
    documents_df = judge(
        create_landing_files_df(
            spark, [sale_with(f'"{column}": {raw}') for column, raw, _ in cases]
        )
    )
    rows = collect_sorted_by_file(extract_bronze_rows(documents_df, TRANSACOES))
    assert [row[column] for row, (column, _, _) in zip(rows, cases)] == [
        expected for _, _, expected in cases
    ]


def _matches_type(value, data_type) -> bool:
    if data_type == TEXT or not isinstance(value, str):
        return data_type == TEXT and not isinstance(value, (dict, list))
    try:
        if data_type == BIGINT:
            return (
                bool(re.fullmatch(r"-?\d+", value)) and -(2**63) <= int(value) < 2**63
            )
        if data_type == DOUBLE:
            return bool(
                re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", value)
            ) and math.isfinite(float(value))
        if data_type == DATE:
            return date.fromisoformat(value).isoformat() == value
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
        )
        return bool(
            re.fullmatch(timestamp_pattern, value)
            and datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
        )
    except ValueError:
        return False


def _get_expected_reject_reason(text: str) -> str | None:
    try:
        root = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return "json_invalido"
    arrays = [
        root.get(entity.name) if isinstance(root, dict) else None for entity in ENTITIES
    ]
    if not all(
        isinstance(array, list) and all(isinstance(item, dict) for item in array)
        for array in arrays
    ):
        return "estrutura_invalida"
    field_values = [
        (f, item.get(f.name))
        for entity, array in zip(ENTITIES, arrays)
        for item in array
        for f in entity.fields
    ]
    if any(value is None and not field.nullable for field, value in field_values):
        return "campo_obrigatorio"
    return (
        None
        if all(
            value is None or _matches_type(value, field.dataType)
            for field, value in field_values
        )
        else "tipo_invalido"
    )


def test_fuzzed_document_validation_matches_strict_parser(spark):
    rng = random.Random(3)
    valid_doc = document(
        [customer(endereco='{"a"}', extra=[1, {"b": "["}])],
        [product(custo=4.5)],
        [sale()],
    )

    def mutate_document() -> str:
        text = valid_doc
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\~ 01.e-'])
                + text[position + rng.randint(0, 2) :]
            )
        return text

    texts = [mutate_document() for _ in range(5000)]
    reasons = [
        row["motivo"]
        for row in collect_sorted_by_file(
            judge(create_landing_files_df(spark, texts)).select("arquivo", "motivo")
        )
    ]
    assert [
        (text, actual)
        for text, actual in zip(texts, reasons)
        if actual != _get_expected_reject_reason(text)
    ] == []
    assert set(reasons) == set(DOCUMENTS_BY_REJECT_REASON)


def test_reports_all_field_errors_for_an_element(spark):
    text = sale_with(
        '"status": null, "quantidade": null, "quantidade": 1.5, "metodo_pagamento": []'
    )
    errors = collect_records(
        find_field_errors(
            create_landing_files_df(spark, [text.replace("id_cliente", "ID_CLIENTE")])
        )
    )
    assert {row["campo"]: row["erro"] for row in errors} == {
        "id_cliente": "ausente",
        "status": "nulo",
        "quantidade": "tipo",
        "metodo_pagamento": "tipo",
    }


def test_duplicate_key_is_counted_once_using_its_last_value(spark):
    texts = [
        sale_with('"{canal": 1, "{canal": null'),
        sale_with('"{canal": null, "{canal": {"fundo": 1}'),
    ]
    unknown_keys = collect_records(
        compute_key_usage(create_landing_files_df(spark, texts)).filter("NOT conhecida")
    )
    key_stats = [
        (row["chave"], row["ocorrencias"], row["nulos"], row["arquivos"])
        for row in unknown_keys
    ]
    assert key_stats == [("{canal", 2, 1, 2)]
