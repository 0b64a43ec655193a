"""Tests for element-level document validation. The elements and their corrupted variants are synthetic."""

from __future__ import annotations

import json

import pytest
from lastro.bronze.documents import (
    ARRAYS,
    BAD_JSON,
    BAD_TYPE,
    MISSING_FIELD,
    judge,
    validate_elements,
)
from tests.shop import customer, create_df, landing_file, product, sale

SAMPLE_ROWS = {"clientes": customer(), "produtos": product(), "transacoes": sale()}
EDGE_CASE_VALUES = [
    *"null true 7 7.5 -0 1e999 NaN 01 99999999999999999999 {} [] [1] 'a'".split(),
    *[
        f'"{text}"'
        for text in (
            "",
            "7",
            "{x}",
            "[",
            "]",
            "~",
            r"\u007b",
            r"\"",
            r"\x",
            "é🙂",
            "2025-02-30",
        )
    ],
    *[
        f'"2025-01-01{time}"'
        for time in ("", "T10:00:00Z", " 10:00:00.5-03:00", "T25:00:00")
    ],
]


def make_corrupted_variants(row: dict) -> list[str]:
    valid_json = json.dumps(row, default=str)
    templates = [json.dumps(row | {field: "?"}, default=str) for field in row]
    suffixes = ["}", "", ",}", "}}", "} ", "}x", "]}", ',"extra":{"a":[1]}}']
    value_variants = [
        template.replace('"?"', value)
        for template in templates
        for value in EDGE_CASE_VALUES
    ]
    return value_variants + [valid_json[:-1] + suffix for suffix in suffixes]


def test_element_validation_matches_single_element_document_validation(spark):
    cases = [
        (parent_array, element)
        for parent_array, row in SAMPLE_ROWS.items()
        for element in make_corrupted_variants(row)
    ]
    named_cases = [(f"{index}.json", *case) for index, case in enumerate(cases)]
    files = [
        landing_file(
            name,
            "{"
            + ",".join(
                f'"{array}":[{element * (array == parent_array)}]' for array in ARRAYS
            )
            + "}",
        )
        for name, parent_array, element in named_cases
    ]
    expected = dict(
        judge(create_df(spark, "landing_files", files))
        .select("arquivo", "motivo")
        .collect()
    )
    elements_df = spark.createDataFrame(
        named_cases, "arquivo string, holder string, element string"
    )
    assert (
        dict(validate_elements(elements_df).select("arquivo", "motivo").collect())
        == expected
    )
    assert set(expected.values()) == {None, BAD_JSON, MISSING_FIELD, BAD_TYPE}
