"""Secret scanning tests. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lastro.llm import secret_scan
from lastro.llm.char_cnn import BODY, CharCnn, windows
from lastro.llm.jobs import document_secrets
from lastro.llm.secret_examples import generate_synthetic_findings
from lastro.llm.secret_scan import (
    find_candidates,
    train_secret_model,
    compute_recall_threshold,
    redact_secrets,
    label_findings_with_rules,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, stored

HEX = "0123456789abcdef" * 2
RANDOM_TOKEN = "Zq7Lk2Vx9TbR4mWc8YhN3pJd6GsF"


def plain_rules(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [
        ("assign", *match.span(group)) for match in assignments if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(label_findings_with_rules(documents(spark, [])))


def test_rule_spans_match_reference_regexes(model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEFGH",
        "abcdefab" * 2,
        "12",
        "x",
        "🙂",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6_000)]
    rule_spans = [
        [span[:3] for span in spans if span[0] != "model"]
        for spans in model.spans(pa.array(texts))
    ]
    assert rule_spans == list(map(plain_rules, texts))
    assert {kind for spans in rule_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn.untrained(rng, np.float64)
    snippets = [("key: ", RANDOM_TOKEN, " and"), ("see é", "read_me.txt", "")]
    labels = np.array([1, 0])

    def compute_perturbed_loss(weights: np.ndarray, delta: np.ndarray) -> float:
        weights += delta
        logits = network.logits(snippets)
        weights -= delta
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for weights, gradient in zip(
        vars(network).values(),
        network.gradients(windows(snippets)[0], labels),
        strict=True,
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        assert (
            compute_perturbed_loss(weights, perturbation)
            - compute_perturbed_loss(weights, -perturbation)
        ) / 2 == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_long_candidate_is_not_truncated(model):
    path = "/".join(["the", "user", "report"] * 40)
    assert np.diff(windows([("", path, ""), ("", "", "")])[1]).tolist() == [
        -(-len(path) // BODY),
        1,
    ]
    assert [
        bool(spans)
        for spans in model.spans(pa.array([path, f"{path}/{RANDOM_TOKEN * 2}"]))
    ] == [False, True]


def test_model_detects_secrets_missed_by_rules_without_false_positives(model):
    secrets = [
        f"Authorization: Bearer {RANDOM_TOKEN}",
        f"then paste ghp_{RANDOM_TOKEN}aB1 there",
        f'db_pass = "{RANDOM_TOKEN[:20]}"',
    ]
    hard_negatives = [
        "call getCustomerReport2 now",
        "on 2024-05-17 at 10.0.12.254",
        "path = /usr/local/share",
        "order 4111111111111111",
    ]
    assert all(find_candidates(text) for text in hard_negatives)
    assert [
        [span[0] for span in spans]
        for spans in model.spans(pa.array(secrets + hard_negatives))
    ] == [["model"]] * 3 + [[]] * 4


def test_recall_and_calibration_on_unseen_findings(model):
    snippets, labels = zip(
        *generate_synthetic_findings([], 4_000, seed=99), strict=True
    )
    labels = np.array(labels)
    probs = model.probabilities(snippets)
    flagged = np.array(
        [bool(spans) for spans in model.spans(pa.array(map("".join, snippets)))]
    )
    assert flagged[labels].mean() > 0.96 and flagged[~labels].mean() < 0.02
    assert (
        abs(probs.mean() - labels.mean()) < 0.01
        and np.square(probs - labels).mean() < 0.01
    )


def test_selects_highest_threshold_meeting_target_recall():
    assert compute_recall_threshold(np.arange(1, 100) / 100, 0.9) == 0.1
    assert compute_recall_threshold(np.array([0.9, 0.2]), 0.9) == 0.2
    assert compute_recall_threshold(np.array([]), 0.9) == 0.5


def test_scanning_and_redaction_handle_edge_cases(spark, model):
    text_with_secret = f'{EDGE_CASE_TEXTS[10]} 🙂 token = "{HEX}" end'
    corpus_df = documents(
        spark, [*EDGE_CASE_TEXTS, text_with_secret], secrets="old", _changed="kept"
    ).selectExpr("*", "-1L AS n_chars")
    scanned = index_by_id(scan_secrets(corpus_df, model))
    start = text_with_secret.index(HEX)
    spans = [
        (span["kind"], span["start"], span["end"])
        for row in scanned.values()
        for span in row["secrets"]
    ]
    assert spans == [("assign", start, start + 32), ("hex", start, start + 32)]
    *clean_rows, redacted = sorted(redact_secrets(corpus_df, model).collect())
    assert clean_rows == sorted(corpus_df.collect())[:-1]
    assert (redacted.text, redacted.n_chars) == (
        text_with_secret.replace(HEX, "[SECRET]"),
        len(text_with_secret) - 24,
    )
    assert scan_secrets(documents(spark, []), model).collect() == []


def test_report_includes_all_rule_matches(spark, medium_dir):
    report = index_by_id(document_secrets(spark, medium_dir))
    num_model_only_docs = 0
    for document in stored(medium_dir, "documents"):
        row, spans = report[document["doc_id"]], plain_rules(document["text"], group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        num_model_only_docs += not spans and row["spans"] != ""
    assert num_model_only_docs <= len(report) / 200


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    documents(spark, [f'🙂 Token = "{HEX}"', "token=short", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = sorted(document_secrets(spark, str(tmp_path)).collect())
    expected = ["assign:2:43,hex:11:43", "", ""]
    assert [row.spans for row in report] == expected
    assert [row.base_sha256 for row in report] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_recall_threshold_is_weighted_by_histogram_counts():
    probs = np.array([0.9, 0.2, 0.6])
    counts = np.array([80, 9, 10])
    assert (
        compute_recall_threshold(probs, 0.9, counts)
        == compute_recall_threshold(np.repeat(probs, counts), 0.9)
        == 0.6
    )


def test_training_uses_single_long_finding_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(secret_scan, "_WINDOWS_PER_SHARD", 2_000)
    columns = (
        "'' AS before",
        "IF(id % 2 = 0, md5(string(id)), 'page_' || id) AS value",
        "'' AS after",
    )
    findings_df = spark.range(6_000).selectExpr(*columns, "id % 2 = 0 AS is_secret")

    def train_with_extra_finding(held_out: bool):
        values = ("x" * length for length in range(5_000, 5_100))
        value = next(
            value
            for value in values
            if (zlib.crc32(value.encode()) % 4 == 0) == held_out
        )
        extra_df = spark.range(1).selectExpr("''", f"'{value}'", "''", "true")
        return train_secret_model(
            findings_df.union(extra_df).repartition(3), generated=0
        )

    baseline = train_secret_model(findings_df, generated=0)
    with_training_row = train_with_extra_finding(False)
    with_held_out_row = train_with_extra_finding(True)
    assert not np.array_equal(with_training_row.network.output, baseline.network.output)
    assert (
        np.array_equal(with_held_out_row.network.output, baseline.network.output)
        and with_held_out_row.calibration != baseline.calibration
    )
    assert (
        baseline.probabilities([("", HEX, ""), ("", "page_77777", "")]) > 0.5
    ).tolist() == [True, False]
