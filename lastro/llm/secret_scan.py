"""Detect and redact credentials using three regex rules, plus a character-level CNN for secrets they miss.

Every string that is not an ordinary word is a candidate. The network (see ``char_cnn``) scores each candidate
in context. Its logits are calibrated on held-out findings, and the decision thresholds are the highest that
still reach the target recall on those findings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.char_cnn import AFTER, BEFORE, BODY, CharCnn, Snippet, train, fine_tune
from lastro.llm.fitting import fit_logistic, sigmoid
from lastro.llm.secret_examples import generate_synthetic_findings
from lastro.llm.tasks import (
    Batches,
    map_batches,
    ship_library,
    as_valid_utf8,
    make_unique_column_name,
    with_text_results,
)
from lastro.operators.frames import repartition_small_scan
from lastro.operators.iteration import step
from lastro.sources.workspace import short_lived_steps

# Rule name -> (pattern whose capture group is the secret, minimum secret length).
RULES = {
    "assign": (
        re.compile(
            r"(?ai:password|passwd|secret|token|api_?key)[\"']? *+[:=] *+[\"']?([A-Za-z0-9+/_.=-]+)"
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
MODEL_KIND = "model"
KINDS = [*RULES, MODEL_KIND]
PLACEHOLDER = "[SECRET]"

# A run of token characters is a candidate if it is the value of an assignment or is not a plain word.
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9+/_-](?:={1,2}(?![\w\"'=]))?"
)
_NON_PROSE_PATTERN = re.compile(r"[0-9_+/]|[a-z][A-Z]")
_ASSIGNMENT_PATTERN = re.compile(r"""[:=] *["']?\Z""")

# Texts that do not match this pattern cannot contain a candidate or a rule match.
_PREFILTER_PATTERN = r"[0-9_+/:=]|[a-z][A-Z]|AKIA|[a-f]{32}"

# (kind, secret start, secret end, model probability, match start), with offsets in code points.
Span = tuple[str, int, int, float, int]
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, probability double, match_start int>>"

_SNIPPET_COLUMNS = ["before", "value", "after"]
_EPOCHS = 2
_WINDOWS_PER_SHARD = 16_384

# Weights are quantized to multiples of this before averaging, so summation order cannot change the model.
_WEIGHT_UNIT = 2.0**-24

# Bin width of the held-out logit histogram. Logits are rounded down, which can only increase recall.
_LOGIT_UNIT = 2.0**-8


def find_candidates(text: str) -> list[tuple[str, int, int, int]]:
    """Return (kind, start, end, match_start) for every rule match and every other candidate."""
    candidates = [
        (kind, *match.span(1), match.start())
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if match.end(1) - match.start(1) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in candidates:
        covered[start:end] = b"\1" * (end - start)
    for token_match in _CANDIDATE_PATTERN.finditer(text):
        start, end = token_match.span()
        if _NON_PROSE_PATTERN.search(token_match[0]) or _ASSIGNMENT_PATTERN.search(
            text, max(start - 4, 0), start
        ):
            if covered.find(0, start, end) >= 0:
                candidates.append((MODEL_KIND, start, end, start))
    return sorted(candidates, key=lambda span: (span[1], KINDS.index(span[0])))


def _iter_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, int, int, int, Snippet]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        for kind, start, end, match_start in find_candidates(text):
            snippet = (
                text[max(start - BEFORE, 0) : start],
                text[start:end],
                text[end : end + AFTER],
            )
            yield row, kind, start, end, match_start, snippet


def _detect_assignments(snippets: Sequence[Snippet]) -> np.ndarray:
    return np.array(
        [
            _ASSIGNMENT_PATTERN.search(before[-4:]) is not None
            for before, _, _ in snippets
        ],
        bool,
    )


def compute_recall_threshold(
    probabilities: np.ndarray, recall: float, counts: np.ndarray | int = 1
) -> float:
    """Return the highest threshold with an expected recall of at least ``recall`` on similar unseen secrets.

    ``counts`` is the number of secrets with each probability. If there are too few examples to guarantee the
    recall, fall back to their minimum probability, capped at 0.5.
    """
    counts = np.broadcast_to(counts, probabilities.shape)
    order = np.argsort(probabilities)
    max_false_negatives = math.floor((1 - recall) * (counts.sum() + 1) + 1e-9) - 1
    if max_false_negatives < 0:
        return float(probabilities.min(initial=0.5))
    return float(
        probabilities[
            order[
                np.searchsorted(
                    np.cumsum(counts[order]), max_false_negatives, side="right"
                )
            ]
        ]
    )


@dataclass(frozen=True)
class SecretModel:
    """A network with its calibration (intercept, slope) and decision thresholds (unassigned, assigned values)."""

    network: CharCnn
    calibration: tuple[float, float]
    thresholds: tuple[float, float]

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        return sigmoid(
            self.calibration[0] + self.calibration[1] * self.network.logits(snippets)
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        candidates = list(_iter_candidates(texts))
        spans = [[] for _ in range(len(texts))]
        snippets = [candidate[-1] for candidate in candidates]
        probabilities = self.probabilities(snippets)
        accepted = probabilities >= np.take(
            self.thresholds, _detect_assignments(snippets)
        )
        for (row, kind, start, end, match_start, _), probability, is_accepted in zip(
            candidates, probabilities, accepted, strict=True
        ):
            if is_accepted or kind != MODEL_KIND:
                spans[row].append((kind, start, end, probability, match_start))
        return spans


def label_findings_with_rules(documents: DataFrame) -> DataFrame:
    """Return ``before``, ``value`` and ``after`` for every candidate, with a rule-based ``is_secret`` label.

    Use the result to bootstrap training when no findings have been reviewed yet, and as input for manual review.
    """

    def label_candidates(texts: pa.Array) -> Sequence:
        findings = [[] for _ in range(len(texts))]
        for row, kind, *_, snippet in _iter_candidates(texts):
            findings[row].append((*snippet, kind != MODEL_KIND))
        return [findings]

    result_schema = "findings array<struct<before string, value string, after string, is_secret boolean>>"
    return with_text_results(
        repartition_small_scan(documents.select("text")),
        "text",
        label_candidates,
        result_schema,
    ).select(F.inline("findings"))


def _prepare_examples(findings: DataFrame) -> DataFrame:
    """Deduplicate the labelled findings and add a ``held_out`` flag based on a hash of the value."""
    valid_df = findings.filter(
        F.isnotnull("is_secret") & (F.col("value") != "")
    ).select(
        F.right(as_valid_utf8("before"), F.lit(BEFORE)).alias("before"),
        as_valid_utf8("value").alias("value"),
        F.left(as_valid_utf8("after"), F.lit(AFTER)).alias("after"),
        "is_secret",
    )
    return valid_df.distinct().withColumn("held_out", F.crc32("value") % 4 == 0)


def _unpack_examples(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[list[Snippet], np.ndarray]:
    snippets = list(
        zip(*[examples[name].to_pylist() for name in _SNIPPET_COLUMNS], strict=True)
    )
    return snippets, np.array(examples["is_secret"].to_pylist(), bool)


def _select_split(
    examples: Sequence[tuple[Snippet, bool]], held_out: bool
) -> tuple[list[Snippet], np.ndarray]:
    """Select the training or held-out synthetic examples, using the same split as ``_prepare_examples``."""
    selected = [
        example
        for example in examples
        if (zlib.crc32(example[0][1].encode()) % 4 == 0) == held_out
    ]
    return [snippet for snippet, _ in selected], np.array(
        [label for _, label in selected], bool
    )


def _train_epoch(
    network: CharCnn, examples: DataFrame, shards: int, generated: int, epoch: int
) -> CharCnn:
    """Train a copy of the network on each shard, augmented with synthetic examples, and average the weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        seed = shard["shard"][0].as_py() * _EPOCHS + epoch
        snippets, labels = _unpack_examples(
            shard.sort_by(
                [(name, "ascending") for name in (*_SNIPPET_COLUMNS, "is_secret")]
            )
        )
        synthetic_snippets, synthetic_labels = _select_split(
            generate_synthetic_findings(snippets, generated, seed + 1), held_out=False
        )
        weights = fine_tune(
            network,
            snippets + synthetic_snippets,
            np.append(labels, synthetic_labels),
            seed,
        ).flat_weights()
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "units": np.rint(weights / _WEIGHT_UNIT).astype(np.int64),
            }
        )

    ship_library(examples.sparkSession)
    sharded_df = examples.withColumn(
        "shard", F.pmod(F.xxhash64(*_SNIPPET_COLUMNS, F.lit(epoch)), F.lit(shards))
    )
    weights_df = (
        sharded_df.repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place bigint, units bigint")
    )
    mean_weights = (
        weights_df.groupBy("place")
        .agg(F.avg("units").alias("units"))
        .toArrow()
        .sort_by("place")
    )
    return network.with_weights(mean_weights["units"].to_numpy() * _WEIGHT_UNIT)


def _compute_logit_histogram(network: CharCnn, examples: DataFrame) -> list[np.ndarray]:
    """Return a histogram of the examples as four arrays: binned logit, label, assignment flag and count."""

    def score_batches(batches: Batches) -> Iterator[Sequence]:
        for snippets, labels in map(_unpack_examples, batches):
            yield np.floor(
                network.logits(snippets) / _LOGIT_UNIT
            ) * _LOGIT_UNIT, labels, _detect_assignments(snippets)

    scored_df = map_batches(
        examples, score_batches, "logit double, is_secret boolean, assigned boolean"
    )
    counts = scored_df.groupBy(scored_df.columns).count().toArrow()
    return [
        column.to_numpy()
        for column in counts.sort_by(
            [(name, "ascending") for name in scored_df.columns]
        ).columns
    ]


def _calibrate_model(
    network: CharCnn,
    examples: DataFrame,
    synthetic_snippets: list[Snippet],
    synthetic_labels: np.ndarray,
    recall: float,
) -> SecretModel:
    """Calibrate the logits and choose thresholds that reach the target recall.

    The recall must also hold for the synthetic secrets alone, or many easy rule matches would mask misses on them.
    """
    synthetic_histogram = (
        network.logits(synthetic_snippets),
        synthetic_labels,
        _detect_assignments(synthetic_snippets),
        np.ones(len(synthetic_snippets), np.int64),
    )
    logits, labels, is_assigned, counts = map(
        np.append, synthetic_histogram, _compute_logit_histogram(network, examples)
    )
    features = np.column_stack([np.ones(len(logits)), logits])
    calibration = fit_logistic(
        features, labels, ridge=1.0, prior=np.array([0.0, 1.0]), counts=counts
    )
    probabilities = sigmoid(features @ calibration)
    is_synthetic = np.arange(len(logits)) < len(synthetic_snippets)

    def compute_threshold(secret_mask: np.ndarray) -> float:
        masks = (
            [secret_mask, secret_mask & is_synthetic]
            if (secret_mask & is_synthetic).any()
            else [secret_mask]
        )
        return min(
            compute_recall_threshold(probabilities[mask], recall, counts[mask])
            for mask in masks
        )

    thresholds = compute_threshold(labels & ~is_assigned), compute_threshold(
        labels & is_assigned
    )
    return SecretModel(network, tuple(calibration.tolist()), thresholds)


def train_secret_model(
    findings: DataFrame, recall: float = 0.98, *, generated: int = 12_000
) -> SecretModel:
    """Fit the model on all labelled findings, which use the output schema of ``label_findings_with_rules``.

    The network is pretrained on synthetic examples; ``generated`` sets how many to generate. Tasks then fine-tune
    it on shards of the findings, and Spark averages their weights after each epoch. A quarter of the values,
    chosen by hash, is held out, and all findings with those values are used for calibration and threshold
    selection. Duplicate findings count once, and rows without a value or a label are dropped.
    """
    if not 0 < recall < 1:
        raise ValueError("Expected 0 < recall < 1.")
    synthetic = generate_synthetic_findings([], generated)
    train_split = _select_split(synthetic, held_out=False)
    held_out_split = _select_split(synthetic, held_out=True)
    with short_lived_steps(findings.sparkSession):
        train_windows = F.sum(
            F.when(~F.col("held_out"), F.ceil(F.length("value") / BODY))
        )
        examples, metrics = step(
            _prepare_examples(findings),
            windows=train_windows,
            held_out=F.count_if("held_out"),
        )
        if not (metrics["windows"] or train_split[0]) or not (
            metrics["held_out"] or held_out_split[0]
        ):
            raise ValueError(
                "There are too few findings to train on and to hold out. Add some, or generated ones."
            )
        network = train(*train_split)
        if metrics["windows"]:
            shards = math.ceil(metrics["windows"] / _WINDOWS_PER_SHARD)
            for epoch in range(_EPOCHS):
                network = _train_epoch(
                    network, examples.filter("NOT held_out"), shards, generated, epoch
                )
        return _calibrate_model(
            network, examples.filter("held_out"), *held_out_split, recall
        )


def scan_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array of spans (``kind``, ``start``, ``end``, ``probability``), sorted by start, then kind.

    Offsets are zero-based code point positions, and the end is exclusive. A span covers the secret but not the
    name it is assigned to; ``match_start`` is the start of the full match, including that name. Rule matches are
    always kept and may overlap; the network adds spans of kind ``model``. Null and empty texts have no spans,
    long texts are not truncated, and duplicate rows get identical spans.
    """
    return with_text_results(
        repartition_small_scan(documents),
        "text",
        lambda texts: [model.spans(texts)],
        f"secrets {_SPANS_SCHEMA}",
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Replace every secret in ``text`` with ``[SECRET]``. Nulls and texts without secrets are left unchanged."""

    def redact(texts: pa.Array) -> Sequence:
        row_spans = enumerate(model.spans(texts))
        return [
            [
                _redact_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in row_spans
            ]
        ]

    redacted_col = make_unique_column_name(documents, "_changed")
    redacted_df = with_text_results(
        repartition_small_scan(documents), "text", redact, f"{redacted_col} string"
    )
    updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted_col).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    return redacted_df.withColumns(updates).drop(redacted_col)
