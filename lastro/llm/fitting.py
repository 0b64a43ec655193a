"""Fit small classifiers on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.tasks import as_valid_utf8
from lastro.sources.workspace import materialized

MAX_LABELLED = 20_000


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1 are ignored. Texts are deduplicated so that heavily repeated ones cannot dominate
    the sample. Conflicting labels for an id or a text are resolved by majority vote, with ties going to 1.
    """
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", as_valid_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialized(deduplicated.groupBy("text").agg(majority_label))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit logistic regression weights with an L2 penalty of ``ridge / 2`` times their squared distance from ``prior``.

    The loss is strictly convex, so Newton's method with step halving always converges. Empty input
    returns the prior. ``counts`` holds the sample weights: the number of examples each row represents.
    """
    prior = np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        losses = counts * (np.logaddexp(0, logits) - labels * logits)
        return losses.sum() + ridge / 2 * np.square(weights - prior).sum()

    weights, current_loss = prior, compute_loss(prior)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + ridge * (weights - prior)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while (new_loss := compute_loss(weights - step)) > current_loss:
            step /= 2
        if not current_loss - new_loss > 1e-10 * (1 + current_loss):
            return weights - step
        weights, current_loss = weights - step, new_loss
