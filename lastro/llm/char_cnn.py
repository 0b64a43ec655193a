"""A small character-level CNN that classifies a string in its surrounding context, implemented in NumPy.

Character embeddings pass through a convolution and ReLU. The feature maps are pooled separately over the left
context, the string itself and the right context, and a hidden layer maps the result to a single logit.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lastro.llm.fitting import sigmoid
from lastro.llm.tokens import counts_to_offsets

# A string with its context: (left context, string, right context).
Snippet = tuple[str, str, str]

BEFORE, BODY, AFTER = 24, 40, 8
_ZONES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + BODY),
    slice(BEFORE + BODY, BEFORE + BODY + AFTER),
)
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 24
_HIDDEN = 24
_BATCH_SIZE = 64
_MIN_STEPS = 150

# Embeddings are initialized with indicators for these classes. Code 0 is padding, and all non-ASCII characters map to 127.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "aeiouAEIOU",
    string.punctuation,
)


def windows(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width windows of character codes and each snippet's row offsets. Long strings span multiple windows."""
    rows, counts = [], []
    for before, value, after in snippets:
        starts = [*range(0, len(value) - BODY, BODY), max(len(value) - BODY, 0)]
        left, right = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        rows += [
            left + value[start : start + BODY].ljust(BODY, "\0") + right
            for start in starts
        ]
        counts.append(len(starts))
    codes = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
    return np.minimum(codes, 127).astype(np.uint8).reshape(
        len(rows), BEFORE + BODY + AFTER
    ), counts_to_offsets(counts)


@dataclass(frozen=True)
class CharCnn:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, dtype: type = np.float32) -> CharCnn:
        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        embedding = rng.normal(0, 0.3, (128, _EMBEDDING))
        embedding[:, : len(_CHARACTER_CLASSES)] = [
            [chr(code) in chars for chars in _CHARACTER_CLASSES] for code in range(128)
        ]
        conv_params = init_weights(_EMBEDDING * _KERNEL, _FILTERS), np.zeros(_FILTERS)
        head_params = (
            init_weights(4 * _FILTERS, _HIDDEN),
            np.zeros(_HIDDEN),
            init_weights(_HIDDEN),
        )
        return cls(
            *[
                weights.astype(dtype)
                for weights in (embedding, *conv_params, *head_params)
            ]
        )

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in vars(self).values()])

    def with_weights(self, weights: np.ndarray) -> CharCnn:
        """Return a model of the same shape with a copy of ``weights``, given in ``flat_weights`` order."""
        params = vars(self).values()
        parts = np.split(weights, np.cumsum([param.size for param in params])[:-1])
        return CharCnn(
            *[
                part.reshape(param.shape).astype(param.dtype)
                for part, param in zip(parts, params, strict=True)
            ]
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        patch_codes = sliding_window_view(
            np.pad(inputs, ((0, 0), (_KERNEL // 2, _KERNEL // 2))), _KERNEL, axis=1
        )
        patches = self.embedding.take(patch_codes, axis=0).reshape(
            inputs.size, _KERNEL * _EMBEDDING
        )
        features = np.maximum(patches @ self.filters + self.filter_bias, 0).reshape(
            *inputs.shape, _FILTERS
        )
        pooled = np.hstack(
            [
                *[features[:, zone].max(axis=1) for zone in _ZONES],
                features[:, _ZONES[1]].mean(axis=1),
            ]
        )
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden @ self.output, hidden, pooled, features, patches, patch_codes

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return one logit per snippet, taking the maximum over its windows."""
        if not snippets:
            return np.empty(0)
        inputs, offsets = windows(snippets)
        scores = [
            self._forward(inputs[start : start + 4 * _BATCH_SIZE])[0]
            for start in range(0, len(inputs), 4 * _BATCH_SIZE)
        ]
        return np.maximum.reduceat(np.concatenate(scores), offsets[:-1]).astype(float)

    def gradients(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | int = 1,
    ) -> list[np.ndarray]:
        """Return the gradients of the mean sample-weighted logistic loss, in field order."""
        logits, hidden, pooled, features, patches, patch_codes = self._forward(inputs)
        grad_logits = (
            sample_weights * (sigmoid(logits) - labels) / len(inputs)
        ).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        *grad_maxima, grad_mean = np.hsplit(grad_hidden @ self.hidden.T, 4)
        grad_features = np.zeros_like(features)
        for zone, grad_max in zip(_ZONES, grad_maxima, strict=True):
            np.put_along_axis(
                grad_features[:, zone],
                features[:, zone].argmax(axis=1)[:, None],
                grad_max[:, None],
                axis=1,
            )
        grad_features[:, _ZONES[1]] += grad_mean[:, None] / BODY
        grad_features = (grad_features * (features > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_features @ self.filters.T).reshape(-1, _EMBEDDING)
        codes = patch_codes.ravel().astype(np.intp)
        grad_embedding = np.column_stack(
            [np.bincount(codes, column, 128) for column in grad_patches.T]
        )
        grad_conv = patches.T @ grad_features, grad_features.sum(axis=0)
        return [
            grad_embedding,
            *grad_conv,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
        ]


def _optimize_with_adam(
    model: CharCnn, batches: Iterable[tuple], num_steps: int, initial_lr: float
) -> CharCnn:
    """Train a copy of the model with one Adam step per batch, decaying the learning rate linearly over ``num_steps``."""
    model = model.with_weights(model.flat_weights())
    params = list(vars(model).values())
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step, batch in enumerate(batches, 1):
        lr = (
            initial_lr
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            params, model.gradients(*batch), moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def train(
    snippets: Sequence[Snippet], labels: np.ndarray, num_steps: int = 700, seed: int = 0
) -> CharCnn:
    """Train a new model on random mini-batches. Return an untrained model if there are no snippets."""
    rng = np.random.default_rng(seed)
    model = CharCnn.untrained(rng)
    if not snippets:
        return model
    inputs, offsets = windows(snippets)
    batch_indices = (
        rng.integers(len(snippets), size=_BATCH_SIZE) for _ in range(num_steps)
    )
    batches = (
        (inputs[rng.integers(offsets[idx], offsets[idx + 1])], labels[idx])
        for idx in batch_indices
    )
    return _optimize_with_adam(model, batches, num_steps, 0.02)


def fine_tune(
    model: CharCnn, snippets: Sequence[Snippet], labels: np.ndarray, seed: int
) -> CharCnn:
    """Fine-tune a copy of the model for one epoch, or more on small datasets. Each snippet's window weights sum to 1."""
    rng = np.random.default_rng(seed)
    inputs, offsets = windows(snippets)
    window_counts = np.diff(offsets)
    labels, weights = np.repeat(labels, window_counts), np.repeat(
        1 / window_counts, window_counts
    )
    num_epochs = math.ceil(_MIN_STEPS * _BATCH_SIZE / len(inputs))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(inputs)) for _ in range(num_epochs)]
    )
    batch_indices = np.array_split(
        shuffled_indices, math.ceil(len(shuffled_indices) / _BATCH_SIZE)
    )
    return _optimize_with_adam(
        model,
        ((inputs[idx], labels[idx], weights[idx]) for idx in batch_indices),
        len(batch_indices),
        0.005,
    )
