"""Score documents with a unigram language model over subword pieces.

A document is modelled as its lowercased words, each prefixed with a space, followed by an end-of-sequence (EOS)
token. The model draws each token independently from an existing vocabulary plus EOS. The probability of a text
is the sum over all of its segmentations. No piece spans two words, so that sum factorises over the words, and
each distinct word in the corpus is scored by the lattice only once (see ``word_blocks``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.lattice import Lattice, PieceVocabulary
from lastro.llm.tasks import (
    SLICE_BYTES,
    Batches,
    byte_sizes,
    map_batches,
    ensure_deterministic,
    slices,
    materialize_result,
)
from lastro.llm.tokens import Tokens, sum_segments, split_words
from lastro.llm.word_blocks import BLOCK_BYTES, WordBlocks
from lastro.operators.iteration import step
from lastro.sources.workspace import materialized

# Prior strength: the vocabulary's initial scores carry the same weight as this many pieces of training text.
_PRIOR_PIECES = 10_000.0


def _tokenize_lowercase(texts: pa.Array) -> Tokens:
    return split_words(pc.ascii_lower(texts))


def _build_lattices(
    batches: Batches, vocab: PieceVocabulary
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for row_slice in slices(byte_sizes(batch["word"]), SLICE_BYTES // 8):
            yield batch[row_slice], Lattice(
                pc.binary_replace_slice(batch["word"][row_slice], 0, 0, " "), vocab
            )


def fit_piece_scores(
    word_counts: DataFrame, vocab: PieceVocabulary, passes: int
) -> tuple[PieceVocabulary, float]:
    """Fit piece scores to the word counts, returning the updated vocabulary and the total expected piece count.

    Each pass is one expectation maximisation (EM) iteration over all words. Each task emits at most one row per piece.
    """
    vocab_size = len(vocab.spellings)
    prior = _PRIOR_PIECES * np.exp(vocab.scores)
    train_words = word_counts.filter("count > 0")
    for iteration in range(max(passes, 1)):
        broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(vocab)

        def compute_expected_counts(
            batches: Batches, current_vocab=broadcast_vocab
        ) -> Iterator[Sequence]:
            piece_counts = np.zeros(vocab_size)
            for words, lattice in _build_lattices(batches, current_vocab.value):
                piece_counts += lattice.expected_uses(
                    words["count"].to_numpy(), vocab_size
                )
            yield piece_counts.nonzero()[0], piece_counts[piece_counts > 0]

        totals = (
            map_batches(train_words, compute_expected_counts, "piece int, uses double")
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        piece_counts = np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), minlength=vocab_size
        )
        if iteration < passes:
            vocab = PieceVocabulary(
                vocab.spellings,
                np.log((piece_counts + prior) / (piece_counts.sum() + _PRIOR_PIECES)),
            )
    return vocab, float(piece_counts.sum())


def _score_words(word_counts: DataFrame, vocab: PieceVocabulary) -> DataFrame:
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(vocab)

    def score_batches(batches: Batches) -> Iterator[Sequence]:
        for words, lattice in _build_lattices(batches, broadcast_vocab.value):
            yield words["word"], words["count"], lattice.log_marginals() / math.log(10)

    scored = map_batches(
        word_counts, score_batches, "word string, count bigint, score double"
    )
    return scored.select("word", F.struct("count", "score").alias("value"))


def _sum_document_scores(values: pa.Array, bounds: np.ndarray) -> Sequence:
    counts, scores = (field.to_numpy() for field in values.flatten())
    return np.diff(bounds), *(
        sum_segments(terms, bounds)
        for terms in (counts > 0, np.log10(counts + 1), scores)
    )


def score_documents(
    documents: DataFrame,
    vocab: PieceVocabulary,
    train_filter: Column | None = None,
    passes: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with ``text`` replaced by language model scores.

    Piece scores are fitted to the rows matching ``train_filter`` (all rows by default) for ``passes`` EM iterations;
    0 leaves them unchanged. ``score`` is the log10 probability of the text. ``base_score`` is the baseline from
    a whole-word model with add-one smoothing. ``n_tokens`` counts the words plus EOS, ``n_known`` counts those
    seen in training, and ``train_tokens`` is the total token count of the training rows.

    Null or empty text is scored as EOS alone. Every row is counted and scored, including duplicates. Unknown
    characters use byte fallback, so all scores are finite, even with no training rows.
    """
    documents = ensure_deterministic(documents)
    train_filter = F.lit(True) if train_filter is None else train_filter
    blocks = WordBlocks(documents, _tokenize_lowercase, train_filter, block_bytes)
    eos_count = documents.filter(train_filter).count()
    train_stats = {}

    def compute_block_scores() -> DataFrame:
        words = materialized(blocks.words())
        aggregated = words.groupBy("word").agg(F.sum("count").alias("count"))
        word_counts, metrics = step(
            aggregated, tokens=F.sum("count"), distinct=F.count_if(F.col("count") > 0)
        )
        fitted_vocab, expected_pieces = fit_piece_scores(word_counts, vocab, passes)
        train_stats.update(
            metrics, end=(eos_count + 1) / (eos_count + expected_pieces + 2)
        )
        eos_adjusted_vocab = PieceVocabulary(
            fitted_vocab.spellings,
            fitted_vocab.scores + math.log1p(-train_stats["end"]),
        )
        return blocks.joined(
            words, materialized(_score_words(word_counts, eos_adjusted_vocab))
        )

    block_scores = materialize_result(documents.sparkSession, compute_block_scores)
    document_scores = blocks.reassembled(
        block_scores,
        _sum_document_scores,
        "n_tokens bigint, n_known bigint, base_score double, score double",
    )
    train_tokens = (train_stats["tokens"] or 0) + eos_count
    distinct_tokens = train_stats["distinct"] + bool(eos_count)
    length_with_eos = F.col("n_tokens") + 1
    return document_scores.withColumns(
        {
            "n_tokens": length_with_eos,
            "n_known": F.col("n_known") + int(bool(eos_count)),
            "train_tokens": F.lit(train_tokens).cast("bigint"),
            "base_score": F.col("base_score")
            + math.log10(eos_count + 1)
            - length_with_eos * math.log10(train_tokens + distinct_tokens + 1),
            "score": F.col("score") + math.log10(train_stats["end"]),
        }
    )
