"""Score document toxicity from the clauses matched by a weighted pattern grammar (see ``toxicity_grammar``).

Two components are learned from labelled documents: a lexicon of insult words and stems, and a calibration that
maps a document's clause weights to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.fitting import (
    MAX_LABELLED,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from lastro.llm.tasks import (
    Batches,
    byte_sizes,
    map_batches,
    slices,
    make_unique_column_name,
    with_text_results,
)
from lastro.llm.tokens import Tokens, split_case_folded
from lastro.llm.toxicity_grammar import (
    INSULT,
    PLAIN,
    ROLE_WORDS,
    SEED_INSULTS,
    THREAT,
    grammar,
)
from lastro.operators.frames import repartition_small_scan
from lastro.sources.workspace import short_lived_steps

THRESHOLD = 0.3

_CLAUSE_ENDS = ".!?;\n"
_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[.!?;\n,"“”„«»]""")
_ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}
_STEM_LENGTHS = range(3, 9)
_PLAIN_SYMBOL_WEIGHTS = ((PLAIN, 1.0),)

# Minimum number of toxic documents a term must appear in to be learned.
_MIN_DOCUMENTS = 3

# Default weight without labels. A weight w means the word makes a document toxic with probability 1 - exp(-w).
_SEED_WEIGHT = 1.5

# Default coefficients without labels: intercept, total weight, max clause weight and weight per 100 tokens.
_PRIOR = (-4.0, 1.0, 1.0, 0.5)


def _tokenize(texts: pa.Array) -> Tokens:
    punctuation = f'{_CLAUSE_ENDS},"'.encode()
    return split_case_folded(
        texts,
        lambda chunk: _TOKEN.findall(chunk.casefold().replace("’", "'")),
        punctuation,
        inner=b"'",
    )


def _get_lexicon_terms(word: str) -> list[str]:
    """Return the lexicon terms that would match the word: the word itself and its stems, suffixed with ``*``."""
    if word in _ROLES or word in _CLAUSE_ENDS:
        return []
    return [
        word,
        *[f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)],
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insult words and stems, plus calibration coefficients. The defaults work without labels."""

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, _SEED_WEIGHT)
    )
    coefficients: tuple[float, ...] = _PRIOR

    def _readings(self, words: pa.Array) -> dict[int, tuple[tuple[str, float], ...]]:
        """Map the code of each non-plain word to its candidate (symbol, weight) pairs. Abusive words have two."""
        prefix_length = _STEM_LENGTHS[0]
        symbols_by_code = {}
        prefixes = pa.array(
            {term[:prefix_length] for term in (*self.insults, *_ROLES)}, words.type
        )
        codes = pc.indices_nonzero(
            pc.is_in(pc.utf8_slice_codeunits(words, 0, prefix_length), prefixes)
        )
        for code, word in zip(
            codes.to_numpy().tolist(),
            words.take(codes).to_numpy(zero_copy_only=False),
            strict=True,
        ):
            if role := _ROLES.get(word):
                symbols_by_code[code] = (
                    (*_PLAIN_SYMBOL_WEIGHTS, (THREAT, _SEED_WEIGHT))
                    if role == THREAT
                    else ((role, 1.0),)
                )
            elif weight := max(
                (self.insults.get(term, 0.0) for term in _get_lexicon_terms(word)),
                default=0.0,
            ):
                symbols_by_code[code] = (*_PLAIN_SYMBOL_WEIGHTS, (INSULT, weight))
        return symbols_by_code

    def clauses(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and weight of each clause with an abusive word. Others cannot match and are skipped."""
        symbols_by_code = self._readings(tokens.vocabulary)
        is_abusive = np.zeros(len(tokens.vocabulary), bool)
        is_abusive[
            [
                code
                for code, candidates in symbols_by_code.items()
                if len(candidates) > 1
            ]
        ] = True
        is_clause_end = pc.is_in(
            tokens.vocabulary, pa.array(_CLAUSE_ENDS, pa.large_string())
        ).to_numpy(zero_copy_only=False)
        clause_offsets = np.union1d(
            np.flatnonzero(is_clause_end[tokens.codes]) + 1, tokens.bounds
        )
        matched = np.unique(
            clause_offsets.searchsorted(
                np.flatnonzero(is_abusive[tokens.codes]), "right"
            )
            - 1
        )
        spans = (
            tokens.codes[clause_offsets[clause] : clause_offsets[clause + 1]].tolist()
            for clause in matched
        )
        weights = [
            grammar().best_weight(
                symbols_by_code.get(code, _PLAIN_SYMBOL_WEIGHTS) for code in span
            )
            for span in spans
        ]
        return tokens.bounds.searchsorted(
            clause_offsets[matched], "right"
        ) - 1, np.array(weights)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibration features and the number of matched clauses for each text."""
        tokens = _tokenize(texts)
        doc_indices, weights = self.clauses(tokens)
        total_weight = np.bincount(doc_indices, weights, len(texts))
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, doc_indices, weights)
        log_features = np.log1p(
            [
                total_weight,
                max_weight,
                100 * total_weight / np.maximum(tokens.counts, 1),
            ]
        )
        return np.column_stack([np.ones(len(texts)), *log_features]), np.bincount(
            doc_indices, minlength=len(texts)
        )

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features, clause_counts = self.features(texts)
        return sigmoid((features * self.coefficients).sum(axis=1)), clause_counts


def _compute_term_frequencies(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return each text's terms and their frequencies: distinct matching words per 200 tokens, capped at 2.

    Frequencies are length-normalized because long texts contain many words by chance. Words are deduplicated
    because repetition adds no signal.
    """
    tokens = _tokenize(texts)
    terms, word_counts = tokens.distinct()[0].split_again(_get_lexicon_terms).distinct()
    return terms, np.minimum(
        word_counts * 200 / np.maximum(tokens.counts[terms.owners], 200), 2
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms with a higher total frequency in toxic than in clean documents, largest difference first."""

    def count_terms(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in slices(byte_sizes(batch["text"])):
                terms, frequencies = _compute_term_frequencies(batch["text"][row_slice])
                labels = batch["label"][row_slice].to_numpy()[terms.owners]
                signed_frequencies = np.rint(1000 * frequencies) * (2 * labels - 1)
                yield terms.vocabulary, np.bincount(terms.codes, labels), np.bincount(
                    terms.codes, signed_frequencies
                )

    partial_counts = map_batches(
        sample, count_terms, "term string, toxic bigint, surplus bigint"
    )
    term_totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("surplus").alias("surplus")
    )
    candidates = term_totals.filter(
        f"toxic >= {_MIN_DOCUMENTS} AND surplus > 0"
    ).orderBy(F.desc("surplus"), "term")
    return [row.term for row in candidates.limit(max_terms).collect()]


def select_insult_terms(
    terms: list[str],
    seeds: Sequence[str],
    doc_indices: np.ndarray,
    codes: np.ndarray,
    frequencies: np.ndarray,
    is_toxic: np.ndarray,
) -> dict[str, float]:
    """Weight the seed insults, then greedily add the terms that best explain the toxic documents not yet covered.

    Document ``doc_indices[i]`` contains the term ``codes[i]``. A term's log-likelihood gain must reach a description
    length penalty of log(100,000), which excludes words that merely co-occur with a real insult.
    """
    insults = {}
    is_uncovered = np.ones(len(is_toxic), bool)

    def compute_term_stats() -> list[np.ndarray]:
        weights = (
            frequencies * is_toxic[doc_indices],
            frequencies * ~is_toxic[doc_indices],
            is_toxic[doc_indices],
        )
        return [
            np.bincount(codes, weight * is_uncovered[doc_indices], len(terms))
            for weight in weights
        ]

    def add_term(code: int, rate: float) -> None:
        insults[terms[code]] = -math.log1p(-rate)
        is_uncovered[doc_indices[(codes == code) & (rate > 0.5)]] = False

    toxic_freq, clean_freq, _ = compute_term_stats()
    for code in map(terms.index, seeds):
        add_term(
            code,
            (toxic_freq[code] - math.expm1(-_SEED_WEIGHT))
            / (toxic_freq[code] + clean_freq[code] + 1),
        )
    while True:
        toxic_freq, clean_freq, toxic_doc_counts = compute_term_stats()
        rates = (toxic_freq + 0.5) / (toxic_freq + clean_freq + 1)
        base_rate = (is_toxic[is_uncovered].sum() + 0.5) / (is_uncovered.sum() + 1)
        gains = toxic_freq * np.log(rates / base_rate) + clean_freq * np.log(
            (1 - rates) / (1 - base_rate)
        )
        gains *= (rates > max(base_rate, 0.5)) & (toxic_doc_counts >= _MIN_DOCUMENTS)
        if gains.max(initial=0) < math.log(10**5):
            return insults
        add_term(gains.argmax(), rates[gains.argmax()])


def _collect_labelled_results(
    sample: DataFrame, func, result_schema: str
) -> tuple[np.ndarray, pa.Array]:
    results = (
        with_text_results(sample, "text", func, result_schema)
        .withColumn("hash", F.xxhash64("text"))
        .drop("text")
    )
    table = results.toArrow().sort_by("hash")
    return table["label"].to_numpy(), table[1].combine_chunks()


def _learn_insults(
    sample: DataFrame, seeds: Sequence[str], max_terms: int
) -> dict[str, float]:
    # Sort longest first, so that ties between terms covering the same documents go to the longest.
    terms = sorted(
        {*_select_candidate_terms(sample, max_terms), *seeds},
        key=lambda term: (-len(term.rstrip("*")), term),
    )
    vocabulary = pa.array(terms, pa.large_string())

    def extract_terms(texts: pa.Array) -> Sequence:
        doc_terms, frequencies = _compute_term_frequencies(texts)
        codes = (
            pc.index_in(doc_terms.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[doc_terms.codes]
        )
        matched_indices = np.flatnonzero(codes >= 0)
        entries = pa.StructArray.from_arrays(
            [codes[matched_indices], frequencies[matched_indices]], ["code", "presence"]
        )
        return [
            pa.ListArray.from_arrays(
                matched_indices.searchsorted(doc_terms.bounds), entries
            )
        ]

    labels, term_lists = _collect_labelled_results(
        sample, extract_terms, "terms array<struct<code int, presence double>>"
    )
    columns = (
        column.to_numpy()
        for column in (
            term_lists.value_parent_indices(),
            *term_lists.flatten().flatten(),
        )
    )
    return select_insult_terms(terms, seeds, *columns, labels == 1)


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_INSULTS,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit the model to ``labels.toxic`` on a sample of at most ``max_labelled`` documents.

    The labels are used to reweight the lower-case ``seeds`` and to select more insults from the sample's top
    ``max_terms`` candidate words and stems. Without usable labels the seeds keep their default weight.
    """
    with short_lived_steps(documents.sparkSession):
        sample = repartition_small_scan(
            sample_labelled_documents(documents, labels, "toxic", max_labelled)
        )
        model = ToxicityModel(_learn_insults(sample, seeds, max_terms))
        targets, features = _collect_labelled_results(
            sample,
            lambda texts: [list(model.features(texts)[0])],
            "features array<double>",
        )
    feature_matrix = features.flatten().to_numpy().reshape(len(targets), len(_PRIOR))
    return replace(
        model,
        coefficients=tuple(
            fit_logistic(feature_matrix, targets, ridge=1.0, prior=_PRIOR).tolist()
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``n_clauses``, the number of matched clauses.

    Texts are never truncated, and each row is scored independently, so duplicate rows get equal scores.
    All texts without a match, including null and empty ones, get the same low score.
    """
    return with_text_results(
        repartition_small_scan(documents),
        "text",
        model.scores,
        "score double, n_clauses int",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose score is below the threshold, preserving all input columns."""
    score_col = make_unique_column_name(documents, "_score")
    scored = with_text_results(
        repartition_small_scan(documents),
        "text",
        lambda texts: model.scores(texts)[:1],
        f"{score_col} double",
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)
