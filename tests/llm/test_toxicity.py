"""Toxicity scoring tests. The abusive sentences are synthetic examples for the scorer to detect."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from lastro.llm import toxicity_grammar
from lastro.llm.jobs import document_toxicity
from lastro.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    learn_toxicity,
    score_toxicity,
)
from lastro.llm.transducers import Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    compute_held_out_recalls,
    generate_words,
    stored,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score(text: str) -> float:
    return ToxicityModel().scores(pa.array([text]))[0][0]


def run_transducer(
    transducer: Transducer, symbols: tuple[str, ...]
) -> list[tuple[tuple[str, ...], float]]:
    paths = [((), 1.0, 0)]
    for symbol in symbols:
        paths = [
            ((*prefix, output_symbol), weight * arc_weight, next_state)
            for prefix, weight, state in paths
            for output_symbol, arc_weight, next_state in transducer.arcs[state][symbol]
        ]
    return [
        (outputs, weight)
        for outputs, weight, state in paths
        if state in transducer.accepting
    ]


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)
    stages = toxicity_grammar.stages()
    alphabet = toxicity_grammar.ALPHABET
    random_sequences = [
        tuple(rng.choices(alphabet, [9, 1, 1, 1, 2, 2, 1, 1, 1], k=10))
        for _ in range(1_500)
    ]
    for symbols in [*product(alphabet, repeat=3), *random_sequences]:
        paths = [(symbols, 1.0)]
        for stage in stages:
            paths = [
                (outputs, weight * stage_weight)
                for inputs, weight in paths
                for outputs, stage_weight in run_transducer(stage, inputs)
            ]
        best_weight = toxicity_grammar.grammar().best_weight(
            [(symbol, 1.0)] for symbol in symbols
        )
        assert best_weight == pytest.approx(
            max((weight for _, weight in paths), default=0)
        )


@pytest.mark.parametrize(
    "abusive, harmless",
    [
        ("You are an idiot.", "You are not an idiot."),
        ("It is not raining, you idiot.", "You aren’t stupid."),
        ("I will kill you.", "This will kill the process."),
        ("I will hurt you!", "I will never hurt you!"),
        ('She said "hello", you moron.', 'She said "you moron" and left.'),
        ("He called. You are a loser.", "He called you a loser."),
        ("Du bist ein Trottel.", "Du bist kein Trottel."),
    ],
)
def test_score_depends_on_clause_context(abusive, harmless):
    assert score(abusive) >= THRESHOLD > score(harmless)


def test_addressee_raises_score_only_within_context_window():
    assert (
        score("idiot a b c you")
        == score("you a b c idiot")
        > score("idiot a b c d you")
        == score("you a b c d idiot")
    )


def test_training_learns_new_stems_and_suppresses_benign_seed_word(spark):
    rng = random.Random(1)

    def make_text(*inserted_words: str) -> str:
        return " ".join(
            [
                *generate_words(rng, 15, 60),
                *inserted_words,
                *generate_words(rng, 15, 60),
            ]
        )

    texts = [
        (
            make_text(f"zorb{rng.randrange(10**6)}")
            if doc_id % 5 == 0
            else make_text("trash")
        )
        for doc_id in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = learn_toxicity(documents(spark, texts), labels_df)
    assert set(model.insults) - set(toxicity_grammar.SEED_INSULTS) == {"zorb*"}
    unseen_texts = pa.array([make_text("Zorbish"), make_text("trash"), make_text()])
    assert (model.scores(unseen_texts)[0] >= THRESHOLD).tolist() == [True, False, False]


def test_scores_and_filters_edge_cases_without_valid_labels(spark):
    toxic_text = (
        EDGE_CASE_TEXTS[10] + " You idiot! I will hurt you! You worthless fool."
    )
    corpus_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, toxic_text],
        score="old",
        _score="kept",
        _results="kept",
    )
    model = learn_toxicity(
        corpus_df, spark.createDataFrame([(1, None), (None, 1)], LABELS_SCHEMA)
    )
    assert model.coefficients == ToxicityModel().coefficients
    scored = index_by_id(score_toxicity(corpus_df, model))
    assert len({scored[doc_id]["score"] for doc_id in range(len(EDGE_CASE_TEXTS))}) == 1
    assert scored[len(EDGE_CASE_TEXTS)]["n_clauses"] == 3
    assert (
        sorted(drop_toxic(corpus_df, model).collect())
        == sorted(corpus_df.collect())[:-1]
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_recall_per_class(spark, large_dir):
    toxic_recall, non_toxic_recall = compute_held_out_recalls(
        index_by_id(document_toxicity(spark, large_dir)),
        stored(large_dir, "labels"),
        "toxic",
    )
    assert toxic_recall > 0.93 and non_toxic_recall > 0.98
