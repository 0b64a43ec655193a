"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. A stage
receives the full output of the previous one, and all but the last preserve the document schema. Null and empty texts
pass every filter and produce no tokens. Duplicate rows are reduced to one. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import bpe
from lastro.llm.decontamination import drop_contaminated
from lastro.llm.jobs import BPE_RANKS, train_corpus_toxicity_model
from lastro.llm.minhash import MinHash
from lastro.llm.near_duplicates import drop_near_duplicates
from lastro.llm.secret_scan import (
    train_secret_model,
    redact_secrets,
    label_findings_with_rules,
)
from lastro.llm.tables import read_table, resolve_tokenizer_path
from lastro.llm.toxicity import drop_toxic
from lastro.sources.workspace import materialized


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return redact_secrets(docs, train_secret_model(label_findings_with_rules(docs)))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, replacing the text with ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode(docs, bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", with_secrets_redacted),
    ("byte_level_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
