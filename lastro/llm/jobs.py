"""Jobs that run the operators on the corpus tables with production settings.

Each job is a function ``(spark, data_dir) -> DataFrame``. It reports on full tables and replaces large outputs
with digests so that runs can be compared. Models are trained on a subset of the labels, and ``held_out``
marks the documents reserved for evaluation.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import bpe
from lastro.llm.decontamination import build_contamination_report
from lastro.llm.lattice import PieceVocabulary
from lastro.llm.lm_scoring import score_documents
from lastro.llm.minhash import MinHash
from lastro.llm.near_duplicates import find_near_duplicate_groups
from lastro.llm.neighbours import find_nearest_neighbours
from lastro.llm.quality import fit_from_labels, rank_quality
from lastro.llm.secret_scan import (
    KINDS,
    MODEL_KIND,
    RULES,
    train_secret_model,
    label_findings_with_rules,
    scan_secrets,
)
from lastro.llm.sharding import shuffle_into_shards
from lastro.llm.tables import in_fold, read_table, resolve_tokenizer_path
from lastro.llm.toxicity import THRESHOLD, ToxicityModel, learn_toxicity, score_toxicity

BPE_RANKS = "byte_bpe_50k.tiktoken"
SUBWORD_MODEL = "piece_bpe_32k.model"


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its stored size and checksum."""
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), num_shards
    )
    return sharded.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of near-duplicate documents, using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to at most 20% of an item's words."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(1, 3)
    ranker = fit_from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    ranked = rank_quality(documents, ranker, columns=["doc_id"])
    return ranked.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("good").cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def _compute_id_digests(ids: pa.Array) -> pa.Array:
    flat_ids = ids.values.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(flat_ids[start:stop]).hexdigest()
        for start, stop in pairwise(ids.offsets.to_numpy())
    ]
    return pa.array(digests, pa.string())


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS, tokenizer_dir))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
    )
    return bpe.decode(encoded, bpe.token_table(spark, ranks)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_compute_id_digests, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    return learn_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of each document, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_corpus_toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def document_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword and whole-word models, holding out a seventh."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    scored = score_documents(
        documents,
        PieceVocabulary.read(resolve_tokenizer_path(SUBWORD_MODEL, tokenizer_dir)),
        ~F.col("held_out"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, a digest of rule matches, and all spans, including the model's.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_secrets(
        documents, train_secret_model(label_findings_with_rules(documents))
    )

    def format_spans(spans_expr: str) -> Column:
        sort_keys = f"span.match_start, array_position(array{tuple(KINDS)}, span.kind)"
        entry = "concat_ws(':', span.kind, span.match_start, span.end) AS entry"
        return F.expr(
            f"array_join(sort_array(transform({spans_expr}, span -> struct({sort_keys}, {entry}))).entry, ',')"
        )

    return scanned.select(
        "doc_id",
        *[
            F.expr(
                f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULES
        ],
        F.sha2(
            format_spans(f"filter(secrets, span -> span.kind != '{MODEL_KIND}')"), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
