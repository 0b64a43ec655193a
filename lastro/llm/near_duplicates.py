"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning, and exact verification.

1. Sketch each document and collapse documents with identical shingle sets into one representative.
2. Group representatives that share a bucket into tiles of bounded size and compare their signatures.
3. Verify the remaining candidate pairs against their full shingle sets, producing a spanning forest of matches.
4. Oversized buckets were split into slices for step 2. Once the initial edges are known, compare the members
   outside each such bucket's largest component with all its other members. This covers every candidate while
   avoiding an all-pairs comparison within a large group of near duplicates.

Candidate pairs exist only inside a task. The shuffle carries one row per member and tile.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lastro.llm.minhash import BAND_BYTES, MinHash
from lastro.llm.tasks import (
    map_groups,
    materialize_result,
    as_valid_utf8,
    make_unique_column_name,
    with_text_results,
)
from lastro.llm.tokens import flatten_bytes
from lastro.operators.components import connected_components
from lastro.operators.frames import first_per_group, repartition_small_scan
from lastro.operators.iteration import step
from lastro.operators.joins import semi_join, lookup
from lastro.sources.workspace import materialized

# Approximate maximum number of documents and shingles per bucket slice. A tile covers one or two slices.
SLICE_DOCUMENTS = 256
_SLICE_SHINGLES = 2**20

# Rows that share an id are deduplicated by keeping the one with the highest rank.
_TEXT_RANK = "struct(coalesce(octet_length(text), 0), xxhash64(coalesce(text, '')))"

# One row per member and tile. A member is compared with those on the opposite side, or with all if its side is 0.
_TILE_MEMBER_SCHEMA = "tile bigint, band int, side int, id bigint, component bigint, n_shingles bigint, signature binary"
_TILE_MEMBER_COLUMNS = [column.split()[0] for column in _TILE_MEMBER_SCHEMA.split(", ")]


def _document_key() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key of at least 2**62 derived from the text hash."""
    return F.coalesce(
        F.col("doc_id").cast("bigint"),
        F.shiftrightunsigned(F.xxhash64(as_valid_utf8("text")), 2) + 2**62,
    )


def _compute_per_document(
    texts: DataFrame, batch_func, result_schema: str
) -> DataFrame:
    computed = with_text_results(
        repartition_small_scan(texts), "text", batch_func, result_schema
    )
    values = F.struct(
        *[name for name in computed.columns if name not in ("id", "text")]
    )
    return (
        computed.groupBy("id")
        .agg(F.max_by(values, F.expr(_TEXT_RANK)).alias("best"))
        .select("id", "best.*")
    )


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Sequence:
        sets = method.shingle_sets(batch)
        fingerprints = [
            xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
        ]
        return (
            [len(shingles) for shingles in sets],
            fingerprints,
            [row.tobytes() for row in method.signatures(sets)],
        )

    return _compute_per_document(
        texts, sketch_batch, "n_shingles bigint, fingerprint binary, signature binary"
    )


def _compute_shingle_sets(texts: DataFrame, method: MinHash) -> DataFrame:
    def serialize_shingles(batch: pa.Array) -> Sequence:
        return [[shingles.tobytes() for shingles in method.shingle_sets(batch)]]

    return _compute_per_document(
        texts.select("id", "text"), serialize_shingles, "shingles binary"
    )


def _slice_count(
    documents_expr: str, shingles_expr: str, slice_documents: int
) -> Column:
    return F.expr(
        f"least({documents_expr}, ceil(greatest({documents_expr} / {slice_documents}, {shingles_expr} / {_SLICE_SHINGLES})))"
    )


def _get_bucket_members(
    representatives: DataFrame, method: MinHash, slice_documents: int
) -> DataFrame:
    """Return one row per representative and bucket, excluding single-member buckets."""
    band_bytes = f"bigint(conv(hex(substring(signature, band * {BAND_BYTES} + 1, {BAND_BYTES})), 16, 10))"
    banded = representatives.selectExpr(
        "*", f"explode(sequence(0, {method.bands - 1})) AS band"
    ).selectExpr(
        f"shiftleft(bigint(band), {8 * BAND_BYTES}) + {band_bytes} AS bucket",
        "id",
        "n_shingles",
    )
    stats = banded.groupBy("bucket").agg(
        F.count("*").alias("documents"),
        F.sum("n_shingles").alias("shingles"),
        F.min("id").alias("leader"),
    )
    num_slices = _slice_count("documents", "shingles", slice_documents).alias("slices")
    return lookup(
        banded,
        materialized(
            stats.filter("documents > 1").select("bucket", "leader", num_slices)
        ),
        "bucket",
    )


def _assign_tiles_within_slices(members: DataFrame) -> DataFrame:
    """Assign one tile per slice, replicating the bucket's leader to each to connect duplicates across slices."""
    slice_ids_expr = "IF(id = leader, sequence(0, slices - 1), array(pmod(xxhash64(bucket, id), slices)))"
    sliced = members.selectExpr("bucket", "id", f"explode({slice_ids_expr}) AS slice")
    return sliced.selectExpr(
        "bucket",
        "xxhash64(bucket, slice) AS tile",
        "0 AS side",
        "id",
        "id AS component",
    )


def _assign_tiles_across_slices(
    members: DataFrame, components: DataFrame, slice_documents: int
) -> DataFrame:
    """Assign tiles that pair each member outside its bucket's largest component with every other member once."""
    labelled = lookup(members, components.withColumnRenamed("node", "id"), "id", "left")
    labelled = materialized(
        labelled.selectExpr(
            "bucket", "id", "n_shingles", "coalesce(root, id) AS component"
        )
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("documents", "shingles", "component")).alias("main"),
        F.sum("documents").alias("documents"),
        F.sum("shingles").alias("shingles"),
    )
    layout = bucket_stats.filter("documents > main.documents").select(
        "bucket",
        F.col("main.component").alias("largest"),
        _slice_count(
            "(documents - main.documents)",
            "(shingles - main.shingles)",
            slice_documents,
        ).alias("outside"),
        _slice_count("main.documents", "main.shingles", slice_documents).alias(
            "inside"
        ),
    )
    sliced = lookup(labelled, layout, "bucket").selectExpr(
        "bucket",
        "id",
        "component",
        "IF(component = largest, outside + pmod(xxhash64(id), inside), pmod(xxhash64(id), outside)) AS own",
        "explode(sequence(0, IF(component = largest, outside, outside + inside) - 1)) AS facing",
    )
    tile_expr = "xxhash64(bucket, least(own, facing), greatest(own, facing)) AS tile"
    return sliced.selectExpr(
        "bucket", tile_expr, "int(sign(own - facing)) AS side", "id", "component"
    )


def _find_candidate_pairs(
    tile_members: pa.RecordBatch, method: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices that pass pruning. Each pair is tested only in its first matching band."""
    tile, band, side, component, sizes = (
        tile_members[name].to_numpy()
        for name in ("tile", "band", "side", "component", "n_shingles")
    )
    signatures = flatten_bytes(tile_members["signature"])[0].reshape(
        len(tile_members), method.length
    )
    buckets = method.buckets(signatures)
    rows, pairs = np.arange(len(tile_members)), []
    remaining_in_tile = tile.searchsorted(tile, "right") - rows - 1
    for offset in range(1, remaining_in_tile.max() + 2):
        rows = rows[remaining_in_tile[rows] >= offset]
        left, right = rows, rows + offset
        mask = ((side[left] == 0) | (side[left] != side[right])) & (
            component[left] != component[right]
        )
        mask &= method.reaches_threshold(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        left = left[mask]
        left = left[
            (buckets[left] == buckets[left + offset]).argmax(axis=1) == band[left]
        ]
        pairs.append(method.plausible(signatures, left, left + offset))
    left, right = np.concatenate(pairs, axis=1)
    return left, right


def _find_verified_edges(
    tile_members: DataFrame,
    representatives: DataFrame,
    sets: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Return verified edges (``one``, ``other``) between the components of matching members in each tile."""

    def prune(tiles: pa.RecordBatch) -> Sequence:
        return tiles.take(np.union1d(*_find_candidate_pairs(tiles, method))).columns

    def verify(tiles: pa.RecordBatch) -> Sequence:
        data, offsets = flatten_bytes(tiles["shingles"])
        shingle_codes = (
            pa.array(data.view(np.uint64)).dictionary_encode().indices.to_numpy()
        )
        pairs = _find_candidate_pairs(tiles, method)
        components = tiles["component"].to_numpy()
        edges = method.confirmed(
            np.split(shingle_codes, offsets[1:-1] // 8), *pairs, components
        )
        return components[np.array(edges, np.int64).reshape(-1, 2).T]

    with_signatures = lookup(tile_members, representatives, "id").withColumn(
        "band", F.shiftright("bucket", 8 * BAND_BYTES)
    )
    candidates = map_groups(
        with_signatures.select(_TILE_MEMBER_COLUMNS), "tile", prune, _TILE_MEMBER_SCHEMA
    )
    return map_groups(
        lookup(candidates, sets, "id"), "tile", verify, "one bigint, other bigint"
    )


def _find_components(
    texts: DataFrame, representatives: DataFrame, method: MinHash, slice_documents: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each representative connected to one with a smaller id."""
    members, metrics = step(
        _get_bucket_members(representatives, method, slice_documents),
        crowded=F.expr("any(slices > 1)"),
    )
    candidates = materialized(members.select("id").distinct())
    sets = materialized(
        _compute_shingle_sets(semi_join(texts, candidates, "id"), method)
    )
    initial_components = connected_components(
        _find_verified_edges(
            _assign_tiles_within_slices(members), representatives, sets, method
        ),
        "one",
        "other",
    )
    if not metrics["crowded"]:
        return initial_components
    tile_members = _assign_tiles_across_slices(
        members.filter("slices > 1"), initial_components, slice_documents
    )
    return connected_components(
        _find_verified_edges(tile_members, representatives, sets, method).union(
            initial_components
        ),
        "one",
        "other",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    method: MinHash = MinHash(),
    slice_documents: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text without words matches nothing.
    Rows that share an id are deduplicated by keeping the longest text. A row with a null id gets a very large
    surrogate key derived from its text. Other columns are not returned.
    ``slice_documents`` bounds the work per task and does not affect the result.
    """

    def build_groups() -> DataFrame:
        texts = documents.select(_document_key().alias("id"), "doc_id", "text")
        sketches = materialized(_compute_sketches(texts, method))
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles", "signature"
        )
        representatives = materialized(by_fingerprint.agg(F.min("id").alias("id")))
        components = _find_components(texts, representatives, method, slice_documents)
        nodes = lookup(
            sketches,
            representatives.selectExpr("fingerprint", "id AS node"),
            "fingerprint",
            "left",
        )
        labelled = lookup(nodes, components, "node", "left").withColumn(
            "component_id", F.coalesce("root", "node", "id")
        )
        return labelled.selectExpr(
            "doc_id", "n_shingles", "component_id", "component_id = id AS kept"
        )

    return materialize_result(documents.sparkSession, build_groups)


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns."""
    key_col = make_unique_column_name(documents, "_key")
    row_col = make_unique_column_name(documents, "_row")
    canonical_ids = (
        find_near_duplicate_groups(documents, method)
        .filter("kept")
        .select(F.col("component_id").alias(key_col))
    )
    keyed = documents.select(
        _document_key().alias(key_col),
        F.expr(_TEXT_RANK).alias("rank"),
        F.struct("*").alias(row_col),
    )
    return (
        first_per_group(keyed, [key_col], ["rank DESC"])
        .join(canonical_ids, key_col, "left_semi")
        .select(f"{row_col}.*")
    )
