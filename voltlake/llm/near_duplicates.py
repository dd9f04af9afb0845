"""Cluster near-duplicate documents using weighted MinHash with LSH banding over TF-IDF shingles.

1. Compute document frequencies over the whole corpus and use them to weight each document's shingles.
2. Compute MinHash signatures and band keys. Skip documents with too much weight in unique shingles, since they
   provably cannot reach the threshold with any other document. Then deduplicate identical texts.
3. Verify the texts in each bucket against a representative, the text with the highest fraction of shared weight.
   This resolves a group of duplicates of any size with one comparison per text.
4. If a bucket still contains several clusters, verify the texts outside the representative's cluster against all
   others. This guarantees that any two texts that share a bucket and meet the threshold are in the same cluster.

Verification runs in tiles of bounded size and returns only the edges that merge clusters, never all pairs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import (
    RaggedArray,
    factorize,
    lengths_to_offsets,
    to_contiguous_array,
)
from voltlake.llm.blocks import DocumentBlocks
from voltlake.llm.identity import DOCUMENT_KEY, KEY_SCHEMA, filter_documents
from voltlake.llm.tasks import CHUNK_BYTES, Columns, table_builder, sanitize_text
from voltlake.llm.weighted_minhash import band_keys, count_shingles, sample
from voltlake.operators.components import connected_components
from voltlake.operators.joins import lookup_join
from voltlake.session import releasing_shuffles
from voltlake.sources.scratch import materialize, materialized

# ``node`` is the hash of a text. Only shingles that also occur in another document are stored, with their weights.
VECTOR_SCHEMA = "node binary, weight double, shared_weight double, bands array<bigint>, shingles binary, weights binary"
EDGE_SCHEMA = "a binary, b binary"

# Floating-point tolerance, so a similarity equal to the threshold passes regardless of summation order.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle's weight is ``(1 + ln tf) * (1 + idf_strength * log(N / df) / log N)``. The IDF term is scaled
    because a text with thousands of copies would otherwise be treated as boilerplate, and its copies would be
    compared only by their few edits. The default bands detect a pair with similarity 0.8 with probability 0.9996.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_strength: float = 1.0
    bands: int = 20
    samples_per_band: int = 5
    seed: int = 0


def _build_shingle_vectors(
    config: SimilarityConfig,
    corpus_size: int,
    documents: pa.Table,
    count: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    texts = RaggedArray.from_bytes(documents["text"])
    shingles, term_freq = count_shingles(texts, config.shingle_words)
    doc_freq = count(shingles.values)
    idf = np.maximum(1 - np.log(doc_freq) / math.log(max(corpus_size, 2)), 0)
    weights = shingles.with_values(
        ((1 + np.log(term_freq)) * (1 + config.idf_strength * idf)).astype(np.float32)
    )
    total_weight = shingles.sum(weights.values)
    shared_weight = shingles.sum(weights.values * (doc_freq > 1))

    is_candidate = (total_weight > 0) & (
        shared_weight >= (config.threshold - TOLERANCE) * total_weight
    )
    n_samples = config.bands * config.samples_per_band
    signatures = [
        sample(shingles[row], weights[row], n_samples, config.seed)
        for row in np.flatnonzero(is_candidate)
    ]
    bands = band_keys(
        np.array(signatures, np.uint64).reshape(-1, n_samples), config.bands
    )
    keep_mask = is_candidate[shingles.owners] & (doc_freq > 1)
    return {name: documents[name] for name in DOCUMENT_KEY} | {
        "node": [xxhash.xxh3_128_digest(texts[row]) for row in range(len(texts))],
        "weight": total_weight,
        "shared_weight": shared_weight,
        "bands": RaggedArray(
            bands.ravel(), lengths_to_offsets(is_candidate * config.bands)
        ).to_lists(),
        "shingles": shingles.where(keep_mask).to_bytes(),
        "weights": weights.where(keep_mask).to_bytes(),
    }


def _verify_candidates(tile: pa.Table, threshold: float) -> Columns:
    """Return edges from each probe's cluster to the clusters of members that share a band and meet the threshold."""
    shingles = RaggedArray.from_bytes(tile["shingles"], np.uint64)
    weights = RaggedArray.from_bytes(tile["weights"], np.float32)
    codes = shingles.with_values(factorize(shingles.values)[0])
    bands = RaggedArray.from_lists(tile["bands"]).values.reshape(len(tile), -1)
    weight, shared_weight, is_member = (
        tile[name].to_numpy() for name in ("weight", "shared_weight", "is_member")
    )
    labels = to_contiguous_array(tile["label"]).dictionary_encode()
    cluster_ids = labels.indices.to_numpy().copy()

    def filter_by_jaccard(
        probe: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap
            >= (threshold - TOLERANCE) * (weight[probe] + weight[candidates] - overlap)
        ]

    edges = []
    probe_weights = np.zeros(len(codes.values), np.float32)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        candidates = np.flatnonzero(is_member & (cluster_ids != cluster_ids[probe]))
        candidates = filter_by_jaccard(
            probe,
            candidates,
            np.minimum(shared_weight[candidates], shared_weight[probe]),
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        probe_weights[codes[probe]] = weights[probe]
        member_weights = weights.take(candidates)
        overlap = member_weights.sum(
            np.minimum(
                member_weights.values, probe_weights[codes.take(candidates).values]
            )
        )
        probe_weights[codes[probe]] = 0
        matched_ids = np.unique(
            cluster_ids[filter_by_jaccard(probe, candidates, overlap)]
        )
        edges += [(cluster_ids[probe], matched_id) for matched_id in matched_ids]
        cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_ids[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return {"a": labels.dictionary.take(src), "b": labels.dictionary.take(dst)}


def _assign_bucket_representatives(
    texts: DataFrame, probe_condition: Column
) -> DataFrame:
    """Assign a ``hub``, the label of the bucket's representative, to the texts in each bucket with several labels."""
    entries = texts.select(
        "node", "label", "oddness", "size", F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(F.struct("oddness", "label"))["label"].alias("hub"),
        F.expr("min(label) <> max(label) AS is_mixed"),
    )
    assignments = lookup_join(entries, buckets.where("is_mixed"), ["bucket"], "inner")
    return (
        assignments.select("hub", "node", "label", "size")
        .distinct()
        .withColumn("probes", probe_condition)
    )


def _build_comparison_tiles(assignments: DataFrame, tile_bytes: int) -> DataFrame:
    """Partition each hub's probes into rows and all its texts into columns, so each pair falls in exactly one tile."""
    grids = assignments.groupBy("hub").agg(
        F.expr(f"sum(if(probes, size, 0)) DIV {tile_bytes} + 1 AS rows"),
        F.expr(f"sum(size) DIV {tile_bytes} + 1 AS columns"),
    )
    tiles_expr = """inline(array_union(
        transform(sequence(0, rows - 1), n -> named_struct('row', n, 'column', own_column)),
        if(probes, transform(sequence(0, columns - 1), n -> named_struct('row', own_row, 'column', n)), array())))"""
    return (
        lookup_join(assignments, grids, ["hub"], "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), rows) AS own_row",
            "pmod(xxhash64(node), columns) AS own_column",
        )
        .selectExpr("*", tiles_expr)
        .selectExpr(
            "*",
            "probes AND row = own_row AS is_probe",
            "column = own_column AS is_member",
        )
        .select("hub", "row", "column", "node", "label", "is_probe", "is_member")
    )


def _apply_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.toDF("label", "merged"), ["label"])
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _merge_clusters(
    texts: DataFrame,
    vectors: DataFrame,
    probe_condition: Column,
    threshold: float,
    tile_bytes: int,
) -> DataFrame:
    """Verify candidate pairs and return the connected components of the resulting label graph."""
    build_table = table_builder(EDGE_SCHEMA)
    tiles = _build_comparison_tiles(
        materialize(_assign_bucket_representatives(texts, probe_condition)), tile_bytes
    ).join(vectors, "node")
    edges = tiles.groupBy("hub", "row", "column").applyInArrow(
        lambda tile: build_table(_verify_candidates(tile, threshold)), EDGE_SCHEMA
    )
    return connected_components(edges)


@materialized
def duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the document key, ``class_id``, ``class_size`` and ``is_kept`` for each input row.

    A class is a cluster of transitively connected near duplicates. Its id is its minimum ``doc_id``, and that
    document is the one kept; a null id is kept only if the cluster has no other. Texts without words, including
    nulls, match only identical texts. ``block_bytes`` limits how much data a task holds at once.
    """
    with releasing_shuffles(docs.sparkSession):
        blocks = DocumentBlocks(docs, block_bytes)
        documents = materialize(
            blocks.apply_with_counts(
                lambda texts: count_shingles(texts, config.shingle_words)[0].values,
                partial(_build_shingle_vectors, config, blocks.documents),
                f"{KEY_SCHEMA}, {VECTOR_SCHEMA}",
            )
        )
        vectors = materialize(
            documents.drop(*DOCUMENT_KEY)
            .where("size(bands) > 0")
            .dropDuplicates(["node"])
        )
        size_expr = "length(shingles) + length(weights) + 8 * size(bands) AS size"
        texts = vectors.selectExpr(
            "node",
            "node AS label",
            "bands",
            "1 - shared_weight / weight AS oddness",
            size_expr,
        )
        first_pass = _merge_clusters(
            texts, vectors, F.expr("label = hub"), config.threshold, block_bytes
        )
        texts = materialize(_apply_component_labels(texts, first_pass))
        second_pass = _merge_clusters(
            texts, vectors, F.expr("label <> hub"), config.threshold, block_bytes
        )

    members = _apply_component_labels(
        _apply_component_labels(
            documents.selectExpr(*DOCUMENT_KEY, "node AS label"), first_pass
        ),
        second_pass,
    )
    members = materialize(
        members.withColumn(
            "rank", F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        )
    )
    clusters = members.groupBy("label").agg(
        F.min("rank").alias("first"), F.expr("count(*) AS class_size")
    )
    return lookup_join(members, clusters, ["label"]).selectExpr(
        *DOCUMENT_KEY,
        "first.doc_id AS class_id",
        "class_size",
        "rank = first AS is_kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per cluster, even if several rows share the kept document's id and text."""
    clusters = duplicate_classes(docs, config).where("class_size > 1")
    duplicate_keys = (
        clusters.groupBy(*DOCUMENT_KEY, "is_kept")
        .count()
        .where("NOT is_kept OR count > 1")
    )
    unique_docs = filter_documents(docs, duplicate_keys, keep=False)
    if duplicate_keys.where("is_kept").isEmpty():
        return unique_docs
    repeated_docs = filter_documents(docs, duplicate_keys.where("is_kept"), keep=True)
    deduplicated = repeated_docs.groupBy("doc_id", sanitize_text("text")).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
