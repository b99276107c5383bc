"""Near-duplicate text detection using MinHash LSH with tensored banding, verified on the full shingle sets.

Each text gets a few short *half keys*, and every pair of them keys one hash table. With 16 halves of 3 minhashes, 48
minhashes make 120 tables of 6, where independent bands would need 720. A pair with a similarity of 0.8 collides in at
least one table 99.98% of the time, and a pair at 0.85 is missed only 7 times in a million. See Andoni and Indyk,
"Efficient algorithms for substring near neighbor problem" (2006).

Buckets are never expanded into all pairs. Members are first compared with their bucket's leader, which resolves a
group of duplicates in linear time. If a bucket still spans several components, members that share too few shingles with
all other components combined are pruned, and the few that remain are compared in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.llm import arrays
from cartload.llm.components import connected_components, with_roots
from cartload.llm.lookup import CELL_SCHEMA, ShardedLookup
from cartload.llm.staging import (
    join_to_corpus,
    split_batches_by_chunk,
    hash_bucket,
    grand_total,
    compute_group_count,
    stage_with_row_ids,
    stage_with_cleanup,
    select_output_columns,
    transform_partitions,
    stage,
)
from cartload.llm.texts import Columns, TextBatch, compute_text_columns
from cartload.llm.tiles import group_into_tiles, iter_tiles

SHINGLES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80
    halves: int = 16
    hashes_per_half: int = 3

    def is_met(self, overlap, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    words = texts.lowered().words()
    # Pad each text with zeros so that a text with fewer than `width` words still produces one shingle.
    hashes = arrays.rolling_hashes(
        np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0), width
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[
        arrays.concat_ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(texts)), counts
        )
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = arrays.run_starts(arrays.sequence_indices(offsets), hashes)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_signatures(similarity: SimilarityConfig, texts: TextBatch) -> Columns:
    shingles, offsets = _build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    num_hashes = similarity.halves * similarity.hashes_per_half
    multipliers = (
        arrays.mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1
    ).reshape(similarity.halves, -1)
    half_keys = np.zeros((len(texts), similarity.halves), np.uint64)
    for half_index, permutations in enumerate(multipliers):
        key = np.uint64(half_index)
        for multiplier in permutations:
            key = arrays.mix64(
                key
                + np.minimum.reduceat(shingles * multiplier, offsets[:-1][sizes > 0])
            )
        half_keys[sizes > 0, half_index] = key
    # Two sums form a 128-bit fingerprint of each shingle set.
    fingerprints = np.column_stack(
        (
            arrays.segment_sums(shingles, offsets),
            arrays.segment_sums(arrays.mix64(shingles), offsets),
        )
    )
    row_offsets = np.arange(len(texts) + 1)
    return {
        "n_shingles": sizes,
        "identity": TextBatch(
            fingerprints.view(np.uint8).ravel(), 16 * row_offsets
        ).column(),
        "halves": arrays.to_list_array(
            half_keys.view(np.int64).ravel(), similarity.halves * row_offsets
        ),
    }


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`, `leader`) for every LSH bucket member except the leader.

    A table key can only collide if both its half keys do, so only shared half keys are paired. The leader is the member
    with the most frequent half keys, which in a group of edited copies is the one closest to the original.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_keys = half_keys.join(
        stage(half_keys.groupBy("half").count().where("count > 1")), "half"
    )
    by_node = shared_keys.groupBy("node").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.sum("count").alias("commonness"),
    )
    exploded = by_node.select("*", F.posexplode("halves").alias("place", "first"))
    pairs = exploded.select(
        "*", F.explode(F.slice("halves", 1, F.col("place"))).alias("second")
    )
    members = stage(
        pairs.select(
            F.xxhash64("first", "second").alias("bucket"), "node", "commonness"
        )
    )
    leaders = stage(
        members.groupBy("bucket").agg(
            F.max(F.struct("commonness", "node"))["node"].alias("leader")
        )
    )
    return stage(
        members.join(leaders, "bucket")
        .where("node != leader")
        .select("bucket", "node", "leader")
    )


def _stage_shingle_sets(corpus: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    def compute_shingles(texts: TextBatch) -> Columns:
        shingles, offsets = _build_shingle_sets(texts, width)
        return {
            "size": np.diff(offsets),
            "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
        }

    row_ids = pairs.select(F.explode(F.array("node", "leader")).alias("row")).distinct()
    texts = join_to_corpus(corpus, row_ids).select(
        F.col("row").alias("node"), "doc.text"
    )
    shingle_columns = compute_text_columns(
        lambda: compute_shingles, "size long, shingles array<long>", "text"
    )
    return stage(texts.withColumns(shingle_columns).drop("text"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("leader", "leader_size", "leader_shingles"), "leader"
    )
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
    overlap_counts = stage(
        joined.select("node", "leader", "size", "leader_size", overlap.alias("common"))
    )
    return overlap_counts.where(
        similarity.is_met(*map(F.col, ("common", "size", "leader_size")))
    ).select("node", "leader")


def _filter_candidate_nodes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the nodes that share enough shingles with other components to reach the similarity threshold.

    The shared shingle count is returned as `outside`. It is an upper bound, so no true match is pruned.
    """
    spark = shingle_sets.sparkSession
    total_shingles = grand_total(shingle_sets, "size")
    lookup = ShardedLookup.sized_for(spark, total_shingles)
    chunk = hash_bucket(
        compute_group_count(spark, total_shingles, SHINGLES_PER_BLOCK), "node"
    )
    chunks = stage(
        shingle_sets.withColumn("chunk", chunk)
        .repartition("chunk")
        .sortWithinPartitions("chunk")
    )

    def find_unique_root(roots: np.ndarray, key_starts: np.ndarray) -> np.ndarray:
        min_roots = np.minimum.reduceat(roots, key_starts)
        return np.where(
            min_roots == np.maximum.reduceat(roots, key_starts), min_roots, -1
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in split_batches_by_chunk(batches):
            shingles, offsets = arrays.flat(batch["shingles"])
            keys = lookup.keys(shingles.to_numpy().view(np.uint64))
            order = np.argsort(keys)
            key_starts = arrays.run_starts(keys[order])
            roots = np.repeat(batch["root"].to_numpy(), np.diff(offsets))
            yield lookup.ask(
                chunk_id,
                keys[order[key_starts]],
                find_unique_root(roots[order], key_starts),
            )

    def count_shared_shingles(nodes: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = arrays.flat(nodes["shingles"])
        num_shared = arrays.segment_sums(
            lookup.verdicts(responses, shingles.to_numpy().view(np.uint64)),
            offsets,
            np.int64,
        )
        return nodes.select(["node", "size"]).append_column(
            "outside", pa.array(num_shared)
        )

    responses = stage(
        lookup.answer(
            chunks.mapInArrow(build_requests, CELL_SCHEMA),
            np.int64,
            lambda *args: find_unique_root(*args) < 0,
        )
    )
    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    shared_counts = cogrouped.applyInArrow(
        count_shared_shingles, "node long, size long, outside long"
    )
    return shared_counts.where(
        100 * F.col("outside") >= similarity.percent * F.col("size")
    )


def _filter_to_mixed_buckets(members: DataFrame, *aggregations: Column) -> DataFrame:
    members = stage(members)
    buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_mixed"), *aggregations
    )
    return stage(
        members.join(stage(buckets.where("is_mixed").drop("is_mixed")), "bucket")
    )


def _find_tile_links(tile_group: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find edges between components that share an LSH bucket, skipping nodes already known to be connected."""
    shingles, offsets = arrays.flat(tile_group["shingles"])
    shingle_ids, unique_shingles = pd.factorize(shingles.to_numpy())
    half_keys = (
        arrays.flat(tile_group["halves"])[0].to_numpy().reshape(len(tile_group), -1)
    )
    sizes = np.diff(offsets)
    roots = tile_group["family"].to_numpy().copy()
    edges = []
    in_node = np.zeros(len(unique_shingles), bool)
    comparisons = (
        (node, right, is_diagonal)
        for left, right, is_diagonal in iter_tiles(tile_group, "root")
        for node in left
    )
    for node, right, is_diagonal in comparisons:
        candidates = right[
            (roots[right] != roots[node]) & ((right > node) | (not is_diagonal))
        ]
        candidates = candidates[
            (half_keys[candidates] == half_keys[node]).sum(axis=1) >= 2
        ]
        node_shingles = shingle_ids[offsets[node] : offsets[node + 1]]
        in_node[node_shingles] = True
        is_shared = in_node[
            shingle_ids[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_node[node_shingles] = False
        overlap = arrays.segment_sums(
            is_shared, arrays.lengths_to_offsets(sizes[candidates]), np.int64
        )
        matched_roots = np.unique(
            roots[
                candidates[similarity.is_met(overlap, sizes[node], sizes[candidates])]
            ]
        )
        edges += [(roots[node], root) for root in matched_roots]
        roots[np.isin(roots, matched_roots)] = roots[node]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _find_components(
    corpus: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    members = _assign_lsh_buckets(nodes)
    pairs = members.select("node", "leader").distinct()
    shingle_sets = _stage_shingle_sets(corpus, members, similarity.shingle_words)
    components = connected_components(
        _verify_candidate_pairs(pairs, shingle_sets, similarity)
    )

    members = _filter_to_mixed_buckets(with_roots(members.drop("leader"), components))
    if members.isEmpty():
        return components
    eligible_nodes = _filter_candidate_nodes(
        shingle_sets.join(members.select("node", "root").distinct(), "node"), similarity
    )
    bucket_aggs = F.min("size").alias("least"), F.min("node").alias("first")
    members = _filter_to_mixed_buckets(
        members.join(eligible_nodes, "node"), *bucket_aggs
    )
    members = members.where(
        similarity.is_met(*map(F.col, ("outside", "size", "least")))
    )
    if members.isEmpty():
        return components

    # Merge overlapping buckets into one cluster so that a shingle set is shuffled once rather than once per table.
    remaining = members.select("node", F.col("root").alias("family")).distinct()
    clusters = with_roots(
        remaining, connected_components(members.select("node", "first"))
    )
    candidates = stage(
        clusters.join(shingle_sets, "node").join(nodes.select("node", "halves"), "node")
    )
    num_groups = compute_group_count(
        corpus.sparkSession, grand_total(candidates, "size"), block_size
    )
    tiles = group_into_tiles(candidates, "root", F.col("size"), block_size, num_groups)
    edges = tiles.applyInArrow(
        lambda tile_group: _find_tile_links(tile_group, similarity),
        "node long, root long",
    )
    return connected_components(components.unionByName(edges))


def _find_duplicate_groups(
    corpus: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    signature_schema = "n_shingles long, identity binary, halves array<long>"
    signature_columns = compute_text_columns(
        lambda: partial(_compute_signatures, similarity), signature_schema, "doc.text"
    )
    signatures = stage(
        corpus.withColumns(signature_columns).select(
            "row", "doc.doc_id", *signature_columns
        )
    )
    # Deduplicate texts with identical shingle sets into a single node.
    by_fingerprint = signatures.where("n_shingles > 0").groupBy("identity")
    nodes = stage(
        by_fingerprint.agg(
            F.min("row").alias("node"), F.first("halves").alias("halves")
        )
    )
    components = _find_components(corpus, nodes, similarity, block_size)

    roots = with_roots(nodes, components).select("identity", "root")
    assignments = stage(
        signatures.drop("halves")
        .join(roots, "identity", "left")
        .withColumn("root", F.coalesce("root", "row"))
    )
    canonical_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "identity", "row"))
    return assignments.join(
        stage(assignments.groupBy("root").agg(canonical_row.alias("first"))), "root"
    ).select(
        "row",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.expr("row = first.row AS kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group texts that are near duplicates, either directly or transitively.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle produces one shingle.
    A text that is null or has no words produces none and never matches.

    Adds `n_shingles`, `component_id` (the group's minimum `doc_id`; null only if all ids are null) and `kept`, which is
    true for exactly one row per group: the row with the minimum id (nulls last), or one of them if there is a tie.
    `shingles_per_block` bounds the work per task and does not affect the result.
    """
    corpus = stage_with_row_ids(docs)
    groups = stage_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_groups(corpus, similarity, shingles_per_block),
    )
    return select_output_columns(
        corpus.join(groups, "row"), {name: F.col(name) for name in groups.columns[1:]}
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged. Unlike filtering its result, this shuffles no text."""
    corpus = stage_with_row_ids(docs)
    duplicates = stage_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_groups(corpus, similarity, SHINGLES_PER_BLOCK).where(
            "NOT kept"
        ),
    )

    def remove_duplicates(partition: pa.Table, duplicate_rows: pa.Table) -> pa.Table:
        return partition.filter(
            pc.invert(pc.is_in(partition["row"], duplicate_rows["row"]))
        )

    return transform_partitions(
        corpus, duplicates.select("row"), remove_duplicates, StructType()
    )
