"""Near-duplicate embedding detection using Euclidean p-stable LSH, verified with exact cosine similarity.

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table keys a vector by a few
Gaussian projections, shifted and quantized into cells four times that distance wide. See Datar, Immorlica, Indyk and
Mirrokni, "Locality-sensitive hashing scheme based on p-stable distributions" (2004).

Links are counted and contracted within each task, so the full edge list is never materialized. Identical vectors are
deduplicated into one node. In an oversized bucket, vectors within half the threshold angle of a center form a
precluster (`family`). The triangle inequality guarantees that they are all linked to each other, so those links are
counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays
from cartload.llm.components import connected_components, find_local_roots, with_roots
from cartload.llm.staging import (
    grand_total,
    compute_group_count,
    select_output_columns,
    stage,
)
from cartload.llm.tiles import group_into_tiles, iter_tiles

MIN_COSINE = 0.95
MISS_RATE = 0.001
VECTORS_PER_BLOCK = 512

_CELL_WIDTH = 4
_FALSE_POSITIVES_PER_BUCKET = 128
_BUNDLE_COMPONENTS = 500_000
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class HashTables:
    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(cls, num_vectors: int, min_cosine: float, miss_rate: float) -> HashTables:
        """Choose enough projections to limit false positives per bucket, then enough tables to meet `miss_rate`."""
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-6)
        width = _CELL_WIDTH * max_distance

        def collision_probability(distance: float) -> float:
            ratio = width / distance
            return (
                math.erf(ratio / math.sqrt(2))
                + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
            )

        projections = max(
            1,
            math.ceil(
                math.log(
                    _FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1),
                    collision_probability(math.sqrt(2)),
                )
            ),
        )
        return cls(
            math.ceil(
                math.log(
                    miss_rate, 1 - collision_probability(max_distance) ** projections
                )
            ),
            projections,
            width,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one bucket id per vector and table. Buckets are not shared across tables or vector lengths."""
        dimension = unit_vectors.shape[1]
        num_hashes = self.tables * self.projections
        rng = np.random.default_rng([self.seed, dimension])
        cells = np.floor(
            unit_vectors @ rng.standard_normal((dimension, num_hashes)) / self.width
            + rng.random(num_hashes)
        )
        salted = cells.astype(np.int64).view(np.uint64) + rng.integers(
            1 << 64, size=num_hashes, dtype=np.uint64
        )
        return (
            arrays.mix64(salted)
            .reshape(len(unit_vectors), self.tables, -1)
            .sum(axis=2)
            .view(np.int64)
        )


def _pad_to_matrix(
    lists: pa.Array | pa.ChunkedArray, fill_values: np.ndarray
) -> np.ndarray:
    """Convert lists to matrix rows, padding each row with its own fill value."""
    values, offsets = arrays.flat(lists)
    lengths = np.diff(offsets)
    matrix = np.repeat(fill_values[:, None], lengths.max(initial=0), axis=1)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _pad_to_matrix(column, np.zeros(len(column)))
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lsh_bucket_column(hash_tables: HashTables) -> Column:
    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = np.zeros((len(vectors), hash_tables.tables), np.int64)
        dimensions = vectors.value_lengths().to_numpy()
        for mask in (dimensions == dimension for dimension in np.unique(dimensions)):
            bucket_ids[mask] = hash_tables.buckets(
                _to_unit_vectors(vectors.filter(mask))
            )
        return arrays.to_list_array(
            bucket_ids.ravel(), hash_tables.tables * np.arange(len(vectors) + 1)
        )

    return compute_buckets("vector")


def _precluster_nodes(
    nodes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return (`node`, `family`, `copies`) for nodes close to the sampled center of their largest oversized bucket."""

    @F.arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, centers: pa.Array) -> pa.Array:
        return pa.array(
            (_to_unit_vectors(vectors) * _to_unit_vectors(centers)).sum(axis=1)
        )

    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sampled_center = F.min_by("node", F.xxhash64("node"))
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), sampled_center.alias("family")
    )
    oversized_bucket_members = members.join(
        stage(bucket_sizes.filter(F.col("size") > block_size)), "bucket"
    )
    assignments = oversized_bucket_members.groupBy("node").agg(
        F.max(F.struct("size", "family"))["family"].alias("family")
    )
    centers = nodes.select(
        F.col("node").alias("family"), F.col("vector").alias("centre")
    )
    is_close = (
        cosine_similarity("vector", "centre")
        >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    )
    return stage(
        assignments.join(nodes, "node")
        .join(centers, "family")
        .filter(is_close)
        .select("node", "family", "copies")
    )


def _compare_tiles(tile_group: pa.Table, min_cosine: float) -> pa.Table:
    """Return each node's local root and link count, excluding links counted by its precluster or an earlier table."""
    unit_vectors = _to_unit_vectors(tile_group["vector"])
    pairs = [np.zeros((2, 0), int)]
    for left, right, is_diagonal in iter_tiles(tile_group, "bucket"):
        rows, columns = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        pairs.append(
            np.array((left[rows], right[columns]))[
                :, (rows < columns) | (not is_diagonal)
            ]
        )
    left, right = np.concatenate(pairs, axis=1)
    nodes = tile_group["node"].to_numpy()
    copies = tile_group["copies"].to_numpy()
    precluster_ids = np.where(
        tile_group["family"].is_null(), -1 - nodes, tile_group["family"].fill_null(0)
    )
    earlier_buckets = _pad_to_matrix(tile_group["buckets"], np.arange(len(tile_group)))
    for dedup_keys in (precluster_ids, *earlier_buckets.T):
        is_new = dedup_keys[left] != dedup_keys[right]
        left, right = left[is_new], right[is_new]
    link_counts = np.bincount(left, copies[right], len(tile_group)) + np.bincount(
        right, copies[left], len(tile_group)
    )
    roots = nodes[find_local_roots(len(tile_group), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_similarity_links(
    nodes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return (`node`, `root`, `links`), where `root` is connected to `node` and `links` is a partial link count."""
    preclusters = _precluster_nodes(nodes, min_cosine, block_size)
    totals = stage(
        preclusters.groupBy("family").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    precluster_links = preclusters.join(totals, "family").selectExpr(
        "node", "root", "total - copies AS links"
    )

    members = nodes.join(preclusters.drop("copies"), "node", "left")
    members = members.select("*", F.posexplode("buckets").alias("table", "bucket"))
    members = members.withColumn("buckets", F.slice("buckets", 1, F.col("table"))).drop(
        "table"
    )
    num_elements = grand_total(nodes, F.size("vector") * F.size("buckets"))
    tiles = group_into_tiles(
        members,
        "bucket",
        F.lit(1),
        block_size,
        compute_group_count(nodes.sparkSession, num_elements, _BUNDLE_COMPONENTS),
    )
    verified_links = tiles.applyInArrow(
        lambda tile_group: _compare_tiles(tile_group, min_cosine),
        "node long, root long, links long",
    )
    return stage(precluster_links.unionByName(verified_links))


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link and cluster rows whose `embedding` cosine similarity, in double precision, is at least `min_cosine`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed with probability at most
    `miss_rate`, regardless of table size, and more similar pairs far less often. Vectors that are null, empty, all zero
    or contain a null or non-finite element are never linked, nor are vectors of different lengths.

    Returns every row with `n_links` (the number of directly linked rows, including exact duplicates), `component_id`
    (the minimum `vec_id` in its component; null only if all are null) and `kept` (whether `vec_id` equals
    `component_id`). These overwrite input columns of the same name. `vectors_per_block` bounds the work per task.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    row_id = F.monotonically_increasing_id()
    rows = stage(
        vectors.select(
            row_id.alias("row"), is_valid.alias("is_usable"), F.struct("*").alias("doc")
        )
    )
    rows = rows.withColumn("vector", F.when(F.col("is_usable"), F.col("doc.embedding")))
    distinct_vectors = (
        rows.filter("is_usable")
        .groupBy("vector")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min("doc.vec_id").alias("least_id"),
        )
    )
    hash_tables = HashTables.tuned(rows.count(), min_cosine, miss_rate)
    nodes = stage(
        distinct_vectors.withColumn("buckets", _lsh_bucket_column(hash_tables))
    )
    links = _find_similarity_links(
        nodes.drop("least_id"), min_cosine, vectors_per_block
    )

    nodes_with_counts = nodes.drop("buckets").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes_with_roots = stage(
        with_roots(
            nodes_with_counts, connected_components(links.select("node", "root"))
        )
    )
    components = stage(
        nodes_with_roots.join(
            stage(
                nodes_with_roots.groupBy("root").agg(
                    F.min("least_id").alias("component_id")
                )
            ),
            "root",
        )
    )
    component_id = F.coalesce("component_id", "doc.vec_id")
    output_columns = {
        "n_links": F.coalesce(F.col("copies") - 1, F.lit(0))
        + F.coalesce("links", F.lit(0)),
        "component_id": component_id,
        "kept": F.col("doc.vec_id").eqNullSafe(component_id),
    }
    return select_output_columns(
        rows.join(components, "vector", "left"), output_columns
    )
