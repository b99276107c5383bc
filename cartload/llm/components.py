"""Distributed connected components for graphs whose edges do not fit on a single machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.staging import hash_bucket, stage

LINKS_PER_GROUP = 500_000


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id reachable from each node `0 .. num_nodes - 1` over the given edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate((links["node"].to_numpy(), links["root"].to_numpy())),
        return_inverse=True,
    )
    roots = nodes[find_local_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(links: DataFrame, group_key: Column) -> DataFrame:
    """Replace each group's edges with an edge from every node to the minimum node reachable within the group."""
    return stage(
        links.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(_to_star_edges, "node long, root long")
    )


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    endpoints = forest.selectExpr("posexplode(array(root, node)) AS (is_child, node)")
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def connected_components(
    links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Return (`node`, `root`) for each non-root node of a two-column edge list. A root is its component's minimum id.

    Edges are first hash-partitioned evenly and contracted, leaving each node at most one parent per group. Each
    iteration then applies pointer jumping, which halves long chains, and contracts the edges partitioned by node.
    Edges are never grouped by root, since a single root can have many incoming edges.
    """
    links = stage(links.toDF("node", "root").filter("node != root").distinct())
    num_groups = max(1, math.ceil(links.count() / links_per_group))
    forest = _contract_edges(links, hash_bucket(num_groups, "node", "root"))
    while num_groups > 1 and not _has_converged(forest):
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        shortcut_edges = forest.join(parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        forest = _contract_edges(shortcut_edges, hash_bucket(num_groups, "node"))
    return forest


def with_roots(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`."""
    return df.join(forest, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
