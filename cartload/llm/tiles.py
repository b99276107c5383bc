"""Split the pairwise comparisons within a large candidate group into bounded-size tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartload.llm import arrays
from cartload.llm.staging import hash_bucket, stage


def group_into_tiles(
    df: DataFrame, group_col: str, weight: Column, capacity: int, bundles: int
) -> GroupedData:
    """Assign rows to tiles so that each pair in a group with different `family` values is compared in exactly one.

    A group whose total weight is within `capacity` is a single tile. Larger groups are hash-partitioned by `node` into
    blocks of roughly that weight, and each tile covers one block or a pair of blocks. Rows in the same family are
    already known to be connected and need no comparison. The largest family by weight therefore gets dedicated blocks
    that are only compared with the other blocks, keeping the cost linear in the number of duplicates. A null `family`
    means the row has no family.

    The result is grouped by `bundle`. Tiles of small groups are hashed into `bundles` buckets; every other tile gets
    its own bundle.
    """
    family_weights_df = df.groupBy(group_col, "family").agg(
        F.sum(weight).alias("weight")
    )
    family_weight = F.when(F.col("family").isNotNull(), F.col("weight")).otherwise(0)
    group_weights_df = family_weights_df.groupBy(group_col).agg(
        F.sum("weight").alias("total"),
        F.max(F.struct(family_weight.alias("weight"), "family")).alias("main"),
    )
    layouts_df = group_weights_df.filter(F.col("total") > capacity).select(
        group_col,
        F.col("main.family").alias("main_family"),
        F.ceil(F.col("main.weight") / capacity).alias("main_blocks"),
        F.ceil((F.col("total") - F.col("main.weight")) / capacity).alias(
            "other_blocks"
        ),
    )
    is_main_family = F.col("family") == F.col("main_family")
    main_blocks = F.coalesce("main_blocks", F.lit(0))
    other_blocks = F.coalesce("other_blocks", F.lit(1))
    node_hash = F.xxhash64("node")
    block_id = F.when(
        is_main_family, other_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    tiles_per_row = F.when(is_main_family, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    joined_df = df.join(stage(layouts_df), group_col, "left").filter(tiles_per_row > 0)
    is_small_group = F.isnull("main_blocks").alias("is_light")
    exploded_df = joined_df.select(
        *df.columns,
        is_small_group,
        block_id.alias("block"),
        F.explode(F.sequence(F.lit(0), tiles_per_row - 1)),
    )
    tiles_df = exploded_df.withColumns(
        {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
    )
    bundle_id = F.when(F.col("is_light"), hash_bucket(bundles, group_col)).otherwise(
        F.xxhash64(group_col, "low", "high")
    )
    return (
        tiles_df.withColumn("bundle", bundle_id)
        .drop("col", "is_light")
        .groupBy("bundle")
    )


def iter_tiles(
    bundle: pa.Table, group_col: str
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """For each tile with multiple rows, yield the row indices of its two blocks and whether they are the same block."""
    groups, lows, highs, blocks = (
        bundle[name].to_numpy() for name in (group_col, "low", "high", "block")
    )
    order = np.lexsort((highs, lows, groups))
    for indices in np.split(
        order, arrays.run_starts(groups[order], lows[order], highs[order])[1:]
    ):
        if len(indices) > 1:
            low, high = lows[indices[0]], highs[indices[0]]
            yield indices[blocks[indices] == low], indices[
                blocks[indices] == high
            ], low == high
