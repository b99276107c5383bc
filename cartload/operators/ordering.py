"""Row numbers, lead values and percentiles within groups that may be too large for one task.

A window function sends a whole group to one task. This module instead samples the sort keys to range-partition the
table into blocks of roughly equal size. Windows run per group and block, and a small boundary table carries offsets
and lead values across blocks, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartload.functions.columns import evaluate_once
from cartload.sources.storage import materialize

# Limits the sampled keys collected to the driver and the broadcast boundary table (two rows per range bound).
MAX_RANGE_BOUNDS = 4095
MIN_BLOCK_ROWS = 2000


def _sample_range_bounds(keys: DataFrame) -> list[str]:
    """Uniformly sample range bounds from the `key` column as JSON: a few per task, or none if one block is enough."""
    spark, row_count = keys.sparkSession, keys.count()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_bounds = min(4 * num_tasks - 1, row_count // MIN_BLOCK_ROWS, MAX_RANGE_BOUNDS)
    if not num_bounds:
        return []
    # Without this filter every input partition would send `num_bounds` keys to a single final merge.
    sample_fraction = 4 * num_bounds / row_count
    candidates = keys.filter(F.xxhash64("key") <= (2 * sample_fraction - 1) * 2.0**63)
    return [
        row[0]
        for row in candidates.orderBy(F.xxhash64("key"))
        .limit(num_bounds)
        .select(F.to_json("key"))
        .collect()
    ]


def _with_range_blocks(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `_block` (number of range bounds at or below the row) and `_on_edge` (whether its group may span blocks)."""
    sort_key = F.struct(*group_keys, *order)
    keys = df.select(sort_key.alias("key"))
    sample = _sample_range_bounds(keys)
    if not sample:
        return df.selectExpr("*", "0 AS _block", "false AS _on_edge")
    bounds = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(sample)}]"), ArrayType(keys.schema["key"].dataType)
        )
    )
    block = F.col("_block")
    df = df.withColumn("_block", F.lit(0))
    # Binary search over the range bounds, with one projection per step.
    for bit in reversed(range(len(sample).bit_length())):
        probe = block + (1 << bit)
        df = df.withColumn(
            "_block",
            F.when(F.get(bounds, probe - 1) <= sort_key, probe).otherwise(block),
        )
    df = df.withColumn("_block", evaluate_once(block))

    def is_same_group(bound: Column) -> Column:
        return bound.isNotNull() & (
            F.struct(*(bound[name].alias(name) for name in group_keys))
            == F.struct(*group_keys)
        )

    return df.withColumn(
        "_on_edge",
        is_same_group(F.get(bounds, block - 1)) | is_same_group(F.get(bounds, block)),
    )


def with_row_numbers(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    position: str = "position",
    following: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add 1-based row numbers within each group and, optionally, values from the next row.

    `order` lists the sort columns (ascending, nulls first), which must be unique within a group; empty `group_keys`
    ranks the whole table. With a `weight` expression, `position` is its running total. The `following` columns of
    the next row are added as the struct `next`, which is null for a group's last row.
    """
    input_columns = df.columns
    if not group_keys:
        df, group_keys = df.withColumn("_everything", F.lit(0)), ["_everything"]
    blocks = _with_range_blocks(materialize(df), group_keys, order).withColumns(
        {
            "_part": F.struct(*group_keys, "_block"),
            "_shown": F.struct(*following) if following else F.lit(None),
        }
    )

    group_window = Window.partitionBy(
        *(f"_part.{name}" for name in group_keys)
    ).orderBy("_part._block")
    boundaries = (
        blocks.filter("_on_edge")
        .groupBy("_part")
        .agg(
            F.expr(f"sum({weight}) AS weight"),
            F.min_by("_shown", F.struct(*order)).alias("head"),
        )
        .select(
            "_part",
            (F.sum("weight").over(group_window) - F.col("weight")).alias("_before"),
            F.lead("head").over(group_window).alias("_beyond"),
        )
    )

    block_window = Window.partitionBy(*group_keys, "_block").orderBy(*order)
    running_total = F.sum(F.expr(weight)).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_columns = [(running_total + F.coalesce("_before", F.lit(0))).alias(position)]
    if following:
        new_columns.append(
            F.coalesce(F.lead("_shown").over(block_window), "_beyond").alias("next")
        )
    return blocks.join(F.broadcast(boundaries), "_part", "left").select(
        *input_columns, *new_columns
    )


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[Decimal]
) -> dict[str, list[Decimal | None]]:
    """Compute linearly interpolated percentiles of integer or money columns; each is None if a column has no values.

    Spark's built-in exact percentile gathers every distinct value in one task. This ranks the distinct values in
    blocks and collects only the two that bracket each percentile.
    """
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS decimal(22,2))" for name in columns
    )
    values = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (measure, value)"
    ).filter("value IS NOT NULL")
    value_counts = values.groupBy("measure", "value").agg(F.count("*").alias("copies"))
    ranked = with_row_numbers(
        value_counts, ["measure"], ["value"], position="through", weight="copies"
    )
    row_counts = dict(ranked.groupBy("measure").sum("copies").collect())

    positions = {
        name: [fraction * (count - 1) for fraction in fractions]
        for name, count in row_counts.items()
    }
    position_filters = [
        f"(measure = '{name}' AND through > {math.floor(position)} AND through - copies <= {math.ceil(position)})"
        for name in positions
        for position in positions[name]
    ]
    bracketing_rows = sorted(
        ranked.filter(" OR ".join(position_filters) or "false").collect(),
        key=lambda row: row.through,
    )

    def interpolate(name: str, position: Decimal) -> Decimal:
        low, high = (
            next(
                row.value
                for row in bracketing_rows
                if row.measure == name and row.through > index
            )
            for index in (math.floor(position), math.ceil(position))
        )
        return low + (high - low) * (position % 1)

    return {
        name: (
            [interpolate(name, position) for position in positions[name]]
            if name in positions
            else [None] * len(fractions)
        )
        for name in columns
    }


def top_with_ties(
    df: DataFrame, group_keys: Sequence[str], measure: str, max_rank: int
) -> DataFrame:
    """Return each group's rows up to `max_rank` by descending `measure`, including ties, with their rank in `rk`.

    Spark applies the limit in every input partition first, so only candidate rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc(measure)))
    return df.withColumn("rk", rank).filter(f"rk <= {max_rank}")


def top_n(df: DataFrame, measure: str, tiebreaker: str, n: int) -> DataFrame:
    """Return the top `n` rows by descending `measure`, then ascending `tiebreaker`, numbered in `rk`."""
    order = [F.desc(measure), F.asc(tiebreaker)]
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias("rk"), "*")
