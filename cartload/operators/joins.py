"""Joins between fact tables, dimensions and code lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size, allowing skewed fact keys to be split across tasks.

    Spark broadcasts the dimension only when it measures it as small. Otherwise adaptive execution splits skewed
    partitions, but only if both sides come directly from a shuffle, and a dimension just aggregated by the join
    key would reuse its partitioning. Wrapping the key in a no-op expression forces a separate shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rekeyed_dimension = dimension.withColumns(
        {key: F.expr(f"greatest({key}, {key})") for key in join_keys}
    )
    joined = facts.join(rekeyed_dimension, join_keys, how)
    if not defaults:
        return joined
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def decode_codes(
    facts: DataFrame, dictionary: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add `<column>_name` for each code column from a (code, name) lookup table; `how="inner"` drops unknown codes."""
    for column in columns:
        facts = facts.join(dictionary.toDF(column, f"{column}_name"), column, how)
    return facts


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Summing unioned facts by key replaces a chain of outer joins with one pre-aggregated shuffle and avoids
    join fan-out.
    """
    unioned, *remaining = dfs
    for df in remaining:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned


def reconcile(
    sides: Mapping[str, DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare the measures of two named DataFrames by `keys`, which must be unique on each side.

    Returns `<side>_<measure>` columns and an `outcome`: `<side>_only`, `equal` or `different`. Equality is null-safe.
    """

    def prefix_columns(side: str) -> DataFrame:
        measure_exprs = (f"{measure} AS {side}_{measure}" for measure in measures)
        return sides[side].selectExpr(
            f"struct({', '.join(keys)}) AS _key", f"true AS _in_{side}", *measure_exprs
        )

    left, right = sides
    measures_equal = " AND ".join(
        f"{left}_{measure} <=> {right}_{measure}" for measure in measures
    )
    outcome_expr = f"""
        CASE WHEN _in_{right} IS NULL THEN '{left}_only' WHEN _in_{left} IS NULL THEN '{right}_only'
             WHEN {measures_equal} THEN 'equal' ELSE 'different' END AS outcome"""
    measure_columns = (f"{side}_{measure}" for measure in measures for side in sides)
    return (
        prefix_columns(left)
        .join(prefix_columns(right), "_key", "full")
        .selectExpr("_key.*", *measure_columns, outcome_expr)
    )
