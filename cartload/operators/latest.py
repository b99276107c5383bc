"""Deduplication to one row per key by sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Spark turns `row_number() = 1` into a group limit before the shuffle: each input partition emits one row
    # per key, regardless of skew. Unlike max_by over a struct, this also lets unused columns be pruned.
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS _place"
    return rows.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order` for each key. Null keys form a group and nulls sort lowest."""
    return _top_row_per_key(rows, keys, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order` for each key. Null keys form a group and nulls sort lowest."""
    return _top_row_per_key(rows, keys, [f"{column} DESC" for column in order])
