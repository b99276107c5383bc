"""Stateful per-key aggregation with an optional TTL, and filtering of duplicate or stale row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_ttl(
    stream_df: DataFrame, keys: Sequence[str], ttl_ms: int | None, *aggregates: Column
) -> DataFrame:
    """Emit running aggregates for each key in a micro-batch (update mode). Aggregates may reference `arrived_at`.

    Partial aggregation reduces hot keys before the shuffle, which a per-key stateful function cannot do. If `ttl_ms`
    is set, a row stays in state for between one and two TTLs after it arrives. Rows are never dropped as late.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp.
    timestamped_df = stream_df.withColumn("arrived_at", F.current_timestamp())
    if ttl_ms is None:
        return timestamped_df.groupBy(*keys).agg(*aggregates)
    # Each row falls in two sliding windows. The older is emitted, while the newer accumulates state to replace it.
    window = F.window(
        "arrived_at", f"{2 * ttl_ms} milliseconds", f"{ttl_ms} milliseconds"
    )
    windowed_df = (
        timestamped_df.withWatermark("arrived_at", "0 seconds")
        .groupBy(window, *keys)
        .agg(*aggregates)
    )
    return windowed_df.filter(
        f"unix_millis(window.start) + {ttl_ms} <= unix_millis(current_timestamp())"
    ).drop("window")


def emit_newer_versions(
    stream_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    ttl_ms: int | None = None,
) -> DataFrame:
    """Emit each key's latest row in a micro-batch if its version is newer than the one in state (update mode)."""
    value_cols = [
        name for name in stream_df.columns if name not in (*keys, *version_cols)
    ]
    # Negate the arrival time so that ties on version resolve to the earliest arrival.
    latest_row = F.max(
        F.struct(
            *version_cols, (-F.unix_micros("arrived_at")).alias("arrival"), *value_cols
        )
    )
    latest_df = aggregate_with_ttl(
        stream_df, keys, ttl_ms, latest_row.alias("newest")
    ).select(*keys, "newest.*")
    return latest_df.filter("arrival = -unix_micros(current_timestamp())").select(
        *stream_df.columns
    )
