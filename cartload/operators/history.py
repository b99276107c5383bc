"""SCD Type 2 history: one row per ID and change date, valid until the day before the next change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.days import OPEN_END
from cartload.functions.clock import day_of, day_of_millis
from cartload.operators.latest import last_per_key
from cartload.sources.feed import CHANGE_ORDER
from cartload.sources.storage import materialize
from cartload.sources.warehouse import Warehouse


def with_version_dates(versions_df: DataFrame, created: str | None = None) -> DataFrame:
    """Add `change_date` (the capture date) and the `start_date` to use if the version is the first for its ID.

    `start_date` is the earlier of the capture date and the date of the `created` timestamp column, if given.
    """
    change_date = day_of_millis("ts_ms")
    start_date = F.least(change_date, day_of(created)) if created else change_date
    return versions_df.withColumns(
        {"change_date": change_date, "start_date": start_date}
    )


def build_scd2_history(versions_df: DataFrame) -> DataFrame:
    """Keep the latest version per ID and change date, and assign non-overlapping validity ranges."""
    # Deduplication leaves at most one row per ID and day, so the window partitions below stay small.
    daily_df = last_per_key(versions_df, ["id", "change_date"], CHANGE_ORDER)
    window = Window.partitionBy("id").orderBy("change_date")
    is_first = F.lag("change_date").over(window).isNull()
    return daily_df.withColumns(
        {
            "start_date": F.when(is_first, F.col("start_date")).otherwise(
                F.col("change_date")
            ),
            "end_date": F.coalesce(
                F.date_sub(F.lead("change_date").over(window), 1), F.lit(OPEN_END)
            ),
        }
    )


def merge_history(
    warehouse: Warehouse, table_name: str, versions_df: DataFrame
) -> None:
    """Idempotently merge dated versions, including late-arriving ones, into a history table.

    The table is partitioned by `end_date`. A version only affects rows with the same ID that end on or after the day
    before its change date. It can add an end date for that ID but never removes one.
    """
    if not warehouse.has(table_name):
        warehouse.replace_partitions(
            table_name, build_scd2_history(versions_df), by="end_date"
        )
        return
    versions_df = materialize(versions_df)
    cutoff_date = F.date_sub(F.min("change_date"), 1).alias("reach")
    recent_df = warehouse.read(table_name).filter(
        F.col("end_date") >= F.lit(versions_df.agg(cutoff_date).first().reach)
    )
    stale_df = (
        recent_df.join(versions_df.groupBy("id").agg(cutoff_date), "id")
        .filter("end_date >= reach")
        .drop("reach")
    )
    rebuilt_df = materialize(
        build_scd2_history(versions_df.unionByName(stale_df.drop("end_date")))
    )
    warehouse.swap(table_name, stale_df, rebuilt_df, ["id", "end_date"], by="end_date")
