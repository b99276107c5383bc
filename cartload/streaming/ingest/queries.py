"""Predefined ingest queries. Each runs a job over all data in a folder of input tables and returns the result.

Pass a `run` to use persistent storage, smaller micro-batches or live mode instead of a scratch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.columns import pick
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse
from cartload.streaming.ingest import (
    change_tables,
    log_files,
    log_split,
    routing,
    snapshots,
)
from cartload.streaming.run import StreamRun


def log_split_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Split the log and return each record with its topic, corrected new-visitor flag and main detail field."""
    records_df = log_split.split_log(run or StreamRun.scratch(spark, data_dir)).read()
    detail = "coalesce(dirty_line, err.error_code, start.entry, page.page_id, display.item, action.action_id) AS detail"
    return records_df.selectExpr(
        "log_id", "topic", "pos", "common.mid", "ts", "common.is_new", detail
    )


def log_day_archive(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Archive the log by event day and return line and byte counts per folder."""
    return log_files.archive_by_day(run or StreamRun.scratch(spark, data_dir)).read()


def log_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the log into hash buckets by device and return row and device counts per bucket."""
    bucketed_df = log_files.store_bucketed(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    )
    return bucketed_df.groupBy("bucket").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("device_key").alias("key_count"),
    )


def change_feed_to_tables(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Merge the shop's change feed into typed tables and return the current orders."""
    return pick(
        change_tables.copy_tables(run or StreamRun.scratch(spark, data_dir)).current(
            "order_info"
        ),
        """id, user_id, province_id, order_status, original_total_amount, total_amount, create_time, operate_time,
        op AS last_op, ts_ms""",
    )


def change_audit_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the audit trail with the before and after images of each change."""
    return (
        change_tables.audit_changes(run or StreamRun.scratch(spark, data_dir))
        .read()
        .drop("change_id")
    )


def upsert_log_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Publish the shop's tables as upsert logs and return the latest decoded message for each key."""
    messages_df = change_tables.publish_changes(
        run or StreamRun.scratch(spark, data_dir)
    ).last_messages()
    change = F.from_json(
        "value", "change_id bigint, ts_ms bigint, after_row map<string,string>"
    )
    return messages_df.withColumn("change", change).selectExpr(
        "topic",
        "from_json(key, 'id string').id AS id",
        "value IS NULL AS is_tombstone",
        "change.change_id",
        "change.ts_ms",
        "CAST(sort_array(map_entries(change.after_row)) AS array<struct<name: string, value: string>>) AS cells",
    )


def cart_lake_upsert_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return one row per cart and day, with that day's latest non-null value in each column."""
    return change_tables.merge_cart_lake(
        run or StreamRun.scratch(spark, data_dir)
    ).read()


def approximate_change_dedup_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the changes after approximate deduplication by fingerprint."""
    deduplicated_df = change_tables.drop_redelivered(
        run or StreamRun.scratch(spark, data_dir)
    ).read()
    return deduplicated_df.select("source_table", "id", "ts_ms", "change_id")


def fact_routing_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Route changes to fact sinks and return the records exploded to one row per field."""
    facts_df = routing.route_facts(run or StreamRun.scratch(spark, data_dir)).read()
    return facts_df.select(
        "change_id",
        "sink_table",
        F.explode("record").alias("column_name", "cell_value"),
    )


def dimension_sync_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Sync the configured key-value dimension tables and return their records exploded to one row per field."""
    df = routing.sync_dimensions(run or StreamRun.scratch(spark, data_dir)).read()
    return df.select(
        "source_table",
        "sink_table",
        "row_key",
        F.explode("cells").alias("column_name", "cell_value"),
    )


def snapshot_completion_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the completion time and reason for each shop table's initial snapshot."""
    return snapshots.load_shop_snapshot(
        run or StreamRun.scratch(spark, data_dir), has_ended=not run
    ).status.read()


def vehicle_history_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the snapshot of vehicle messages with flattened position fields and their dates."""
    return pick(
        snapshots.load_vehicle_history(
            run or StreamRun.scratch(spark, data_dir), has_ended=not run
        ).rows.read(),
        """message_id, vehicleno, date_time, lon, lat, altitude, direction, vec1, vec2, vec3, msg_id, encrypt_flag,
        ts, ds""",
    )
