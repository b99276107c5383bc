"""Tables maintained directly from the shop's CDC feed: typed replicas, an audit trail and the cart lake."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.clock import day_of_millis
from cartload.operators.latest import last_per_key
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed, Snapshot
from cartload.sources.schemas import (
    SHOP_TABLES,
    parse_field_types,
    build_cast_expressions,
)
from cartload.sources.stream_table import StreamTable
from cartload.streaming.lookback import foreach_deduplicated_batch
from cartload.streaming.publishing import UpsertLog, publish
from cartload.streaming.run import StreamRun

CART_LAKE_FIELDS = "user_id, sku_id, sku_name, sku_num int, is_ordered int, create_time bigint, operate_time bigint"


@dataclass(frozen=True)
class RawTables:
    """Typed replicas of the shop tables. Batch jobs read these instead of the feed when `Inputs.shop_copy` is set."""

    changes: StreamTable
    set_aside: StreamTable

    def current(self, table: str) -> DataFrame:
        return Snapshot(self.changes.read()).current(table)


def copy_tables(run: StreamRun) -> RawTables:
    """Merge the feed into one partition per source table, quarantining invalid rows and those of undeclared tables."""
    feed = run.inputs.shop_stream()
    tables = RawTables(
        feed.stored_copy(run.path("raw")), run.table("raw_set_aside", feed.rows.schema)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_feed = ChangeFeed.of_shop(batch_df)
        undeclared_df = (
            batch_feed.changes()
            .filter(~F.col("source_table").isin(*SHOP_TABLES))
            .select(*batch_df.columns)
        )
        tables.changes.write(batch_feed.typed_together(*SHOP_TABLES), batch_id)
        tables.set_aside.write(
            batch_feed.unusable().unionByName(undeclared_df), batch_id
        )

    run.each_batch("raw", feed.rows, merge_batch)
    return tables


def build_audit_entries(feed: ChangeFeed) -> DataFrame:
    """Build an audit entry per change, with the operation name and the before and after images formatted as text."""

    def format_image(image: str) -> str:
        pairs = f"transform(sort_array(map_entries({image})), cell -> cell.key || '=' || coalesce(cell.value, 'null'))"
        return f"'{{' || array_join({pairs}, ', ') || '}}'"

    return feed.changes().selectExpr(
        "source_table AS table_name",
        "concat(id, '_', ts_ms) AS audit_id",
        "decode(op, 'r', 'READ', 'c', 'CREATE', 'u', 'UPDATE', 'd', 'DELETE') AS op",
        "source_db AS db_name",
        "ts_ms",
        f"{format_image('before_row')} AS log_before",
        f"{format_image('after_row')} AS log_after",
        "change_id",
    )


def audit_changes(run: StreamRun) -> StreamTable:
    """Maintain an audit table with one entry per source row and change timestamp in milliseconds."""
    deduplicate = partial(
        last_per_key, keys=["table_name", "audit_id"], order=["change_id"]
    )
    return run.upsert(
        "change_audit", build_audit_entries(run.inputs.shop_stream()), deduplicate
    )


def publish_changes(run: StreamRun, memory_ms: int | None = None) -> UpsertLog:
    """Publish each source table as an upsert log keyed by id, with tombstones for deleted rows."""
    return publish(
        run,
        "upsert_log",
        run.inputs.shop_stream().changes(),
        topic=F.col("source_table"),
        key="id",
        version=CHANGE_ORDER,
        fields=["change_id", "ts_ms", "after_row"],
        is_deleted=F.col("op") == "d",
        memory_ms=memory_ms,
    )


@dataclass(frozen=True)
class CartLake:
    """Daily cart records. Fields are stored as (ts_ms, change_id, value), so the max is the latest non-null value."""

    cells: StreamTable

    def read(self, days: Days = Days()) -> DataFrame:
        value_exprs = (
            f"{name}.value AS {name}" for name in parse_field_types(CART_LAKE_FIELDS)
        )
        return (
            self.cells.read()
            .filter(days.covers("ds"))
            .selectExpr("id", "ds", *value_exprs, "ts_ms")
        )


def merge_cart_lake(run: StreamRun) -> CartLake:
    """Merge cart inserts and updates by id and day, keeping the latest non-null value of each column."""
    fields = parse_field_types(CART_LAKE_FIELDS)
    changes_df = (
        run.inputs.shop_stream().changes("cart_info").filter("op IN ('c', 'u')")
    )
    struct_exprs = (
        f"if({name} IS NULL, NULL, struct(ts_ms, change_id, {name} AS value)) AS {name}"
        for name in fields
    )
    versioned_df = (
        changes_df.selectExpr(
            "id", "ts_ms", "change_id", *build_cast_expressions("after_row", fields)
        )
        .selectExpr("id", "ts_ms", *struct_exprs)
        .withColumn("ds", day_of_millis("ts_ms"))
    )

    def merge_latest_values(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("ds", "id").agg(
            *(F.max(name).alias(name) for name in ("ts_ms", *fields))
        )
        return merged_df.hint("rebalance", "ds")

    return CartLake(
        run.upsert("cart_lake", versioned_df, merge_latest_values, partition_by=["ds"])
    )


def compute_fingerprint_bits(expected_changes: int, error_rate: float) -> int:
    """Return the fingerprint width in bits that limits a new change's collision probability to `error_rate`."""
    bits = math.ceil(math.log2(expected_changes / error_rate))
    if not 0 < bits <= 64:
        raise ValueError(
            f"an error rate of {error_rate} over {expected_changes} changes needs {bits} bits, not 1 to 64"
        )
    return bits


def drop_redelivered(
    run: StreamRun,
    error_rate: float = 0.01,
    expected_changes: int = 10**12,
    redelivery_ms: int | None = None,
) -> StreamTable:
    """Deduplicate changes by table, id and timestamp, keeping the first and storing only its fingerprint in state.

    Duplicates are always dropped; a new change is dropped with probability at most `error_rate`. If `redelivery_ms`
    is set, a live run expires fingerprints after that interval and drops older changes.
    """
    unused_bits = 64 - compute_fingerprint_bits(expected_changes, error_rate)
    fingerprint = F.shiftrightunsigned(
        F.xxhash64("source_table", "id", "ts_ms"), unused_bits
    )
    df = run.inputs.shop_stream().changes().drop("image")
    fingerprinted_df = df.withColumn("fingerprint", fingerprint)
    table = run.table("deduplicated_change", df.schema)
    foreach_deduplicated_batch(
        run,
        "deduplicated_change",
        fingerprinted_df,
        ["fingerprint"],
        table.write,
        redelivery_ms,
    )
    return table
