"""Accumulating snapshot of shipments: each cargo item tracks its order's status until it is signed or cancelled.

Rows are partitioned by `end_date`, with open shipments under 9999-12-31. Orders without cargo, orphaned cargo and
deleted cargo are retained in the null partition. The table therefore holds all the state a merge needs, so a daily
merge reads only new changes from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import OPEN_END
from cartload.functions.clock import day_of, day_of_millis
from cartload.operators.joins import decode_codes, enrich, union_by_name
from cartload.operators.latest import first_per_key, last_per_key
from cartload.plans.freight.facts import CANCELLED, SIGNED
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed
from cartload.sources.master import MasterData
from cartload.sources.storage import materialize
from cartload.sources.warehouse import Warehouse

TABLE = "fact_order_process"


def _get_order_states(feed: ChangeFeed) -> DataFrame:
    closing_day = F.coalesce(day_of("update_time"), day_of_millis("ts_ms"))
    return feed.versions("order_info").select(
        F.col("id").alias("order_id"),
        "status",
        "payment_type",
        "amount",
        F.when(F.col("status").isin(SIGNED, CANCELLED), closing_day).alias("closed_on"),
        F.struct(*CHANGE_ORDER).alias("order_version"),
    )


def _get_cargo_states(feed: ChangeFeed) -> DataFrame:
    return feed.typed("order_cargo").select(
        F.col("id").alias("cargo_id"),
        F.expr("coalesce(order_id, '') AS order_id"),
        "cargo_type",
        "weight",
        day_of("create_time").alias("start_date"),
        F.expr("is_version AND order_id IS NOT NULL AS is_present"),
        F.struct(*CHANGE_ORDER).alias("cargo_version"),
    )


def _build_order_process(
    order_states: DataFrame, cargo_states: DataFrame, master: MasterData
) -> DataFrame:
    """Join each cargo item's latest state to its order's first terminal state, or its latest state if still open."""
    sort_order = [
        "if(closed_on IS NULL, NULL, order_version) NULLS LAST",
        "order_version DESC",
    ]
    orders = first_per_key(order_states, ["order_id"], sort_order)
    cargo = last_per_key(cargo_states, ["cargo_id"], ["cargo_version"])
    orders_without_cargo = orders.join(
        cargo.select("order_id").distinct(), "order_id", "anti"
    )
    is_shipment = F.expr("is_present AND order_version IS NOT NULL")
    snapshot = union_by_name(
        enrich(cargo, orders, "order_id"), orders_without_cargo
    ).withColumn(
        "end_date", F.when(is_shipment, F.coalesce("closed_on", F.lit(OPEN_END)))
    )
    return decode_codes(
        snapshot, master.freight_codes(), "status", "payment_type", "cargo_type"
    )


def merge_order_process(
    warehouse: Warehouse, feed: ChangeFeed, master: MasterData
) -> None:
    """Merge changes from any date, rewriting only the affected `end_date` partitions. The merge is idempotent."""
    orders = _get_order_states(feed)
    cargo = _get_cargo_states(feed)
    if not warehouse.has(TABLE):
        warehouse.replace_partitions(
            TABLE, _build_order_process(orders, cargo, master), by="end_date"
        )
        return

    previous_orders = warehouse.read(TABLE).join(
        cargo.select("cargo_id").distinct(), "cargo_id", "semi"
    )
    affected_order_ids = materialize(
        union_by_name(
            *(df.select("order_id") for df in (orders, cargo, previous_orders))
        ).distinct()
    )
    existing_rows = materialize(
        warehouse.lookup(TABLE, affected_order_ids, by="end_date")
    )
    updated_rows = _build_order_process(
        union_by_name(
            orders,
            existing_rows.filter("order_version IS NOT NULL").select(*orders.columns),
        ),
        union_by_name(
            cargo,
            existing_rows.filter("cargo_version IS NOT NULL").select(*cargo.columns),
        ),
        master,
    )
    warehouse.swap(
        TABLE, existing_rows, materialize(updated_rows), ["order_id"], by="end_date"
    )


def read_shipments(warehouse: Warehouse) -> DataFrame:
    """Return one row per non-deleted cargo item with a matching order."""
    return warehouse.read(TABLE).filter("end_date IS NOT NULL")
