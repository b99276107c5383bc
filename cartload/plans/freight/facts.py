"""Freight fact tables: shipment milestones, truck trips and depot events, each with its business date in `dt`."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import day_of
from cartload.functions.columns import evaluate_once
from cartload.functions.privacy import mask_name, pseudonymize
from cartload.operators.joins import decode_codes, enrich
from cartload.operators.latest import first_per_key
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed, Database
from cartload.sources.master import MasterData

# Shipment statuses in lifecycle order, mapped to their milestones. 60040 (awaiting dispatch) has no milestone.
STATUS_TO_MILESTONE = {
    "60010": "ordered",
    "60020": "paid",
    "60030": "picked_up",
    "60040": None,
    "60050": "dispatched",
    "60060": "transfer_finished",
    "60070": "delivered",
    "60080": "signed",
}
SIGNED = "60080"
CANCELLED = "60999"
MILESTONES = (*filter(None, STATUS_TO_MILESTONE.values()), "cancelled")

# Timestamp and employee ID columns for each depot event type.
DEPOT_EVENTS = {
    "inbound": ("inbound_time", "inbound_emp_id"),
    "sort": ("sort_time", "sorter_emp_id"),
    "outbound": ("outbound_time", "outbound_emp_id"),
}


def _get_cargo_items(freight: Database) -> DataFrame:
    cargo = freight.current("order_cargo").drop("op", *CHANGE_ORDER)
    return cargo.withColumnsRenamed({"id": "cargo_id", "create_time": "cargo_time"})


def _with_cargo(orders: DataFrame, freight: Database) -> DataFrame:
    orders = orders.withColumnRenamed("id", "order_id").drop(
        "op", "before_row", *CHANGE_ORDER
    )
    return enrich(_get_cargo_items(freight), orders, "order_id", "inner")


def _as_milestone_facts(milestones: DataFrame, master: MasterData) -> DataFrame:
    decoded = decode_codes(
        milestones,
        master.freight_codes(),
        "cargo_type",
        "status",
        "collect_type",
        "payment_type",
    )
    return decoded.withColumn("dt", day_of("event_time")).drop(
        "cargo_time", "create_time", "update_time"
    )


def _mask_names(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {column: mask_name(column) for column in ("sender_name", "receiver_name")}
    )


def infer_milestones(freight: Database, master: MasterData) -> DataFrame:
    """Infer milestones from each order's current status, returning one row per cargo item and milestone.

    Used for the initial load, when status transitions were not captured. Every milestone except `ordered` uses
    the order's last update time as its event time.
    """
    status_codes = list(STATUS_TO_MILESTONE)
    status = F.col("status")
    milestone_exprs = [
        F.when(status.isin(status_codes[index:]), STATUS_TO_MILESTONE[code])
        for index, code in enumerate(status_codes)
        if index and STATUS_TO_MILESTONE[code]
    ]
    reached_milestones = F.array_compact(
        F.array(
            F.lit("ordered"), *milestone_exprs, F.when(status == CANCELLED, "cancelled")
        )
    )
    milestones = (
        _with_cargo(_mask_names(freight.current("order_info")), freight)
        .withColumn("milestone", F.explode(reached_milestones))
        .withColumn(
            "event_time", F.expr("if(milestone = 'ordered', cargo_time, update_time)")
        )
    )
    return _as_milestone_facts(milestones, master)


def first_steps(steps: DataFrame) -> DataFrame:
    return first_per_key(steps, ["id", "milestone"], CHANGE_ORDER)


def extract_order_transitions(feed: ChangeFeed) -> DataFrame:
    """Return order changes that mark a `milestone`, with sender and receiver names masked.

    Snapshot records and transitions that skip a status produce no milestone.
    """
    when_clauses = " ".join(
        f"WHEN '{old_status}>{new_status}' THEN '{STATUS_TO_MILESTONE[new_status]}'"
        for old_status, new_status in pairwise(STATUS_TO_MILESTONE)
        if STATUS_TO_MILESTONE[new_status]
    )
    milestone_sql = f"""CASE WHEN op = 'c' THEN 'ordered'
                         WHEN status = '{CANCELLED}' AND before_row['status'] <> status THEN 'cancelled'
                         ELSE CASE before_row['status'] || '>' || status {when_clauses} END END"""
    order_changes = _mask_names(feed.versions("order_info")).filter("op IN ('c', 'u')")
    transitions = order_changes.withColumn(
        "milestone", evaluate_once(F.expr(milestone_sql))
    ).filter("milestone IS NOT NULL")
    timestamped_transitions = transitions.withColumn(
        "event_time", F.expr("if(milestone = 'ordered', create_time, update_time)")
    )
    return timestamped_transitions.drop("before_row")


def build_transition_milestones(
    steps: DataFrame, freight: Database, master: MasterData
) -> DataFrame:
    """Build milestone facts with one row per cargo item and order status transition."""
    return _as_milestone_facts(_with_cargo(steps, freight), master)


def get_observed_milestones(feed: ChangeFeed, master: MasterData) -> DataFrame:
    """Return one row per cargo item and milestone, using the order's earliest captured transition to it."""
    return build_transition_milestones(
        first_steps(extract_order_transitions(feed)), feed, master
    )


def get_finished_trips(freight: Database, master: MasterData) -> DataFrame:
    """Return finished trips with their duration, estimated end time, masked driver names and hashed plate."""
    shift_estimates = (
        freight.current("line_base_shift")
        .selectExpr("id AS shift_id", "line_id")
        .join(
            master.table("line_base_info", "id AS line_id", "estimated_time"), "line_id"
        )
        .drop("line_id")
    )
    trips = freight.current("transport_task").filter("actual_end_time IS NOT NULL")
    derived_columns = {
        "dt": day_of("actual_end_time"),
        "driver1_name": mask_name("driver1_name"),
        "driver2_name": mask_name("driver2_name"),
        "truck_no": pseudonymize("truck_no"),
        "estimate_end_time": F.expr(
            "timestamp_millis(unix_millis(actual_start_time) + 60000L * estimated_time)"
        ),
        "finish_dur_sec": F.expr(
            "(unix_millis(actual_end_time) - unix_millis(actual_start_time)) div 1000"
        ),
    }
    return (
        enrich(trips, shift_estimates, "shift_id")
        .withColumns(derived_columns)
        .drop("estimated_time", "op", *CHANGE_ORDER)
    )


def get_depot_events(freight: Database) -> DataFrame:
    """Unpivot each order's depot records into one row per inbound, sort and outbound event."""
    stack_args = ", ".join(
        f"'{kind}', {time_column}, {employee_column}"
        for kind, (time_column, employee_column) in DEPOT_EVENTS.items()
    )
    events = freight.current("order_org_bound").selectExpr(
        "id",
        "order_id",
        "org_id",
        f"stack({len(DEPOT_EVENTS)}, {stack_args}) AS (event_kind, event_time, emp_id)",
    )
    return events.filter("event_time IS NOT NULL").withColumn(
        "dt", day_of("event_time")
    )
