"""Freight summary tables. Daily aggregates are keyed by IDs only; the `with_` functions join in names afterwards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.amounts import money_total, total, sum_columns
from cartload.operators.joins import enrich, union_by_name
from cartload.operators.rollup import (
    REPORT_SPANS,
    explode_run_days,
    with_running_totals,
    trailing_totals,
    sum_with_zero_fill,
)

ORDER_MEASURES = ("order_count", "order_amount")
CARGO_KEYS = ("org_id", "city_id", "cargo_type")
SHIFT_KEYS = (
    "shift_id",
    "line_id",
    "org_id",
    "driver1_emp_id",
    "driver2_emp_id",
    "truck_id",
)
SHIFT_MEASURES = ("trip_count", "distance", "duration_sec", "order_count", "late_count")
SHIFT_WINDOWS = (7, 30)
DEPOT_MILESTONES = ("picked_up", "delivered")
NETWORK_MILESTONES = ("dispatched", "transfer_finished")

_IS_CITY_HUB = "org_level <=> '1'"


def _count_orders(cargo_facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order count and amount by day and `keys`.

    Every cargo row repeats its order's amount, so orders are deduplicated first to avoid double-counting.
    """
    orders = (
        cargo_facts.filter("dt IS NOT NULL")
        .groupBy("dt", *keys, "order_id")
        .agg(F.max("amount").alias("amount"))
    )
    return orders.groupBy("dt", *keys).agg(
        F.count("*").alias("order_count"), money_total("amount", "order_amount")
    )


def _attribute_to_depots(
    cargo_facts: DataFrame, depots: DataFrame, district_column: str, *keys: str
) -> DataFrame:
    """Attribute a district's order totals to each of its depots, or to a null depot if it has none."""
    district_totals = _count_orders(cargo_facts, district_column, *keys)
    attributed_totals = district_totals.join(
        depots.selectExpr(f"region_id AS {district_column}", "org_id"),
        district_column,
        "left",
    )
    return attributed_totals.groupBy("dt", "org_id", *keys).agg(
        *sum_columns(attributed_totals, *ORDER_MEASURES)
    )


def aggregate_cargo_orders(order_facts: DataFrame, depots: DataFrame) -> DataFrame:
    """Aggregate order count and amount by day, depot, sender city and cargo type."""
    cargo_facts = order_facts.withColumnRenamed("sender_city_id", "city_id")
    return _attribute_to_depots(
        cargo_facts, depots, "sender_district_id", "city_id", "cargo_type"
    )


def with_cargo_names(
    rows: DataFrame, depots: DataFrame, regions: DataFrame, dictionary: DataFrame
) -> DataFrame:
    return (
        rows.join(depots.select("org_id", "org_name"), "org_id", "left")
        .join(
            regions.selectExpr("id AS city_id", "name AS city_name"), "city_id", "left"
        )
        .join(dictionary.toDF("cargo_type", "cargo_type_name"), "cargo_type", "left")
    )


def aggregate_depot_orders(
    milestones: DataFrame,
    depots: DataFrame,
    district_column: str = "sender_district_id",
) -> DataFrame:
    """Aggregate order count and amount by day, milestone and depot, joining depots on `district_column`."""
    return _attribute_to_depots(milestones, depots, district_column, "milestone")


def with_station_names(rows: DataFrame, depots: DataFrame) -> DataFrame:
    """Add depot, city and province names for depots matched by district.

    Each depot's region is a district, so its parent and grandparent regions are the city and province.
    """
    depot_names = depots.selectExpr(
        "org_id",
        "org_name",
        "parent_region_name AS city_name",
        "top_region_name AS province_name",
    )
    return rows.join(depot_names, "org_id", "left")


def aggregate_network_orders(milestones: DataFrame) -> DataFrame:
    """Aggregate network-wide order count and amount by day and milestone."""
    return _count_orders(milestones, "milestone")


def compute_network_totals(
    daily_totals: DataFrame,
    days: Days,
    previous_totals: DataFrame | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Compute daily, trailing-window and to-date totals for every run day and network milestone.

    `daily_totals` is the output of `aggregate_network_orders`. If `previous_totals` holds this table's rows for an
    earlier date `as_of`, only the days after that date are added to its to-date totals.
    """
    window_measures = explode_run_days(
        daily_totals, days, max(REPORT_SPANS)
    ).selectExpr(
        "milestone",
        "dt",
        *(
            f"if(age < {window_days}, order_{measure}, NULL) AS {measure}_{window_days}d"
            for window_days in REPORT_SPANS
            for measure in ("count", "amount")
        ),
    )
    increments = daily_totals.selectExpr(
        "milestone", "dt", "order_count AS count_td", "order_amount AS amount_td"
    )
    if previous_totals is not None:
        increments = union_by_name(
            increments.filter(F.col("dt") > as_of),
            previous_totals.select(*increments.columns),
        )
    increments = increments.filter(F.col("dt") <= days.last).withColumn(
        "dt", F.greatest("dt", F.lit(days.first))
    )
    date_spine = days.calendar(daily_totals.sparkSession).select(
        F.explode(F.lit(list(NETWORK_MILESTONES))).alias("milestone"), "dt"
    )
    totals = sum_with_zero_fill(union_by_name(window_measures, increments), date_spine)
    return with_running_totals(
        totals, ["milestone"], {"count_td": "count_td", "amount_td": "amount_td"}
    )


def _aggregate_trips(trips: DataFrame, *keys: str) -> DataFrame:
    return (
        trips.withColumnRenamed("start_org_id", "org_id")
        .groupBy("dt", *keys)
        .agg(
            F.count("*").alias("trip_count"),
            money_total("actual_distance", "distance"),
            total("finish_dur_sec", "duration_sec"),
            total("order_num", "order_count"),
            F.expr("count_if(actual_end_time > estimate_end_time) AS late_count"),
        )
    )


def aggregate_trips_by_truck_type(trips: DataFrame, trucks: DataFrame) -> DataFrame:
    """Aggregate trip count, distance and driving time by day, origin depot and truck type."""
    enriched_trips = enrich(
        trips, trucks.select("truck_id", "model_type", "model_type_name"), "truck_id"
    )
    return _aggregate_trips(
        enriched_trips, "org_id", "model_type", "model_type_name"
    ).drop("order_count", "late_count")


def compute_shift_performance(
    trips: DataFrame, depots: DataFrame, days: Days
) -> DataFrame:
    """Compute trailing totals of trips, distance, duration, orders and late trips per shift, drivers and truck."""
    window_totals = trailing_totals(
        _aggregate_trips(trips, *SHIFT_KEYS),
        SHIFT_KEYS,
        SHIFT_MEASURES,
        days,
        SHIFT_WINDOWS,
    )
    depot_cities = depots.selectExpr(
        "org_id", f"if({_IS_CITY_HUB}, region_id, parent_region_id) AS city_id"
    )
    return window_totals.join(depot_cities, "org_id", "left")


def count_depot_sorts(sort_events: DataFrame) -> DataFrame:
    return sort_events.groupBy("dt", "org_id").agg(F.count("*").alias("sort_count"))


def with_depot_names(rows: DataFrame, depots: DataFrame) -> DataFrame:
    """Add depot, city and province names for depots at either level.

    A city hub's region is a city, while a station's region is a district.
    """
    depot_names = depots.selectExpr(
        "org_id",
        "org_name",
        f"if({_IS_CITY_HUB}, region_name, parent_region_name) AS city_name",
        f"if({_IS_CITY_HUB}, parent_region_name, top_region_name) AS province_name",
    )
    return rows.join(depot_names, "org_id", "left")
