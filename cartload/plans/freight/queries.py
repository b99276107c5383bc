"""Predefined freight queries over a directory of input tables.

Queries for a persisted table run its scheduled job against a scratch warehouse and read the result back. The others
compute a single warehouse table directly from the inputs.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.days import DEFAULT_PERIOD, DEFAULT_RUN_DAY, Days
from cartload.functions.columns import pick
from cartload.operators.rollup import trailing_totals
from cartload.plans.freight import dimensions, facts, loads, order_process, summaries
from cartload.session import run_concurrently
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse


def _get_observed_milestones(inputs: Inputs, milestones: tuple[str, ...]) -> DataFrame:
    return facts.get_observed_milestones(inputs.freight(), inputs.master()).filter(
        F.col("milestone").isin(*milestones)
    )


def freight_dimension_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load all dimensions for `run_day` and return trucks with their team, depot, model and hashed plate."""
    warehouse = Warehouse.scratch(spark)
    loads.load_dimensions(Inputs(spark, data_dir), warehouse, Days.only(run_day))
    return pick(
        warehouse.read("dim_truck"),
        """truck_id, truck_no, team_id, team_name, org_id, org_name, model_name, model_type, model_type_name,
        brand_name, is_enabled, dt""",
    )


def freight_first_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial fact load and return the milestones inferred from each cargo item's order status."""
    warehouse = Warehouse.scratch(spark)
    loads.load_first_facts(Inputs(spark, data_dir), warehouse)
    return pick(
        loads.read_facts(warehouse, facts.MILESTONES),
        """cargo_id, milestone, order_id, event_time, dt, cargo_type_name, status_name, collect_type_name,
        sender_name, receiver_name, weight, amount""",
    )


def freight_daily_fact_load(
    spark: SparkSession, data_dir: str, days: Days = Days()
) -> DataFrame:
    """Load facts for `days` (all dates by default) and return the milestones derived from status transitions."""
    warehouse = Warehouse.scratch(spark)
    loads.load_daily_facts(Inputs(spark, data_dir), warehouse, days)
    return pick(
        loads.read_facts(warehouse, facts.MILESTONES),
        "cargo_id, milestone, order_id, event_time, dt, cargo_type_name, payment_type_name, sender_name, amount",
    )


def freight_summary_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run an initial load with summaries and return 1-, 7- and 30-day order totals per depot, city and cargo type."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history_days = Days(last=run_day)
    upstream_tasks = {
        "dimensions": partial(
            loads.load_dimension_copies, inputs, warehouse, history_days
        ),
        "facts": partial(loads.load_first_facts, inputs, warehouse),
    }
    run_concurrently(spark, upstream_tasks)
    loads.load_summaries(warehouse, history_days)
    return pick(
        warehouse.read("sum_cargo_order_nd"),
        "recent_days, org_id, org_name, city_id, city_name, cargo_type, cargo_type_name, order_count, order_amount",
    )


def freight_warehouse_run(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run an initial load and two incremental loads, then return control totals.

    The initial load ends two days before `run_day`. The incremental loads cover the next day, then all later days.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.load_first_day(inputs, warehouse, run_day - timedelta(2))
    for days in (Days.only(run_day - timedelta(1)), Days(first=run_day)):
        loads.load_landed_days(inputs, warehouse, days)
    return loads.compute_control_totals(warehouse)


def freight_user_history(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build SCD Type 2 user history with hashed PII: load changes before `run_day`, then merge the rest."""
    warehouse = Warehouse.scratch(spark)
    for days in Days.split_at(run_day):
        loads.load_user_history(Inputs(spark, data_dir), warehouse, days)
    return pick(
        warehouse.read("dim_user_history"),
        "id, start_date, end_date, login_name, passwd, real_name, phone_num, email, user_level, gender, birthday",
    )


def freight_address_history(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build SCD Type 2 address history with hashed phones: load changes before `run_day`, then merge the rest."""
    warehouse = Warehouse.scratch(spark)
    for days in Days.split_at(run_day):
        loads.load_address_history(Inputs(spark, data_dir), warehouse, days)
    return pick(
        warehouse.read("dim_address_history"),
        "id, start_date, end_date, user_id, phone, province_id, city_id, district_id, complex_id, address, is_default",
    )


def freight_order_process(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return open and closed shipments after loading changes before `run_day` and merging the rest."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for days in Days.split_at(run_day):
        loads.load_order_process(inputs, warehouse, days)
    return pick(
        order_process.read_shipments(warehouse),
        "cargo_id, order_id, status, status_name, payment_type, payment_type_name, amount, start_date, end_date",
    )


def freight_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residential complexes with their province, city and couriers."""
    inputs = Inputs(spark, data_dir)
    return pick(
        dimensions.build_complexes(inputs.freight(), inputs.master()),
        """complex_id, complex_name, courier_emp_id, province_id, province_name, city_id, city_name, district_id,
        district_name""",
    )


def freight_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return couriers with their depot, type and hashed phone number."""
    inputs = Inputs(spark, data_dir)
    couriers = dimensions.build_couriers(inputs.freight(), inputs.master())
    return pick(
        couriers,
        "id, emp_id, org_id, org_name, working_phone, express_type, express_type_name",
    )


def freight_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled shifts with their line, drivers and truck."""
    inputs = Inputs(spark, data_dir)
    return pick(
        dimensions.shifts(inputs.freight(), inputs.master()),
        """id, line_id, line_name, line_type, line_type_name, start_org_id, end_org_id, distance, cost,
        estimated_time, start_time, driver1_emp_id, driver2_emp_id, truck_id""",
    )


def freight_truck_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truck drivers with their depot, team and licence details."""
    inputs = Inputs(spark, data_dir)
    drivers = dimensions.build_truck_drivers(inputs.freight(), inputs.master())
    return pick(
        drivers,
        "id, emp_id, org_id, org_name, team_id, team_name, license_type, license_no",
    )


def freight_finished_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished trips with their duration, estimated end time, masked driver names and hashed plate."""
    inputs = Inputs(spark, data_dir)
    return pick(
        facts.get_finished_trips(inputs.freight(), inputs.master()),
        """id, dt, shift_id, start_org_id, end_org_id, truck_id, truck_no, driver1_name, driver2_name, order_num,
        actual_start_time, actual_end_time, estimate_end_time, actual_distance, finish_dur_sec""",
    )


def freight_depot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound, sort and outbound events for orders at depots."""
    events = facts.get_depot_events(Inputs(spark, data_dir).freight())
    return pick(events, "id, event_kind, order_id, org_id, event_time, dt, emp_id")


def freight_pickups_and_deliveries(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return picked-up and delivered order totals per depot, city and province over 1-, 7- and 30-day windows."""
    inputs = Inputs(spark, data_dir)
    depots = dimensions.build_depots(inputs.master())
    daily_totals = summaries.aggregate_depot_orders(
        _get_observed_milestones(inputs, summaries.DEPOT_MILESTONES), depots
    )
    window_totals = trailing_totals(
        daily_totals,
        ["milestone", "org_id"],
        summaries.ORDER_MEASURES,
        Days.only(run_day),
    )
    return pick(
        summaries.with_station_names(window_totals, depots),
        "milestone, recent_days, org_id, org_name, city_name, province_name, order_count, order_amount",
    )


def freight_dispatch_totals(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily, trailing-window and to-date totals of dispatched and transfer-finished orders.

    The last day is added incrementally to the stored totals of the earlier days, as in a daily run.
    """
    warehouse = Warehouse.scratch(spark)
    daily_totals = summaries.aggregate_network_orders(
        _get_observed_milestones(Inputs(spark, data_dir), summaries.NETWORK_MILESTONES)
    )
    warehouse.replace("sum_network_order_1d", daily_totals)
    if days.first < days.last:
        loads.load_network_totals(warehouse, Days(days.first, days.last - timedelta(1)))
    loads.load_network_totals(warehouse, Days.only(days.last))
    totals = warehouse.read("sum_network_order_td")
    return totals.select("milestone", "dt", *totals.drop("milestone", "dt").columns)


def freight_trips_by_truck_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished trip count, distance and driving time per day, origin depot and truck type."""
    inputs = Inputs(spark, data_dir)
    freight = inputs.freight()
    master = inputs.master()
    return summaries.aggregate_trips_by_truck_type(
        facts.get_finished_trips(freight, master),
        dimensions.build_trucks(freight, master),
    )


def freight_shift_performance(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return 7- and 30-day totals of trips, distance, duration, orders and late trips per shift, drivers and truck."""
    inputs = Inputs(spark, data_dir)
    trips = facts.get_finished_trips(inputs.freight(), inputs.master())
    depots = dimensions.build_depots(inputs.master())
    performance = summaries.compute_shift_performance(trips, depots, Days.only(run_day))
    return performance.select(
        "recent_days", *summaries.SHIFT_KEYS, "city_id", *summaries.SHIFT_MEASURES
    )


def freight_sorting_by_depot(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return sort event counts per depot, with its city and province, over 1-, 7- and 30-day windows."""
    inputs = Inputs(spark, data_dir)
    daily_totals = summaries.count_depot_sorts(
        facts.get_depot_events(inputs.freight()).filter("event_kind = 'sort'")
    )
    window_totals = trailing_totals(
        daily_totals, ["org_id"], ["sort_count"], Days.only(run_day)
    )
    enriched_totals = summaries.with_depot_names(
        window_totals, dimensions.build_depots(inputs.master())
    )
    return pick(
        enriched_totals,
        "recent_days, org_id, org_name, city_name, province_name, sort_count",
    )
