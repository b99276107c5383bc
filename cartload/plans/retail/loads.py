"""Scheduled jobs for the retail warehouse, one per layer.

Each takes the days to load: `Days.only(day)` for a daily run, a range for a backfill, or `Days(last=day)` for
an initial full load. Each layer reads the stored upstream layer and overwrites only the partitions it computes, so any
load can be rerun or resumed. Log lines and change records are processed on arrival with no lateness cutoff: the run
that picks up a late record updates the facts for its business date, and the downstream summaries and reports.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days, is_in_dates
from cartload.functions.amounts import money_total
from cartload.operators.history import merge_history
from cartload.operators.joins import union_by_name
from cartload.operators.rollup import (
    REPORT_SPANS,
    with_running_totals,
    sum_with_zero_fill,
)
from cartload.plans.retail import dimensions, facts, landed_log, reports, summaries
from cartload.plans.retail.source_rows import (
    find_days_with_late_changes,
    sync_source_tables,
    sync_trade_tables,
    build_trade_snapshot,
)
from cartload.session import run_concurrently
from cartload.sources.arrivals import has_completed_run, new_changes, new_rows
from cartload.sources.feed import Snapshot
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

_DIMENSION_SOURCES = (
    "spu_info",
    "sku_attr_value",
    "sku_sale_attr_value",
    "coupon_info",
    "activity_info",
    "activity_rule",
)
# These tables are partitioned by run day rather than event date.
_RUN_DAY_TABLES = ("sum_user_login_td", "sum_user_sku_order_nd", "report_funnel")


def load_user_history(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Merge the user changes for `days`, plus any late-arriving changes, into `dim_user_history`."""
    with new_changes(
        inputs, "shop_changes", warehouse, "user_history", days
    ) as changes:
        merge_history(
            warehouse, "dim_user_history", dimensions.get_masked_user_versions(changes)
        )


def load_dimensions(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Write a snapshot of each dimension for every run day, extend the date dimension and merge the user history."""
    spark, master = inputs.spark, inputs.master()

    def load_snapshots() -> None:
        shop = Snapshot(
            sync_source_tables(
                inputs, warehouse, "dimension_source", *_DIMENSION_SOURCES
            ).read()
        )
        snapshots = {
            "dim_sku": dimensions.build_sku_dimension(
                inputs.read("sku_info"), shop, master
            ),
            "dim_coupon": dimensions.coupons(shop, master),
            "dim_activity": dimensions.build_activity_dimension(shop, master),
            "dim_province": dimensions.build_province_dimension(master),
            "dim_promotion_slot": master.table("promotion_pos"),
            "dim_referrer": master.table("promotion_refer"),
        }
        warehouse.replace_days(
            {name: days.copies(df) for name, df in snapshots.items()}
        )

    def load_calendar() -> None:
        calendar_range = Days(
            date(days.run_days().first.year, 1, 1), date(days.last.year, 12, 31)
        )
        warehouse.replace_partitions(
            "dim_date", dimensions.calendar(spark, calendar_range), by="year"
        )

    load_history = partial(load_user_history, inputs, warehouse, days)
    run_concurrently(
        spark,
        {
            "daily copies": load_snapshots,
            "calendar": load_calendar,
            "user history": load_history,
        },
    )


def load_trade_facts(
    inputs: Inputs, warehouse: Warehouse, days: Days, snapshot_day: date | None = None
) -> None:
    """Write trade facts whose `dt` is in `days` or null, and snapshot pending carts for `snapshot_day` or each day.

    Earlier partitions with late-arriving changes since the last load are rewritten, except for pending cart snapshots.
    """
    with new_rows(inputs, "shop_changes", warehouse, "trade_facts") as changes:
        source_state = sync_trade_tables(inputs, warehouse)
        is_incremental = days.first and has_completed_run(warehouse, "trade_facts")
        late_change_days = (
            find_days_with_late_changes(changes, source_state, days.first)
            if is_incremental
            else set()
        )
        replace(warehouse, run_day=days.last).note_revised(late_change_days)
        date_filter = days.covers() | is_in_dates("dt", late_change_days)
        shop = build_trade_snapshot(source_state, date_filter)
        fact_tables = {
            "fact_order_line": facts.order_lines(shop),
            "fact_payment_line": facts.build_payment_lines(shop, inputs.master()),
            "fact_trade_flow": facts.explode_trade_flow_by_day(
                facts.build_trade_flow(shop)
            ),
            "fact_cart_add": facts.get_cart_adds(shop),
            "fact_coupon_use": facts.get_coupon_uses(shop),
            "fact_favor": facts.get_favorites(shop),
        }
        tasks = {
            name: partial(
                warehouse.rewrite,
                name,
                df.filter(date_filter | F.isnull("dt")),
                {None, *late_change_days},
            )
            for name, df in fact_tables.items()
        }
        cart_snapshots = (Days.only(snapshot_day) if snapshot_day else days).copies(
            facts.get_pending_carts(shop)
        )
        tasks["fact_waiting_cart"] = partial(
            warehouse.replace_partitions, "fact_waiting_cart", cart_snapshots
        )
        run_concurrently(inputs.spark, tasks)


def load_traffic_facts(
    inputs: Inputs, warehouse: Warehouse, days: Days = Days()
) -> None:
    """Upsert new log files into the page view, launch and login facts by event date, including dates outside `days`."""
    with new_rows(inputs, "app_log", warehouse, "traffic_facts") as raw_log:
        landed_log.merge_log_lines(replace(warehouse, run_day=days.last), raw_log)


def _get_revised_days_before(warehouse: Warehouse, days: Days) -> set[date]:
    """Return the earlier dates whose facts were revised by the load for `days`."""
    revised_days = (
        replace(warehouse, run_day=days.last).revised_days() if days.first else ()
    )
    return {day for day in revised_days if day and day < days.first}


def _get_days_to_reprocess(warehouse: Warehouse, days: Days) -> tuple[Days, list[date]]:
    """Extend `days` to earlier run days that may depend on revised facts; return the range and the added days."""
    revised_days = _get_revised_days_before(warehouse, days)
    if not revised_days:
        return days, []
    first_run_day = min(
        filter(None, [days.first, *map(warehouse.first_day, _RUN_DAY_TABLES)])
    )
    start_day = max(first_run_day, min(revised_days))
    return Days(start_day, days.last), [
        start_day + timedelta(offset) for offset in range((days.first - start_day).days)
    ]


def load_facts(
    inputs: Inputs, warehouse: Warehouse, days: Days, snapshot_day: date | None = None
) -> None:
    """Write all facts for `days`. Registrations run last because they look up each user's stored first log line."""
    tasks = {
        "trade facts": partial(load_trade_facts, inputs, warehouse, days, snapshot_day),
        "traffic facts": partial(load_traffic_facts, inputs, warehouse, days),
    }
    run_concurrently(inputs.spark, tasks)
    source_state = sync_source_tables(inputs, warehouse, "user_source", "user_info")
    extra_days = {None, *_get_revised_days_before(warehouse, days)}
    date_filter = days.covers() | is_in_dates("dt", extra_days)
    candidate_ids = (
        facts.get_sign_ups(Snapshot(source_state.unmerged()))
        .filter(date_filter)
        .select(F.col("user_id").alias("id"))
    )
    sign_ups = facts.get_sign_ups(
        Snapshot(source_state.read(among=candidate_ids))
    ).filter(date_filter)
    registrations = facts.build_registrations(
        sign_ups,
        landed_log.get_first_lines_table(warehouse).read(
            among=sign_ups.select("user_id")
        ),
    )
    if days.first:
        warehouse.rewrite("fact_registration", registrations, complete=extra_days)
    else:
        # An initial load spans years of daily partitions with few sign-ups each.
        warehouse.replace_partitions(
            "fact_registration", registrations, range_key="user_id"
        )


def _compute_logins_to_date(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute logins to date from the previous snapshot, if any, so a daily run reads only one day of logins."""
    snapshot_day = warehouse.last_day_before("sum_user_login_td", days.first)
    previous_snapshot = (
        warehouse.read("sum_user_login_td", Days.only(snapshot_day))
        if snapshot_day
        else None
    )
    logins = warehouse.read(
        "fact_login", Days(snapshot_day and snapshot_day + timedelta(1), days.last)
    )
    return summaries.compute_logins_to_date(logins, days.run_days(), previous_snapshot)


def load_summaries(warehouse: Warehouse, days: Days) -> None:
    """Write the daily summaries from the stored facts, then the trailing-window summary from the stored daily one.

    Also recomputes earlier dates whose facts were revised by this load, and the subsequent run days.
    """
    revised_days, (run_days, reprocessed_days) = _get_revised_days_before(
        warehouse, days
    ), _get_days_to_reprocess(warehouse, days)
    read_dimension = partial(warehouse.snapshot, day=days.last)

    def read_fact(name: str) -> DataFrame:
        df = warehouse.read(name, days)
        return (
            union_by_name(df, warehouse.partitions(name, revised_days))
            if revised_days
            else df
        )

    order_lines = read_fact("fact_order_line")
    page_views = read_fact("fact_page_view")
    skus = read_dimension("dim_sku")
    warehouse.replace_days(
        {
            "sum_user_sku_order_1d": summaries.aggregate_user_sku_orders(
                order_lines, skus
            ),
            "sum_user_order_1d": summaries.aggregate_user_orders(order_lines),
            "sum_province_order_1d": summaries.aggregate_province_orders(
                order_lines, read_dimension("dim_province")
            ),
            "sum_user_cart_add_1d": summaries.aggregate_user_cart_adds(
                read_fact("fact_cart_add")
            ),
            "sum_user_payment_1d": summaries.aggregate_user_payments(
                read_fact("fact_payment_line")
            ),
            "sum_user_coupon_use_1d": summaries.aggregate_user_coupon_uses(
                read_fact("fact_coupon_use"), read_dimension("dim_coupon")
            ),
            "sum_sku_favor_1d": summaries.aggregate_sku_favorites(
                read_fact("fact_favor"), skus
            ),
            "sum_session_view_1d": summaries.aggregate_session_views(page_views),
            "sum_visitor_page_view_1d": summaries.aggregate_visitor_page_views(
                page_views
            ),
            "sum_user_login_td": _compute_logins_to_date(warehouse, run_days),
        },
        complete=revised_days,
    )
    daily_orders = warehouse.read(
        "sum_user_sku_order_1d",
        run_days.run_days().with_history(max(summaries.TRAILING_WINDOWS)),
    )
    trailing_orders = summaries.aggregate_trailing_user_sku_orders(
        daily_orders, skus, run_days.run_days()
    )
    warehouse.rewrite(
        "sum_user_sku_order_nd", trailing_orders, complete=reprocessed_days
    )


def load_reports(warehouse: Warehouse, days: Days) -> None:
    """Write the thirteen reports. If any fail, the rest are still written and the raised error names the failures."""
    days, reprocessed_days = _get_days_to_reprocess(warehouse, days)
    days = days.run_days()
    read = partial(warehouse.read, days=days)
    read_with_lookback = partial(
        warehouse.read, days=days.with_history(max(REPORT_SPANS))
    )
    funnel_tables = (
        "sum_visitor_page_view_1d",
        "sum_user_cart_add_1d",
        "sum_user_order_1d",
        "sum_user_payment_1d",
    )
    read_sku_orders = partial(read_with_lookback, "sum_user_sku_order_1d")
    read_skus = partial(warehouse.snapshot, "dim_sku", days.last)

    def read_login_history() -> DataFrame:
        return (
            read("sum_user_login_td")
            .selectExpr("*", "dt AS valid_from", "dt AS valid_to")
            .drop("dt")
        )

    warehouse.replace_days(
        {
            "report_channel_traffic": lambda: reports.compute_channel_traffic(
                read_with_lookback("sum_session_view_1d"), days
            ),
            "report_page_path": lambda: reports.page_paths(read("fact_page_view")),
            "report_user_movement": lambda: reports.compute_user_lifecycle(
                read_login_history(), days
            ),
            "report_user_activity": lambda: reports.compute_user_activity(
                read_login_history(), days
            ),
            "report_funnel": lambda: reports.compute_funnel(
                *map(read, funnel_tables), days
            ),
            "report_order_streak": lambda: reports.compute_order_streaks(
                read_with_lookback("sum_user_order_1d"), days
            ),
            "report_repeat_rate": lambda: reports.compute_repeat_purchase_rate(
                read("sum_user_sku_order_nd")
            ),
            "report_orders_by_brand": lambda: reports.aggregate_orders_by(
                read_sku_orders(), reports.BRAND_COLUMNS, days
            ),
            "report_orders_by_category": lambda: reports.aggregate_orders_by(
                read_sku_orders(), reports.CATEGORY_COLUMNS, days
            ),
            "report_most_carted": lambda: reports.get_top_carted_skus(
                read("fact_waiting_cart"), read_skus()
            ),
            "report_most_favored": lambda: reports.get_top_favorited_skus(
                read("sum_sku_favor_1d")
            ),
            "report_order_to_pay": lambda: reports.compute_order_to_pay_interval(
                read("fact_trade_flow").filter("dt = payment_date")
            ),
            "report_coupon_usage": lambda: reports.compute_coupon_usage(
                read("sum_user_coupon_use_1d")
            ),
        },
        complete=reprocessed_days,
    )


def load_summary_sources(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Load the dimensions and facts that the summaries read. The loads are independent, so they run concurrently."""
    loaders = (load_dimensions, load_trade_facts, load_traffic_facts)
    run_concurrently(
        inputs.spark,
        {
            loader.__name__: partial(loader, inputs, warehouse, days)
            for loader in loaders
        },
    )


def backfill(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Load all four layers in order. Each handles the whole range in one pass rather than day by day."""
    load_dimensions(inputs, warehouse, days)
    load_facts(inputs, warehouse, days)
    load_summaries(warehouse, days)
    load_reports(warehouse, days)


def compute_control_totals(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute daily row counts and order amounts from the stored facts, to reconcile a load against its sources."""
    order_totals = (
        warehouse.read("fact_order_line", days)
        .groupBy("dt")
        .agg(
            F.count("*").alias("order_lines"),
            F.count_distinct("order_id").alias("order_count"),
            money_total("total_amount", "order_amount"),
        )
    )
    measures = union_by_name(
        warehouse.read("fact_page_view", days).selectExpr("dt", "1 AS page_views"),
        order_totals,
        warehouse.read("fact_cart_add", days).selectExpr("dt", "1 AS cart_adds"),
        warehouse.read("fact_favor", days).selectExpr("dt", "1 AS favor_adds"),
    )
    return with_running_totals(
        sum_with_zero_fill(measures, days.calendar(warehouse.spark)),
        [],
        {"order_amount_to_date": "order_amount"},
    )
