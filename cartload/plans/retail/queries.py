"""Predefined retail queries over a directory of input tables.

Queries ending in `_load` or `_backfill` run the scheduled job against a scratch warehouse and return one stored table.
The others compute a single warehouse table directly from the inputs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.days import DEFAULT_PERIOD, DEFAULT_RUN_DAY, Days
from cartload.functions.amounts import sum_columns
from cartload.functions.columns import pick
from cartload.operators.joins import union_by_name
from cartload.plans.retail import (
    dimensions,
    facts,
    landed_log,
    loads,
    reports,
    summaries,
)
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

_FUNNEL_SOURCES = (
    "cart_info",
    "order_info",
    "order_detail",
    "order_detail_activity",
    "order_detail_coupon",
    "payment_info",
)


def _build_catalogue(inputs: Inputs) -> DataFrame:
    return dimensions.build_catalogue(inputs.read("sku_info"), inputs.master())


def _read_page_views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return facts.filter_page_views(
        facts.extract_log_lines(Inputs(spark, data_dir).log(), *columns)
    )


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.filter_logins(
        _read_page_views(spark, data_dir, "user_id", "last_page_id")
    )


def _build_summary_warehouse(
    spark: SparkSession, data_dir: str, run_day: date
) -> Warehouse:
    """Build a scratch warehouse with an initial load of all tables that the summaries and reports read."""
    warehouse = Warehouse.scratch(spark)
    history_range = Days(last=run_day)
    loads.load_summary_sources(Inputs(spark, data_dir), warehouse, history_range)
    loads.load_summaries(warehouse, history_range)
    return warehouse


def retail_dimension_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load all dimensions for `run_day`; return the SKUs with product, brand, categories and attributes."""
    warehouse = Warehouse.scratch(spark)
    loads.load_dimensions(Inputs(spark, data_dir), warehouse, Days.only(run_day))
    return pick(
        warehouse.read("dim_sku"),
        """sku_id, sku_name, price, is_sale, spu_id, spu_name, category3_id, category3_name, category2_id,
        category2_name, category1_id, category1_name, tm_id, tm_name, attrs, sale_attrs, dt AS ds""",
    )


def retail_fact_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load all facts for all days; return the order lines."""
    warehouse = Warehouse.scratch(spark)
    loads.load_facts(Inputs(spark, data_dir), warehouse, Days(), snapshot_day=run_day)
    return pick(
        warehouse.read("fact_order_line"),
        """id, order_id, user_id, sku_id, province_id, activity_id, activity_rule_id, coupon_id, dt AS date_id,
        create_time, sku_num, original_amount, activity_amount, coupon_amount, total_amount""",
    )


def retail_summary_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load all summaries through `run_day`; return 7- and 30-day order totals per user and SKU."""
    trailing_orders = _build_summary_warehouse(spark, data_dir, run_day).read(
        "sum_user_sku_order_nd"
    )
    measures = (
        f"{name}_{window_days}d"
        for window_days in summaries.TRAILING_WINDOWS
        for name in summaries.ORDER_MEASURES
    )
    return trailing_orders.select(
        "user_id", "sku_id", "tm_id", "category3_id", *measures
    )


def retail_report_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load the thirteen reports for `run_day`; return the repeat-purchase rate by brand."""
    warehouse = _build_summary_warehouse(spark, data_dir, run_day)
    loads.load_reports(warehouse, Days.only(run_day))
    return pick(
        warehouse.read("report_repeat_rate"),
        "dt, tm_id, tm_name, buyers, repeat_buyers, order_repeat_rate",
    )


def retail_warehouse_backfill(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Load all four layers for a date range; return control totals for the stored facts."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill(Inputs(spark, data_dir), warehouse, days)
    return loads.compute_control_totals(warehouse, days)


def landed_log_load(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load log lines that arrived before `run_day`, then the rest; return daily totals as of each arrival date."""
    warehouse = Warehouse.scratch(spark)
    for days in Days.split_at(run_day):
        landed_log.load_landed_log(Inputs(spark, data_dir), warehouse, days)
    return pick(
        warehouse.read("traffic_by_landing"),
        "dt AS landed_day, view_day AS dt, new_views, page_views, visitors, sessions, during_time",
    )


def retail_user_history(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build the masked SCD Type 2 user history: an initial load of days before `run_day`, then a merge of the rest."""
    warehouse = Warehouse.scratch(spark)
    for days in Days.split_at(run_day):
        loads.load_user_history(Inputs(spark, data_dir), warehouse, days)
    history = warehouse.read("dim_user_history")
    return pick(
        history,
        "id, start_date, end_date, name, phone_num, email, user_level, birthday, gender",
    )


def retail_promotion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of coupons and activity rules, with decoded types and benefit descriptions."""
    inputs = Inputs(spark, data_dir)
    shop, master = inputs.shop(), inputs.master()
    coupons = pick(
        dimensions.coupons(shop, master),
        """'coupon' AS kind, coupon_id AS id, coupon_name AS name, coupon_type AS type_code,
        coupon_type_name AS type_name, range_type_name AS range_name, benefit_rule""",
    )
    activities = pick(
        dimensions.build_activity_dimension(shop, master),
        """'activity' AS kind, activity_rule_id AS id, activity_name AS name, activity_type AS type_code,
        activity_type_name AS type_name, benefit_rule""",
    )
    return union_by_name(coupons, activities)


def retail_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of paid orders with their payment type, dated by the payment callback."""
    inputs = Inputs(spark, data_dir)
    return pick(
        facts.build_payment_lines(inputs.shop(), inputs.master()),
        """id, order_id, user_id, sku_id, province_id, payment_type, payment_type_name, dt AS date_id, callback_time,
        sku_num, original_amount, activity_amount, coupon_amount, payment_amount""",
    )


def retail_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amounts and the times it was placed, paid and finished."""
    return pick(
        facts.build_trade_flow(Inputs(spark, data_dir).shop()),
        """order_id, user_id, province_id, order_time, order_date, payment_time, payment_date, finish_time,
        finish_date, original_amount, activity_amount, coupon_amount, total_amount, payment_amount""",
    )


def retail_user_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sign-up with the channel, province, version and device from their first log line."""
    inputs = Inputs(spark, data_dir)
    log_lines = facts.extract_log_lines(inputs.log(), "user_id", *facts.CONTEXT_COLUMNS)
    registrations = facts.build_registrations(
        facts.get_sign_ups(inputs.shop()), log_lines
    )
    return registrations.selectExpr(
        "user_id", "dt AS date_id", "create_time", *facts.CONTEXT_COLUMNS
    )


def retail_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart rows with their quantity and creation date."""
    return facts.get_cart_adds(Inputs(spark, data_dir).shop())


def retail_waiting_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart rows that have not been ordered yet."""
    return facts.get_pending_carts(Inputs(spark, data_dir).shop())


def retail_coupon_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used coupons with their user, order and usage date."""
    return facts.get_coupon_uses(Inputs(spark, data_dir).shop())


def retail_favors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return favorites with the date they were added."""
    return facts.get_favorites(Inputs(spark, data_dir).shop())


def retail_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per page view with its user, session, device and page."""
    return _read_page_views(spark, data_dir)


def retail_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login with its session, channel, province, version and device."""
    return facts.filter_logins(_read_page_views(spark, data_dir))


def retail_user_daily_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cart adds, orders and payments into one row per user and day."""
    inputs = Inputs(spark, data_dir)
    shop = inputs.shop_tables(*_FUNNEL_SOURCES)
    user_activity = union_by_name(
        summaries.aggregate_user_cart_adds(facts.get_cart_adds(shop)),
        summaries.aggregate_user_orders(facts.order_lines(shop)),
        summaries.aggregate_user_payments(
            facts.build_payment_lines(shop, inputs.master())
        ),
    ).dropna(subset=["user_id", "dt"])
    return user_activity.groupBy("user_id", "dt").agg(
        *sum_columns(user_activity, *user_activity.drop("user_id", "dt").columns)
    )


def retail_user_sku_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order line counts, quantities and amounts per day, user and SKU, with brand and categories."""
    inputs = Inputs(spark, data_dir)
    return summaries.aggregate_user_sku_orders(
        facts.order_lines(inputs.shop()), _build_catalogue(inputs)
    )


def retail_province_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts per day and province."""
    inputs = Inputs(spark, data_dir)
    order_lines = facts.order_lines(inputs.shop()).filter("dt IS NOT NULL")
    return summaries.aggregate_province_orders(
        order_lines, dimensions.build_province_dimension(inputs.master())
    ).select(
        "dt",
        "province_id",
        "province_name",
        "area_code",
        "iso_code",
        "region_name",
        "order_count",
        *facts.AMOUNT_COLUMNS,
    )


def retail_session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration and page view counts per day and session."""
    return summaries.aggregate_session_views(
        _read_page_views(spark, data_dir, *summaries.SESSION_COLUMNS, "during_time")
    )


def retail_visitor_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration and page view counts per day, device and page."""
    page_views = _read_page_views(
        spark, data_dir, *facts.DEVICE_COLUMNS, "page_id", "during_time"
    )
    return summaries.aggregate_visitor_page_views(page_views)


def retail_logins_to_date(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each user's first, previous and last login date as of `run_day`."""
    return summaries.compute_logins_to_date(
        _read_logins(spark, data_dir), Days.only(run_day)
    )


def brand_repeat_rate(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute each brand's 30-day repeat-purchase rate: the share of its buyers who bought it at least twice."""
    daily_orders = retail_user_sku_daily_orders(spark, data_dir)
    skus = _build_catalogue(Inputs(spark, data_dir))
    return reports.compute_repeat_purchase_rate(
        summaries.aggregate_trailing_user_sku_orders(
            daily_orders, skus, Days.only(run_day)
        )
    )


def orders_by_brand_and_category(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Count order lines and distinct buyers per brand and per category over 1, 7 and 30 days, in one pass."""
    group_keys = [
        "grouped_by",
        "group_id",
        "group_name",
        "category2_name",
        "category1_name",
    ]
    stacked_orders = retail_user_sku_daily_orders(spark, data_dir).selectExpr(
        "dt",
        "user_id",
        "order_count",
        f"""stack(2, 'brand', tm_id, tm_name, NULL, NULL,
                     'category', category3_id, category3_name, category2_name, category1_name)
            AS ({", ".join(group_keys)})""",
    )
    report = reports.aggregate_orders_by(stacked_orders, group_keys, Days.only(run_day))
    return report.select(
        "grouped_by", "recent_days", *group_keys[1:], "order_count", "order_user_count"
    )


def cart_top_three_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three SKUs per category by quantity in pending carts, including ties."""
    inputs = Inputs(spark, data_dir)
    return reports.get_top_carted_skus(
        facts.get_pending_carts(inputs.shop()), _build_catalogue(inputs)
    )


def favor_top_three_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most favorited SKUs per day and brand, including ties."""
    inputs = Inputs(spark, data_dir)
    return reports.get_top_favorited_skus(
        summaries.aggregate_sku_favorites(
            facts.get_favorites(inputs.shop()), _build_catalogue(inputs)
        )
    )


def traffic_by_channel(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute visitors, sessions, mean duration, mean page depth and bounce rate per channel over 1, 7 and 30 days."""
    return reports.compute_channel_traffic(
        retail_session_views(spark, data_dir), Days.only(run_day)
    ).drop("dt")


def approximate_trailing_visitors(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Compute exact views and approximate distinct devices per channel over 1, 7 and 30 days, for each run day."""
    return reports.estimate_visitors(
        _read_page_views(spark, data_dir, "channel", "mid_id"), days
    )


def page_path_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily step-by-step page transitions within sessions, for a flow diagram."""
    return reports.page_paths(
        _read_page_views(spark, data_dir, "session_id", "page_id")
    )


def daily_user_movement(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Count new, existing, reactivated and churned users per day."""
    return reports.compute_user_lifecycle(
        summaries.build_login_history(_read_logins(spark, data_dir)), days
    )


def new_and_active_users(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Count new and active users over 1, 7 and 30 days, for each run day."""
    return reports.compute_user_activity(
        summaries.build_login_history(_read_logins(spark, data_dir)), days
    )


def daily_user_funnel(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the daily conversion funnel from home page to product page, cart, order and payment."""
    inputs = Inputs(spark, data_dir)
    shop = inputs.shop_tables(*_FUNNEL_SOURCES)
    return reports.compute_funnel(
        retail_visitor_page_views(spark, data_dir),
        summaries.aggregate_user_cart_adds(facts.get_cart_adds(shop)),
        summaries.aggregate_user_orders(facts.order_lines(shop)),
        summaries.aggregate_user_payments(
            facts.build_payment_lines(shop, inputs.master())
        ),
        days,
    )


def order_streak_users(
    spark: SparkSession, data_dir: str, days: Days = DEFAULT_PERIOD
) -> DataFrame:
    """Count users who ordered on three consecutive days within the last seven, for each run day."""
    return reports.compute_order_streaks(
        summaries.aggregate_user_orders(
            facts.order_lines(Inputs(spark, data_dir).shop())
        ),
        days,
    )


def order_to_pay_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time from order to payment in seconds, by payment date."""
    return reports.compute_order_to_pay_interval(
        facts.build_trade_flow(Inputs(spark, data_dir).shop())
    )


def coupon_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses and users per coupon and usage date."""
    inputs = Inputs(spark, data_dir)
    shop = inputs.shop()
    return reports.compute_coupon_usage(
        summaries.aggregate_user_coupon_uses(
            facts.get_coupon_uses(shop), dimensions.coupons(shop, inputs.master())
        )
    )
