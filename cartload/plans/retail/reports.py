"""Retail reports. Each returns rows for every run date `dt` in `days`, so a backfill is a single query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.amounts import rounded_ratio, total
from cartload.operators.joins import union_by_name
from cartload.operators.ordering import with_row_numbers, top_with_ties
from cartload.operators.rollup import (
    REPORT_SPANS,
    explode_date_range,
    explode_trailing_windows,
    trailing_distinct,
    sum_with_zero_fill,
)
from cartload.plans.retail.dimensions import CATEGORY_NAMES
from cartload.plans.retail.summaries import with_sku_labels
from cartload.sources.applog import LINE_ORDER

CHURN_DAYS = 7
RETURN_DAYS = 8
STREAK_LENGTH = 3
STREAK_WINDOW_DAYS = 7
TOP_N = 3
# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8% using at most 16 KB.
SKETCH_PRECISION = 14

BRAND_COLUMNS = ("tm_id", "tm_name")
CATEGORY_COLUMNS = ("category3_id", *CATEGORY_NAMES)


def compute_channel_traffic(sessions: DataFrame, days: Days) -> DataFrame:
    """Compute visitors, sessions, average duration and page depth, and bounce rate per channel and trailing window."""
    session_metrics = sessions.selectExpr(
        "*", "1 AS sv_count", "int(page_count = 1) AS bounces"
    )
    measures = ["sv_count", "bounces", "during_time", "page_count"]
    return trailing_distinct(
        session_metrics, ["channel"], "mid_id", measures, days
    ).select(
        "dt",
        "recent_days",
        "channel",
        F.col("members").alias("uv_count"),
        F.expr("during_time div (1000 * sv_count) AS avg_duration_sec"),
        F.expr("page_count div sv_count AS avg_page_count"),
        "sv_count",
        rounded_ratio("bounces", "sv_count", 2).alias("bounce_rate"),
    )


def estimate_visitors(views: DataFrame, days: Days) -> DataFrame:
    """Count page views and estimate distinct devices per channel and trailing window by merging daily HLL sketches."""
    daily_sketches = views.groupBy("dt", "channel").agg(
        F.count("*").alias("page_views"),
        F.hll_sketch_agg("mid_id", SKETCH_PRECISION).alias("devices"),
    )
    return (
        explode_trailing_windows(daily_sketches, days, REPORT_SPANS)
        .groupBy("dt", "recent_days", "channel")
        .agg(
            total("page_views"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("uv_estimate"),
        )
    )


def page_paths(views: DataFrame) -> DataFrame:
    """Count page-to-page transitions per day and session step. A session's last view has the target 'null'."""
    steps = views.filter("session_id IS NOT NULL AND page_id IS NOT NULL")
    steps = steps.select("dt", "session_id", *LINE_ORDER, "page_id")
    edges = with_row_numbers(
        steps, ["session_id", "dt"], LINE_ORDER, position="step", following=["page_id"]
    ).selectExpr(
        "dt",
        "concat('step-', step, ':', page_id) AS source_page",
        "coalesce(concat('step-', step + 1, ':', next.page_id), 'null') AS target_page",
    )
    return edges.groupBy(*edges.columns).agg(F.count("*").alias("path_count"))


def _count_user_cohorts(login_history: DataFrame, days: Days) -> DataFrame:
    """Count users per run date and cohort, by days since their last login (`idle`) and first login (`tenure`).

    Users are aggregated before exploding by date. Tenure is exact only up to the longest report window.
    """
    cohorts = login_history.groupBy(
        "last_login_date",
        "valid_from",
        "valid_to",
        F.expr(
            f"least(datediff(last_login_date, first_login_date), {max(REPORT_SPANS)}) AS tenure"
        ),
        F.expr(
            f"datediff(last_login_date, previous_login_date) >= {RETURN_DAYS} AS came_back"
        ),
    ).agg(F.count("*").alias("users"))
    daily_cohorts = cohorts.withColumn(
        "dt", explode_date_range(F.col("valid_from"), F.col("valid_to"), days)
    )
    idle_sql = "datediff(dt, last_login_date)"
    return daily_cohorts.selectExpr(
        "dt",
        "users",
        "came_back",
        f"{idle_sql} AS idle",
        f"tenure + {idle_sql} AS tenure",
    )


def compute_user_lifecycle(login_history: DataFrame, days: Days) -> DataFrame:
    """Count new, returning, reactivated and churned users per day."""
    counts = _count_user_cohorts(login_history, days).selectExpr(
        "dt",
        "if(tenure = 0, users, 0) AS new_users",
        "if(idle = 0 AND tenure > 0, users, 0) AS old_users",
        "if(idle = 0 AND came_back, users, 0) AS back_users",
        f"if(idle = {CHURN_DAYS}, users, 0) AS churned_users",
    )
    return sum_with_zero_fill(counts, days.calendar(login_history.sparkSession))


def compute_user_activity(login_history: DataFrame, days: Days) -> DataFrame:
    """Count new and active users per trailing window."""
    window_days = F.explode(F.lit(list(REPORT_SPANS))).alias("recent_days")
    counts = (
        _count_user_cohorts(login_history, days)
        .select("*", window_days)
        .selectExpr(
            "dt",
            "recent_days",
            "if(tenure < recent_days, users, 0) AS new_user_count",
            "if(idle < recent_days, users, 0) AS active_user_count",
        )
    )
    return sum_with_zero_fill(
        counts, days.calendar(login_history.sparkSession).select("dt", window_days)
    )


def compute_funnel(
    visitor_pages: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    days: Days,
) -> DataFrame:
    """Count home and product page devices, and users who added to cart, ordered and paid. Stages are independent."""
    page_stages = visitor_pages.filter("page_id IN ('home', 'good_detail')").selectExpr(
        "dt",
        "int(page_id = 'home') AS home_count",
        "int(page_id = 'good_detail') AS good_detail_count",
    )
    user_stages = (
        summary.filter("user_id IS NOT NULL").selectExpr("dt", f"1 AS {stage}")
        for stage, summary in {
            "cart_count": carts,
            "order_count": orders,
            "payment_count": payments,
        }.items()
    )
    return sum_with_zero_fill(
        union_by_name(page_stages, *user_stages).filter(days.covers()),
        days.calendar(carts.sparkSession),
    )


def compute_order_streaks(user_orders: DataFrame, days: Days) -> DataFrame:
    """Count users who ordered on three consecutive days within the seven-day window ending on the run date."""
    order_days = user_orders.filter("user_id IS NOT NULL").filter(
        days.with_history(STREAK_WINDOW_DAYS).covers()
    )
    lag_offset = STREAK_LENGTH - 1
    streak_ends = order_days.selectExpr(
        "user_id",
        "dt",
        f"lag(dt, {lag_offset}) OVER (PARTITION BY user_id ORDER BY dt) AS began",
    ).filter(f"datediff(dt, began) = {lag_offset}")
    user_counts = trailing_distinct(
        streak_ends, [], "user_id", [], days, spans=[STREAK_WINDOW_DAYS - lag_offset]
    )
    return sum_with_zero_fill(
        user_counts.selectExpr("dt", "members AS streak_users"),
        days.calendar(user_orders.sparkSession),
    )


def compute_repeat_purchase_rate(trailing_orders: DataFrame) -> DataFrame:
    """Compute the share of each brand's buyers in the last 30 days who bought it at least twice."""
    per_buyer = (
        trailing_orders.filter("user_id IS NOT NULL")
        .groupBy("dt", *BRAND_COLUMNS, "user_id")
        .agg(total("order_count_30d", "lines"))
    )
    per_brand = per_buyer.groupBy("dt", *BRAND_COLUMNS).agg(
        F.count("*").alias("buyers"), F.expr("count_if(lines >= 2) AS repeat_buyers")
    )
    return per_brand.withColumn(
        "order_repeat_rate", rounded_ratio("repeat_buyers", "buyers", 2)
    )


def aggregate_orders_by(
    user_sku_orders: DataFrame, group_cols: Sequence[str], days: Days
) -> DataFrame:
    """Count order lines and distinct buyers per window and `group_cols`, e.g. `BRAND_COLUMNS` or `CATEGORY_COLUMNS`."""
    counts = trailing_distinct(
        user_sku_orders, group_cols, "user_id", ["order_count"], days
    )
    return counts.selectExpr(
        "dt", "recent_days", *group_cols, "order_count", "members AS order_user_count"
    )


def get_top_carted_skus(pending_carts: DataFrame, skus: DataFrame) -> DataFrame:
    """Return each category's top SKUs by units in pending carts, including ties. Rank per day if `dt` is present."""
    date_cols = [name for name in pending_carts.columns if name == "dt"]
    sku_totals = (
        pending_carts.filter("sku_id IS NOT NULL")
        .groupBy(*date_cols, "sku_id")
        .agg(total("sku_num", "cart_num"))
    )
    enriched = with_sku_labels(sku_totals, skus).select(
        *date_cols, *CATEGORY_COLUMNS, "sku_id", "sku_name", "cart_num"
    )
    return top_with_ties(enriched, [*date_cols, "category3_id"], "cart_num", TOP_N)


def get_top_favorited_skus(sku_favorites: DataFrame) -> DataFrame:
    """Return the most favorited SKUs per day and brand, including ties."""
    daily_favorites = sku_favorites.filter("dt IS NOT NULL").select(
        "dt", *BRAND_COLUMNS, "sku_id", "sku_name", "favor_count"
    )
    return top_with_ties(daily_favorites, ["dt", "tm_id"], "favor_count", TOP_N)


def compute_order_to_pay_interval(order_flow: DataFrame) -> DataFrame:
    """Compute the average time from order to payment, in whole seconds, per payment date."""
    intervals = order_flow.selectExpr(
        "payment_date AS dt",
        "unix_seconds(payment_time) - unix_seconds(order_time) AS seconds",
    )
    return (
        intervals.filter("seconds IS NOT NULL")
        .groupBy("dt")
        .agg(
            F.count("*").alias("paid_orders"),
            F.expr("sum(seconds) div count(*) AS avg_seconds"),
        )
    )


def compute_coupon_usage(user_coupon_uses: DataFrame) -> DataFrame:
    """Count redemptions and users per day and coupon."""
    return user_coupon_uses.groupBy(
        "dt", "coupon_id", "coupon_name", "coupon_type_name"
    ).agg(total("used_count"), F.count("user_id").alias("user_count"))
