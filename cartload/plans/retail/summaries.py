"""Daily, trailing-window and to-date retail summaries. Facts are aggregated before dimensions are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.days import OPEN_END, Days
from cartload.functions.amounts import sum_type, total, sum_columns
from cartload.operators.joins import enrich
from cartload.operators.rollup import explode_date_range, explode_run_days
from cartload.plans.retail.dimensions import CATEGORY_NAMES
from cartload.plans.retail.facts import AMOUNT_COLUMNS, DEVICE_COLUMNS

TRAILING_WINDOWS = (7, 30)
ORDER_MEASURES = ("order_count", "order_num", *AMOUNT_COLUMNS)
SESSION_COLUMNS = ("session_id", *DEVICE_COLUMNS, "version_code", "channel")
LOGIN_DATES = ("first_login_date", "previous_login_date", "last_login_date")

_SKU_LABELS = (
    "sku_name",
    "tm_id",
    "tm_name",
    "category3_id",
    "category2_id",
    "category1_id",
    *CATEGORY_NAMES,
)


def with_sku_labels(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the SKU name, brand and categories. SKUs missing from the dimension keep their ID and get nulls."""
    return enrich(df, skus.select("sku_id", *_SKU_LABELS), "sku_id")


def aggregate_user_sku_orders(order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate order line count, quantity and amounts per day, user and SKU."""
    totals = order_lines.groupBy("dt", "user_id", "sku_id").agg(
        F.count("*").alias("order_count"),
        total("sku_num", "order_num"),
        *sum_columns(order_lines, *AMOUNT_COLUMNS),
    )
    return with_sku_labels(totals, skus)


def aggregate_trailing_user_sku_orders(
    daily_orders: DataFrame, skus: DataFrame, days: Days
) -> DataFrame:
    """Roll up the measures of `aggregate_user_sku_orders` into `_7d` and `_30d` columns for each run date."""
    measures = [
        total(
            f"if(age < {window_days}, {name}, NULL)",
            f"{name}_{window_days}d",
            sum_type(daily_orders, name),
        )
        for window_days in TRAILING_WINDOWS
        for name in ORDER_MEASURES
    ]
    totals = (
        explode_run_days(daily_orders, days, max(TRAILING_WINDOWS))
        .groupBy("dt", "user_id", "sku_id")
        .agg(*measures)
    )
    return with_sku_labels(totals, skus)


def aggregate_user_orders(order_lines: DataFrame) -> DataFrame:
    """Aggregate order count, quantity and amounts per day and user."""
    return order_lines.groupBy("dt", "user_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        total("sku_num", "order_num"),
        *sum_columns(order_lines, *AMOUNT_COLUMNS),
    )


def aggregate_user_cart_adds(cart_adds: DataFrame) -> DataFrame:
    return cart_adds.groupBy("dt", "user_id").agg(
        F.count("*").alias("cart_add_count"), total("sku_num", "cart_add_num")
    )


def aggregate_user_payments(paid_lines: DataFrame) -> DataFrame:
    return paid_lines.groupBy("dt", "user_id").agg(
        F.count_distinct("order_id").alias("payment_count"),
        total("sku_num", "payment_num"),
        *sum_columns(paid_lines, "payment_amount"),
    )


def aggregate_province_orders(
    order_lines: DataFrame, provinces: DataFrame
) -> DataFrame:
    totals = order_lines.groupBy("dt", "province_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        *sum_columns(order_lines, *AMOUNT_COLUMNS),
    )
    return totals.join(provinces, "province_id", "left")


def aggregate_user_coupon_uses(coupon_uses: DataFrame, coupons: DataFrame) -> DataFrame:
    counts = coupon_uses.groupBy("dt", "user_id", "coupon_id").agg(
        F.count("*").alias("used_count")
    )
    labels = coupons.select(
        "coupon_id", "coupon_name", "coupon_type", "coupon_type_name", "benefit_rule"
    )
    return enrich(counts, labels, "coupon_id")


def aggregate_sku_favorites(favorites: DataFrame, skus: DataFrame) -> DataFrame:
    counts = (
        favorites.filter("sku_id IS NOT NULL")
        .groupBy("dt", "sku_id")
        .agg(F.count("*").alias("favor_count"))
    )
    return with_sku_labels(counts, skus)


def aggregate_session_views(views: DataFrame) -> DataFrame:
    """Aggregate duration and page count per day and session. A session that spans midnight counts as two."""
    return views.groupBy("dt", *SESSION_COLUMNS).agg(
        total("during_time"), F.count("*").alias("page_count")
    )


def aggregate_visitor_page_views(views: DataFrame) -> DataFrame:
    """Aggregate duration and view count per day, device and page."""
    return views.groupBy("dt", *DEVICE_COLUMNS, "page_id").agg(
        total("during_time"), F.count("*").alias("view_count")
    )


def build_login_history(logins: DataFrame) -> DataFrame:
    """Return each user's first, previous and last login dates, effective from `valid_from` through `valid_to`.

    Each row is valid until the user's next login, so one row per login date covers any number of run dates.
    """
    login_days = logins.select("user_id", "dt").distinct()
    user_window = Window.partitionBy("user_id").orderBy("dt")
    return login_days.select(
        "user_id",
        F.first("dt").over(user_window).alias("first_login_date"),
        F.lag("dt").over(user_window).alias("previous_login_date"),
        F.col("dt").alias("last_login_date"),
        F.col("dt").alias("valid_from"),
        F.coalesce(
            F.date_sub(F.lead("dt").over(user_window), 1), F.lit(OPEN_END)
        ).alias("valid_to"),
    )


def compute_logins_to_date(
    logins: DataFrame, days: Days, prior_snapshot: DataFrame | None = None
) -> DataFrame:
    """Return each user's login dates as of each run date.

    `prior_snapshot`, an earlier daily partition of this table, can be passed in place of the older logins.
    """
    login_days = logins.select("user_id", "dt")
    if prior_snapshot is not None:
        prior_login_date = F.explode(F.array_compact(F.array(*LOGIN_DATES)))
        login_days = login_days.unionByName(
            prior_snapshot.select("user_id", prior_login_date.alias("dt"))
        )
    run_day = explode_date_range(F.col("valid_from"), F.col("valid_to"), days)
    return build_login_history(login_days).select(
        "user_id", *LOGIN_DATES, run_day.alias("dt")
    )
