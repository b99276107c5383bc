"""Cleaned retail fact tables. Each has its business date in `dt`, which is null for rows without a timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import extended_price
from cartload.functions.clock import day_of
from cartload.operators.joins import decode_codes, enrich
from cartload.operators.latest import first_per_key
from cartload.plans.retail import codes
from cartload.sources import applog
from cartload.sources.feed import CHANGE_ORDER, Database
from cartload.sources.master import MasterData

AMOUNT_COLUMNS = ("original_amount", "activity_amount", "coupon_amount", "total_amount")

# Maps warehouse column names to the abbreviated field names in the app log.
_LOG_FIELD_BY_COLUMN = {
    "user_id": "uid",
    "session_id": "sid",
    "channel": "ch",
    "province_id": "ar",
    "version_code": "vc",
    "mid_id": "mid",
    "brand": "ba",
    "model": "md",
    "operate_system": "os",
}
DEVICE_COLUMNS = ("mid_id", "brand", "model", "operate_system")
CONTEXT_COLUMNS = ("channel", "province_id", "version_code", *DEVICE_COLUMNS)
PAGE_COLUMNS = ("page_id", "last_page_id", "item", "item_type", "during_time")


def with_line_amounts(order_details: DataFrame) -> DataFrame:
    """Add `original_amount` to `order_detail` rows and rename the `split_*` amounts. Nulls are preserved."""
    column_renames = {f"split_{name}": name for name in AMOUNT_COLUMNS[1:]}
    return order_details.withColumn(
        "original_amount", extended_price("sku_num", "order_price")
    ).withColumnsRenamed(column_renames)


def _get_lines_with_promotions(shop: Database) -> DataFrame:
    """Return order lines with their amounts and their latest activity and coupon."""

    def get_latest_per_line(table: str, *columns: str) -> DataFrame:
        # Aggregating makes the join key provably unique, so Spark can eliminate the join when its columns are unused.
        by_line = shop.current(table).groupBy(F.col("order_detail_id").alias("id"))
        return by_line.agg(
            *(F.max_by(name, F.struct(*CHANGE_ORDER)).alias(name) for name in columns)
        )

    return (
        with_line_amounts(shop.current("order_detail"))
        .fillna({"activity_amount": 0, "coupon_amount": 0})
        .join(
            get_latest_per_line(
                "order_detail_activity", "activity_id", "activity_rule_id"
            ),
            "id",
            "left",
        )
        .join(get_latest_per_line("order_detail_coupon", "coupon_id"), "id", "left")
        .drop("sku_name", "order_price", "op", *CHANGE_ORDER)
    )


def order_lines(shop: Database) -> DataFrame:
    """Return one row per order line regardless of order status, including lines with no matching order."""
    orders = shop.current("order_info").selectExpr(
        "id AS order_id", "user_id", "province_id"
    )
    return enrich(_get_lines_with_promotions(shop), orders, "order_id").withColumn(
        "dt", day_of("create_time")
    )


def get_successful_payments(shop: Database) -> DataFrame:
    return shop.current("payment_info").filter(
        F.col("payment_status") == codes.PAYMENT_SUCCEEDED
    )


def get_paid_order_ids(shop: Database) -> DataFrame:
    return get_successful_payments(shop).select("order_id").distinct()


def get_first_payment_per_order(shop: Database) -> DataFrame:
    """Return the earliest successful payment for each order, by callback time."""
    confirmed_payments = get_successful_payments(shop).filter(
        "callback_time IS NOT NULL"
    )
    return first_per_key(confirmed_payments, ["order_id"], ["callback_time", "id"])


def build_payment_lines(shop: Database, master: MasterData) -> DataFrame:
    """Return the lines of paid orders, attributed to the payer and dated by the payment callback."""
    payments = get_first_payment_per_order(shop).select(
        "order_id", "user_id", "payment_type", "callback_time"
    )
    payments = decode_codes(
        payments, master.shop_codes(codes.PAYMENT_TYPES), "payment_type"
    )
    payments = payments.join(
        shop.current("order_info").selectExpr("id AS order_id", "province_id"),
        "order_id",
        "left",
    )
    order_lines = (
        _get_lines_with_promotions(shop)
        .drop("create_time")
        .withColumnRenamed("total_amount", "payment_amount")
    )
    return enrich(order_lines, payments, "order_id", "inner").withColumn(
        "dt", day_of("callback_time")
    )


def build_trade_flow(shop: Database) -> DataFrame:
    """Build an accumulating snapshot: one row per order with the timestamp and date of each milestone reached."""
    orders = shop.current("order_info").selectExpr(
        "id AS order_id",
        "user_id",
        "province_id",
        "create_time AS order_time",
        "original_total_amount AS original_amount",
        "activity_reduce_amount AS activity_amount",
        "coupon_reduce_amount AS coupon_amount",
        "total_amount",
    )
    payments = get_first_payment_per_order(shop).selectExpr(
        "order_id", "callback_time AS payment_time", "total_amount AS payment_amount"
    )
    finish_times = (
        shop.current("order_status_log")
        .filter(F.col("order_status") == codes.ORDER_FINISHED)
        .groupBy("order_id")
        .agg(F.min("operate_time").alias("finish_time"))
    )
    return (
        orders.join(payments, "order_id", "left")
        .join(finish_times, "order_id", "left")
        .fillna({"activity_amount": 0, "coupon_amount": 0, "payment_amount": 0})
        .withColumns(
            {
                f"{milestone}_date": day_of(f"{milestone}_time")
                for milestone in ("order", "payment", "finish")
            }
        )
    )


def explode_trade_flow_by_day(trade_flow: DataFrame) -> DataFrame:
    """Explode each order into one row per distinct milestone date, so a daily load never rewrites older partitions."""
    milestone_dates = F.array_distinct(
        F.array_compact(F.array("order_date", "payment_date", "finish_date"))
    )
    return trade_flow.withColumn("dt", F.explode_outer(milestone_dates))


def get_cart_adds(shop: Database) -> DataFrame:
    carts = shop.current("cart_info").select(
        "id", "user_id", "sku_id", "sku_num", "create_time"
    )
    return carts.withColumn("dt", day_of("create_time"))


def get_pending_carts(shop: Database) -> DataFrame:
    """Return cart rows that have not been ordered yet."""
    return (
        shop.current("cart_info")
        .filter("is_ordered = '0'")
        .select("id", "user_id", "sku_id", "sku_name", "sku_num")
    )


def get_coupon_uses(shop: Database) -> DataFrame:
    """Return used coupons, dated by when they were used rather than issued."""
    used_coupons = shop.current("coupon_use").filter("used_time IS NOT NULL")
    return used_coupons.select(
        "id",
        "coupon_id",
        "user_id",
        "order_id",
        "used_time",
        day_of("used_time").alias("dt"),
    )


def get_favorites(shop: Database) -> DataFrame:
    favorites = shop.current("favor_info").select(
        "id", "user_id", "sku_id", "create_time"
    )
    return favorites.withColumn("dt", day_of("create_time"))


def extract_log_lines(
    raw_log: DataFrame, *columns: str, with_landed_day: bool = False
) -> DataFrame:
    """Parse launches and page views, selecting `columns` (default: all user, session, context and page columns)."""
    field_by_column = {
        name: _LOG_FIELD_BY_COLUMN.get(name, name)
        for name in columns
        or ("user_id", "session_id", "is_new", *CONTEXT_COLUMNS, *PAGE_COLUMNS)
    }
    log_lines = applog.parse_valid_lines(raw_log, *field_by_column.values())
    aliased_columns = [
        F.col(field).alias(name) for name, field in field_by_column.items()
    ]
    landed_day_columns = (
        [day_of("received_at").alias("landed_day")] if with_landed_day else []
    )
    return log_lines.select(
        "log_id", "ts", "dt", "is_view", *aliased_columns, *landed_day_columns
    )


def filter_page_views(log_lines: DataFrame) -> DataFrame:
    return log_lines.filter("is_view").drop("is_view")


def filter_launches(log_lines: DataFrame) -> DataFrame:
    return log_lines.filter("NOT is_view").drop("is_view", *PAGE_COLUMNS)


def filter_logins(page_views: DataFrame) -> DataFrame:
    return page_views.filter(applog.is_login("user_id")).drop("is_new", *PAGE_COLUMNS)


def get_sign_ups(shop: Database) -> DataFrame:
    users = shop.current("user_info")
    return users.select(
        F.col("id").alias("user_id"), "create_time", day_of("create_time").alias("dt")
    )


def build_registrations(sign_ups: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Enrich sign-ups with the context columns of each user's earliest log line across all dates, if any."""
    first_lines = first_per_key(
        log_lines.filter("user_id IS NOT NULL"), ["user_id"], applog.LINE_ORDER
    )
    return sign_ups.join(
        first_lines.select("user_id", *CONTEXT_COLUMNS), "user_id", "left"
    )
