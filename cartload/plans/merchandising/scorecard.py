"""SKU scorecard: cart, favourite, sales, review and refund metrics per SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import money_total, total
from cartload.functions.clock import day_of
from cartload.operators.joins import enrich
from cartload.plans.retail import codes
from cartload.plans.retail.facts import with_line_amounts
from cartload.sources.feed import Database
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

NEW_USER_DAYS = 30

_SOURCES = (
    "cart_info",
    "favor_info",
    "order_detail",
    "order_info",
    "user_info",
    "comment_info",
    "order_refund_info",
)


def _aggregate_sku_sales(shop: Database) -> DataFrame:
    users = shop.current("user_info").select(
        F.col("id").alias("user_id"), day_of("create_time").alias("joined")
    )
    orders = shop.current("order_info").select(
        F.col("id").alias("order_id"), "user_id", day_of("create_time").alias("ordered")
    )
    lines = enrich(
        with_line_amounts(shop.current("order_detail")),
        enrich(orders, users, "user_id"),
        "order_id",
    )
    return lines.groupBy("sku_id").agg(
        total("sku_num", "units"),
        money_total("original_amount", "revenue"),
        F.expr(
            f"count_if(datediff(ordered, joined) <= {NEW_USER_DAYS}) AS new_user_lines"
        ),
        F.count_distinct("user_id").alias("buyers"),
    )


def build_scorecard(
    shop: Database, sku_info: DataFrame, good_rating: str = codes.GOOD_RATING
) -> DataFrame:
    """Build the scorecard, pre-aggregating each fact table to one row per SKU to avoid join fan-out."""
    carts = (
        shop.current("cart_info")
        .groupBy("sku_id")
        .agg(F.count_distinct("user_id").alias("cart_users"))
    )
    favorites = (
        shop.current("favor_info")
        .groupBy("sku_id")
        .agg(F.count_distinct("user_id").alias("favor_users"))
    )
    is_positive = F.col("appraise").eqNullSafe(good_rating).cast("int")
    reviews = (
        shop.current("comment_info")
        .groupBy("sku_id")
        .agg(F.avg(is_positive).alias("good_comment_rate"))
    )
    refunds = (
        shop.current("order_refund_info")
        .groupBy("sku_id")
        .agg(total("refund_num", "refunded"))
    )
    scorecard = sku_info.select("sku_id")
    for metrics in (carts, favorites, _aggregate_sku_sales(shop), reviews, refunds):
        scorecard = scorecard.join(metrics, "sku_id", "left")
    return scorecard.fillna(
        0, ["cart_users", "favor_users", "units", "revenue", "refunded"]
    ).selectExpr(
        "sku_id",
        "cart_users",
        "favor_users",
        "units",
        "revenue",
        "try_divide(new_user_lines, buyers) AS new_user_ratio",
        "good_comment_rate",
        "try_divide(refunded, units) AS refund_rate",
    )


def load_scorecard(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite the `sku_scorecard` table."""
    warehouse.replace(
        "sku_scorecard",
        build_scorecard(inputs.shop_tables(*_SOURCES), inputs.read("sku_info")),
    )
