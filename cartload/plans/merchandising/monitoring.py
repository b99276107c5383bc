"""Product monitoring dashboard: daily user activity metrics per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cartload.functions.amounts import money_total, total, sum_columns
from cartload.functions.clock import SECOND_MS, day_of
from cartload.operators.joins import enrich, union_by_name
from cartload.plans.retail import facts
from cartload.sources import applog
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

ENGAGEMENT_THRESHOLD_MS = 3 * SECOND_MS

_KEY = ("dt", "product_id")
_SOURCES = (
    "favor_info",
    "cart_info",
    "order_info",
    "order_detail",
    "order_detail_activity",
    "order_detail_coupon",
    "payment_info",
    "order_refund_info",
)


def aggregate_product_activity(
    inputs: Inputs, engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
) -> dict[str, DataFrame]:
    """Aggregate each event type by date and product, dropping events with no timestamp or no matching product."""
    shop = inputs.shop_tables(*_SOURCES)
    sku_to_product = inputs.read("sku_info").selectExpr(
        "sku_id", "spu_id AS product_id"
    )

    def group_by_product_day(events: DataFrame) -> GroupedData:
        return (
            enrich(events, sku_to_product, "sku_id", "inner")
            .dropna(subset=list(_KEY))
            .groupBy(*_KEY)
        )

    log = applog.prefilter_by_keyword(inputs.log(), "detail")
    views = applog.parse_page_views(log, "page_id", "item", "item_type", "during_time")
    visits = views.filter(
        "page_id = 'good_detail' AND item_type = 'sku_id'"
    ).withColumnRenamed("item", "sku_id")
    refunds = shop.current("order_refund_info").withColumn("dt", day_of("create_time"))
    user_count = F.count_distinct("user_id")
    return {
        "product_visit": group_by_product_day(visits).agg(
            F.count("*").alias("views"),
            F.count_distinct("mid").alias("visitors"),
            F.count_distinct(
                F.when(F.col("during_time") >= engaged_ms, F.col("mid"))
            ).alias("engaged_visitors"),
        ),
        "product_favor": group_by_product_day(facts.get_favorites(shop)).agg(
            user_count.alias("favor_users")
        ),
        "product_cart": group_by_product_day(facts.get_cart_adds(shop)).agg(
            user_count.alias("cart_users"), total("sku_num", "cart_quantity")
        ),
        "product_order": group_by_product_day(facts.order_lines(shop)).agg(
            user_count.alias("order_users"), money_total("total_amount", "order_amount")
        ),
        "product_payment": group_by_product_day(
            facts.build_payment_lines(shop, inputs.master())
        ).agg(
            user_count.alias("pay_users"), money_total("payment_amount", "pay_amount")
        ),
        "product_refund": group_by_product_day(refunds).agg(
            money_total("refund_amount")
        ),
    }


def load_board(
    inputs: Inputs, warehouse: Warehouse, engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
) -> None:
    """Overwrite the six activity tables and `product_monitoring`, the wide table that combines their metrics."""
    metrics = union_by_name(
        *warehouse.replace_all(aggregate_product_activity(inputs, engaged_ms)).values()
    )
    dashboard = metrics.groupBy(*_KEY).agg(
        *sum_columns(metrics, *metrics.columns[len(_KEY) :])
    )
    warehouse.replace("product_monitoring", dashboard.hint("rebalance", "dt"), "dt")
