"""Product 360: a wide table of paid-order metrics with one row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import money_total
from cartload.operators.joins import enrich, reconcile
from cartload.plans.customers import rfm
from cartload.session import run_concurrently
from cartload.sources.csv_files import write_csv
from cartload.sources.feed import Database
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse


def get_paid_product_lines(shop: Database, sku_info: DataFrame) -> DataFrame:
    """Return paid order lines whose SKU maps to a product."""
    orders = rfm.paid_orders(shop).select("order_id", "user_id", "channel")
    skus = sku_info.filter("spu_id IS NOT NULL").selectExpr(
        "sku_id", "spu_id AS product_id", "price"
    )
    lines = shop.current("order_detail").select(
        "order_id", "sku_id", "split_total_amount"
    )
    return enrich(enrich(lines, orders, "order_id", "inner"), skus, "sku_id", "inner")


def build_product_dashboard(lines: DataFrame, shop: Database) -> DataFrame:
    """Aggregate paid order lines to one row per product.

    Includes order and buyer counts, revenue, channel mix, top SKU, average price, price strength and title keyword.
    """
    sales = lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("buyer_count"),
        money_total("split_total_amount", "total_sales"),
        F.expr("try_divide(double(sum(price)), count(price)) AS avg_price"),
    )
    channels = (
        lines.filter("channel IS NOT NULL")
        .groupBy("product_id", "channel")
        .agg(F.count("*").alias("line_count"))
        .groupBy("product_id")
        .agg(
            F.expr("sort_array(collect_list(struct(channel, line_count))) AS channels")
        )
    )
    top_skus = (
        lines.groupBy("product_id", "sku_id")
        .agg(F.count("*").alias("line_count"))
        .groupBy("product_id")
        .agg(F.expr("min_by(sku_id, struct(-line_count, sku_id)) AS hot_sku"))
    )
    listings = shop.current("spu_info").selectExpr(
        "id AS product_id", "price_force_star", "title_root", "root_uv"
    )
    return (
        sales.join(top_skus, "product_id")
        .join(channels, "product_id", "left")
        .join(listings, "product_id", "left")
        .withColumn("channels", F.coalesce("channels", F.array()))
    )


def load_board(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite the dashboard, its CSV export, the buyer RFM metrics and their layered vs. direct reconciliation."""
    shop = inputs.shop_tables("order_info", "order_detail", "payment_info", "spu_info")

    def load_products() -> None:
        lines = warehouse.replace(
            "paid_product_line", get_paid_product_lines(shop, inputs.read("sku_info"))
        )
        dashboard = warehouse.replace(
            "product_360", build_product_dashboard(lines, shop)
        )
        write_csv(dashboard, warehouse.path("product_360_csv"), mode="overwrite")

    def load_buyers() -> None:
        purchases = rfm.orders_to_purchases(rfm.paid_orders(shop))
        daily_purchases = warehouse.replace(
            "buyer_daily", rfm.aggregate_daily_purchases(purchases)
        )
        layered_metrics = warehouse.replace(
            "buyer_rfm", rfm.compute_metrics(daily_purchases)
        )
        metrics_by_method = {
            "layered": layered_metrics,
            "direct": rfm.compute_metrics(purchases),
        }
        warehouse.replace(
            "buyer_rfm_check", reconcile(metrics_by_method, ["user_id"], rfm.MEASURES)
        )

    run_concurrently(inputs.spark, {"products": load_products, "buyers": load_buyers})
