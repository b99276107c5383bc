"""Predefined merchandising queries over a directory of input tables. Jobs write to a scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.days import DEFAULT_RUN_DAY, Days
from cartload.functions.columns import pick
from cartload.plans.merchandising import (
    diagnosis,
    monitoring,
    offers,
    product_360,
    ranking,
    scorecard,
)
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse


def product_diagnosis_layered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layered diagnosis job and return graded products with their value ratios and value tag."""
    warehouse = Warehouse.scratch(spark)
    diagnosis.load_layered(Inputs(spark, data_dir), warehouse)
    return warehouse.read("product_value_tag")


def product_diagnosis_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the direct diagnosis job and return each product's grade, revenue, price band and visit conversion rate."""
    warehouse = Warehouse.scratch(spark)
    diagnosis.load_direct(Inputs(spark, data_dir), warehouse)
    return warehouse.read("product_by_revenue")


def product_category_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average visits, conversion rate, service rating, new users and content engagement per category."""
    return diagnosis.compute_category_benchmarks(
        Inputs(spark, data_dir).read("product_data")
    )


def product_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five indexes relative to its category averages, and their weighted total score."""
    products = Inputs(spark, data_dir).read("product_data")
    return diagnosis.compute_competitiveness(
        products, diagnosis.compute_category_benchmarks(products)
    )


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales by shop, product and day."""
    return ranking.aggregate_daily_sales(
        ranking.clean_sales(Inputs(spark, data_dir).read("sku_sales"))
    )


def product_ranking_board(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    span: int = ranking.RANKING_WINDOW_DAYS,
) -> DataFrame:
    """Run the ranking job and return products ranked by revenue, overall and within their category."""
    warehouse = Warehouse.scratch(spark)
    ranking.load_board(Inputs(spark, data_dir), warehouse, run_day, span)
    return pick(
        warehouse.read("product_ranking"),
        """shop_id, product_id, category_id, sales_amount, sales_volume, pay_buyers, visitors, pay_conversion_rate,
        sales_rank, category_rank""",
    )


def price_strength_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all products and those with warnings, by day and price-strength tier."""
    return ranking.summarize_price_strength(
        Inputs(spark, data_dir).read("product_daily")
    )


def price_strength_warnings(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return products with a price-strength or product-strength warning on `run_day`."""
    return ranking.get_products_with_warnings(
        Inputs(spark, data_dir).read("product_daily"), run_day
    )


def top_traffic_sources(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the top 10 traffic sources by visitor count over the 30 days ending on `run_day`."""
    days = Days.only(run_day).with_history(ranking.RANKING_WINDOW_DAYS)
    return ranking.get_top_traffic_sources(
        Inputs(spark, data_dir).read("product_daily"), days
    )


def top_search_words(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the top 10 search terms by visitor count over the 30 days ending on `run_day`."""
    days = Days.only(run_day).with_history(ranking.RANKING_WINDOW_DAYS)
    return ranking.get_top_search_terms(
        Inputs(spark, data_dir).read("product_daily"), days
    )


def service_coupon_board(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the customer service offer job and return send, redemption and paid order counts per offer."""
    warehouse = Warehouse.scratch(spark)
    offers.load_board(Inputs(spark, data_dir), warehouse, as_of)
    return warehouse.read("service_offer_overview")


def service_coupon_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return one row per customer service offer, rule, linked SKU and coupon, with net price and coupon age."""
    return offers.build_offer_detail(
        offers.OfferTables.of(Inputs(spark, data_dir)), as_of
    )


def service_coupon_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Reconcile the persisted overview's 30-day send counts with all-time totals for each offer."""
    tables = offers.OfferTables.of(Inputs(spark, data_dir))
    overview = Warehouse.scratch(spark).replace(
        "service_offer_overview", offers.build_offer_overview(tables, as_of)
    )
    return offers.reconcile_offers(overview, tables)


def product_360_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product 360 job and return one row per product with paid orders."""
    warehouse = Warehouse.scratch(spark)
    product_360.load_board(Inputs(spark, data_dir), warehouse)
    return pick(
        warehouse.read("product_360"),
        """product_id, order_count, buyer_count, total_sales, channels, hot_sku, avg_price, price_force_star,
        title_root, root_uv""",
    )


def product_monitoring_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and return daily visit, favourite, cart, order, payment and refund metrics per product."""
    warehouse = Warehouse.scratch(spark)
    monitoring.load_board(Inputs(spark, data_dir), warehouse)
    dashboard = warehouse.read("product_monitoring")
    return dashboard.select("dt", *dashboard.drop("dt").columns)


def sku_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorecard job and return cart, favourite, sales, new buyer, review and refund metrics per SKU."""
    warehouse = Warehouse.scratch(spark)
    scorecard.load_scorecard(Inputs(spark, data_dir), warehouse)
    return warehouse.read("sku_scorecard")
