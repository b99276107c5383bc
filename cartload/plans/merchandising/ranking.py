"""Product ranking dashboard: revenue rankings, price strength, traffic sources and search terms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.amounts import money_total, rounded_ratio, total, sum_columns
from cartload.operators.joins import enrich
from cartload.operators.ordering import with_row_numbers, top_n
from cartload.session import run_concurrently
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

RANKING_WINDOW_DAYS = 30
LEADERBOARD_SIZE = 10

_HAS_PRICE_WARNING = "price_strength_warning = 'Y'"
_HAS_PRODUCT_WARNING = "product_strength_warning = 'Y'"


def clean_sales(sales: DataFrame) -> DataFrame:
    """Drop rows whose sales amount or volume is null or negative."""
    return sales.filter("sales_amount >= 0 AND sales_volume >= 0")


def aggregate_daily_sales(valid_sales: DataFrame) -> DataFrame:
    return valid_sales.groupBy("shop_id", "product_id", "stat_time").agg(
        money_total("sales_amount"),
        total("sales_volume"),
        total("pay_buyer_num", "pay_buyers"),
        total("product_visitor_num", "visitors"),
    )


def rank_products(daily_sales: DataFrame, sku_info: DataFrame, days: Days) -> DataFrame:
    """Rank (shop, product) pairs by revenue over `days`, overall and within their category."""
    categories = sku_info.groupBy(F.col("spu_id").alias("product_id")).agg(
        F.min("category3_id").alias("category_id")
    )
    sales_totals = (
        daily_sales.filter(days.covers("stat_time"))
        .groupBy("shop_id", "product_id")
        .agg(
            *sum_columns(
                daily_sales, "sales_amount", "sales_volume", "pay_buyers", "visitors"
            )
        )
    )
    # Encode the ordering as one ascending sort key: revenue descending, then shop and product with nulls last.
    sort_key = F.expr(
        "struct(-sales_amount, shop_id IS NULL, shop_id, product_id IS NULL, product_id)"
    )
    products = enrich(sales_totals, categories, "product_id").withColumns(
        {
            "pay_conversion_rate": rounded_ratio("pay_buyers", "visitors", 4),
            "standing": sort_key,
        }
    )
    ranked = with_row_numbers(products, [], ["standing"], position="sales_rank")
    return with_row_numbers(
        ranked.drop("standing"),
        ["category_id"],
        ["sales_rank"],
        position="category_rank",
    )


def summarize_price_strength(product_daily: DataFrame) -> DataFrame:
    """Count distinct products by day and price-strength tier, in total and for each warning type."""
    warning_flags = (
        product_daily.filter("stat_time IS NOT NULL")
        .groupBy("stat_time", "price_strength_star", "product_id")
        .agg(
            F.expr(f"any({_HAS_PRICE_WARNING}) AS on_price"),
            F.expr(f"any({_HAS_PRODUCT_WARNING}) AS on_product"),
        )
    )
    return warning_flags.groupBy("stat_time", "price_strength_star").agg(
        F.expr("count(product_id) AS product_count"),
        F.expr("count(product_id) FILTER (WHERE on_price) AS price_warned"),
        F.expr("count(product_id) FILTER (WHERE on_product) AS product_warned"),
        F.expr("count(product_id) FILTER (WHERE on_price OR on_product) AS warned"),
    )


def get_products_with_warnings(product_daily: DataFrame, day: date) -> DataFrame:
    flagged = product_daily.filter(F.col("stat_time") == day).filter(
        f"{_HAS_PRICE_WARNING} OR {_HAS_PRODUCT_WARNING}"
    )
    return flagged.drop("traffic", "searches").distinct()


def get_top_traffic_sources(product_daily: DataFrame, days: Days) -> DataFrame:
    """Return the top traffic sources by visitor count, with their unweighted average conversion percentage."""
    visits = product_daily.filter(days.covers("stat_time")).select(F.inline("traffic"))
    conversion_pct = F.regexp_extract(
        "pay_conversion_rate", r"[0-9]+(\.[0-9]+)?", 0
    ).try_cast("double")
    sources = (
        visits.filter("traffic_source IS NOT NULL")
        .groupBy("traffic_source")
        .agg(
            total("visitor_num", "total_visitors"),
            F.avg(conversion_pct).alias("avg_conversion_rate"),
        )
    )
    return top_n(sources, "total_visitors", "traffic_source", LEADERBOARD_SIZE)


def get_top_search_terms(product_daily: DataFrame, days: Days) -> DataFrame:
    """Return the top search terms by visitor count."""
    searches = product_daily.filter(days.covers("stat_time")).select(
        F.inline("searches")
    )
    terms = (
        searches.filter("search_word IS NOT NULL")
        .groupBy("search_word")
        .agg(total("visitor_num", "total_visitors"))
    )
    return top_n(terms, "total_visitors", "search_word", LEADERBOARD_SIZE)


def load_board(
    inputs: Inputs, warehouse: Warehouse, run_day: date, span: int = RANKING_WINDOW_DAYS
) -> None:
    """Overwrite the dashboard tables, computing rankings over the `span` days ending on `run_day`."""
    days = Days.only(run_day).with_history(span)

    def load_sales() -> None:
        valid_sales = warehouse.replace(
            "sales_clean", clean_sales(inputs.read("sku_sales"))
        )
        daily_sales = warehouse.replace(
            "sales_daily", aggregate_daily_sales(valid_sales)
        )
        warehouse.replace(
            "product_ranking", rank_products(daily_sales, inputs.read("sku_info"), days)
        )

    def load_traffic() -> None:
        product_daily = inputs.read("product_daily")
        warehouse.replace_all(
            {
                "price_strength": summarize_price_strength(product_daily),
                "warned_product": get_products_with_warnings(product_daily, run_day),
                "top_traffic_source": get_top_traffic_sources(product_daily, days),
                "top_search_word": get_top_search_terms(product_daily, days),
            }
        )

    run_concurrently(inputs.spark, {"sales": load_sales, "traffic": load_traffic})
