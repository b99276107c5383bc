"""Recency, frequency and monetary (RFM) metrics per buyer, with quantile scores and histograms."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import money_total, total
from cartload.functions.clock import day_of
from cartload.operators.ordering import exact_percentiles
from cartload.plans.retail.facts import get_paid_order_ids
from cartload.sources.feed import Database
from cartload.sources.storage import materialize

MEASURES = ("recency", "frequency", "monetary")


def paid_orders(shop: Database) -> DataFrame:
    """Return one row per order with at least one successful payment."""
    return (
        shop.current("order_info")
        .withColumnRenamed("id", "order_id")
        .join(get_paid_order_ids(shop), "order_id", "semi")
    )


def orders_to_purchases(orders: DataFrame) -> DataFrame:
    """Convert orders to (user_id, dt, frequency, monetary), dropping those with a null user or creation time."""
    valid_orders = orders.dropna(subset=["user_id", "create_time"]).withColumn(
        "dt", day_of("create_time")
    )
    return valid_orders.selectExpr(
        "user_id", "dt", "1 AS frequency", "total_amount AS monetary"
    )


def aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id", "dt").agg(
        total("frequency"), money_total("monetary")
    )


def compute_metrics(purchases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute RFM metrics from per-order or daily purchases, materialized because callers scan them repeatedly.

    Recency is measured in days up to `as_of`, which defaults to the day after the latest order across all buyers.
    """
    buyers = materialize(
        purchases.groupBy("user_id").agg(
            F.max("dt").alias("last_day"), total("frequency"), money_total("monetary")
        )
    )
    as_of = as_of or buyers.agg(F.date_add(F.max("last_day"), 1)).first()[0]
    return buyers.select(
        "user_id",
        F.datediff(F.lit(as_of), "last_day").alias("recency"),
        "frequency",
        "monetary",
    )


def scores(buyers: DataFrame, bins: int = 4) -> DataFrame:
    """Score each measure from 1 to `bins` by quantile. Recent buyers score highest, and ties get the same score."""
    bin_edges = exact_percentiles(
        buyers, MEASURES, [Decimal(step) / bins for step in range(1, bins)]
    )
    recency, frequency, monetary = (
        sum(
            ((F.col(measure) > edge).cast("int") for edge in bin_edges[measure]),
            F.lit(1),
        )
        for measure in MEASURES
    )
    scored = buyers.withColumns(
        {"r_score": bins + 1 - recency, "f_score": frequency, "m_score": monetary}
    )
    return scored.selectExpr(
        "*",
        "concat(r_score, f_score, m_score) AS rfm_segment",
        "r_score + f_score + m_score AS rfm_score",
    )


def compute_histograms(buyers: DataFrame, bins: int = 20) -> DataFrame:
    """Count buyers per equal-width bin of each measure, including empty bins. Binning uses exact decimal arithmetic."""
    decimal_metrics = buyers.selectExpr(
        *(f"CAST({measure} AS decimal(22,2)) AS {measure}" for measure in MEASURES)
    )
    values = decimal_metrics.unpivot([], list(MEASURES), "measure", "value")
    ranges = values.groupBy("measure").agg(
        F.min("value").alias("low"), F.expr("max(value) - min(value) AS width")
    )
    bin_index = F.expr(
        f"int(if(width = 0, 0, least({bins} * (value - low) div width, {bins - 1}))) AS bin"
    )
    counts = (
        values.join(F.broadcast(ranges), "measure")
        .groupBy("measure", bin_index)
        .count()
    )
    all_bins = ranges.withColumn("bin", F.explode(F.lit(list(range(bins)))))
    return all_bins.join(counts, ["measure", "bin"], "left").selectExpr(
        "measure",
        "bin",
        f"double(low + width * bin / {bins}) AS bin_start",
        f"double(low + width * (bin + 1) / {bins}) AS bin_end",
        "coalesce(count, 0) AS user_count",
    )
