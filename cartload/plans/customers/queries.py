"""Predefined customer queries over a directory of input tables. Jobs write to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.plans.customers import rfm, segments
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse


def _load_buyer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.compute_metrics(
        rfm.orders_to_purchases(rfm.paid_orders(Inputs(spark, data_dir).shop()))
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics per buyer with quartile scores and a three-digit segment code."""
    return rfm.scores(_load_buyer_metrics(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of buyers for each RFM metric."""
    return rfm.compute_histograms(_load_buyer_metrics(spark, data_dir))


def rfm_segment_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five clusters and return each buyer with their cluster's promotion."""
    warehouse = Warehouse.scratch(spark)
    segments.load_segments(Inputs(spark, data_dir), warehouse)
    return warehouse.read("customer_segment")


def campaign_recommendations(
    spark: SparkSession,
    data_dir: str,
    campaign: segments.Campaign = segments.Campaign(),
) -> DataFrame:
    """Return discounted offers on a sample of products for buyers in the campaign's target clusters."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    segments.load_segments(inputs, warehouse)
    segments.load_campaign(inputs, warehouse, campaign)
    return warehouse.read("campaign_offer")
