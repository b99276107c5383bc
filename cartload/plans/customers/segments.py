"""K-means buyer segmentation, per-cluster promotions and targeted campaigns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import MONEY_TYPE
from cartload.functions.columns import first_match
from cartload.operators.training import cache_training_set
from cartload.plans.customers import rfm
from cartload.session import run_concurrently
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

CLUSTERS = 5
# K-means finds only a local optimum, so fit with several fixed seeds and keep the best model.
NUM_RESTARTS = 4
MAX_ITERATIONS = 100

# Promotion terms for the lowest-spending cluster, and the increment for each higher-spending cluster.
BASE_DISCOUNT = Decimal("0.10")
DISCOUNT_STEP = Decimal("0.05")
BASE_MIN_PURCHASE, MIN_PURCHASE_STEP = 100, 100


@dataclass(frozen=True)
class Campaign:
    """Campaign settings: target clusters, top-level categories, number of SKUs to offer and discount rates."""

    clusters: Sequence[int] = (3, 4)
    category1_ids: Sequence[str] = ("1", "2")
    sample_size: int = 3
    default_discount: Decimal = Decimal("0.10")
    cluster_discounts: Mapping[int, Decimal] = field(default_factory=dict)


def _with_scaled_features(buyers: DataFrame) -> DataFrame:
    """Add the feature array `point`: the RFM metrics, log-transformed and standardized across buyers."""
    log_features = [
        F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))
        for measure in rfm.MEASURES
    ]
    # Round so that floating-point summation order does not change results between runs.
    stats = buyers.agg(
        *(
            F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_features
        )
    ).first()
    if stats[0][0] is None:
        raise ValueError(
            "there are no buyers to segment: no order has a user, a time and a successful payment"
        )
    scaled = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    )
    return buyers.withColumn("point", F.array(*scaled))


def _clustering_cost(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key for model selection: (number of empty clusters, sum of squared distances)."""
    return model.summary.clusterSizes.count(0), round(model.summary.trainingCost, 6)


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    weighted_points = (
        points.groupBy("point").count().withColumn("features", array_to_vector("point"))
    )
    # Use one initialization step per cluster to find enough centroids even when outliers dominate the first steps.
    kmeans = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        weightCol="count",
        solver="row",
    )
    with cache_training_set(weighted_points, "point") as training_set:
        fit_jobs = {
            seed: partial(kmeans(seed=seed).fit, training_set)
            for seed in range(NUM_RESTARTS)
        }
        models = run_concurrently(points.sparkSession, fit_jobs).values()
        return min(models, key=_clustering_cost)


def cluster_buyers(buyers: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Add `cluster`, a k-means cluster ID numbered from 0 by ascending mean spend."""
    points = _with_scaled_features(buyers)
    clustered = _fit_best_kmeans(points, num_clusters).transform(
        points.withColumn("features", array_to_vector("point"))
    )
    by_spend = sorted(
        clustered.groupBy("prediction").agg(F.avg("monetary")).collect(),
        key=lambda row: (row[1], row[0]),
    )
    cluster_id = first_match(
        (F.col("prediction") == row.prediction, rank)
        for rank, row in enumerate(by_spend)
    )
    return clustered.select(*buyers.columns, cluster_id.alias("cluster"))


def with_promotions(segments: DataFrame) -> DataFrame:
    """Add promotion columns. Higher-spending clusters get a larger discount and a higher minimum purchase."""
    terms = {
        "discount_rate": (F.col("cluster") * DISCOUNT_STEP + BASE_DISCOUNT).cast(
            MONEY_TYPE
        ),
        "min_purchase": (F.col("cluster") * MIN_PURCHASE_STEP + BASE_MIN_PURCHASE).cast(
            MONEY_TYPE
        ),
    }
    promotion_text = F.expr(
        f"concat('spend ', min_purchase, ', save ', CAST(min_purchase * discount_rate AS {MONEY_TYPE}))"
    )
    return segments.withColumns(terms).withColumn("promotion", promotion_text)


def build_recommendations(
    segments: DataFrame, skus: DataFrame, campaign: Campaign
) -> DataFrame:
    """Offer every targeted buyer the same deterministic sample of priced SKUs from the target categories."""
    eligible_skus = skus.filter("price IS NOT NULL").filter(
        F.col("category1_id").isin(*campaign.category1_ids)
    )
    sampled_skus = eligible_skus.orderBy(F.xxhash64("sku_id"), "sku_id").limit(
        campaign.sample_size
    )
    sku_array = sampled_skus.agg(
        F.expr("collect_list(struct(sku_id, price AS original_price))")
    ).scalar()
    discount_overrides = [
        (F.col("cluster") == cluster, rate)
        for cluster, rate in campaign.cluster_discounts.items()
    ]
    discount = first_match(
        [*discount_overrides, (F.lit(True), campaign.default_discount)]
    ).cast(MONEY_TYPE)
    offers = segments.filter(F.col("cluster").isin(*campaign.clusters)).select(
        "user_id",
        "cluster",
        discount.alias("discount_rate"),
        sku_array.alias("on_offer"),
    )
    return offers.select("*", F.inline("on_offer")).selectExpr(
        "user_id",
        "sku_id",
        "cluster",
        "original_price",
        "discount_rate",
        f"CAST(original_price * (1 - discount_rate) AS {MONEY_TYPE}) AS discounted_price",
    )


def load_segments(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite `customer_segment` with each buyer's RFM metrics, cluster and promotion."""
    buyers = rfm.compute_metrics(
        rfm.orders_to_purchases(rfm.paid_orders(inputs.shop()))
    )
    warehouse.replace("customer_segment", with_promotions(cluster_buyers(buyers)))


def load_campaign(
    inputs: Inputs, warehouse: Warehouse, campaign: Campaign = Campaign()
) -> None:
    """Overwrite `campaign_offer` with recommendations built from the stored segments."""
    master = inputs.master()
    category3 = master.table("base_category3", "id AS category3_id", "category2_id")
    category2 = master.table("base_category2", "id AS category2_id", "category1_id")
    skus = (
        inputs.read("sku_info")
        .join(category3, "category3_id")
        .join(category2, "category2_id")
    )
    warehouse.replace(
        "campaign_offer",
        build_recommendations(warehouse.read("customer_segment"), skus, campaign),
    )
