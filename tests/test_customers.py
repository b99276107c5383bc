"""Tests for buyer segmentation against a reference k-means implementation, and for campaign rules."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from cartload.plans.customers import queries, rfm, segments
from tests.builders import master, collect_sorted_rows

BUYERS_SCHEMA = "user_id string, recency int, frequency bigint, monetary decimal(16,2)"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    )


def compute_converged_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        centroids = compute_centroids(
            points, squared_distances(points, centroids).argmin(axis=1)
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segments_are_deterministic_and_close_to_reference_kmeans_cost(spark, data_dir):
    rows = collect_sorted_rows(queries.rfm_segment_promotions(spark, data_dir))
    features = np.array([row[1:4] for row in rows], float)
    labels = np.array([row[4] for row in rows])
    log_features = np.log1p(features.clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = squared_distances(points, compute_centroids(points, labels))

    assert set(labels) == set(range(5))
    assert np.all(np.diff(compute_centroids(features, labels)[:, 2]) > 0)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances[np.arange(len(rows)), labels].sum() <= 1.15 * min(
        compute_converged_cost(points, seed) for seed in range(10)
    )
    assert {row[5:] for row in rows if row[4] == 2} == {
        (Decimal("0.20"), 300, "spend 300.00, save 60.00")
    }

    offers = collect_sorted_rows(
        queries.campaign_recommendations(spark, data_dir), "user_id", "cluster"
    )
    assert offers == sorted([(row[0], row[4]) for row in rows if row[4] >= 3] * 3)


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct_points):
    spends = [0, 1, 2, 3, 4, 10**12][:distinct_points] * 3
    buyers_df = spark.createDataFrame(
        [(str(n), 1, 1, Decimal(spend)) for n, spend in enumerate(spends)],
        BUYERS_SCHEMA,
    )
    by_spend = collect_sorted_rows(
        segments.cluster_buyers(buyers_df).select("monetary", "cluster").distinct()
    )
    labels = [cluster for _, cluster in by_spend]
    assert len(by_spend) == distinct_points
    assert labels == sorted(labels)
    assert set(labels) == set(range(min(distinct_points, 5)))


def test_scores_are_empty_and_segmentation_raises_without_buyers(world):
    assert world.query(queries.rfm_scores).isEmpty()
    assert world.query(queries.rfm_histograms).isEmpty()
    with pytest.raises(ValueError, match="no buyers"):
        world.query(queries.rfm_segment_promotions)


def test_histogram_bin_edges(spark):
    buyers_df = spark.createDataFrame(
        [(spend, 1, 1, Decimal(spend)) for spend in ("0", "0.29", "0.30", "2.00")],
        BUYERS_SCHEMA,
    )
    non_empty_bins_df = rfm.compute_histograms(buyers_df).filter(
        "user_count > 0 AND measure <> 'frequency'"
    )
    assert collect_sorted_rows(non_empty_bins_df, "measure", "bin", "user_count") == [
        *(("monetary", n, 1) for n in (0, 2, 3, 19)),
        ("recency", 0, 4),
    ]


def test_campaign_offers_eligible_skus_with_per_cluster_discounts(spark):
    buyers_df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 2)], "user_id string, cluster int"
    )
    skus_df = spark.createDataFrame(
        [
            ("s1", Decimal("0.05"), "7"),
            ("unpriced", None, "7"),
            ("elsewhere", Decimal(1), "8"),
        ],
        "sku_id string, price decimal(16,2), category1_id string",
    )
    campaign = segments.Campaign(
        clusters=(1, 2), category1_ids=("7",), cluster_discounts={2: Decimal("0.50")}
    )
    offers_df = segments.build_recommendations(buyers_df, skus_df, campaign)
    assert collect_sorted_rows(offers_df, "user_id", "sku_id", "discounted_price") == [
        ("b", "s1", Decimal("0.05")),
        ("c", "s1", Decimal("0.03")),
    ]


def test_campaign_does_not_require_an_active_top_level_category(world):
    subcategories = master("base_category3", 3, category2_id=2), master(
        "base_category2", 2, category1_id=1
    )
    world.add(
        "master_data", *subcategories, master("base_category1", 1, is_deleted="1")
    )
    world.add("sku_info", {"sku_id": "s", "price": Decimal(10), "category3_id": "3"})
    world.warehouse.replace(
        "customer_segment", world.spark.sql("SELECT 'u' AS user_id, 1 AS cluster")
    )
    segments.load_campaign(
        world.inputs, world.warehouse, segments.Campaign(clusters=(1,))
    )
    assert collect_sorted_rows(
        world.warehouse.read("campaign_offer"), "user_id", "sku_id"
    ) == [("u", "s")]
