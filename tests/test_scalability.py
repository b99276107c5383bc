"""Tests that execution plans scale to large, skewed inputs."""

from __future__ import annotations

import os
import re
import shutil
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.operators.joins import enrich
from cartload.operators.ordering import with_row_numbers
from cartload.plans.freight import queries as freight
from cartload.plans.merchandising import offers
from cartload.plans.merchandising import queries as merchandising
from cartload.plans.retail import dimensions
from cartload.plans.retail import queries as retail
from cartload.plans.vehicles import queries as vehicles
from cartload.sources import storage
from cartload.sources.inputs import Inputs
from cartload.streaming.lookback import LookbackStore
from cartload.streaming.trade.queries import cart_add_stream
from tests.builders import epoch_ms, make_change, collect_sorted_rows
from tests.comparison import assert_same_rows

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


@pytest.mark.parametrize(
    "query",
    [
        retail.brand_repeat_rate,
        retail.daily_user_funnel,
        retail.new_and_active_users,
        retail.page_path_edges,
        retail.retail_user_registrations,
        retail.traffic_by_channel,
        freight.freight_pickups_and_deliveries,
        freight.freight_shift_performance,
        merchandising.product_competitiveness,
        merchandising.service_coupon_detail,
        vehicles.vehicle_daily_mileage,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_data_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython",
        get_executed_plan(query(spark, small_data_dir)),
    )


def test_skew_join_optimization_applies_with_aggregated_dimension(spark):
    facts_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    dimension_df = spark.range(1000).groupBy(F.expr("id div 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = enrich(facts_df, dimension_df, "key").agg(
            F.max("payload"), F.sum("count")
        )
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_row_numbering_distributes_single_hot_key_across_partitions(spark):
    df = spark.range(40_000).selectExpr("'hot' AS key", "0 AS ts", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = (
            with_row_numbers(df, ["key"], ["ts", "id"])
            .groupBy(F.spark_partition_id())
            .agg(F.count("position"))
            .collect()
        )
    assert max(count for _, count in partition_sizes) < 20_000


def test_row_versions_are_partially_deduplicated_before_shuffle(spark, small_data_dir):
    plan = get_executed_plan(
        Inputs(spark, small_data_dir)
        .shop()
        .current("order_info")
        .select("id", "user_id")
    )
    before_shuffle = plan.partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)
    assert "EqualTo(source_table,order_info)" in before_shuffle
    assert "consignee" not in plan


def test_casting_all_feed_tables_keeps_codegen_methods_within_jit_limit(
    spark, small_data_dir, capsys
):
    feed = Inputs(spark, small_data_dir).shop()
    feed.typed_together(*feed.tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_excluded_columns_are_pruned_before_casting(spark, small_data_dir):
    feed = Inputs(spark, small_data_dir).shop()
    tables = ("order_info", "cart_info")
    pruned_df = feed.typed_together(
        *tables, without={"order_info": ["consignee", "user_id"]}
    )
    assert "consignee" not in get_executed_plan(pruned_df)
    order_info_col = F.col("order_info").dropFields("consignee", "user_id")
    assert_same_rows(
        pruned_df, feed.typed_together(*tables).withColumn("order_info", order_info_col)
    )


def test_capture_date_filter_is_pushed_down_to_scan(spark, small_data_dir):
    daily_feed = (
        Inputs(spark, small_data_dir).freight().captured_in(Days.only(date(2025, 3, 5)))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts_ms.*LessThan\(ts_ms",
        get_executed_plan(daily_feed.versions("user_info")),
    )


def test_feed_partitioned_by_table_uses_partition_pruning(
    spark, small_data_dir, tmp_path
):
    unpartitioned = Inputs(spark, small_data_dir)
    partitioned = Inputs(spark, str(tmp_path))
    unpartitioned.read("shop_changes").write.partitionBy("source_table").parquet(
        partitioned.path("shop_changes")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*cart_info",
        get_executed_plan(partitioned.shop().current("cart_info")),
    )
    assert_same_rows(
        cart_add_stream(spark, partitioned.folder),
        cart_add_stream(spark, unpartitioned.folder),
    )


def test_unused_promotions_are_not_joined(spark, small_data_dir):
    assert "order_detail_coupon" not in get_executed_plan(
        retail.order_streak_users(spark, small_data_dir)
    )


def test_log_lines_are_parsed_once(spark, small_data_dir):
    assert (
        get_executed_plan(retail.daily_user_movement(spark, small_data_dir)).count(
            "from_json"
        )
        == 1
    )


def test_lookups_are_broadcast_only_within_size_limit(
    spark, small_data_dir, monkeypatch
):
    inputs = Inputs(spark, small_data_dir)
    size_bytes = os.path.getsize(inputs.path("master_data"))
    for limit, is_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        monkeypatch.setattr("cartload.sources.inputs.BROADCAST_LIMIT_BYTES", limit)
        catalogue_df = dimensions.build_catalogue(
            inputs.read("sku_info"), inputs.master()
        )
        assert ("BroadcastExchange" in get_executed_plan(catalogue_df)) == is_broadcast


def test_lookback_io_does_not_grow_with_batch_count(world):
    def make_batch(*timestamps: int) -> DataFrame:
        return world.spark.createDataFrame(
            [(ts,) for ts in timestamps], "ts_ms bigint"
        ).coalesce(1)

    def measure_io(num_batches: int) -> tuple[int, int]:
        store = LookbackStore(world.run(), str(num_batches), make_batch())
        root = Path(world.run().path(f"state/{num_batches}"))
        store.add(make_batch(epoch_ms("03-20"), epoch_ms("03-20 15:00")), 0)
        store.add(make_batch(epoch_ms("03-01")), 1)
        # Simulate the intermediate batches by copying one that is outside the lookback window.
        for batch_id in range(2, num_batches - 1):
            shutil.copytree(
                root / f"changes/batch={1:09}", root / f"changes/batch={batch_id:09}"
            )
        store.add(make_batch(epoch_ms("03-01")), num_batches - 1)
        with mock.patch.object(
            storage, "matches_descending", wraps=storage.matches_descending
        ) as listing_spy:
            _, lookback_df = store.add(
                make_batch(epoch_ms("03-20") + 1, epoch_ms("03-20 18:00")),
                num_batches,
                reach_ms=10,
            )
        assert collect_sorted_rows(lookback_df) == [(epoch_ms("03-20"),)]
        return listing_spy.call_count, len(lookback_df.inputFiles())

    assert measure_io(300) == measure_io(10) == (0, 1)


def test_large_offer_fan_out_is_distributed_across_partitions(world):
    changes = (
        make_change(table, n, 1, activity_id=1)
        for table in ("activity_sku", "coupon_use")
        for n in range(100)
    )
    world.add(
        "shop_changes",
        make_change("activity_info", 1, 1, activity_type="3104"),
        *changes,
    )
    detail_df = offers.build_offer_detail(
        offers.OfferTables.of(world.inputs), date(2025, 3, 1), rows_per_task=500
    )
    partition_sizes = [
        count
        for _, count in detail_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 2500
