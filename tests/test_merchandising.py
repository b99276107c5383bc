"""Tests for dashboard rule boundary conditions and the auxiliary tables written by the jobs."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from cartload.plans.merchandising import diagnosis, offers, product_360, queries
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse
from tests.builders import epoch_ms, make_change, collect_sorted_rows


def test_grade_and_price_band_lower_bounds_are_inclusive(world):
    cases = [
        (85, "1000", 0),
        (84, "999.99", 3),
        (70, "500", None),
        (50, "100", 32),
        (49, "99.99", 1),
        (None, None, 1),
    ]
    world.add(
        "product_data",
        *(
            {
                "product_id": str(n),
                "score": score,
                "price": price and Decimal(price),
                "visit_count": visits,
                "sales_volume": 1,
            }
            for n, (score, price, visits) in enumerate(cases)
        ),
    )
    diagnosis.load_direct(world.inputs, world.warehouse)
    bands_df = world.warehouse.read("product_by_price_band")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            bands_df, "product_id", "grade", "price_band", "visit_sales_rate"
        )
    ] == [
        ("A", "1000+", 0),
        ("B", "500-1000", Decimal("0.3333")),
        ("B", "500-1000", None),
        ("C", "100-500", Decimal("0.0313")),
        ("D", "0-100", 1),
        ("D", None, 1),
    ]
    assert [
        row.product_id for row in world.warehouse.read("product_by_revenue").collect()
    ] == list("012345")


def test_revenue_at_percentile_threshold_is_tagged_core(world):
    world.add(
        "product_data",
        *(
            {
                "product_id": str(n),
                "score": 90,
                "price": Decimal("0.10") * n,
                "sales_volume": 1,
            }
            for n in range(6)
        ),
    )
    tags_df = world.query(queries.product_diagnosis_layered)
    assert collect_sorted_rows(tags_df.filter("value_tag = 'core'"), "product_id") == [
        ("4",),
        ("5",),
    ]


def test_ranking_respects_date_window_and_breaks_ties_nulls_last(world):
    sales = [
        (None, "a", 8, 5),
        (1, None, 8, 5),
        (1, "b", 2, 5),
        (1, "b", 1, 99),
        (1, "b", 9, 99),
        (1, "b", 8, -1),
        (2, "c", 8, 6),
    ]
    world.add(
        "sku_sales",
        *(
            {
                "shop_id": shop_id,
                "product_id": product_id,
                "stat_time": date(2025, 4, day),
                "sales_amount": Decimal(amount),
                "sales_volume": 1,
            }
            for shop_id, product_id, day, amount in sales
        ),
    )
    world.add(
        "sku_info",
        *(
            {"sku_id": category, "spu_id": "b", "category3_id": category}
            for category in ("9", "10")
        ),
    )
    ranking_df = world.query(queries.product_ranking_board, span=7)
    assert collect_sorted_rows(
        ranking_df,
        "sales_rank",
        "product_id",
        "sales_amount",
        "category_id",
        "category_rank",
    ) == [
        (1, "c", 6, None, 1),
        (2, "b", 5, "10", 1),
        (3, None, 5, None, 2),
        (4, "a", 5, None, 3),
    ]


def test_join_fan_out_does_not_inflate_offer_metrics(world):
    world.add(
        "shop_changes",
        *(
            make_change(
                "activity_info",
                n,
                1,
                activity_type="3104",
                start_time=epoch_ms("04-08 23:00"),
                end_time=epoch_ms(end),
            )
            for n, end in [(1, "04-08 00:00"), (2, "04-07")]
        ),
        *(
            make_change("activity_rule", n, 1, activity_id=1, benefit_amount=n)
            for n in (3, 5)
        ),
        *(make_change("activity_sku", n, 1, activity_id=1, sku_id=n) for n in (1, 2)),
        *(
            make_change(
                "coupon_use", day, 1, activity_id=1, order_id=7, get_time=epoch_ms(day)
            )
            for day in ("04-06", "04-07", "04-09")
        ),
        *(
            make_change("payment_info", n, 1, order_id=7, payment_status="1602")
            for n in (1, 2)
        ),
    )
    offers.load_board(world.inputs, world.warehouse, date(2025, 4, 8))
    overview_df = world.spark.table("service_offer_overview").drop("activity_name")
    assert collect_sorted_rows(overview_df) == [
        ("1", "running", 1, 2, 2, 15, 0, 1),
        ("2", "ended", 0, 0, 0, 0, 0, 0),
    ]
    assert world.spark.table("service_offer_detail").count() == 2 * 2 * 3 + 1
    assert collect_sorted_rows(
        world.spark.table("service_offer_reconciliation"),
        "activity_id",
        "is_consistent",
    ) == [("1", False), ("2", True)]


def test_product_360_exports_csv_and_reconciles_buyer_rfm(
    spark, small_data_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    product_360.load_board(Inputs(spark, small_data_dir), warehouse)
    assert collect_sorted_rows(
        warehouse.read("buyer_rfm_check").groupBy("outcome").count()
    ) == [("equal", warehouse.read("buyer_rfm").count())]
    exported_df = spark.read.csv(
        warehouse.path("product_360_csv"), header=True, escape='"'
    )
    stored_channels = {
        row.product_id: row.asDict(True)["channels"]
        for row in warehouse.read("product_360").collect()
    }
    assert {
        row.product_id: json.loads(row.channels) for row in exported_df.collect()
    } == stored_channels
