"""Tests for the retail warehouse: business rule boundaries, idempotent reruns and incremental loads."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from cartload.days import OPEN_END, Days
from cartload.plans.retail import dimensions, landed_log, loads, queries, reports
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse
from tests.builders import (
    epoch_ms,
    make_change,
    master,
    raw_line,
    collect_sorted_rows,
    view,
)
from tests.comparison import assert_same_rows


def march_date(day: int) -> date:
    return date(2025, 3, day)


def order(order_id: int, user_id: str, day: str, **detail_fields) -> list[dict]:
    return [
        make_change("order_info", order_id, epoch_ms(day), user_id=user_id),
        make_change(
            "order_detail",
            order_id,
            epoch_ms(day),
            order_id=order_id,
            create_time=epoch_ms(day),
            **detail_fields,
        ),
    ]


def test_daily_load_after_backfill_matches_direct_queries(spark, data_dir, tmp_path):
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    day = march_date(10)
    loads.load_summary_sources(inputs, warehouse, Days(last=march_date(9)))
    loads.load_summaries(warehouse, Days(last=march_date(9)))
    backfill_files = set(tmp_path.glob("*/dt=*/*.parquet"))
    for _ in range(2):
        loads.backfill(inputs, warehouse, Days.only(day))

    assert backfill_files < set(tmp_path.glob("*/dt=*/*.parquet"))
    assert len(list(tmp_path.glob("report_*"))) == 13
    expected_by_table = {
        "report_channel_traffic": queries.traffic_by_channel(spark, data_dir, day),
        "report_page_path": queries.page_path_edges(spark, data_dir),
        "report_user_movement": queries.daily_user_movement(spark, data_dir),
        "report_user_activity": queries.new_and_active_users(spark, data_dir),
        "report_funnel": queries.daily_user_funnel(spark, data_dir),
        "report_order_streak": queries.order_streak_users(spark, data_dir),
        "report_repeat_rate": queries.brand_repeat_rate(spark, data_dir, day),
        "report_most_carted": queries.cart_top_three_by_category(spark, data_dir),
        "report_most_favored": queries.favor_top_three_by_brand(spark, data_dir),
        "report_order_to_pay": queries.order_to_pay_interval(spark, data_dir),
        "report_coupon_usage": queries.coupon_daily_usage(spark, data_dir),
        "sum_user_login_td": queries.retail_logins_to_date(spark, data_dir, day),
    }
    for table, df in expected_by_table.items():
        assert_same_rows(
            warehouse.read(table, Days.only(day)),
            df.filter(Days.only(day).covers()) if "dt" in df.columns else df,
        )
    orders_df = queries.orders_by_brand_and_category(spark, data_dir, day)
    measures = ("order_count", "order_user_count")
    stored_reports = (
        collect_sorted_rows(warehouse.read(f"report_orders_by_{dimension}"), *measures)
        for dimension in ("brand", "category")
    )
    assert sorted(
        row for rows in stored_reports for row in rows
    ) == collect_sorted_rows(orders_df, *measures)


def test_every_layer_loads_from_empty_inputs(world):
    totals_df = world.query(
        queries.retail_warehouse_backfill, days=Days(march_date(1), march_date(2))
    )
    assert collect_sorted_rows(totals_df) == [
        (march_date(day), 0, 0, 0, 0, 0, 0, 0) for day in (1, 2)
    ]


def test_user_history_handles_reruns_and_late_changes_and_masks_pii(world):
    # Synthetic PII for a fictional user.
    pii = {"name": "Ann Lee", "phone_num": "13800001234", "email": "ann@example.org"}
    world.add(
        "shop_changes",
        *(
            make_change("user_info", 1, epoch_ms(changed_at), user_level=level, **pii)
            for level, changed_at in enumerate(
                ["03-01 08:00", "03-01 23:59:59", "03-02 00:00", "03-09"]
            )
        ),
    )
    for day in (1, 2, 2, 9, 9):
        loads.load_user_history(
            world.inputs, world.warehouse, Days.only(march_date(day))
        )
    world.add(
        "shop_changes",
        make_change("user_info", 1, epoch_ms("03-05"), user_level="late"),
        make_change("user_info", 1, epoch_ms("03-05 13:00"), op="d"),
    )
    loads.load_user_history(world.inputs, world.warehouse, Days.only(march_date(5)))

    history_df = world.warehouse.read("dim_user_history")
    assert collect_sorted_rows(history_df, "start_date", "end_date", "user_level") == [
        (march_date(1), march_date(1), "1"),
        (march_date(2), march_date(4), "2"),
        (march_date(5), march_date(8), "late"),
        (march_date(9), OPEN_END, "3"),
    ]
    assert not set(pii.values()) & {
        value for row in history_df.collect() for value in row
    }
    assert Path(
        world.warehouse.path("dim_user_history"), f"end_date={OPEN_END}"
    ).is_dir()


def test_order_streak_requires_three_consecutive_days_in_trailing_week(world):
    days_by_user = {
        "steady": ["03-01", "03-02", "03-02", "03-03"],
        "gappy": ["03-01", "03-02", "03-04"],
        "lone": ["03-03"],
    }
    user_days = [
        (user_id, day) for user_id in days_by_user for day in days_by_user[user_id]
    ]
    world.add(
        "shop_changes",
        *(
            row
            for order_id, user_day in enumerate(user_days)
            for row in order(order_id, *user_day)
        ),
    )
    streaks_df = world.query(
        queries.order_streak_users, days=Days(march_date(2), march_date(8))
    )
    assert [user_count for _, user_count in collect_sorted_rows(streaks_df)] == [
        0,
        1,
        1,
        1,
        1,
        1,
        0,
    ]


def test_users_return_after_eight_days_and_churn_after_exactly_seven(world):
    logins = [
        ("week", "03-01"),
        ("week", "03-08"),
        ("longer", "03-01"),
        ("longer", "03-09"),
        ("", "03-09"),
    ]
    non_login_view = view(
        epoch_ms("03-05"), uid="longer", page={"last_page_id": "home"}
    )
    world.add(
        "app_log",
        non_login_view,
        *(view(epoch_ms(day), uid=user_id) for user_id, day in logins),
    )
    movement_df = world.query(
        queries.daily_user_movement, days=Days(march_date(7), march_date(9))
    )
    assert collect_sorted_rows(movement_df) == [
        (march_date(7), 0, 0, 0, 0),
        (march_date(8), 0, 1, 0, 1),
        (march_date(9), 0, 1, 1, 0),
    ]


def test_order_line_uses_only_first_successful_payment(world):
    payments = [
        (1, "1601", "03-01"),
        (2, "1602", None),
        (9, "1602", "03-02"),
        (10, "1602", "03-02"),
        (3, "1602", "03-03"),
    ]
    world.add(
        "shop_changes",
        *order(1, "buyer", "03-01", sku_num=2, order_price="1.50"),
        *(
            make_change(
                "payment_info",
                n,
                1,
                order_id=1,
                user_id=f"payer{n}",
                payment_status=status,
                callback_time=day and epoch_ms(day),
            )
            for n, status, day in payments
        ),
    )
    payment_lines_df = world.query(queries.retail_payment_lines)
    assert collect_sorted_rows(
        payment_lines_df,
        "user_id",
        "date_id",
        "original_amount",
        "coupon_amount",
        "payment_amount",
    ) == [("payer10", march_date(2), 3, 0, None)]


def test_deleted_parent_category_yields_null_ancestor_columns(world):
    world.add(
        "master_data",
        master("base_category3", 1, name="leaf", category2_id=1),
        master("base_category2", 1, name="middle", category1_id=1),
        master("base_category1", 1, is_deleted="1", name="retired"),
    )
    hierarchy_df = dimensions.build_category_hierarchy(world.inputs.master())
    assert collect_sorted_rows(
        hierarchy_df, "category3_name", "category2_id", "category1_id", "category1_name"
    ) == [("leaf", "1", None, None)]


def test_calendar_derives_date_attributes(spark):
    calendar_df = dimensions.calendar(
        spark, Days(date(2024, 12, 29), date(2024, 12, 30))
    )
    assert collect_sorted_rows(
        calendar_df, "day_key", "quarter", "week", "week_day", "is_weekend"
    ) == [("20241229", 4, 52, 7, True), ("20241230", 4, 1, 1, False)]


def test_approximate_visitor_counts_are_within_tolerance(world):
    devices = {1: range(6000), 2: range(3000, 12000), 9: range(2)}
    world.add(
        "app_log",
        *(
            view(epoch_ms(f"03-0{day}"), mid=f"m{n}")
            for day in devices
            for n in devices[day]
        ),
    )
    estimates = collect_sorted_rows(
        world.query(
            queries.approximate_trailing_visitors,
            days=Days(march_date(1), march_date(10)),
        )
    )
    assert len(estimates) == 3 + 10 + 10
    for run_date, window_days, _, view_count, estimate in estimates:
        device_ids = [
            n
            for day in devices
            if 0 <= run_date.day - day < window_days
            for n in devices[day]
        ]
        assert view_count == len(device_ids)
        assert abs(estimate - len(set(device_ids))) <= 0.03 * len(set(device_ids))


def test_backfill_writes_all_partitions_and_isolates_report_failures(
    world, monkeypatch
):
    world.add("master_data", master("promotion_pos", 1, pos_location="top"))
    world.add("master_data", master("promotion_refer", 1, refer_name="ad"))
    world.add("sku_info", {"sku_id": "s"})
    world.add(
        "shop_changes",
        make_change(
            "cart_info", 1, epoch_ms("03-01"), sku_id="s", sku_num=2, is_ordered="0"
        ),
    )
    monkeypatch.setattr(reports, "page_paths", lambda _: 1 / 0)
    with pytest.raises(ExceptionGroup, match="failed: report_page_path"):
        loads.backfill(
            world.inputs, world.warehouse, Days(march_date(1), march_date(3))
        )

    assert sum(name.startswith("report_") for name in world.warehouse.tables()) == 12
    for table, column, value in [
        ("dim_promotion_slot", "pos_location", "top"),
        ("dim_referrer", "refer_name", "ad"),
        ("fact_waiting_cart", "sku_id", "s"),
        ("report_most_carted", "cart_num", 2),
    ]:
        assert collect_sorted_rows(world.warehouse.read(table), "dt", column) == [
            (march_date(day), value) for day in (1, 2, 3)
        ]


def test_daily_load_keeps_order_line_in_null_partition_until_date_is_set(world):
    for day, create_time in ((2, None), (3, epoch_ms("03-03"))):
        world.add(
            "shop_changes",
            make_change(
                "order_detail", 1, epoch_ms(f"03-0{day}"), create_time=create_time
            ),
        )
        loads.load_trade_facts(
            world.inputs, world.warehouse, Days.only(march_date(day))
        )
        assert collect_sorted_rows(
            world.warehouse.read("fact_order_line"), "id", "dt"
        ) == [("1", create_time and march_date(day))]


def test_late_log_line_rewrites_only_its_event_date_partition(world):
    def ingest_logs(day: int, *lines: dict) -> None:
        world.add(
            "app_log",
            *(
                line | {"received_at": datetime(2025, 3, day, tzinfo=UTC)}
                for line in lines
            ),
        )
        landed_log.load_landed_log(
            world.inputs, world.warehouse, Days.only(march_date(day))
        )

    # The last line is deliberately corrupted.
    ingest_logs(
        2, view(epoch_ms("03-01")), view(epoch_ms("03-02"), uid="u"), raw_line("{")
    )
    unaffected_files = set(Path(world.warehouse.root).glob("*/dt=2025-03-02/*.parquet"))
    ingest_logs(5, view(epoch_ms("03-01"), mid="m2", uid="u"))
    ingest_logs(5)

    assert unaffected_files == set(
        Path(world.warehouse.root).glob("*/dt=2025-03-02/*.parquet")
    )
    assert collect_sorted_rows(
        world.warehouse.read("traffic_by_landing"),
        "day(dt)",
        "day(view_day)",
        "new_views",
        "visitors",
    ) == [(2, 1, 1, 1), (2, 2, 1, 1), (5, 1, 1, 2)]
    assert (
        world.warehouse.read(
            "sum_visitor_page_view_1d", Days.only(march_date(1))
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        landed_log.get_login_ranges_table(world.warehouse).read()
    ) == [("u", march_date(1), march_date(2))]
    assert collect_sorted_rows(
        world.warehouse.read("invalid_log_line"), "log_line"
    ) == [("{",)]


def test_incremental_load_with_late_data_matches_full_load(world, tmp_path):
    world.add("sku_info", {"sku_id": "s"})
    world.add("app_log", view(epoch_ms("03-01"), uid="early"))
    world.add(
        "shop_changes",
        *order(1, "early", "03-01", sku_id="s"),
        *order(2, "moved", "03-02", sku_id="s"),
        *order(3, "promoted", "03-03", sku_id="s"),
        make_change(
            "favor_info",
            1,
            epoch_ms("03-04"),
            sku_id="s",
            create_time=epoch_ms("03-04"),
        ),
    )
    loads.backfill(world.inputs, world.warehouse, Days(march_date(1), march_date(8)))
    first_day_files = set(Path(world.warehouse.root).glob("*/dt=2025-03-01/*.parquet"))
    world.add("app_log", view(epoch_ms("03-07"), uid="late"))
    world.add(
        "shop_changes",
        make_change(
            "order_detail",
            2,
            epoch_ms("03-09"),
            before={"create_time": epoch_ms("03-02")},
            create_time=epoch_ms("03-09"),
        ),
        make_change(
            "order_detail_coupon",
            1,
            epoch_ms("03-03"),
            order_detail_id=3,
            coupon_id="c",
        ),
        make_change(
            "favor_info",
            1,
            epoch_ms("03-04 13:00"),
            op="d",
            sku_id="s",
            create_time=epoch_ms("03-04"),
        ),
        *order(4, "late", "03-05", sku_id="s"),
        make_change(
            "user_info", "late", epoch_ms("03-06"), create_time=epoch_ms("03-06")
        ),
        make_change(
            "cart_info",
            1,
            epoch_ms("03-09 00:00"),
            sku_id="s",
            create_time=epoch_ms("03-08 23:59:59"),
        ),
        make_change(
            "order_info",
            1,
            epoch_ms("03-09"),
            before={"order_status": "1001"},
            user_id="early",
            order_status="1002",
        ),
    )
    loads.backfill(world.inputs, world.warehouse, Days.only(march_date(9)))
    full_load_warehouse = Warehouse(world.spark, str(tmp_path / "at_once"))
    loads.backfill(
        world.inputs, full_load_warehouse, Days(march_date(1), march_date(9))
    )

    assert first_day_files == set(
        Path(world.warehouse.root).glob("*/dt=2025-03-01/*.parquet")
    )
    assert collect_sorted_rows(
        world.warehouse.read("fact_order_line"), "id", "day(dt)", "coupon_id"
    ) == [("1", 1, None), ("2", 9, None), ("3", 3, "c"), ("4", 5, None)]
    for table in full_load_warehouse.tables():
        assert collect_sorted_rows(world.warehouse.read(table)) == collect_sorted_rows(
            full_load_warehouse.read(table)
        ), table
