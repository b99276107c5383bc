"""Tests for the freight warehouse: order milestones and incremental daily loads."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

from cartload.days import OPEN_END, Days
from cartload.plans.freight import facts, loads, order_process, queries
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse
from tests.builders import epoch_ms, make_freight_change, master, collect_sorted_rows
from tests.comparison import assert_same_rows


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_status_change(
    order: int, day: str, previous_status: str | None, status: str, **fields
) -> dict:
    update_time = f"2025-{day}T04:00:00Z"
    return make_freight_change(
        "order_info",
        order,
        epoch_ms(day),
        before={"status": previous_status},
        status=status,
        update_time=update_time,
        **fields,
    )


def make_cargo_change(cargo_id: int, order: int, day: str, **fields) -> dict:
    return make_freight_change(
        "order_cargo", cargo_id, epoch_ms(day), order_id=order, **fields
    )


def test_only_the_first_exact_transition_marks_a_milestone(world):
    world.add(
        "freight_changes",
        make_cargo_change(1, 1, "03-01"),
        make_freight_change("order_info", 1, epoch_ms("03-01"), op="r", status="60010"),
        make_status_change(1, "03-02", "60010", "60020", is_deleted="1"),
        make_status_change(1, "03-03", "60010", "60020"),
        make_status_change(1, "03-04", "60010", "60020"),
        make_status_change(1, "03-05", "60020", "60050"),
        make_status_change(1, "03-06", None, "60999"),
        make_status_change(1, "03-07", "60999", "60999"),
        make_status_change(1, "03-08", "60050", "60999"),
    )
    observed_df = facts.get_observed_milestones(
        world.inputs.freight(), world.inputs.master()
    )
    assert collect_sorted_rows(observed_df, "dt", "milestone") == [
        (march_date(3), "paid"),
        (march_date(8), "cancelled"),
    ]


def test_infers_earlier_milestones_from_status(world):
    for order, status in enumerate(["60040", "60999", "60055", None]):
        world.add(
            "freight_changes",
            make_cargo_change(order, order, "03-01"),
            make_status_change(order, "03-02", None, status),
        )
    inferred_df = facts.infer_milestones(
        world.inputs.freight(), world.inputs.master()
    ).filter("milestone <> 'ordered'")
    assert collect_sorted_rows(inferred_df, "status", "milestone") == [
        ("60040", "paid"),
        ("60040", "picked_up"),
        ("60999", "cancelled"),
    ]


def test_daily_loads_move_shipments_from_open_to_closed(world):
    world.add(
        "freight_changes",
        make_cargo_change(1, 1, "03-01"),
        make_status_change(1, "03-02", "60010", "60020"),
        make_status_change(1, "03-03", "60070", "60080"),
        make_status_change(1, "03-04", "60080", "60030"),
        make_cargo_change(2, 1, "03-04"),
        make_cargo_change(1, 1, "03-05", is_deleted="1"),
    )
    signed_state = ("60080", march_date(3))
    expected_after_day = [
        (1, []),
        (2, [("1", "60020", OPEN_END)]),
        (3, [("1", *signed_state)]),
        (3, [("1", *signed_state)]),
        (4, [("1", *signed_state), ("2", *signed_state)]),
        (5, [("2", *signed_state)]),
        (1, [("2", *signed_state)]),
    ]
    for day, expected in expected_after_day:
        loads.load_order_process(
            world.inputs, world.warehouse, Days.only(march_date(day))
        )
        assert (
            collect_sorted_rows(
                order_process.read_shipments(world.warehouse),
                "cargo_id",
                "status",
                "end_date",
            )
            == expected
        )


def test_only_the_first_history_row_per_id_is_backdated_to_create_time(world):
    # Synthetic phone number.
    address = {"create_time": "2024-12-31T16:00:00Z", "phone": "13800001234"}
    world.add(
        "freight_changes",
        *(
            make_freight_change("user_address", 1, epoch_ms(day), **address)
            for day in ("03-02", "03-04")
        ),
    )
    for day in (1, 2, 2, 4, 4):
        loads.load_address_history(
            world.inputs, world.warehouse, Days.only(march_date(day))
        )
    history = collect_sorted_rows(
        world.warehouse.read("dim_address_history"),
        "start_date",
        "end_date",
        "length(phone)",
    )
    assert history == [
        (date(2025, 1, 1), march_date(3), 32),
        (march_date(4), OPEN_END, 32),
    ]


def test_daily_total_equal_to_the_running_total_is_added_exactly_once(world):
    daily_df = world.spark.createDataFrame(
        [(march_date(day), "dispatched", 1) for day in (1, 2, 4)],
        "dt date, milestone string, order_count bigint",
    )
    world.warehouse.replace(
        "sum_network_order_1d",
        daily_df.selectExpr("*", "CAST(5 AS decimal(16,2)) AS order_amount"),
    )
    for day in (1, 2, 2, 5):
        loads.load_network_totals(world.warehouse, Days.only(march_date(day)))
    totals_df = world.warehouse.read("sum_network_order_td").filter(
        "milestone = 'dispatched'"
    )
    assert collect_sorted_rows(
        totals_df, "dt", "count_1d", "count_td", "amount_td"
    ) == [
        (march_date(1), 1, 1, 5),
        (march_date(2), 1, 2, 10),
        (march_date(5), 0, 3, 15),
    ]


def test_daily_loads_match_direct_queries(spark, data_dir, tmp_path):
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    day = march_date(6)
    for date_range in (Days(last=march_date(5)), Days.only(day)):
        existing_files = set(tmp_path.glob("*/dt=*/*.parquet"))
        loads.load_dimension_copies(inputs, warehouse, date_range)
        loads.load_daily_facts(inputs, warehouse, date_range)
        loads.load_summaries(warehouse, date_range)
        assert existing_files < set(tmp_path.glob("*/dt=*/*.parquet"))
    # Loads ignore changes captured after their date range, so run the direct queries on the feed as of that day.
    data_dir = str(tmp_path / "as_of_day")
    inputs.freight().captured_in(Days(last=day)).rows.write.parquet(
        f"{data_dir}/freight_changes.parquet"
    )
    inputs.read("master_data").write.parquet(f"{data_dir}/master_data.parquet")
    expected_by_table = {
        "sum_depot_order_nd": queries.freight_pickups_and_deliveries(
            spark, data_dir, day
        ),
        "sum_shift_trip_nd": queries.freight_shift_performance(spark, data_dir, day),
        "sum_depot_sort_nd": queries.freight_sorting_by_depot(spark, data_dir, day),
        "sum_network_order_td": queries.freight_dispatch_totals(
            spark, data_dir, Days.only(day)
        ),
        "sum_truck_type_trip_1d": queries.freight_trips_by_truck_type(
            spark, data_dir
        ).filter(Days.only(day).covers()),
    }
    for table, expected_df in expected_by_table.items():
        assert_same_rows(warehouse.read(table, Days.only(day)), expected_df)


def test_late_arriving_changes_update_history_and_close_the_shipment(world):
    def load_day(day: int) -> None:
        for job in (loads.load_user_history, loads.load_order_process):
            job(world.inputs, world.warehouse, Days.only(march_date(day)))

    def make_user_change(user_id: int, day: str) -> dict:
        return make_freight_change("user_info", user_id, epoch_ms(day))

    world.add(
        "freight_changes",
        make_user_change(1, "03-01"),
        make_cargo_change(1, 1, "03-01"),
        make_status_change(1, "03-01", "60060", "60070"),
    )
    load_day(2)
    world.add(
        "freight_changes",
        make_user_change(1, "03-02"),
        make_user_change(2, "03-02"),
        make_status_change(1, "03-02", "60070", "60080"),
    )
    load_day(3)
    assert collect_sorted_rows(
        world.warehouse.read("dim_user_history"), "id", "start_date", "end_date"
    ) == [
        ("1", march_date(1), march_date(1)),
        ("1", march_date(2), OPEN_END),
        ("2", march_date(2), OPEN_END),
    ]
    assert collect_sorted_rows(
        order_process.read_shipments(world.warehouse), "end_date"
    ) == [(march_date(2),)]


def test_daily_loads_keep_inferred_late_and_undated_facts_without_rereading_old_files(
    world,
):
    def read_milestones() -> list[tuple]:
        return collect_sorted_rows(
            loads.read_facts(world.warehouse, ["paid", "dispatched"]),
            "cargo_id",
            "milestone",
            "dt",
        )

    world.add(
        "master_data",
        master("base_organ", 1, org_name="hub"),
        master("base_organ", 2, org_parent_id=1),
    )
    cargo_changes = (make_cargo_change(n, n, "03-01") for n in (1, 2, 3))
    world.add(
        "freight_changes",
        *cargo_changes,
        make_status_change(1, "03-02", "60010", "60020"),
    )
    loads.load_first_day(world.inputs, world.warehouse, march_date(2))
    # Deliberately corrupt the processed files so that any load that rereads them fails.
    for file in Path(world.inputs.path("freight_changes")).iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    undated_change = make_freight_change(
        "order_info", 3, epoch_ms("03-03"), before={"status": "60010"}, status="60020"
    )
    late_changes = (
        make_status_change(2, "03-02", *statuses)
        for statuses in (("60010", "60020"), ("60040", "60050"))
    )
    world.add(
        "freight_changes",
        make_status_change(1, "03-03", "60010", "60020"),
        undated_change,
        *late_changes,
    )
    loads.load_landed_days(world.inputs, world.warehouse, Days.only(march_date(3)))
    late_milestones = [("2", "dispatched", march_date(2)), ("2", "paid", march_date(2))]
    assert read_milestones() == [
        ("1", "paid", march_date(2)),
        *late_milestones,
        ("3", "paid", None),
    ]
    totals_df = world.warehouse.read("sum_network_order_td").filter(
        "milestone = 'dispatched'"
    )
    assert collect_sorted_rows(totals_df, "dt", "count_1d", "count_td") == [
        (march_date(2), 1, 1),
        (march_date(3), 0, 1),
    ]
    assert collect_sorted_rows(
        world.warehouse.snapshot("dim_depot", march_date(3)),
        "org_id",
        "org_parent_name",
    ) == [("1", None), ("2", "hub")]

    world.add(
        "freight_changes",
        *(make_cargo_change(n, n, "03-03 13:00", is_deleted="1") for n in (1, 3)),
        make_cargo_change(4, 3, "03-01"),
    )
    loads.load_daily_facts(world.inputs, world.warehouse, Days.only(march_date(3)))
    assert read_milestones() == [
        ("1", "paid", march_date(2)),
        *late_milestones,
        ("4", "paid", None),
    ]
