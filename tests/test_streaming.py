"""Streaming tests for late data, corrections, lookup updates, failure recovery and watermarks."""

from __future__ import annotations

import json
import time
from datetime import date
from pathlib import Path

import pytest

from cartload.sources import stream_table
from cartload.streaming.ingest import (
    change_tables,
    log_files,
    log_split,
    routing,
    snapshots,
)
from cartload.streaming.ingest import queries as ingest
from cartload.streaming.labels import activity, base, scores
from cartload.streaming.service import comments
from cartload.streaming.service import queries as service
from cartload.streaming.trade import orders
from cartload.streaming.trade import queries as trade
from cartload.streaming.traffic import queries as traffic
from tests.builders import (
    epoch_ms,
    make_change,
    master,
    raw_line,
    collect_sorted_rows,
    view,
)

NOON = epoch_ms("03-01 12:00")


def make_order_changes(order: int, ts: int, **detail_fields) -> list[dict]:
    return [
        make_change("order_info", order, ts, user_id="u", create_time=ts),
        make_change(
            "order_detail", order, ts, order_id=order, sku_id="s", **detail_fields
        ),
    ]


def make_route_config(
    config_id: int, kind: str, ts: int, columns: str, op: str = "c"
) -> dict:
    route = {
        "source_table": "spu_info",
        "sink_table": "products",
        "sink_columns": columns,
        "sink_row_key": "id",
    }
    return {"config_id": config_id, "route_kind": kind, "op": op, "ts_ms": ts, **route}


def make_consultation(message_id: int, **fields) -> dict:
    return {
        "message_id": message_id,
        "payload": json.dumps(
            {"userId": "u", "consultTime": "2025-03-01 12:00:01", **fields}
        ),
    }


@pytest.mark.parametrize("live", [False, True])
def test_null_padded_order_line_is_updated_when_coupon_arrives(world, live):
    world.add("shop_changes", *make_order_changes(1, NOON))
    assert collect_sorted_rows(
        world.stream(trade.order_detail_stream, live=live), "id", "coupon_id"
    ) == [("1", None)]
    world.add(
        "shop_changes",
        *(
            make_change(
                "order_detail_coupon",
                offset_ms,
                NOON + offset_ms,
                order_detail_id=1,
                coupon_id=offset_ms,
            )
            for offset_ms in (10_000, 10_001)
        ),
    )
    assert collect_sorted_rows(
        world.stream(trade.order_detail_stream, live=live), "id", "coupon_id"
    ) == [("1", "10000")]


def test_live_join_evicts_expired_state_and_drops_late_rows(world):
    early_orders = [make_change("order_info", n, NOON) for n in range(20)]
    world.add("shop_changes", *early_orders, *make_order_changes(99, NOON + 60_000))
    run = world.run(live=True)
    world.query(trade.order_detail_stream, run=run)
    assert (
        max(
            operator.numRowsTotal
            for operator in run.queries["order_line"].lastProgress.stateOperators
        )
        <= 3
    )
    world.add("shop_changes", make_change("order_detail", 1, NOON, order_id=1))
    assert collect_sorted_rows(
        world.stream(trade.order_detail_stream, live=True), "id"
    ) == [("99",)]


def test_newer_order_line_version_retracts_cancellation(world):
    world.add(
        "shop_changes",
        *make_order_changes(1, NOON),
        make_change(
            "order_info",
            1,
            NOON + 1_805_000,
            before={"order_status": "1001"},
            order_status="1003",
        ),
    )
    assert world.stream(trade.order_cancel_stream).count() == 1
    assert collect_sorted_rows(
        orders.publish_cancelled_lines(world.run()).last_messages(), "value IS NULL"
    ) == [(False,)]
    world.add("shop_changes", *make_order_changes(1, NOON + 2 * 1_805_000 + 1))
    assert world.stream(trade.order_cancel_stream).isEmpty()
    assert collect_sorted_rows(
        orders.publish_cancelled_lines(world.run()).last_messages(), "value IS NULL"
    ) == [(True,)]


def test_correction_retracts_superseded_version(world):
    world.add("shop_changes", *make_order_changes(1, NOON, split_total_amount=5))
    assert collect_sorted_rows(
        world.stream(trade.sku_order_window_stream), "total_amount"
    ) == [(5,)]
    world.add(
        "shop_changes",
        *make_order_changes(1, NOON + 10_000, split_total_amount=7),
        *make_order_changes(1, NOON + 20_001, split_total_amount=9),
    )
    result_df = world.stream(trade.sku_order_window_stream)
    assert collect_sorted_rows(result_df, "right(stt, 2)", "total_amount") == [
        ("00", 0),
        ("10", 7),
        ("20", 9),
    ]
    ledger_df = world.spark.read.parquet(world.run().path("order_line_ledger/changes"))
    assert collect_sorted_rows(ledger_df.filter("sign < 0"), "total_amount") == [(-5,)]


def test_late_first_visit_corrects_new_visitor_flag(world):
    world.add("app_log", view(epoch_ms("03-20"), is_new="1"))
    assert collect_sorted_rows(
        world.stream(traffic.traffic_window_stream), "is_new", "uv_ct"
    ) == [("1", 1)]
    world.add("app_log", view(epoch_ms("03-01"), is_new="1"))
    result_df = world.stream(traffic.traffic_window_stream)
    assert collect_sorted_rows(result_df, "cur_date", "is_new", "uv_ct") == [
        (date(2025, 3, 1), "1", 1),
        (date(2025, 3, 20), "0", 1),
    ]


def test_late_logins_update_returning_user_count(world, monkeypatch):
    monkeypatch.setattr(stream_table, "BATCHES_PER_COMPACTION", 2)
    for day, returning_count in (
        ("03-30", 0),
        ("03-01", 1),
        ("03-22", 1),
        ("03-23", 0),
    ):
        world.add("app_log", view(epoch_ms(day), uid="u"))
        result_df = world.stream(traffic.login_window_stream).filter(
            "cur_date = '2025-03-30'"
        )
        assert collect_sorted_rows(result_df, "uu_ct", "back_ct") == [
            (1, returning_count)
        ]


def test_live_run_expires_user_state_after_day_ends(world, database):
    def process_cart_adds(*event_times: str) -> tuple[list[tuple], int]:
        world.add(
            "shop_changes",
            *(
                make_change("cart_info", 1, epoch_ms(event_time), user_id="u")
                for event_time in event_times
            ),
        )
        run = world.run(live=True, serving_database=database)
        window_starts = collect_sorted_rows(
            world.query(trade.cart_user_window_stream, run=run), "substr(stt, 6, 11)"
        )
        assert (
            collect_sorted_rows(
                database.read_served("cart_user_window"), "substr(stt, 6, 11)"
            )
            == window_starts
        )
        return (
            window_starts,
            run.queries["cart_user_window"].lastProgress.stateOperators[0].numRowsTotal,
        )

    assert process_cart_adds("03-01 12:00") == ([("03-01 12:00",)], 1)
    assert process_cart_adds("03-01 09:00", "03-02 08:00") == (
        [("03-01 09:00",), ("03-02 08:00",)],
        1,
    )
    assert process_cart_adds("03-01 07:00") == ([("03-01 09:00",), ("03-02 08:00",)], 1)


def test_dimension_is_created_recreated_and_dropped_while_feed_is_idle(world):
    world.add(
        "shop_changes",
        *(
            make_change("spu_info", n, NOON + n, spu_name=f"p{n}", tm_id=None)
            for n in (1, 2)
        ),
    )
    steps = [
        ([], []),
        (
            [make_route_config(1, "dim", NOON, "spu_name,absent")],
            [{"spu_name": "p1"}, {"spu_name": "p2"}],
        ),
        (
            [make_route_config(2, "dim", NOON + 2, "id,tm_id", "u")],
            [{"id": "2", "tm_id": None}],
        ),
        ([make_route_config(3, "dim", NOON + 2, "id", "d")], []),
    ]
    for route_configs, expected in steps:
        world.add("route_config", *route_configs)
        assert (
            sorted(
                (
                    row.cells
                    for row in routing.sync_dimensions(world.run()).read().collect()
                ),
                key=str,
            )
            == expected
        )


def test_updated_fact_route_applies_only_to_later_changes(world):
    first_change = make_change("spu_info", 1, NOON, spu_name="p", ts="own")
    world.add("route_config", make_route_config(1, "fact", NOON, "id,ts"))
    world.add("shop_changes", first_change)
    routing.route_facts(world.run())
    world.add("route_config", make_route_config(2, "fact", NOON + 1, "spu_name", "u"))
    world.add(
        "shop_changes", first_change, make_change("spu_info", 1, NOON + 1, spu_name="q")
    )
    records = [
        row.record
        for row in routing.route_facts(world.run())
        .read()
        .orderBy("change_id")
        .collect()
    ]
    assert records == [
        {"id": "1", "ts": str(NOON)},
        {"spu_name": "q", "ts": str(NOON + 1)},
    ]


def test_blocklist_updates_apply_to_running_job(world):
    # Synthetic word lists and comments.
    world.add(
        "master_data",
        master("suspect_word", "Zork"),
        master("suspect_word", "ork"),
        master("suspect_word", "É"),
    )
    run = world.run(interval="200 milliseconds")
    try:
        table = comments.moderate_comments(run)
        for comment_id, blocklist_updates in enumerate(
            [[], [master("block_word", "blarg")]]
        ):
            world.add("master_data", *blocklist_updates)
            world.add(
                "shop_changes",
                make_change(
                    "comment_info", comment_id, NOON, comment_txt="é zORK,blarg,,"
                ),
            )
            run.queries["moderated_comment"].processAllAvailable()
    finally:
        run.stop()
    assert collect_sorted_rows(
        table.read(), "id", "is_violation", "violation_grade", "violation_msg"
    ) == [("0", 0, "P1", "Zork, ork"), ("1", 1, "P0", "blarg")]


def test_idle_feed_announces_snapshot_completion_once(world):
    world.add("shop_changes", make_change("spu_info", 1, NOON, op="r"))
    run = world.run(interval="200 milliseconds")
    try:
        snapshot_load, deadline = (
            snapshots.load_shop_snapshot(run, idle_ms=500),
            time.monotonic() + 120,
        )
        while (
            snapshot_load.announcements.read().isEmpty() and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        run.stop()
    world.add(
        "shop_changes",
        make_change("spu_info", 2, NOON + 500, op="r"),
        make_change("spu_info", 3, NOON + 501),
    )
    snapshot_load = snapshots.load_shop_snapshot(world.run(), idle_ms=500)
    assert collect_sorted_rows(snapshot_load.announcements.read()) == [
        ("spu_info", NOON + 500, "idle")
    ]
    assert collect_sorted_rows(snapshot_load.status.read()) == [
        ("spu_info", 2, NOON + 500, "idle")
    ]
    assert collect_sorted_rows(snapshot_load.rows.read(), "id") == [("1",), ("2",)]


@pytest.mark.parametrize("live", [False, True])
def test_redelivered_changes_are_deduplicated_across_restart(world, live):
    for batch_keys in (range(300), range(200, 500)):
        world.add(
            "shop_changes",
            {"change_id": 0},
            *(make_change(table, n, NOON) for n in batch_keys for table in ("a", "b")),
        )
        deduplicated_df = world.stream(
            ingest.approximate_change_dedup_stream, live=live
        )
    assert collect_sorted_rows(deduplicated_df, "source_table", "int(id)") == [
        (table, n) for table in "ab" for n in range(500)
    ]


def test_fingerprint_collisions_stay_within_error_rate(world):
    world.add("shop_changes", *(make_change("a", n, NOON) for n in range(2000)))
    output_count = (
        change_tables.drop_redelivered(
            world.run(), error_rate=0.1, expected_changes=2000
        )
        .read()
        .count()
    )
    assert 1800 <= output_count < 2000
    with pytest.raises(ValueError, match="bits"):
        change_tables.compute_fingerprint_bits(10**15, 1e-9)


def test_invalid_changes_and_undeclared_tables_are_quarantined(world):
    world.add(
        "shop_changes",
        {"change_id": 0},
        make_change("unheard_of", 1, NOON),
        make_change("cart_info", None, NOON),
        make_change("cart_info", 1, NOON, sku_num=2),
    )
    tables = change_tables.copy_tables(world.run())
    assert collect_sorted_rows(tables.set_aside.read(), "source_table") == [
        ("cart_info",),
        ("unheard_of",),
    ]
    assert collect_sorted_rows(tables.current("cart_info"), "id", "sku_num") == [
        ("1", 2)
    ]


def test_updated_order_line_is_scored_only_once(world):
    for offset_ms in (0, 1000):
        world.add("shop_changes", *make_order_changes(1, NOON + offset_ms))
        table = scores.keep_order_scores(world.run())
    assert collect_sorted_rows(
        world.spark.read.parquet(f"{table.path}/changes"), "detail_id", "ts_ms", "slot"
    ) == [("1", NOON, 12)]


def test_age_and_zodiac_sign_change_on_boundary_dates(spark):
    birthdays = [
        date(2000, 4, 8),
        date(2000, 4, 9),
        date(1989, 1, 19),
        date(1989, 1, 20),
        date(1990, 12, 22),
        None,
    ]
    users_df = spark.createDataFrame(
        [(n, None, day) for n, day in enumerate(birthdays)],
        "n int, gender string, birthday date",
    )
    labels = collect_sorted_rows(
        base.with_demographics(users_df, date(2025, 4, 8)),
        "n",
        "age",
        "decade",
        "zodiac_sign",
    )
    assert [row[1:] for row in labels] == [
        (25, 2000, "Aries"),
        (24, 2000, "Aries"),
        (36, 1980, "Capricorn"),
        (36, 1980, "Aquarius"),
        (34, 1990, "Capricorn"),
        (None, None, None),
    ]


def test_restarted_forwarder_ingests_only_new_files(world, tmp_path):
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    for name, text in {"a.log": "one\n not json 汉\n", "b.log": "one\n"}.items():
        (source_dir / name).write_text(text, encoding="utf-8")
        raw_log_path = log_files.forward_files(world.run(), str(source_dir))
    assert collect_sorted_rows(world.spark.read.parquet(raw_log_path)) == [
        (" not json 汉",),
        ("one",),
        ("one",),
    ]


def test_archive_partitions_raw_lines_by_day_and_limits_lines_per_file(world):
    millis_line = f'{{"ts":{NOON}}}'
    seconds_line = f'{{ "ts": {NOON // 1000} }}'
    next_day_line = f'{{"ts":{epoch_ms("03-02 00:00")}}}'
    for batch in (
        [millis_line] * 3 + [next_day_line, "", None],
        [seconds_line, '{"ts":-1}'],
    ):
        world.add("app_log", *map(raw_line, batch))
        manifest = log_files.archive_by_day(world.run(), lines_per_file=2)

    archive_dir = Path(world.run().path("log_archive"))
    files_by_partition = {
        folder.name: [file.read_text().splitlines() for file in folder.rglob("*.txt")]
        for folder in archive_dir.iterdir()
        if folder.is_dir()
    }
    assert {
        name: sorted(sum(lines, [])) for name, lines in files_by_partition.items()
    } == {
        "day=20250301": [seconds_line, *[millis_line] * 3],
        "day=20250302": [next_day_line],
        "error_bucket": ["", '{"ts":-1}'],
    }
    assert max(map(len, files_by_partition["day=20250301"])) == 2
    assert collect_sorted_rows(manifest.read(), "bucket", "line_count") == [
        ("day=20250301", 4),
        ("day=20250302", 1),
        ("error_bucket", 2),
    ]


def test_only_newer_user_versions_are_emitted(world):
    first, older, newer = (
        make_change("user_info", 1, NOON + offset_ms, user_level=offset_ms)
        for offset_ms in (5, 1, 9)
    )
    for batch in ([first], [first, older], [newer, older]):
        world.add("shop_changes", *batch)
        updates = base.pass_user_updates(world.run())
    assert collect_sorted_rows(
        world.spark.read.parquet(f"{updates.path}/changes"), "int(batch)", "user_level"
    ) == [(0, "5"), (2, "9")]


def test_search_event_with_unicode_escape_is_not_skipped(world):
    search_event = view(
        NOON,
        page={"last_page_id": "search", "item_type": "keyword", "item": "Tea, tea"},
    )
    world.add(
        "app_log",
        search_event,
        raw_line(search_event["log_line"].replace("keyword", "\\u006beyword")),
    )
    assert collect_sorted_rows(
        world.stream(traffic.keyword_window_stream), "keyword", "keyword_count"
    ) == [("tea", 4)]


def test_restart_in_different_mode_is_rejected(world):
    world.stream(service.comment_stream)
    with pytest.raises(ValueError, match="live=False"):
        world.stream(service.comment_stream, live=True)


def test_upsert_log_skips_stale_and_duplicate_changes(world):
    def make_comment_change(offset_ms: int, op: str = "c") -> dict:
        return make_change("comment_info", 7, NOON + offset_ms, op)

    newer_change = make_comment_change(5)
    for batch in (
        [newer_change],
        [make_comment_change(1), newer_change],
        [make_comment_change(7, "d")],
        [make_comment_change(6)],
        [make_comment_change(8)],
    ):
        world.add("shop_changes", *batch)
        upsert_log = change_tables.publish_changes(world.run())
    messages_df = world.spark.read.parquet(f"{upsert_log.messages.path}/changes")
    assert collect_sorted_rows(
        messages_df,
        "position",
        "topic",
        "key",
        "bigint(get_json_object(value, '$.ts_ms'))",
    ) == [
        (position, "comment_info", '{"id":"7"}', ts)
        for position, ts in ((0, NOON + 5), (2, None), (4, NOON + 8))
    ]


@pytest.mark.parametrize(
    ("memory_ms", "levels"), [(3_600_000, ["new"]), (1, ["new", "old"])]
)
def test_live_run_respects_user_state_ttl(world, memory_ms, levels):
    for level, offset_ms in (("new", 5), ("old", 1)):
        world.add(
            "shop_changes",
            make_change("user_info", 1, NOON + offset_ms, user_level=level),
        )
        run = world.run(live=True)
        updates = base.pass_user_updates(run, memory_ms)
    assert collect_sorted_rows(
        world.spark.read.parquet(f"{updates.path}/changes"), "user_level"
    ) == [(level,) for level in levels]
    assert run.queries["user_update"].lastProgress.stateOperators[0].numRowsTotal == 2


def test_detects_suspect_word_at_end_of_very_long_comment(world):
    # Synthetic suspect word.
    world.add("master_data", master("suspect_word", "zork"))
    world.add(
        "shop_changes",
        make_change("comment_info", 1, NOON, comment_txt="汉a" * 500_000 + "ZORK"),
    )
    assert collect_sorted_rows(
        world.stream(service.comment_moderation_stream), "length(msg)", "violation_msg"
    ) == [(1_000_004, "zork")]


def test_malformed_display_does_not_drop_other_displays_in_log_line(world):
    # The second display is deliberately corrupted.
    extra_fields = {
        "displays": [{"item": "a"}, 3, {"item": "c"}],
        "actions": "none",
        "err": {"error_code": 404},
    }
    world.add(
        "app_log",
        raw_line(json.dumps(json.loads(view(NOON)["log_line"]) | extra_fields)),
    )
    assert collect_sorted_rows(
        world.stream(ingest.log_split_stream), "topic", "pos", "detail"
    ) == [
        ("display", 0, "a"),
        ("display", 1, None),
        ("display", 2, "c"),
        ("err", 0, "404"),
        ("page", 0, "home"),
    ]


def test_live_job_without_watermark_keeps_late_row(world):
    for cart_id, day in enumerate(("04-01", "03-01")):
        world.add("shop_changes", make_change("cart_info", cart_id, epoch_ms(day)))
        cart_adds_df = world.stream(trade.cart_add_stream, live=True)
    assert collect_sorted_rows(cart_adds_df, "id") == [("0",), ("1",)]


def test_future_dated_row_is_quarantined_without_advancing_watermark(world):
    for user_id, ts in (("future", 9 * 10**12), ("present", NOON)):
        world.add("shop_changes", make_change("cart_info", 1, ts, user_id=user_id))
        result_df = world.stream(trade.cart_user_window_stream, live=True)
    assert collect_sorted_rows(result_df, "cur_date") == [(date(2025, 3, 1),)]
    quarantined_df = world.spark.read.json(
        world.run().path("impossible_time/cart_user_window")
    )
    assert collect_sorted_rows(quarantined_df, "user_id") == [("future",)]


def test_late_first_view_rewrites_only_affected_windows(world):
    for batch in (
        [view(NOON + 60_000 * n, mid=f"m{n}") for n in range(1, 30)],
        [view(NOON, mid="m1")],
    ):
        world.add("app_log", *batch)
        result_df = world.stream(traffic.home_detail_window_stream)
    changes_df = world.spark.read.json(
        world.run().path(f"serving/home_detail_window/changes/batch={1:09}")
    )
    assert collect_sorted_rows(changes_df, "right(stt, 5)", "home_uv_ct") == [
        ("00:00", 1),
        ("01:00", 0),
    ]
    assert result_df.count() == 29


def test_late_first_visit_corrects_stored_log_outputs(world, monkeypatch):
    monkeypatch.setattr(stream_table, "BATCHES_PER_COMPACTION", 2)
    for day in ("03-20", "03-21", "03-01"):
        world.add(
            "app_log",
            view(epoch_ms(day), is_new="1"),
            view(epoch_ms(day), mid=day, is_new="1"),
        )
        log_split.split_log(world.run())
    changes_df = world.spark.read.parquet(world.run().path("log_topic/changes")).filter(
        "common.mid = 'm1'"
    )
    assert collect_sorted_rows(changes_df, "revision", "ts", "common.is_new") == [
        (0, epoch_ms("03-20"), "1"),
        (1, epoch_ms("03-21"), "0"),
        (2, epoch_ms("03-01"), "1"),
        (2, epoch_ms("03-20"), "0"),
    ]


def test_job_stop_is_not_treated_as_idle_timeout_or_end_of_feed(world):
    def load_announcements(**options) -> list[tuple]:
        return collect_sorted_rows(
            snapshots.load_shop_snapshot(world.run(), **options).announcements.read()
        )

    world.add(
        "shop_changes",
        make_change("spu_info", 1, NOON, op="r"),
        make_change("user_info", 1, NOON, op="r"),
    )
    assert load_announcements() == []
    world.add(
        "shop_changes",
        make_change("spu_info", 2, NOON + 1000, op="r"),
        make_change("spu_info", 3, NOON + 2000),
    )
    assert load_announcements() == [("spu_info", NOON + 2000, "live")]
    assert load_announcements(has_ended=True) == [
        ("spu_info", NOON + 2000, "live"),
        ("user_info", NOON + 15_000, "idle"),
    ]


def test_new_payment_type_applies_to_running_job(world):
    run = world.run(interval="200 milliseconds")
    try:
        paid_lines = orders.keep_paid_lines(run)
        world.add("master_data", master("base_dic", "1109", dic_name="voucher"))
        payment = {"order_id": 1, "payment_type": "1109", "payment_status": "1602"}
        world.add(
            "shop_changes",
            *make_order_changes(1, NOON),
            make_change("payment_info", 1, NOON, before={}, **payment),
        )
        for name in ("successful_payment", "order_line", "paid_line"):
            run.queries[name].processAllAvailable()
    finally:
        run.stop()
    assert collect_sorted_rows(paid_lines.read(), "payment_type_name") == [("voucher",)]


def test_profiles_update_incrementally_across_compactions_and_restarts(
    world, monkeypatch
):
    monkeypatch.setattr(stream_table, "BATCHES_PER_COMPACTION", 2)
    original_running_profiles = activity.running_profiles
    window_counts = []

    def spy_running_profiles(activity_df):
        if not activity_df.isStreaming:
            window_counts.append(activity_df.select("window_ms").distinct().count())
        return original_running_profiles(activity_df)

    monkeypatch.setattr(activity, "running_profiles", spy_running_profiles)
    hourly_views = [view(NOON + 3_600_000 * hour, os="one") for hour in range(50)]
    for batch in (
        hourly_views,
        [view(epoch_ms("03-03 20:00"), os="two")],
        [view(epoch_ms("03-03 19:00"), os="late")],
    ):
        world.add("app_log", *batch)
        profiles_df = activity.keep_profiles(world.run()).read()
    assert collect_sorted_rows(profiles_df, "pv", "os_set")[-3:] == [
        (50, ["one"]),
        (51, ["late", "one"]),
        (52, ["late", "one", "two"]),
    ]
    assert window_counts == [50, 2, 3]
    assert Path(world.run().path("state/activity_profile_window/compacted")).is_dir()
