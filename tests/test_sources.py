"""Tests for reader and writer input validation and write idempotency."""

from __future__ import annotations

import json
import shutil
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.operators.latest import last_per_key
from cartload.sources import applog, catalog, messages, storage, stream_table
from cartload.sources.csv_files import read_csv, write_csv
from cartload.sources.inputs import Inputs
from cartload.sources.retries import with_retries
from cartload.sources.warehouse import Warehouse
from tests.builders import (
    epoch_ms,
    make_change,
    make_freight_change,
    raw_line,
    collect_sorted_rows,
)

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def test_current_rows_use_change_order_not_arrival_order(world):
    newer_change = make_change("cart_info", 1, 20, sku_num=2)
    same_ts_change = make_change("cart_info", 1, 20, sku_num=3)
    world.add(
        "shop_changes",
        same_ts_change,
        newer_change,
        newer_change,
        make_change("cart_info", 1, 10, sku_num=1),
        make_change("cart_info", 2, 20, op="d"),
        make_change("cart_info", 2, 10, sku_num=1),
        make_change("cart_info", 3, 10, op="d"),
        make_change("cart_info", 3, 20, sku_num="many", create_time=10**18),
        make_change("favor_info", 1, 30, op="d"),
        make_change("cart_info", None, 30),
        make_change("cart_info", 1, None, sku_num=9),
        make_change("cart_info", 1, 30, op="t", sku_num=9),
        {"change_id": 0},
    )
    feed = world.inputs.shop()
    for source in (feed, feed.snapshot("cart_info", "favor_info")):
        assert collect_sorted_rows(
            source.current("cart_info"), "id", "sku_num", "create_time"
        ) == [("1", 3, None), ("3", None, None)]
    assert feed.unusable().count() == 3


def test_soft_delete_removes_freight_row(world):
    versions = [(1, "0", "1"), (2, "0", None), (3, "1", "0")]
    world.add(
        "freight_changes",
        *(
            make_freight_change("truck_info", n, ts, flag)
            for n, *flags in versions
            for ts, flag in enumerate(flags)
        ),
    )
    assert collect_sorted_rows(world.inputs.freight().current("truck_info"), "id") == [
        ("3",)
    ]


def test_valid_log_lines_require_strict_json_with_device_id_and_epoch_ms(world):
    valid = '{"common":{"mid":"m"},"ts":1740800000000}'
    # Deliberately corrupted lines.
    invalid_lines = [
        *(
            None,
            "",
            "null",
            valid[:-1],
            f"{valid} x",
            valid + valid,
            f"{valid},{valid}",
            f"[{valid}]",
            valid.replace('"', "'"),
        ),
        *(
            valid.replace("1740800000000", ts)
            for ts in ("1740800000", '"1740800000000"', "1740800000000.5", "NaN")
        ),
        valid.replace('"m"', '""'),
        *(
            valid + suffix
            for suffix in (
                '],"x":[1',
                '],"closed":true} junk',
                ",{}]} junk",
                f'],"items":[{valid}',
            )
        ),
    ]
    type_mismatch_line = valid.replace(
        "{", '{"page":{"during_time":"long","page_id":"home"},', 1
    )
    world.add(
        "app_log", *map(raw_line, [*invalid_lines, f" {valid} ", type_mismatch_line])
    )
    assert collect_sorted_rows(
        applog.parse_valid_lines(world.inputs.log(), "page_id", "during_time"),
        "page_id",
        "during_time",
    ) == [(None, None), ("home", None)]
    assert applog.parse_log(world.inputs.log()).filter("is_valid").count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_partitions_overwrites_only_incoming_dates(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(spark, str(tmp_path), file_format)
    make_df = partial(spark.createDataFrame, schema="n int, dt date")
    warehouse.replace_partitions("t", make_df([]))
    assert warehouse.read("t").isEmpty()
    for rows in ([(1, FIRST), (2, SECOND), (0, None)], [(3, SECOND)], []):
        warehouse.replace_partitions("t", make_df(rows))
    assert collect_sorted_rows(warehouse.read("t")) == [
        (0, None),
        (1, FIRST),
        (3, SECOND),
    ]
    assert collect_sorted_rows(warehouse.read("t", Days.only(FIRST)), "n") == [(1,)]
    assert collect_sorted_rows(warehouse.snapshot("t", date(2025, 4, 1))) == [(3,)]


def test_failed_table_write_is_reported_without_blocking_other_tables(world):
    df = world.spark.range(2).withColumn("dt", F.lit(FIRST))
    with pytest.raises(ExceptionGroup, match="failed: broken"):
        world.warehouse.replace_days(
            {"broken": df.filter("assert_true(id < 0) IS NULL"), "sound": df}
        )
    assert world.warehouse.read("sound").count() == 2
    with pytest.raises(LookupError, match="broken"):
        world.warehouse.read("broken")


def test_stream_table_ignores_replayed_and_uncommitted_batches_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_table, "BATCHES_PER_COMPACTION", 2)
    make_df = partial(spark.createDataFrame, schema="key string, version int")
    get_latest_records = partial(last_per_key, keys=["key"], order=["version"])
    table = stream_table.StreamTable(
        spark, str(tmp_path), make_df([]).schema, get_latest_records
    )
    assert table.read().isEmpty()
    for batch_id, rows in [
        (0, [("a", 2), (None, 1)]),
        (1, [("a", 1), ("b", 1)]),
        (1, [("replayed", 1)]),
        (2, [(None, 5)]),
    ]:
        table.write(make_df(rows), batch_id)
    make_df([("unfinished", 1)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/changes/batch={3:09}")

    assert collect_sorted_rows(table.read()) == [(None, 5), ("a", 2), ("b", 1)]
    assert {
        str(Path(file).parent).partition(f"{tmp_path}/")[2]
        for file in table.read().inputFiles()
    } == {f"compacted/batches=2/batch={1:09}/shard=0", f"changes/batch={2:09}"}
    assert collect_sorted_rows(table.read(before=1)) == [(None, 1), ("a", 2)]
    assert collect_sorted_rows(
        table.read(among=make_df([(None, 0)]).select("key"))
    ) == [(None, 5)]
    assert collect_sorted_rows(table.write(make_df([("retried", 1)]), 3)) == [
        ("retried", 1)
    ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert storage.make_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.make_scratch_folder(cluster_session, "test")


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        "汉字📦",
        '""',
        '"',
        "#1",
    ]
    write_csv(
        spark.createDataFrame(
            [(n, text, [text]) for n, text in enumerate(texts)],
            "n int, text string, nested array<string>",
        ),
        f"{tmp_path}/csv",
    )
    actual_rows = collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/csv", "n int, text string, nested string")
    )
    assert [(text, json.loads(nested)) for _, text, nested in actual_rows] == [
        (text, [text]) for text in texts
    ]


def test_message_round_trip_drops_tombstones(spark):
    df = spark.createDataFrame(
        [(1, "a", False), (2, None, False), (3, "c", True)],
        "id int, text string, gone boolean",
    )
    messages_df = messages.to_messages(
        df, "id", topic=F.lit("carts"), is_deleted=F.col("gone")
    )
    assert collect_sorted_rows(messages_df, "topic", "key", "value IS NULL") == [
        ("carts", "1", False),
        ("carts", "2", False),
        ("carts", "3", True),
    ]
    assert collect_sorted_rows(
        messages.from_messages(messages_df, "id:int, text:string")
    ) == [(1, "a"), (2, None)]


def test_decodes_cdc_envelopes_into_change_feed_rows(spark):
    envelope = {
        "op": "u",
        "ts_ms": epoch_ms("03-01"),
        "before": {"id": 7},
        "after": {"id": 7, "note": None},
        "source": {"db": "shop", "table": "t", "snapshot": False},
    }
    records_df = spark.createDataFrame(
        [(None, json.dumps(envelope).encode(), 1, 5, None), (b"7", None, 1, 6, None)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    decoded, tombstone = collect_sorted_rows(messages.decode_changes(records_df))
    assert decoded[1:] == (
        "u",
        "shop",
        "t",
        "false",
        epoch_ms("03-01"),
        {"id": "7"},
        {"id": "7", "note": None},
    )
    assert set(tombstone[1:]) == {None}


@pytest.mark.parametrize(("failures", "succeeds"), [(3, True), (4, False)])
def test_write_is_retried_up_to_three_times(failures, succeeds):
    attempts = []

    def write() -> str:
        attempts.append(1)
        if len(attempts) <= failures:
            raise PySparkRuntimeError("unreachable")
        return "written"

    if succeeds:
        assert with_retries(write, first_pause_seconds=0) == "written"
    else:
        with pytest.raises(PySparkRuntimeError):
            with_retries(write, first_pause_seconds=0)
    assert len(attempts) == 4


def test_database_upserts_by_key_and_partitions_reads(spark, database):
    make_df = partial(
        spark.createDataFrame, schema="name string, n int, amount decimal(16,2)"
    )
    database.replace_by_key(
        "served",
        make_df([("a", 1, Decimal(1)), (None, 2, Decimal(2)), ("", 9, None)]),
        ["name", "n"],
    )
    for _ in range(2):
        database.replace_by_key(
            "served",
            make_df([(None, 2, Decimal(5)), ("b", 3, Decimal(3))]),
            ["name", "n"],
        )
    result_df = database.read("SELECT * FROM served", split_by="n")
    assert collect_sorted_rows(result_df, "name", "n", "amount") == [
        (None, 2, 5),
        ("", 9, None),
        ("a", 1, 1),
        ("b", 3, 3),
    ]
    assert result_df.rdd.getNumPartitions() > 1


def test_register_tables_picks_up_new_partitions(world):
    make_df = partial(world.spark.createDataFrame, schema="n int, dt date")
    world.warehouse.replace("whole", make_df([(0, FIRST)]))
    for day in (FIRST, SECOND):
        world.warehouse.replace_partitions("daily", make_df([(day.day, day)]))
        catalog.register_tables(
            world.warehouse, "shop", comments={"daily": "It's by day"}
        )
    assert collect_sorted_rows(
        world.spark.sql("SELECT n FROM shop.daily WHERE dt = '2025-03-02'")
    ) == [(2,)]
    assert collect_sorted_rows(world.spark.table("shop.whole")) == [(0, FIRST)]
    assert world.spark.catalog.getTable("shop.daily").description == "It's by day"


def test_missing_batch_fails_batch_and_streaming_reads(spark, tmp_path):
    table = stream_table.StreamTable(spark, str(tmp_path), spark.range(1).schema)
    for batch_id in range(2):
        table.write(spark.range(1), batch_id)
    shutil.rmtree(tmp_path / f"changes/batch={0:09}")
    for read_fn in (table.read, table.stream):
        with pytest.raises(FileNotFoundError, match="batch 0"):
            read_fn()


def test_replay_commits_staged_batch_after_failed_move(spark, tmp_path, monkeypatch):
    table = stream_table.StreamTable(spark, str(tmp_path), spark.range(1).schema)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *_: 1 / 0)
        table.write(spark.range(2), 0)
    assert table.read().isEmpty()
    assert (
        collect_sorted_rows(table.write(spark.range(5, 9), 0))
        == collect_sorted_rows(table.read())
        == [(0,), (1,)]
    )


def test_inputs_do_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Inputs(session, "anywhere")
    assert session.conf.getAll == original_conf
