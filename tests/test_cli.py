"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from cartload import cli
from cartload.days import Days
from tests.builders import epoch_ms, make_change, collect_sorted_rows


@pytest.mark.parametrize(
    ("text", "days"),
    [
        ("2025-03-02", Days.only(date(2025, 3, 2))),
        ("2025-03-01..2025-03-02", Days(date(2025, 3, 1), date(2025, 3, 2))),
        ("..2025-03-02", Days(last=date(2025, 3, 2))),
    ],
)
def test_days_option_parses_date_ranges(text, days):
    assert (
        cli.parse_arguments(["retail-reports", "--output", "w", "--days", text]).days
        == days
    )


@pytest.mark.parametrize(
    "options",
    [[], ["--days", "2025-03-02..2025-03-01"], ["--days", "2025-03-02", "--live"]],
)
def test_rejects_missing_days_reversed_range_and_unsupported_options(options):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["retail-reports", "--output", "w", *options])


def test_batch_and_streaming_jobs_write_to_the_output_directory(world):
    world.add("sku_info", {"sku_id": "s"})
    world.add(
        "shop_changes",
        make_change("cart_info", 1, epoch_ms("03-01"), user_id="u", sku_id="s"),
    )
    for job_args in (
        ["sku-scorecard"],
        ["cart-users", "--live", "--files-per-batch", "1", "--window-ms", "60000"],
    ):
        cli.run_job(
            world.spark,
            cli.parse_arguments(
                [*job_args, "--inputs", world.folder, "--output", world.warehouse.root]
            ),
        )
    assert collect_sorted_rows(
        world.warehouse.read("sku_scorecard"), "sku_id", "cart_users"
    ) == [("s", 1)]
    serving_df = world.spark.read.json(
        world.warehouse.path("serving/cart_user_window/changes")
    )
    assert collect_sorted_rows(serving_df, "edt", "cart_add_users") == [
        ("2025-03-01 12:01:00", 1)
    ]


def test_batch_job_can_read_the_raw_copy_instead_of_the_change_feed(world):
    def run_cli(*job_args: str) -> None:
        cli.run_job(
            world.spark,
            cli.parse_arguments(
                [*job_args, "--inputs", world.folder, "--output", world.warehouse.root]
            ),
        )

    world.add("sku_info", {"sku_id": "s"})
    world.add(
        "shop_changes",
        make_change("cart_info", 1, epoch_ms("03-01"), user_id="copied", sku_id="s"),
    )
    run_cli("raw-tables")
    world.add(
        "shop_changes",
        make_change(
            "cart_info", 2, epoch_ms("03-01"), user_id="not yet copied", sku_id="s"
        ),
    )
    run_cli("sku-scorecard", "--shop-copy", world.warehouse.path("raw"))
    assert collect_sorted_rows(world.warehouse.read("sku_scorecard"), "cart_users") == [
        (1,)
    ]


def test_topic_options_are_passed_to_the_kafka_connector(spark):
    options = "--topic shop_changes=db --start latest --kafka kafka.bootstrap.servers=broker:1 --send --memory-ms 5"
    arguments = cli.parse_arguments(
        ["upsert-log", "--inputs", "i", "--output", "o", *options.split()]
    )
    stream_run = cli.build_stream_run(spark, vars(arguments))
    broker_options = {"kafka.bootstrap.servers": "broker:1"}
    assert stream_run.inputs.reader_options("shop_changes") == {
        "startingOffsets": "latest",
        "subscribe": "db",
        **broker_options,
    }
    assert (stream_run.broker, arguments.memory_ms) == (broker_options, 5)
