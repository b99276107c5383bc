"""Command-line interface for running jobs from a scheduler or a shell."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from cartload.days import Days
from cartload.plans.customers import segments
from cartload.plans.freight import loads as freight
from cartload.plans.merchandising import (
    diagnosis,
    monitoring,
    offers,
    product_360,
    ranking,
    scorecard,
)
from cartload.plans.retail import landed_log
from cartload.plans.retail import loads as retail
from cartload.plans.reviews import ratings, tags
from cartload.plans.vehicles import protection, telemetry
from cartload.session import build_session
from cartload.sources import catalog
from cartload.sources.jdbc import JdbcDatabase
from cartload.sources.messages import KafkaInputs
from cartload.sources.warehouse import Warehouse
from cartload.streaming.ingest import (
    change_tables,
    log_files,
    log_split,
    routing,
    snapshots,
)
from cartload.streaming.labels import activity, base, portrait, scores
from cartload.streaming.run import StreamRun
from cartload.streaming.service import comments, consultations
from cartload.streaming.trade import carts, orders, refunds, sku_windows
from cartload.streaming.traffic import windows as traffic

JOBS: dict[str, Callable] = {
    "retail-dimensions": retail.load_dimensions,
    "retail-facts": retail.load_facts,
    "retail-summaries": retail.load_summaries,
    "retail-reports": retail.load_reports,
    "retail-backfill": retail.backfill,
    "landed-log": landed_log.load_landed_log,
    "freight-first-day": freight.load_first_day,
    "freight-day": freight.load_landed_days,
    "freight-dimensions": freight.load_dimensions,
    "freight-first-facts": freight.load_first_facts,
    "freight-facts": freight.load_daily_facts,
    "freight-summaries": freight.load_summaries,
    "diagnosis-layered": diagnosis.load_layered,
    "diagnosis-direct": diagnosis.load_direct,
    "ranking-board": ranking.load_board,
    "offer-board": offers.load_board,
    "product-360": product_360.load_board,
    "product-monitoring": monitoring.load_board,
    "sku-scorecard": scorecard.load_scorecard,
    "customer-segments": segments.load_segments,
    "campaign": segments.load_campaign,
    "rating-model": ratings.train_from_csv,
    "review-tags": tags.mine_tags,
    "vehicle-telemetry": telemetry.load_telemetry,
    "vehicle-encryption": protection.store_encrypted,
    "log-buckets": log_files.store_bucketed,
    "consultation-check": consultations.store_validated,
    "log-forwarding": log_files.forward_files,
    "log-archive": log_files.archive_by_day,
    "log-split": log_split.split_log,
    "raw-tables": change_tables.copy_tables,
    "change-audit": change_tables.audit_changes,
    "change-dedup": change_tables.drop_redelivered,
    "upsert-log": change_tables.publish_changes,
    "cart-lake": change_tables.merge_cart_lake,
    "fact-routing": routing.route_facts,
    "dimension-sync": routing.sync_dimensions,
    "shop-snapshot": snapshots.load_shop_snapshot,
    "vehicle-history": snapshots.load_vehicle_history,
    "cart-adds": carts.publish_cart_adds,
    "cart-users": carts.count_cart_users,
    "order-lines": orders.keep_order_lines,
    "cancelled-lines": orders.keep_cancelled_lines,
    "paid-lines": orders.keep_paid_lines,
    "cancelled-line-log": orders.publish_cancelled_lines,
    "paid-line-log": orders.publish_paid_lines,
    "refund-requests": refunds.keep_refund_requests,
    "completed-refunds": refunds.keep_completed_refunds,
    "sku-orders": sku_windows.sum_sku_orders,
    "traffic": traffic.count_traffic,
    "landings": traffic.count_landings,
    "logins": traffic.count_logins,
    "keywords": traffic.count_keywords,
    "comments": comments.keep_comments,
    "comment-orders": comments.pair_comments_with_orders,
    "comment-moderation": comments.moderate_comments,
    "shop-performance": consultations.serve_performance,
    "base-labels": base.keep_base_labels,
    "user-updates": base.pass_user_updates,
    "latest-views": activity.sample_latest_views,
    "activity-profiles": activity.keep_profiles,
    "device-search-scores": scores.keep_device_search_scores,
    "order-scores": scores.keep_order_scores,
    "portraits": portrait.keep_portraits,
}


def _parse_days(text: str) -> Days:
    first, separator, last = text.rpartition("..")
    if not separator:
        return Days.only(date.fromisoformat(last))
    return Days(date.fromisoformat(first) if first else None, date.fromisoformat(last))


def _read_key_file(path: str) -> bytes:
    return bytes.fromhex(Path(path).read_text())


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Maps job parameters to required CLI options. Numeric and boolean options are derived from the parameter names.
_OPTIONS = {
    "days": (
        "--days",
        _parse_days,
        "DAY, FIRST..LAST, or ..LAST for a first load of all history",
    ),
    "run_day": ("--day", date.fromisoformat, "the last day covered"),
    "as_of": ("--day", date.fromisoformat, "the day as of which ages are counted"),
    "key": ("--key-file", _read_key_file, "a local file holding the AES key in hex"),
    "log_folder": ("--log-folder", str, "the folder of text files to watch"),
    "train_csv": ("--train-csv", str, "the labelled reviews"),
    "test_csv": ("--test-csv", str, "the reviews to score"),
}


def _get_parameter_defaults(job: Callable) -> dict[str, Any]:
    """Map a job's parameter names to their default values."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = _get_parameter_defaults(job)
    parser.add_argument(
        "--output", required=True, help="the warehouse or stream folder"
    )
    if parameters.keys() & {"inputs", "run"}:
        parser.add_argument(
            "--inputs", required=True, help="the folder of input tables"
        )
    if "inputs" in parameters:
        parser.add_argument(
            "--shop-copy",
            help="the 'raw' folder of the raw-tables job, to read instead of the feed",
        )
    if "warehouse" in parameters:
        parser.add_argument(
            "--database",
            help="also register the warehouse's tables in this catalog database",
        )
    if "run" in parameters:
        parser.add_argument(
            "--live",
            action="store_true",
            help="use watermarks and drop rows that are too late",
        )
        parser.add_argument(
            "--interval", help="keep running with this trigger, such as '10 seconds'"
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most input files in one micro-batch",
        )
        parser.add_argument(
            "--serving-url",
            help="also load metrics into the database at this JDBC address",
        )
        kv_options = {"type": _parse_key_value, "action": "append", "default": []}
        parser.add_argument(
            "--topic",
            **kv_options,
            metavar="TABLE=TOPIC",
            help="stream this input from a Kafka topic",
        )
        parser.add_argument(
            "--start",
            default="earliest",
            help="earliest, latest or JSON offsets, for a new job",
        )
        parser.add_argument(
            "--kafka",
            **kv_options,
            metavar="OPTION=VALUE",
            help="an option of the Kafka connector",
        )
        parser.add_argument(
            "--send",
            action="store_true",
            help="also send upsert logs to their Kafka topics",
        )
    for name, default in parameters.items():
        if name in _OPTIONS:
            flag, converter, help_text = _OPTIONS[name]
            parser.add_argument(
                flag, dest=name, type=converter, required=True, help=help_text
            )
        elif default is False:
            parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
        elif type(default) in (int, float) or name.endswith("_ms"):
            arg_type = float if isinstance(default, float) else int
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                default=default,
                help=f"default {default}",
            )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cartload")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser.parse_args(argv)


def build_stream_run(spark: SparkSession, args: Mapping[str, Any]) -> StreamRun:
    """Build a `StreamRun` and its inputs from the parsed CLI arguments."""
    kafka_options = dict(args.get("kafka", ()))
    inputs = KafkaInputs(
        spark,
        args.get("inputs"),
        args.get("files_per_batch"),
        args.get("shop_copy"),
        topics=dict(args.get("topic", ())),
        options={"startingOffsets": args.get("start"), **kafka_options},
    )
    serving_db = (
        JdbcDatabase(spark, args["serving_url"]) if args.get("serving_url") else None
    )
    sink_options = kafka_options if args.get("send") else None
    return StreamRun(
        inputs,
        args["output"],
        args.get("live", False),
        args.get("interval"),
        serving_db,
        sink_options,
    )


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options, job = vars(args), JOBS[args.job]
    run = build_stream_run(spark, options)
    warehouse = Warehouse(spark, args.output)
    available_args = {
        **options,
        "inputs": run.inputs,
        "warehouse": warehouse,
        "run": run,
    }
    job(
        **{
            name: available_args[name]
            for name in _get_parameter_defaults(job).keys() & available_args.keys()
        }
    )
    run.wait()
    if options.get("database"):
        catalog.register_tables(warehouse, args.database)


def main() -> None:
    args = parse_arguments()
    with build_session() as spark:
        run_job(spark, args)
