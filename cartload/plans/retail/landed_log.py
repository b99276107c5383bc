"""Incremental app log loads. Each line is merged into its event-date partition, however late it arrives."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.days import Days
from cartload.functions.amounts import total
from cartload.functions.clock import day_of
from cartload.operators.joins import union_by_name
from cartload.operators.latest import first_per_key
from cartload.plans.retail import facts, summaries
from cartload.session import run_concurrently
from cartload.sources import applog
from cartload.sources.arrivals import new_rows
from cartload.sources.inputs import Inputs
from cartload.sources.storage import materialize
from cartload.sources.stream_table import StreamTable, shard_by_key
from cartload.sources.warehouse import Warehouse, collect_distinct_days

_TRAFFIC_MEASURES = ("page_views", "visitors", "sessions", "during_time")


def get_first_lines_table(warehouse: Warehouse) -> StreamTable:
    """Return the state table holding the context columns of each user's first log line."""
    string_columns_ddl = ", ".join(
        f"{name} string" for name in ("user_id", *facts.CONTEXT_COLUMNS)
    )
    keep_first_per_user = partial(
        first_per_key, keys=["user_id"], order=applog.LINE_ORDER
    )
    schema = StructType.fromDDL(f"{string_columns_ddl}, ts bigint, log_id bigint")
    return warehouse.state(
        "user_first_line", schema, keep_first_per_user, shard_by_key("user_id")
    )


def get_login_ranges_table(warehouse: Warehouse) -> StreamTable:
    """Return the state table holding each user's first and last login date."""

    def merge_login_ranges(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
        )

    schema = StructType.fromDDL("user_id string, first_day date, last_day date")
    return warehouse.state(
        "user_login_span", schema, merge_login_ranges, shard_by_key("user_id")
    )


def merge_log_lines(warehouse: Warehouse, raw_log: DataFrame) -> DataFrame:
    """Idempotently upsert raw log lines into the traffic fact tables and return the page views."""
    log_lines = materialize(facts.extract_log_lines(raw_log, with_landed_day=True))
    page_views = facts.filter_page_views(log_lines)
    logins = facts.filter_logins(page_views)
    fact_tables = {
        "fact_page_view": page_views,
        "fact_launch": facts.filter_launches(log_lines),
        "fact_login": logins,
    }
    tasks = {
        name: partial(warehouse.upsert, name, df, ["log_id"])
        for name, df in fact_tables.items()
    }
    tasks["first lines"] = partial(
        get_first_lines_table(warehouse).add, log_lines.filter("user_id IS NOT NULL")
    )
    login_days = logins.selectExpr("user_id", "dt AS first_day", "dt AS last_day")
    tasks["login days"] = partial(get_login_ranges_table(warehouse).add, login_days)
    run_concurrently(warehouse.spark, tasks)
    return page_views


def compute_totals_by_landed_day(page_views: DataFrame) -> DataFrame:
    """Compute running traffic totals per event date, as of each day on which its page views arrived."""
    group_keys = ("dt", "landed_day")

    def flag_first_arrivals(id_column: str, measure: str) -> DataFrame:
        first_arrivals = (
            page_views.dropna(subset=id_column)
            .groupBy("dt", id_column)
            .agg(F.min("landed_day").alias("landed_day"))
        )
        return first_arrivals.selectExpr(*group_keys, f"1 AS {measure}")

    increments = union_by_name(
        page_views.selectExpr(*group_keys, "1 AS page_views", "during_time"),
        flag_first_arrivals("mid_id", "visitors"),
        flag_first_arrivals("session_id", "sessions"),
    )
    running_total_exprs = (
        f"sum({name}) OVER (PARTITION BY dt ORDER BY landed_day) AS {name}"
        for name in _TRAFFIC_MEASURES
    )
    daily_increments = increments.groupBy(*group_keys).agg(
        *map(total, _TRAFFIC_MEASURES)
    )
    return daily_increments.selectExpr(
        "landed_day", "dt", "page_views AS new_views", *running_total_exprs
    )


def land_log(inputs: Inputs, warehouse: Warehouse) -> None:
    """Upsert the lines of new log files into `raw_log`, partitioned by arrival date."""
    with new_rows(inputs, "app_log", warehouse, "raw_log") as raw_log:
        warehouse.upsert(
            "raw_log", raw_log.withColumn("dt", day_of("received_at")), ["log_id"]
        )


def load_landed_log(inputs: Inputs, warehouse: Warehouse, days: Days) -> None:
    """Merge the log lines that arrived on `days` and recompute the traffic summaries for their event dates."""
    land_log(inputs, warehouse)
    raw_log = warehouse.read("raw_log", days)
    affected_days: set[date] = collect_distinct_days(
        merge_log_lines(warehouse, raw_log), "dt"
    )
    page_views = warehouse.partitions("fact_page_view", affected_days)
    totals = compute_totals_by_landed_day(page_views).filter(days.covers("landed_day"))
    warehouse.replace_days(
        {
            "invalid_log_line": applog.get_invalid_lines(raw_log),
            "sum_session_view_1d": summaries.aggregate_session_views(page_views),
            "sum_visitor_page_view_1d": summaries.aggregate_visitor_page_views(
                page_views
            ),
            "traffic_by_landing": totals.withColumnsRenamed(
                {"dt": "view_day", "landed_day": "dt"}
            ),
        }
    )
