"""Correct the app's new-visitor flag, which is wrongly set again after a reinstall or a cache clear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.clock import day_of_millis
from cartload.operators.joins import enrich
from cartload.sources.stream_table import StreamTable, shard_by_key
from cartload.streaming.run import StreamRun

FIRST_LINE_EXPR = "struct(ts, log_id, is_new) AS first_line"


def get_first_visits_table(run: StreamRun, job_name: str) -> StreamTable:
    """Return the job's state table holding the earliest log line (`first_line`) of each device."""
    schema = StructType.fromDDL(
        "mid string, first_line struct<ts:bigint, log_id:bigint, is_new:string>"
    )
    return run.table(
        f"state/{job_name}_first_visit",
        schema,
        lambda df: df.groupBy("mid").agg(F.min("first_line").alias("first_line")),
        shard=shard_by_key("mid"),
    )


def find_superseded_first_visits(
    first_visits: StreamTable, devices_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return devices whose first log line is superseded in this micro-batch, with the old first-visit date as `dt`."""
    previous_df = first_visits.read(
        batch_id, among=devices_df.select("mid")
    ).withColumnRenamed("first_line", "former")
    return (
        previous_df.join(devices_df, "mid")
        .filter("first_line < former")
        .select(day_of_millis("former.ts").alias("dt"), "mid")
    )


def repair_is_new(df: DataFrame, first_visits_df: DataFrame) -> DataFrame:
    """Reset `is_new` from '1' to '0' unless the device's first log line is also flagged new and falls on the row's `dt`."""
    new_visitors_df = first_visits_df.filter("first_line.is_new = '1'").select(
        "mid", day_of_millis("first_line.ts").alias("new_on")
    )
    corrected_flag = F.expr("if(is_new = '1' AND NOT new_on <=> dt, '0', is_new)")
    return (
        enrich(df, new_visitors_df, "mid")
        .withColumn("is_new", corrected_flag)
        .drop("new_on")
    )
