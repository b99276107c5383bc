"""Split the behaviour log into one topic per record type and correct inaccurate new-visitor flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import day_of_millis
from cartload.operators.joins import enrich, union_by_name
from cartload.sources import applog
from cartload.sources.storage import cached
from cartload.sources.stream_table import shard_by_day, get_affected_keys
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import UpsertTable
from cartload.streaming.visitors import (
    FIRST_LINE_EXPR,
    find_superseded_first_visits,
    get_first_visits_table,
    repair_is_new,
)


def _parse_log_lines(log_df: DataFrame) -> DataFrame:
    """Parse valid lines into one column per section, keeping invalid non-null lines in `dirty_line`."""
    parsed_df = applog.parse_log(log_df.filter("log_line IS NOT NULL"))
    lines_df = parsed_df.selectExpr(
        "log_id",
        "if(is_valid, line, NULL) AS line",
        "if(is_valid, NULL, log_line) AS dirty_line",
    )
    return lines_df.selectExpr(
        "log_id", "dirty_line", "line.*", "line.common.is_new AS claimed_new"
    )


def _repair_is_new_flags(df: DataFrame, first_visits_df: DataFrame) -> DataFrame:
    keyed_df = df.selectExpr("*", "common.mid", "claimed_new AS is_new").withColumn(
        "dt", day_of_millis("ts")
    )
    common = F.col("common").withField("is_new", F.col("is_new"))
    return (
        repair_is_new(keyed_df, first_visits_df)
        .withColumn("common", common)
        .select(*df.columns)
    )


def split_topics(lines_df: DataFrame) -> DataFrame:
    """Split lines into error, launch, page, display and action records that share only `common` and line metadata."""
    shared_cols = ("log_id", "ts", "common", "claimed_new")
    page_views_df = lines_df.filter("dirty_line IS NULL AND start IS NULL")
    return union_by_name(
        lines_df.filter("err IS NOT NULL").selectExpr(
            "'err' AS topic", *shared_cols, "0 AS pos", "err"
        ),
        lines_df.filter("start IS NOT NULL").selectExpr(
            "'start' AS topic", *shared_cols, "0 AS pos", "start"
        ),
        page_views_df.selectExpr("'page' AS topic", *shared_cols, "0 AS pos", "page"),
        page_views_df.selectExpr(
            "'display' AS topic", *shared_cols, "posexplode(displays) AS (pos, display)"
        ),
        page_views_df.selectExpr(
            "'action' AS topic", *shared_cols, "posexplode(actions) AS (pos, action)"
        ),
        lines_df.filter("dirty_line IS NOT NULL").selectExpr(
            "'dirty' AS topic", "log_id", "0 AS pos", "dirty_line"
        ),
    )


def _build_is_new_corrections(
    topics: UpsertTable, stale_df: DataFrame, first_visits_df: DataFrame, batch_id: int
) -> DataFrame:
    """Recompute `is_new` for stored records of the devices and days in `stale_df` and return those that changed."""
    flagged_df = topics.read(
        batch_id, shards=stale_df.select(shard_by_day("dt"))
    ).filter("claimed_new = '1'")
    keyed_df = flagged_df.selectExpr(
        "*", "common.mid", "common.is_new AS stored"
    ).withColumn("dt", day_of_millis("ts"))
    affected_df = enrich(keyed_df, stale_df, ["dt", "mid"], "semi").drop("dt", "mid")
    return (
        _repair_is_new_flags(affected_df, first_visits_df)
        .filter("common.is_new <> stored")
        .drop("stored")
    )


def split_log(run: StreamRun) -> UpsertTable:
    """Validate, repair and split the log into one partition per topic. Invalid lines go to 'dirty' as raw text.

    Records are keyed by `log_id`, `topic` and `pos`. If a device's earliest event arrives late, affected records are
    upserted with corrected `is_new` flags. Direct readers of the files must take the latest revision of each key.
    """
    log_df = run.inputs.log_stream()
    template_df = split_topics(_parse_log_lines(log_df))
    day_shard = shard_by_day(day_of_millis("ts"))
    topics = UpsertTable(
        run,
        "log_topic",
        template_df,
        ["log_id", "topic", "pos"],
        ["topic"],
        shard=day_shard,
    )
    first_visits = get_first_visits_table(run, "log_split")

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_parse_log_lines(batch_df)) as lines_df:
            valid_df = lines_df.filter("dirty_line IS NULL").select(
                "log_id", "ts", "common.mid", "common.is_new"
            )
            visits_df = first_visits.write(
                valid_df.selectExpr("mid", FIRST_LINE_EXPR), batch_id
            )
            first_visits_df = first_visits.read(
                batch_id + 1, get_affected_keys(visits_df, batch_id, "mid")
            )
            df = _repair_is_new_flags(split_topics(lines_df), first_visits_df)
            if (
                batch_id
                and not (
                    stale_df := find_superseded_first_visits(
                        first_visits, visits_df, batch_id
                    )
                ).isEmpty()
            ):
                df = union_by_name(
                    df,
                    _build_is_new_corrections(
                        topics, stale_df, first_visits_df, batch_id
                    ),
                )
            topics.write(df, batch_id)

    run.each_batch("log_split", log_df, split_batch)
    return topics
