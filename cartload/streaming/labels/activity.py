"""Extract user signals from page views and aggregate them into cumulative activity profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import total
from cartload.functions.clock import MINUTE_MS, clock_text, day_of_millis, window_start
from cartload.operators.joins import enrich, union_by_name
from cartload.operators.latest import last_per_key
from cartload.sources import applog
from cartload.sources.storage import cached
from cartload.sources.stream_table import StreamTable, shard_by_day, shard_by_key
from cartload.streaming.labels.base import MAX_OUT_OF_ORDER_MS
from cartload.streaming.lookback import foreach_deduplicated_batch
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import UpsertTable

ANONYMOUS_USER = "-1"
SAMPLE_WINDOW_MS = 2 * MINUTE_MS
DEVICE_ATTRIBUTES = ("os", "ch", "md", "ba")


def extract_view_signals(log_df: DataFrame) -> DataFrame:
    """Extract the user, device attributes and search term from each page view, stripping the OS version."""
    views_df = applog.parse_page_views(
        log_df, "uid", *DEVICE_ATTRIBUTES, "item", "item_type"
    ).filter("NOT uid <=> ''")
    return views_df.selectExpr(
        f"coalesce(uid, '{ANONYMOUS_USER}') AS uid",
        "ts AS ts_ms",
        "log_id",
        "unhex(md5(log_line)) AS line_digest",
        "substring_index(os, ' ', 1) AS os",
        *DEVICE_ATTRIBUTES[1:],
        "if(item_type = 'keyword', item, NULL) AS search_item",
    )


def record_view_signals(run: StreamRun) -> StreamTable:
    """Store the signals of every page view for labels that need point-in-time lookups."""
    signals_df = extract_view_signals(run.inputs.log_stream()).drop("line_digest")
    table = run.table(
        "view_signal", signals_df.schema, shard=shard_by_day(day_of_millis("ts_ms"))
    )
    run.each_batch("view_signal", signals_df, table.write)
    return table


def sample_latest_views(
    run: StreamRun, sample_ms: int = SAMPLE_WINDOW_MS
) -> StreamTable:
    """Downsample to each user's latest page view per window. The table deduplicates, so the query is stateless."""
    window_start_col = clock_text(window_start("ts_ms", sample_ms)).alias("stt")
    views_df = extract_view_signals(run.inputs.log_stream()).select(
        "uid", window_start_col, "ts_ms", "log_id", *DEVICE_ATTRIBUTES, "search_item"
    )
    return run.upsert(
        "latest_view",
        views_df,
        partial(last_per_key, keys=["uid", "stt"], order=["ts_ms", "log_id"]),
    )


def _explode_observations(signals_df: DataFrame, sample_ms: int) -> DataFrame:
    """Unpivot each view into (kind, value) rows for its window, window date, device attributes and search term."""
    stack_args = ", ".join(
        f"'{kind}', string({kind})"
        for kind in ("window", "day", *DEVICE_ATTRIBUTES, "search_item")
    )
    window_start_col = window_start("ts_ms", sample_ms)
    windowed_df = signals_df.withColumns(
        {"window": window_start_col, "day": day_of_millis(window_start_col)}
    )
    unpivot_sql = f"stack({len(DEVICE_ATTRIBUTES) + 3}, {stack_args}) AS (kind, value)"
    return windowed_df.selectExpr(
        "uid", unpivot_sql, "window AS window_ms", "1L AS views"
    ).filter("value IS NOT NULL")


def _aggregate_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("uid", "kind", "value").agg(
        F.min("window_ms").alias("window_ms"), total("views")
    )


def running_profiles(first_sightings: DataFrame) -> DataFrame:
    """Compute each user's cumulative views, device attribute sets and distinct search term count per active window.

    Only per-window deltas are accumulated. They are pre-aggregated, so even a hot key has just one row per window.
    """
    deltas_df = first_sightings.groupBy("uid", "window_ms").agg(
        total("if(kind = 'window', views, 0)", "views"),
        F.expr("count_if(kind = 'search_item') AS terms"),
        *(
            F.expr(f"collect_list(if(kind = '{attr}', value, NULL)) AS {attr}")
            for attr in DEVICE_ATTRIBUTES
        ),
    )
    cumulative_window = (
        "OVER (PARTITION BY uid ORDER BY window_ms ROWS UNBOUNDED PRECEDING)"
    )
    set_exprs = (
        f"sort_array(flatten(collect_list(if(size({attr}) > 0, {attr}, NULL)) {cumulative_window})) AS {attr}_set"
        for attr in DEVICE_ATTRIBUTES
    )
    return deltas_df.selectExpr(
        "uid",
        "window_ms",
        f"sum(views) {cumulative_window} AS pv",
        *set_exprs,
        f"sum(terms) {cumulative_window} AS search_terms",
    )


def keep_profiles(
    run: StreamRun,
    sample_ms: int = SAMPLE_WINDOW_MS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> UpsertTable:
    """Upsert each user's cumulative profile per window, deduplicating identical log lines."""
    signals_df = extract_view_signals(run.inputs.log_stream()).drop("log_id")
    template_df = _explode_observations(signals_df, sample_ms)
    observation_table = run.table(
        "state/activity_profile_sighting",
        template_df.schema,
        _aggregate_observations,
        shard=shard_by_key("uid"),
    )
    day_shard = shard_by_day(day_of_millis("window_ms"))
    window_table = run.table(
        "state/activity_profile_window",
        template_df.schema,
        _aggregate_observations,
        shard=day_shard,
    )

    def format_window_start(df: DataFrame) -> DataFrame:
        return df.withColumn("window_ms", clock_text("window_ms")).withColumnRenamed(
            "window_ms", "stt"
        )

    profile_table = UpsertTable(
        run,
        "activity_profile",
        format_window_start(running_profiles(template_df)),
        ["uid", "stt"],
    )

    def recompute_profiles(changed_df: DataFrame, before_batch_id: int) -> DataFrame:
        """Recompute profiles from each user's earliest changed window, rolling earlier history up into one row."""
        first_changed_df = changed_df.groupBy("uid").agg(
            F.min("window_ms").alias("since_ms")
        )
        history_df = enrich(
            observation_table.read(before_batch_id, first_changed_df.select("uid")),
            first_changed_df,
            "uid",
            "inner",
        )
        is_recent = day_of_millis("window_ms") >= day_of_millis("since_ms")
        daily_df = history_df.filter("kind = 'day'")
        recent_windows_df = enrich(
            window_table.read(
                before_batch_id, shards=daily_df.filter(is_recent).select(day_shard)
            ),
            first_changed_df,
            "uid",
            "inner",
        )
        earlier_days_df = daily_df.filter(~is_recent).withColumn(
            "kind", F.lit("window")
        )
        combined_df = union_by_name(
            history_df.filter("kind <> 'day'"),
            earlier_days_df,
            recent_windows_df.filter(is_recent),
        )
        clamped_df = combined_df.withColumn(
            "window_ms", F.expr("greatest(window_ms, since_ms - 1)")
        )
        return (
            running_profiles(clamped_df)
            .join(first_changed_df, "uid")
            .filter("window_ms >= since_ms")
        )

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_observations(_explode_observations(batch_df, sample_ms))
        ) as observations_df:
            observation_table.write(
                observations_df.filter("kind <> 'window'"), batch_id, is_merged=True
            )
            changed_df = window_table.write(
                observations_df.filter("kind = 'window'"), batch_id, is_merged=True
            )
            profile_table.write(
                format_window_start(
                    recompute_profiles(changed_df, batch_id + 1)
                    if batch_id
                    else running_profiles(observations_df)
                ),
                batch_id,
            )

    foreach_deduplicated_batch(
        run,
        "activity_profile",
        signals_df,
        ["line_digest"],
        upsert_profiles,
        disorder_ms,
    )
    return profile_table
