"""Windowed traffic metrics: visits, landing pages, logins and search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.amounts import total
from cartload.functions.clock import DAY_MS, SECOND_MS, window_start
from cartload.operators.joins import union_by_name
from cartload.operators.text import with_words
from cartload.plans.retail.reports import RETURN_DAYS
from cartload.sources import applog
from cartload.sources.stream_table import shard_by_key, get_affected_keys
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import KeyedServingTable
from cartload.streaming.visitors import (
    FIRST_LINE_EXPR,
    find_superseded_first_visits,
    get_first_visits_table,
    repair_is_new,
)
from cartload.streaming.windows import (
    Marks,
    Tumble,
    WindowSums,
    count_firsts,
    first_of_day,
    first_shares,
)

MAX_OUT_OF_ORDER_MS = 3 * SECOND_MS

_AUDIENCE_COLUMNS = ("vc", "ch", "ar", "is_new")
_VIEW_METRICS = ("sv_ct", "pv_ct", "dur_sum")


def _build_traffic_marks(run: StreamRun, window_ms: int, disorder_ms: int) -> Marks:
    """Build daily partial aggregates: the first log line and page view per device, and metric sums per `slot`.

    A slot is a window plus the audience dimensions. Views flagged as new stay keyed by device, since a late event can
    still change the corrected flag; all other views in a slot are aggregated into one row.
    """
    log_df = applog.parse_valid_lines(
        run.inputs.log_stream(), *_AUDIENCE_COLUMNS, "last_page_id", "during_time"
    )
    slot = F.struct(
        window_start("ts", window_ms).alias("window_ms"), *_AUDIENCE_COLUMNS
    )
    exploded_df = (
        run.timed("traffic_window", log_df, "ts", disorder_ms)
        .withColumn("slot", slot)
        .selectExpr(
            "*",
            FIRST_LINE_EXPR,
            "explode(if(is_view, array(true, false), array(true))) AS for_device",
        )
        .selectExpr(
            "event_time",
            "if(for_device OR is_new = '1', mid, NULL) AS mid",
            "if(for_device, NULL, slot) AS slot",
            "if(for_device, first_line, NULL) AS first_line",
            "if(for_device AND is_view, struct(ts, log_id, slot), NULL) AS first_view",
            "int(coalesce(last_page_id, '') = '') AS sv_ct",
            "1 AS pv_ct",
            "during_time AS dur_sum",
        )
    )
    aggregations = {
        "first_line": F.min,
        "first_view": F.min,
        **dict.fromkeys(_VIEW_METRICS, total),
    }
    return Marks(
        run,
        "traffic_window",
        exploded_df,
        Tumble(DAY_MS, ["mid", "slot"], aggregations),
    )


def _compute_traffic_contributions(
    marks_df: DataFrame, first_visits_df: DataFrame
) -> DataFrame:
    views_df = marks_df.filter("slot IS NOT NULL").select(
        "mid", "dt", "slot.*", *_VIEW_METRICS
    )
    visitors_df = marks_df.filter("first_view IS NOT NULL").selectExpr(
        "mid", "dt", "first_view.slot.*", "1 AS uv_ct"
    )
    return repair_is_new(union_by_name(views_df, visitors_df), first_visits_df)


def count_traffic(
    run: StreamRun,
    window_ms: int = 10 * SECOND_MS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> KeyedServingTable:
    """Count visitors, sessions, views and time on page per version, channel, area and corrected new-visitor flag."""
    marks = _build_traffic_marks(run, window_ms, disorder_ms)
    first_visits = get_first_visits_table(run, marks.name)
    window_sums = WindowSums(
        run, marks.name, window_ms, _AUDIENCE_COLUMNS, ["uv_ct", *_VIEW_METRICS]
    )

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        devices_df = first_visits.write(
            changed_df.filter("slot IS NULL").select("mid", "first_line"), batch_id
        )
        if batch_id:
            changed_df = union_by_name(
                changed_df,
                marks.read(
                    batch_id,
                    find_superseded_first_visits(first_visits, devices_df, batch_id),
                ),
            )
        keys = get_affected_keys(changed_df, batch_id, *marks.key)
        device_ids = get_affected_keys(devices_df, batch_id, "mid")
        window_sums.revise(
            lambda before: _compute_traffic_contributions(
                marks.read(before, keys), first_visits.read(before, device_ids)
            ),
            batch_id,
        )

    marks.follow(process_batch)
    return window_sums.table


def count_landings(
    run: StreamRun,
    window_ms: int = 5 * SECOND_MS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> KeyedServingTable:
    """Count daily unique devices on the home and product pages, in the window of their first view of each."""
    views_df = applog.parse_page_views(run.inputs.log_stream(), "page_id").filter(
        "page_id IN ('home', 'good_detail')"
    )
    first_views = first_of_day(
        run, "home_detail_window", views_df, ["mid", "page_id"], "ts", disorder_ms
    )
    return count_firsts(
        run,
        first_views,
        window_ms,
        home_uv_ct="page_id = 'home'",
        good_detail_uv_ct="page_id <> 'home'",
    )


def _expand_user_days(user_days_df: DataFrame, offset_days: int) -> DataFrame:
    """Expand each user's dates to the range from `dt` to `dt + offset_days`, inclusive, and deduplicate."""
    return user_days_df.selectExpr(
        "uid", f"explode(sequence(dt, date_add(dt, {offset_days}))) AS dt"
    ).distinct()


def count_logins(
    run: StreamRun, window_ms: int = SECOND_MS, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> KeyedServingTable:
    """Count daily unique users and returning users in the window of their first login of the day.

    A returning user last logged in eight or more days earlier. Detecting one requires only a week of login state and
    the user's first login date, regardless of how long the history is.
    """
    logins_df = applog.parse_page_views(
        run.inputs.log_stream(), "uid", "last_page_id"
    ).filter(applog.is_login())
    marks = first_of_day(run, "login_window", logins_df, ["uid"], "ts", disorder_ms)
    first_logins = run.table(
        "state/login_window_debut",
        StructType.fromDDL("uid string, debut date"),
        merge=lambda df: df.groupBy("uid").agg(F.min("debut").alias("debut")),
        shard=shard_by_key("uid"),
    )
    count_conditions = {
        "uu_ct": "true",
        "back_ct": f"debut < dt AND (datediff(dt, previous) < {RETURN_DAYS}) IS NOT TRUE",
    }
    window_sums = WindowSums(run, marks.name, window_ms, [], list(count_conditions))

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        updates_df = first_logins.write(
            changed_df.selectExpr("uid", "dt AS debut"), batch_id
        )
        user_ids = get_affected_keys(updates_df, batch_id, "uid")
        # A late login can invalidate a return in the following week, or turn the previous first login into a return.
        superseded_df = (
            first_logins.read(batch_id, user_ids)
            .withColumnRenamed("debut", "dt")
            .join(updates_df, "uid")
            .filter("debut < dt")
        )
        affected_df = union_by_name(
            _expand_user_days(changed_df, RETURN_DAYS - 1),
            superseded_df.select("uid", "dt"),
        )
        lookback_keys = get_affected_keys(
            _expand_user_days(affected_df, 1 - RETURN_DAYS), batch_id, "uid", "dt"
        )

        def compute_contributions(before: int) -> DataFrame:
            previous_login_expr = (
                "lag(dt) OVER (PARTITION BY uid ORDER BY dt) AS previous"
            )
            history_df = marks.read(before, lookback_keys).selectExpr(
                "*", previous_login_expr
            )
            affected_logins_df = history_df.join(
                affected_df, ["uid", "dt"], "semi"
            ).join(first_logins.read(before, user_ids), "uid")
            return first_shares(affected_logins_df, window_ms, count_conditions)

        window_sums.revise(compute_contributions, batch_id)

    marks.follow(process_batch)
    return window_sums.table


def count_keywords(
    run: StreamRun, window_ms: int = 3 * DAY_MS, disorder_ms: int = 5 * SECOND_MS
) -> KeyedServingTable:
    """Count keywords in search queries. Identical queries are aggregated first to reduce tokenization work."""
    log_df = applog.prefilter_by_keyword(run.inputs.log_stream(), "keyword")
    views_df = applog.parse_page_views(log_df, "last_page_id", "item", "item_type")
    searches_df = views_df.filter(
        "last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL"
    )
    events_df = run.timed(
        "keyword_window",
        searches_df.selectExpr("ts", "item", "1 AS searches"),
        "ts",
        disorder_ms,
    )
    query_counts = Marks(
        run,
        "keyword_window",
        events_df,
        Tumble(window_ms, ["item"], {"searches": total}),
    )

    def compute_contributions(marks_df: DataFrame) -> DataFrame:
        tokenized_df = with_words(
            marks_df,
            "item",
            run.inputs.master().words("dictionary_word"),
            key=["window_ms", "item"],
        )
        # A plain explode would make Spark tokenize every query twice, once just to check for an empty result.
        return tokenized_df.selectExpr(
            "window_ms", "searches AS keyword_count", "explode_outer(words) AS keyword"
        ).dropna()

    return WindowSums(
        run, query_counts.name, window_ms, ["keyword"], ["keyword_count"]
    ).follow(query_counts, compute_contributions)
