"""Build one portrait (combined profile) per user by interval-joining base labels, page views and order scores."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import HOUR_MS, day_of_millis
from cartload.operators.joins import enrich, union_by_name
from cartload.operators.latest import last_per_key
from cartload.operators.nearby import IntervalJoinSpec, attach_matches
from cartload.session import run_concurrently
from cartload.sources.master import MasterData
from cartload.sources.storage import cached
from cartload.sources.stream_table import shard_by_day, shard_by_key, get_affected_keys
from cartload.streaming.labels.activity import DEVICE_ATTRIBUTES, record_view_signals
from cartload.streaming.labels.base import BODY_MEASUREMENT_COLUMNS, keep_base_labels
from cartload.streaming.labels.scores import (
    AGE_BANDS,
    SIGNAL_WEIGHTS,
    Weights,
    score_device_and_search,
    keep_order_scores,
)
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import UpsertTable

LABEL_JOIN_WINDOW_MS = 6 * HOUR_MS


def _get_latest_matched_purchases(
    labels_df: DataFrame, purchases_df: DataFrame, views_df: DataFrame
) -> DataFrame:
    """Return each user's latest purchase within the join window of both their base label and a page view.

    The latest matching view is attached as `view`.
    """
    label_fields = ", ".join(
        (
            "gender",
            "birthday",
            "age",
            "decade",
            "zodiac_sign",
            *BODY_MEASUREMENT_COLUMNS,
        )
    )
    users_df = labels_df.selectExpr(
        "uid", "ts_ms AS labelled_ms", f"struct({label_fields}) AS base_label"
    )
    candidates_df = enrich(purchases_df, users_df, "uid", "inner").filter(
        f"abs(ts_ms - labelled_ms) <= {LABEL_JOIN_WINDOW_MS}"
    )
    # Views more than two join windows from the label cannot match, so drop them to keep the interval join small.
    nearby_views_df = enrich(views_df, users_df, "uid", "inner").filter(
        f"abs(ts_ms - labelled_ms) <= {2 * LABEL_JOIN_WINDOW_MS}"
    )
    view_events_df = nearby_views_df.selectExpr(
        "uid", "ts_ms", "log_id AS change_id", *DEVICE_ATTRIBUTES
    )
    matched_df = attach_matches(
        candidates_df,
        [
            IntervalJoinSpec(
                "view",
                view_events_df,
                ["uid"],
                LABEL_JOIN_WINDOW_MS,
                LABEL_JOIN_WINDOW_MS,
            )
        ],
    )
    return last_per_key(matched_df, ["uid"], ["ts_ms", "detail_id"])


def _with_last_search(purchases_df: DataFrame, views_df: DataFrame) -> DataFrame:
    searches_df = views_df.filter("search_item IS NOT NULL").select(
        "uid", "ts_ms", "log_id", "search_item"
    )
    # Add a null search per user to allow an inner join, whose partitions can be split on the search side.
    candidates_df = union_by_name(
        searches_df, views_df.select("uid").distinct()
    ).withColumnRenamed("ts_ms", "searched_ms")
    eligible_df = enrich(candidates_df, purchases_df, "uid", "inner").filter(
        f"(searched_ms <= ts_ms + {LABEL_JOIN_WINDOW_MS}) IS NOT FALSE"
    )
    return last_per_key(eligible_df, ["uid"], ["searched_ms", "log_id"])


def build_portraits(
    labels_df: DataFrame,
    purchases_df: DataFrame,
    views_df: DataFrame,
    master_data: MasterData,
    weights: Weights = SIGNAL_WEIGHTS,
) -> DataFrame:
    """Build a nested portrait record per user.

    The inferred age band has the highest positive total score across all six signals. Ties go to the younger band.
    """
    signals_df = _with_last_search(
        _get_latest_matched_purchases(labels_df, purchases_df, views_df), views_df
    ).withColumn("judge_os", F.col("view.os"))
    band_total_exprs = (
        " + ".join(f"{signal}_scores[{band}]" for signal in SIGNAL_WEIGHTS)
        for band in range(len(AGE_BANDS))
    )
    scored_df = score_device_and_search(signals_df, master_data, weights).selectExpr(
        "*",
        f"CAST(array({', '.join(band_total_exprs)}) AS array<decimal(6,3)>) AS band_scores",
    )
    max_score = F.array_max("band_scores")
    age_band = F.when(
        max_score > 0,
        F.get(F.lit(list(AGE_BANDS)), F.array_position("band_scores", max_score) - 1),
    )
    return scored_df.withColumns(
        {"ds": day_of_millis("ts_ms"), "age_band": age_band}
    ).selectExpr(
        "uid",
        "ds",
        "base_label",
        "struct(view.ts_ms, view.ch, search_item, interest) AS log_label",
        "struct(judge_os, view.md, view.ba) AS device_label",
        "struct(band_scores, age_band) AS calculated_label",
        "struct(detail_id, sku_id, ts_ms, slot, tier, brand, category) AS last_purchase",
    )


@dataclass(frozen=True)
class PortraitTable:
    """Current user portraits. If a user's labels no longer yield a portrait, a tombstone replaces the previous one."""

    table: UpsertTable

    def read(self) -> DataFrame:
        return self.table.read().filter("last_purchase IS NOT NULL")


def keep_portraits(
    run: StreamRun, as_of: date, weights: Weights = SIGNAL_WEIGHTS
) -> PortraitTable:
    """Stream the three upstream label tables and rebuild the JSON portrait of each user updated in any of them."""
    jobs = {
        "label": partial(keep_base_labels, run, as_of),
        "purchase": partial(keep_order_scores, run, weights),
        "view": partial(record_view_signals, run),
    }
    upstream_tables = run_concurrently(run.spark, jobs)
    streams = {name: table.stream() for name, table in upstream_tables.items()}
    template_df = build_portraits(*streams.values(), run.inputs.master(), weights)
    portrait_table = UpsertTable(
        run, "portrait", template_df, ["uid"], file_format="json"
    )
    # Purchases and searches of any age can affect a portrait, so shard them by user. Other views are looked up by day.
    purchase_key_schema = streams["purchase"].select("uid", "detail_id").schema
    purchase_table = run.table(
        "state/portrait_purchase", purchase_key_schema, shard=shard_by_key("uid")
    )
    search_table = run.table(
        "state/portrait_search", streams["view"].schema, shard=shard_by_key("uid")
    )

    def upsert_portraits(batch_df: DataFrame, batch_id: int) -> None:
        purchase_table.write(
            batch_df.filter("purchase IS NOT NULL").select("purchase.*"), batch_id
        )
        search_table.write(
            batch_df.filter("view.search_item IS NOT NULL").select("view.*"), batch_id
        )
        user_keys = get_affected_keys(batch_df, batch_id, "uid")
        with cached(upstream_tables["label"].read(among=user_keys)) as labels_df:
            shard_bounds = (
                shard_by_day(
                    day_of_millis(F.col("ts_ms") + sign * 2 * LABEL_JOIN_WINDOW_MS)
                )
                for sign in (-1, 1)
            )
            nearby_views_df = upstream_tables["view"].read(
                among=user_keys,
                shards=labels_df.select(F.explode(F.sequence(*shard_bounds))),
            )
            views_df = union_by_name(
                nearby_views_df.filter("search_item IS NULL"),
                search_table.read(batch_id + 1, user_keys),
            )
            line_keys = get_affected_keys(
                purchase_table.read(batch_id + 1, user_keys), batch_id, "detail_id"
            )
            portraits_df = build_portraits(
                labels_df,
                upstream_tables["purchase"].read(among=line_keys),
                views_df,
                run.inputs.master(),
                weights,
            )
            portrait_table.write(
                labels_df.select("uid").join(portraits_df, "uid", "left"), batch_id
            )

    updates_df = union_by_name(
        *(
            stream_df.selectExpr("uid", f"struct(*) AS {name}")
            for name, stream_df in streams.items()
        )
    )
    run.each_batch("portrait", updates_df, upsert_portraits)
    return PortraitTable(portrait_table)
