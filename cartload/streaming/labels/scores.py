"""Score six age bands using six weighted user signals.

Affinities are stored in the `age_affinity` lookup table under keys such as 'device:iOS' or 'slot:18', so analysts can
tune them while the jobs run. A signal's scores are its affinities multiplied by its weight.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import DAY_MS, MINUTE_MS, hour_of_millis
from cartload.functions.columns import first_match
from cartload.operators.joins import enrich
from cartload.operators.latest import first_per_key
from cartload.operators.nearby import IntervalJoinSpec
from cartload.plans.retail.dimensions import build_catalogue, build_category_hierarchy
from cartload.sources.feed import CHANGE_ORDER
from cartload.sources.master import MasterData
from cartload.sources.storage import cached
from cartload.sources.stream_table import StreamTable, shard_by_key
from cartload.streaming.advancing import aggregate_with_ttl
from cartload.streaming.labels.activity import extract_view_signals
from cartload.streaming.labels.base import MAX_OUT_OF_ORDER_MS
from cartload.streaming.matching import (
    foreach_matched_batch,
    build_match_template,
    build_version_expr,
)
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import UpsertTable

Weights = Mapping[str, Decimal]

AGE_BANDS = ("18-24", "25-29", "30-34", "35-39", "40-49", "50+")
SIGNAL_WEIGHTS = {
    "device": Decimal("0.10"),
    "search": Decimal("0.15"),
    "slot": Decimal("0.10"),
    "tier": Decimal("0.15"),
    "brand": Decimal("0.20"),
    "category": Decimal("0.30"),
}
# Start hour of each time-of-day slot, and minimum order total of each spending tier.
TIME_SLOT_START_HOURS = (0, 6, 9, 12, 14, 18, 22)
TIER_THRESHOLDS = {"high": 4000, "middle": 1000}
ORDER_JOIN_WINDOW_MS = 2 * MINUTE_MS


def _with_scores(
    df: DataFrame,
    master_data: MasterData,
    signal: str,
    value_col: str,
    weights: Weights,
    fallback: str | None = None,
) -> DataFrame:
    """Add `<signal>_scores` by looking up `value_col`. Unmatched values use the affinities of `fallback`, or zeros."""
    weighted_exprs = (
        f"coalesce(band{band} * {weights[signal]}, 0)"
        for band in range(1, len(AGE_BANDS) + 1)
    )
    affinities_df = master_data.table(
        "age_affinity",
        "id",
        f"CAST(array({', '.join(weighted_exprs)}) AS array<decimal(6,3)>) AS scores",
    )
    lookup_keys = {"_own": f"concat('{signal}:', {value_col})"}
    if fallback:
        lookup_keys["_unlisted"] = (
            f"if({value_col} IS NULL, NULL, '{signal}:{fallback}')"
        )
    scored_df = df
    for score_col, key_sql in lookup_keys.items():
        scored_df = scored_df.join(
            affinities_df.toDF(f"{score_col}_name", score_col),
            F.expr(f"{key_sql} = {score_col}_name"),
            "left",
        )
    zeros_sql = f"array_repeat(CAST(0 AS decimal(6,3)), {len(AGE_BANDS)})"
    return scored_df.selectExpr(
        *df.columns,
        f"coalesce({', '.join(lookup_keys)}, {zeros_sql}) AS {signal}_scores",
    )


def _map_search_terms_to_interests(master_data: MasterData) -> DataFrame:
    """Build a lookup from search term to interest, for terms that match a leaf category name."""
    interests_df = master_data.table(
        "category_compare_dic", "category_name AS category1_name", "search_category"
    )
    grouped_by_term = (
        build_category_hierarchy(master_data)
        .join(interests_df, "category1_name")
        .groupBy(F.col("category3_name").alias("search_item"))
    )
    return master_data.broadcast_if_small(
        grouped_by_term.agg(F.min("search_category").alias("interest"))
    )


def score_device_and_search(
    users_df: DataFrame, master_data: MasterData, weights: Weights = SIGNAL_WEIGHTS
) -> DataFrame:
    """Score each row's `judge_os` and the `interest` mapped from its `search_item`."""
    enriched_df = users_df.join(
        _map_search_terms_to_interests(master_data), "search_item", "left"
    ).select(*users_df.columns, "interest")
    device_scored_df = _with_scores(
        enriched_df, master_data, "device", "judge_os", weights
    )
    return _with_scores(device_scored_df, master_data, "search", "interest", weights)


def keep_device_search_scores(
    run: StreamRun, weights: Weights = SIGNAL_WEIGHTS, memory_ms: int = 30 * DAY_MS
) -> UpsertTable:
    """Upsert each user's scores for their latest operating system and search term.

    In live mode, a view expires from state `memory_ms` after it arrives.
    """
    latest_df = aggregate_with_ttl(
        extract_view_signals(run.inputs.log_stream()),
        ["uid"],
        memory_ms if run.live else None,
        F.expr("max(struct(ts_ms, log_id, os)) AS view"),
        F.expr(
            "max(if(search_item IS NULL, NULL, struct(ts_ms, log_id, search_item))) AS search"
        ),
    ).selectExpr("uid", "view.ts_ms AS ts", "view.os AS judge_os", "search.search_item")

    def score_users(users_df: DataFrame) -> DataFrame:
        return score_device_and_search(users_df, run.inputs.master(), weights)

    table = UpsertTable(run, "device_search_score", score_users(latest_df), ["uid"])
    run.each_batch(
        "device_search_score",
        latest_df,
        lambda batch_df, batch_id: table.write(score_users(batch_df), batch_id),
        "update",
    )
    return table


def score_order_lines(
    lines_df: DataFrame,
    sku_info_df: DataFrame,
    master_data: MasterData,
    weights: Weights = SIGNAL_WEIGHTS,
) -> DataFrame:
    """Score order lines by the order's `create_time` and `total_amount`, and the SKU's brand and top-level category."""
    hour = hour_of_millis(F.unix_millis("create_time"))
    amount = F.col("total_amount")
    slot = first_match(
        (hour >= start_hour, start_hour)
        for start_hour in reversed(TIME_SLOT_START_HOURS)
    )
    tier = first_match(
        [
            *(
                (amount >= threshold, tier)
                for tier, threshold in TIER_THRESHOLDS.items()
            ),
            (amount.isNotNull(), "low"),
        ]
    )
    skus_df = build_catalogue(sku_info_df, master_data).selectExpr(
        "sku_id", "tm_name AS brand", "category1_name AS category"
    )
    scored_df = enrich(
        lines_df.withColumns({"slot": slot, "tier": tier}), skus_df, "sku_id"
    )
    for signal, fallback in {
        "slot": None,
        "tier": None,
        "brand": "other",
        "category": "other",
    }.items():
        scored_df = _with_scores(
            scored_df, master_data, signal, signal, weights, fallback
        )
    return scored_df


def keep_order_scores(
    run: StreamRun,
    weights: Weights = SIGNAL_WEIGHTS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> StreamTable:
    """Score each order line's earliest version that matches its order. Only an even earlier version replaces it."""
    feed = run.inputs.shop_stream()
    lines_df = feed.versions("order_detail").selectExpr(
        "id AS detail_id", "order_id", "sku_id", *CHANGE_ORDER
    )
    orders_df = feed.versions("order_info").selectExpr(
        "id AS order_id", "user_id AS uid", "create_time", "total_amount", *CHANGE_ORDER
    )
    join_specs = [
        IntervalJoinSpec(
            "parent",
            orders_df,
            ["order_id"],
            ORDER_JOIN_WINDOW_MS,
            ORDER_JOIN_WINDOW_MS,
            pick="first",
        )
    ]

    def score_matches(matched_df: DataFrame) -> DataFrame:
        signals_df = matched_df.selectExpr(
            "detail_id", "sku_id", build_version_expr("parent"), "parent.*"
        )
        return score_order_lines(
            signals_df, run.inputs.read("sku_info"), run.inputs.master(), weights
        )

    get_earliest_versions = partial(
        first_per_key, keys=["detail_id"], order=["version"]
    )
    table = run.table(
        "order_score",
        score_matches(build_match_template(lines_df, join_specs)).schema,
        get_earliest_versions,
        shard=shard_by_key("detail_id"),
    )

    def upsert_scores(matched_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.write(score_matches(matched_df), batch_id)
            return
        with cached(get_earliest_versions(score_matches(matched_df))) as candidates_df:
            existing_df = table.read(batch_id, among=candidates_df.select("detail_id"))
            joined_df = candidates_df.join(
                existing_df.selectExpr("detail_id", "version AS emitted"),
                "detail_id",
                "left",
            )
            table.write(
                joined_df.filter("emitted IS NULL OR version < emitted"),
                batch_id,
                is_merged=True,
            )

    foreach_matched_batch(
        run, "order_score", lines_df, join_specs, upsert_scores, disorder_ms
    )
    return table
