"""Order amounts per SKU and window, with retractions for line versions superseded by a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import money_total
from cartload.functions.clock import SECOND_MS, day_of_millis, window_start
from cartload.operators.joins import enrich
from cartload.operators.nearby import IntervalJoinSpec
from cartload.plans.retail.facts import AMOUNT_COLUMNS
from cartload.sources.feed import CHANGE_ORDER
from cartload.sources.stream_table import shard_by_day, get_affected_keys
from cartload.streaming.matching import (
    foreach_matched_batch,
    build_match_template,
    upsert_matches,
)
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import KeyedServingTable
from cartload.streaming.trade.orders import (
    MAX_OUT_OF_ORDER_MS,
    TRANSACTION_WINDOW_MS,
    extract_line_versions,
    build_order_partner,
)
from cartload.streaming.windows import labelled

# A new version within this time corrects the previous one; anything later is a genuine change to the line.
CORRECTION_WINDOW_MS = 10 * SECOND_MS


def _stream_confirmed_versions(run: StreamRun, disorder_ms: int) -> DataFrame:
    """Stream the line versions that match a version of their order within the transaction window."""
    feed = run.inputs.shop_stream()
    lines = extract_line_versions(feed).select(
        "id", "order_id", "sku_id", *AMOUNT_COLUMNS, *CHANGE_ORDER
    )
    confirmed = upsert_matches(
        run,
        "order_line_version",
        lines,
        [build_order_partner(feed.versions("order_info"))],
        finish=lambda matches: matches.drop("order_id", "parent"),
        merge=lambda versions: versions.distinct(),
        disorder_ms=disorder_ms,
    )
    return confirmed.stream()


def build_signed_entries(versions: DataFrame, window_ms: int) -> DataFrame:
    """Emit each version's amounts in its own window, plus a negated retraction if its `newest` match supersedes it."""
    sign_expr = (
        "explode(if(newest > struct(ts_ms, change_id), array(1, -1), array(1))) AS sign"
    )
    entries = versions.withColumn(
        "window_ms", window_start("ts_ms", window_ms)
    ).selectExpr("*", sign_expr)
    signed_amounts = (
        f"if(sign < 0, -{name}, {name}) AS {name}" for name in AMOUNT_COLUMNS
    )
    return entries.selectExpr(
        "window_ms", "sku_id", "id", "change_id", "sign", *signed_amounts
    )


def aggregate_sku_totals(
    entries: DataFrame, sku_info: DataFrame, window_ms: int
) -> DataFrame:
    totals = entries.groupBy("window_ms", "sku_id").agg(
        *map(money_total, AMOUNT_COLUMNS)
    )
    id_cols = ("sku_id", "spu_id", "tm_id", "category3_id")
    return labelled(
        enrich(totals, sku_info.select(*id_cols), "sku_id").select(
            "window_ms", *id_cols, *AMOUNT_COLUMNS
        ),
        window_ms,
    )


def sum_sku_orders(
    run: StreamRun,
    window_ms: int = 10 * SECOND_MS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> KeyedServingTable:
    """Maintain a ledger of signed entries, and upsert each affected window and SKU's totals into the serving table."""
    versions = _stream_confirmed_versions(run, disorder_ms)
    join_specs = [
        IntervalJoinSpec(
            "newest",
            versions.select("id", *CHANGE_ORDER),
            ["id"],
            0,
            CORRECTION_WINDOW_MS,
        )
    ]
    template_df = build_signed_entries(
        build_match_template(versions, join_specs), window_ms
    )
    day_shard = shard_by_day(day_of_millis("window_ms"))
    ledger = run.table(
        "order_line_ledger",
        template_df.schema,
        merge=lambda entries: entries.distinct(),
        shard=day_shard,
    )

    def compute_totals(entries: DataFrame) -> DataFrame:
        return aggregate_sku_totals(entries, run.inputs.read("sku_info"), window_ms)

    serving_table = KeyedServingTable(
        run, "sku_order_window", compute_totals(template_df), ["stt", "sku_id"]
    )

    def update_totals(matches: DataFrame, batch_id: int) -> None:
        new_entries = ledger.write(build_signed_entries(matches, window_ms), batch_id)
        if (
            min_window_ms := new_entries.agg(F.min("window_ms")).first()[0]
        ) is not None:
            entries = ledger.read(
                batch_id + 1,
                get_affected_keys(new_entries, batch_id, "window_ms", "sku_id"),
            )
            serving_table.load(
                compute_totals(entries.filter(f"window_ms >= {min_window_ms}")),
                batch_id,
            )

    foreach_matched_batch(
        run,
        "sku_order_window",
        versions,
        join_specs,
        update_totals,
        disorder_ms + TRANSACTION_WINDOW_MS,
    )
    return serving_table
