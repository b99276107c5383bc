"""Refund requests and completed refunds, each confirmed by a matching order status change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import SECOND_MS, day_of
from cartload.operators.joins import decode_codes
from cartload.operators.nearby import IntervalJoinSpec
from cartload.plans.retail import codes
from cartload.sources.feed import CHANGE_ORDER, is_transition
from cartload.sources.stream_table import StreamTable
from cartload.streaming.matching import upsert_matches, build_version_expr
from cartload.streaming.run import StreamRun
from cartload.streaming.trade.orders import (
    MAX_OUT_OF_ORDER_MS,
    keep_latest_version,
    build_order_partner,
)

# The payment, the request and the order are all updated within this time when a refund completes.
SETTLEMENT_WINDOW_MS = 5 * SECOND_MS


def keep_refund_requests(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> StreamTable:
    """Upsert refund requests that have a known type and reason and match an order transition to 'refund requested'."""
    feed = run.inputs.shop_stream()
    requests = (
        feed.versions("order_refund_info")
        .withColumn("date_id", day_of("create_time"))
        .withColumnRenamed("refund_reason_type", "refund_reason")
        .drop("refund_status", "create_time", "op", "before_row")
    )
    order_spec = build_order_partner(
        feed.versions("order_info").filter(
            is_transition("order_status", to=codes.ORDER_REFUND_REQUESTED)
        )
    )

    def build_facts(matches: DataFrame) -> DataFrame:
        decoded = decode_codes(
            matches,
            run.inputs.master().shop_codes(),
            "refund_type",
            "refund_reason",
            how="inner",
        )
        return decoded.selectExpr(
            "*", "parent.province_id", build_version_expr("parent")
        ).drop("parent")

    return upsert_matches(
        run,
        "refund_request",
        requests,
        [order_spec],
        build_facts,
        keep_latest_version,
        disorder_ms,
    )


def keep_completed_refunds(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> StreamTable:
    """Upsert successful refund payments that have a known type and match a completed request and a refunded order."""
    feed = run.inputs.shop_stream()

    def get_transitions(table: str, column: str, status: str) -> DataFrame:
        return (
            feed.versions(table)
            .filter("op = 'u'")
            .filter(is_transition(column, status))
        )

    payments = get_transitions(
        "refund_payment", "refund_status", codes.PAYMENT_SUCCEEDED
    ).select(
        "id",
        "order_id",
        "sku_id",
        "payment_type",
        day_of("callback_time").alias("date_id"),
        F.unix_millis("callback_time").alias("callback_time"),
        F.col("total_amount").alias("refund_amount"),
        *CHANGE_ORDER,
    )
    join_keys = ["order_id", "sku_id"]
    requests = get_transitions(
        "order_refund_info", "refund_status", codes.REFUND_COMPLETE
    ).select(*join_keys, "refund_num", *CHANGE_ORDER)
    join_specs = [
        IntervalJoinSpec(
            "request", requests, join_keys, SETTLEMENT_WINDOW_MS, SETTLEMENT_WINDOW_MS
        ),
        build_order_partner(
            get_transitions("order_info", "order_status", codes.ORDER_REFUNDED),
            SETTLEMENT_WINDOW_MS,
        ),
    ]

    def build_facts(matches: DataFrame) -> DataFrame:
        decoded = decode_codes(
            matches, run.inputs.master().shop_codes(), "payment_type", how="inner"
        )
        joined_cols = (
            "request.refund_num",
            "parent.user_id",
            "parent.province_id",
            build_version_expr("request", "parent"),
        )
        return decoded.selectExpr("*", *joined_cols).drop("request", "parent")

    return upsert_matches(
        run,
        "completed_refund",
        payments,
        join_specs,
        build_facts,
        keep_latest_version,
        disorder_ms,
    )
