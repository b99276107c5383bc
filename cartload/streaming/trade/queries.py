"""Predefined trade queries. Each runs its job over all input data in `data_dir` and returns the result.

Pass a `run` to use a persistent folder, smaller micro-batches or live mode instead of a scratch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.functions.columns import pick
from cartload.operators.joins import reconcile
from cartload.plans.retail import facts
from cartload.session import run_concurrently
from cartload.sources.messages import from_messages
from cartload.sources.warehouse import Warehouse
from cartload.streaming.run import StreamRun
from cartload.streaming.trade import carts, orders, refunds, sku_windows


def cart_add_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return add-to-cart facts with the quantity added."""
    return from_messages(
        carts.publish_cart_adds(run or StreamRun.scratch(spark, data_dir)).read(),
        carts.CART_ADD_FIELDS,
    )


def cart_user_window_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count users making their first cart add of the day, per 5-second window."""
    return carts.count_cart_users(run or StreamRun.scratch(spark, data_dir)).read()


def order_detail_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return one fact per order line, enriched with its order, activity and coupon."""
    return pick(
        orders.keep_order_lines(run or StreamRun.scratch(spark, data_dir)).read(),
        """id, order_id, user_id, province_id, sku_id, activity_id, activity_rule_id, coupon_id, date_id, sku_num,
        original_amount, activity_amount, coupon_amount, total_amount, ts_ms""",
    )


def order_cancel_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the lines of orders that went from placed to cancelled."""
    return pick(
        orders.keep_cancelled_lines(run or StreamRun.scratch(spark, data_dir)).read(),
        """id, order_id, user_id, sku_id, date_id, cancel_time, sku_num, original_amount, activity_amount,
        coupon_amount, total_amount, ts_ms""",
    )


def pay_success_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the lines of successfully paid orders with the payment type name."""
    return pick(
        orders.keep_paid_lines(run or StreamRun.scratch(spark, data_dir)).read(),
        """id AS order_detail_id, order_id, user_id, sku_id, payment_type, payment_type_name, callback_time, sku_num,
        original_amount, activity_amount, coupon_amount, total_amount AS payment_amount, ts_ms""",
    )


def payment_stream_reconciliation(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Reconcile the stored streaming and batch payment facts by order line.

    Differences are expected: the stream misses late payments and unknown payment types, and keeps deleted lines.
    """
    run = run or StreamRun.scratch(spark, data_dir)

    def build_batch_lines() -> DataFrame:
        lines = facts.build_payment_lines(run.inputs.shop(), run.inputs.master())
        return (
            Warehouse.scratch(spark)
            .replace("fact_payment_line", lines)
            .withColumnRenamed("id", "order_detail_id")
        )

    results = run_concurrently(
        spark,
        {
            "batch": build_batch_lines,
            "stream": lambda: pay_success_stream(spark, data_dir, run),
        },
    )
    reconciled = reconcile(results, ["order_detail_id"], ["payment_amount"])
    return reconciled.toDF(
        "order_detail_id", "batch_amount", "stream_amount", "outcome"
    )


def order_refund_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return refund requests with their order's province and the decoded refund type and reason."""
    return pick(
        refunds.keep_refund_requests(run or StreamRun.scratch(spark, data_dir)).read(),
        """id, user_id, order_id, sku_id, province_id, date_id, refund_type_name, refund_reason_name,
        refund_reason_txt, refund_num, refund_amount, ts_ms""",
    )


def refund_success_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return completed refund payments joined to their request and order."""
    return pick(
        refunds.keep_completed_refunds(
            run or StreamRun.scratch(spark, data_dir)
        ).read(),
        """id, user_id, order_id, sku_id, province_id, payment_type_name, date_id, callback_time, refund_num,
        refund_amount, ts_ms""",
    )


def sku_order_window_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Sum order amounts per SKU and 10-second window, excluding versions superseded by a correction."""
    return sku_windows.sum_sku_orders(run or StreamRun.scratch(spark, data_dir)).read()
