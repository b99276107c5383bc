"""Order line facts and their cancellation and payment events."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import MINUTE_MS, SECOND_MS, day_of
from cartload.operators.joins import decode_codes
from cartload.operators.latest import last_per_key
from cartload.operators.nearby import IntervalJoinSpec
from cartload.plans.retail import codes
from cartload.plans.retail.facts import AMOUNT_COLUMNS, with_line_amounts
from cartload.sources.feed import CHANGE_ORDER, ChangeFeed, is_transition
from cartload.sources.stream_table import StreamTable
from cartload.streaming.matching import upsert_matches, build_version_expr
from cartload.streaming.publishing import UpsertLog, publish
from cartload.streaming.run import StreamRun

# The rows of one order are written in one transaction and captured within this time of each other.
TRANSACTION_WINDOW_MS = 10 * SECOND_MS
# An order that is not paid within this time is cancelled.
PAYMENT_DEADLINE_MS = 30 * MINUTE_MS
CLOCK_SKEW_MS = 5 * SECOND_MS
MAX_OUT_OF_ORDER_MS = 5 * SECOND_MS

keep_latest_version = partial(last_per_key, keys=["id"], order=["version"])

_LINE_FACT_COLUMNS = (
    "id",
    "order_id",
    "user_id",
    "province_id",
    "sku_id",
    "sku_num",
    *AMOUNT_COLUMNS,
)


def extract_line_versions(feed: ChangeFeed) -> DataFrame:
    lines = with_line_amounts(feed.versions("order_detail")).withColumn(
        "date_id", day_of("create_time")
    )
    return lines.select(
        "id", "order_id", "sku_id", "date_id", "sku_num", *AMOUNT_COLUMNS, *CHANGE_ORDER
    )


def build_order_partner(
    orders: DataFrame, within_ms: int = TRANSACTION_WINDOW_MS
) -> IntervalJoinSpec:
    """Build the interval join spec `parent`, which supplies the user and province from order versions."""
    order_versions = orders.selectExpr(
        "id AS order_id", "user_id", "province_id", *CHANGE_ORDER
    )
    return IntervalJoinSpec(
        "parent", order_versions, ["order_id"], within_ms, within_ms
    )


def keep_order_lines(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> StreamTable:
    """Upsert one fact per line: the latest version captured with its order, enriched with its activity and coupon."""
    feed = run.inputs.shop_stream()

    def build_promotion_spec(name: str, *columns: str) -> IntervalJoinSpec:
        promotions = feed.versions(f"order_detail_{name}").selectExpr(
            "order_detail_id AS id", *columns, *CHANGE_ORDER
        )
        return IntervalJoinSpec(
            name,
            promotions,
            ["id"],
            TRANSACTION_WINDOW_MS,
            TRANSACTION_WINDOW_MS,
            optional=True,
        )

    def build_facts(matches: DataFrame) -> DataFrame:
        return matches.selectExpr(
            "*",
            "parent.user_id",
            "parent.province_id",
            "activity.activity_id",
            "activity.activity_rule_id",
            "coupon.coupon_id",
            build_version_expr("parent", "activity", "coupon"),
        ).drop("parent", "activity", "coupon")

    join_specs = [
        build_order_partner(feed.versions("order_info")),
        build_promotion_spec("activity", "activity_id", "activity_rule_id"),
        build_promotion_spec("coupon", "coupon_id"),
    ]
    return upsert_matches(
        run,
        "order_line",
        extract_line_versions(feed),
        join_specs,
        build_facts,
        keep_latest_version,
        disorder_ms,
    )


@dataclass(frozen=True)
class LineOutcomes:
    """Order line facts joined to their order's cancellation or payment `event`.

    A line's newer version can fall outside the join interval of the event that an older version matched. Unmatched
    lines are therefore also stored, with a null event, which retracts the older match.
    """

    table: StreamTable

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("event IS NOT NULL")
            .select(*_LINE_FACT_COLUMNS, "event.*")
        )

    def publish(self, run: StreamRun, topic: str) -> UpsertLog:
        return publish(
            run,
            f"{topic}_log",
            self.table.stream(),
            topic=F.lit(topic),
            key="id",
            version=["version"],
            fields=[*_LINE_FACT_COLUMNS, "event"],
            is_deleted=F.isnull("event"),
        )


def _track_line_outcomes(
    run: StreamRun,
    name: str,
    events: DataFrame,
    before_ms: int,
    after_ms: int,
    disorder_ms: int,
) -> LineOutcomes:
    lines = (
        keep_order_lines(run, disorder_ms)
        .stream()
        .select(*_LINE_FACT_COLUMNS, "ts_ms", "version")
    )
    event_spec = IntervalJoinSpec(
        "event", events, ["order_id"], before_ms, after_ms, optional=True
    )

    def build_outcomes(matches: DataFrame) -> DataFrame:
        return matches.selectExpr(
            *_LINE_FACT_COLUMNS, "event", build_version_expr("event", anchor="version")
        )

    # A line fact is written only after the last row of its transaction arrives, so it lags its own event time.
    lateness_ms = disorder_ms + TRANSACTION_WINDOW_MS
    return LineOutcomes(
        upsert_matches(
            run,
            name,
            lines,
            [event_spec],
            build_outcomes,
            keep_latest_version,
            lateness_ms,
        )
    )


def keep_cancelled_lines(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> LineOutcomes:
    """Upsert the lines of orders that went from placed to cancelled within the payment deadline plus clock skew."""
    orders = run.inputs.shop_stream().versions("order_info").filter("op = 'u'")
    cancellations = orders.filter(
        is_transition(
            "order_status", to=codes.ORDER_CANCELLED, origin=codes.ORDER_PLACED
        )
    ).select(
        F.col("id").alias("order_id"),
        F.unix_millis("operate_time").alias("cancel_time"),
        day_of("operate_time").alias("date_id"),
        *CHANGE_ORDER,
    )
    within_ms = PAYMENT_DEADLINE_MS + CLOCK_SKEW_MS
    return _track_line_outcomes(
        run, "cancelled_line", cancellations, within_ms, within_ms, disorder_ms
    )


def keep_paid_lines(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> LineOutcomes:
    """Upsert the lines of orders paid within the deadline, skipping payments whose type is unknown on arrival."""
    updates = run.inputs.shop_stream().versions("payment_info").filter("op = 'u'")
    successes = updates.filter(
        F.col("payment_status") == codes.PAYMENT_SUCCEEDED
    ).selectExpr(
        "order_id",
        "payment_type",
        "unix_millis(callback_time) AS callback_time",
        *CHANGE_ORDER,
    )

    def decode_payment_type(batch: DataFrame) -> DataFrame:
        return decode_codes(
            batch, run.inputs.master().shop_codes(), "payment_type", how="inner"
        )

    payments = run.table("successful_payment", decode_payment_type(successes).schema)
    run.each_batch(
        "successful_payment",
        successes,
        lambda batch, batch_id: payments.write(decode_payment_type(batch), batch_id),
    )
    return _track_line_outcomes(
        run,
        "paid_line",
        payments.stream(),
        CLOCK_SKEW_MS,
        PAYMENT_DEADLINE_MS,
        disorder_ms,
    )


def publish_paid_lines(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> UpsertLog:
    """Maintain the paid lines table and publish it as an upsert log, with tombstones for retracted lines."""
    return keep_paid_lines(run, disorder_ms).publish(run, "paid_line")


def publish_cancelled_lines(
    run: StreamRun, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> UpsertLog:
    """Maintain the cancelled lines table and publish it as an upsert log, with tombstones for retracted lines."""
    return keep_cancelled_lines(run, disorder_ms).publish(run, "cancelled_line")
