"""Load the initial snapshot of a change feed and detect when it is complete."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartload.functions.clock import SECOND_MS, parse_compact_clock
from cartload.operators.joins import enrich, union_by_name
from cartload.sources.stream_table import StreamTable, shard_by_key, get_affected_keys
from cartload.streaming.lookback import foreach_deduplicated_batch
from cartload.streaming.run import StreamRun
from cartload.streaming.tables import UpsertTable

IDLE_TIMEOUT_MS = 15 * SECOND_MS
# Registration messages have no position fix, so they are assigned this sentinel date.
REGISTRATION_DAY = "99991231"

_IS_SNAPSHOT = "(op = 'r' OR source_snapshot <=> 'true')"
_FINAL_STATUS_EXPRS = (f"{2**53}L AS revision", "true AS is_certain")


def detect_snapshot_completions(
    positions_df: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Return when each table's snapshot completed: at its first live change, or once it has been idle for `idle_ms`.

    `positions_df` has (source_table, ts_ms, change_id, is_snapshot). An idle gap cannot fit inside a time bucket of
    `idle_ms`, so only each bucket's first and last rows are compared and no task has to sort a whole table.
    """
    buckets_df = (
        positions_df.where("is_snapshot")
        .groupBy("source_table", F.floor(F.col("ts_ms") / idle_ms))
        .agg(
            F.expr("min(struct(ts_ms, change_id)) AS opening"),
            F.expr(f"max(ts_ms) + {idle_ms} AS deadline_ms"),
            F.expr("count(DISTINCT change_id) AS changes"),
        )
        .selectExpr(
            "*",
            "lead(opening.ts_ms) OVER (PARTITION BY source_table ORDER BY opening) AS resumed_ms",
        )
    )
    snapshots_df = buckets_df.groupBy("source_table").agg(
        F.expr("sum(changes) AS snapshot_rows"),
        F.expr("min(opening) AS opening"),
        F.expr("min(if(resumed_ms < deadline_ms, NULL, deadline_ms)) AS idle_at_ms"),
    )
    first_live_df = (
        enrich(
            positions_df.where("NOT is_snapshot"), snapshots_df, "source_table", "inner"
        )
        .where("struct(ts_ms, change_id) > opening AND ts_ms < idle_at_ms")
        .groupBy("source_table")
        .agg(F.min("ts_ms").alias("live_at_ms"))
    )
    return snapshots_df.join(first_live_df, "source_table", "left").selectExpr(
        "source_table",
        "snapshot_rows",
        "coalesce(live_at_ms, idle_at_ms) AS completed_ms",
        "if(live_at_ms IS NULL, 'idle', 'live') AS reason",
    )


def emit_completions_once(statuses_df: DataFrame, timeout_ms: int | None) -> DataFrame:
    """Emit one completion event per table from a stream of status updates.

    A status with `is_certain` set is emitted immediately. Any other is emitted after `timeout_ms` of processing time
    without an update, even if the whole feed is idle. Job downtime does not count towards the timeout.
    """
    output_columns = ["source_table", "completed_ms", "reason"]
    current_run_id = uuid.uuid4().hex

    def emit_completion(
        key: tuple, updates: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        already_emitted, completed_ms, reason, timer_run_id = (
            state.get if state.exists else (False, None, None, None)
        )
        if already_emitted:
            return
        should_emit = state.hasTimedOut and timer_run_id == current_run_id
        if not state.hasTimedOut:
            latest = pd.concat(updates).nlargest(1, "revision").iloc[0]
            should_emit = bool(latest.is_certain)
            completed_ms = int(latest.completed_ms)
            reason = latest.reason
        state.update((should_emit, completed_ms, reason, current_run_id))
        if should_emit:
            yield pd.DataFrame([(*key, completed_ms, reason)], columns=output_columns)
        elif timeout_ms is not None:
            state.setTimeoutDuration(timeout_ms)

    return statuses_df.groupBy("source_table").applyInPandasWithState(
        emit_completion,
        statuses_df.select(*output_columns).schema,
        "was_announced boolean, completed_ms bigint, reason string, timer_start string",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


@dataclass(frozen=True)
class SnapshotLoad:
    """The snapshot `rows`, each table's exact `status`, and one completion event per table for downstream jobs."""

    rows: StreamTable
    status: UpsertTable
    announcements: StreamTable


def _load_snapshot(
    run: StreamRun,
    name: str,
    changes_df: DataFrame,
    snapshot_df: DataFrame,
    file_format: str,
    idle_ms: int,
    has_ended: bool,
) -> SnapshotLoad:
    positions_df = changes_df.selectExpr(
        "source_table", "ts_ms", "change_id", f"{_IS_SNAPSHOT} AS is_snapshot"
    )
    snapshot_table = run.table(name, snapshot_df.schema, file_format=file_format)
    position_table = run.table(
        f"state/{name}_position",
        positions_df.schema,
        shard=shard_by_key("source_table"),
    )
    status_table = UpsertTable(
        run,
        f"{name}_status",
        detect_snapshot_completions(positions_df),
        ["source_table"],
    )
    update_schema = (
        detect_snapshot_completions(positions_df)
        .selectExpr("*", *_FINAL_STATUS_EXPRS)
        .schema
    )
    small_state_run = run.with_small_state()
    update_table, final_update_table = (
        small_state_run.table(f"state/{name}_{suffix}", update_schema)
        for suffix in ("news", "last_news")
    )

    def update_statuses(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = position_table.write(batch_df, batch_id)
        # Live changes after completion cannot affect the completion time, so a steady-state feed recomputes nothing.
        affected_df = enrich(
            incoming_df, status_table.read(batch_id), "source_table"
        ).where("is_snapshot OR ts_ms <= completed_ms")
        if not affected_df.isEmpty():
            history_df = position_table.read(
                batch_id + 1, get_affected_keys(affected_df, batch_id, "source_table")
            )
            status_table.write(
                detect_snapshot_completions(history_df, idle_ms), batch_id
            )
        # A completion is certain once the feed's event time has reached it.
        is_certain = F.col("completed_ms") <= incoming_df.agg(F.max("ts_ms")).scalar()
        statuses_df = status_table.read(batch_id + 1).selectExpr(
            "*", f"{batch_id}L AS revision"
        )
        updated_df = statuses_df.join(
            affected_df.select("source_table").distinct(), "source_table", "semi"
        )
        update_table.write(
            union_by_name(statuses_df.where(is_certain), updated_df).withColumn(
                "is_certain", is_certain
            ),
            batch_id,
        )

    foreach_deduplicated_batch(
        run, name, snapshot_df, ["change_id"], snapshot_table.write
    )
    run.each_batch(f"{name}_status", positions_df, update_statuses)
    if has_ended:
        run.queries[f"{name}_status"].processAllAvailable()
        final_update_table.write(
            status_table.read().selectExpr("*", *_FINAL_STATUS_EXPRS), 0
        )
    completions_df = emit_completions_once(
        union_by_name(update_table.stream(), final_update_table.stream()),
        idle_ms if run.interval else None,
    )
    completion_table = run.table(
        f"{name}_announcement", completions_df.schema, file_format="json"
    )
    run.start(
        f"{name}_announcement",
        completions_df.writeStream.foreachBatch(completion_table.write),
        has_timers=True,
    )
    return SnapshotLoad(snapshot_table, status_table, completion_table)


def load_shop_snapshot(
    run: StreamRun, idle_ms: int = IDLE_TIMEOUT_MS, has_ended: bool = False
) -> SnapshotLoad:
    """Write the shop feed's snapshot records and report each source table's completion.

    Set `has_ended` when the feed will receive no more data, to avoid waiting for the idle timeout.
    """
    changes_df = run.inputs.shop_stream().changes().drop("image")
    return _load_snapshot(
        run,
        "shop_snapshot",
        changes_df,
        changes_df.where(_IS_SNAPSHOT),
        "parquet",
        idle_ms,
        has_ended,
    )


def flatten_vehicle_messages(messages_df: DataFrame) -> DataFrame:
    """Flatten the position `fix` struct and add its timestamp `ts` (0 if unparseable) and date `ds`."""
    ts = F.when(
        F.col("fix").isNotNull(),
        F.coalesce(parse_compact_clock("fix.date_time"), F.lit(0)),
    )
    day = f"""CASE WHEN registration IS NOT NULL THEN '{REGISTRATION_DAY}' WHEN fix IS NULL THEN NULL
                   WHEN length(fix.date_time) >= 8 THEN left(fix.date_time, 8) ELSE '' END"""
    return (
        messages_df.withColumns({"ts": ts, "ds": F.expr(day)})
        .select("*", "fix.*")
        .drop("fix")
    )


def load_vehicle_history(
    run: StreamRun, idle_ms: int = IDLE_TIMEOUT_MS, has_ended: bool = False
) -> SnapshotLoad:
    """Write the snapshot of vehicle messages as flat JSON records and report its completion."""
    messages_df = run.inputs.stream("vehicle_messages").withColumn(
        "change_id", F.col("message_id")
    )
    snapshot_df = flatten_vehicle_messages(
        messages_df.where("op = 'r'").drop("op", "source_snapshot")
    )
    changes_df = messages_df.withColumn("source_table", F.lit("vehicle_messages"))
    return _load_snapshot(
        run, "vehicle_history", changes_df, snapshot_df, "json", idle_ms, has_ended
    )
