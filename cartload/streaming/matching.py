"""Interval joins of streams on a join key and an event-time range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import enrich, union_by_name
from cartload.operators.nearby import (
    IntervalJoinSpec,
    attach_matches,
    interval_join,
    build_join_candidates,
)
from cartload.sources.stream_table import MergeFunction, StreamTable
from cartload.streaming.lookback import LookbackStore
from cartload.streaming.run import BatchHandler, StreamRun, Transform

_ANCHOR = "anchor"


def _join_streams(
    run: StreamRun,
    name: str,
    anchors: DataFrame,
    join_specs: Sequence[IntervalJoinSpec],
    disorder_ms: int,
) -> DataFrame:
    df = run.timed(name, anchors, "ts_ms", disorder_ms)
    for spec in join_specs:
        candidates = run.watermarked(
            f"{name}_{spec.name}", build_join_candidates(anchors, spec), disorder_ms
        )
        df = interval_join(df, candidates, spec)
    return df.drop("event_time")


def _select_side(df: DataFrame, name: str) -> DataFrame:
    return df.filter(f"side = '{name}'").select(f"{name}.*")


def _rematch_anchors(
    new_rows: DataFrame,
    history: DataFrame | None,
    join_specs: Sequence[IntervalJoinSpec],
) -> DataFrame:
    """Match new anchor rows, and rematch stored anchors that share a join key with a new right-side row."""
    anchors, all_rows = _select_side(new_rows, _ANCHOR), new_rows
    if history is not None:
        all_rows = union_by_name(new_rows, history)
        for spec in join_specs:
            new_keys = _select_side(new_rows, spec.name).select(*spec.on).distinct()
            anchors = union_by_name(
                anchors,
                enrich(_select_side(history, _ANCHOR), new_keys, spec.on, "semi"),
            )
    return attach_matches(
        anchors,
        [replace(spec, rows=_select_side(all_rows, spec.name)) for spec in join_specs],
    )


def build_match_template(
    anchors: DataFrame, join_specs: Sequence[IntervalJoinSpec]
) -> DataFrame:
    """Return a DataFrame with the columns of the join result, for deriving a job's output schema."""
    return anchors.withColumns(
        {
            spec.name: F.lit(None).cast(spec.packed().schema[spec.name].dataType)
            for spec in join_specs
        }
    )


def foreach_matched_batch(
    run: StreamRun,
    name: str,
    anchors: DataFrame,
    join_specs: Sequence[IntervalJoinSpec],
    handler: BatchHandler,
    disorder_ms: int,
) -> None:
    """Interval-join `anchors` (the left side) to each spec and call `handler` as soon as all sides have arrived.

    An anchor may be emitted several times, in any order and with different matches, one of which is the best
    combination. A table that keeps each anchor's best match therefore converges to the batch join `attach_matches`.
    A live run uses watermarked stream-stream joins. Other runs apply `attach_matches` to each micro-batch and the
    stored rows in the surrounding time range, which needs no state store and does not materialize row pairs.
    """
    if run.live:
        run.each_batch(
            name, _join_streams(run, name, anchors, join_specs, disorder_ms), handler
        )
        return

    streams = {_ANCHOR: anchors} | {spec.name: spec.rows for spec in join_specs}
    tagged_stream = union_by_name(
        *(
            df.selectExpr(f"'{side}' AS side", "ts_ms", f"struct(*) AS {side}")
            for side, df in streams.items()
        )
    )
    lookback_store = LookbackStore(run, name, tagged_stream)
    # Double the range to cover two hops: from a new right-side row to its anchor, then to the anchor's other matches.
    lookback_ms = 2 * max(max(spec.before_ms, spec.after_ms) for spec in join_specs)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(
            _rematch_anchors(
                *lookback_store.add(batch, batch_id, lookback_ms), join_specs
            ),
            batch_id,
        )

    run.each_batch(name, tagged_stream, process_batch)


def upsert_matches(
    run: StreamRun,
    name: str,
    anchors: DataFrame,
    join_specs: Sequence[IntervalJoinSpec],
    finish: Transform,
    merge: MergeFunction,
    disorder_ms: int,
    file_format: str = "parquet",
) -> StreamTable:
    """Transform the interval join results with `finish` and upsert them into a keyed table."""
    table = run.table(
        name,
        finish(build_match_template(anchors, join_specs)).schema,
        merge,
        file_format=file_format,
    )
    foreach_matched_batch(
        run,
        name,
        anchors,
        join_specs,
        lambda matches, batch_id: table.write(finish(matches), batch_id),
        disorder_ms,
    )
    return table


def build_version_expr(
    *join_names: str, anchor: str = "array(ts_ms, change_id)"
) -> str:
    """Build the SQL expression for `version`, which orders matches by anchor and then by each named join side."""
    parts = [anchor, *(f"array({name}.ts_ms, {name}.change_id)" for name in join_names)]
    return f"concat({', '.join(parts)}) AS version"
