"""Persist stream history on shared storage for runs that accept arbitrarily late data.

Without a watermark, a state store would grow without bound. History is stored in a Parquet table instead, and each
micro-batch reads only the event-time ranges around its own rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import DAY_MS, HOUR_MS
from cartload.sources.storage import cached
from cartload.streaming.run import BatchHandler, StreamRun, Transform

# Filtering on more spans than this costs more than it saves, so the closest spans are merged.
_MAX_SPANS = 32


def _compute_time_spans(df: DataFrame, reach_ms: int) -> list[tuple[int, int]]:
    """Return up to `_MAX_SPANS` time spans covering each row's `ts_ms` plus or minus `reach_ms`.

    Separate spans prevent one late row from widening the range scanned for the others.
    """
    hourly_bounds_df = (
        df.groupBy(F.floor(F.col("ts_ms") / HOUR_MS))
        .agg(F.min("ts_ms"), F.max("ts_ms"))
        .dropna()
    )
    spans = sorted(
        (min_ms - reach_ms, max_ms + reach_ms)
        for _, min_ms, max_ms in hourly_bounds_df.collect()
    )
    split_indices = heapq.nlargest(
        _MAX_SPANS - 1, range(1, len(spans)), lambda i: spans[i][0] - spans[i - 1][1]
    )
    boundaries = sorted({0, len(spans), *split_indices})
    return [
        (spans[start][0], spans[stop - 1][1]) for start, stop in pairwise(boundaries)
    ]


class LookbackStore:
    """The history of rows received from a stream, sharded by the day of `ts_ms`."""

    def __init__(self, run: StreamRun, name: str, stream: DataFrame):
        self._table = run.table(f"state/{name}", stream.schema, shard=self._day(0))

    @staticmethod
    def _day(offset_ms: int) -> Column:
        return F.floor((F.col("ts_ms") + offset_ms) / DAY_MS)

    def add(
        self, batch_df: DataFrame, batch_id: int, reach_ms: int = 0
    ) -> tuple[DataFrame, DataFrame | None]:
        """Store a micro-batch and return it along with earlier batches' rows within `reach_ms` of its event times.

        The second element is None for the first batch, or if the batch has no event times.
        """
        incoming_df = self._table.write(batch_df, batch_id)
        if batch_id == 0 or not (spans := _compute_time_spans(incoming_df, reach_ms)):
            return incoming_df, None
        day_shards_df = incoming_df.select(
            F.explode(F.sequence(self._day(-reach_ms), self._day(reach_ms)))
        )
        time_filter = " OR ".join(
            f"ts_ms BETWEEN {start_ms} AND {end_ms}" for start_ms, end_ms in spans
        )
        return incoming_df, self._table.read(batch_id, shards=day_shards_df).filter(
            time_filter
        )


def foreach_deduplicated_batch(
    run: StreamRun,
    name: str,
    stream: DataFrame,
    key_columns: Sequence[str],
    handler: BatchHandler,
    watermark_delay_ms: int | None = None,
    prepare: Transform = lambda df: df,
) -> None:
    """Deduplicate a stream across micro-batches and call `handler` with each batch's new rows.

    Duplicates must share `key_columns` and `ts_ms`, the only columns kept as state. `prepare` transforms each
    micro-batch before `handler` receives it, and may filter rows. Late rows are dropped only if the run is live and
    `watermark_delay_ms` is set.
    """
    if run.live and watermark_delay_ms is not None:
        deduplicated_df = (
            run.timed(name, stream, "ts_ms", watermark_delay_ms)
            .dropDuplicates([*key_columns, "event_time"])
            .drop("event_time")
        )
        run.each_batch(
            name,
            deduplicated_df,
            lambda batch_df, batch_id: handler(prepare(batch_df), batch_id),
        )
        return

    key_store = LookbackStore(run, name, stream.select(*key_columns, "ts_ms"))

    def handle_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare(batch_df)) as prepared_df:
            _, seen_keys_df = key_store.add(
                prepared_df.select(*key_columns, "ts_ms"), batch_id
            )
            new_rows_df = prepared_df.dropDuplicates(list(key_columns))
            if seen_keys_df is not None:
                new_rows_df = new_rows_df.join(
                    seen_keys_df.select(*key_columns).distinct(),
                    list(key_columns),
                    "anti",
                )
            handler(new_rows_df.select(*prepared_df.columns), batch_id)

    run.each_batch(name, stream, handle_new_rows)
