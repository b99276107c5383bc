"""Interval and as-of joins on a join key and the `ts_ms` timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import enrich, union_by_name
from cartload.sources.feed import CHANGE_ORDER


@dataclass(frozen=True)
class IntervalJoinSpec:
    """Specification for joining `rows` to anchor rows as the struct column `name`.

    A row matches an anchor if their `on` columns are equal and its timestamp is between `before_ms` before the anchor
    and `after_ms` after it, inclusive. `pick` selects among matches by (ts_ms, change_id). Unmatched anchors are
    dropped, or kept with a null struct if `optional` is set.
    """

    name: str
    rows: DataFrame
    on: Sequence[str]
    before_ms: int
    after_ms: int
    pick: Literal["last", "first", "all"] = "last"
    optional: bool = False

    @property
    def width_ms(self) -> int:
        return self.before_ms + self.after_ms + 1

    def packed(self) -> DataFrame:
        """Return the join keys, with all other columns packed into one struct that sorts in change order."""
        fields = [
            *CHANGE_ORDER,
            *(
                name
                for name in self.rows.columns
                if name not in (*CHANGE_ORDER, *self.on)
            ),
        ]
        return self.rows.selectExpr(
            *self.on, f"struct({', '.join(fields)}) AS {self.name}"
        )


def _pick_match_per_timestamp(anchors: DataFrame, spec: IntervalJoinSpec) -> DataFrame:
    """Return the first or last match for each distinct anchor key and timestamp, without a pairwise join.

    The last match is the latest row up to the interval's upper bound, provided it is within the interval; for the
    first match, timestamps are negated. Both sides are aggregated to one row per key and millisecond, then scanned in
    buckets as wide as the interval, so the interval width bounds each window partition regardless of key skew.
    """
    name = spec.name
    keys = ", ".join(spec.on)
    width = spec.width_ms
    sign, offset_ms, agg_func = (
        (1, spec.after_ms, "max")
        if spec.pick == "last"
        else (-1, spec.before_ms, "min")
    )
    probes = anchors.selectExpr(
        *spec.on, f"{sign} * ts_ms + {offset_ms} AS spot", "true AS is_probe"
    )
    candidates = spec.packed().selectExpr("*", f"{sign} * {name}.ts_ms AS spot")
    return (
        union_by_name(probes, candidates)
        .groupBy(*spec.on, "spot")
        .agg(
            F.expr(f"{agg_func}({name}) AS offer"), F.expr("any(is_probe) AS is_probe")
        )
        .selectExpr("*", "explode(if(offer IS NULL, array(0), array(0, 1))) AS carried")
        .selectExpr(
            "*",
            f"""last(offer, true) OVER (PARTITION BY {keys}, floor(spot / {width}) + carried
                                        ORDER BY spot ROWS UNBOUNDED PRECEDING) AS {name}""",
        )
        .filter(f"is_probe AND carried = 0 AND {sign} * {name}.ts_ms > spot - {width}")
        .selectExpr(*spec.on, f"{sign} * (spot - {offset_ms}) AS ts_ms", name)
    )


def interval_join(
    anchors: DataFrame, candidates: DataFrame, spec: IntervalJoinSpec
) -> DataFrame:
    """Join each anchor to all matching `candidates` in its interval. Both sides need an `event_time` column.

    On watermarked streams Spark evicts state that is too old to match. The join key includes a time bucket, so a
    long-lived key is spread across tasks and rows are only compared within a bucket.
    """
    width = spec.width_ms
    before = spec.before_ms
    after = spec.after_ms
    left = anchors.selectExpr("*", f"floor(ts_ms / {width}) AS _bucket")
    buckets_expr = (
        f"sequence(floor((_ms - {after}) / {width}), floor((_ms + {before}) / {width}))"
    )
    right = (
        candidates.withColumnsRenamed(
            {"event_time": "_time", **{key: f"_{key}" for key in spec.on}}
        )
        .selectExpr("*", "unix_millis(_time) AS _ms")
        .selectExpr("*", f"explode({buckets_expr}) AS _reached")
    )
    conditions = [
        *(f"{key} = _{key}" for key in spec.on),
        "_bucket = _reached",
        f"_time >= event_time - INTERVAL {before} MILLISECONDS",
        f"_time <= event_time + INTERVAL {after} MILLISECONDS",
    ]
    return left.join(right, F.expr(" AND ".join(conditions))).select(
        *anchors.columns, spec.name
    )


def build_join_candidates(anchors: DataFrame, spec: IntervalJoinSpec) -> DataFrame:
    """Build the right side of an `interval_join`.

    For an optional join, a null candidate is added for every anchor. An inner join then emits the null-padded row
    immediately and the complete row when a match arrives, whereas an outer join would wait for the watermark.
    """
    candidates = spec.packed().selectExpr(
        "*", f"timestamp_millis({spec.name}.ts_ms) AS event_time"
    )
    if not spec.optional:
        return candidates
    # A micro-batch without anchors has no null candidates, but the join state schema must remain nullable.
    nullable = candidates.withColumn(
        spec.name, F.expr(f"if(event_time IS NULL, NULL, {spec.name})")
    )
    return union_by_name(
        nullable, anchors.selectExpr(*spec.on, "timestamp_millis(ts_ms) AS event_time")
    )


def attach_matches(anchors: DataFrame, specs: Sequence[IntervalJoinSpec]) -> DataFrame:
    """Join each spec's matching rows to a batch of anchors as a struct column."""
    joined = anchors
    for spec in specs:
        if spec.pick == "all":
            timestamped = joined.distinct().withColumn(
                "event_time", F.timestamp_millis("ts_ms")
            )
            joined = interval_join(
                timestamped, build_join_candidates(anchors, spec).distinct(), spec
            ).drop("event_time")
        else:
            how = "left" if spec.optional else "inner"
            joined = enrich(
                joined,
                _pick_match_per_timestamp(anchors, spec),
                [*spec.on, "ts_ms"],
                how,
            )
    return joined
