"""Trailing-window and cumulative aggregates of daily data, for any number of run days in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.functions.amounts import sum_type, total, sum_columns
from cartload.operators.joins import union_by_name

REPORT_SPANS = (1, 7, 30)


def explode_date_range(start_date: Column, end_date: Column, days: Days) -> Column:
    """Generate one row per date from `start_date` through `end_date` within `days`; no rows if there is no overlap."""
    start_date = F.greatest(start_date, F.lit(days.first)) if days.first else start_date
    end_date = F.least(end_date, F.lit(days.last)) if days.last else end_date
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def explode_run_days(daily: DataFrame, days: Days, span: int) -> DataFrame:
    """Repeat each row for every run day `dt` whose trailing `span` includes it, adding the row's `age` in days."""
    in_range = (
        daily.filter(days.with_history(span).covers())
        .filter("dt IS NOT NULL")
        .withColumnRenamed("dt", "_day")
    )
    exploded = in_range.withColumn(
        "dt", explode_date_range(F.col("_day"), F.date_add("_day", span - 1), days)
    )
    return exploded.withColumn("age", F.datediff("dt", "_day")).drop("_day")


def explode_trailing_windows(
    daily: DataFrame, days: Days, spans: Sequence[int]
) -> DataFrame:
    """Repeat each row for every run day `dt` and trailing span `recent_days` that includes it."""
    exploded = explode_run_days(daily, days, max(spans))
    return exploded.withColumn("recent_days", F.explode(F.lit(list(spans)))).filter(
        "age < recent_days"
    )


def trailing_totals(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    days: Days,
    spans: Sequence[int] = REPORT_SPANS,
) -> DataFrame:
    """Sum `measures` per run day, span and key."""
    return (
        explode_trailing_windows(daily, days, spans)
        .groupBy("dt", "recent_days", *keys)
        .agg(*sum_columns(daily, *measures))
    )


def trailing_distinct(
    daily: DataFrame,
    keys: Sequence[str],
    distinct_column: str,
    measures: Sequence[str],
    days: Days,
    spans: Sequence[int] = REPORT_SPANS,
) -> DataFrame:
    """Compute `trailing_totals` plus `members`, the exact count of distinct non-null values in `distinct_column`.

    Each value is counted at its last occurrence up to the run day, identified by the gap to its next occurrence.
    This lets values be pre-aggregated into counts per day and gap before exploding by run day and span.
    """
    max_span = max(spans)
    sum_exprs = sum_columns(daily, *measures)
    occurrences = (
        daily.filter(days.with_history(max_span).covers())
        .groupBy(*keys, distinct_column, "dt")
        .agg(F.expr(f"int({distinct_column} IS NOT NULL) AS members"), *sum_exprs)
    )
    next_occurrence = F.lead("dt").over(
        Window.partitionBy(*keys, distinct_column).orderBy("dt")
    )
    totals_by_gap = (
        occurrences.withColumn(
            "gap", F.least(F.datediff(next_occurrence, "dt"), F.lit(max_span))
        )
        .groupBy(*keys, "dt", "gap")
        .agg(total("members"), *sum_exprs)
    )
    grouped_by_span = explode_trailing_windows(totals_by_gap, days, spans).groupBy(
        "dt", "recent_days", *keys
    )
    return grouped_by_span.agg(
        total("if(age < gap, members, 0)", "members"), *sum_exprs
    )


def sum_with_zero_fill(df: DataFrame, grid: DataFrame) -> DataFrame:
    """Sum the measures in `df` by the columns of `grid`, returning zeros for grid rows with no data."""
    measures = [name for name in df.columns if name not in grid.columns]
    return (
        union_by_name(df, grid).groupBy(*grid.columns).agg(*sum_columns(df, *measures))
    )


def with_running_totals(
    daily: DataFrame, keys: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    """Add running totals to a table with one row per key and day. `measures` maps output names to daily columns.

    To continue from stored totals, pass the last stored row as the first day.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("dt")
    return daily.withColumns(
        {
            name: F.sum(source).over(cumulative_window).cast(sum_type(daily, source))
            for name, source in measures.items()
        }
    )
