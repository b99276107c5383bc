"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def pick(df: DataFrame, columns: str) -> DataFrame:
    """Select a comma-separated list of column names, each optionally aliased with `AS`."""
    return df.selectExpr(*(column.strip() for column in columns.split(",")))


def evaluate_once(expression: Column) -> Column:
    """Wrap a `withColumn` expression so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. A generator prevents this.
    """
    return F.explode(F.array(expression))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) pair."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def if_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return `text` if it fully matches `pattern`, else null. Unlike `$`, this does not ignore a trailing newline."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)
