"""Business date ranges. Jobs take their dates as arguments and never read the system clock."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentinel end date for current history rows and open shipments.
OPEN_END = date(9999, 12, 31)


def is_in_dates(date_col: str, days: Collection[date | None]) -> Column:
    """Check whether a date column is in `days`. A None entry matches null."""
    date_literals = ", ".join(
        f"DATE'{day}'" if day else "NULL" for day in days or [None]
    )
    return F.expr(
        f"{date_col} IN ({date_literals})"
        + (f" OR {date_col} IS NULL" if None in days else "")
    )


@dataclass(frozen=True)
class Days:
    """An inclusive date range. A missing bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def only(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def split_at(cls, day: date) -> tuple[Days, Days]:
        """Return two ranges: dates before `day`, and dates on or after it."""
        return cls(last=day - timedelta(1)), cls(first=day)

    def covers(self, date_col: str = "dt") -> Column:
        """Check whether a date column is in the range. Null dates match only if there is no lower bound."""
        day = F.col(date_col)
        if self.first is None:
            return day.isNull() | (day <= self.last) if self.last else F.lit(True)
        return day.between(self.first, self.last) if self.last else day >= self.first

    def with_history(self, window_days: int) -> Days:
        """Extend the range backward to cover a trailing window of `window_days` for each of its dates."""
        return Days(self.first and self.first - timedelta(window_days - 1), self.last)

    def run_days(self) -> Days:
        """Return the reporting dates: the full range, or only the last date for an initial load (no lower bound)."""
        return Days(self.first or self.last, self.last)

    def copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per run date, with the date in column `dt`."""
        return df.withColumn(
            "dt",
            F.explode(F.sequence(F.lit(self.first or self.last), F.lit(self.last))),
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per day in column `dt`."""
        if self.first is None or self.last is None:
            raise ValueError("a calendar needs a first and a last day")
        num_days = (self.last - self.first).days + 1
        return spark.range(0, num_days, 1, 1).selectExpr(
            f"date_add(DATE'{self.first}', int(id)) AS dt"
        )


# Defaults for the predefined queries; scheduled runs pass their own dates.
DEFAULT_RUN_DAY = date(2025, 4, 8)
DEFAULT_PERIOD = Days(date(2025, 3, 1), date(2025, 4, 9))
