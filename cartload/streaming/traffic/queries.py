"""Predefined traffic queries. Each runs its job over all input data in `data_dir` and returns the result.

Pass a `run` to use a persistent folder, smaller micro-batches or live mode instead of a scratch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.streaming.run import StreamRun
from cartload.streaming.traffic import windows


def traffic_window_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return visitors, sessions, page views and time on page per audience segment and 10-second window."""
    return windows.count_traffic(run or StreamRun.scratch(spark, data_dir)).read()


def home_detail_window_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count devices on their first home page view and first product page view of the day, per 5-second window."""
    return windows.count_landings(run or StreamRun.scratch(spark, data_dir)).read()


def login_window_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count users on their first login of the day, and those returning after 8 or more days, per 1-second window."""
    return windows.count_logins(run or StreamRun.scratch(spark, data_dir)).read()


def keyword_window_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count search keywords per 3-day window."""
    return windows.count_keywords(run or StreamRun.scratch(spark, data_dir)).read()
