"""Predefined service queries. Each runs its job over all input data in `data_dir` and returns the result.

Pass a `run` to use a persistent folder, smaller micro-batches or live mode instead of a scratch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse
from cartload.streaming.run import StreamRun
from cartload.streaming.service import comments


def comment_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the latest version of each comment with its rating name."""
    return (
        comments.keep_comments(run or StreamRun.scratch(spark, data_dir))
        .read()
        .drop("change_id")
    )


def comment_order_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return comments joined to their order's changes within one minute, each with templated comment text."""
    return comments.pair_comments_with_orders(
        run or StreamRun.scratch(spark, data_dir)
    ).read()


def comment_moderation_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return comment versions graded against the blocklist and the suspect word list."""
    return (
        comments.moderate_comments(run or StreamRun.scratch(spark, data_dir))
        .read()
        .drop("change_id")
    )
