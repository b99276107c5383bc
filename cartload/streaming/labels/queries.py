"""Label query entry points. Each runs its job over all input data in `data_dir` and returns the result.

Pass a `run` to use a persistent directory, smaller micro-batches or live mode instead of a scratch run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.days import DEFAULT_RUN_DAY
from cartload.functions.columns import pick
from cartload.streaming.labels import activity, base, portrait, scores
from cartload.streaming.run import StreamRun


def user_base_label_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    as_of: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Return users with their age, birth decade, zodiac sign, gender, height and weight."""
    return (
        base.keep_base_labels(run or StreamRun.scratch(spark, data_dir), as_of)
        .read()
        .drop("version")
    )


def user_update_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the latest emitted version of each user. Duplicate and stale versions are never emitted."""
    return base.pass_user_updates(run or StreamRun.scratch(spark, data_dir)).read()


def user_latest_view_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the device, channel and search term of each user's latest page view per two-minute window."""
    return activity.sample_latest_views(
        run or StreamRun.scratch(spark, data_dir)
    ).read()


def user_activity_profile_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return each user's cumulative views, devices, channels and searches per two-minute window."""
    return activity.keep_profiles(run or StreamRun.scratch(spark, data_dir)).read()


def user_device_search_score_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return each user's age-band scores based on their latest operating system and search term."""
    return scores.keep_device_search_scores(
        run or StreamRun.scratch(spark, data_dir)
    ).read()


def user_order_score_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Return each order line's age-band scores based on order hour, order total, brand and top-level category."""
    return pick(
        scores.keep_order_scores(run or StreamRun.scratch(spark, data_dir)).read(),
        "detail_id, uid, ts_ms, slot, tier, brand, category, slot_scores, tier_scores, brand_scores, category_scores",
    )


def user_portrait_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    as_of: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Return the main labels of each user's portrait, including the inferred age band."""
    return pick(
        portrait.keep_portraits(
            run or StreamRun.scratch(spark, data_dir), as_of
        ).read(),
        """uid, ds, base_label.gender, base_label.age, base_label.zodiac_sign, device_label.judge_os,
        last_purchase.detail_id, last_purchase.tier, last_purchase.brand, calculated_label.*""",
    )
