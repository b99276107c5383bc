"""Base labels derived from self-reported user demographics."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS
from cartload.functions.columns import first_match
from cartload.operators.latest import last_per_key
from cartload.operators.nearby import IntervalJoinSpec
from cartload.sources.feed import CHANGE_ORDER
from cartload.sources.stream_table import StreamTable
from cartload.streaming.advancing import emit_newer_versions
from cartload.streaming.matching import upsert_matches, build_version_expr
from cartload.streaming.run import StreamRun

MAX_OUT_OF_ORDER_MS = 3 * SECOND_MS
SUPPLEMENT_JOIN_WINDOW_MS = 5 * MINUTE_MS
# Accounts with no gender are treated as household accounts.
DEFAULT_GENDER = "home"
BODY_MEASUREMENT_COLUMNS = ("height", "unit_height", "weight", "unit_weight")

# Start date (MM-dd) of each sign. The last one wraps around into January.
ZODIAC_SIGNS = {
    "Aquarius": "01-20",
    "Pisces": "02-19",
    "Aries": "03-21",
    "Taurus": "04-20",
    "Gemini": "05-21",
    "Cancer": "06-22",
    "Leo": "07-23",
    "Virgo": "08-23",
    "Libra": "09-23",
    "Scorpio": "10-24",
    "Sagittarius": "11-23",
    "Capricorn": "12-22",
}


def with_demographics(users_df: DataFrame, as_of: date) -> DataFrame:
    """Derive `age` in completed years, birth `decade` and `zodiac_sign` from `birthday`, and fill null `gender`."""
    birth_year = F.year("birthday")
    month_day = F.right(F.col("birthday").cast("string"), F.lit(5))
    zodiac_cases = [
        (month_day >= start_day, sign)
        for sign, start_day in reversed(ZODIAC_SIGNS.items())
    ]
    return users_df.withColumns(
        {
            "gender": F.coalesce("gender", F.lit(DEFAULT_GENDER)),
            "age": as_of.year - birth_year - (month_day > f"{as_of:%m-%d}").cast("int"),
            "decade": birth_year - birth_year % 10,
            "zodiac_sign": first_match(
                [*zodiac_cases, (month_day.isNotNull(), zodiac_cases[0][1])]
            ),
        }
    )


def keep_base_labels(
    run: StreamRun, as_of: date, disorder_ms: int = MAX_OUT_OF_ORDER_MS
) -> StreamTable:
    """Upsert labels as of the given date for each user's latest version with a matching height and weight record."""
    feed = run.inputs.shop_stream()
    users_df = feed.versions("user_info").selectExpr(
        "id AS uid", "gender", "birthday", *CHANGE_ORDER
    )
    supplements_df = feed.versions("user_info_sup_msg").select(
        "uid", *BODY_MEASUREMENT_COLUMNS, *CHANGE_ORDER
    )

    def build_labels(matched_df: DataFrame) -> DataFrame:
        body_columns = (f"body.{column}" for column in BODY_MEASUREMENT_COLUMNS)
        return with_demographics(matched_df, as_of).selectExpr(
            "uid",
            "ts_ms",
            "gender",
            "birthday",
            "age",
            "decade",
            "zodiac_sign",
            *body_columns,
            build_version_expr("body"),
        )

    join_spec = IntervalJoinSpec(
        "body",
        supplements_df,
        ["uid"],
        SUPPLEMENT_JOIN_WINDOW_MS,
        SUPPLEMENT_JOIN_WINDOW_MS,
    )
    get_latest_labels = partial(last_per_key, keys=["uid"], order=["version"])
    return upsert_matches(
        run,
        "base_label",
        users_df,
        [join_spec],
        build_labels,
        get_latest_labels,
        disorder_ms,
    )


def pass_user_updates(run: StreamRun, memory_ms: int = HOUR_MS) -> StreamTable:
    """Emit a user version only if it is newer than the last one emitted, for consumers that cannot merge updates.

    In live mode, a user's state expires after `memory_ms` of inactivity.
    """
    users_df = (
        run.inputs.shop_stream()
        .versions("user_info")
        .select("id", "user_level", "gender", "birthday", *CHANGE_ORDER)
    )
    update_table = run.table(
        "user_update",
        users_df.schema,
        partial(last_per_key, keys=["id"], order=CHANGE_ORDER),
    )
    updates_df = emit_newer_versions(
        users_df, ["id"], CHANGE_ORDER, memory_ms if run.live else None
    )
    run.each_batch(
        "user_update", updates_df, partial(update_table.write, is_merged=True), "update"
    )
    return update_table
