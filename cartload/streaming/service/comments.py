"""Comment facts and comment text moderation."""

from __future__ import annotations

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.clock import MINUTE_MS, SECOND_MS, day_of_millis
from cartload.operators.joins import decode_codes
from cartload.operators.latest import first_per_key, last_per_key
from cartload.operators.nearby import IntervalJoinSpec
from cartload.operators.text import find_lexicon_matches
from cartload.sources.feed import CHANGE_ORDER
from cartload.sources.storage import cached
from cartload.sources.stream_table import StreamTable
from cartload.streaming.matching import upsert_matches
from cartload.streaming.run import StreamRun

UNKNOWN_RATING = "N/A"
PRODUCT_TEXT_LENGTH = 20
# Formatted with the rating name and the product text.
COMMENT_TEMPLATE = "Rated %s: %s"

_GRADED_COMMENT_SCHEMA = """
    id string, ts_ms bigint, user_id string, msg string, is_violation int, violation_grade string,
    violation_msg string, change_id bigint"""


def keep_comments(run: StreamRun) -> StreamTable:
    """Upsert each comment's latest version, skipping versions whose rating is not in the lookup table on arrival."""
    versions = run.inputs.shop_stream().versions("comment_info")

    def decode_ratings(batch: DataFrame) -> DataFrame:
        decoded = decode_codes(
            batch, run.inputs.master().shop_codes(), "appraise", how="inner"
        )
        return decoded.select(
            "id",
            "user_id",
            "sku_id",
            "appraise",
            "appraise_name",
            "comment_txt",
            *CHANGE_ORDER,
        )

    return run.upsert(
        "comment",
        versions,
        partial(last_per_key, keys=["id"], order=CHANGE_ORDER),
        decode_ratings,
    )


def pair_comments_with_orders(
    run: StreamRun,
    within_ms: int = MINUTE_MS,
    disorder_ms: int = 3 * SECOND_MS,
    template: str = COMMENT_TEMPLATE,
) -> StreamTable:
    """Join each comment version to its order's changes within `within_ms`, and write one JSON fact per pair."""
    feed = run.inputs.shop_stream()
    comments = feed.versions("comment_info").select(
        "id", "order_id", "user_id", "sku_id", "appraise", *CHANGE_ORDER
    )
    orders = feed.typed("order_info").selectExpr(
        "id AS order_id",
        "order_status",
        "consignee",
        "total_amount",
        "trade_body",
        *CHANGE_ORDER,
    )

    def build_facts(matches: DataFrame) -> DataFrame:
        description = F.col("info.trade_body")
        rating = F.coalesce("appraise_name", F.lit(UNKNOWN_RATING))
        ellipsis = F.when(F.length(description) > PRODUCT_TEXT_LENGTH, "...").otherwise(
            ""
        )
        product_text = F.concat(description.substr(1, PRODUCT_TEXT_LENGTH), ellipsis)
        return decode_codes(
            matches, run.inputs.master().shop_codes(), "appraise"
        ).select(
            F.col("change_id").alias("comment_change_id"),
            F.col("info.change_id").alias("order_change_id"),
            *("id", "order_id", "user_id", "sku_id", "ts_ms"),
            day_of_millis("ts_ms").alias("ds"),
            rating.alias("dic_name"),
            *(
                F.col(f"info.{field}").alias(f"info_{field}")
                for field in ("order_status", "consignee", "total_amount")
            ),
            product_text.alias("product_text"),
            F.format_string(
                template, rating, F.coalesce(product_text, F.lit(""))
            ).alias("template_text"),
        )

    dedup_keys = ["comment_change_id", "order_change_id"]
    order_spec = IntervalJoinSpec(
        "info", orders, ["order_id"], within_ms, within_ms, pick="all"
    )
    return upsert_matches(
        run,
        "comment_order",
        comments,
        [order_spec],
        build_facts,
        lambda df: df.dropDuplicates(dedup_keys),
        disorder_ms,
        "json",
    )


def _ascii_lower(column: str) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def grade_comments(
    comments: DataFrame, block_words: DataFrame, suspect_words: DataFrame
) -> DataFrame:
    """Assign a violation grade to each comment's `msg`. `comments` must be unique by `change_id`.

    P0 (violation): the last comma-separated token is on the blocklist. P1 (suspected only): it contains suspect words.
    """
    last_token = F.substring_index(F.rtrim("msg", F.lit(",")), ",", -1)
    texts = comments.select("change_id", _ascii_lower("msg").alias("text"))
    suspect_matches = (
        find_lexicon_matches(
            texts,
            "text",
            suspect_words.withColumn("pattern", _ascii_lower("word")),
            "pattern",
        )
        .groupBy("change_id")
        .agg(F.expr("array_join(sort_array(collect_set(word)), ', ') AS suspected"))
    )
    return (
        comments.join(suspect_matches, "change_id", "left")
        .join(block_words.toDF("blocked"), last_token == F.col("blocked"), "left")
        .selectExpr(
            *comments.columns,
            "int(blocked IS NOT NULL) AS is_violation",
            "if(blocked IS NOT NULL, 'P0', if(suspected IS NOT NULL, 'P1', '')) AS violation_grade",
            "coalesce(blocked, suspected, '') AS violation_msg",
        )
    )


def moderate_comments(run: StreamRun) -> StreamTable:
    """Write every comment version as a graded JSON record, using the word lists as of processing time."""
    versions = (
        run.inputs.shop_stream()
        .versions("comment_info")
        .selectExpr("id", "user_id", "comment_txt AS msg", *CHANGE_ORDER)
    )
    deduplicate = partial(first_per_key, keys=["id", "ts_ms"], order=["change_id"])
    table = run.table(
        "moderated_comment",
        StructType.fromDDL(_GRADED_COMMENT_SCHEMA),
        deduplicate,
        file_format="json",
    )

    def moderate_batch(batch: DataFrame, batch_id: int) -> None:
        master = run.inputs.master()
        with cached(deduplicate(batch)) as comments:
            table.write(
                grade_comments(
                    comments, master.words("block_word"), master.words("suspect_word")
                ),
                batch_id,
                is_merged=True,
            )

    run.each_batch("moderated_comment", versions, moderate_batch)
    return table
