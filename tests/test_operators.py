"""Tests comparing operators with brute-force results on random data skewed by one hot key."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.days import Days
from cartload.operators import text
from cartload.operators.joins import reconcile
from cartload.operators.nearby import IntervalJoinSpec, attach_matches
from cartload.operators.ordering import (
    exact_percentiles,
    with_row_numbers,
    top_with_ties,
)
from cartload.operators.rollup import trailing_distinct
from cartload.operators.training import classification_report, stratified_holdout
from tests.builders import collect_sorted_rows


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr("cartload.operators.ordering.MIN_BLOCK_ROWS", 10)


def random_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", "hot", None, "", f"k{rng.randrange(40)}"])


@pytest.mark.parametrize("count", [0, 1, 900])
def test_row_numbers_and_lead_values_continue_across_blocks(spark, count):
    rng = random.Random(count)
    rows = [
        (
            random_skewed_key(rng),
            rng.choice([5, 5, rng.randrange(50)]),
            n,
            rng.choice(["a", "b", None]),
        )
        for n in range(count)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (repr(row[0]), row[1:3])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        leads = [(True, row[3]) for row in group_rows[1:]] + [(False, None)]
        expected += [
            (row[2], position, *lead)
            for position, (row, lead) in enumerate(zip(group_rows, leads), start=1)
        ]

    df = spark.createDataFrame(rows, "key string, ts int, n int, page string")
    result_df = with_row_numbers(df, ["key"], ["ts", "n"], following=["page"])
    assert collect_sorted_rows(
        result_df, "n", "position", "next IS NOT NULL", "next.page"
    ) == sorted(expected)


def test_global_row_numbers_have_no_gaps(spark):
    ranked_df = with_row_numbers(
        spark.range(500).selectExpr("id", "-id AS falling"), [], ["falling"]
    )
    assert collect_sorted_rows(ranked_df, "id", "position") == [
        (n, 500 - n) for n in range(500)
    ]


def test_percentiles_are_exact_and_interpolated(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([7, rng.randrange(-99, 99)]),
            Decimal(rng.randrange(10**6)) / 100,
            None,
        )
        for _ in range(402)
    ]
    fractions = [Decimal(value) for value in ("0", "0.25", "0.5", "0.8", "1")]
    df = spark.createDataFrame(rows, "whole int, money decimal(16,2), absent int")
    actual = exact_percentiles(df, df.columns, fractions)
    for index, column in enumerate(("whole", "money")):
        expected = np.quantile(
            [float(row[index]) for row in rows], list(map(float, fractions))
        )
        assert list(map(float, actual[column])) == pytest.approx(expected, abs=1e-9)
    assert actual["absent"] == [None] * 5


def test_top_n_includes_ties(spark):
    df = spark.createDataFrame(
        [("g", value) for value in (9, 8, 7, 7, 6)], "g string, value int"
    )
    assert collect_sorted_rows(top_with_ties(df, ["g"], "value", 3), "rk", "value") == [
        (1, 9),
        (2, 8),
        (3, 7),
        (3, 7),
    ]


@pytest.mark.parametrize(
    ("pick", "optional"),
    [("last", False), ("last", True), ("first", False), ("all", False)],
)
def test_interval_join_matches_brute_force(spark, pick, optional):
    rng = random.Random(5)
    left_rows, right_rows = (
        [(random_skewed_key(rng), rng.randrange(-300, 300), n) for n in range(250)]
        for _ in range(2)
    )
    expected = []
    for key, ts, n in left_rows:
        candidates = sorted(
            (right_ts, m)
            for right_key, right_ts, m in right_rows
            if key is not None and right_key == key and -3 <= right_ts - ts <= 7
        )
        matches = {"last": candidates[-1:], "first": candidates[:1], "all": candidates}[
            pick
        ]
        expected += [(n, m) for _, m in matches] or [(n, None)] * optional

    schema = "key string, ts_ms bigint, change_id bigint"
    join_spec = IntervalJoinSpec(
        "near",
        spark.createDataFrame(right_rows + right_rows[:50], schema),
        ["key"],
        3,
        7,
        pick,
        optional,
    )
    assert collect_sorted_rows(
        attach_matches(spark.createDataFrame(left_rows, schema), [join_spec]),
        "change_id",
        "near.change_id",
    ) == sorted(expected)


def test_trailing_distinct_counts_each_value_once_per_window(spark):
    rng, start = random.Random(9), date(2025, 1, 1)
    rows = [
        (
            start + timedelta(rng.randrange(70)),
            rng.choice("ab"),
            random_skewed_key(rng),
            rng.randrange(5),
        )
        for _ in range(400)
    ]
    date_range = Days(start + timedelta(35), start + timedelta(80))
    expected = []
    for run_date in (date_range.first + timedelta(n) for n in range(46)):
        for window_days in (1, 7, 30):
            for group in "ab":
                window_rows = [
                    row
                    for row in rows
                    if row[1] == group and 0 <= (run_date - row[0]).days < window_days
                ]
                if window_rows:
                    expected.append(
                        (
                            run_date,
                            window_days,
                            group,
                            len({row[2] for row in window_rows} - {None}),
                            sum(row[3] for row in window_rows),
                        )
                    )

    df = spark.createDataFrame(
        [*rows, (None, "a", "undated", 1)], "dt date, g string, member string, n int"
    )
    assert (
        collect_sorted_rows(trailing_distinct(df, ["g"], "member", ["n"], date_range))
        == expected
    )


def test_reconciliation_is_null_safe(spark):
    old_df = spark.createDataFrame(
        [("a", 1), ("b", None), ("c", None), ("d", 4), (None, 5)], "key string, n int"
    )
    new_df = spark.createDataFrame(
        [("a", 1), ("b", None), ("c", 3), ("e", None), (None, 5)], "key string, n int"
    )
    outcomes = dict(
        collect_sorted_rows(
            reconcile({"old": old_df, "new": new_df}, ["key"], ["n"]), "key", "outcome"
        )
    )
    assert outcomes == {
        "a": "equal",
        "b": "equal",
        "c": "different",
        "d": "old_only",
        "e": "new_only",
        None: "equal",
    }


def test_finds_overlapping_lexicon_matches_in_long_text(spark):
    long_text = "é" * 20_000 + "aaa山水"
    texts_df = spark.createDataFrame(
        [(1, long_text), (2, ""), (3, None), (4, "a")], "n int, body string"
    )
    lexicon_df = spark.createDataFrame(
        [("aa",), ("a山",), ("水",), ("水火",), ("",)], "word string"
    )
    matches = collect_sorted_rows(
        text.find_lexicon_matches(texts_df, "body", lexicon_df),
        "n",
        "offset - 40000",
        "word",
    )
    assert matches == [(1, 0, "aa"), (1, 1, "aa"), (1, 2, "a山"), (1, 6, "水")]


@pytest.mark.parametrize(
    "broadcast_limit", [text.BROADCAST_LIMIT_CHARACTERS, 0], ids=["broadcast", "joined"]
)
def test_tokenizes_by_longest_match(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(text, "BROADCAST_LIMIT_CHARACTERS", broadcast_limit)
    rng = random.Random(2)
    dictionary = ["山水火土", "山水", "水火", "火土金", "土", "山a"]
    texts = [
        None,
        "",
        " ，",
        "山水火土金" * 300,
        *("".join(rng.choices("山水火土金山水火土aÉ7 _，📦", k=30)) for _ in range(80)),
    ]
    token_pattern = re.compile("山水火土|火土金|山水|水火|[山水火土金]|[aé7]+")

    df = spark.createDataFrame(list(enumerate(texts)), "n int, body string")
    tokenized_df = text.with_words(
        df,
        "body",
        spark.createDataFrame([(entry,) for entry in dictionary], "word string"),
        ["n"],
    )
    assert collect_sorted_rows(tokenized_df, "n", "words") == [
        (n, token_pattern.findall((body or "").lower())) for n, body in enumerate(texts)
    ]


def test_holdout_is_stratified_by_label(spark):
    df = spark.range(1003).selectExpr(
        "id",
        "CASE WHEN id < 2 THEN 'rare' WHEN id < 15 THEN 'few' ELSE 'hot' END AS label",
    )
    holdout_counts_df = (
        stratified_holdout(df, "label", "id", 0.2)
        .groupBy("label")
        .agg(F.count_if("held_out"))
    )
    assert collect_sorted_rows(holdout_counts_df) == [
        ("few", 3),
        ("hot", 198),
        ("rare", 0),
    ]


def test_classification_report_matches_hand_computed_metrics(spark):
    predictions = [
        ("a", True, True),
        ("a", True, True),
        ("a", True, False),
        ("b", True, True),
        ("b", False, True),
        ("c", False, False),
    ]
    report_df = classification_report(
        spark.createDataFrame(
            predictions, "label string, actual boolean, predicted boolean"
        )
    )
    expected = {
        "a": (3, 2, 2, 1, 2 / 3, 0.8),
        "b": (1, 2, 1, 0.5, 1, 2 / 3),
        "c": (0, 0, 0, 0, 0, 0),
        "micro": (4, 4, 3, 0.75, 0.75, 0.75),
        "macro": (4, 4, 3, 0.5, 5 / 9, (0.8 + 2 / 3) / 3),
        "weighted": (4, 4, 3, 3.5 / 4, 0.75, (2.4 + 2 / 3) / 4),
    }
    assert {row[0]: row[1:] for row in collect_sorted_rows(report_df)} == {
        label: pytest.approx(row) for label, row in expected.items()
    }


def test_tokenizer_udtf_splits_text_in_sql(spark):
    text.register_tokenizer_udtf(spark.createDataFrame([("手机",)], "word string"))
    tokens_df = spark.sql(
        "SELECT place, word FROM VALUES ('Red 手机壳!'), (NULL) AS t(q), LATERAL cut_words(q)"
    )
    assert collect_sorted_rows(tokens_df) == [(0, "red"), (1, "手机"), (2, "壳")]
