"""Test byte-level and word-level substring deduplication against brute-force references."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import bwt
from cartload.llm.substring_dedup import remove_repeated_words
from cartload.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    make_text_batch,
    make_docs_df,
    collect_in_input_order,
    make_random_text,
    positions_to_spans,
    with_edge_case_rows,
    split_words,
)


def find_duplicate_positions(texts: list[bytes], length: int) -> list[set[int]]:
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    starts = [
        [start for start, window in enumerate(text_windows) if counts[window] > 1]
        for text_windows in windows
    ]
    return [
        {pos for start in text_starts for pos in range(start, start + length)}
        for text_starts in starts
    ]


def make_texts_with_duplicates() -> list[str]:
    passage = make_random_text(100, 60)
    line = make_random_text(101, 11)
    ascii_text = make_random_text(102, 120, "abcdefgh")
    return [
        *(
            f"{make_random_text(n, 30 + n)} {passage}\n{make_random_text(n + 30, n)}"
            for n in range(12)
        ),
        *(
            f"{make_random_text(n + 50, 40 + n)}\t {line} {make_random_text(n + 70, 40)}"
            for n in range(8)
        ),
        *(f"{sep}{ascii_text[:199]}{sep}{ascii_text[300:500]}{sep}" for sep in "12"),
        *(
            f"{sep} {make_random_text(103, 19)} {sep} {make_random_text(104, 20)} {sep}"
            for sep in "12"
        ),
        f"{make_random_text(105, 50)} again {make_random_text(105, 50)}",
        # These two would form a long duplicate substring if concatenated.
        make_random_text(106, 60)[:150],
        make_random_text(106, 60)[150:300],
        make_random_text(106, 60)[:300] + "!",
        "a" * 200,
        "b" * 201,
        "ab " * 700,
        f"{make_random_text(107, 30_000)} {passage}",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_lcp_array_is_exact_up_to_limit(text, limit):
    symbols = [*text, 0]
    suffix_array = bwt.build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([[], *suffixes], suffixes)
    ]
    assert (
        bwt.build_lcp_array(np.array(symbols)[suffix_array - 1], limit).tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("a\x00ÿ", max_size=20), st.integers(1, 2)), min_size=1),
    st.integers(1, 9),
)
def test_find_repeated_bytes_accounts_for_fragment_counts(fragments, length):
    texts = [text.encode() for text, _ in fragments]
    counts = np.array([count for _, count in fragments])
    expected = find_duplicate_positions(
        texts + [text for text, count in zip(texts, counts) if count > 1], length
    )
    masks = np.split(
        bwt.find_repeated_bytes(make_text_batch(texts), counts, length),
        make_text_batch(texts).offsets[1:-1],
    )
    assert [set(np.flatnonzero(mask)) for mask in masks] == expected[: len(texts)]


@pytest.mark.parametrize(
    ("texts", "length", "crowd"),
    [
        (make_texts_with_duplicates(), 200, 1024),
        (make_texts_with_duplicates(), 200, 3),
        ([make_random_text(n, n, "ab") for n in range(40)], 12, 20),
    ],
    ids=["planted", "crowded", "tangled"],
)
def test_byte_dedup_matches_brute_force(spark, texts, length, crowd):
    docs = with_edge_case_rows(texts)
    encoded = [(text or "").encode() for _, text in docs]
    docs_df = make_docs_df(spark, docs).selectExpr("*", "'' AS N_Bytes")
    rows = collect_in_input_order(
        remove_repeated_bytes(docs_df, length, crowd), len(docs)
    )
    for row, text, removed in zip(
        rows, encoded, find_duplicate_positions(encoded, length)
    ):
        assert row["n_bytes"] == len(text)
        assert row["removed_spans"] == positions_to_spans(removed)
        assert row["kept_bytes"] == bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )


@pytest.mark.parametrize(
    ("texts", "length", "crowd"),
    [
        (make_texts_with_duplicates(), 20, 126),
        (make_texts_with_duplicates(), 20, 3),
        ([" ".join(make_random_text(n, n, "ab")) for n in range(25)], 9, 60),
    ],
    ids=["planted", "crowded", "tangled"],
)
def test_word_dedup_matches_brute_force(spark, texts, length, crowd):
    docs = with_edge_case_rows(texts)[::-1]
    occurrences = sorted(
        (
            (doc_id is None, doc_id or 0, start),
            doc_index,
            tuple(words[start : start + length]),
        )
        for doc_index, (doc_id, words) in enumerate(
            (doc_id, split_words(text)) for doc_id, text in docs
        )
        for start in range(len(words) - length + 1)
    )
    first_seen = {}
    removed_by_doc = [set() for _ in docs]
    for sort_key, doc_index, window in occurrences:
        if first_seen.setdefault(window, sort_key) < sort_key:
            removed_by_doc[doc_index].update(range(sort_key[-1], sort_key[-1] + length))

    for row, removed in zip(
        collect_in_input_order(
            remove_repeated_words(make_docs_df(spark, docs), length, crowd), len(docs)
        ),
        removed_by_doc,
    ):
        words = split_words(row["text"])
        assert (row["n_words"], row["n_removed"], row["removed_spans"]) == (
            len(words),
            len(removed),
            positions_to_spans(removed),
        )
        assert split_words(row["kept_text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["kept_text"] == row["text"]


def test_preserves_extra_columns_of_any_type_and_name(spark):
    docs_df = spark.range(2).selectExpr(
        "int(id) AS doc_id",
        "'some words' AS text",
        "timestamp_seconds(id) AS `seen.at`",
        "map('a', array(id, NULL)) AS `two words`",
        "IF(id = 0, NULL, struct(1.5 AS amount, DATE'2025-03-01' AS day)) AS part",
    )
    assert (
        sorted(
            row[: len(docs_df.columns)]
            for row in remove_repeated_words(docs_df).collect()
        )
        == docs_df.collect()
    )


def test_byte_dedup_handles_empty_input(spark):
    assert remove_repeated_bytes(make_docs_df(spark, [])).collect() == []


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="fit one index"):
        remove_repeated_bytes(make_docs_df(spark, []), crowd=10**6)
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_words(make_docs_df(spark, []), min_words=0)
