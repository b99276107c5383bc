"""Test benchmark contamination detection against a brute-force reference."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from cartload.llm.decontamination import find_contamination
from tests.llm.corpus import (
    make_docs_df,
    collect_in_input_order,
    lowered,
    make_random_text,
    positions_to_spans,
    with_edge_case_rows,
)

# Synthetic benchmark data.
QUESTION = make_random_text(1, 40)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{make_random_text(2, 5)} {QUESTION}"),
    (3, "What is 6 x 7?"),
    (4, "Zebra"),
    (5, "la " * 30),
    (None, make_random_text(3, 13)),
    (6, None),
    (7, "?!"),
    *((20 + n, " ".join(make_random_text(n, 3, "ab"))) for n in range(20)),
]


def split_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))


@pytest.mark.parametrize("part_bytes", [1 << 20, 700], ids=["whole", "in parts"])
def test_contamination_matches_brute_force(spark, part_bytes):
    words = QUESTION.split()
    texts = [
        f"{make_random_text(4, 20)}. {QUESTION.replace('a', 'A').replace(' ', ', ')}",
        " ".join(words[:12]),
        " ".join(words[12:24]),
        # Exactly at the 5% threshold, and just below it with one more word.
        *(
            f"{make_random_text(5, count, 'xyz')} {' '.join(words[5:18])}"
            for count in (247, 248)
        ),
        "so: what is 6 X 7 ... a zebra, or zebras",
        "la " * 3000,
        f"{make_random_text(6, 50_000, 'xyz')} {make_random_text(3, 13)}",
        *(" ".join(make_random_text(n + 50, 100, "ab")) for n in range(20)),
    ]
    docs = with_edge_case_rows(texts)
    ngram_index = defaultdict(set)
    for item_id, item_words in (
        (item_id, split_normalized_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index[item_words[start : start + 13]].add(item_id)

    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    result_df = find_contamination(
        make_docs_df(spark, docs).selectExpr("*", "1 AS item_ids"),
        benchmark_df,
        part_bytes=part_bytes,
    )
    rows = collect_in_input_order(result_df, len(docs))
    for row in rows:
        words = split_normalized_words(row["text"])
        spans = [
            (n, n + width)
            for width in range(1, 14)
            for n in range(len(words) - width + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        hit_positions = {pos for span in spans for pos in range(*span)}
        item_ids = {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        } - {None}
        assert (row["n_words"], row["n_hit"], row["hit_spans"]) == (
            len(words),
            len(hit_positions),
            positions_to_spans(hit_positions),
        )
        assert row["item_ids"] == sorted(map(str, item_ids))
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        )
    assert [row["contaminated"] for row in rows[:5]] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_empty_inputs_report_no_contamination(spark):
    empty_benchmark_df = spark.createDataFrame([], "item_id long, text string")
    assert (
        find_contamination(make_docs_df(spark, []), empty_benchmark_df).collect() == []
    )
    result_df = find_contamination(
        make_docs_df(spark, [(1, QUESTION)]), empty_benchmark_df
    )
    assert result_df.select(
        "n_words", "n_hit", "item_ids", "contaminated"
    ).collect() == [(40, 0, [], False)]
