"""Test the model-based operators: PPM against a reference implementation, and classifiers on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from cartload.llm import attention, queries
from cartload.llm.language_id import identify_languages, train_language_model
from cartload.llm.lm_scoring import score_texts, train_model
from cartload.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_in_input_order,
    lowered,
    make_random_text,
    with_edge_case_rows,
    split_words,
)

END_SYMBOL = 256


class ReferencePpm:
    """Reference PPM implementation with escape method C that tracks excluded symbols in a set."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for backoff in range(order + 1):
                self.counts[context[backoff:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[tuple[int, ...], int]]:
        symbols = (*[END_SYMBOL] * self.order, *lowered(text).encode(), END_SYMBOL)
        return [
            (symbols[pos - self.order : pos], symbols[pos])
            for pos in range(self.order, len(symbols))
        ]

    def probability(self, context: tuple[int, ...], symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            candidates = {
                candidate: n
                for candidate, n in self.counts[context[backoff:]].items()
                if candidate not in excluded
            }
            total = sum(candidates.values()) + len(candidates)
            if symbol in candidates:
                return escape_prob * candidates[symbol] / total
            escape_prob *= len(candidates) / total if candidates else 1
            excluded |= candidates.keys()
        return escape_prob / (257 - len(excluded))


@pytest.mark.parametrize("order", [2, 6])
def test_scores_match_reference_implementation(spark, order):
    train_docs = with_edge_case_rows(
        make_random_text(seed, 80, "abcDé") for seed in range(12)
    )
    docs = with_edge_case_rows(
        [
            *(make_random_text(seed, 60, "abcdéxy") for seed in range(9)),
            train_docs[0][1],
            make_random_text(9, 6000),
        ]
    )
    reference = ReferencePpm([text for _, text in train_docs], order)
    for context, _ in reference.steps("abxa"):
        assert sum(
            reference.probability(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)
    counts = Counter(
        token
        for _, text in train_docs
        for token in (*split_words(lowered(text)), END_SYMBOL)
    )

    scored_df = score_texts(
        make_docs_df(spark, docs),
        train_model(make_docs_df(spark, train_docs), order),
        chunk_bytes=1000,
    )
    for row in collect_in_input_order(scored_df, len(docs)):
        steps, token_counts = reference.steps(row["text"]), [
            counts[token] for token in (*split_words(lowered(row["text"])), END_SYMBOL)
        ]
        assert row["score"] == pytest.approx(
            sum(math.log10(reference.probability(*step)) for step in steps)
        )
        assert row["bits_per_byte"] == pytest.approx(
            -row["score"] * math.log2(10) / len(steps)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["train_tokens"] == counts.total()
        baseline = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(baseline)


def test_scores_chunk_spanning_multiple_arrow_batches(spark):
    texts = ["ab ab", "Ab c", "x", None]
    rows_per_batch = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    docs = list(enumerate(texts * (rows_per_batch // len(texts) + 2)))
    reference = ReferencePpm(texts[:2], 4)
    counts = Counter({"ab": 3, "c": 1, END_SYMBOL: 2})

    scored_df = score_texts(
        make_docs_df(spark, docs).coalesce(1),
        train_model(make_docs_df(spark, docs[:2]), 4),
    )
    for row in collect_in_input_order(scored_df, len(docs)):
        steps, token_counts = reference.steps(row["text"]), [
            counts[token] for token in (*split_words(lowered(row["text"])), END_SYMBOL)
        ]
        assert row["score"] == pytest.approx(
            sum(math.log10(reference.probability(*step)) for step in steps)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        baseline = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(baseline)


def test_model_trained_on_empty_corpus_is_uniform(spark):
    model = train_model(make_docs_df(spark, []))
    (row,) = score_texts(make_docs_df(spark, [(1, "ab")]), model).collect()
    assert (row.score, row.base_score, row.n_known) == (
        pytest.approx(-3 * math.log10(257)),
        0,
        0,
    )
    assert score_texts(make_docs_df(spark, []), model).collect() == []


def test_language_model_training_excludes_held_out_documents(spark, small_data_dir):
    rows = queries.language_model_scores(spark, small_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    per_token_scores = [
        mean(row.score / row.n_tokens for row in rows if row.held_out == held_out)
        for held_out in (True, False)
    ]
    assert per_token_scores[0] < per_token_scores[1] < 0


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    true_labels = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.language_predictions(spark, data_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )


def test_language_id_handles_edge_cases_ties_and_missing_labels(spark):
    samples = [
        (make_random_text(1, 99, "abc"), "one"),
        (make_random_text(1, 99, "abc"), "twin"),
        (make_random_text(2, 99, "xyж"), "two"),
        (None, None),
    ]
    train_df = spark.createDataFrame(
        [*samples, ("qqq", None)], "text string, lang string"
    )
    model = train_language_model(train_df)
    docs = with_edge_case_rows(
        [make_random_text(3, 9, "ABC"), make_random_text(4, 90_000, "XYЖ"), "12 ²"]
    )
    rows = collect_in_input_order(
        identify_languages(
            make_docs_df(spark, docs).selectExpr("*", "'' AS score"), model
        ),
        len(docs),
    )
    assert model.languages == ("one", "twin", "two")
    assert [(row["lang_pred"], round(row["score"], 6)) for row in rows[:3]] == [
        ("one", 0.5),
        ("two", 1),
        ("und", 0),
    ]
    assert all(
        (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        for row in rows
    )
    assert identify_languages(make_docs_df(spark, []), model).collect() == []
    assert (
        identify_languages(
            make_docs_df(spark, docs), train_language_model(train_df.limit(0))
        )
        .first()
        .lang_pred
        == "und"
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in attention.init_weights(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = weights | {name: weights[name] + delta}
        scores = attention.forward(
            perturbed, features @ perturbed["encoder"], offsets
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, features, offsets, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_is_highest_on_low_quality_passage(spark):
    # The spam text is synthetic.
    texts = [
        f"{make_random_text(seed, 500)} {'BUY $$$ ' * 40 * (seed % 2)}"
        for seed in range(160)
    ]
    docs = with_edge_case_rows([*texts, make_random_text(1, 100_000)])
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(120)),
        (0, 1),
        (None, 1),
        (130, None),
        (10**6, 0),
    ]
    weights = train_quality_model(
        make_docs_df(spark, docs),
        spark.createDataFrame(labels, "doc_id long, quality int"),
        steps=300,
    )
    rows = collect_in_input_order(
        score_quality(make_docs_df(spark, docs), weights), len(docs)
    )
    assert [row["score"] > 0.7 for row in rows[120:160]] == [True, False] * 20
    assert all(
        np.argmax(row["attention"]) == len(row["attention"]) - 1
        for row in rows[121:160:2]
    )
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1)
        for row in rows
    )
    assert rows[-5]["score"] == pytest.approx(rows[0]["score"])


def test_quality_score_is_one_half_with_empty_training_sample(spark):
    docs_df = make_docs_df(
        spark, list(enumerate([make_random_text(1, 20), *EDGE_CASE_TEXTS]))
    )
    weights = train_quality_model(
        docs_df,
        spark.createDataFrame([(0, 1)], "doc_id long, quality int"),
        sample_bytes=10,
    )
    assert {row.score for row in score_quality(docs_df, weights).collect()} == {0.5}
    assert score_quality(make_docs_df(spark, []), weights).collect() == []


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    true_labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    rows = [
        row
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if true_labels[row.doc_id] == label
            )
            > 0.8
        )
