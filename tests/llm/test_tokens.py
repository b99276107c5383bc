"""Tests for encoding, decoding and prefix token counts against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import json
import random
from itertools import accumulate, pairwise

import pytest
import tiktoken
from tokenizers import Tokenizer

from cartload.llm import byte_bpe, queries
from cartload.llm.token_counts import BpeMerges, count_tokens, truncate
from tests.llm.corpus import (
    make_text_batch,
    make_docs_df,
    collect_in_input_order,
    make_random_text,
    with_edge_case_rows,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = (
    *"   \n\t\r\x0b\x1c\x85  　''strevmld1٣!<-é漢🙂́\x00",
    *(
        "'re",
        "'ll",
        "'S",
        " the",
        "ing",
        "tion",
        "aaaa",
        "2024",
        "...",
        "<|endoftext|>",
        "<|end",
        "Привет",
        "…",
    ),
)


def make_fuzzed_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_ranks(
        queries.resolve_tokenizer_path(queries.ENCODING_FILE)
    )


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        queries.resolve_tokenizer_path(queries.ENCODING_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def merges() -> BpeMerges:
    return BpeMerges.from_json(queries.resolve_tokenizer_path(queries.COUNTING_FILE))


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.COUNTING_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, encoding):
    docs = with_edge_case_rows(
        [
            *make_fuzzed_texts(3000),
            make_random_text(1, 50_000),
            "a" * 5001,
            "ab" * 999,
            "-" * 777,
            " " * 300 + "x",
        ]
    )
    encoded_df = byte_bpe.encode(
        make_docs_df(spark, docs).selectExpr("*", "0 AS token_ids"),
        vocabulary,
        with_offsets=True,
    )
    for row in collect_in_input_order(
        byte_bpe.decode(encoded_df, vocabulary), len(docs)
    ):
        text = row["text"] or ""
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)
        byte_to_char = [
            index for index, character in enumerate(text) for _ in character.encode()
        ]
        byte_spans = pairwise(
            accumulate(
                map(len, encoding.decode_tokens_bytes(row["token_ids"])), initial=0
            )
        )
        assert row["token_offsets"] == [
            {"start": byte_to_char[start], "end": byte_to_char[end - 1] + 1}
            for start, end in byte_spans
        ]


def test_one_merge_per_token_matches_tiktoken_in_random_contexts(vocabulary, encoding):
    assert (
        len(json.loads(vocabulary.definition)["model"]["merges"])
        <= len(vocabulary.tokens) - 256
    )
    token_texts = [
        token.decode(errors="ignore") for token in vocabulary.tokens if token
    ]
    rng = random.Random(5)
    texts = [
        rng.choice(token_texts) + token_text.strip() + rng.choice(token_texts).strip()
        for token_text in token_texts
    ]
    texts += [
        token_text + rng.choice(token_texts).strip() for token_text in token_texts
    ]
    ids, offsets = byte_bpe._CachingEncoder(
        vocabulary.definition, vocabulary.byte_table()
    )(make_text_batch(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encoding.encode_ordinary, texts)
    )


def test_cached_and_evicted_words_encode_identically(vocabulary, encoding, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 700)
    encoder = byte_bpe._CachingEncoder(vocabulary.definition, vocabulary.byte_table())
    for text in (make_random_text(seed % 4, 80, "abé") for seed in range(12)):
        assert encoder(make_text_batch([text]))[0].tolist() == encoding.encode_ordinary(
            text
        )
    assert 0 < sum(map(len, encoder.words.to_pylist())) <= 700


def test_decoding_replaces_invalid_ids_and_incomplete_utf8(spark, vocabulary, encoding):
    lead_id, continuation_id = (
        encoding.encode_single_token(bytes([byte])) for byte in "é".encode()
    )
    token_ids_df = spark.createDataFrame(
        [([lead_id, continuation_id],), ([lead_id],), ([None, -1, 10**6],), (None,)],
        "token_ids array<int>",
    )
    decoded = byte_bpe.decode(token_ids_df, vocabulary).collect()
    assert [row.decoded_text for row in decoded] == ["é", "�", "�" * 3, ""]
    assert decoded[1].decoded_bytes == b"\xc3"


def test_invalid_utf8_input_bytes_are_replaced(
    spark, vocabulary, encoding, merges, count
):
    # Deliberately corrupted for the test.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert byte_bpe.encode(
        docs_df, vocabulary
    ).first().token_ids == encoding.encode_ordinary("a�b")
    assert count_tokens(docs_df, merges).first().n_tokens == count("a�b")


def test_prefix_token_counts_match_encoding_each_prefix(spark, merges, count):
    docs = with_edge_case_rows(
        [*make_fuzzed_texts(1500), make_random_text(2, 60), "=" * 200, "a" * 99]
    )
    budgets = (0, 3, 12)
    for row in collect_in_input_order(
        count_tokens(make_docs_df(spark, docs), merges, budgets, keep_table=True),
        len(docs),
    ):
        text = row["text"] or ""
        counts = [count(text[:length]) for length in range(len(text) + 1)]
        assert (row["prefix_tokens"], row["n_tokens"]) == (counts[1:], counts[-1])
        assert row["fitting_chars"] == [
            max(length for length, n_tokens in enumerate(counts) if n_tokens <= budget)
            for budget in budgets
        ]


def test_long_texts_are_fully_counted_and_truncated_to_the_budget(spark, merges, count):
    docs = list(enumerate([make_random_text(3, 200_000), "ab" * 50_000, "short", None]))
    for row, (_, text) in zip(
        collect_in_input_order(
            truncate(make_docs_df(spark, docs), merges, 100), len(docs)
        ),
        docs,
    ):
        assert row["n_tokens"] == count(text)
        assert count(row["text"]) == min(count(text), 100)
        assert row["text"] == text or text.startswith(row["text"])


def test_tokenization_handles_empty_input(spark, vocabulary, merges):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_docs_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    assert count_tokens(make_docs_df(spark, []), merges).collect() == []


def test_token_queries_match_reference_libraries_on_sample_documents(
    spark, small_data_dir, encoding, count
):
    texts = dict(
        queries.read_table(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.token_round_trip(spark, small_data_dir).collect():
        ids = encoding.encode_ordinary(texts[row.doc_id])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), texts[row.doc_id])
        ]
        assert row[1:] == (len(ids), *digests)
    expected = {
        (doc_id, len(text.encode()), count(text), count(text) > 512)
        for doc_id, text in texts.items()
    }
    assert {
        row[:4] for row in queries.token_counts(spark, small_data_dir).collect()
    } == expected
