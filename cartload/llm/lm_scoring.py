"""Text scoring by code length under a pretrained PPM model, with a unigram baseline.

The model consists of two tables that grow with the corpus and are neither pruned nor broadcast. Scoring extracts the
distinct n-grams and words of each chunk of texts, joins them to the model, and sums their log probabilities per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays
from cartload.llm.ppm import ORDERS, extract_ngrams, compute_log_probabilities
from cartload.llm.staging import (
    split_batches_by_chunk,
    with_chunk_id,
    cogroup_by_chunk,
    stage_with_row_ids,
    stage_with_cleanup,
    select_output_columns,
    stage,
)
from cartload.llm.texts import Columns, TextBatch, ddl_to_arrow_schema, table

ORDER = 4
CHUNK_BYTES = 8 << 20

_TRAINING_BYTES = 16 << 20
_SLICE_BYTES = 1 << 18
_BATCHES_PER_PACK = 20
_COUNTS_SCHEMA = "gram long, word binary, count long"
_SCORES_SCHEMA = (
    "row long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class CorpusModel:
    """Byte n-gram counts (`gram`, `count`) and token counts (`word`, `count`). The empty word marks end of text."""

    grams: DataFrame
    words: DataFrame
    order: int


def _tokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens (each text's words plus an end-of-text token) and the per-text offsets into them."""
    words = texts.words()
    word_bytes = TextBatch.of(words.column())
    boundaries = np.insert(
        word_bytes.offsets, words.offsets[1:], word_bytes.offsets[words.offsets[1:]]
    )
    return TextBatch(word_bytes.data, boundaries).column().cast(
        pa.binary()
    ), words.offsets + np.arange(len(texts) + 1)


def _merge_counts(parts: Iterator[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    values, counts = pa.concat_arrays(
        [pc.value_counts(part) for part in parts]
    ).flatten()
    encoded = values.dictionary_encode()
    return encoded.dictionary, np.bincount(
        encoded.indices.to_numpy(), counts.to_numpy()
    )


def _count_ngrams_and_tokens(
    texts: TextBatch, order: int, schema: pa.Schema
) -> pa.Table:
    ngrams, ngram_counts = _merge_counts(
        extract_ngrams(part.lowered(), order)[0] for _, part in texts.slices()
    )
    words, word_counts = _merge_counts(
        _tokenize(part.lowered())[0] for _, part in texts.slices()
    )
    ngram_table = table(
        {"gram": ngrams, "word": pa.nulls(len(ngrams)), "count": ngram_counts}, schema
    )
    word_table = table(
        {"gram": pa.nulls(len(words)), "word": words, "count": word_counts}, schema
    )
    return pa.concat_tables([ngram_table, word_table])


def train_model(docs: DataFrame, order: int = ORDER) -> CorpusModel:
    """Count the n-grams and tokens in all texts after lowercasing ASCII letters. Rows are not deduplicated."""
    if order not in ORDERS:
        raise ValueError(f"order must be from {ORDERS[0]} to {ORDERS[-1]}")
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in TextBatch.of(batch["text"]).slices(_TRAINING_BYTES):
                yield from _count_ngrams_and_tokens(texts, order, schema).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        compute_partial_counts, _COUNTS_SCHEMA
    )
    counts = stage(
        partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count"))
    )
    ngrams, words = (
        counts.where(F.col(key).isNotNull()).select(key, "count")
        for key in ("gram", "word")
    )
    return CorpusModel(ngrams, words, order)


def _pack_by_chunk(df: DataFrame, key: str) -> DataFrame:
    """Pack (`chunk`, key, `value`) rows into per-chunk arrays, which are much cheaper to shuffle and sort."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_PER_PACK)):
            chunks = pa.Table.from_batches(batch_group).group_by(
                "chunk", use_threads=False
            )
            packed = chunks.aggregate([(key, "list"), ("value", "list")])
            yield from packed.rename_columns(
                {f"{key}_list": key, "value_list": "value"}
            ).to_batches()

    schema = f"chunk long, {key} array<{dict(df.dtypes)[key]}>, value array<double>"
    return df.mapInArrow(pack_batches, schema)


def _unpack_chunks(packed: pa.Table, key: str) -> pa.Table:
    return pa.table(
        [
            pc.list_flatten(column)
            for column in packed.select([key, "value"]).drop_null()
        ],
        [key, "value"],
    )


def _values(texts: DataFrame, model: CorpusModel) -> DataFrame:
    """Look up the log10 probability of each n-gram and the count of each in-vocabulary word, per chunk."""
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)
    order = model.order

    def extract_join_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in split_batches_by_chunk(batches):
            join_keys = _count_ngrams_and_tokens(
                TextBatch.of(batch["text"]), order, schema
            ).drop_columns("count")
            yield from join_keys.append_column(
                "chunk", pa.array(np.full(len(join_keys), chunk_id))
            ).to_batches()

    join_keys = stage(
        texts.mapInArrow(extract_join_keys, "gram long, word binary, chunk long")
    )
    ngrams, words = (
        join_keys.where(F.col(key).isNotNull()).select("chunk", key)
        for key in ("gram", "word")
    )
    ngram_log_probs = ngrams.join(
        compute_log_probabilities(ngrams, model.grams, order), "gram"
    )
    word_counts = words.join(
        model.words.select("word", F.col("count").cast("double").alias("value")), "word"
    )
    return _pack_by_chunk(ngram_log_probs, "gram").unionByName(
        _pack_by_chunk(word_counts, "word"), allowMissingColumns=True
    )


def _sum_log_probabilities(
    texts: TextBatch, ngram_log_probs: pa.Table, order: int
) -> np.ndarray:
    """Sum the n-gram log10 probabilities of each text."""
    ngram_keys = pd.Index(ngram_log_probs["gram"].to_numpy())
    # Deduplicate the keys: a chunk read in several batches emits an n-gram once per batch that contains it.
    is_first = ~ngram_keys.duplicated()
    index = ngram_keys[is_first]
    log_probs = ngram_log_probs["value"].to_numpy()[is_first]
    totals = []
    for _, part in texts.slices(_SLICE_BYTES):
        ngrams, offsets = extract_ngrams(part.lowered(), order)
        totals.append(
            arrays.segment_sums(
                log_probs[index.get_indexer(ngrams.to_numpy())], offsets
            )
        )
    return np.concatenate(totals)


def _score_baseline(
    texts: TextBatch, word_counts: pa.Table, denominator: int
) -> Columns:
    parts = [_tokenize(part.lowered()) for _, part in texts.slices(_SLICE_BYTES)]
    word_indices = (
        pc.index_in(
            pa.chunked_array([tokens for tokens, _ in parts]), word_counts["word"]
        )
        .fill_null(-1)
        .to_numpy()
    )
    lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
    counts = np.append(word_counts["value"].to_numpy(), 0)
    offsets = arrays.lengths_to_offsets(lengths)
    return {
        "n_tokens": lengths,
        "n_known": arrays.segment_sums((counts > 0)[word_indices], offsets, np.int32),
        "base_score": arrays.segment_sums(
            np.log10((counts + 1) / denominator)[word_indices], offsets
        ),
    }


def score_texts(
    docs: DataFrame, model: CorpusModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add `score` (the log10 probability of a text's lowercased bytes and end-of-text marker) and `bits_per_byte`.

    The unigram baseline splits on ASCII whitespace and appends an end-of-text token. It adds `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens` and `base_score` (log10 probability with add-one smoothing). Null or empty
    texts consist of the end-of-text marker only. A model trained on an empty corpus treats all bytes as equally likely.
    """
    train_tokens, vocab_size = model.words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    schema = ddl_to_arrow_schema(_SCORES_SCHEMA)
    order = model.order

    def score_chunk(chunk: pa.Table, packed_values: pa.Table) -> pa.Table:
        ngram_log_probs = _unpack_chunks(packed_values, "gram")
        word_counts = _unpack_chunks(packed_values, "word")
        texts = TextBatch.of(chunk["text"])
        scores = {
            "row": chunk["row"],
            "score": _sum_log_probabilities(texts, ngram_log_probs, order),
        }
        return table(
            {
                **scores,
                **_score_baseline(texts, word_counts, train_tokens + vocab_size + 1),
            },
            schema,
        )

    corpus = stage_with_row_ids(docs)
    texts = with_chunk_id(corpus.select("part", "row", "doc.text"), chunk_bytes)
    scores = stage_with_cleanup(
        docs.sparkSession,
        lambda: cogroup_by_chunk(texts, _values(texts, model)).applyInArrow(
            score_chunk, _SCORES_SCHEMA
        ),
    )
    output_columns = {name: F.col(name) for name in schema.names[1:]}
    output_columns["train_tokens"] = F.lit(train_tokens).cast("long")
    output_columns["bits_per_byte"] = (
        -F.col("score") / F.log10(F.lit(2)) / (F.col("size") + 1)
    )
    return select_output_columns(corpus.join(scores, "row"), output_columns)
