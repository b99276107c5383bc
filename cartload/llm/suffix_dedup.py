"""Byte-level substring deduplication using sharded suffix arrays, removing every occurrence of a long repeat.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded in a way that preserves all matches.
A window's *anchor* is its minimizer (the minimum hash of the shorter substrings it contains), and consecutive windows
with the same anchor form a *fragment*. Identical windows have the same anchor, so fragments are sharded by anchor and
those whose anchor occurs only once are skipped. Each shard finds exact repeats using its Burrows-Wheeler transform.

Identical fragments are indexed once, with a count. Fragments whose anchor is too frequent for one shard are processed
recursively as a separate corpus with longer anchors. The longest anchor is the full window, which eliminates the skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays, bwt, spans
from cartload.llm.staging import (
    join_to_corpus,
    hash_bucket,
    digest,
    grand_total,
    compute_group_count,
    stage_with_row_ids,
    stage_with_cleanup,
    stage,
)
from cartload.llm.texts import Columns, TextBatch, ddl_to_arrow_schema, table

MIN_BYTES = 200
HOT_KEY_THRESHOLD = 1024

_WINDOWS_PER_FRAGMENT = 256
_SHARD_BYTES = 4 << 20
# Batch sizes for computing anchors and building suffix arrays, chosen to fit in the CPU cache.
_SCAN_BYTES = 1 << 16
_INDEX_BYTES = 1 << 18


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    minima = np.concatenate((values, np.zeros(width - 1, values.dtype)))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima


def _split_fragments(
    texts: TextBatch, window: int, anchor_bytes: int
) -> tuple[np.ndarray, Columns]:
    """Split texts into fragments, returning each fragment's source text index and the fragment columns."""
    hashes = arrays.rolling_hashes(texts.data, anchor_bytes)
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
    stops = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    bounds = np.unique(
        np.concatenate((arrays.run_starts(anchors), texts.offsets, stops))
    )
    split_counts = -(-np.diff(bounds) // _WINDOWS_PER_FRAGMENT)
    bounds = np.append(
        np.repeat(bounds[:-1], split_counts)
        + _WINDOWS_PER_FRAGMENT * arrays.concat_ranges(0, split_counts),
        bounds[-1],
    )
    # A fragment can only contain an internal repeat if its anchor is unchanged after one occurrence leaves the window.
    anchor_recurs = (hashes == anchors) & (anchors == np.roll(anchors, -1))
    text_indices = arrays.sequence_index_at(texts.offsets, bounds[:-1])
    has_full_window = bounds[:-1] < stops[text_indices]
    text_indices = text_indices[has_full_window]
    starts = bounds[:-1][has_full_window]
    return text_indices, {
        "start": starts - texts.offsets[text_indices],
        "length": np.diff(bounds)[has_full_window] + window - 1,
        "anchor": anchors[starts].view(np.int64),
        "uses": 1
        + arrays.segment_sums(anchor_recurs, bounds, np.int64)[has_full_window],
    }


def _find_shared_fragments(
    texts_df: DataFrame, window: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Locate the fragments whose anchor occurs more than once, flagging hot anchors as `crowded`."""
    schema = "row long, start int, length int, anchor long, uses long"
    arrow_schema = ddl_to_arrow_schema(schema)

    def generate_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [arrow_schema.empty_table()]
            for row_slice, texts in TextBatch.of(batch["bytes"]).slices(_SCAN_BYTES):
                text_indices, columns = _split_fragments(texts, window, anchor_bytes)
                uses = (
                    columns["uses"]
                    * batch["copies"][row_slice].to_numpy()[text_indices]
                )
                tables.append(
                    table(
                        {
                            **columns,
                            "row": batch["row"][row_slice].take(text_indices),
                            "uses": uses,
                        },
                        arrow_schema,
                    )
                )
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    fragments_df = stage(texts_df.mapInArrow(generate_fragments, schema))
    anchors_df = fragments_df.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), (F.count("*") > crowd).alias("crowded")
    )
    return stage(
        fragments_df.drop("uses").join(
            stage(anchors_df.filter("uses > 1").drop("uses")), "anchor"
        )
    )


def _with_fragment_bytes(fragments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add each fragment's `bytes`, their `digest`, and the `copies` count of its source text."""
    schema = "row long, copies long, start int, length int, anchor long, crowded boolean, bytes binary"
    arrow_schema = ddl_to_arrow_schema(schema)

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in TextBatch.of(batch["bytes"]).slices():
                locations, offsets = arrays.flat(batch["places"][row_slice])
                text_indices = arrays.sequence_indices(offsets)
                columns = dict(zip(locations.type.names, locations.flatten()))
                columns |= {
                    name: batch[name][row_slice].take(text_indices)
                    for name in ("row", "copies")
                }
                starts = texts.offsets[text_indices] + columns["start"].to_numpy()
                columns["bytes"] = texts.excerpts(
                    starts, starts + columns["length"].to_numpy()
                )
                yield from table(columns, arrow_schema).to_batches()

    locations = F.sort_array(
        F.collect_list(F.struct("start", "length", "anchor", "crowded"))
    )
    joined_df = join_to_corpus(
        texts_df, fragments_df.groupBy("row").agg(locations.alias("places"))
    )
    return stage(
        joined_df.mapInArrow(extract_fragments, schema).withColumn(
            "digest", digest("bytes")
        )
    )


def _find_fragment_repeats(fragments_df: DataFrame, window: int) -> DataFrame:
    """Return `digest` and `spans` for each distinct fragment with repeats. The input must not be skewed by anchor."""
    schema = f"digest binary, spans {spans.SPANS_TYPE}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        grouped = shard.group_by(["anchor", "digest", "bytes"], use_threads=False)
        shard = grouped.aggregate([("copies", "sum")]).sort_by("anchor")
        texts = TextBatch.of(shard["bytes"])
        copies = shard["copies_sum"].to_numpy()
        anchor_offsets = np.append(
            arrays.run_starts(shard["anchor"].to_numpy()), len(shard)
        )
        span_arrays = []
        for start, stop in anchor_offsets[
            np.array(arrays.batch_ranges(texts.offsets[anchor_offsets], _INDEX_BYTES))
        ]:
            batch = texts.between(start, stop)
            span_arrays.append(
                spans.mask_to_spans(
                    bwt.find_repeated_bytes(batch, copies[start:stop], window),
                    batch.offsets,
                )
            )
        return table(
            {"digest": shard["digest"], "spans": pa.concat_arrays(span_arrays)},
            arrow_schema,
        )

    num_shards = compute_group_count(
        fragments_df.sparkSession, grand_total(fragments_df, "length"), _SHARD_BYTES
    )
    sharded_df = fragments_df.select(
        "anchor",
        "digest",
        "bytes",
        "copies",
        hash_bucket(num_shards, "anchor").alias("shard"),
    )
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(find_shard_repeats, schema)
        .filter(F.size("spans") > 0)
    )


def _find_repeated_spans(
    corpus: DataFrame,
    copies_expr: str,
    window: int,
    anchor_lengths: Sequence[int],
    crowd: int,
) -> DataFrame:
    """Return the repeated `spans` per corpus `row`. `copies_expr` is a SQL expression for each text's copy count."""
    texts_df = corpus.selectExpr(
        "part", "row", "CAST(doc.text AS binary) AS bytes", f"{copies_expr} AS copies"
    )
    anchor_bytes, *remaining_lengths = anchor_lengths
    fragments_df = _with_fragment_bytes(
        _find_shared_fragments(texts_df, window, anchor_bytes, crowd), texts_df
    )
    repeats_df = _find_fragment_repeats(fragments_df.filter("NOT crowded"), window)
    if not fragments_df.filter("crowded").isEmpty():
        grouped = fragments_df.filter("crowded").groupBy(
            "anchor", "digest", "bytes", "length"
        )
        distinct_df = grouped.agg(F.sum("copies").alias("copies"))
        if remaining_lengths:
            hot_corpus = stage_with_row_ids(
                distinct_df.withColumnRenamed("bytes", "text")
            )
            hot_repeats_df = hot_corpus.join(
                stage(
                    _find_repeated_spans(
                        hot_corpus, "doc.copies", window, remaining_lengths, crowd
                    )
                ),
                "row",
            )
            repeats_df = repeats_df.union(hot_repeats_df.select("doc.digest", "spans"))
        else:
            repeats_df = repeats_df.union(
                _find_fragment_repeats(stage(distinct_df), window)
            )
    spans_df = fragments_df.join(repeats_df, "digest").select(
        "row", F.col("start").alias("base"), F.inline("spans")
    )
    return spans.merged(
        spans_df.selectExpr("row", "base + start AS start", "base + end AS end"), "row"
    )


def _remove_byte_spans(texts: TextBatch, removed: pa.Array) -> Columns:
    is_removed = arrays.span_mask(
        *spans.to_batch_positions(removed, texts.offsets), len(texts.data)
    )
    return {"n_bytes": texts.lengths, "kept_bytes": texts.keeping(~is_removed).column()}


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `removed_spans` (maximal removed spans, as byte offsets) and `kept_bytes`, which is binary because
    a span may end mid-character. All occurrences are removed, including the first and any that overlap within a text.
    Matches never cross text boundaries. IDs are ignored, so duplicate rows match each other. A null or empty text has
    no kept or removed bytes. `crowd` is the hot-key threshold: anchors with more fragments are split further, which
    gives the same result.
    """
    if (
        min_bytes < 1
        or crowd * (min_bytes + _WINDOWS_PER_FRAGMENT) + 2 * _INDEX_BYTES
        > bwt.MAX_SYMBOLS
    ):
        raise ValueError(
            "min_bytes must be positive, and `crowd` fragments of that length must fit one index"
        )
    corpus = stage_with_row_ids(docs)
    anchor_lengths = sorted({-(-min_bytes // 6), -(-2 * min_bytes // 3), min_bytes})
    spans_df = stage_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(corpus, "1L", min_bytes, anchor_lengths, crowd),
    )
    return spans.remove_spans(
        corpus, spans_df, _remove_byte_spans, "n_bytes long, kept_bytes binary"
    )
