"""Word-level substring deduplication using fixed-size blocks, keeping the first occurrence in the corpus.

Each text is split into blocks of half a window, so every window contains at least one full block. Blocks are indexed
by hash and probed with the rolling hash at each word position. Each hit is shuffled with its surrounding words to the
matching blocks and extended against them word by word. Matches that reach the window length are duplicates, and
matches from adjacent blocks are merged into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays, spans
from cartload.llm.lookup import CELL_SCHEMA, ShardedLookup
from cartload.llm.staging import (
    split_batches_by_chunk,
    with_chunk_id,
    cogroup_by_chunk,
    hash_bucket,
    digest,
    grand_total,
    compute_group_count,
    stage_with_row_ids,
    stage_with_cleanup,
    stage,
)
from cartload.llm.texts import Columns, TextBatch, ddl_to_arrow_schema, table

MIN_WORDS = 20
# Per-chunk hash counts must fit in seven bits; the remaining bit flags block hashes.
HOT_KEY_THRESHOLD = 126

_HIT, _CROWDED = 1, 2
_CHUNK_BYTES = 4 << 20
_TYPICAL_WORD_BYTES = 6
_HITS_PER_GROUP = 20_000
_HITS_SCHEMA = (
    "row long, rank long, position int, crowded boolean, anchor long, words binary"
)
_REPEATS_SCHEMA = "row long, start long, end long"


@dataclass(frozen=True)
class _WindowLayout:
    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def before(self) -> int:
        """Maximum number of words in a window before its first full block."""
        return self.block - 1


def _probe_block_hashes(
    corpus: DataFrame, lookup: ShardedLookup, layout: _WindowLayout, crowd: int
) -> DataFrame:
    """Find each chunk's rolling hashes that match a block hash and occur more than once in the corpus."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in split_batches_by_chunk(batches):
            words = TextBatch.of(batch["text"]).words()
            starts = arrays.window_starts(words.offsets, layout.block)
            is_block = arrays.concat_ranges(0, words.counts)[starts] % layout.block == 0
            hashes = arrays.rolling_hashes(words.hashes(), layout.block)[starts]
            flagged_keys = np.sort(lookup.keys(hashes) << 1 | is_block)
            offsets = np.append(arrays.run_starts(flagged_keys >> 1), len(flagged_keys))
            last_per_key = flagged_keys[offsets[1:] - 1]
            counts = np.minimum(np.diff(offsets), HOT_KEY_THRESHOLD + 1).astype(
                np.uint8
            )
            yield lookup.ask(
                chunk_id,
                last_per_key >> 1,
                counts << 1 | (last_per_key & 1).astype(np.uint8),
            )

    def classify_hashes(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        counts = np.add.reduceat(
            values >> 1, group_starts, dtype=np.uint32
        ) * np.maximum.reduceat(values & 1, group_starts)
        return np.select(
            [counts > crowd, counts > 1], np.uint8([_CROWDED, _HIT]), np.uint8(0)
        )

    return stage(
        lookup.answer(
            corpus.select("chunk", "text").mapInArrow(build_requests, CELL_SCHEMA),
            np.uint8,
            classify_hashes,
        )
    )


def _find_hits(corpus: DataFrame, layout: _WindowLayout, crowd: int) -> DataFrame:
    """Return each hit with its surrounding `words`. For hot keys, return each candidate window instead."""
    lookup = ShardedLookup.sized_for(
        corpus.sparkSession, grand_total(corpus, "size") // _TYPICAL_WORD_BYTES
    )
    arrow_schema = ddl_to_arrow_schema(_HITS_SCHEMA)

    def extract_hits(docs: pa.Table, responses: pa.Table) -> pa.Table:
        words = TextBatch.of(docs["text"]).words()
        hashes = arrays.rolling_hashes(words.hashes(), layout.block)
        probes = arrays.window_starts(words.offsets, layout.block)
        statuses = lookup.verdicts(responses, hashes[probes])
        hits = probes[statuses == _HIT]
        hot_hits = probes[statuses == _CROWDED]
        windows = arrays.window_starts(words.offsets, layout.window)
        windows = windows[
            arrays.span_mask(
                np.maximum(hot_hits - layout.before, 0), hot_hits + 1, len(words)
            )[windows]
        ]

        positions = np.concatenate((hits, windows))
        is_hot = np.arange(len(positions)) >= len(hits)
        text_indices = arrays.sequence_index_at(words.offsets, positions)
        spaced_words = words.spaced()
        starts = np.where(
            is_hot,
            positions,
            np.maximum(positions - layout.before, words.offsets[text_indices]),
        )
        stops = np.minimum(positions + layout.window, words.offsets[text_indices + 1])
        columns = {
            "row": docs["row"].take(text_indices),
            "rank": docs["rank"].take(text_indices),
            "position": positions - words.offsets[text_indices],
            "crowded": is_hot,
            "anchor": pa.array(hashes[positions].view(np.int64), mask=is_hot),
            "words": spaced_words.excerpts(
                spaced_words.offsets[starts], spaced_words.offsets[stops]
            ),
        }
        return table(columns, arrow_schema)

    responses_df = _probe_block_hashes(corpus, lookup, layout, crowd)
    return stage(
        cogroup_by_chunk(corpus, responses_df).applyInArrow(extract_hits, _HITS_SCHEMA)
    )


def _extend_hits(hits: pa.Table, layout: _WindowLayout) -> pa.Table:
    """Extend each hit against earlier blocks and return the matching spans that are at least one window long.

    Uses partition refinement to avoid pairwise comparisons: all hits are extended together, and each additional word
    splits the equivalence classes of hits that still match.
    """
    hits = hits.sort_by([("rank", "ascending"), ("position", "ascending")])
    positions = hits["position"].to_numpy().astype(np.int64)
    num_hits = len(hits)
    ordinals = arrays.sequence_indices(
        np.append(arrays.run_starts(hits["rank"].to_numpy(), positions), num_hits)
    )
    # One column per hit. Positions outside the text hold a sentinel that matches no word ID and no other column.
    words = TextBatch.of(hits["words"]).words()
    word_matrix = np.tile(
        len(words) + np.arange(num_hits), (layout.before + layout.window, 1)
    )
    row_indices = arrays.concat_ranges(
        np.maximum(layout.before - positions, 0), words.counts
    )
    word_matrix[row_indices, arrays.sequence_indices(words.offsets)] = words.numbers()

    left, block, right = np.split(
        word_matrix, [layout.before, layout.before + layout.block]
    )
    block_classes = reduce(arrays.refine, block)
    left_refinements = accumulate(left[::-1], arrays.refine, initial=block_classes)
    right_refinements = list(accumulate(right, arrays.refine, initial=block_classes))
    is_block = positions % layout.block == 0
    starts, ends = positions.copy(), positions.copy()
    for left_length, left_classes in enumerate(left_refinements):
        classes = arrays.refine(left_classes, right_refinements[-1 - left_length])
        earliest = np.full(num_hits, num_hits)
        np.minimum.at(earliest, classes[is_block], ordinals[is_block])
        is_duplicate = earliest[classes] < ordinals
        starts[is_duplicate] = positions[is_duplicate] - left_length
        ends[is_duplicate] = np.maximum(
            ends[is_duplicate], starts[is_duplicate] + layout.window
        )
    return pa.table({"row": hits["row"], "start": starts, "end": ends}).filter(
        ends > starts
    )


def _find_repeated_spans(hits: DataFrame, layout: _WindowLayout) -> DataFrame:
    regular_df = hits.filter("NOT crowded")
    num_groups = compute_group_count(
        hits.sparkSession, regular_df.count(), _HITS_PER_GROUP
    )
    grouped = regular_df.select(
        "row",
        "rank",
        "position",
        "words",
        hash_bucket(num_groups, "anchor").alias("group"),
    ).groupBy("group")
    extended_df = stage(
        grouped.applyInArrow(lambda group: _extend_hits(group, layout), _REPEATS_SCHEMA)
    )
    # Avoid collecting a hot key's hits in one group: aggregate to find the earliest occurrence of each window.
    hot_df = hits.filter("crowded").select(
        "row", F.struct("rank", "position").alias("turn"), digest("words").alias("key")
    )
    earliest_df = stage(hot_df.groupBy("key").agg(F.min("turn").alias("earliest")))
    duplicates_df = hot_df.join(earliest_df, "key").filter("turn > earliest")
    start = F.col("turn.position").cast("long")
    return extended_df.unionByName(
        duplicates_df.select(
            "row", start.alias("start"), (start + layout.window).alias("end")
        )
    )


def _remove_word_spans(texts: TextBatch, removed: pa.Array) -> Columns:
    words = texts.words()
    starts, stops = spans.to_batch_positions(removed, words.offsets)
    text_indices = arrays.sequence_index_at(words.offsets, starts)
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[stops], texts.offsets[text_indices + 1]
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, stops - starts, len(texts)),
        "kept_text": texts.keeping(
            ~arrays.span_mask(words.starts[starts], byte_ends, len(texts.data))
        ).column(),
    }


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by `doc_id` (nulls last), then by
    word position, and the first is kept. Identical rows with the same ID are therefore not deduplicated against each
    other.

    Adds `n_words`, `n_removed`, `removed_spans` (maximal removed spans, as word offsets) and `kept_text` (the original
    text minus the removed words and their trailing whitespace; null if the text is null). `crowd` is the hot-key
    threshold: blocks with more hits are handled by aggregation, which gives the same result.
    """
    if min_words < 1 or not 1 <= crowd <= HOT_KEY_THRESHOLD:
        raise ValueError(
            f"min_words must be positive, and crowd between 1 and {HOT_KEY_THRESHOLD}"
        )
    corpus = stage_with_row_ids(docs)
    layout = _WindowLayout(min_words)
    rank = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    texts_df = with_chunk_id(
        corpus.select("part", "row", "size", rank.alias("rank"), "doc.text"),
        _CHUNK_BYTES,
    )
    spans_df = stage_with_cleanup(
        docs.sparkSession,
        lambda: spans.merged(
            _find_repeated_spans(_find_hits(texts_df, layout, crowd), layout), "row"
        ),
    )
    deduplicated_df = spans.remove_spans(
        corpus,
        spans_df,
        _remove_word_spans,
        "n_words long, n_removed long, kept_text binary",
    )
    return deduplicated_df.withColumn(
        "kept_text",
        F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string")),
    )
