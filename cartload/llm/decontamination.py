"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

from __future__ import annotations

import math
import pickle
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays, spans
from cartload.llm.staging import hash_bucket, grand_total, stage
from cartload.llm.texts import Columns, TextBatch, WordBatch, compute_text_columns

WINDOW = 13
MIN_PERCENT = 5
PART_BYTES = 16 << 20

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = bytes(
    byte for byte in range(0x80) if not (chr(byte).isdigit() or chr(byte).islower())
)
_BLOCK_WORDS = 3
_LANE_WORDS = 128
_MATCH_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {spans.SPANS_TYPE}, item_ids array<string>"
)


def _split_words(texts: TextBatch) -> WordBatch:
    return texts.lowered().words(_SEPARATORS)


def _hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words at each position in `starts`."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined = (combined + hashes[starts + offset]) * np.uint64(
            arrays.GOLDEN_RATIO_64
        )
    return combined


def _extract_phrases(
    spaced_words: TextBatch, starts: np.ndarray, width: int
) -> pa.BinaryArray:
    return spaced_words.excerpts(
        spaced_words.offsets[starts], spaced_words.offsets[starts + width]
    )


class _PatternIndex:
    """Wu-Manber shift table and hash buckets for the distinct patterns of one length."""

    def __init__(
        self,
        items: WordBatch,
        hashes: np.ndarray,
        word_ids: np.ndarray,
        starts: np.ndarray,
        length: int,
    ) -> None:
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        starts = starts[np.argsort(self._keys(hashes, starts))]
        # Pattern ids are assigned in order of first occurrence, so the deduplicated windows stay sorted by key.
        pattern_ids = reduce(
            arrays.refine,
            (word_ids[starts + n] for n in range(length)),
            np.zeros(len(starts), int),
        )
        self.starts = starts[np.unique(pattern_ids, return_index=True)[1]]
        self.keys = self._keys(hashes, self.starts)
        pattern_item_pairs = np.unique(
            pattern_ids << 32 | arrays.sequence_index_at(items.offsets, starts)
        )
        self.items = (pattern_item_pairs & 0xFFFFFFFF).astype(np.int32)
        self.item_offsets = np.searchsorted(
            pattern_item_pairs >> 32, np.arange(len(self.starts) + 1)
        )

        self.bits = len(self.starts).bit_length() + 5
        max_shift = min(length - self.block + 1, 255)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[
                self._suffixes(hashes, self.starts - shift) >> 64 - self.bits
            ] = shift

    def _suffixes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(hashes, starts + self.length - self.block, self.block)

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix block hash (its bucket, high 32 bits) and prefix hash (low 32 bits) into a key."""
        return (
            self._suffixes(hashes, starts) >> 32 << 32
            | _hash_windows(hashes, starts, self.length - self.block) >> 32
        )

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions the shift table cannot skip. The scan is vectorized across fixed-size text segments."""
        positions = np.arange(0, len(hashes) - self.length + 1, _LANE_WORDS)
        limits = np.minimum(positions + _LANE_WORDS, len(hashes) - self.length + 1)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[self._suffixes(hashes, positions) >> 64 - self.bits]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, limits = (
                positions[positions < limits],
                limits[positions < limits],
            )
        return np.concatenate(candidates)

    def candidates(
        self, words: WordBatch, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and pattern ids of candidate matches, based on hash keys alone."""
        positions = self._stops(hashes)
        positions = positions[
            positions + self.length
            <= words.offsets[arrays.sequence_index_at(words.offsets, positions) + 1]
        ]
        keys = self._keys(hashes, positions)
        range_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - range_starts
        return np.repeat(positions, counts), arrays.concat_ranges(range_starts, counts)


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, window: int) -> None:
        words = _split_words(TextBatch.of(items["text"]))
        counts = words.counts
        hashes = words.hashes()
        word_ids = words.numbers()
        starts_by_length = {
            length: words.offsets[:-1][counts == length] for length in range(1, window)
        }
        starts_by_length[window] = arrays.window_starts(words.offsets, window)
        self.ids = arrays.as_contiguous_array(items["item_id"])
        self.spaced = words.spaced()
        self.patterns = [
            _PatternIndex(words, hashes, word_ids, starts, length)
            for length, starts in starts_by_length.items()
            if len(starts)
        ]


def _find_matches(
    benchmark: _BenchmarkIndex, texts: TextBatch, known_spans: pa.Array
) -> Columns:
    words = _split_words(texts)
    hashes = words.hashes()
    spaced_words = words.spaced()
    is_hit = arrays.span_mask(
        *spans.to_batch_positions(known_spans, words.offsets), len(words)
    )
    doc_item_pairs = [np.zeros(0, int)]
    for patterns in benchmark.patterns:
        positions, candidate_ids = patterns.candidates(words, hashes)
        expected = _extract_phrases(
            benchmark.spaced, patterns.starts[candidate_ids], patterns.length
        )
        is_match = pc.equal(
            _extract_phrases(spaced_words, positions, patterns.length), expected
        ).to_numpy(zero_copy_only=False)
        positions = positions[is_match]
        is_hit |= arrays.span_mask(positions, positions + patterns.length, len(words))
        doc_indices, pattern_ids = np.divmod(
            np.unique(
                arrays.sequence_index_at(words.offsets, positions) << 32
                | candidate_ids[is_match]
            ),
            1 << 32,
        )
        range_starts = patterns.item_offsets[pattern_ids]
        counts = patterns.item_offsets[pattern_ids + 1] - range_starts
        doc_item_pairs.append(
            np.repeat(doc_indices, counts) << 32
            | patterns.items[arrays.concat_ranges(range_starts, counts)]
        )
    doc_indices, item_indices = np.divmod(
        np.unique(np.concatenate(doc_item_pairs)), 1 << 32
    )
    return {
        "n_words": words.counts,
        "n_hit": arrays.segment_sums(is_hit, words.offsets, np.int64),
        "hit_spans": spans.mask_to_spans(is_hit, words.offsets),
        "item_ids": arrays.to_list_array(
            benchmark.ids.take(item_indices),
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        ),
    }


def _update_match_columns(items: DataFrame, window: int) -> dict[str, Column]:
    """Return the result columns updated with the matches from one benchmark shard."""
    index_broadcast = items.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(_BenchmarkIndex(items.toArrow(), window))
    )
    match_columns = compute_text_columns(
        lambda: partial(_find_matches, pickle.loads(index_broadcast.value)),
        _MATCH_SCHEMA,
        "text",
        "hit_spans",
    )
    return match_columns | {
        "item_ids": F.sort_array(
            F.array_union("item_ids", F.array_compact(match_columns["item_ids"]))
        )
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag the words in each text that are covered by a `window`-word n-gram from a benchmark item.

    `benchmark` has `item_id` and `text` columns. Words are runs of digits, letters and non-ASCII characters, with ASCII
    letters lowercased. Items shorter than `window` must match in full; null items and items without words never match.

    Adds `n_words`, `n_hit`, `hit_spans` (word offsets), `item_ids` (distinct, sorted as strings; items with a null id
    match but are not listed) and `contaminated` (at least one word and at least `min_percent` percent of words match).

    The corpus is never shuffled. The benchmark's size is computed first, then it is broadcast in shards of about
    `part_bytes` of text, and the corpus is scanned once per shard.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    num_shards = max(
        1, math.ceil(grand_total(items, F.octet_length("text")) / part_bytes)
    )
    docs = docs.withColumns(
        {"hit_spans": spans.empty_spans(), "item_ids": F.array().cast("array<string>")}
    )
    for shard in range(num_shards):
        match_columns = _update_match_columns(
            items.filter(hash_bucket(num_shards, "item_id", "text") == shard), window
        )
        docs = (stage(docs) if shard else docs).withColumns(match_columns)
    n_hit = F.col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )
