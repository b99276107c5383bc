"""Helpers for ragged arrays: batches of sequences stored as one flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of sliding windows that do not cross a sequence boundary."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is True inside any of the half-open spans."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def batch_ranges(offsets: np.ndarray, batch_size: int) -> list[tuple[int, int]]:
    """Split sequences into contiguous (start, stop) ranges exceeding `batch_size` elements by at most one sequence."""
    starts = run_starts(offsets[:-1] // batch_size).tolist()
    return list(zip(starts, [*starts[1:], len(offsets) - 1]))


def refine(classes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Factorize pairs of ids, so that rows get the same code only if they match in both arrays."""
    return pd.factorize(classes.astype(np.int64) << 32 | others)[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the window starting at each position, zero-padding past the end."""
    padded = np.concatenate((values, np.zeros(window_size - 1, values.dtype))).astype(
        np.uint64, copy=False
    )
    hashes, hashed_len = padded, 1
    for bit in bin(window_size)[3:]:
        hashes = (
            hashes[:-hashed_len] * np.uint64(pow(GOLDEN_RATIO_64, hashed_len, 1 << 64))
            + hashes[hashed_len:]
        )
        hashed_len *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + padded[hashed_len:]
            hashed_len += 1
    return mix64(hashes)


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and offsets. Null lists are treated as empty."""
    column = as_contiguous_array(column)
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
