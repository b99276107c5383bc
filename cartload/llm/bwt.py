"""Find repeated substrings within a shard of fragments using the Burrows-Wheeler transform (BWT).

The LCP computation follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), vectorized over each level of the breadth-first queue.
"""

from __future__ import annotations

import numpy as np

from cartload.llm import arrays
from cartload.llm.texts import TextBatch

# Two ranks and a position must fit in one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard of {size} symbols exceeds {MAX_SYMBOLS}")
    ranks = symbols.astype(np.int64)
    positions = np.arange(size)
    prefix_len = 1
    while True:
        keys = ranks << _POSITION_BITS
        keys[:-prefix_len] |= ranks[prefix_len:]
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        order = keys & (1 << _POSITION_BITS) - 1
        keys >>= _POSITION_BITS
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order] = arrays.lengths_to_offsets(is_new_rank)
        prefix_len *= 2


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Suffixes that share a prefix of length `depth` form an interval. Prepending a symbol to that prefix (backward
    extension) gives another interval. If no shorter prefix has an interval ending at the same position, the LCP at
    that boundary is exactly `depth`. Only these intervals are extended further, up to `max_lcp`.
    """
    size = len(bwt)
    run_starts = arrays.run_starts(bwt)
    run_ends = np.append(run_starts[1:], size)
    run_ids = arrays.sequence_indices(np.append(run_starts, size))
    # A stable sort by symbol gives each run's position after backward extension (the LF mapping).
    by_symbol = np.argsort(bwt[run_starts], kind="stable")
    lf_shifts = np.empty_like(run_starts)
    lf_shifts[by_symbol] = (
        arrays.lengths_to_offsets((run_ends - run_starts)[by_symbol])[:-1]
        - run_starts[by_symbol]
    )
    is_same_symbol = np.diff(bwt[run_starts[by_symbol]]) == 0
    predecessors = by_symbol[:-1][is_same_symbol]
    successors = by_symbol[1:][is_same_symbol]
    previous_run = np.full(len(lf_shifts), -1)
    next_run = np.full(len(lf_shifts), len(lf_shifts))
    previous_run[successors], next_run[predecessors] = predecessors, successors

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for depth in range(max_lcp):
        first_run = run_ids[starts]
        last_run = run_ids[ends - 1]
        runs = arrays.concat_ranges(first_run, last_run - first_run + 1)
        interval_ids = np.repeat(np.arange(len(starts)), last_run - first_run + 1)
        is_opening = previous_run[runs] < first_run[interval_ids]
        is_closing = next_run[runs] > last_run[interval_ids]
        opening_runs = runs[is_opening]
        closing_runs = runs[is_closing]
        # Intervals at the same depth are disjoint, so starts and ends stay paired when sorted independently.
        starts = np.sort(
            np.maximum(run_starts[opening_runs], starts[interval_ids[is_opening]])
            + lf_shifts[opening_runs]
        )
        ends = np.sort(
            np.minimum(run_ends[closing_runs], ends[interval_ids[is_closing]])
            + lf_shifts[closing_runs]
        )
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        if not len(starts):
            break
        lcp[ends] = depth
    return lcp[:-1]


def find_repeated_bytes(
    fragments: TextBatch, counts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the bytes covered by a repeated substring of at least `min_length` bytes.

    `counts` holds the number of occurrences of each fragment.
    """
    num_fragments = len(fragments)
    # Terminate each fragment with a unique sentinel, so matches cannot cross fragment boundaries.
    shifted = (
        fragments.data.astype(np.min_scalar_type(num_fragments + 255)) + num_fragments
    )
    symbols = np.insert(shifted, fragments.offsets[1:], np.arange(num_fragments))
    suffixes = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffixes - 1], min_length) < min_length
    )
    fragment_ids = np.repeat(np.arange(num_fragments), fragments.lengths + 1)[suffixes]
    is_repeated = np.repeat(
        np.add.reduceat(counts[fragment_ids], group_starts) > 1,
        np.diff(group_starts, append=len(suffixes)),
    )
    fragment_ids = fragment_ids[is_repeated]
    starts = suffixes[is_repeated] - fragment_ids
    starts = starts[starts + min_length <= fragments.offsets[fragment_ids + 1]]
    return arrays.span_mask(starts, starts + min_length, len(fragments.data))
