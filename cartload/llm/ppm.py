"""Prediction by partial matching (PPM) over bytes, with escape method C and exclusion.

See Moffat, "Implementing the PPM data compression scheme" (1990). The context trie is stored as a table of n-grams.
Each `gram` packs a symbol and its context into one integer, with the oldest symbol in the highest bits. Only the deepest
level is stored, since shorter contexts are derived by masking off the high symbols and summing the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays
from cartload.llm.staging import hash_bucket, compute_group_count
from cartload.llm.texts import TextBatch

ORDERS = range(2, 7)

# The alphabet is the 256 byte values plus a boundary symbol that pads a text's initial context and marks its end.
BOUNDARY = 256
_SYMBOLS = 257
_BITS = 9
_GRAMS_PER_GROUP = 500_000


def _bit_mask(num_symbols: int) -> int:
    return (1 << _BITS * num_symbols) - 1


def extract_ngrams(texts: TextBatch, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the packed n-gram for every byte and end-of-text symbol, with per-text offsets."""
    symbols = np.insert(
        texts.data.astype(np.uint16), np.repeat(texts.offsets, order), BOUNDARY
    )
    packed = np.zeros(len(symbols) - order, np.int64)
    for position in range(order + 1):
        packed <<= _BITS
        packed |= symbols[position : position + len(packed)]
    padding = arrays.concat_ranges(
        texts.offsets[1:] + order * np.arange(len(texts)) + 1,
        np.full(len(texts), order - 1),
    )
    return pa.array(np.delete(packed, padding)), texts.offsets + np.arange(
        len(texts) + 1
    )


def _build_trie_level(
    keys: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams of one trie level and their counts."""
    keys, inverse = np.unique(keys & _bit_mask(order + 1), return_inverse=True)
    return keys, np.bincount(inverse, counts, len(keys))


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the value of each query key, returning zero for missing keys."""
    indices = np.searchsorted(keys, query_keys)
    return np.append(values, 0)[indices] * (np.append(keys, -1)[indices] == query_keys)


def _backoff_log_probabilities(
    query_ngrams: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Score each n-gram by backing off to the longest context that has seen its symbol, adding each escape's log probability.

    A context's escape count is its number of distinct symbols. Symbols already seen in the longer context are excluded
    from both its symbol counts and its escape count.
    """
    log_probs = np.zeros(len(query_ngrams))
    is_pending = np.ones(len(query_ngrams), bool)
    excluded_count = excluded_symbols = np.zeros(len(query_ngrams))
    for order, (keys, counts) in reversed(list(enumerate(levels))):
        ngrams = query_ngrams & _bit_mask(order + 1)
        offsets = np.append(arrays.run_starts(keys >> _BITS), len(keys))
        contexts = keys[offsets[:-1]] >> _BITS
        backoff_counts = _lookup_or_zero(
            *levels[max(order - 1, 0)], keys & _bit_mask(order)
        )
        context_count, num_symbols, backoff_total = (
            _lookup_or_zero(contexts, values, ngrams >> _BITS)
            for values in (
                arrays.segment_sums(counts, offsets),
                np.diff(offsets),
                arrays.segment_sums(backoff_counts, offsets),
            )
        )
        ngram_count = _lookup_or_zero(keys, counts, ngrams)
        escape_count = num_symbols - excluded_symbols
        active = is_pending & (escape_count > 0)
        log_probs[active] += np.log10(
            np.where(ngram_count > 0, ngram_count, escape_count)[active]
            / (context_count - excluded_count + escape_count)[active]
        )
        is_pending &= ngram_count == 0
        excluded_count = backoff_total
        excluded_symbols = num_symbols
    log_probs[is_pending] -= np.log10(_SYMBOLS - excluded_symbols[is_pending])
    return log_probs


def compute_log_probabilities(
    query_ngrams: DataFrame, trie: DataFrame, order: int
) -> DataFrame:
    """Return (`gram`, `value`): the log10 probability of each query n-gram's last symbol, given the counts in `trie`.

    All contexts that end in the same two symbols form an independent subtree whose size is bounded by the alphabet, so
    the work is partitioned by subtree. The top two levels, at most 257 x 257 counts, are sent to every task.
    """
    bigram_counts = (
        trie.groupBy(F.col("gram").bitwiseAND(_bit_mask(2)))
        .agg(F.sum("count"))
        .toArrow()
    )
    top_levels = [
        _build_trie_level(
            bigram_counts[0].to_numpy(), bigram_counts[1].to_numpy(), level
        )
        for level in (0, 1)
    ]

    def score_subtrees(rows: pa.Table) -> pa.Table:
        keys = rows["gram"].to_numpy()
        counts = rows["count"].to_numpy()
        subtree_levels = [
            _build_trie_level(keys[counts > 0], counts[counts > 0], level)
            for level in range(2, order + 1)
        ]
        return pa.table(
            {
                "gram": keys[counts == 0],
                "value": _backoff_log_probabilities(
                    keys[counts == 0], top_levels + subtree_levels
                ),
            }
        )

    rows = trie.unionByName(
        query_ngrams.select("gram")
        .distinct()
        .withColumn("count", F.lit(0).cast("long"))
    )
    subtree_key = F.shiftright("gram", _BITS).bitwiseAND(_bit_mask(2))
    group_id = hash_bucket(
        compute_group_count(
            trie.sparkSession, trie.count() + query_ngrams.count(), _GRAMS_PER_GROUP
        ),
        subtree_key,
    )
    return (
        rows.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(score_subtrees, "gram long, value double")
    )
