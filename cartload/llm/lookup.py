"""Distributed hash lookup across the whole corpus, shuffling only a few bytes per hash.

Each chunk of documents sends its distinct hashes, each with a value, to the shards that own them. A shard reduces the
values from all chunks to one result per hash and returns the nonzero results. Hashes are packed into one row per chunk
and shard, and even a hash that occurs in every document is sent to its shard only once per chunk.

A hash is keyed by its shard and 32 more bits. About one hash in a thousand therefore collides with a different one, at
any corpus size, so lookup results may be used to select candidates but never to decide the final output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartload.llm import arrays
from cartload.llm.staging import compute_group_count
from cartload.llm.texts import TextBatch

CELL_SCHEMA = "chunk long, shard long, keys binary, values binary"
HASHES_PER_SHARD = 2_000_000


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return (
        TextBatch(values.view(np.uint8), offsets * values.itemsize)
        .column()
        .cast(pa.binary())
    )


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    cells = TextBatch.of(column)
    return cells.data.view(dtype), cells.offsets // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class ShardedLookup:
    shards: int

    @classmethod
    def sized_for(cls, spark: SparkSession, num_hashes: int) -> ShardedLookup:
        return cls(compute_group_count(spark, num_hashes, HASHES_PER_SHARD))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lookup key of each hash: its shard id followed by its low 32 bits."""
        return (hashes >> 32) * np.uint64(self.shards) >> 32 << 32 | hashes & 0xFFFFFFFF

    def ask(
        self, chunk_id: int, keys: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Build the `CELL_SCHEMA` request rows for a chunk. `keys` must be sorted and distinct."""
        shard_starts = arrays.run_starts(keys >> 32)
        offsets = np.append(shard_starts, len(keys))
        return pa.record_batch(
            {
                "chunk": np.full(len(shard_starts), chunk_id),
                "shard": (keys[shard_starts] >> 32).view(np.int64),
                "keys": _pack_binary(keys.astype(np.uint32), offsets),
                "values": _pack_binary(values, offsets),
            }
        )

    def answer(
        self,
        requests: DataFrame,
        dtype: type,
        reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Reduce the request values by key and return the nonzero results for each requesting chunk.

        `reducer` takes the values sorted by key and the start index of each key, and returns one byte per key.
        """

        def reduce_shard(cells: pa.Table) -> pa.Table:
            keys, offsets = _unpack_binary(cells["keys"], np.uint32)
            order = np.argsort(keys)
            key_starts = arrays.run_starts(keys[order])
            key_results = reducer(
                _unpack_binary(cells["values"], dtype)[0][order], key_starts
            )
            results = np.empty(len(keys), np.uint8)
            results[order] = np.repeat(
                key_results.astype(np.uint8), np.diff(key_starts, append=len(keys))
            )
            nonzero = np.flatnonzero(results)
            offsets = np.searchsorted(nonzero, offsets)
            columns = [
                cells["chunk"],
                cells["shard"],
                _pack_binary(keys[nonzero], offsets),
                _pack_binary(results[nonzero], offsets),
            ]
            return pa.table(columns, cells.column_names).filter(np.diff(offsets) > 0)

        return requests.groupBy("shard").applyInArrow(reduce_shard, CELL_SCHEMA)

    def verdicts(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the result for each of a chunk's hashes in its responses, defaulting to zero."""
        low_bits, offsets = _unpack_binary(responses["keys"], np.uint32)
        keys = (
            np.repeat(responses["shard"].to_numpy().view(np.uint64), np.diff(offsets))
            << 32
            | low_bits
        )
        keys, indices = np.unique(keys, return_index=True)
        results = np.append(
            _unpack_binary(responses["values"], np.uint8)[0][indices], np.uint8(0)
        )
        return results[pd.Index(keys).get_indexer(self.keys(hashes))]
