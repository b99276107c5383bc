"""Byte, character and word array representations of text batches, and helpers for deriving columns from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload.llm import arrays

# Process texts in slices of roughly this size to bound per-task memory usage.
SLICE_BYTES = 1 << 20

WHITESPACE = b"\t\n\x0b\x0c\r "

Columns = Mapping[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as a contiguous byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = arrays.as_contiguous_array(column.cast(pa.large_binary()))
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def between(self, start: int, stop: int) -> TextBatch:
        offsets = self.offsets[start : stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(
        self, target_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield (row slice, sub-batch) pairs of roughly `target_bytes` each, without splitting any text."""
        for start, stop in arrays.batch_ranges(self.offsets, target_bytes):
            yield slice(start, stop), self.between(start, stop)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def translated(self, translation_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(translation_table), np.uint8)

    def keeping(self, mask: np.ndarray) -> TextBatch:
        return TextBatch(
            self.data[mask],
            arrays.lengths_to_offsets(
                arrays.segment_sums(mask, self.offsets, np.int64)
            ),
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        data = memoryview(self.data)
        return pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded code points and each text's offset into them. Requires valid UTF-8."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return code_points, arrays.lengths_to_offsets(
            arrays.segment_sums(self.starts_character(), self.offsets, np.int64)
        )

    def starts_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def words(self, separators: bytes = WHITESPACE) -> WordBatch:
        is_word_byte = self.translated(
            bytes(byte not in separators for byte in range(256))
        ).view(bool)
        starts, ends = arrays.find_marked_runs(is_word_byte, self.offsets)
        return WordBatch(
            self, is_word_byte, starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a `TextBatch`, stored as byte spans. `offsets` holds the text boundaries as word indices."""

    texts: TextBatch
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.LargeBinaryArray:
        return TextBatch(
            self.texts.data[self.inside],
            arrays.lengths_to_offsets(self.ends - self.starts),
        ).column()

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one integer ID per distinct word."""
        return self.column().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate((self.texts.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        positions = np.repeat(self.starts, block_counts) + 8 * arrays.concat_ranges(
            0, block_counts
        )
        remaining_bytes = (np.repeat(self.ends, block_counts) - positions).view(
            np.uint64
        )
        values = uint64_view[positions] << 8 * (8 - np.minimum(remaining_bytes, 8))
        return arrays.segment_sums(
            arrays.mix64(values + remaining_bytes * np.uint64(arrays.GOLDEN_RATIO_64)),
            arrays.lengths_to_offsets(block_counts),
        )

    def spaced(self) -> TextBatch:
        """Return each word with one trailing space, so equal word sequences have identical bytes."""
        lengths = self.ends - self.starts
        return TextBatch(
            np.insert(self.texts.data[self.inside], np.cumsum(lengths), 0x20),
            arrays.lengths_to_offsets(lengths + 1),
        )


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def compute_text_columns(
    make_transform: Callable[[], Callable[..., Columns]],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Compute columns from a text column and any extra inputs in a single pass over Arrow batches.

    Each task calls `make_transform` once, then applies the result to each slice's `TextBatch` and extra inputs.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            texts, *extra_cols = batch.flatten()
            for row_slice, text_batch in TextBatch.of(texts).slices(slice_bytes):
                yield from table(
                    transform(
                        text_batch, *(column[row_slice] for column in extra_cols)
                    ),
                    arrow_schema,
                ).to_struct_array().chunks
            # Python workers are reused and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    result = transform_batches(F.struct(*inputs))
    return {name: result[name] for name in arrow_schema.names}
