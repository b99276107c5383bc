"""Byte-level BPE encoding (using the `tokenizers` library) and decoding.

A byte-level vocabulary maps each of the 256 byte values to a printable character. A token is a byte sequence, so it
may start or end inside a multi-byte character.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cartload.llm import arrays
from cartload.llm.texts import Columns, TextBatch, compute_text_columns, valid_utf8_text

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE)}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 500
_REMEMBERED_BYTES = 3 << 20
_IDS_PER_SLICE = 1 << 19


def bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def unicode_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _find_last_merge(token: str, ids: Mapping[str, int]) -> tuple[str, str] | None:
    """Return the final merge that produces `token`, if any, always merging the lowest-ranked adjacent pair first.

    The merge order within a token is independent of the surrounding text, so no other pair can produce it.
    """
    parts = list(token)
    while len(parts) > 2:
        candidates = [
            (ids[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ids
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its token bytes, indexed by token id."""

    definition: str
    tokens: tuple[bytes | None, ...]

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a rank file (one base64 token and its id per line), using the standard byte-level pre-tokenizer."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ids = {
            bytes_to_unicode(base64.b64decode(token)): int(rank)
            for token, rank in filter(None, lines)
        }
        merges = [
            merge
            for token in sorted(ids, key=ids.get)
            if (merge := _find_last_merge(token, ids))
        ]
        tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokens = {token_id: unicode_to_bytes(token) for token, token_id in ids.items()}
        return cls(tokenizer.to_str(), tuple(map(tokens.get, range(max(tokens) + 1))))

    def byte_table(self) -> pa.BinaryArray:
        """Return the id-to-bytes lookup table. Unused ids and one extra trailing entry map to U+FFFD."""
        return pa.array([*self.tokens, None], pa.binary()).fill_null(
            "\N{REPLACEMENT CHARACTER}".encode()
        )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return offsets where the pre-tokenizer always splits: text boundaries and spaces followed by non-whitespace."""
    is_non_space = texts.translated(
        bytes(byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))
    ).view(bool)
    is_boundary = np.zeros(len(is_non_space) + 1, bool)
    is_boundary[:-2] = (texts.data[:-1] == 0x20) & is_non_space[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _character_spans(
    texts: TextBatch, token_boundaries: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    char_offsets = np.cumsum(np.append(False, texts.starts_character()), dtype=np.int32)
    bases = np.repeat(char_offsets[texts.offsets[:-1]], np.diff(offsets))
    starts = char_offsets[token_boundaries[:-1] + 1] - 1 - bases
    ends = char_offsets[token_boundaries[1:]] - bases
    return arrays.to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


class _CachingEncoder:
    """Encoder that caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(self, definition: str, byte_table: pa.BinaryArray) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.token_lengths = TextBatch.of(byte_table).lengths
        self.words = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, int)

    def _learn(self, words: pa.LargeBinaryArray) -> None:
        id_batches = [self.ids[:0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            encodings = self.tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encodings[0].ids, np.int32))
        ids = np.concatenate(id_batches)
        ends = np.searchsorted(
            arrays.lengths_to_offsets(self.token_lengths[ids]),
            TextBatch.of(words).offsets[1:],
        )
        self.offsets = np.append(self.offsets, len(self.ids) + ends)
        self.words, self.ids = pa.concat_arrays([self.words, words]), np.append(
            self.ids, ids
        )

    def _forget_newest(self) -> None:
        """Evict the newest words beyond the cache limit. Common words appear early, so these are mostly rare."""
        cutoff = arrays.sequence_index_at(
            TextBatch.of(self.words).offsets, _REMEMBERED_BYTES
        )
        self.words, self.ids, self.offsets = (
            self.words[:cutoff],
            self.ids[: self.offsets[cutoff]],
            self.offsets[: cutoff + 1],
        )

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets into them."""
        boundaries = _find_word_boundaries(texts)
        words = TextBatch(texts.data, boundaries).column().dictionary_encode()
        cache_indices = np.full(len(words.dictionary) + 1, -1)
        cache_indices[
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self.words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        word_indices = cache_indices[words.indices.to_numpy()]
        token_counts = self.offsets[word_indices + 1] - self.offsets[word_indices]
        ids = self.ids[arrays.concat_ranges(self.offsets[word_indices], token_counts)]
        self._forget_newest()
        return (
            ids,
            arrays.lengths_to_offsets(token_counts)[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )


def _decode_to_bytes(
    byte_table: pa.BinaryArray, ids: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    unknown_id = len(byte_table) - 1
    token_bytes = TextBatch.of(
        byte_table.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return (
        TextBatch(token_bytes.data, token_bytes.offsets[offsets])
        .column()
        .cast(pa.binary())
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_offsets: bool = False,
    and_back: bool = False,
) -> DataFrame:
    """Add a `token_ids` column without special tokens. Null or empty texts have no tokens. Requires no shuffle.

    `with_offsets` adds `token_offsets`, the (`start`, `end`) character span of each token. A character split across
    tokens is included in each of their spans. `and_back` adds the same `decoded_bytes` column as `decode`, without a
    second pass. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.definition, vocabulary.byte_table())
    )

    def encode_batch(encoder: _CachingEncoder, texts: TextBatch) -> Columns:
        ids, offsets = encoder(texts)
        columns = {"token_ids": arrays.to_list_array(ids, offsets)}
        if with_offsets:
            columns["token_offsets"] = _character_spans(
                texts, arrays.lengths_to_offsets(encoder.token_lengths[ids]), offsets
            )
        if and_back:
            columns["decoded_bytes"] = _decode_to_bytes(
                vocab_broadcast.value[1], ids, offsets
            )
        return columns

    optional_fields = {
        "token_offsets array<struct<start: int, end: int>>": with_offsets,
        "decoded_bytes binary": and_back,
    }
    schema = ", ".join(
        ["token_ids array<int>", *filter(optional_fields.get, optional_fields)]
    )
    return docs.withColumns(
        compute_text_columns(
            lambda: partial(encode_batch, _CachingEncoder(*vocab_broadcast.value)),
            schema,
            valid_utf8_text(),
        )
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded_bytes` and `decoded_text` columns. A null list is treated as empty.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. A truncated
    character becomes U+FFFD in `decoded_text`, and a null or unknown id becomes U+FFFD in both columns.
    """
    byte_table = rows.sparkSession.sparkContext.broadcast(vocabulary.byte_table())

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = [pa.array([], pa.binary())]
        for start, stop in arrays.batch_ranges(
            arrays.flat(id_lists)[1], _IDS_PER_SLICE
        ):
            ids, offsets = arrays.flat(id_lists[start:stop])
            decoded.append(
                _decode_to_bytes(
                    byte_table.value, ids.fill_null(-1).to_numpy(), offsets
                )
            )
        return pa.concat_arrays(decoded)

    decoded = decode_batch("token_ids")
    return rows.withColumns(
        {
            "decoded_bytes": decoded,
            "decoded_text": F.make_valid_utf8(decoded.cast("string")),
        }
    )
