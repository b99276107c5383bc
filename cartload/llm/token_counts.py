"""Exact byte-level BPE token counts for every prefix of a text, computed by dynamic programming.

Texts are pre-tokenized with the tokenizer's split pattern. `piece_counts` computes prefix counts for each distinct
piece, and cumulative sums combine them over whole texts. Truncation and token budget queries use the resulting table
without encoding the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from cartload.llm import arrays
from cartload.llm.byte_bpe import unicode_to_bytes
from cartload.llm.piece_counts import PieceCounter
from cartload.llm.texts import Columns, TextBatch, compute_text_columns, valid_utf8_text

# One sample per character class: letter, number and symbol. The split pattern's only other class is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_SPACE_CLASS = len(_CHAR_CLASS_SAMPLES)
# Suffixes that the split pattern keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class BpeMerges:
    """A tokenizer's BPE merges in priority order, and its special tokens."""

    pairs: tuple[tuple[bytes, bytes], ...]
    specials: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, path: str | Path) -> BpeMerges:
        """Load a plain byte-level BPE from a `tokenizers` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_split = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            config["normalizer"]
            or not is_standard_split
            or model["type"] != "BPE"
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_tokens = tuple(token["content"] for token in config["added_tokens"])
        return cls(
            tuple(
                (unicode_to_bytes(left), unicode_to_bytes(right))
                for left, right in pairs
            ),
            special_tokens,
        )


class _PrefixCounter:
    def __init__(self, merges: BpeMerges) -> None:
        self.pieces = PieceCounter(merges.pairs)
        special_tokens = sorted(
            (token.encode() for token in merges.specials), key=len, reverse=True
        )
        self.specials = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.known_kinds = np.full(0x110000, -1, np.int8)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the pre-tokenizer, so the classes match its own Unicode tables."""
        for code_point in np.unique(code_points[self.known_kinds[code_points] < 0]):
            class_matches = [
                len(self.splitter.pre_tokenize_str(sample + chr(code_point))) == 1
                for sample in _CHAR_CLASS_SAMPLES
            ]
            self.known_kinds[code_point] = [*class_matches, True].index(True)
        return self.known_kinds[code_points]

    def _plain_steps(self, texts: TextBatch) -> np.ndarray:
        """Return the change in prefix token count at each character, treating special tokens as ordinary text."""
        code_points, offsets = texts.characters()
        char_classes = self._kinds(code_points)
        byte_offsets = np.flatnonzero(np.append(texts.starts_character(), True))
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a non-trailing whitespace run. If it is a plain space, it joins the next piece.
        starts, stops = arrays.find_marked_runs(char_classes == _SPACE_CLASS, offsets)
        starts = starts[~is_text_boundary[stops]]
        stops = stops[~is_text_boundary[stops]]
        is_split[stops - 1], is_split[stops] = True, code_points[stops - 1] != ord(" ")
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
        partial_contractions = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
            partial_contractions += [matches] * (len(suffix) - 1)

        totals = np.zeros(len(texts.data) + 1, np.int32)
        np.cumsum(
            self.pieces.steps(TextBatch(texts.data, byte_offsets[is_split])),
            out=totals[1:],
        )
        totals = totals[byte_offsets]
        # A prefix is pre-tokenized differently from the full text in two cases: a partial contraction splits into
        # its two characters, and trailing whitespace stays in one piece.
        partial_contractions = np.concatenate(partial_contractions)
        totals[partial_contractions + 2] = totals[partial_contractions] + 2
        starts, stops = starts[stops > starts + 1], stops[stops > starts + 1]
        whitespace_runs = TextBatch.of(
            texts.excerpts(byte_offsets[starts], byte_offsets[stops])
        )
        totals[stops] = totals[starts] + arrays.segment_sums(
            self.pieces.steps(whitespace_runs), whitespace_runs.offsets
        )
        return np.diff(totals)

    def counts(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each character, and each text's offset into the counts."""
        data = texts.data.tobytes()
        bounds = texts.offsets.tolist()
        match_spans = [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in self.specials.finditer(data, *span)
        ]
        special_spans = np.array(match_spans, np.int64).reshape(-1, 2)
        deltas = self._plain_steps(
            TextBatch(texts.data, np.union1d(texts.offsets, special_spans[:, 1]))
        )
        byte_offsets = np.flatnonzero(texts.starts_character())
        # A special token counts as ordinary text until its last character, where it collapses to a single token.
        for start, stop in np.searchsorted(byte_offsets, special_spans):
            deltas[stop - 1] = 1 - deltas[start : stop - 1].sum()
        offsets = np.searchsorted(byte_offsets, texts.offsets)
        totals = arrays.lengths_to_offsets(deltas)
        return totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets


def _summarize_prefix_counts(
    counts: np.ndarray, offsets: np.ndarray, budgets: Sequence[int]
) -> Columns:
    prefix_lengths = np.zeros((len(offsets) - 1, len(budgets)), np.int32)
    for budget_index, budget in enumerate(budgets):
        ends = np.append(0, np.flatnonzero(counts <= budget) + 1)
        prefix_lengths[:, budget_index] = np.maximum(
            ends[arrays.sequence_index_at(ends, offsets[1:])] - offsets[:-1], 0
        )
    return {
        "n_tokens": np.append(0, counts)[offsets[1:]] * (np.diff(offsets) > 0),
        "fitting_chars": arrays.to_list_array(
            prefix_lengths.ravel(), len(budgets) * np.arange(len(offsets))
        ),
        "prefix_tokens": arrays.to_list_array(counts, offsets),
    }


def count_tokens(
    docs: DataFrame,
    merges: BpeMerges,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add `n_tokens` and `fitting_chars`, the length of the longest prefix within each token budget in `budgets`.

    If `keep_table` is set, also add `prefix_tokens` for later queries; element i is the token count of the first i + 1
    characters. Counts can decrease as a prefix grows. Each special token counts as one token, null or empty texts have
    zero tokens, and invalid UTF-8 is counted as U+FFFD. No shuffle is required.
    """
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(
        (merges.pairs, merges.specials)
    )

    def make_transform():
        counter = _PrefixCounter(BpeMerges(*broadcast_merges.value))
        return lambda texts: _summarize_prefix_counts(*counter.counts(texts), budgets)

    schema = "n_tokens long, fitting_chars array<int>" + (
        ", prefix_tokens array<int>" if keep_table else ""
    )
    return docs.withColumns(
        compute_text_columns(make_transform, schema, valid_utf8_text())
    )


def truncate(docs: DataFrame, merges: BpeMerges, max_tokens: int) -> DataFrame:
    """Truncate each `text` to its longest prefix within `max_tokens`. `n_tokens` is the count before truncation."""
    counts_df = count_tokens(docs, merges, [max_tokens])
    return counts_df.withColumn(
        "text", F.substr(valid_utf8_text(), F.lit(1), F.col("fitting_chars")[0])
    )
