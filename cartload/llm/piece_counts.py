"""Token counts for every prefix of a piece (the unit within which BPE merges apply), by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: taken alone, the
pair is the encoding of its own bytes. So among the tokens that are suffixes of a prefix, exactly one is compatible with
the last token of the remainder, and the prefix has one more token than that remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

from cartload.llm import arrays
from cartload.llm.texts import TextBatch

# Pieces up to this length are common and use the vectorized path. Longer ones are rare and are processed individually.
_SHORT_BYTES = 48
_SLOT_BITS = 21


class _MemoizedPairFunction:
    """A memoized function of two small integers. Use `one` for a single pair, or call the instance with arrays."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.one = lru_cache(1 << 16)(function)
        self._function = function
        self._keys = np.full(1 << _SLOT_BITS, -1)
        self._values = np.zeros(1 << _SLOT_BITS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = (arrays.mix64(keys.view(np.uint64)) >> 64 - _SLOT_BITS).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
        values[misses] = np.array(
            [self._function(*divmod(key, 1 << 32)) for key in unique_keys.tolist()], int
        )[inverse]
        self._keys[slots[misses]], self._values[slots[misses]] = (
            keys[misses],
            values[misses],
        )
        return values


class PieceCounter:
    """Count the BPE tokens in every prefix of a piece.

    Token ids cover the 256 bytes first, then the merges in rank order. `tails` holds every token prefix; these are the
    states of the automaton that matches tokens.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        tokens = [
            *(bytes([byte]) for byte in range(256)),
            *(left + right for left, right in merges),
        ]
        token_ids = {token: token_id for token_id, token in enumerate(tokens)}
        self.halves = [(token_ids[left], token_ids[right]) for left, right in merges]
        self.merged = {pair: 256 + rank for rank, pair in enumerate(self.halves)}
        self.tails = list(
            dict.fromkeys(
                token[:length] for token in tokens for length in range(len(token) + 1)
            )
        )
        self.tail_numbers = {prefix: state for state, prefix in enumerate(self.tails)}
        self.lengths = np.array([len(token) for token in tokens])
        # Suffix links: the longest token that is a suffix of each state, and that is a proper suffix of each token.
        self.longest = np.array(
            [self._ending(prefix, token_ids) for prefix in self.tails]
        )
        self.shorter = np.array(
            [self._ending(token[1:], token_ids) for token in tokens]
        )
        self.advance, self.get_on = _MemoizedPairFunction(
            self._advance
        ), _MemoizedPairFunction(self._get_on)

    @staticmethod
    def _ending(text: bytes, ids: dict[bytes, int]) -> int:
        while text and text not in ids:
            text = text[1:]
        return ids.get(text, -1)

    def _advance(self, state: int, byte: int) -> int:
        return self._ending(self.tails[state] + bytes([byte]), self.tail_numbers)

    def _get_on(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undoes both tokens' merges in reverse rank order and checks that no merge across their boundary takes priority.
        """
        limit = 256 + len(self.halves)
        while self.merged.get((left, right), limit) >= limit:
            if max(left, right) < 256:
                return True
            if left > right:
                limit, left = left, self.halves[left - 256][1]
            else:
                limit = right + 1
                right = self.halves[right - 256][0]
        return False

    def _one_by_one(self, piece: bytes) -> list[int]:
        state, last_tokens, counts = 0, [None], [0]
        for byte in piece:
            state = self.advance.one(state, byte)
            token = self.longest.item(state)
            while (
                previous := last_tokens[-self.lengths.item(token)]
            ) is not None and not self.get_on.one(previous, token):
                token = self.shorter.item(token)
            last_tokens.append(token)
            counts.append(counts[-self.lengths.item(token)] + 1)
        return counts[1:]

    def _side_by_side(self, pieces: TextBatch) -> np.ndarray:
        """Compute prefix token counts for the first `_SHORT_BYTES` bytes of each piece, vectorized across pieces."""
        last_tokens, counts = np.zeros((2, len(pieces.data)), np.int32)
        positions, ends, states = (
            pieces.offsets[:-1],
            pieces.offsets[1:],
            np.zeros(len(pieces), int),
        )
        for depth in range(min(pieces.lengths.max(initial=0), _SHORT_BYTES)):
            positions, ends, states = (
                values[positions < ends] for values in (positions, ends, states)
            )
            states = self.advance(states, pieces.data[positions])
            tokens = self.longest[states]
            pending = np.flatnonzero(self.lengths[tokens] <= depth)
            while len(pending):
                pending = pending[
                    self.get_on(
                        last_tokens[positions[pending] - self.lengths[tokens[pending]]],
                        tokens[pending],
                    )
                    == 0
                ]
                tokens[pending] = self.shorter[tokens[pending]]
            lengths = self.lengths[tokens]
            last_tokens[positions], counts[positions] = (
                tokens,
                counts[positions - lengths] * (lengths <= depth) + 1,
            )
            positions = positions + 1
        return counts

    def steps(self, pieces: TextBatch) -> np.ndarray:
        """Return the change in the prefix token count at each byte of each piece. Duplicate pieces are computed once."""
        encoded = pieces.column().dictionary_encode()
        unique_pieces = TextBatch.of(encoded.dictionary)
        counts = self._side_by_side(unique_pieces)
        for index in np.flatnonzero(unique_pieces.lengths > _SHORT_BYTES):
            start, end = unique_pieces.offsets[index : index + 2]
            counts[start:end] = self._one_by_one(
                unique_pieces.data[start:end].tobytes()
            )
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[unique_pieces.offsets[:-1]] = 1
        return deltas[
            arrays.concat_ranges(
                unique_pieces.offsets[encoded.indices.to_numpy()], pieces.lengths
            )
        ]
