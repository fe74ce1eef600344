"""Tokenize batches of texts and look words up in a vocabulary without copying each word."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aerostrata.llm.arrays import flatten_bytes

_PREFIX_BYTES = 16
# One mask per word length, padding the prefix with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.triu(
    np.full((_PREFIX_BYTES + 1, _PREFIX_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word `i` is `data[edges[2 * i]:edges[2 * i + 1]]`; `bounds` holds per-text word offsets."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, lowercasing A to Z."""
        lowered = pc.ascii_lower(texts).cast(pa.string())
        data, starts = flatten_bytes(pc.binary_join_element_wise(lowered, "", " "))
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=True))
        return cls(
            np.pad(data, (0, _PREFIX_BYTES)), edges, edges.searchsorted(starts) // 2
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a string array."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        with_separators = pa.Array.from_buffers(
            pa.large_string(), len(self.edges) - 1, buffers
        )
        return with_separators.take(2 * indices).cast(pa.string())

    def heads(self) -> tuple[np.ndarray, np.ndarray]:
        """Return prefixes as uint64 pairs, and the indices of words too long to match by prefix."""
        starts = self.edges[:-1:2]
        lengths = self.edges[1::2] - starts
        num_windows = len(self.data) - _PREFIX_BYTES + 1
        windows = np.ndarray(num_windows, f"V{_PREFIX_BYTES}", self.data, strides=(1,))
        prefixes = windows[starts].view(np.uint64).reshape(-1, 2)
        prefixes |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        return prefixes, np.flatnonzero(lengths >= _PREFIX_BYTES)


class Lexicon:
    """A hash table of distinct words, reused across batches; `index_in` builds one per batch."""

    def __init__(self, vocabulary: pa.Array) -> None:
        prefixes, long_indices = Words.of(vocabulary).heads()
        self._long = dict(
            zip(_as_bytes(vocabulary.take(long_indices)), long_indices.tolist())
        )
        # Empty slots hold -1, which indexes a trailing sentinel: the empty word's prefix.
        self._heads = np.vstack([prefixes, _PADDING_MASKS[0]])
        self._bits = len(vocabulary).bit_length() + 2
        self._slots = np.full(2**self._bits, -1, np.int32)
        pending = np.delete(np.arange(len(vocabulary)), long_indices)[::-1]
        slots = self._first_slots(prefixes[pending])
        while len(pending):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = pending[is_empty]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = slots[collided] - 1

    def places(self, words: Words) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is not found."""
        prefixes, long_indices = words.heads()
        slots = self._first_slots(prefixes)
        indices = self._slots.take(slots)
        collisions = self._mistaken(indices, prefixes)
        while len(collisions):
            slots[collisions] -= 1
            indices[collisions] = self._slots[slots[collisions]]
            collisions = collisions[
                self._mistaken(indices[collisions], prefixes[collisions])
            ]
        indices[long_indices] = list(
            map(self._long.get, _as_bytes(words.strings(long_indices)), repeat(-1))
        )
        return indices

    def _first_slots(self, prefixes: np.ndarray) -> np.ndarray:
        hashes = (prefixes[:, 1] * _HASH_MULTIPLIER + prefixes[:, 0]) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _mistaken(self, indices: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the positions of hash collisions, where the slot holds a different word."""
        mismatches = self._heads.take(indices, axis=0) != prefixes
        return np.flatnonzero((mismatches[:, 0] | mismatches[:, 1]) & (indices >= 0))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh32_intdigest, _as_bytes(words)), np.uint32, len(words)
    )


def _as_bytes(words: pa.Array) -> list[bytes]:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
