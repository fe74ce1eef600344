"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The meta symbol that represents a space in SentencePiece pieces.
SPACE_MARK = "▁".encode()


class Aligned(NamedTuple):
    """UTF-8 `text` with `origins`, the source offset of each byte and of the end of the text."""

    text: bytes
    origins: np.ndarray

    def rewritten(self, edits: Iterable[tuple[int, int, bytes]]) -> "Aligned":
        """Apply sorted (start, stop, replacement) edits; new bytes take the origin of `start`."""
        segments, origins, cursor = [], [], 0
        for start, stop, replacement in edits:
            segments += [self.text[cursor:start], replacement]
            origins += [
                self.origins[cursor:start],
                self.origins[start].repeat(len(replacement)),
            ]
            cursor = stop
        if not segments:
            return self
        return Aligned(
            b"".join([*segments, self.text[cursor:]]),
            np.concatenate([*origins, self.origins[cursor:]]),
        )


class CharacterMap:
    """A precompiled character map: a byte-level double-array trie followed by its replacements."""

    def __init__(self, compiled_map: bytes):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack each unit's bit fields according to the darts-clone layout.
        self._label = units & 0x800000FF
        self._is_key = (units >> 8 & 1).astype(bool)
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = compiled_map[4 + trie_size :]

    def longest_prefixes(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the end and replacement of its longest match.

        The trie is traversed from all offsets at once, one byte per iteration.
        """
        if not len(self._label):
            return {}
        data = np.frombuffer(text, np.uint8)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offset[0])
        matches, depth = {}, 0
        while len(starts):
            byte = data[starts + depth]
            has_child = self._label[nodes ^ byte] == byte
            starts = starts[has_child]
            units = (nodes ^ byte)[has_child]
            depth = depth + 1
            nodes = units ^ self._offset[units]
            is_key = self._is_key[units]
            for start, offset in zip(
                starts[is_key].tolist(), self._value[nodes[is_key]].tolist()
            ):
                replacement = self._replacements[
                    offset : self._replacements.find(0, offset)
                ]
                matches[start] = start + depth, replacement
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


class Normalizer:
    """A model's normalisation rules. Spaces are not escaped, and `SPACE_MARK` becomes a space."""

    def __init__(
        self,
        compiled_map: bytes,
        symbols: Sequence[bytes],
        dummy_prefix: bool,
        trim_spaces: bool,
    ):
        self._map = CharacterMap(compiled_map)
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%s))" % symbol_pattern) if symbols else None
        self._dummy_prefix = dummy_prefix
        self._trim_spaces = trim_spaces

    def __call__(self, text: bytes) -> Aligned:
        edits = list(self._mapped(text))
        aligned = Aligned(text, _character_starts(text)).rewritten(edits)
        if self._trim_spaces:
            aligned = _replace_matches(aligned, rb"\A +|(?<= ) +", b"")
        if SPACE_MARK in aligned.text:
            aligned = _replace_matches(aligned, SPACE_MARK, b" ")
        if self._trim_spaces:
            trimmed = aligned.text.rstrip(b" ")
            aligned = Aligned(trimmed, aligned.origins[: len(trimmed) + 1])
        if self._dummy_prefix and (aligned.text if self._trim_spaces else text):
            origin = np.int32(
                _skip_leading_spaces(text, edits) if self._trim_spaces else 0
            )
            aligned = Aligned(b" " + aligned.text, np.append(origin, aligned.origins))
        return aligned

    def _mapped(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield edits for the leftmost-longest matches, preserving user-defined symbols."""
        rules = self._map.longest_prefixes(text)
        if self._symbols:
            rules |= {m.start(): (m.end(1), m[1]) for m in self._symbols.finditer(text)}
        cursor = 0
        for start in sorted(rules):
            if start >= cursor:
                cursor, replacement = rules[start]
                yield start, cursor, replacement


def _character_starts(text: bytes) -> np.ndarray:
    """Return the start offset of each byte's UTF-8 character, followed by the end offset."""
    is_continuation = np.frombuffer(text + b" ", np.uint8) >> 6 == 0b10
    return np.maximum.accumulate(
        np.arange(len(text) + 1, dtype=np.int32) * ~is_continuation
    )


def _skip_leading_spaces(text: bytes, edits: list[tuple[int, int, bytes]]) -> int:
    """Return the offset of the first character that does not normalise to a single space."""
    rules = {start: (stop, replacement) for start, stop, replacement in edits}
    offset = 0
    while (rule := rules.get(offset, (offset + 1, text[offset : offset + 1])))[
        1
    ] == b" ":
        offset = rule[0]
    return offset


def _replace_matches(aligned: Aligned, pattern: bytes, replacement: bytes) -> Aligned:
    matches = re.finditer(pattern, aligned.text)
    return aligned.rewritten((*m.span(), replacement) for m in matches)
