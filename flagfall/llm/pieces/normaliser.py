"""Text normalisation as two chained deterministic transducers: the model's character map, then its whitespace rules."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from flagfall.llm.pieces.model import SPACE_MARK, PieceModel

# Whitespace transducer states: nothing emitted yet, output emitted, and a space pending.
START, WORD, GAP = range(3)


class CharacterMap:
    """Replaces the longest matching sequence at each place, but copies user-defined pieces as they are.

    The file holds the machine as a double-array trie.
    """

    def __init__(self, model: PieceModel) -> None:
        charsmap = model.character_map
        self._user_defined = model.user_defined_pattern()
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).tolist()
        self._replacements = charsmap[4 + trie_bytes :]
        self._map_word = lru_cache(2**16)(self._map)

    def apply(self, text: str) -> str:
        return " ".join(map(self._map_word, text.split(" ")))

    def _map(self, word: str) -> str:
        source = word.encode()
        mapped = bytearray()
        start = 0
        while start < len(source):
            start, replacement = max(
                self._matches(source, start),
                default=(start + 1, source[start : start + 1]),
            )
            mapped += replacement
        return mapped.decode()

    def _matches(self, source: bytes, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield the end offset and replacement of each rule that matches at ``start``."""
        if user_defined_match := self._user_defined.match(source, start):
            yield user_defined_match.end(), user_defined_match[0]
            return
        state = self._children(self._units[0])
        for pos in range(start, len(source)):
            state ^= source[pos]
            unit = self._units[state]
            if unit & 0x800000FF != source[pos]:
                return
            state ^= self._children(unit)
            if unit & 0x100:
                offset = self._units[state] & 0x7FFFFFFF
                yield pos + 1, self._replacements[
                    offset : self._replacements.index(0, offset)
                ]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class WhitespaceNormaliser:
    """Escapes spaces, adds the dummy prefix and removes extra spaces according to the model's settings.

    Each state has an arc for a space, with an output and a next state. Its arc for any other character emits an
    output, copies the character and transitions to ``WORD``.
    """

    def __init__(self, model: PieceModel) -> None:
        prefix = SPACE_MARK * model.dummy_prefix
        self._on_other = {START: prefix, WORD: "", GAP: SPACE_MARK}
        self._trailing = SPACE_MARK * model.remove_extra_spaces
        if model.remove_extra_spaces:
            self._on_space = {START: ("", START), WORD: ("", GAP), GAP: ("", GAP)}
        else:
            self._on_space = {
                START: (prefix + SPACE_MARK, WORD),
                WORD: (SPACE_MARK, WORD),
            }

    def apply(self, text: str, state: int = WORD) -> str:
        normalised, after_space = "", False
        for word in text.split(" "):
            if after_space:
                output, state = self._on_space[state]
                normalised += output
            if word:
                normalised += self._on_other[state] + word
                state = WORD
            after_space = True
        return normalised.rstrip(self._trailing)
