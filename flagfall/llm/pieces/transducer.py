"""Tokenization as a shortest-path search over composed weighted finite-state transducers (tropical semiring).

    text ∘ normaliser ∘ lexicon ∘ grammar

The normaliser is deterministic, so it maps each text to a single symbol sequence. Composing that sequence with the
lexicon gives a lattice with a state at every symbol boundary and an arc for every matching piece. The grammar supplies
the arc weights during the shortest-path search.

States that no arc spans are cut points: every path passes through them. The segments between cut points are
independent, so many thousands of them can be searched at once with vectorised array operations.
"""

import math
from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from flagfall.llm.pieces.grammars import (
    NO_PIECE,
    MergeGrammar,
    UnigramGrammar,
    compile_grammar,
)
from flagfall.llm.pieces.model import (
    SPACE_MARK,
    TEXT_PIECE_TYPES,
    Algorithm,
    PieceType,
    PieceModel,
)
from flagfall.llm.pieces.normaliser import START, CharacterMap, WhitespaceNormaliser

STRINGS_PER_LATTICE = 5_000

_SYMBOL_BITS = 21
_END_OF_STRING = 0x110000
_UTF8_LIMITS = np.array([0, 0x80, 0x800, 0x10000])


class Lattice(NamedTuple):
    """A token lattice over states 0 to ``size``, where each arc is labelled with a piece id."""

    size: int
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def through(self, forced_ids: Sequence[int]) -> "Lattice":
        """Force all paths through the leftmost-longest matches of ``forced_ids`` by pruning overlapping arcs."""
        candidates = np.flatnonzero(np.isin(self.pieces, forced_ids))
        if not len(candidates):
            return self
        selected = np.zeros(len(self.pieces), bool)
        covered = np.zeros(self.size, bool)
        for arc in candidates[
            np.lexsort((-self.targets[candidates], self.sources[candidates]))
        ]:
            if not covered[self.sources[arc]]:
                selected[arc] = covered[self.sources[arc] : self.targets[arc]] = True
        covered_before = np.append(0, covered.cumsum())
        keep_mask = selected | (
            covered_before[self.sources] == covered_before[self.targets]
        )
        return Lattice(
            self.size,
            self.sources[keep_mask],
            self.targets[keep_mask],
            self.pieces[keep_mask],
        )


class Lexicon:
    """The Kleene closure of the vocabulary trie: consumes a piece's characters, emits its id and returns to the root.

    An out-of-vocabulary character takes a fallback arc instead, which emits its byte ids or the unknown id.
    """

    def __init__(self, model: PieceModel) -> None:
        transitions, piece_by_state = {}, {}
        for piece, piece_id in model.ids_of(*TEXT_PIECE_TYPES).items():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << _SYMBOL_BITS | ord(character), len(transitions) + 1
                )
            piece_by_state[state] = piece_id
        # Each arc packs its source state and symbol into one integer. The n-th arc leads to state n.
        self._arcs = pd.Index(list(transitions))
        self._closing = np.array(
            [
                piece_by_state.get(state, NO_PIECE)
                for state in range(len(transitions) + 1)
            ],
            np.int32,
        )
        byte_ids = model.ids_of(PieceType.BYTE)
        self._byte_ids = (
            np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)])
            if model.byte_fallback
            else None
        )
        (self._unknown_id,) = model.ids_of(PieceType.UNKNOWN).values()

    def compose(self, symbols: np.ndarray) -> Lattice:
        """Build the lattice by walking the trie from all offsets at once. The last symbol must not be in any piece."""
        sources = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        arcs = []
        for length in count(1):
            states = (
                self._arcs.get_indexer(
                    states << _SYMBOL_BITS | symbols[sources + (length - 1)]
                )
                + 1
            )
            pieces = self._closing[states]
            matched = np.flatnonzero((pieces != NO_PIECE) | (length == 1))
            arcs.append((sources[matched], sources[matched] + length, pieces[matched]))
            active = np.flatnonzero(states)
            if not len(active):
                return Lattice(
                    len(symbols), *map(np.concatenate, zip(*arcs, strict=True))
                )
            sources, states = sources[active], states[active]

    def output(self, pieces: np.ndarray, last_symbols: np.ndarray) -> pa.ListArray:
        """Convert a path to one list of token ids per string, given each arc's piece and last symbol."""
        is_end = last_symbols == _END_OF_STRING
        is_fallback = (pieces == NO_PIECE) & ~is_end
        id_counts = np.where(is_end, 0, 1)
        if self._byte_ids is None:
            id_counts[is_fallback & np.roll(is_fallback, 1)] = 0
            fallback_ids = self._unknown_id
        else:
            id_counts[is_fallback] = _UTF8_LIMITS.searchsorted(
                last_symbols[is_fallback], side="right"
            )
            characters = last_symbols[is_fallback].tobytes().decode("utf-32-le")
            fallback_ids = self._byte_ids[np.frombuffer(characters.encode(), np.uint8)]
        ids = np.repeat(pieces, id_counts)
        ids[ids == NO_PIECE] = fallback_ids
        return pa.ListArray.from_arrays(
            np.append(0, id_counts.cumsum()[is_end]).astype(np.int32), ids
        )


def shortest_path(
    lattice: Lattice, grammar: UnigramGrammar | MergeGrammar
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces on the minimum-weight path and the target state of each.

    Arcs are relaxed in topological order. Both grammars have only one possible state per lattice state, so tracking
    the incoming piece is enough.
    """
    states = np.arange(lattice.size + 1)
    max_targets = np.zeros(lattice.size + 1, np.int64)
    np.maximum.at(max_targets, lattice.sources + 1, lattice.targets)
    is_cut_point = np.maximum.accumulate(max_targets) == states
    depths = (states - np.maximum.accumulate(states * is_cut_point))[lattice.sources]
    order = depths.astype(np.min_scalar_type(depths.max())).argsort(stable=True)

    distances = np.full(len(states), math.inf)
    predecessors = states.copy()
    best_pieces = np.full(len(states), NO_PIECE, np.int32)
    for start, end in pairwise([0, *np.bincount(depths).cumsum().tolist()]):
        sources, targets, pieces = (column[order[start:end]] for column in lattice[1:])
        costs = grammar.weights(best_pieces[sources], pieces) + (
            distances[sources] if start else 0
        )
        improved = np.flatnonzero(costs < distances[targets])
        updated = targets[improved]
        distances[updated], best_pieces[updated], predecessors[updated] = (
            costs[improved],
            pieces[improved],
            sources[improved],
        )

    on_path = is_cut_point & (states > 0)
    frontier = np.flatnonzero(is_cut_point)
    while len(
        frontier := predecessors[frontier][~is_cut_point[predecessors[frontier]]]
    ):
        on_path[frontier] = True
    return best_pieces[on_path], states[on_path]


class Encoder:
    """Encodes texts as token ids using transducers compiled from a ``PieceModel``."""

    def __init__(self, model: PieceModel) -> None:
        self._character_map = CharacterMap(model) if model.character_map else None
        self._spacing = WhitespaceNormaliser(model)
        self._lexicon = Lexicon(model)
        self._grammar = compile_grammar(model)
        self._words_stand_alone = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK)
            for piece in model.ids_of(*TEXT_PIECE_TYPES)
        )
        self._forced = (
            list(model.ids_of(PieceType.USER_DEFINED).values())
            if model.algorithm == Algorithm.BPE
            else []
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of one or more texts. Words are deduplicated before composition and search."""
        words, offsets = self._cut(
            list(map(self._character_map.apply, texts))
            if self._character_map
            else texts
        )
        dict_encoded = words.dictionary_encode()
        strings = list(
            map(
                self._spacing.apply,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        # Only the first word of each text is normalised from the start state.
        indices = dict_encoded.indices.to_numpy().copy()
        first_word_indices = offsets[:-1][np.diff(offsets) > 0]
        indices[first_word_indices] = len(strings) + np.arange(len(first_word_indices))
        strings += [
            self._spacing.apply(word, START)
            for word in words.take(first_word_indices).to_pylist()
        ] or [""]
        batches = (
            strings[start : start + STRINGS_PER_LATTICE]
            for start in range(0, len(strings), STRINGS_PER_LATTICE)
        )
        ids = pa.concat_arrays(map(self._search, batches)).take(indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _cut(self, texts: Sequence[str]) -> tuple[pa.StringArray, np.ndarray]:
        """Return the words (with leading spaces) and each text's offset. Texts are not split if pieces span words."""
        encoded = [text.encode() for text in texts]
        content = np.frombuffer(b"".join(encoded), np.uint8)
        text_starts = np.cumsum([0, *map(len, encoded)])
        is_start = np.zeros(len(content) + 1, bool)
        if self._words_stand_alone:
            is_space = content == ord(" ")
            is_start[1:-1] = (
                is_space[1:]
                & ~is_space[:-1]
                & (content[:-1] != SPACE_MARK.encode()[-1])
            )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
        )
        return words, starts.searchsorted(text_starts)

    def _search(self, strings: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        symbols = np.insert(
            code_points, np.cumsum(list(map(len, strings))), _END_OF_STRING
        )
        pieces, states = shortest_path(
            self._lexicon.compose(symbols).through(self._forced), self._grammar
        )
        return self._lexicon.output(pieces, symbols[states - 1])
