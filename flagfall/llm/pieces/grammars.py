"""Weighted acceptors over piece sequences, one per model type.

In a unigram model, a piece's cost is its negated score. BPE scores are merge ranks instead, so summing them would
give a different segmentation than applying the merges. However, a sequence is a valid BPE encoding if and only if
each adjacent pair is a valid encoding on its own. The BPE acceptor therefore uses the previous piece as its state
and gives invalid pairs infinite weight, leaving the model's own encoding as the only path.
"""

import math
from functools import cache
from itertools import pairwise

import numpy as np

from flagfall.llm.pieces.model import Algorithm, PieceType, PieceModel

# Sentinel for an out-of-vocabulary character and for the start state. As an index, it selects the last element.
NO_PIECE = -1

# Number of slots in the piece pair cache, a prime. It affects only speed and memory, never results.
PAIR_CACHE_SIZE = 4_000_037


class UnigramGrammar:
    """Single-state acceptor. An unknown character costs as much as the rarest piece plus a fixed penalty.

    User-defined pieces ignore their score and get a bonus for each byte after the first.
    """

    UNKNOWN_PENALTY = 10.0
    USER_DEFINED_BONUS = 0.1

    def __init__(self, model: PieceModel) -> None:
        min_score = min(
            piece.score for piece in model.pieces if piece.kind == PieceType.NORMAL
        )
        self._costs = -np.array(
            [*(piece.score for piece in model.pieces), min_score - self.UNKNOWN_PENALTY]
        )
        for text, piece_id in model.ids_of(PieceType.USER_DEFINED).items():
            self._costs[piece_id] = -self.USER_DEFINED_BONUS * (len(text.encode()) - 1)

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        return self._costs[next_ids]


class MergeGrammar:
    """Accepts two adjacent pieces only if merging their characters, highest score first, yields exactly that pair.

    There can be a billion arcs, so they are computed lazily as the input reaches them. User-defined pieces never
    merge, so they can be adjacent to any piece.
    """

    def __init__(self, model: PieceModel) -> None:
        self._texts = [
            *(
                piece.text if piece.kind == PieceType.NORMAL else ""
                for piece in model.pieces
            ),
            "",
        ]
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._history = cache(self._merge_history)
        self._known = np.full(PAIR_CACHE_SIZE, -1)

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        pair_keys = (prev_ids + np.int64(1)) * len(self._texts) + (next_ids + 1)
        entries = self._known[pair_keys % PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            pairs = (divmod(key, len(self._texts)) for key in new_keys.tolist())
            is_valid = [
                self._admits(self._texts[left - 1], self._texts[right - 1])
                for left, right in pairs
            ]
            self._known[new_keys % PAIR_CACHE_SIZE] = new_entries = (
                new_keys << 1 | is_valid
            )
            entries[cache_misses] = new_entries[inverse]
        return np.where(entries & 1, 1.0, math.inf)

    def _admits(self, left: str, right: str) -> bool:
        if not right:
            return True
        _, first_symbol, _ = self._history(right)[-1]
        return first_symbol == right and (not left or self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories and check that the boundary pair is never the best merge (leftmost on ties)."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            if (
                left_score
                < self._scores.get(left_symbol + right_symbol, -math.inf)
                >= right_score
            ):
                return False
            if left_score < right_score:
                right_score, right_symbol, _ = next(right_steps)
            elif left_score > -math.inf:
                left_score, _, left_symbol = next(left_steps)
            else:
                return True

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on one piece, recording each merge's score and the first and last symbols before that merge."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                (best_score := max(scores, default=-math.inf), symbols[0], symbols[-1])
            )
            if best_score == -math.inf:
                return steps
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def compile_grammar(model: PieceModel) -> UnigramGrammar | MergeGrammar:
    return (
        MergeGrammar(model)
        if model.algorithm == Algorithm.BPE
        else UnigramGrammar(model)
    )
