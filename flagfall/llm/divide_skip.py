"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A set shares T shingles with a query if it appears in T of the query's posting lists. Excluding the L longest lists,
it must still appear in T - L of the short ones. Only the short lists are therefore merged, and the long lists are
probed for the few resulting candidates.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from flagfall.llm.hashing import find_sorted

# Cost of a probe relative to a merge step: the paper's coefficient for choosing L.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to its posting list, the sorted ids of the sets that contain it."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]) -> None:
        self._set_count = len(shingle_sets)
        self._shingles, list_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        set_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        self._postings = np.sort(list_ids * len(shingle_sets) + set_ids)
        self._holders = (self._postings % len(shingle_sets)).tolist()
        self._starts = self._postings.searchsorted(
            np.arange(len(self._shingles) + 1) * len(shingle_sets)
        )

    def search(
        self, query: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, exact overlap) for each candidate sharing at least ``threshold`` shingles with the query.

        The caller may clear entries of ``candidate_mask`` between results; the merge then skips those sets.
        """
        _, list_ids = find_sorted(self._shingles, query)
        if len(list_ids) < threshold:
            return
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        long_count = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(
            list_ids[lengths.argsort()], [len(list_ids) - long_count]
        )
        for set_id, occurrences in self._merge_skip(
            short_lists, threshold - long_count, candidate_mask
        ):
            overlap = occurrences + self._probe(long_lists, set_id)
            if overlap >= threshold:
                yield set_id, overlap

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count the given posting lists that contain ``set_id``, using one binary search per list."""
        found, _ = find_sorted(self._postings, list_ids * self._set_count + set_id)
        return int(found.sum())

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Merge posting lists with a min-heap of cursors, skipping sets that cannot occur ``threshold`` times."""
        set_ids = self._holders
        spans = zip(
            self._starts[list_ids].tolist(),
            self._starts[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(set_ids[start], start, end) for start, end in spans]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[min_id]:
                    yield min_id, len(popped)
                target_id = min_id + 1
            else:
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target_id = heap[0][0]
            if not candidate_mask[target_id:].any():
                return
            target_id += int(candidate_mask[target_id:].argmax())
            for _, cursor, end in popped:
                if (next_cursor := bisect_left(set_ids, target_id, cursor, end)) < end:
                    heapq.heappush(heap, (set_ids[next_cursor], next_cursor, end))
