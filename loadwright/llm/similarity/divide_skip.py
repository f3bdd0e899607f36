"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over the posting lists of a few hundred sets."""

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from loadwright.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

# The paper's coefficient for splitting posting lists into short and long ones.
MU = 0.0085
PROBES_PER_BATCH = 2**14


class InvertedIndex:
    """Maps each element that occurs in two or more sets to a posting list of those sets.

    Near-duplicates produce many identical lists, mostly long runs of consecutive set ids. Identical lists are
    therefore deduplicated into one weighted list, and the heap merges runs instead of individual ids. List ids are
    assigned in order of length.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._stride = len(offsets)
        order = np.argsort(elements, kind="stable")
        set_ids = lengths_to_parent_indices(np.diff(offsets))[order]
        starts = find_run_starts(elements[order])
        lengths = np.diff(starts, append=len(set_ids))
        signatures = np.add.reduceat(
            mix64(set_ids.astype(np.uint64) + np.uint64(1)), starts
        )
        shared = np.flatnonzero(lengths > 1)
        _, unique_idx, weights = np.unique(
            signatures[shared], return_index=True, return_counts=True
        )
        by_length = np.argsort(lengths[shared[unique_idx]], kind="stable")
        unique_idx = shared[unique_idx[by_length]]
        self._weights = weights[by_length]
        self._lengths = lengths[unique_idx]

        postings = set_ids[concat_ranges(starts[unique_idx], self._lengths)]
        list_ids = lengths_to_parent_indices(self._lengths)
        self._entries = list_ids * self._stride + postings
        self._lists_by_set = list_ids[np.argsort(postings, kind="stable")]
        self._set_offsets = lengths_to_offsets(
            np.bincount(postings, minlength=self._stride - 1)
        )
        runs = find_run_starts(self._entries - np.arange(len(postings)))
        run_starts = postings[runs].tolist()
        run_ends = (postings[runs] + np.diff(runs, append=len(postings))).tolist()
        bounds = np.searchsorted(
            list_ids[runs], np.arange(len(unique_idx) + 1)
        ).tolist()
        weights = self._weights.tolist()
        self._runs = [
            (run_starts[a:b], run_ends[a:b], weight)
            for (a, b), weight in zip(pairwise(bounds), weights)
        ]

    def search(self, query: int, min_overlaps: np.ndarray) -> np.ndarray:
        """Return each set i < len(min_overlaps) that shares at least `min_overlaps[i]` elements with set `query`."""
        list_ids = self._lists_by_set[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        remaining = np.append(np.cumsum(self._weights[list_ids][::-1])[::-1], 0)
        if not len(min_overlaps) or remaining[0] < (threshold := min_overlaps.min()):
            return np.zeros(0, np.int64)
        long_weight = min(
            threshold - 1, threshold / (MU * math.log2(self._lengths[list_ids[-1]]) + 1)
        )
        next_list = int(np.count_nonzero(remaining > long_weight))
        runs = list(
            self._merge_skip(
                list_ids[:next_list].tolist(),
                int(threshold - remaining[next_list]),
                len(min_overlaps),
            )
        )
        starts, ends, counts = np.array(runs, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, ends - starts)
        overlaps = np.repeat(counts, ends - starts)
        while True:
            can_match = overlaps + remaining[next_list] >= min_overlaps[candidates]
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if next_list == len(list_ids) or not len(candidates):
                return candidates
            probe_batch = list_ids[
                next_list : next_list + max(1, PROBES_PER_BATCH // len(candidates))
            ]
            overlaps = overlaps + self._probe(probe_batch, candidates)
            next_list += len(probe_batch)

    def _merge_skip(
        self, list_ids: list[int], min_weight: int, limit: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, weight) runs of set ids below `limit` whose lists total at least `min_weight`."""
        pending = [
            (self._runs[list_id][0][0], self._runs[list_id][1][0], list_id)
            for list_id in list_ids
        ]
        heapify(pending)
        active, total_weight, cursor = [], 0, 0
        while True:
            while active and active[0][0] <= cursor:
                list_id = heappop(active)[1]
                starts, ends, weight = self._runs[list_id]
                total_weight -= weight
                if (run := bisect_right(ends, cursor)) < len(ends):
                    heappush(pending, (starts[run], ends[run], list_id))
            while pending and (total_weight < min_weight or pending[0][0] <= cursor):
                start, end, list_id = heappop(pending)
                heappush(active, (end, list_id))
                total_weight += self._runs[list_id][2]
                cursor = max(cursor, start)
            if total_weight < min_weight or cursor >= limit:
                return
            if active[0][0] > cursor:
                end = min(active[0][0], pending[0][0] if pending else limit, limit)
                yield cursor, end, total_weight
                cursor = end

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the total weight of the given lists that contain each candidate, using binary search."""
        lookup_keys = list_ids[:, None] * self._stride + candidates
        is_present = (
            self._entries.take(np.searchsorted(self._entries, lookup_keys), mode="clip")
            == lookup_keys
        )
        return self._weights[list_ids] @ is_present
