"""Suffix-array deduplication: remove every byte of any long substring that occurs more than once.

The suffix array is sparse. It indexes only the suffixes that start at a repeated anchor, each with its preceding
bytes as context, and finds exactly the same duplicates as a full suffix array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from loadwright.llm.batches import flatten_bytes
from loadwright.llm.repeats.buckets import BucketMatches, remove_duplicate_spans
from loadwright.llm.repeats.passages import TokenWindows


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 30_000
) -> DataFrame:
    """Remove each UTF-8 byte covered by a substring of `min_bytes` that also starts elsewhere, in any document.

    Suffixes are range-partitioned on their leading bytes, using sampled split points, into buckets of about
    `bucket_suffixes`. Each bucket is sorted with multikey quicksort. Suffixes that share their leading bytes with a
    bucket's first or last suffix are then compared across the boundary. Matching compares bytes, never hashes.

    Adds `n_bytes`, `removed` (maximal byte ranges, end exclusive) and `kept`, which is binary because a range may end
    inside a character. All occurrences are removed, including the first. Null text is treated as empty. Every row is
    a separate document, including duplicate rows and rows with a null id. Empty input returns an empty DataFrame.
    """
    suffix = F.substr("data", F.col("anchor") + 1)
    return remove_duplicate_spans(
        docs, min_bytes, False, [suffix, "row_key"], _compare_suffixes, bucket_suffixes
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort matrix rows with Bentley and Sedgewick's three-way radix quicksort, vectorized across partitions."""
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        partition = lengths_to_parent_indices(sizes)
        offsets = lengths_to_offsets(sizes)[:-1]
        digits = keys[order[positions], depths[partition]]
        pivots = digits[offsets + rng.integers(sizes)][partition]
        subpartition = 3 * partition + (digits >= pivots) + (digits > pivots)
        order[positions] = order[positions[np.argsort(subpartition, kind="stable")]]
        sizes = np.bincount(subpartition, minlength=3 * len(starts))
        starts = np.repeat(starts - offsets, 3) + lengths_to_offsets(sizes)[:-1]
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


@dataclass(frozen=True)
class _Strings:
    """Byte strings stored as the zero-padded rows of a matrix."""

    padded: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "_Strings":
        width = 8 * (int(lengths.max()) // 8 + 1)
        padded = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        return cls(padded * (np.arange(width) < lengths[:, None]), lengths)

    def order(self) -> np.ndarray:
        """Argsort on 8-byte digits. Length breaks the tie between a string that ends in zeros and its prefix."""
        return multikey_quicksort(
            np.column_stack([self.padded.view(">u8"), self.lengths.astype(np.uint64)])
        )

    def common(self, left_rows, right_rows) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of rows."""
        mismatches = self.padded[left_rows] != self.padded[right_rows]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[left_rows], self.lengths[right_rows]),
        )


def _compare_suffixes(
    passages: pa.RecordBatch, windows: TokenWindows, has_boundaries: bool
) -> BucketMatches:
    data, offsets = flatten_bytes(passages["data"])
    anchors = passages["anchor"].to_numpy().astype(np.int64)
    starts = offsets[:-1] + anchors
    suffixes = _Strings.cut(data, starts, offsets[1:] - starts)
    contexts = _Strings.cut(data[::-1], len(data) - starts, anchors)
    order = suffixes.order()
    backward, forward = _compute_match_extents(suffixes, contexts, order, windows)
    is_repeated = passages["starts"].value_lengths().to_numpy() > 1
    backward = np.where(is_repeated, anchors, backward)
    forward = np.where(is_repeated, suffixes.lengths, forward)

    boundary_candidates = {}
    if has_boundaries:
        # A suffix's LCP with any suffix outside the bucket is bounded by its LCP with the bucket's first or last.
        boundary_lcp = np.maximum(
            suffixes.common(slice(None), order[0]),
            suffixes.common(slice(None), order[-1]),
        )
        for row in np.flatnonzero(anchors + boundary_lcp >= windows.length):
            # Identical fragments have already matched each other, so one representative is enough.
            boundary_candidates[
                data[offsets[row] : starts[row] + boundary_lcp[row]].tobytes()
            ] = row
    matched = np.flatnonzero(forward)
    fragments = [(row, 0, fragment) for fragment, row in boundary_candidates.items()]
    return BucketMatches(
        matched, (anchors - backward)[matched], (anchors + forward)[matched], fragments
    )


def _compute_match_extents(
    suffixes: _Strings, contexts: _Strings, order: np.ndarray, windows: TokenWindows
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least one window extend backward and forward from the start of each suffix.

    Traverses the LCP intervals of the suffix array top-down. All suffixes in an interval share `depth` bytes, and
    each one's longest backward match in the interval is adjacent to it when they are sorted by reversed context.
    """
    backward, forward = np.zeros((2, len(order)), np.int64)
    context_rank = np.argsort(contexts.order())
    lcp = np.append(0, suffixes.common(order[1:], order[:-1]))
    matches_prev = lcp >= windows.lead
    while matches_prev.any():
        in_interval = matches_prev | np.append(matches_prev[1:], False)
        order = order[in_interval]
        lcp = lcp[in_interval]
        matches_prev = matches_prev[in_interval]
        interval = np.cumsum(~matches_prev) - 1
        depth = np.minimum.reduceat(
            np.where(matches_prev, lcp, windows.length), np.flatnonzero(~matches_prev)
        )[interval]
        by_context = order[np.argsort(interval * len(backward) + context_rank[order])]
        right_idx = np.flatnonzero(matches_prev)
        context_lcp = contexts.common(by_context[right_idx], by_context[right_idx - 1])
        long_enough = context_lcp + depth[right_idx] >= windows.length
        right_idx = right_idx[long_enough]
        context_lcp = context_lcp[long_enough]
        for rows in (by_context[right_idx], by_context[right_idx - 1]):
            backward[rows], forward[rows] = (
                np.maximum(backward[rows], context_lcp),
                depth[right_idx],
            )
        matches_prev &= lcp > depth
    return backward, forward
