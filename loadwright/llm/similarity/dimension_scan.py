"""Scan inverted lists of vectors a few dimensions at a time, based on ADSampling (Gao and Long, 2023).

After a random rotation, the first d of D coordinates give a random sample of the squared distance. A candidate is
pruned as soon as that sample shows that its full distance is unlikely to be small enough.
"""

import math

import numpy as np

from loadwright.llm.arrays import concat_ranges, find_run_starts

# While more than this fraction of pairs is active, one matrix product per block is cheaper than per-pair products.
DENSE_FRACTION = 1 / 8
# Exceeds the rounding error of a squared distance between unit vectors in single precision.
TOLERANCE = 1e-5
PAIR_COORDINATES_PER_BATCH = 2**18


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / scaled_norms, (scales * scaled_norms)[:, 0]


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of rows. Identical pairs give identical results regardless of position."""
    batch_size = max(1, PAIR_COORDINATES_PER_BATCH // left.shape[1])
    batches = (
        slice(start, start + batch_size)
        for start in range(0, max(len(left_idx), 1), batch_size)
    )
    return np.concatenate(
        [
            (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


class ColumnBlocks:
    """Vectors and their ids, with the rotated unit vectors stored as column blocks with per-block squared norms."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        block_width: int,
    ):
        self.ids, self.vectors = ids, vectors
        unit_vectors, self.lengths = normalize_vectors(vectors)
        rotated = (unit_vectors @ rotation).astype(np.float32)
        blocks = np.hsplit(rotated, range(block_width, len(rotation), block_width))
        self.blocks = [(block.copy(), (block * block).sum(axis=1)) for block in blocks]


class TopKScan:
    """Tracks the running top `k` candidates per query. The k-th best score is the threshold for new candidates."""

    def __init__(
        self, queries: ColumnBlocks, candidates: ColumnBlocks, k: int, confidence: float
    ):
        self._queries = queries
        self._candidates = candidates
        self._confidence = confidence
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.rows = np.full((len(queries.ids), k), -1)

    def visit(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Update the top k of each of `queries` with the candidate `rows`, excluding self-matches by id."""
        query_idx, cand_idx = self._survivors(queries, rows)
        not_self = self._queries.ids[query_idx] != self._candidates.ids[cand_idx]
        query_idx = query_idx[not_self]
        cand_idx = cand_idx[not_self]
        scores = paired_dot_products(
            self._queries.vectors, query_idx, self._candidates.vectors, cand_idx
        )
        updated = query_idx[find_run_starts(query_idx)]
        k = self.rows.shape[1]
        query_idx = np.append(query_idx, np.repeat(updated, k))
        cand_idx = np.append(cand_idx, self.rows[updated])
        scores = np.append(scores, self.scores[updated])
        order = np.lexsort(
            [self._candidates.ids[cand_idx], -scores, cand_idx < 0, query_idx]
        )
        top_k = order[
            concat_ranges(find_run_starts(query_idx[order]), np.full(len(updated), k))
        ].reshape(-1, k)
        self.scores[updated], self.rows[updated] = scores[top_k], cand_idx[top_k]

    def _survivors(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_data = self._queries
        cand_data = self._candidates
        # An inner product reaches a score if and only if the two unit vectors are within this squared distance.
        min_cosines = (self.scores[queries, -1] / query_data.lengths[queries])[
            :, None
        ] / cand_data.lengths[rows]
        sq_radii = (
            (2 + TOLERANCE - 2 * min_cosines.clip(-1e9, 2)).astype(np.float32).ravel()
        )
        sq_distances = np.zeros_like(sq_radii)
        active = np.ones(len(sq_radii), bool)
        dims_scanned = 0
        for (left, left_sq_norms), (right, right_sq_norms) in zip(
            query_data.blocks, cand_data.blocks
        ):
            dims_scanned += left.shape[1]
            if np.count_nonzero(active) > DENSE_FRACTION * len(active):
                pairs = slice(None)
                delta = (
                    left_sq_norms[queries, None]
                    + right_sq_norms[rows]
                    - 2 * left[queries] @ right[rows].T
                ).ravel()
            else:
                pairs = np.flatnonzero(active)
                query_idx = queries[pairs // len(rows)]
                cand_idx = rows[pairs % len(rows)]
                delta = (
                    left_sq_norms[query_idx]
                    + right_sq_norms[cand_idx]
                    - 2 * paired_dot_products(left, query_idx, right, cand_idx)
                )
            sq_distances[pairs] += delta
            active[pairs] &= sq_distances[pairs] <= sq_radii[
                pairs
            ] * self._plausible_share(dims_scanned)
        pairs = np.flatnonzero(active)
        return queries[pairs // len(rows)], rows[pairs % len(rows)]

    def _plausible_share(self, dims_scanned: int) -> float:
        """Return an upper confidence bound on the scanned fraction of a squared distance; 1 after a full scan."""
        fraction = dims_scanned / self._queries.vectors.shape[1]
        return min(
            1.0,
            fraction
            * (1 + self._confidence * math.sqrt((1 - fraction) / dims_scanned)) ** 2,
        )
