"""A block-max inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries."""

import numpy as np
import pandas as pd

from loadwright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    sorted_distinct,
)
from loadwright.llm.batches import iter_chunk_slices

BLOCKS_PER_BATCH = 2**18


class BlockMaxIndex:
    """An index of (term, item, impact) postings. An item's score is the sum of its integer impacts over the query terms.

    All posting lists share the same block boundaries, every `block_size` item IDs. A single sum of block maxima
    can therefore prune a block for a query, and postings are read only from the remaining blocks.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 8,
    ):
        vocabulary, terms = np.unique(terms, return_inverse=True)
        order = np.lexsort([items, terms])
        self._vocabulary = pd.Index(vocabulary)
        self._items = items[order]
        self._impacts = impacts[order]
        self._item_count = int(items.max(initial=0)) + 1
        self._block_count = self._item_count // block_size + 1
        terms = terms[order]
        blocks = self._items // block_size
        self._begins = find_run_starts(terms * self._block_count + blocks)
        self._ends = np.append(self._begins, len(terms))[1:]
        self._blocks, self._maxima = blocks[self._begins], np.maximum.reduceat(
            self._impacts, self._begins
        )
        self._term_offsets = np.searchsorted(
            terms[self._begins], np.arange(len(vocabulary) + 1)
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the vocabulary ID of each term, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (3, n) array of query IDs, item IDs and scores for all pairs scoring at least `threshold`.

        Duplicate terms within a query are counted once.
        """
        vocab_size = max(len(self._vocabulary), 1)
        query_ids, term_ids = np.divmod(
            sorted_distinct((query_ids * vocab_size + term_ids)[term_ids >= 0]),
            vocab_size,
        )
        block_counts = self._term_offsets[term_ids + 1] - self._term_offsets[term_ids]
        query_offsets = np.append(find_run_starts(query_ids), len(query_ids))
        results = [np.zeros((3, 0), np.int64)]
        for chunk in iter_chunk_slices(
            np.diff(lengths_to_offsets(block_counts)[query_offsets])
            + self._block_count,
            BLOCKS_PER_BATCH,
        ):
            chunk = slice(query_offsets[chunk.start], query_offsets[chunk.stop])
            unique_query_ids, query_indices = np.unique(
                query_ids[chunk], return_inverse=True
            )
            blocks = concat_ranges(
                self._term_offsets[term_ids[chunk]], block_counts[chunk]
            )
            lanes = (
                np.repeat(query_indices * self._block_count, block_counts[chunk])
                + self._blocks[blocks]
            )
            is_candidate = (np.bincount(lanes, self._maxima[blocks]) >= threshold)[
                lanes
            ]
            for hit_lanes, hit_items, hit_scores in self._wand(
                lanes[is_candidate], blocks[is_candidate], threshold
            ):
                results.append(
                    np.stack(
                        [
                            unique_query_ids[hit_lanes // self._block_count],
                            hit_items,
                            hit_scores,
                        ]
                    )
                )
        return np.concatenate(results, axis=1)

    def _wand(self, lanes: np.ndarray, blocks: np.ndarray, threshold: int):
        """Run WAND on all lanes at once, yielding the matching (lanes, items, scores) of each iteration.

        A lane is a (query, item block) pair with one posting cursor per term.
        """
        cursors = self._begins[blocks]
        while len(lanes):
            order = np.argsort(
                lanes * self._item_count + self._items[cursors], kind="stable"
            )
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            items = self._items[cursors]
            lane_starts = find_run_starts(lanes)
            lane_sizes = np.diff(lane_starts, append=len(lanes))
            lane_indices = lengths_to_parent_indices(lane_sizes)
            # The pivot is the first item where the cumulative sum of the cursors' block maxima reaches the threshold.
            cumulative_maxima = lengths_to_offsets(self._maxima[blocks])
            pivots = (
                np.searchsorted(
                    cumulative_maxima, cumulative_maxima[lane_starts] + threshold
                )
                - 1
            )
            has_pivot = pivots < lane_starts + lane_sizes
            pivot_items = items[np.where(has_pivot, pivots, lane_starts)]
            is_active = has_pivot[lane_indices]
            target_items = pivot_items[lane_indices]
            block_ends = self._ends[blocks]
            to_advance = np.flatnonzero(items < target_items)
            while len(to_advance):
                cursors[to_advance] += 1
                to_advance = to_advance[cursors[to_advance] < block_ends[to_advance]]
                to_advance = to_advance[
                    self._items[cursors[to_advance]] < target_items[to_advance]
                ]
            at_pivot = (
                is_active
                & (cursors < block_ends)
                & (self._items.take(cursors, mode="clip") == target_items)
            )
            scores = np.add.reduceat(
                self._impacts.take(cursors, mode="clip") * at_pivot, lane_starts
            )
            is_hit = scores >= threshold
            yield lanes[lane_starts[is_hit]], pivot_items[is_hit], scores[is_hit]
            cursors += at_pivot
            is_active &= cursors < block_ends
            lanes = lanes[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
