"""A compressed FM-index over one shard's passages, with vectorised multi-pattern search."""

import numpy as np

from loadwright.llm.arrays import lengths_to_offsets, lengths_to_parent_indices


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.nbytes = self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ~(-1 << (positions & 63))
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask.view(np.uint64)
        )


class WaveletTree:
    """A wavelet tree compressed to roughly the sequence's entropy by using Shannon codes as symbol paths.

    Symbol ids must be contiguous and assigned in descending order of frequency. This makes the codes
    order-preserving and places each level's leaves at its left end.
    """

    def __init__(self, symbols: np.ndarray):
        size, counts = len(symbols), np.bincount(symbols)
        cumulative_counts = lengths_to_offsets(counts)
        depths = np.maximum(1, np.ceil(np.log2(size / counts))).astype(np.int64)
        self._height = int(depths[-1])
        self._codes = (cumulative_counts[:-1] << self._height) // size
        self._levels = []
        for level in range(self._height):
            first_symbol = np.searchsorted(depths, level, "right")
            level_offset = cumulative_counts[first_symbol]
            symbols = symbols[level_offset:]
            bits = BitVector((self._branches(symbols, level) & 1).astype(bool))
            branches = self._branches(slice(first_symbol, None), level)
            node_start = cumulative_counts[
                first_symbol + np.searchsorted(branches, branches & ~1)
            ]
            child_start = cumulative_counts[
                first_symbol + np.searchsorted(branches, branches)
            ]
            rank1 = bits.rank(node_start - level_offset)
            shifts = np.zeros(branches[-1] - branches[0] + 1, np.int32)
            shifts[branches - branches[0]] = child_start - np.where(
                branches & 1, rank1, node_start - rank1
            )
            self._levels.append((first_symbol, level_offset, bits, branches[0], shifts))
            next_symbols = np.zeros(size, symbols.dtype)
            next_symbols[
                self._descend(symbols, np.arange(level_offset, size), level)
            ] = symbols
            symbols = next_symbols

    @property
    def nbytes(self) -> int:
        return self._codes.nbytes + sum(
            bits.nbytes + shifts.nbytes for _, _, bits, _, shifts in self._levels
        )

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF-mapping of each (symbol, position): all smaller elements plus equal ones before it."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        current_positions = positions[..., order]
        for level, (first_symbol, *_) in enumerate(self._levels):
            start = np.searchsorted(symbols, first_symbol)
            current_positions[..., start:] = self._descend(
                symbols[start:], current_positions[..., start:], level
            )
        result = np.empty_like(current_positions)
        result[..., order] = current_positions
        return result

    def _branches(self, symbols, level: int) -> np.ndarray:
        return self._codes[symbols] >> (self._height - level - 1)

    def _descend(
        self, symbols: np.ndarray, positions: np.ndarray, level: int
    ) -> np.ndarray:
        _, level_offset, bits, first_branch, shifts = self._levels[level]
        branches = self._branches(symbols, level)
        rank1 = bits.rank(positions - level_offset)
        return (
            np.where(branches & 1, rank1, positions - rank1)
            + shifts[branches - first_branch]
        )


class RangeMinTable:
    """A sparse table for range minimum queries over small non-negative integers."""

    def __init__(self, values: np.ndarray):
        self._table = np.zeros(
            (len(values).bit_length(), len(values) + 1),
            np.min_scalar_type(values.max()),
        )
        self._table[0, :-1] = values
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            prev_minima = self._table[level - 1]
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._table[level, :-half]
            )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`. The position one past the end holds 0."""
        return self._table[0, positions]

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )

    def widen(
        self, low: np.ndarray, high: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the nearest positions at or before `low` and at or after `high` with a value below `threshold`.

        The first value in the table must be below `threshold`.
        """
        for level in reversed(range(len(self._table))):
            span, minima = 1 << level, self._table[level]
            low = low - span * (minima[np.maximum(low - span + 1, 0)] >= threshold)
            high = high + span * (minima[high] >= threshold)
        return low, high


class FmIndex:
    """Stores the passages' Burrows-Wheeler transform as a wavelet tree, plus the LCP array and each suffix's document.

    `tokens` are contiguous ids starting at 0. Passage p is `tokens[offsets[p]:offsets[p + 1]]` and belongs to the
    document with rank `doc_ranks[p]`, a small integer. Neither the text nor the suffix array is stored.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, doc_ranks: np.ndarray):
        lengths = np.diff(offsets)
        delimited = np.insert(tokens, offsets[1:], tokens.max() + 1)
        self._symbols = np.argsort(
            np.argsort(-np.bincount(delimited), kind="stable")
        ).astype(np.int32)
        text = self._symbols[delimited]
        suffix_array, lcp = _sort_rotations(text, int(lengths.max()))
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = RangeMinTable(lcp)
        self._owners = RangeMinTable(
            doc_ranks[lengths_to_parent_indices(lengths + 1)][suffix_array]
        )

    def matching_statistics(
        self, tokens: np.ndarray, offsets: np.ndarray, query_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each token of each pattern.

        A pattern only matches passages whose document rank is below its entry in `query_ranks`.

        Uses backward search. When a match cannot be extended by the next token, it is truncated on the right
        to the enclosing LCP interval (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(tokens), np.int32)
        start, pos = offsets[:-1], offsets[1:] - 1
        interval = np.repeat([[0], [self._size]], len(start), axis=1)
        match_len = np.zeros(len(start), np.int64)
        while (active := pos >= start).any():
            start = start[active]
            pos = pos[active]
            query_ranks = query_ranks[active]
            match_len = match_len[active]
            interval = interval[:, active]
            next_interval = self._transform.sorted_places(
                self._symbols[tokens[pos]], interval
            )
            can_extend = next_interval[0] < next_interval[1]
            can_extend[can_extend] = (
                self._owners.least(*next_interval[:, can_extend])
                < query_ranks[can_extend]
            )
            must_truncate = ~can_extend & (match_len > 0)
            interval = np.where(can_extend, next_interval, interval)
            match_len = match_len + can_extend
            interval[:, must_truncate], match_len[must_truncate] = self._enclosing(
                *interval[:, must_truncate]
            )
            statistics[pos] = match_len
            pos = pos - ~must_truncate
        return statistics

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        depth = np.maximum(self._common.at(low), self._common.at(high))
        parent_interval = self._common.widen(low, high, np.maximum(depth, 1))
        return np.where(depth > 0, parent_interval, [[0], [self._size]]), depth


def _sort_rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by at least `depth` symbols. Return their order and the longest common prefix (LCP) array."""
    ranks, order = [text], np.argsort(text)
    for level in range((depth - 1).bit_length()):
        pairs = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -(1 << level))
        order = np.argsort(pairs)
        rank = np.zeros(len(text), np.int32)
        rank[order[1:]] = np.cumsum(np.diff(pairs[order]) != 0)
        ranks.append(rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        same_rank = rank.take(order[1:] + lcp, mode="wrap") == rank.take(
            order[:-1] + lcp, mode="wrap"
        )
        lcp += same_rank * (1 << len(ranks))
    return order, np.append(0, np.minimum(lcp, depth))
