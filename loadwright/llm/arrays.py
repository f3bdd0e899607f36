"""Vectorized NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np

# SplitMix64 multipliers and increment.
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    for multiplier in SPLITMIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values


def hash_ngrams(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram in `codes` by repeatedly doubling the hashed span."""
    hashes = codes.astype(np.uint64, copy=False)
    span = 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, span, 2**64))
            + hashes[step:]
        )
        span += step
    return mix64(hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
