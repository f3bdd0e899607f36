"""Vectorised word tokenisation and hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from loadwright.llm.arrays import mix64
from loadwright.llm.batches import flatten_bytes

# Above this length, hashing words individually is faster than vectorised hashing in 8-byte chunks.
SHORT_WORD_BYTES = 64


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Byte ranges and 64-bit hashes of all words. The words of row r are at indices `bounds[r]:bounds[r + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        data, offsets = flatten_bytes(texts)
        in_word = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            starts,
            ends,
            _hash_words(data, starts, ends - starts),
            np.searchsorted(starts, offsets),
        )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read_chunk(word_indices, offset: int) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(lengths[word_indices] - offset, 8)).astype(
            np.uint64
        )
        return uint64_view[starts[word_indices] + offset] << excess_bits

    hashes = mix64(mix64(lengths.astype(np.uint64)) + read_chunk(slice(None), 0))
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] + read_chunk(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + 8]
    for word_idx in remaining:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes
