"""Convert between Arrow batches and flat NumPy arrays in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import lengths_to_offsets, find_run_starts

CHUNK_BYTES = 2**19


def iter_chunk_slices(row_sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to roughly `chunk_size`. Rows are never split."""
    chunk_starts = find_run_starts(lengths_to_offsets(row_sizes)[:-1] // chunk_size)
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(row_sizes)])
    )


def iter_text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply `func` to each chunk of `texts` and concatenate the results. It must return one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_text_chunk_slices(texts, chunk_bytes)]
        or [func(texts)]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and row offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string array into code points and row offsets. The input must not contain nulls."""
    joined_text = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(
        joined_text.encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and row offsets. The input must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def build_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and row offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
