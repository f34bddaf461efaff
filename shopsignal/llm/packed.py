"""Vectorized splitting and concatenation of byte strings, including token id sequences packed at four bytes per id."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shopsignal.llm.batches import lengths_to_offsets, text_bytes

ID_BYTES = 4


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given element offsets into a binary array, without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def extract_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract ranges as byte strings. Unlike in ``split_at_offsets``, ranges may overlap or leave gaps."""
    offsets = lengths_to_offsets(stops - starts)
    return split_at_offsets(
        data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)],
        offsets,
    )


def concat_groups(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between consecutive ``group_offsets``. The last offset must equal ``len(parts)``."""
    data, offsets = text_bytes(parts)
    return split_at_offsets(data, offsets[group_offsets])


def interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next value from ``first`` where ``mask`` is true and from ``second`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def map_distinct(func: Callable[[pa.Array], pa.Array], strings: pa.Array) -> pa.Array:
    """Apply ``func`` to ``strings``, processing each distinct value only once."""
    encoded = strings.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)
