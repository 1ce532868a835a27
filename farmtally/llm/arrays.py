"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, regardless of Spark's input batch size.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size`` each. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``SLICE_BYTES`` each without splitting any text. The array must not contain nulls."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[text_slice] for texts in batches for text_slice in get_text_slices(texts)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    array: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string array without nulls into flat ``dtype`` values and per-element offsets."""
    if len(array) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class Buckets:
    """An inverted index from integer keys to array positions."""

    def __init__(self, keys: np.ndarray):
        self._positions = np.argsort(keys, kind="stable")
        self._keys, self._starts, self._sizes = np.unique(
            keys[self._positions], return_index=True, return_counts=True
        )

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each query key's bucket. Missing keys have size 0."""
        indices = np.minimum(
            np.searchsorted(self._keys, query_keys), len(self._keys) - 1
        )
        return self._starts[indices], np.where(
            self._keys[indices] == query_keys, self._sizes[indices], 0
        )

    def members(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the concatenated positions from the buckets located by ``find``."""
        return self._positions[concat_ranges(starts, sizes)]
