"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time. Keeps temporary arrays small regardless of Spark's batch size.
SLICE_BYTES = 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values[: offsets[-1]], offsets[nonempty_rows], dtype=dtype
        )
    return sums


def find_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Runs do not cross row boundaries."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each row in ascending order, and the new row offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    run_starts = find_run_starts(sorted_values, offsets)
    return sorted_values[run_starts], np.searchsorted(run_starts, offsets)


def iter_row_chunks(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield row slices covering at most ``size`` elements each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix as a binary column with one value per row."""
    return to_binary_column(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def column_to_matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Decode a binary column into a matrix. Inverse of ``matrix_to_column``."""
    return flatten_bytes(values)[0].view(dtype).reshape(-1, width)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and row offsets, treating nulls as empty. Inverse of ``to_list_column``."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_cols: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``size`` bytes across ``text_cols``."""
    for batch in batches:
        for row_slice in iter_row_chunks(
            sum(flatten_bytes(batch[name])[1] for name in text_cols), size
        ):
            yield batch[row_slice]


class HashIndex:
    """A small index of 64-bit hashes (duplicates allowed) for bulk lookups. A low-bits bitmap prefilters most misses."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self._order = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._order]
        self._taken = np.zeros(2 ** min(len(hashes).bit_length() + 7, 25), bool)
        self._taken[self._slots(hashes)] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``probes`` and in the indexed hashes of every matching pair."""
        candidates = np.flatnonzero(self._taken.take(self._slots(probes)))
        starts = np.searchsorted(self._sorted, probes[candidates])
        counts = np.searchsorted(self._sorted, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[ranges(starts, counts)]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._taken) - 1)
