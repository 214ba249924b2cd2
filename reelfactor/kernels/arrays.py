"""Conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Ids in ascending order, and a matrix with one row per id.
VectorIndex = tuple[np.ndarray, np.ndarray]

# Elements per vectorised operation, limited to 4 MiB to fit in the CPU cache.
CHUNK_ELEMENTS = 1 << 19


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list column with ``width`` elements per row to a float64 matrix."""
    return (
        vectors.flatten().to_numpy().astype(np.float64, copy=False).reshape(-1, width)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert an array to a list column, flattening all axes after the first."""
    offsets = np.arange(len(matrix) + 1) * np.prod(matrix.shape[1:])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), matrix.ravel())


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Encode a float64 matrix as a binary column, which Spark copies without deserialising."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.shape[1] * 8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_blobs(blobs: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more blobs into a ``width``-column float64 matrix and per-blob row offsets."""
    _, offsets, data = blobs.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(blobs.type) else np.int32
    offsets = np.frombuffer(offsets, offset_type)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    matrix = np.frombuffer(data[offsets[0] : offsets[-1]], np.float64).reshape(
        -1, width
    )
    return matrix, (offsets - offsets[0]).astype(np.int64) // (8 * width)


def index_vectors(vectors: pa.Table, key_col: str, width: int) -> VectorIndex:
    """Return a table's ids and ``features`` sorted by key, for binary search lookups."""
    ids = vectors[key_col].to_numpy()
    order = np.argsort(ids)
    return ids[order], to_matrix(vectors["features"].combine_chunks(), width)[order]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_equal_sized_groups(
    offsets: np.ndarray, row_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield group indices and row indices for chunks of groups with the same row count.

    Equal sizes let NumPy process a chunk as one stack of matrices. ``row_width`` is the number
    of elements the caller will hold in memory per row.
    """
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    for run_start, run_end in pairwise(run_offsets(sizes[order])):
        size = sizes[order[run_start]]
        groups_per_chunk = max(1, CHUNK_ELEMENTS // (size * row_width))
        for start in range(run_start, run_end, groups_per_chunk):
            groups = order[start : min(start + groups_per_chunk, run_end)]
            yield groups, offsets[groups, None] + np.arange(size)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, extra_per_row: int = 0
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until they reach ``target_bytes``, including per-row overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes + extra_per_row * len(batch)
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
