"""MinHash half-band keys for texts, and exact Jaccard verification on their full shingle sets."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelfactor.kernels.arrays import CHUNK_ELEMENTS, run_offsets, to_list_array
from reelfactor.llm.kernels.graphs import label_components
from reelfactor.llm.kernels.texts import (
    find_shingles,
    find_words,
    mix64,
    owners,
    chunk_by_bytes,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array, with per-text offsets."""
    shingles, offsets = find_shingles(find_words(texts), width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], unique_indices.searchsorted(offsets)


def sign_texts(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_halves: int,
    half_size: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures, replacing ``text`` with ``n_shingles`` and ``halves``.

    Each element of ``halves`` is a hash of ``half_size`` MinHash values.
    """
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(1 << 32, size=(n_halves, half_size), dtype=np.uint32) | 1
    salts = rng.integers(1 << 63, size=(n_halves, 1), dtype=np.uint64)
    for chunk in chunk_by_bytes(batches, "text"):
        shingles, offsets = shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        nonempty = np.flatnonzero(sizes)
        starts = offsets[nonempty]
        shingles32 = shingles.astype(np.uint32)
        minhashes = np.zeros((n_halves, half_size, len(sizes)), np.uint64)
        for index, multiplier in np.ndenumerate(multipliers):
            minhashes[index][nonempty] = np.minimum.reduceat(
                shingles32 * multiplier, starts
            )
        half_keys = salts
        for i in range(half_size):
            half_keys = mix64(half_keys + minhashes[:, i])
        result = chunk.drop_columns("text").append_column("n_shingles", pa.array(sizes))
        yield result.append_column("halves", to_list_array(half_keys.T.view(np.int64)))


def find_tile_edges(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return a minimal edge set connecting a tile's texts that meet the Jaccard threshold."""
    shingles, offsets = shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    intersections = _intersection_sizes(shingles, offsets, left, right)
    unions = sizes[left, None] + sizes[right] - intersections
    a, b = np.nonzero(
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    nodes = tile["node"].to_numpy()
    roots = nodes[label_components(len(nodes), left[a], right[b])]
    return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left-right pair by multiplying incidence matrices."""
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    rows = owners(offsets)[order]
    columns = owners(runs)
    n_texts = len(offsets) - 1
    n_columns = len(runs) - 1
    chunk_size = max(1, CHUNK_ELEMENTS // n_texts)
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, chunk_size):
        end = min(start + chunk_size, n_columns)
        entries = slice(runs[start], runs[end])
        incidence = np.zeros((n_texts, end - start), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        incidence = incidence[:, np.diff(runs[start : end + 1]) > 1]
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections
