"""Euclidean p-stable LSH of unit vectors (Datar et al., 2004), and exact cosine verification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelfactor.kernels.arrays import CHUNK_ELEMENTS, to_list_array, to_matrix
from reelfactor.llm.kernels.graphs import label_components
from reelfactor.llm.kernels.texts import mix64

_COSINES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantise ``n_projections`` Gaussian projections by ``cell_width``."""

    n_tables: int
    n_projections: int
    cell_width: float
    seed: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table.

        Keys are salted so that different tables and vector dimensions do not share buckets.
        """
        dim = vectors.shape[1]
        n_hashes = self.n_projections * self.n_tables
        rng = np.random.default_rng([self.seed, dim])
        directions = rng.standard_normal((dim, n_hashes))
        shifts = rng.random(n_hashes)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cells = np.floor(unit_vectors @ directions / self.cell_width + shifts).astype(
            np.int64
        )
        keys = rng.integers(1 << 63, size=self.n_tables, dtype=np.uint64)
        for projection in np.split(cells.view(np.uint64), self.n_projections, axis=1):
            keys = mix64(keys + projection)
        return keys.view(np.int64)


def hash_vectors(
    batches: Iterable[pa.RecordBatch], tables: HashTables
) -> Iterator[pa.RecordBatch]:
    """Append a ``keys`` column with each embedding's LSH bucket keys."""
    chunk_size = max(256, CHUNK_ELEMENTS // (tables.n_tables * tables.n_projections))
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), chunk_size):
                chunk = dim_batch.slice(start, chunk_size)
                keys = tables.keys(_to_scaled_matrix(chunk["embedding"]))
                yield chunk.append_column("keys", to_list_array(keys))


def find_tile_components(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the component ``root`` and degree (``n_links``) of each non-isolated node in a tile.

    A pair that collides in several hash tables is counted only in the first.
    """
    tile = tile.sort_by([("right", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    keys = (
        tile["earlier_keys"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes))
    for a, b in _iter_similar_pairs(tile, min_cosine):
        for earlier_keys in keys.T:
            no_collision = earlier_keys[a] != earlier_keys[b]
            a, b = a[no_collision], b[no_collision]
        degrees += np.bincount(a, copies[b], len(nodes)) + np.bincount(
            b, copies[a], len(nodes)
        )
        roots = label_components(len(nodes), roots[a], roots[b])[roots]
    connected = np.flatnonzero(degrees)
    degrees = degrees[connected].astype(np.int64)
    return pa.table(
        {"node": nodes[connected], "root": nodes[roots[connected]], "n_links": degrees}
    )


def _iter_similar_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left-right row index pairs ``a < b`` that meet ``min_cosine``, in cache-sized chunks."""
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    n_left, n_right = (tile[side].to_numpy().sum() for side in ("left", "right"))
    chunk_size = max(1, _COSINES_PER_CHUNK // len(tile))
    for start in range(0, n_left, chunk_size):
        left = slice(start, min(start + chunk_size, n_left))
        right = slice(max(start, len(tile) - n_right), len(tile))
        cosines = vectors[left] @ vectors[right].T
        cosines /= np.outer(norms[left], norms[right])
        if len(matches := np.flatnonzero(cosines >= min_cosine)):
            a, b = np.divmod(matches, cosines.shape[1])
            a, b = left.start + a, right.start + b
            yield a[a < b], b[a < b]


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    matrix = to_matrix(embeddings, len(embeddings[0]))
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return matrix * np.exp2(-np.maximum(exponents, -1000).astype(np.float64))
