"""Item-to-item similarities and nearest neighbours, per tile of the movie-by-movie matrix.

Each input row holds one user's ``targets`` in a tile's row block and their ``known`` ratings in its
column block, both as sparse vectors of ``slots`` (indices in the block) and ``values``. Rows are
streamed in ``tile`` order, so a task holds one matrix at a time regardless of the number of users.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from reelfactor.kernels.arrays import CHUNK_ELEMENTS, from_blobs, run_offsets, to_blobs

SIMILARITY_ROWS_SCHEMA = "tile bigint, slot int, similarities binary"
NEIGHBOURS_SCHEMA = (
    "user_id bigint, movie_id bigint, turn bigint, similarity double, deviation double"
)
SHIFTS_SCHEMA = "user_id bigint, movie_id bigint, n_neighbours bigint, shift double"


def compute_partial_similarities(
    user_batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Compute each tile's partial cosine similarities over these users and yield non-zero rows.

    The values in both ``targets`` and ``known`` are weights.
    """
    for tile, batches in _group_by_tile(user_batches):
        matrix = np.zeros(shape)
        for batch in batches:
            for _, rows, target_weights, columns, known_weights in _iter_user_chunks(
                batch
            ):
                matrix[rows[:, None], columns] += (
                    target_weights[:, None] * known_weights
                )
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        for chunk in _chunk_slices(len(nonzero_rows), shape[1]):
            yield _build_similarity_batch(
                tile, nonzero_rows[chunk], matrix[nonzero_rows[chunk]]
            )


def sum_partial_similarities(partials: pa.Table, n_columns: int) -> pa.Table:
    """Sum the partial similarities for one matrix row."""
    rows, _ = from_blobs(partials["similarities"].combine_chunks(), n_columns)
    tile = partials["tile"][0].as_py()
    slot = partials["slot"].to_numpy()[:1]
    return pa.table(
        _build_similarity_batch(tile, slot, rows.sum(axis=0, keepdims=True))
    )


def pick_neighbours(
    rows: Iterable[pa.RecordBatch],
    shape: tuple[int, int],
    n_neighbours: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the user's most similar rated movies per target, as contiguous rows in one batch.

    A tile's ``SIMILARITY_ROWS_SCHEMA`` rows must precede its user rows. The values in ``targets``
    are movie ids, and those in ``known`` are rating deviations. Sorting a target's neighbours by
    ``turn`` is equivalent to sorting them by movie id.
    """
    names = [column.split()[0] for column in NEIGHBOURS_SCHEMA.split(",")]
    for tile, batches in _group_by_tile(rows):
        matrix = np.zeros(shape)
        for batch in batches:
            n_matrix_rows = len(batch) - batch["slot"].null_count
            if n_matrix_rows:
                row_slots = batch["slot"][:n_matrix_rows].to_numpy()
                matrix[row_slots], _ = from_blobs(
                    batch["similarities"][:n_matrix_rows], shape[1]
                )
            user_ids, results = batch["user_id"][n_matrix_rows:].to_numpy(), []
            for user_idx, slots, movie_ids, columns, deviations in _iter_user_chunks(
                batch[n_matrix_rows:]
            ):
                similarities = matrix[slots[:, None], columns]
                rounded = similarities.round(decimals)
                top_idx = np.argsort(-rounded, kind="stable")[:, :n_neighbours]
                target_idx, positions = np.nonzero(
                    np.take_along_axis(rounded, top_idx, axis=1) > 0
                )
                neighbour_idx = top_idx[target_idx, positions]
                sort_keys = np.int64(tile * shape[1]) + columns[neighbour_idx]
                keys = (
                    np.full(len(target_idx), user_ids[user_idx]),
                    movie_ids[target_idx],
                    sort_keys,
                )
                results.append(
                    (
                        *keys,
                        similarities[target_idx, neighbour_idx],
                        deviations[neighbour_idx],
                    )
                )
            if results:
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results)], names
                )


def compute_weighted_shifts(
    neighbours: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the similarity-weighted mean deviation per user and movie (``SHIFTS_SCHEMA``).

    The selected neighbours must be final, with no competing candidates in other tiles.
    """
    for batch in filter(len, neighbours):
        user_ids, movie_ids, _, similarities, deviations = (
            column.to_numpy() for column in batch.columns
        )
        offsets = np.union1d(run_offsets(user_ids), run_offsets(movie_ids))
        starts = offsets[:-1]
        weighted = similarities * deviations
        shifts = np.add.reduceat(weighted, starts) / np.add.reduceat(
            similarities, starts
        )
        pairs = {"user_id": user_ids[starts], "movie_id": movie_ids[starts]}
        yield pa.record_batch(
            {**pairs, "n_neighbours": np.diff(offsets), "shift": shifts}
        )


def _group_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    tile_batches = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy()))
    )
    return groupby(tile_batches, lambda tile_batch: tile_batch["tile"][0].as_py())


def _iter_user_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Split each user's targets into chunks.

    Yields (user index, target slots, target values, known slots, known values) for each chunk.
    """
    sparse_rows = (_iter_sparse_rows(batch[name]) for name in ("targets", "known"))
    for user_idx, ((rows, target_values), (columns, known_values)) in enumerate(
        zip(*sparse_rows)
    ):
        for chunk in _chunk_slices(len(rows), len(columns)):
            yield user_idx, rows[chunk], target_values[chunk], columns, known_values


def _iter_sparse_rows(
    entries: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = entries.field("slots").value_lengths().to_numpy().cumsum().tolist()
    slots, values = (
        entries.field(name).flatten().to_numpy() for name in ("slots", "values")
    )
    return (
        (slots[start:end], values[start:end]) for start, end in pairwise([0, *ends])
    )


def _chunk_slices(n_rows: int, n_columns: int) -> list[slice]:
    step = max(1, CHUNK_ELEMENTS // n_columns)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _build_similarity_batch(
    tile: int, slots: np.ndarray, rows: np.ndarray
) -> pa.RecordBatch:
    tile_ids = np.full(len(slots), tile)
    slots = slots.astype(np.int32)
    return pa.record_batch(
        {"tile": tile_ids, "slot": slots, "similarities": to_blobs(rows)}
    )
