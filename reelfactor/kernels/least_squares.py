"""Batched ridge regression across many keys and several models.

A key's *samples* form the matrix ``Z = [X y]``, with one row per user-movie pair holding the other
side's vector and the rating. The solution and its errors depend only on the pair count and the Gram
matrix ``Z'Z`` (``products``). Each task therefore emits a partial aggregate, or *summary*, per key:
the raw samples if there are at most ``rank + 1``, otherwise the upper triangle of the Gram matrix.
Summaries can be merged, so no task needs all of a key's pairs.

``regs`` has one regularisation weight per model, and the models' vectors are concatenated in one
``features`` list. Samples have shape (keys, models, rows, rank + 1), vectors (keys, models, rank).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfactor.kernels.arrays import (
    CHUNK_ELEMENTS,
    VectorIndex,
    iter_equal_sized_groups,
    from_blobs,
    coalesce_batches,
    run_offsets,
    to_blobs,
    to_list_array,
    to_matrix,
)

USER_VECTORS_SCHEMA = "user_id bigint, n_pairs bigint, features array<double>"
SUMMARIES_SCHEMA = "key bigint, held_out boolean, n_pairs bigint, samples binary"
SOLUTIONS_SCHEMA = "key bigint, n_pairs bigint, features array<double>"
METRICS_SCHEMA = "objective array<double>, n_scored bigint, squared_error array<double>"
EXPLANATIONS_SCHEMA = "user_id bigint, place int, because_movie_id bigint, contribution double, refit_score double"

# Chunk size for summarising pairs. Processing a chunk takes about five times this much memory.
_CHUNK_BYTES = 16 << 20

# Memory budget for map-side aggregation. Keys that fit are merged across chunks and emitted once.
_ACCUMULATOR_BYTES = 96 << 20

# With at least this many small systems, per-system LAPACK call overhead exceeds the compute cost.
_MIN_BATCHED_SYSTEMS = 200

# Chunk size divisor: samples share the CPU cache with their source data and Gram matrices.
_COPIES = 4


def solve_histories(
    histories: Iterable[pa.RecordBatch], movie_index: VectorIndex, regs: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Solve user vectors (``USER_VECTORS_SCHEMA``) from one complete rating history per row."""
    for batch in histories:
        n_pairs = batch["train"].value_lengths().cast(pa.int64())
        features = to_list_array(
            _solve_user_vectors(batch["train"], movie_index, regs)[..., :-1]
        )
        yield pa.record_batch(
            {"user_id": batch["user_id"], "n_pairs": n_pairs, "features": features}
        )


def summarise_movies(
    histories: Iterable[pa.RecordBatch], movie_index: VectorIndex, regs: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Solve the user vectors, then use them to build per-movie summaries (``SUMMARIES_SCHEMA``)."""
    _, factors = movie_index
    row_shape = (len(regs), factors.shape[1] // len(regs) + 1)
    summarisers = {
        "train": _Summariser(row_shape, False),
        "held_out": _Summariser(row_shape, True),
    }
    for chunk in coalesce_batches(
        histories, _CHUNK_BYTES, extra_per_row=2 * factors.shape[1]
    ):
        user_vectors = _solve_user_vectors(chunk["train"], movie_index, regs)
        for split in chunk.schema.names:
            pairs = chunk[split].flatten()
            movie_ids, ratings = (
                pairs.field(name).to_numpy() for name in ("movie_id", "rating")
            )
            user_idx = chunk[split].value_parent_indices().to_numpy()
            yield from summarisers[split].add(
                movie_ids, user_vectors, user_idx, ratings
            )
    for summariser in summarisers.values():
        yield from summariser.finish()


def summarise_pairs(
    pairs: Iterable[pa.RecordBatch], rank: int, n_models: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate pairs into per-key summaries (``SUMMARIES_SCHEMA``).

    Input rows contain ``key``, ``held_out``, ``rating`` and the other side's ``features``.
    """
    summarisers = [
        _Summariser((n_models, rank + 1), held_out) for held_out in (False, True)
    ]
    for chunk in coalesce_batches(pairs, _CHUNK_BYTES):
        keys = chunk["key"].to_numpy()
        ratings = chunk["rating"].to_numpy()
        vectors = to_matrix(chunk["features"], n_models * rank).reshape(
            -1, n_models, rank
        )
        vectors = _with_rating_slot(vectors)
        for summariser in summarisers:
            rows = _split_row_indices(chunk, summariser.held_out)
            yield from summariser.add(keys[rows], vectors, rows, ratings[rows])
    for summariser in summarisers:
        yield from summariser.finish()


def solve_summaries(
    summaries: Iterable[pa.RecordBatch],
    rank: int,
    regs: Sequence[float],
    with_metrics: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Solve each key that has training pairs, yielding ``SOLUTIONS_SCHEMA`` batches.

    Input must follow ``SUMMARIES_SCHEMA`` and be sorted by key. ``with_metrics`` appends the
    ``METRICS_SCHEMA`` columns without another pass over the pairs: for each model, the key's
    contribution to the training objective and the squared error on its ``n_scored`` held-out pairs.
    """
    for keys, train, held_out in _accumulate_by_key(summaries, (len(regs), rank + 1)):
        slots = np.flatnonzero(train.n_pairs[: len(keys)])
        n_pairs = train.n_pairs[slots]
        vectors = train.solve(slots, regs)
        solutions = {
            "key": keys[slots],
            "n_pairs": n_pairs,
            "features": to_list_array(vectors),
        }
        if with_metrics:
            products = train.products(slots)
            sq_norms = np.einsum("kmii->km", products[..., :-1, :-1])
            sq_norms += n_pairs[:, None] * np.vecdot(vectors, vectors)
            solutions |= {
                "objective": to_list_array(
                    _squared_error(products, vectors) + sq_norms * regs
                ),
                "n_scored": held_out.n_pairs[slots],
                "squared_error": to_list_array(
                    _squared_error(held_out.products(slots), vectors)
                ),
            }
        yield pa.record_batch(solutions)


def solve_for_targets(
    batches: Iterable[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Solve each user's ridge system for each of their ``targets``, output as ``pulls``.

    The ``products`` column holds the upper triangle of ``X'X`` in row-major order.
    """
    rows, columns = np.triu_indices(rank)
    for batch in batches:
        systems = np.empty((len(batch), rank, rank))
        products = to_matrix(batch["products"], len(rows))
        systems[:, rows, columns] = systems[:, columns, rows] = products
        sizes = batch["targets"].value_lengths().to_numpy()
        is_valid = np.arange(sizes.max(initial=0)) < sizes[:, None]
        targets = np.zeros((*is_valid.shape, rank))
        targets[is_valid] = to_matrix(batch["targets"].flatten(), rank)
        solutions = _solve_regularised(
            systems, targets.mT, batch["penalty"].to_numpy()
        ).mT[is_valid]
        offsets = np.append(0, sizes.cumsum()).astype(np.int32)
        user_solutions = pa.ListArray.from_arrays(offsets, to_list_array(solutions))
        yield pa.record_batch({"user_id": batch["user_id"], "pulls": user_solutions})


def explain_histories(
    histories: Iterable[pa.RecordBatch],
    movie_index: VectorIndex,
    reg: float,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Find the movie in each user's ``train`` that contributes most to each ``listed`` movie.

    Yields ``EXPLANATIONS_SCHEMA`` batches. Score contributions are compared after rounding, and
    ties go to the lower movie id.
    """
    movie_ids, factors = movie_index
    names = [column.split()[0] for column in EXPLANATIONS_SCHEMA.split(",")]
    for batch in histories:
        sizes = batch["listed"].value_lengths().to_numpy()
        is_valid = np.arange(sizes.max(initial=0)) < sizes[:, None]
        recommended_idx = np.zeros(is_valid.shape, int)
        recommended_idx[is_valid] = movie_ids.searchsorted(
            batch["listed"].flatten().to_numpy()
        )
        pairs = batch["train"].flatten()
        offsets = batch["train"].offsets.to_numpy().astype(int)
        rated_idx = movie_ids.searchsorted(pairs.field("movie_id"))
        ratings = pairs.field("rating").to_numpy()
        user_ids, results = batch["user_id"].to_numpy(), []
        for groups, rows in iter_equal_sized_groups(
            offsets - offsets[0], factors.shape[1] ** 2
        ):
            rows = np.take_along_axis(rows, rated_idx[rows].argsort(), axis=1)
            x = factors[rated_idx[rows]]
            penalty = np.array(reg * rows.shape[1])
            solutions = _solve_regularised(
                x.mT @ x, factors[recommended_idx[groups]].mT, penalty
            )
            terms = (solutions.mT @ x.mT * ratings[rows][:, None])[is_valid[groups]]
            user_idx, positions = np.nonzero(is_valid[groups])
            top_idx = terms.round(decimals).argmax(axis=1)
            top_contributors = (
                movie_ids[rated_idx[rows[user_idx, top_idx]]],
                terms[np.arange(len(top_idx)), top_idx],
            )
            list_ranks = (positions + 1).astype(np.int32)
            results.append(
                (
                    user_ids[groups[user_idx]],
                    list_ranks,
                    *top_contributors,
                    terms.sum(axis=1),
                )
            )
        if results:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)], names
            )


def _with_rating_slot(vectors: np.ndarray) -> np.ndarray:
    """Pad each vector with a slot for the rating, so one lookup allocates full sample rows."""
    return np.pad(vectors, [(0, 0), (0, 0), (0, 1)], mode="empty")


def _build_samples(
    padded_vectors: np.ndarray, indices: np.ndarray, ratings: np.ndarray
) -> np.ndarray:
    samples = padded_vectors.take(indices, axis=0)
    samples[..., -1] = ratings[..., None]
    return samples.swapaxes(1, 2)


def _solve_user_vectors(
    histories: pa.Array, movie_index: VectorIndex, regs: Sequence[float]
) -> np.ndarray:
    """Solve each user's vector from their history, leaving a trailing slot for the rating."""
    movie_ids, factors = movie_index
    rank = factors.shape[1] // len(regs)
    pairs = histories.flatten()
    encoded_ids = pairs.field("movie_id").dictionary_encode()
    movie_idx = encoded_ids.indices.to_numpy()
    ratings = pairs.field("rating").to_numpy()
    movie_vectors = factors[
        np.searchsorted(movie_ids, encoded_ids.dictionary.to_numpy())
    ]
    movie_vectors = _with_rating_slot(movie_vectors.reshape(-1, len(regs), rank))
    offsets = histories.offsets.to_numpy().astype(np.int64)

    sizes = np.diff(offsets)
    user_vectors = np.empty((len(histories), len(regs), rank + 1))
    pending_users, products = [], []

    def solve_pending() -> None:
        penalty = np.outer(sizes[pending_users], regs)
        user_vectors[pending_users, :, :-1] = _solve_ridge_from_gram(
            np.concatenate(products), penalty
        )
        pending_users.clear()
        products.clear()

    for user_idx, rows in iter_equal_sized_groups(
        offsets - offsets[0], _COPIES * factors.shape[1]
    ):
        samples = _build_samples(movie_vectors, movie_idx[rows], ratings[rows])
        if rows.shape[1] < rank:
            user_vectors[user_idx, :, :-1] = _solve_ridge(
                samples, np.multiply(regs, rows.shape[1])
            )
            continue
        # Long histories rarely match in length, so batch their fixed-size Gram matrices instead.
        pending_users.extend(user_idx.tolist())
        products.append(samples[..., :-1].mT @ samples)
        if _COPIES * len(pending_users) >= _keys_per_chunk(user_vectors.shape[1:]):
            solve_pending()
    if pending_users:
        solve_pending()
    return user_vectors


def _solve_ridge(samples: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Return the vectors that minimise squared error plus ``penalty`` times squared L2 norm."""
    x, y = samples[..., :-1], samples[..., -1:]
    n_rows, rank = x.shape[-2:]
    if n_rows == 1:
        row = x[..., 0, :]
        return (
            row
            * (y[..., 0, 0] / (np.einsum("kmi,kmi->km", row, row) + penalty))[..., None]
        )
    if n_rows < rank:
        # Use the dual form: it has one equation per row, and most users and movies have few rows.
        transposed = x.mT.copy()
        return (transposed @ _solve_regularised(x @ transposed, y, penalty))[..., 0]
    return _solve_ridge_from_gram(x.mT @ samples, penalty)


def _solve_ridge_from_gram(products: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve as :func:`_solve_ridge` does, but from Gram matrices. Modifies ``products``."""
    rank = products.shape[-1] - 1
    return _solve_regularised(
        products[..., :rank, :-1], products[..., :rank, -1:], penalty
    )[..., 0]


def _solve_regularised(
    system: np.ndarray, rhs: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Add the penalty to the system's diagonal, in place, and solve it."""
    np.einsum("...ii->...i", system)[...] += penalty[..., None]
    if rhs.shape[-1] == 1 and np.prod(system.shape[:-2]) >= _MIN_BATCHED_SYSTEMS:
        if (solution := _solve_batched_cholesky(system, rhs)) is not None:
            return solution
    try:
        return np.linalg.solve(system, rhs)
    except np.linalg.LinAlgError:
        # With very large values the penalty is lost to rounding; use the minimum-norm solution.
        return np.linalg.pinv(system, hermitian=True) @ rhs


def _solve_batched_cholesky(system: np.ndarray, rhs: np.ndarray) -> np.ndarray | None:
    """Solve all systems with vectorised Cholesky. Return None if any is nearly singular."""
    size = system.shape[-1]
    lower = np.empty((size + 1, size, *system.shape[:-2]))
    lower[:-1] = np.moveaxis(system, (-2, -1), (0, 1))
    lower[-1] = np.moveaxis(rhs[..., 0], -1, 0)
    lower = lower.reshape(size + 1, size, -1)
    for j in range(size):
        column = lower[j:, j]
        min_pivot = 1e-9 * lower[j, j]
        column -= np.einsum("ikn,kn->in", lower[j:, :j], lower[j, :j])
        if not (column[0] > min_pivot).all():
            return None
        column *= 1 / np.sqrt(column[0])
    solution = lower[-1]
    for j in reversed(range(size)):
        solution[j] /= lower[j, j]
        solution[:j] -= lower[j, :j] * solution[j]
    return np.ascontiguousarray(solution.T).reshape(rhs.shape)


def _gram_matrix(samples: np.ndarray) -> np.ndarray:
    """Compute ``Z'Z``. In the last row, only the diagonal element is populated."""
    *batch_shape, _, dim = samples.shape
    products = np.zeros((*batch_shape, dim, dim))
    np.matmul(samples[..., :-1].mT, samples, out=products[..., :-1, :])
    products[..., -1, -1] = np.vecdot(samples[:, :1, :, -1], samples[:, :1, :, -1])
    return products


def _squared_error(products: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    gram_times_vectors = np.einsum("kmij,kmj->kmi", products[..., :-1, :-1], vectors)
    error = products[..., -1, -1] + np.vecdot(
        vectors, gram_times_vectors - 2 * products[..., :-1, -1]
    )
    return error.clip(min=0)


def _keys_per_chunk(row_shape: tuple[int, int]) -> int:
    n_models, dim = row_shape
    return max(1, CHUNK_ELEMENTS // (n_models * dim * dim))


class _GramAccumulator:
    """One square buffer per slot and model: raw samples while they fit, then their Gram matrix."""

    def __init__(
        self, n_slots: int, row_shape: tuple[int, int], held_out: bool
    ) -> None:
        self.held_out = held_out
        self.n_pairs = np.zeros(n_slots, np.int64)
        self._row_shape = row_shape
        self._side = row_shape[1]
        self._squares = np.zeros((n_slots, *row_shape, self._side))

    def add_samples(self, slots: np.ndarray, samples: np.ndarray) -> None:
        """Add the same number of samples to each slot. The slots must be distinct."""
        n_rows = samples.shape[-2]
        has_capacity = self.n_pairs[slots] + n_rows <= self._side
        if has_capacity.any():
            raw_slots = slots[has_capacity, None]
            self._squares.swapaxes(1, 2)[
                raw_slots, self.n_pairs[raw_slots] + np.arange(n_rows)
            ] = samples.swapaxes(1, 2)[has_capacity]
            self.n_pairs[raw_slots] += n_rows
            slots = slots[~has_capacity]
            samples = samples[~has_capacity]
        self._add_products(slots, n_rows, _gram_matrix(samples))

    def add_summaries(self, summaries: pa.RecordBatch, keys: np.ndarray) -> None:
        """Merge this split's summaries, using slot ``i`` for ``keys[i]``.

        Both inputs must be sorted by key.
        """
        n_models, dim = self._row_shape
        slots = keys.searchsorted(summaries["key"])
        n_pairs = summaries["n_pairs"].to_numpy()
        split_idx = _split_row_indices(summaries, self.held_out)
        if len(raw_idx := split_idx[n_pairs[split_idx] <= dim]):
            samples, offsets = from_blobs(
                summaries["samples"].take(raw_idx), n_models * dim
            )
            samples = samples.reshape(-1, n_models, dim)
            runs = run_offsets(slots[raw_idx])
            for groups, rows in iter_equal_sized_groups(offsets[runs], n_models * dim):
                self.add_samples(
                    slots[raw_idx[runs[groups]]], samples[rows].swapaxes(1, 2)
                )
        if len(gram_idx := split_idx[n_pairs[split_idx] > dim]):
            upper_idx = np.triu_indices(dim)
            unpack_idx = np.empty((dim, dim), int)
            unpack_idx[upper_idx] = unpack_idx.T[upper_idx] = np.arange(
                len(upper_idx[0])
            )
            triangles, _ = from_blobs(
                summaries["samples"].take(gram_idx), len(upper_idx[0])
            )
            triangles = triangles.reshape(len(gram_idx), n_models, -1)
            runs = run_offsets(slots[gram_idx])
            for groups, rows in iter_equal_sized_groups(runs, triangles[0].size):
                products = triangles[rows].sum(axis=1).take(unpack_idx, axis=-1)
                self._add_products(
                    slots[gram_idx[runs[groups]]],
                    n_pairs[gram_idx[rows]].sum(axis=1),
                    products,
                )

    def summaries(
        self, slots: np.ndarray, keys: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``SUMMARIES_SCHEMA`` batches for non-empty slots and their matching ``keys``."""
        rows, columns = np.triu_indices(self._side)
        for indices, n_rows, buffers in self._by_size(slots):
            is_raw = n_rows <= self._side
            payload = buffers.swapaxes(1, 2) if is_raw else buffers[..., rows, columns]
            yield pa.record_batch(
                {
                    "key": keys[indices],
                    "held_out": np.full(len(indices), self.held_out),
                    "n_pairs": self.n_pairs[slots[indices]],
                    "samples": to_blobs(payload.reshape(len(indices), -1)),
                }
            )

    def solve(self, slots: np.ndarray, regs: Sequence[float]) -> np.ndarray:
        """Solve the ridge regression for each slot. The slots must be non-empty."""
        vectors = np.empty((len(slots), len(regs), self._side - 1))
        for indices, n_rows, buffers in self._by_size(slots):
            solver = _solve_ridge if n_rows <= self._side else _solve_ridge_from_gram
            vectors[indices] = solver(
                buffers, np.outer(self.n_pairs[slots[indices]], regs)
            )
        return vectors

    def products(self, slots: np.ndarray) -> np.ndarray:
        """Return each slot's Gram matrices, computing them for slots that hold raw samples."""
        buffers = self._squares[slots]
        is_raw = self.n_pairs[slots] <= self._side
        buffers[is_raw] = _gram_matrix(buffers[is_raw])
        return buffers

    def _add_products(
        self, slots: np.ndarray, n_pairs: np.ndarray | int, products: np.ndarray
    ) -> None:
        if len(raw_slots := slots[self.n_pairs[slots] <= self._side]):
            self._squares[raw_slots] = _gram_matrix(self._squares[raw_slots])
        self._squares[slots] += products
        self.n_pairs[slots] += n_pairs

    def _by_size(
        self, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Group non-empty slots by size and yield their indices, row count and populated rows.

        Gram matrices are reported as one row more than the buffer's capacity.
        """
        sizes = self.n_pairs[slots].clip(max=self._side + 1)
        for size in np.unique(sizes[sizes > 0]):
            indices = np.flatnonzero(sizes == size)
            yield indices, size, self._squares[slots[indices], :, :size]


class _Summariser:
    """Map-side combiner for a task's training or held-out pairs. Aggregates hot keys in memory."""

    def __init__(self, row_shape: tuple[int, int], held_out: bool) -> None:
        n_models, dim = self._row_shape = row_shape
        self.held_out = held_out
        self._keys = np.empty(0, np.int64)
        self._totals = _GramAccumulator(
            _ACCUMULATOR_BYTES // (8 * n_models * dim * dim), row_shape, held_out
        )

    def add(
        self,
        keys: np.ndarray,
        padded_vectors: np.ndarray,
        indices: np.ndarray,
        ratings: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Accumulate pairs, yielding summaries immediately for keys that have no slot.

        Each pair is given by its key, its index into ``padded_vectors`` and its rating.
        """
        order = np.argsort(keys)
        keys, indices, ratings = keys[order], indices[order], ratings[order]
        offsets = run_offsets(keys)
        width = _COPIES * np.prod(self._row_shape)
        keys, sizes = keys[offsets[:-1]], np.diff(offsets)
        slots = self._slots(keys, sizes)
        step = _keys_per_chunk(self._row_shape)

        def accumulate(
            acc: _GramAccumulator, slots: np.ndarray, rows: np.ndarray
        ) -> None:
            n_rows = max(1, CHUNK_ELEMENTS // width)
            for start in range(0, rows.shape[1], n_rows):
                chunk = rows[:, start : start + n_rows]
                acc.add_samples(
                    slots,
                    _build_samples(padded_vectors, indices[chunk], ratings[chunk]),
                )

        for all_groups, all_rows in iter_equal_sized_groups(offsets, width):
            for start in range(0, len(all_groups), step):
                groups, rows = (
                    all_groups[start : start + step],
                    all_rows[start : start + step],
                )
                has_slot = slots[groups] >= 0
                accumulate(self._totals, slots[groups[has_slot]], rows[has_slot])
                if n_overflow := np.count_nonzero(~has_slot):
                    overflow = _GramAccumulator(
                        n_overflow, self._row_shape, self.held_out
                    )
                    accumulate(overflow, np.arange(n_overflow), rows[~has_slot])
                    yield from overflow.summaries(
                        np.arange(n_overflow), keys[groups[~has_slot]]
                    )

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Yield summaries for the keys aggregated in memory."""
        step = _keys_per_chunk(self._row_shape)
        for start in range(0, len(self._keys), step):
            keys = self._keys[start : start + step]
            yield from self._totals.summaries(start + np.arange(len(keys)), keys)

    def _slots(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each distinct key's slot, or -1. The most frequent new keys get the free slots."""
        is_new = ~np.isin(keys, self._keys)
        n_free = len(self._totals.n_pairs) - len(self._keys)
        self._keys = np.append(
            self._keys, keys[is_new][np.argsort(-sizes[is_new])[:n_free]]
        )
        return pc.index_in(keys, pa.array(self._keys)).fill_null(-1).to_numpy()


def _accumulate_by_key(
    summaries: Iterable[pa.RecordBatch], row_shape: tuple[int, int]
) -> Iterator[tuple[np.ndarray, _GramAccumulator, _GramAccumulator]]:
    """Merge sorted summaries, yielding chunks of keys with training and held-out accumulators.

    Each chunk's last key is summarised again and carried over, so keys can span many batches.
    """

    def merge_summaries(
        parts: list[pa.RecordBatch],
    ) -> tuple[np.ndarray, _GramAccumulator, _GramAccumulator]:
        combined = pa.concat_batches([part.cast(parts[-1].schema) for part in parts])
        keys = np.unique(combined["key"])
        accumulators = [
            _GramAccumulator(len(keys), row_shape, held_out)
            for held_out in (False, True)
        ]
        for acc in accumulators:
            acc.add_summaries(combined, keys)
        return keys, *accumulators

    carryover = []
    step = 4 * _keys_per_chunk(row_shape)
    for batch in summaries:
        for start in range(0, len(batch), step):
            keys, *accumulators = merge_summaries(
                [*carryover, batch[start : start + step]]
            )
            yield keys[:-1], *accumulators
            last_slot = np.array([len(keys) - 1])
            carryover = [
                part
                for acc in accumulators
                for part in acc.summaries(last_slot, keys[last_slot])
            ]
    if carryover:
        yield merge_summaries(carryover)


def _split_row_indices(batch: pa.RecordBatch, held_out: bool) -> np.ndarray:
    return np.flatnonzero(batch["held_out"].to_numpy(zero_copy_only=False) == held_out)
