"""Partition-local k-core pruning of users and movies with too few pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelfactor.kernels.arrays import coalesce_batches

_CHUNK_BYTES = 24 << 20


def prune_sparse_pairs(
    batches: Iterable[pa.RecordBatch], min_pairs: int
) -> Iterator[pa.RecordBatch]:
    """Iteratively drop pairs whose user or movie has fewer than ``min_pairs`` pairs.

    The global counts ``n_user_pairs`` and ``n_movie_pairs`` are decremented locally as pairs are
    dropped. Other tasks can only lower them further, so no pair is dropped incorrectly.
    """
    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        degrees = []
        for entity in "user", "movie":
            ids = chunk[f"{entity}_id"].dictionary_encode(null_encoding="encode")
            codes, counts = ids.indices.to_numpy(), np.empty(
                len(ids.dictionary), np.int64
            )
            counts[codes] = chunk[f"n_{entity}_pairs"].to_numpy()
            degrees.append((codes, counts))
        active_idx = np.arange(len(chunk))
        while (
            is_sparse := np.minimum(*(n[codes[active_idx]] for codes, n in degrees))
            < min_pairs
        ).any():
            for codes, counts in degrees:
                np.subtract.at(counts, codes[active_idx[is_sparse]], 1)
            active_idx = active_idx[~is_sparse]
        yield chunk.drop_columns(["n_user_pairs", "n_movie_pairs"]).take(active_idx)
