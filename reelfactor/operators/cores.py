"""K-core filtering of the rating matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, greatest, least

from reelfactor.kernels.peeling import prune_sparse_pairs
from reelfactor.limits import rows_per_task, partitions_for_rows
from reelfactor.operators.joins import skew_join
from reelfactor.operators.pairs import PAIR_KEYS
from reelfactor.sources.workspace import materialize_to_parquet

_COUNT_COLUMNS = {"user_id": "n_user_pairs", "movie_id": "n_movie_pairs"}


def compute_k_core(pairs: DataFrame, min_pairs: int) -> DataFrame:
    """Return the largest subset in which every user and movie has at least ``min_pairs`` pairs.

    ``pairs`` should be materialized. Each output row includes its user and movie pair counts.
    Removing a user can push a movie below the threshold, and so on. These cascades spread through
    low counts, so pairs are range-partitioned by count to let a task prune many steps in one pass.
    """
    while True:
        counted = _with_counts(pairs)
        if counted.filter(least(*_COUNT_COLUMNS.values()) < min_pairs).isEmpty():
            return counted
        # Halve the usual partition size to fit one chunk, so a task sees all its cascades at once.
        spark = pairs.sparkSession
        load = 2 * counted.count()
        n_tasks = partitions_for_rows(spark, load) if load > rows_per_task(spark) else 1
        partitioned = counted.repartitionByRange(
            n_tasks, greatest(*_COUNT_COLUMNS.values()), *PAIR_KEYS
        )
        pairs = materialize_to_parquet(
            partitioned.mapInArrow(
                lambda batches: prune_sparse_pairs(batches, min_pairs), pairs.schema
            )
        )


def matrix_size(pairs: DataFrame) -> dict[str, int]:
    """Count the ``pairs`` and the distinct ``users`` and ``movies``."""
    counts = pairs.agg(count("*"), *map(count_distinct, PAIR_KEYS)).first()
    return dict(zip(("pairs", "users", "movies"), counts))


def _with_counts(pairs: DataFrame) -> DataFrame:
    counted = pairs
    for key, count_col in _COUNT_COLUMNS.items():
        counts = materialize_to_parquet(
            pairs.groupBy(key).agg(count("*").alias(count_col))
        )
        counted = skew_join(counted, counts, [key], source=pairs)
    return materialize_to_parquet(
        counted.select(*pairs.columns, *_COUNT_COLUMNS.values())
    )
