"""Solve user or movie factors by ridge regression while holding the other side fixed.

Each factor vector minimises the sum of squared errors between rating and dot product over its
n pairs, plus ``reg * n`` times its squared L2 norm (Zhou et al., 2008).
"""

from collections.abc import Sequence

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from reelfactor.kernels.arrays import index_vectors
from reelfactor.kernels.least_squares import (
    METRICS_SCHEMA,
    SOLUTIONS_SCHEMA,
    SUMMARIES_SCHEMA,
    USER_VECTORS_SCHEMA,
    solve_histories,
    solve_summaries,
    summarise_pairs,
)
from reelfactor.limits import vectors_per_task
from reelfactor.operators.joins import skew_join


def broadcast_movies(movie_factors: DataFrame, width: int) -> Broadcast | None:
    """Broadcast the movie vectors as a matrix, or return None if they exceed the per-task limit."""
    spark = movie_factors.sparkSession
    if movie_factors.count() > vectors_per_task(spark, width):
        return None
    vectors = movie_factors.select("movie_id", "features").toArrow()
    return spark.sparkContext.broadcast(index_vectors(vectors, "movie_id", width))


def with_held_out_flag(pairs: DataFrame) -> DataFrame:
    """Select the ids, rating and ``held_out`` flag, which defaults to false if absent."""
    held_out = col("held_out") if "held_out" in pairs.columns else lit(False)
    return pairs.select("user_id", "movie_id", "rating", held_out.alias("held_out"))


def build_user_histories(pairs: DataFrame) -> DataFrame:
    """Collect ``train`` and ``held_out`` pairs into arrays for each user with training data.

    The caller must first restrict the pairs to a movie set of known size, to bound the arrays.
    """
    movie_rating = struct("movie_id", "rating")
    return (
        pairs.groupBy("user_id")
        .agg(
            collect_list(when(~col("held_out"), movie_rating)).alias("train"),
            collect_list(when(col("held_out"), movie_rating)).alias("held_out"),
        )
        .filter(size("train") > 0)
    )


def solve_user_histories(
    histories: DataFrame, movie_broadcast: Broadcast, regs: Sequence[float]
) -> DataFrame:
    """Compute ``user_id``, ``n_pairs`` and ``features`` for each history, without a shuffle."""
    return histories.select("user_id", "train").mapInArrow(
        lambda batches: solve_histories(batches, movie_broadcast.value, regs),
        USER_VECTORS_SCHEMA,
    )


def solve_users(
    pairs: DataFrame, movie_factors: DataFrame, rank: int, regs: Sequence[float]
) -> DataFrame:
    """Solve user factors from the training pairs whose movie has a factor vector.

    Returns ``user_id``, ``n_pairs`` and ``features``.
    """
    pairs = with_held_out_flag(pairs).filter(~col("held_out"))
    movie_broadcast = broadcast_movies(movie_factors, rank * len(regs))
    if movie_broadcast is not None:
        matched_pairs = pairs.join(
            broadcast(movie_factors.select("movie_id")), "movie_id", "semi"
        )
        return solve_user_histories(
            build_user_histories(matched_pairs.repartition("user_id")),
            movie_broadcast,
            regs,
        )
    joined = skew_join(
        pairs, movie_factors.select("movie_id", "features"), ["movie_id"]
    )
    return solve_rows(joined, "user_id", rank, regs).select(
        "user_id", "n_pairs", "features"
    )


def solve_movies(
    pairs: DataFrame,
    user_factors: DataFrame,
    rank: int,
    regs: Sequence[float],
    with_metrics: bool = False,
) -> DataFrame:
    """Solve movie factors from the pairs whose user has a factor vector.

    See :func:`merge_and_solve_summaries` for the output columns.
    """
    joined = skew_join(
        with_held_out_flag(pairs),
        user_factors.select("user_id", "features"),
        ["user_id"],
    )
    return solve_rows(joined, "movie_id", rank, regs, with_metrics)


def merge_and_solve_summaries(
    summaries: DataFrame,
    key: str,
    rank: int,
    regs: Sequence[float],
    with_metrics: bool,
    n_partitions: int | None = None,
) -> DataFrame:
    """Merge the per-task summaries and solve each key. Even a hot key costs one row per chunk.

    Returns ``key``, ``n_pairs`` and ``features``. ``with_metrics`` adds ``n_scored`` and, for each
    model, the key's contribution to the ``objective`` and to the held-out ``squared_error``.
    """
    partitioned = (
        summaries.repartition(n_partitions, "key")
        if n_partitions
        else summaries.repartition("key")
    )
    schema = (
        f"{SOLUTIONS_SCHEMA}, {METRICS_SCHEMA}" if with_metrics else SOLUTIONS_SCHEMA
    )
    return (
        partitioned.sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: solve_summaries(batches, rank, regs, with_metrics), schema
        )
        .withColumnRenamed("key", key)
    )


def solve_rows(
    pairs: DataFrame,
    key: str,
    rank: int,
    regs: Sequence[float],
    with_metrics: bool = False,
) -> DataFrame:
    """Solve factors per ``key`` from ``rating``, ``held_out`` and the fixed side's ``features``."""
    summaries = pairs.select(
        col(key).alias("key"), "held_out", "rating", "features"
    ).mapInArrow(
        lambda batches: summarise_pairs(batches, rank, len(regs)), SUMMARIES_SCHEMA
    )
    return merge_and_solve_summaries(summaries, key, rank, regs, with_metrics)


def explode_factors(vectors: DataFrame, key: str) -> DataFrame:
    """Explode vectors to long format: ``key``, 1-based ``factor_no``, ``weight``, ``n_pairs``."""
    weights = vectors.select(
        key, "n_pairs", posexplode("features").alias("position", "weight")
    )
    return weights.select(
        key, (col("position") + 1).alias("factor_no"), "weight", "n_pairs"
    )
