"""Profile the ratings and their splits before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelfactor.operators.joins import skew_join
from reelfactor.operators.pairs import (
    PAIR_KEYS,
    has_both_ids,
    is_valid_rating,
    filter_valid_events,
)
from reelfactor.operators.splits import SPLIT_WEIGHTS, with_stable_split
from reelfactor.sources.workspace import materialize_to_parquet

# A HyperLogLog sketch with 2**15 registers takes 32 KiB and has a standard error of 0.6%.
_SKETCH_BITS = 15


def count_daily_defects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows failing each data quality check per load date. A row may fail several."""
    known_movies = movies.select("movie_id", lit(True).alias("is_known"))
    is_unknown = col("movie_id").isNotNull() & col("is_known").isNull()
    counts = (
        skew_join(ratings, known_movies, ["movie_id"], "left")
        .groupBy("loaded_on")
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_both_ids()).alias("n_missing_id"),
            count_if(~is_valid_rating(col("rating")).eqNullSafe(True)).alias(
                "n_bad_rating"
            ),
            count_if(is_unknown).alias("n_unknown_movie"),
            count_if(_exceeds_int32("user_id") | _exceeds_int32("movie_id")).alias(
                "n_wide_id"
            ),
        )
    )
    new_pairs = (
        ratings.filter(has_both_ids())
        .groupBy(*PAIR_KEYS)
        .agg(F.min("loaded_on").alias("loaded_on"))
        .groupBy("loaded_on")
        .agg(count("*").alias("n_new_pairs"))
    )
    n_duplicates = col("n_rows") - col("n_missing_id") - zeroifnull("n_new_pairs")
    daily_counts = counts.join(new_pairs, "loaded_on", "left")
    return daily_counts.withColumn("n_repeats", n_duplicates).drop("n_new_pairs")


def split_coverage(pairs: DataFrame) -> DataFrame:
    """Count scorable pairs (user and movie both in train) and cold-start pairs per split.

    Pairs are aggregated per movie before checking whether the movie occurs in train. This avoids
    a skewed join on movie id and limits each window partition to six rows.
    """
    split_pairs = materialize_to_parquet(
        with_stable_split(pairs).select(*PAIR_KEYS, "split_name")
    )
    is_train = col("split_name") == "train"
    user_in_train = col("warm_user")
    movie_in_train = col("warm_movie")
    conditions = {
        "n_total": lit(True),
        "n_scored": user_in_train & movie_in_train,
        "n_cold_user": ~user_in_train & movie_in_train,
        "n_cold_movie": user_in_train & ~movie_in_train,
        "n_cold_both": ~user_in_train & ~movie_in_train,
    }
    users = split_pairs.groupBy("user_id").agg(F.max(is_train).alias("warm_user"))
    counts = (
        skew_join(split_pairs, users, ["user_id"])
        .groupBy("movie_id", "split_name", "warm_user")
        .count()
        .withColumn("warm_movie", F.max(is_train).over(Window.partitionBy("movie_id")))
        .groupBy("split_name")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    coverage = try_divide("n_scored", "n_total")
    return _fill_missing_splits(counts, list(SPLIT_WEIGHTS)).withColumn(
        "coverage", coverage
    )


def estimate_split_sizes(ratings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, movies and pairs, per split and overall.

    Only row counts and HyperLogLog sketches are shuffled.
    """
    sketch_inputs = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": xxhash64(*PAIR_KEYS),
    }
    sizes = (
        with_stable_split(filter_valid_events(ratings))
        .groupBy("split_name")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
        .rollup("split_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .fillna("all", "split_name")
    )
    return _fill_missing_splits(sizes, [*SPLIT_WEIGHTS, "all"])


def _exceeds_int32(id_column: str) -> Column:
    return ~col(id_column).between(-(2**31), 2**31 - 1)


def _fill_missing_splits(counts: DataFrame, split_names: Sequence[str]) -> DataFrame:
    splits = counts.sparkSession.range(1, numPartitions=1)
    splits = splits.select(explode(lit(list(split_names))).alias("split_name"))
    return splits.join(counts, "split_name", "left").fillna(0)
