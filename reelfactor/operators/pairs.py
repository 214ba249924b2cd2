"""Aggregate rating events into user-movie pairs.

Heavily duplicated pairs are aggregated before the shuffle, so a pair may have any number of rows.
After deduplication a movie can still be a hot key, but a user has at most one row per movie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from reelfactor.limits import rows_per_task, partitions_for_rows
from reelfactor.operators.joins import find_hot_keys, split_by_hot_keys
from reelfactor.operators.ordering import with_row_number
from reelfactor.sources.workspace import materialize_to_parquet

PAIR_KEYS = ["user_id", "movie_id"]

# Order a pair's events by timestamp (null is oldest), breaking ties by rating.
RECENCY_COLUMNS = ("rated_at", "rating")

# Inclusive bounds of the rating scale.
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is in the valid range; false for NaN, null for null."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def has_both_ids() -> Column:
    """Check that both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def recency_key() -> Column:
    """Return a sort key that is greatest for a pair's most recent event."""
    return struct(*RECENCY_COLUMNS)


def filter_valid_events(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a rating in the valid range."""
    return ratings.filter(has_both_ids() & is_valid_rating(col("rating")))


def get_highest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the highest valid rating for each pair. Models are trained on these ratings."""
    return (
        filter_valid_events(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("rating").alias("rating"))
    )


def get_highest_stored_ratings(ratings: DataFrame) -> DataFrame:
    """Run :func:`get_highest_ratings` with bounded task sizes, for input that is cheap to rescan.

    Few pairs have duplicates, so map-side aggregation buffers nearly every row a task reads. It
    only pays off for hot keys, which are aggregated separately from the rest.
    """
    spark = ratings.sparkSession
    n_rows = ratings.count()
    events = filter_valid_events(ratings)
    if n_rows <= rows_per_task(spark):
        return get_highest_ratings(events)
    n_partitions = partitions_for_rows(spark, n_rows)
    hot_keys = find_hot_keys(events, PAIR_KEYS)
    if hot_keys is None:
        return get_highest_ratings(events.repartition(n_partitions, *PAIR_KEYS))
    hot_events, other_events = split_by_hot_keys(events, hot_keys, PAIR_KEYS)
    return get_highest_ratings(
        other_events.repartition(n_partitions, *PAIR_KEYS)
    ).union(get_highest_ratings(hot_events))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rating and timestamp of each pair's latest valid event."""
    latest = (
        filter_valid_events(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(F.max(recency_key()).alias("latest"))
    )
    return latest.select(*PAIR_KEYS, "latest.rating", "latest.rated_at")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate each pair's valid events into a row count and highest, mean and latest rating."""
    return (
        filter_valid_events(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.max("rating").alias("highest_rating"),
            avg("rating").alias("mean_rating"),
            F.max(recency_key())["rating"].alias("latest_rating"),
        )
    )


def get_interactions(ratings: DataFrame) -> DataFrame:
    """Return all non-null user-movie id pairs, regardless of rating. Duplicates are kept."""
    return ratings.filter(has_both_ids()).select(*PAIR_KEYS)


def count_raters(ratings: DataFrame) -> DataFrame:
    """Count distinct users (``n_raters``) for each movie with at least one interaction."""
    return (
        get_interactions(ratings)
        .distinct()
        .groupBy("movie_id")
        .agg(count("*").alias("n_raters"))
    )


def assign_dense_ids(ratings: DataFrame) -> DataFrame:
    """Assign contiguous ids to users and movies with valid ratings, each from 0 in id order."""
    entities = (
        filter_valid_events(ratings)
        .select(col("user_id").alias("user"), col("movie_id").alias("movie"))
        .unpivot([], ["user", "movie"], "side", "entity_id")
        .groupBy("side", "entity_id")
        .agg(count("*").alias("n_rows"))
    )
    numbered = with_row_number(
        materialize_to_parquet(entities), ["side"], ["entity_id"], "dense_id", first=0
    )
    return numbered.select("side", "entity_id", "dense_id", "n_rows")
