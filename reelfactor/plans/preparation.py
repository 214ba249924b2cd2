"""Validate, deduplicate, index and split the stored ratings before training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelfactor.operators import profiles
from reelfactor.operators.cores import compute_k_core, matrix_size
from reelfactor.operators.pairs import PAIR_KEYS, deduplicate_ratings, assign_dense_ids
from reelfactor.operators.splits import with_random_split, with_stable_split
from reelfactor.sources.tables import read_rated_pairs, read_table
from reelfactor.sources.versions import VersionedDirectory, publish_table, write_table
from reelfactor.sources.workspace import new_temp_path, materialize_to_parquet

log = logging.getLogger(__name__)


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would break or bias training, per load date.

    Counts rows that have a null id, a null or out-of-range rating, a movie not in the catalogue or
    an id outside the int32 range, or that duplicate a pair loaded on or before that date.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return profiles.count_daily_defects(ratings, movies)


def collapse_repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per user and movie, with the highest, mean and latest rating.

    Duplicates would overweight a pair and leak it between train and validation.
    """
    return deduplicate_ratings(read_table(spark, data_dir, "ratings"))


def prune_sparse_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_pairs: int = 20,
) -> DataFrame:
    """Iteratively drop users and movies with fewer than ``min_pairs`` pairs (k-core filtering).

    They have too few ratings to fit a factor vector. Writes the remaining pairs, with their user
    and movie counts, to ``core_ratings`` and records how many pairs, users and movies were
    ``dropped``.
    """
    pairs = materialize_to_parquet(read_rated_pairs(spark, data_dir))
    versioned_dir = VersionedDirectory(
        spark, f"{output_dir or new_temp_path(spark)}/core_ratings"
    )
    with versioned_dir.publish(min_pairs=min_pairs) as version:
        k_core = write_table(compute_k_core(pairs, min_pairs), version.path)
        size_before = matrix_size(pairs)
        size_after = matrix_size(k_core)
        version.details["dropped"] = {
            name: size_before[name] - size_after[name] for name in size_before
        }
    log.info("dropped %s, kept %s", version.details["dropped"], size_after)
    return k_core


def dense_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map user and movie ids to contiguous 32-bit ids, for tools that use them as matrix indices.

    Users and movies are each numbered from 0 in id order. Writes the mapping to ``dense_ids`` so
    that those tools' results can be mapped back. Training in this package does not need it.
    """
    id_mapping = assign_dense_ids(read_table(spark, data_dir, "ratings"))
    return publish_table(id_mapping, f"{output_dir or new_temp_path(spark)}/dense_ids")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the rated pairs 6:2:2 into train, validation and test.

    Uses seed 0 and is deterministic regardless of input partitioning.
    """
    return with_random_split(read_rated_pairs(spark, data_dir))


def stable_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the rated pairs 6:2:2 by a hash of their ids alone.

    Publishes one version of ``splits`` containing ``ratings``, partitioned by split, and
    ``scoring_pairs``, the validation and test pairs without their ratings.
    """
    split_pairs = with_stable_split(read_rated_pairs(spark, data_dir))
    with VersionedDirectory(
        spark, f"{output_dir or new_temp_path(spark)}/splits"
    ).publish() as version:
        split_pairs = write_table(
            split_pairs, f"{version.path}/ratings", ["split_name"]
        )
        held_out = split_pairs.filter(col("split_name") != "train").select(
            *PAIR_KEYS, "split_name"
        )
        write_table(held_out, f"{version.path}/scoring_pairs", ["split_name"])
    return split_pairs


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and the fraction that a model fitted on train could score.

    A user or movie with no train pair is a *cold start*. Error metrics silently exclude such pairs;
    this report counts them by whether the user, the movie or both are missing from train.
    """
    return profiles.split_coverage(read_rated_pairs(spark, data_dir))


def approx_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and pairs per split in a single scan, to size a sweep.

    ``n_rows`` is exact; the distinct counts have a standard error of 0.6%.
    """
    return profiles.estimate_split_sizes(read_table(spark, data_dir, "ratings"))
