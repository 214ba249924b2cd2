"""Assign pairs to train, validation and test splits, or to folds.

The stable and random splits both hash the pair's ids. They need no shuffle and are deterministic
across task retries and repartitioning, which ``DataFrame.randomSplit`` does not guarantee.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    date_from_unix_date,
    explode,
    expr,
    floor,
    get,
    lit,
    md5,
    percentile,
    pmod,
    substring,
    unix_date,
    xxhash64,
)

from reelfactor.operators.pairs import PAIR_KEYS

# Fraction of the pairs in each split, in tenths.
SPLIT_WEIGHTS = {"train": 6, "validation": 2, "test": 2}


def stable_bucket(n_buckets: int) -> Column:
    """Return the first eight hex digits of the MD5 of 'user_id|movie_id', modulo ``n_buckets``.

    MD5 is available in every database and language, so any tool can reproduce the assignment.
    """
    digest = md5(concat_ws("|", *PAIR_KEYS))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def with_stable_split(pairs: DataFrame) -> DataFrame:
    """Add ``bucket_no`` and ``split_name``, which are stable across runs and data loads."""
    bucketed = pairs.withColumn("bucket_no", stable_bucket(sum(SPLIT_WEIGHTS.values())))
    return bucketed.withColumn(
        "split_name", _bucket_to_split(col("bucket_no"), SPLIT_WEIGHTS)
    )


def with_random_split(
    pairs: DataFrame, weights: Mapping[str, int] = SPLIT_WEIGHTS, seed: int = 0
) -> DataFrame:
    """Add ``split_name``, assigned by a seeded hash in proportion to the integer weights."""
    bucket = pmod(xxhash64(lit(seed), *PAIR_KEYS), sum(weights.values())).cast("int")
    return pairs.withColumn("split_name", _bucket_to_split(bucket, weights))


def hold_out_validation(pairs: DataFrame) -> DataFrame:
    """Return train and validation pairs, flagging validation as ``held_out`` and dropping test."""
    # Test pairs map to null, so explode drops them. A filter would be pushed down and hash every
    # pair twice.
    flags = expr("map('train', array(false), 'validation', array(true))[split_name]")
    return with_stable_split(pairs).select(
        *PAIR_KEYS, "rating", explode(flags).alias("held_out")
    )


def hold_out_latest(pairs: DataFrame, fraction: float) -> tuple[DataFrame, date | None]:
    """Flag roughly the latest ``fraction`` as ``held_out``; return the pairs and the cutoff date.

    Pairs rated after the cutoff date are held out, so a day is never split. Pairs with a null
    ``rated_at`` are never held out. The exact percentile needs only one counter per day.
    """
    rating_date = col("rated_at").cast("date")
    cutoff_expr = date_from_unix_date(
        floor(percentile(unix_date(rating_date), 1 - fraction)).cast("int")
    )
    [cutoff_date] = pairs.agg(cutoff_expr).first()
    return (
        pairs.withColumn("held_out", (rating_date > lit(cutoff_date)).eqNullSafe(True)),
        cutoff_date,
    )


def filter_by_split(pairs: DataFrame, split_name: str) -> DataFrame:
    """Return the pairs in the given stable split."""
    return (
        with_stable_split(pairs)
        .filter(col("split_name") == split_name)
        .select(*pairs.columns)
    )


def _bucket_to_split(bucket: Column, weights: Mapping[str, int]) -> Column:
    return get(
        lit([name for name, weight in weights.items() for _ in range(weight)]), bucket
    )
