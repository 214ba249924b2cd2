import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col

from reelfactor.operators.splits import with_random_split
from reelfactor.plans import evaluating, preparation
from reelfactor.sources.versions import VersionedDirectory
from tests import brute_force as brute
from tests.support import collect_sorted_tuples

SPLIT_FRACTIONS = {"train": 0.6, "validation": 0.2, "test": 0.2}


def test_random_split_preserves_all_pairs_and_is_unbiased(spark, any_dir):
    rows = collect_sorted_tuples(preparation.random_split(spark, any_dir))
    assert [(row[:2], row[2]) for row in rows] == sorted(
        brute.read_max_ratings(any_dir).items()
    )
    counts_by_group = defaultdict(Counter)
    for *values, split_name in rows:
        for group in ("all", *enumerate(values)):
            counts_by_group[group][split_name] += 1
    for counts in counts_by_group.values():
        n = counts.total()
        assert counts.keys() <= SPLIT_FRACTIONS.keys()
        for split_name, p in SPLIT_FRACTIONS.items():
            assert n < 200 or abs(counts[split_name] - n * p) <= 4.5 * math.sqrt(
                n * p * (1 - p)
            )


def test_random_split_depends_on_seed_not_partitioning(spark, odd_dir):
    pairs_df = preparation.read_rated_pairs(spark, odd_dir)
    baseline_rows = collect_sorted_tuples(with_random_split(pairs_df))
    assert baseline_rows == collect_sorted_tuples(
        with_random_split(pairs_df.repartition(3))
    )
    assert baseline_rows != collect_sorted_tuples(with_random_split(pairs_df, seed=1))


def test_stable_split_writes_partitioned_ratings_and_scoring_pairs(
    spark, odd_dir, output_dir
):
    split_df = preparation.stable_split(spark, odd_dir, output_dir)
    root = VersionedDirectory(spark, f"{output_dir}/splits").latest().path
    for split_name, pairs in zip(
        SPLIT_FRACTIONS, brute.split(brute.read_max_ratings(odd_dir))
    ):
        partition_df = spark.read.parquet(f"{root}/ratings/split_name={split_name}")
        assert {row[:2]: row.rating for row in partition_df.collect()} == pairs
    held_out_df = split_df.filter(col("split_name") != "train").drop(
        "rating", "bucket_no"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/scoring_pairs")
    ) == collect_sorted_tuples(held_out_df)


def test_approx_split_sizes_are_within_tolerance(spark, any_dir):
    events = [event[:2] for event in brute.read_valid_events(any_dir)]
    pairs_by_split = dict(zip(SPLIT_FRACTIONS, brute.split(dict.fromkeys(events)))) | {
        "all": set(events)
    }
    rows = collect_sorted_tuples(preparation.approx_split_sizes(spark, any_dir))
    assert [row[0] for row in rows] == sorted(pairs_by_split)
    for split_name, n_rows, *estimates in rows:
        pairs = pairs_by_split[split_name]
        assert n_rows == sum(event in pairs for event in events)
        exact_counts = (
            len({user for user, _ in pairs}),
            len({movie for _, movie in pairs}),
            len(pairs),
        )
        assert all(
            abs(estimate - exact) <= max(1, 0.02 * exact)
            for estimate, exact in zip(estimates, exact_counts)
        )


def test_approx_error_quantiles_are_within_tolerance(spark, any_dir):
    factors = (
        brute.read_stored_vectors(any_dir, name)
        for name in ("user_factors", "movie_factors")
    )
    errors = np.abs(
        list(
            brute.compute_residuals(brute.read_max_ratings(any_dir), *factors).values()
        )
    )
    rows = collect_sorted_tuples(evaluating.approx_error_quantiles(spark, any_dir))
    assert [row[:2] for row in rows] == [
        (pct, len(errors)) for pct in (50, 75, 90, 95, 99)
    ]
    for pct, _, estimate in rows:
        if len(errors):
            low, high = np.percentile(
                errors, [pct - 0.25, pct + 0.25], method="inverted_cdf"
            )
            assert low - 1e-9 <= estimate <= high + 1e-9
        else:
            assert estimate is None
