from pathlib import Path

import pandas as pd
import pytest
from reelfactor.operators.splits import hold_out_latest
from reelfactor.plans import loading_sql
from reelfactor.sources.tables import read_rated_pairs
from reelfactor.sources.versions import VersionedDirectory
from tests import brute_force as brute
from tests.support import run_sql, collect_sorted_tuples

SMALL_GRID = {"ranks": (2, 3), "regs": (0.00001, 0.2), "iterations": 2}


def read_input_pairs(data_dir):
    events = run_sql(loading_sql.LOADED_RATINGS, data_dir).sort_by("rating").to_pylist()
    return {(event["user_id"], event["movie_id"]): event["rating"] for event in events}


def compute_reference_residuals(train, held_out, setting):
    return brute.compute_residuals(
        held_out, *brute.fit_from_random_init(train, setting)
    )


def read_exported_csv(spark, root):
    [csv_path] = Path(VersionedDirectory(spark, root).latest().path).glob("*.csv")
    return pd.read_csv(csv_path, index_col=0, float_precision="round_trip")


def test_no_rows_are_held_out_when_all_timestamps_are_null(spark):
    pairs_df = spark.createDataFrame(
        [(1, None)], "user_id bigint, rated_at timestamp_ntz"
    )
    split_df, cutoff_date = hold_out_latest(pairs_df, 0.2)
    assert (collect_sorted_tuples(split_df, "held_out"), cutoff_date) == (
        [(False,)],
        None,
    )
