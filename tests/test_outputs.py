"""Tests for versioned outputs, saved models, quarantine tables and the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, raise_error

from reelfactor.model import FactorModel
from reelfactor.plans import reporting
from reelfactor.sources.models import ModelStore
from reelfactor.sources.tables import read_stored_model, read_table
from reelfactor.sources.versions import (
    VersionedDirectory,
    publish_table,
    read_published,
)
from reelfactor.sources.workspace import cut_lineage, new_temp_path, get_shared_dir
from tests.support import InjectedFailure, assert_same_rows, collect_sorted_tuples


def test_only_committed_versions_are_visible(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)
    publish_table(spark.range(2), output_dir, note="first")
    versioned_dir = VersionedDirectory(spark, output_dir)
    with pytest.raises(InjectedFailure), versioned_dir.publish() as version:
        spark.range(5).write.parquet(version.path)
        raise InjectedFailure
    assert read_published(spark, output_dir).count() == 2

    publish_table(spark.range(3), output_dir, note="zweite Fassung ✓")
    assert read_published(spark, output_dir).count() == 3
    notes = [
        (version.number, version.details["note"])
        for version in versioned_dir.newest_first()
    ]
    assert notes == [(3, "zweite Fassung ✓"), (1, "first")]
    assert versioned_dir.latest(note="first").number == 1


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        publish_table(spark.range(2), str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "v000001",
        "v000002",
    ]


def test_partially_written_model_is_not_visible(spark, odd_dir, output_dir):
    store = ModelStore(spark, output_dir)
    model = read_stored_model(spark, odd_dir)
    assert store.in_service() is None
    first_version = store.save(model, reg=0.05)
    store.promote(first_version)
    failing_df = model.movies.filter(raise_error(lit("stopped")).isNull())
    with pytest.raises(Exception, match="stopped"):
        store.save(FactorModel(model.users.limit(1), failing_df, model.rank))
    assert store.in_service() == store.versions.latest() == first_version
    assert collect_sorted_tuples(
        store.load(first_version).users
    ) == collect_sorted_tuples(model.users)


def test_every_sheet_cell_is_counted_or_quarantined(spark, odd_dir, output_dir):
    cell_count_df = reporting.error_sheet_unpivot(spark, odd_dir, output_dir).agg(
        F.sum("n_cells")
    )
    quarantine_df = read_published(spark, f"{output_dir}/cell_quarantine")
    cells_df = read_table(spark, odd_dir, "grid_sheets").select(explode_outer("cells"))
    assert cell_count_df.first()[0] + quarantine_df.count() == cells_df.count()
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"no_cell", "missing_rank", "bad_label", "bad_rmse"}


def test_tuning_report_is_partitioned_by_chart(spark, odd_dir, output_dir):
    points_df = reporting.tuning_report(spark, odd_dir, output_dir)
    root = VersionedDirectory(spark, f"{output_dir}/charts").latest().path
    for chart in ("convergence", "heatmap", "by_rank", "by_reg"):
        expected_df = points_df.filter(col("chart") == chart).drop("chart")
        assert_same_rows(spark.read.parquet(f"{root}/chart={chart}"), expected_df)


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert cut_lineage(spark.range(4)).count() == 4
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1
    assert new_temp_path(spark).startswith(f"{checkpoint_dir}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
