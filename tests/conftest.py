import os
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from reelfactor.limits import ROWS_PER_TASK
from reelfactor.operators import als
from reelfactor.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import InjectedFailure, session_settings, write_tables

# Thresholds low enough that a few hundred rows trigger the plans for very large and skewed data.
LARGE_DATA_CONF = {
    ROWS_PER_TASK: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_data_plans(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def any_plan(request):
    if request.param == "large_data_plans":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample", "odd", "odd_with_large_data_plans", "empty"])
def any_dir(request):
    if request.param.endswith("large_data_plans"):
        request.getfixturevalue("large_data_plans")
    return request.getfixturevalue(f"{request.param.split('_')[0]}_dir")


@pytest.fixture
def iterations_run(monkeypatch):
    """Record each completed ALS (rank, iteration) and inject a failure at those in ``stop_at``."""
    tracker = SimpleNamespace(done=[], stop_at=set())
    original_iterate = als._BroadcastFit._iterate

    def tracked_iterate(fit, measure):
        step = (fit.rank, fit.iteration + 1)
        if step in tracker.stop_at:
            raise InjectedFailure
        original_iterate(fit, measure)
        tracker.done.append(step)

    monkeypatch.setattr(als._BroadcastFit, "_iterate", tracked_iterate)
    return tracker


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
