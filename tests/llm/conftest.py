import pytest

from corpus_pipeline import ARROW_BATCH_BYTES
from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_small_batches(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield
    spark.conf.unset(ARROW_BATCH_BYTES)
