"""Tests for model selection and for scoring with saved models instead of stored factor tables."""

import pytest

from reelfactor.model import Setting
from reelfactor.plans import recommending, serving
from reelfactor.sources.tables import read_rated_pairs
from reelfactor.streaming.ratings import stream_user_vectors
from tests.support import collect_sorted_tuples

SETTINGS = (Setting(3, 0.2, 2), Setting(2, 0.5, 1))


@pytest.fixture
def models_dir(output_dir):
    return f"{output_dir}/models"


def test_missing_model_raises_file_not_found(spark, odd_dir, models_dir):
    with pytest.raises(FileNotFoundError, match="no model"):
        recommending.top_movies_per_user(spark, odd_dir, models_dir)
    with pytest.raises(FileNotFoundError, match="version 3"):
        serving.promote_model(spark, models_dir, version=3)
