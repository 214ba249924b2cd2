"""Compare the broadcast and join strategies for explaining recommendations."""

from unittest.mock import patch

import numpy as np

from reelfactor.limits import BROADCAST_BYTES
from reelfactor.model import FactorModel
from reelfactor.operators import explanations
from tests.support import assert_same_rows, session_settings


def test_broadcasting_movie_factors_gives_same_explanations_without_skew_join(spark):
    rng = np.random.default_rng(0)
    vectors = list(enumerate(rng.normal(size=(15, 3)).tolist() * 2))
    factor_dfs = (
        spark.createDataFrame(vectors, f"{entity}_id bigint, features array<float>")
        for entity in ("user", "movie")
    )
    model = FactorModel(*factor_dfs, rank=3)
    rows = [
        (user_id, int(movie_id), float(rng.integers(3, 7)))
        for user_id in range(32)
        for movie_id in rng.integers(0, 32, 3 * user_id)
    ]
    ratings_df = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double"
    )
    with patch.object(
        explanations, "skew_join", wraps=explanations.skew_join
    ) as skew_join_spy:
        broadcast_result_df = explanations.recommend_with_explanations(
            model, ratings_df
        )
    assert not skew_join_spy.called
    with session_settings(spark, {BROADCAST_BYTES: "600"}):
        assert_same_rows(
            broadcast_result_df,
            explanations.recommend_with_explanations(model, ratings_df),
        )
