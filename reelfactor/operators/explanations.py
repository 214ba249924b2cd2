"""Explain recommendations in terms of the user's own ratings (Hu, Koren and Volinsky, 2008).

A refitted user vector is ``inv(A) @ sum(rating * v)``, with ``A = sum(outer(v, v)) + reg * n * I``
over the vectors v of the n rated movies. The score of a movie with vector y therefore decomposes
into one contribution ``rating * dot(inv(A) @ y, v)`` per rating.
"""

from itertools import combinations_with_replacement

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
)

from reelfactor.functions.metrics import round_like_numpy
from reelfactor.functions.vectors import dot
from reelfactor.kernels.least_squares import (
    EXPLANATIONS_SCHEMA,
    explain_histories,
    solve_for_targets,
)
from reelfactor.limits import partitions_for_rows
from reelfactor.model import FactorModel
from reelfactor.operators.joins import find_hot_keys, skew_join
from reelfactor.operators.pairs import (
    get_highest_ratings,
    get_interactions,
    filter_valid_events,
)
from reelfactor.operators.recommendations import TIE_DECIMALS
from reelfactor.operators.ridge import (
    broadcast_movies,
    build_user_histories,
    with_held_out_flag,
)
from reelfactor.operators.toplists import LIST_SIZE, best_movies
from reelfactor.sources.workspace import materialize_to_parquet


def recommend_with_explanations(
    model: FactorModel, ratings: DataFrame, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return each user's top unseen movies, with the largest and total contribution to each score.

    The explanation columns are ``because_movie_id``, ``contribution`` and ``refit_score``. All are
    null if none of the user's rated movies has a factor vector.
    """
    recs = materialize_to_parquet(
        best_movies(model, get_interactions(ratings), list_size)
    )
    movies_broadcast = broadcast_movies(model.movies, model.rank)
    if movies_broadcast is None:
        explanations = _explain_with_joins(model, ratings, recs, list_size)
    else:
        explanations = _explain_with_broadcast(model, ratings, recs, movies_broadcast)
    return recs.join(explanations, ["user_id", "place"], "left")


def _explain_with_broadcast(
    model: FactorModel, ratings: DataFrame, recs: DataFrame, movies: Broadcast
) -> DataFrame:
    """Compute explanations using broadcast movie factors, shuffling only ids and ratings.

    The number of broadcast movies bounds the size of each user's history.
    """
    n_tasks = partitions_for_rows(ratings.sparkSession, ratings.count())
    reg = model.reg
    events = filter_valid_events(ratings)
    if find_hot_keys(events, ["user_id"]) is not None:
        events = get_highest_ratings(events)
    events = events.join(broadcast(model.movies.select("movie_id")), "movie_id", "semi")
    pairs = get_highest_ratings(events.repartition(n_tasks, "user_id"))
    sorted_ids = sort_array(collect_list(struct("place", "movie_id")))["movie_id"]
    user_recs = (
        recs.repartition(n_tasks, "user_id")
        .groupBy("user_id")
        .agg(sorted_ids.alias("listed"))
    )
    users = (
        build_user_histories(with_held_out_flag(pairs))
        .drop("held_out")
        .join(user_recs, "user_id")
    )
    return users.mapInArrow(
        lambda batches: explain_histories(batches, movies.value, reg, TIE_DECIMALS),
        EXPLANATIONS_SCHEMA,
    )


def _explain_with_joins(
    model: FactorModel, ratings: DataFrame, recs: DataFrame, list_size: int
) -> DataFrame:
    """Compute explanations using joins, for catalogues of any size.

    Contributions are pre-aggregated as columns before the shuffle, which avoids collecting a user's
    history in one task or cross joining it with their recommendations.
    """
    vectors = model.movies.select("movie_id", "features")
    history = materialize_to_parquet(
        skew_join(get_highest_ratings(ratings), vectors, ["movie_id"], source=ratings)
    )
    influence_vectors = materialize_to_parquet(
        _solve_influence_vectors(history, skew_join(recs, vectors, ["movie_id"]), model)
    )

    terms = {
        f"term_{position}": col("rating")
        * dot(f"get(pulls, {position})", "features", model.rank)
        for position in range(list_size)
    }
    agg_exprs = []
    for term in map(col, terms):
        sort_key = struct(
            -round_like_numpy(term, TIE_DECIMALS),
            "movie_id",
            term.alias("contribution"),
        )
        agg_exprs.append(
            struct(F.min(sort_key).alias("largest"), F.sum(term).alias("refit_score"))
        )
    return (
        skew_join(history, influence_vectors, ["user_id"])
        .withColumns(terms)
        .groupBy("user_id")
        .agg(array(*agg_exprs).alias("reasons"))
        .select("user_id", posexplode("reasons").alias("position", "reason"))
        .select(
            "user_id",
            (col("position") + 1).alias("place"),
            col("reason.largest.movie_id").alias("because_movie_id"),
            "reason.largest.contribution",
            "reason.refit_score",
        )
    )


def _solve_influence_vectors(
    history: DataFrame, recs: DataFrame, model: FactorModel
) -> DataFrame:
    """Compute ``inv(A) @ y`` for each user's recommended movies, ordered by ``place``."""
    triu_indices = combinations_with_replacement(range(model.rank), 2)
    gram = array(
        *(expr(f"sum(double(features[{i}]) * features[{j}])") for i, j in triu_indices)
    )
    systems = history.groupBy("user_id").agg(
        gram.alias("products"), (model.reg * count("*")).alias("penalty")
    )
    sorted_recs = sort_array(collect_list(struct("place", "features")))
    targets = recs.groupBy("user_id").agg(sorted_recs["features"].alias("targets"))
    rank = model.rank
    return systems.join(targets, "user_id").mapInArrow(
        lambda batches: solve_for_targets(batches, rank),
        "user_id bigint, pulls array<array<double>>",
    )
