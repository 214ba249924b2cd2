"""Batch jobs that score user-movie pairs and generate recommendations.

``score`` is the unclipped dot product of two factor vectors. ``place`` is the 1-based position by
descending score, with ties broken by the lower id. A list is shorter than requested only if there
are too few candidates. A user has *seen* a movie if any ratings row contains both ids. Movies
missing from the catalogue have a null title.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelfactor.model import BEST_SETTING
from reelfactor.operators import recommendations
from reelfactor.operators.als import RatingMatrix
from reelfactor.operators.explanations import recommend_with_explanations
from reelfactor.operators.pairs import (
    get_highest_ratings,
    get_interactions,
    filter_valid_events,
)
from reelfactor.operators.recommendations import TIE_DECIMALS, titled_lists, with_titles
from reelfactor.operators.ridge import solve_users
from reelfactor.operators.scoring import answer_requests
from reelfactor.operators.toplists import (
    LIST_SIZE,
    best_movies,
    best_users,
    nearly_best_movies,
)
from reelfactor.plans.loading import admit_movies, admit_ratings
from reelfactor.plans.training import fit_and_save
from reelfactor.sources.lines import read_lines
from reelfactor.sources.models import read_model, read_model_factors
from reelfactor.sources.tables import read_stored_model, read_table, table_path
from reelfactor.sources.versions import VersionedDirectory, publish_table, write_table
from reelfactor.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


def recommend_from_files(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    list_size: int = LIST_SIZE,
    header: str | None = None,
) -> DataFrame:
    """Load rating and catalogue files, train a model and recommend unseen movies to every user.

    Training uses ``BEST_SETTING``, and scoring uses the model as saved in ``models``. A rerun fully
    replaces ``lists``. ``header`` applies to the rating files; see :func:`load_rating_files`.
    """
    events = admit_ratings(read_lines(spark, ratings_path), output_dir, header)
    movies = admit_movies(read_lines(spark, movies_path), output_dir)
    with RatingMatrix(get_highest_ratings(events)) as matrix:
        model = fit_and_save(matrix, BEST_SETTING, output_dir)
        top_movies = titled_lists(model, matrix.pairs, movies, list_size)
        return publish_table(top_movies, f"{output_dir}/lists")


def recommend_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the raw input and return each user's top 10 unseen movies with titles.

    Runs :func:`recommend_from_files` on the ``rating_lines`` and ``movie_lines`` tables.
    """
    paths = (table_path(data_dir, name) for name in ("rating_lines", "movie_lines"))
    return recommend_from_files(spark, *paths, output_dir or new_temp_path(spark))


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return one prediction for each distinct request that the model can score.

    All requests are written to ``predictions``, partitioned by outcome. Counts of unscored requests
    are recorded in the version metadata.
    """
    requests = read_table(spark, data_dir, "score_requests").drop("requested_at")
    model = read_model(spark, data_dir, models_dir)
    responses = answer_requests(requests.distinct(), model, source=requests)
    is_scored = col("outcome") == "scored"
    predictions_dir = VersionedDirectory(
        spark, f"{output_dir or new_temp_path(spark)}/predictions"
    )
    with predictions_dir.publish() as version:
        responses = write_table(responses, version.path, ["outcome"])
        unscored_counts = dict(
            responses.filter(~is_scored).groupBy("outcome").count().collect()
        )
        version.details["unscored"] = unscored_counts
    log.info(
        "%d requests went unscored: %s", sum(unscored_counts.values()), unscored_counts
    )
    return responses.filter(is_scored).drop("outcome")


def top_movies_per_user(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the top 10 movies for each user in the model, including movies already seen."""
    return best_movies(read_model(spark, data_dir, models_dir))


def approx_top_movies(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the approximate top 10 movies per user, pruning unlikely candidates before scoring.

    Scores are exact, but a few percent of rows may contain a next-best movie instead.
    """
    return nearly_best_movies(read_model(spark, data_dir, models_dir))


def top_unseen_with_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the top 10 unseen movies, with titles, for each user in the model.

    The result is published as ``lists``, which is fully replaced on each run.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    top_movies = titled_lists(read_model(spark, data_dir, models_dir), ratings, movies)
    return publish_table(top_movies, f"{output_dir or new_temp_path(spark)}/lists")


def recommend_for_requests(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the top ``list_size`` unseen movies, with titles, for each request by a known user.

    Only requesting users are scored. A null size defaults to 10; a size below 1 returns no rows.
    """
    requests, ratings, movies = _read_request_tables(spark, data_dir)
    model = read_model(spark, data_dir, models_dir)
    responses = with_titles(
        recommendations.personal_answers(requests, model, ratings), movies
    )
    return responses.select(
        "request_id", "place", "user_id", "movie_id", "title", "score"
    )


def popular_for_cold_requests(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the most-rated unseen movies as a fallback for cold-start requests.

    A cold-start request has a null user id or a user with no factor vector. Candidates are
    catalogue movies with at least one rater, ordered by descending ``n_raters``.
    """
    requests, ratings, movies = _read_request_tables(spark, data_dir)
    known_users = read_model_factors(spark, data_dir, models_dir, "user").vectors
    responses = with_titles(
        recommendations.popular_answers(requests, known_users, ratings, movies), movies
    )
    return responses.select("request_id", "place", "movie_id", "title", "n_raters")


def recommend_for_new_users(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Fold in users missing from the model and return their top 10 unrated movies.

    The model is not retrained. Each new user's vector is fitted to their ratings of movies that
    have a factor vector; ``n_pairs`` is the number of ratings used.
    """
    model = read_model(spark, data_dir, models_dir)
    events = filter_valid_events(read_table(spark, data_dir, "ratings"))
    events = recommendations.by_new_users(events, model)
    user_factors = solve_users(
        get_highest_ratings(events), model.movies, model.rank, [model.reg]
    )
    top_movies = best_movies(
        model.for_users(user_factors), get_interactions(events), decimals=TIE_DECIMALS
    )
    return top_movies.select("user_id", "place", "movie_id", "score", "n_pairs")


def top_users_per_movie(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the top 10 users for each movie, excluding users who have already seen it."""
    interactions = get_interactions(read_table(spark, data_dir, "ratings"))
    return best_users(read_model(spark, data_dir, models_dir), interactions)


def similar_movies(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each movie's 10 nearest neighbours by cosine similarity.

    ``similarity`` is compared at six decimal places. Zero vectors are excluded because their cosine
    similarity is undefined.
    """
    movie_factors = read_model_factors(spark, data_dir, models_dir, "movie")
    neighbours = recommendations.nearest_movies(
        movie_factors.vectors, movie_factors.rank
    )
    return with_titles(neighbours, read_table(spark, data_dir, "movies")).select(
        col("source_id").alias("movie_id"),
        "place",
        col("movie_id").alias("similar_movie_id"),
        col("title").alias("similar_title"),
        col("score").alias("similarity"),
    )


def catalogue_exposure(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Report how often each catalogue movie appears in users' top 10 unseen movies.

    Returns one row per catalogue movie, including those never recommended, with its rater count,
    the number of lists containing it and its mean position in them.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return recommendations.exposure(
        read_model(spark, data_dir, models_dir), ratings, movies
    )


def list_turnover(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Measure how each user's recommendations would change if the candidate model were promoted.

    The candidate is read from ``candidate_user_factors`` and ``candidate_movie_factors``.
    ``n_kept`` counts movies in both lists, and ``n_moved`` counts those whose position changed.
    ``turnover`` is the fraction of the longer list outside the overlap, or null if both are empty.
    """
    current_model = read_model(spark, data_dir, models_dir)
    candidate_model = read_stored_model(spark, data_dir, prefix="candidate_")
    return recommendations.turnover(
        current_model, candidate_model, read_table(spark, data_dir, "ratings")
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each user's top 10 unseen movies, each with the rated movie that contributes most.

    ``refit_score`` is the score after refitting the user's vector to their ratings, and is a sum of
    one term per rating. ``contribution`` is the largest term, compared at six decimal places, and
    ``because_movie_id`` is the movie it comes from. The explanation columns are null for users who
    have not rated any movie in the model.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    top_movies = recommend_with_explanations(
        read_model(spark, data_dir, models_dir), ratings
    )
    explanations = top_movies.withColumns(
        {"listed_id": col("movie_id"), "movie_id": col("because_movie_id")}
    )
    return with_titles(explanations, movies).select(
        "user_id",
        "place",
        col("listed_id").alias("movie_id"),
        "score",
        "because_movie_id",
        col("title").alias("because_title"),
        "contribution",
        "refit_score",
    )


def _read_request_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("list_requests", "ratings", "movies")
    ]
