"""DuckDB reference queries for the exact results of ``evaluating``."""

from reelfactor.plans.shared_sql import EVENTS, PAIRS, SPLITS, VECTORS

PREDICTED_PAIRS = f"""
WITH {PAIRS}, {VECTORS}
SELECT *, list_dot_product(u, v) AS prediction, (rating - prediction) ** 2 AS squared_error
FROM pairs LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
"""

STORED_MODEL_ERROR = f"""
SELECT count(*) AS n_total, count(prediction) AS n_scored, sqrt(avg(squared_error)) AS rmse,
    coalesce(sum(squared_error + 0.05 * (list_dot_product(u, u) + list_dot_product(v, v))), 0)
        AS objective
FROM ({PREDICTED_PAIRS})
"""

ERRORS_BY_ACTIVITY = f"""
SELECT (2 ** floor(log2(n_pairs + 0.5)))::BIGINT AS activity_from,
    count(DISTINCT user_id) AS n_users, count(*) AS n_total, count(prediction) AS n_scored,
    sqrt(avg(squared_error)) AS rmse
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_pairs FROM ({PREDICTED_PAIRS}))
GROUP BY activity_from
"""

ERRORS_BY_MOVIE = f"""
SELECT movie_id, title, count(*) AS n_total, count(prediction) AS n_scored,
    avg(rating) FILTER (prediction IS NOT NULL) AS mean_rating, avg(prediction) AS mean_prediction,
    sqrt(avg(squared_error)) AS rmse
FROM ({PREDICTED_PAIRS}) LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
"""

LIST_QUALITY = f"""
WITH {SPLITS}, {VECTORS},
liked AS (
    SELECT user_id, movie_id FROM splits SEMI JOIN user_vectors USING (user_id)
    WHERE split_name = 'test' AND rating >= 4
),
lists AS (
    SELECT user_id, movie_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM (
        SELECT user_id, movie_id, list_dot_product(u, v) AS score FROM user_vectors, movie_vectors
        WHERE user_id IN (SELECT user_id FROM liked)
    )
    ANTI JOIN (SELECT * FROM splits WHERE split_name <> 'test') USING (user_id, movie_id)
    QUALIFY place <= 10
),
hits AS (
    SELECT user_id, count(*) AS n_relevant, count(place) AS n_hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id
)
SELECT user_id, n_relevant, n_hits, n_hits / n_relevant AS recall_at_10,
    gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(10, n_relevant))])
        AS ndcg_at_10
FROM hits
"""

BASELINE_ERRORS = f"""
WITH {SPLITS},
scored AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS global_mean, user_mean, movie_mean
    FROM validation
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL) USING (movie_id)
)
SELECT 'global_mean' AS baseline, count(*) AS n_scored,
    sqrt(avg((rating - global_mean) ** 2)) AS rmse
FROM scored
UNION ALL SELECT 'user_mean', count(*), sqrt(avg((rating - user_mean) ** 2)) FROM scored
UNION ALL SELECT 'movie_mean', count(*), sqrt(avg((rating - movie_mean) ** 2)) FROM scored
"""

RATINGS_WITH_PREDICTIONS = f"""
WITH {EVENTS}
SELECT user_id, movie_id, prediction_id, model_name, rating, prediction,
    (rating - prediction) ** 2 AS squared_error
FROM events JOIN served_predictions USING (user_id, movie_id)
WHERE isfinite(prediction)
"""

SERVED_MODEL_ERRORS = f"""
WITH {PAIRS}
SELECT model_name, count(*) AS n_served, count(*) FILTER (isfinite(prediction)) AS n_finite,
    count(rating) FILTER (isfinite(prediction)) AS n_scored,
    sqrt(avg((rating - prediction) ** 2) FILTER (isfinite(prediction))) AS rmse
FROM (SELECT DISTINCT * FROM served_predictions) LEFT JOIN pairs USING (user_id, movie_id)
GROUP BY model_name
"""

HEAD_TO_HEAD_ERRORS = f"""
WITH {PAIRS},
errors AS (
    SELECT user_id, movie_id, model_name, arg_max((rating - prediction) ** 2, prediction_id) AS e
    FROM served_predictions JOIN pairs USING (user_id, movie_id)
    WHERE isfinite(prediction) GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_pairs,
    sqrt(avg(a.e)) AS rmse_a, sqrt(avg(b.e)) AS rmse_b
FROM errors a JOIN errors b USING (user_id, movie_id)
WHERE a.model_name < b.model_name GROUP BY ALL
"""

CALIBRATION = f"""
SELECT round(2 * least(greatest(prediction, 0.5), 5)) / 2 AS shown_stars, count(*) AS n_scored,
    count(*) FILTER (prediction NOT BETWEEN 0.5 AND 5) AS n_off_scale,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, sqrt(avg(squared_error)) AS rmse
FROM ({PREDICTED_PAIRS}) WHERE prediction IS NOT NULL
GROUP BY shown_stars
"""

BIAS_ERRORS = f"""
WITH {SPLITS},
dampings AS (SELECT unnest([0, 2, 5, 10, 25]) AS damping, (SELECT avg(rating) FROM train) AS mean),
movie_biases AS (
    SELECT damping, mean, movie_id, sum(rating - mean) / (count(*) + damping) AS movie_bias
    FROM train, dampings GROUP BY damping, mean, movie_id
),
user_biases AS (
    SELECT damping, user_id, sum(rating - mean - movie_bias) / (count(*) + damping) AS user_bias
    FROM train JOIN movie_biases USING (movie_id) GROUP BY damping, user_id
),
errors AS (
    SELECT damping, rating - mean - movie_bias - user_bias AS error
    FROM validation JOIN movie_biases USING (movie_id) JOIN user_biases USING (damping, user_id)
)
SELECT damping, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse
FROM dampings LEFT JOIN errors USING (damping) GROUP BY damping
"""
