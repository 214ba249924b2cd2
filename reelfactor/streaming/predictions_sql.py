"""DuckDB batch queries equivalent to the streaming jobs in ``predictions``."""

from reelfactor.plans.shared_sql import EVENTS, VECTORS

_TIMESTAMPED_EVENTS = f"""{EVENTS},
timed AS (
    SELECT DISTINCT user_id, movie_id, rating, rated_at FROM events WHERE rated_at IS NOT NULL
)"""

RESPONSES = f"""
WITH {VECTORS}
SELECT DISTINCT request_id, user_id, movie_id, CASE
        WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
        WHEN u IS NULL THEN 'cold_user'
        WHEN v IS NULL THEN 'cold_movie'
        ELSE 'scored'
    END AS outcome,
    list_dot_product(u, v) AS prediction
FROM score_requests LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
"""

DAILY_ERRORS = f"""
WITH {_TIMESTAMPED_EVENTS}, {VECTORS}
SELECT rated_at::DATE AS rated_on, count(*) AS n_total, count(list_dot_product(u, v)) AS n_scored,
    sqrt(avg((rating - list_dot_product(u, v)) ** 2)) AS rmse
FROM timed LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
GROUP BY rated_on
"""

OUTCOMES = f"""
WITH {_TIMESTAMPED_EVENTS}
SELECT DISTINCT prediction_id, rated_at, rating, model_name, user_id, movie_id, prediction,
    (rating - prediction) ** 2 AS squared_error
FROM served_predictions JOIN timed USING (user_id, movie_id)
WHERE isfinite(prediction) AND rated_at BETWEEN served_at AND served_at + INTERVAL 7 DAY
"""
