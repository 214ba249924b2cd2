"""DuckDB SQL reference queries that reproduce the exact results of ``preparation``."""

from reelfactor.plans.shared_sql import EVENTS, SPLITS

DAILY_QUALITY_REPORT = """
WITH flagged AS (
    SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AS has_ids,
        row_number() OVER (PARTITION BY user_id, movie_id ORDER BY loaded_on) AS arrival
    FROM ratings
)
SELECT loaded_on, count(*) AS n_rows,
    count(*) FILTER (NOT has_ids) AS n_missing_id,
    count(*) FILTER (rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5) AS n_bad_rating,
    count(r.movie_id) FILTER (m.movie_id IS NULL) AS n_unknown_movie,
    count(*) FILTER (
        greatest(user_id, r.movie_id) > 2147483647 OR least(user_id, r.movie_id) < -2147483648
    ) AS n_wide_id,
    count(*) FILTER (has_ids AND arrival > 1) AS n_repeats
FROM flagged r LEFT JOIN movies m ON r.movie_id = m.movie_id
GROUP BY loaded_on
"""

DEDUPLICATED_RATINGS = f"""
WITH {EVENTS}
SELECT user_id, movie_id, count(*) AS n_rows, max(rating) AS highest_rating,
    avg(rating) AS mean_rating,
    first(rating ORDER BY rated_at DESC NULLS LAST, rating DESC) AS latest_rating
FROM events GROUP BY user_id, movie_id
"""

DENSE_IDS = f"""
WITH {EVENTS},
entities AS (
    SELECT 'user' AS side, user_id AS entity_id FROM events
    UNION ALL SELECT 'movie', movie_id FROM events
)
SELECT side, entity_id,
    (row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1)::INT AS dense_id,
    count(*) AS n_rows
FROM entities GROUP BY side, entity_id
"""

STABLE_SPLIT = f"WITH {SPLITS} SELECT * FROM splits"

SPLIT_COVERAGE = f"""
WITH {SPLITS},
warmth AS (
    SELECT split_name, user_id IN (SELECT user_id FROM train) AS warm_user,
        movie_id IN (SELECT movie_id FROM train) AS warm_movie
    FROM splits
)
SELECT split_name, count(warm_user) AS n_total,
    count(*) FILTER (warm_user AND warm_movie) AS n_scored,
    count(*) FILTER (NOT warm_user AND warm_movie) AS n_cold_user,
    count(*) FILTER (warm_user AND NOT warm_movie) AS n_cold_movie,
    count(*) FILTER (NOT warm_user AND NOT warm_movie) AS n_cold_both,
    n_scored / nullif(n_total, 0) AS coverage
FROM (VALUES ('train'), ('validation'), ('test')) AS names(split_name)
LEFT JOIN warmth USING (split_name)
GROUP BY split_name
"""
