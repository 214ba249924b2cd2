"""Brute-force DuckDB SQL reference queries that reproduce the exact results of ``recommending``."""

from reelfactor.plans.shared_sql import SEEN, VECTORS

_SCORES = f"""{VECTORS}, {SEEN},
scores AS (
    SELECT user_id, movie_id, list_dot_product(u, v) AS score FROM user_vectors, movie_vectors
),
unseen AS (SELECT * FROM scores ANTI JOIN seen USING (user_id, movie_id))"""

_RANK_EXPR = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)"

_REQUESTS = """wanted AS (
    SELECT DISTINCT request_id, user_id, coalesce(list_size, 10) AS list_size FROM list_requests
)"""

SCORED_REQUESTS = f"""
WITH {VECTORS}
SELECT DISTINCT request_id, user_id, movie_id, list_dot_product(u, v) AS prediction
FROM score_requests JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
"""

TOP_MOVIES = f"""
WITH {_SCORES}
SELECT user_id, {_RANK_EXPR}::INT AS place, movie_id, score FROM scores QUALIFY {_RANK_EXPR} <= 10
"""

UNSEEN_MOVIES_WITH_TITLES = f"""
WITH {_SCORES},
lists AS (SELECT *, {_RANK_EXPR} AS place FROM unseen QUALIFY place <= 10)
SELECT user_id, place::INT AS place, movie_id, title, score
FROM lists LEFT JOIN movies USING (movie_id)
"""

PERSONALIZED_RECOMMENDATIONS = f"""
WITH {_SCORES}, {_REQUESTS},
lists AS (SELECT *, {_RANK_EXPR}::INT AS place FROM unseen SEMI JOIN wanted USING (user_id))
SELECT request_id, place, user_id, movie_id, title, score
FROM wanted JOIN lists USING (user_id) LEFT JOIN movies USING (movie_id)
WHERE place <= list_size
"""

COLD_START_RECOMMENDATIONS = f"""
WITH {VECTORS}, {SEEN}, {_REQUESTS},
cold AS (SELECT * FROM wanted ANTI JOIN user_vectors USING (user_id)),
candidates AS (SELECT * FROM movies JOIN raters USING (movie_id))
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY n_raters DESC, movie_id)::INT AS place,
    movie_id, title, n_raters
FROM (SELECT * FROM cold, candidates) ANTI JOIN seen USING (user_id, movie_id)
QUALIFY place <= list_size
"""

TOP_USERS = f"""
WITH {_SCORES},
lists AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS place
    FROM unseen QUALIFY place <= 10
)
SELECT movie_id, place::INT AS place, user_id, score FROM lists
"""

SIMILAR_MOVIES = f"""
WITH {VECTORS},
directed AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM movie_vectors WHERE norm > 0),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
        list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id
),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, similar_movie_id
    ) AS place
    FROM cosines QUALIFY place <= 10
)
SELECT lists.movie_id, place::INT AS place, similar_movie_id, title AS similar_title, similarity
FROM lists LEFT JOIN movies ON movies.movie_id = similar_movie_id
"""

CATALOGUE_EXPOSURE = f"""
WITH {_SCORES},
lists AS (SELECT movie_id, {_RANK_EXPR} AS place FROM unseen QUALIFY place <= 10)
SELECT movie_id, title, coalesce(any_value(n_raters), 0) AS n_raters, count(place) AS n_lists,
    avg(place) AS mean_place
FROM movies LEFT JOIN raters USING (movie_id) LEFT JOIN lists USING (movie_id)
GROUP BY movie_id, title
"""
