"""DuckDB reference queries for the results of ``loading``."""

from reelfactor.plans.shared_sql import LATEST, RATING_LINES

_MOVIE_ENTRIES = """quoted_fields AS (
    SELECT line_id, TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS movie_id,
        regexp_extract_all(line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS quoted
    FROM movie_lines
    WHERE regexp_full_match(line_text, ' *[0-9]{1,18} *(,("([^"]|"")*"|[^",]*))+')
),
fields AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS plain
    FROM quoted_fields
),
entries AS (
    SELECT DISTINCT ON (movie_id)
        movie_id, nullif(plain[1], '') AS title, nullif(plain[2], '') AS genres, line_id
    FROM fields ORDER BY line_id DESC
)"""

LOADED_RATINGS = f"WITH {RATING_LINES} SELECT * FROM delivered"

LOADED_MOVIES = f"WITH {_MOVIE_ENTRIES} SELECT * FROM entries"

REJECTED_RATING_LINES = f"""
WITH {RATING_LINES}
SELECT line_id, file_name, line_text, reason FROM checked_lines
WHERE reason IS NOT NULL AND line_text <> (SELECT arg_min(line_text, line_id) FROM rating_lines)
"""

COMMA_CUT_TITLES = """
SELECT line_id, split_part(line_text, ',', 1) AS movie_id_text,
    split_part(line_text, ',', 2) AS title
FROM movie_lines
WHERE contains(line_text, ',')
    AND line_text <> (SELECT arg_min(line_text, line_id) FROM movie_lines)
"""

MERGED_RATINGS = f"""
WITH {LATEST}, {RATING_LINES},
winners AS (
    SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, rated_at
    FROM (SELECT * FROM latest UNION ALL BY NAME SELECT * FROM delivered)
    ORDER BY rated_at DESC NULLS LAST, rating DESC
)
SELECT w.*, CASE
    WHEN s.rating IS NULL THEN 'inserted'
    WHEN w.rating <> s.rating OR w.rated_at IS DISTINCT FROM s.rated_at THEN 'updated'
    ELSE 'kept'
END AS outcome
FROM winners w LEFT JOIN latest s USING (user_id, movie_id)
"""

MERGED_MOVIES = f"""
WITH {_MOVIE_ENTRIES}
SELECT e.movie_id, e.title, e.genres, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN e.title IS DISTINCT FROM m.title OR e.genres IS DISTINCT FROM m.genres THEN 'updated'
    ELSE 'kept'
END AS outcome
FROM entries e LEFT JOIN movies m ON e.movie_id = m.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN entries USING (movie_id)
"""
