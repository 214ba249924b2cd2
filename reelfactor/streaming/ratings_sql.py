"""DuckDB batch queries equivalent to the streaming jobs in ``ratings``."""

from reelfactor.plans.shared_sql import LATEST, RATING_LINES

FILE_LOAD_STATS = f"""
WITH {RATING_LINES},
lines AS (SELECT *, line_text = 'user_id,movie_id,rating,rated_at' AS is_header FROM checked_lines)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers,
    count(rating) AS n_loaded, count(reason) FILTER (NOT is_header) AS n_rejected,
    avg(rating) AS mean_rating
FROM lines LEFT JOIN delivered USING (line_id) GROUP BY file_name
"""

LATEST_RATINGS = f"WITH {LATEST} SELECT * FROM latest"
