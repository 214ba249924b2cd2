"""Common table expressions shared by the DuckDB SQL reference queries."""

EVENTS = """events AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
)"""

PAIRS = f"""{EVENTS},
pairs AS (SELECT user_id, movie_id, max(rating) AS rating FROM events GROUP BY ALL)"""

LATEST = f"""{EVENTS},
latest AS (
    SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, rated_at FROM events
    ORDER BY rated_at DESC NULLS LAST, rating DESC
)"""

SPLITS = f"""{PAIRS},
splits AS (
    SELECT *,
        (('0x' || substr(md5(user_id || '|' || movie_id), 1, 8))::BIGINT % 10)::INT AS bucket_no,
        CASE WHEN bucket_no < 6 THEN 'train' WHEN bucket_no < 8 THEN 'validation' ELSE 'test' END
            AS split_name
    FROM pairs
),
train AS (SELECT * FROM splits WHERE split_name = 'train'),
validation AS (SELECT * FROM splits WHERE split_name = 'validation')"""

SEEN = """seen AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
raters AS (SELECT movie_id, count(*) AS n_raters FROM seen GROUP BY ALL)"""

_IS_VALID_VECTOR = (
    "len(features) = 14 AND len([x FOR x IN features IF isfinite(x)]) = 14"
)

VECTORS = f"""user_vectors AS (
    SELECT user_id, features::DOUBLE[] AS u FROM user_factors WHERE {_IS_VALID_VECTOR}
),
movie_vectors AS (SELECT movie_id, features::DOUBLE[] AS v FROM movie_factors WHERE {_IS_VALID_VECTOR})"""

RATING_LINES = r"""cut_lines AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f FROM rating_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN len(f) < 3 THEN 'too_few_fields'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_movie_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        WHEN TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5 THEN NULL
        ELSE 'rating_out_of_range'
    END AS reason
    FROM cut_lines
),
delivered AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
        TRY_CAST(f[3] AS DOUBLE) AS rating,
        CASE WHEN regexp_full_match(f[4], '[0-9]{1,10}')
            THEN make_timestamp(f[4]::BIGINT * 1000000) END AS rated_at
    FROM checked_lines WHERE reason IS NULL
)"""

GRID_REGS = "regs AS (SELECT k, round(k / 180, 8) AS reg FROM range(1, 10) AS steps(k))"
