"""DuckDB SQL reference queries for the rank-1 ALS fits in ``tuning``, with iterations unrolled."""

from reelfactor.plans.shared_sql import GRID_REGS, SPLITS

_INITIAL_FACTORS = (
    "v0 AS (SELECT DISTINCT reg, movie_id, 1::DOUBLE AS v FROM train, regs)"
)

_ITERATION = """u{now} AS MATERIALIZED (
    SELECT reg, user_id, sum(v * rating) / (sum(v * v) + reg * count(*)) AS u
    FROM train JOIN v{before} USING (movie_id) GROUP BY reg, user_id
),
v{now} AS MATERIALIZED (
    SELECT reg, movie_id, sum(u * rating) / (sum(u * u) + reg * count(*)) AS v
    FROM train JOIN u{now} USING (user_id) GROUP BY reg, movie_id
)"""

_ITERATIONS = [
    _ITERATION.format(now=iteration, before=iteration - 1) for iteration in range(1, 25)
]

_ITERATION_METRICS = """
SELECT {now} AS iteration,
    coalesce(sum((rating - u * v) ** 2 + reg * (u * u + v * v)) FILTER (split_name = 'train'), 0)
        AS objective,
    count(*) FILTER (split_name = 'validation') AS n_scored,
    sqrt(avg((rating - u * v) ** 2) FILTER (split_name = 'validation')) AS rmse
FROM splits JOIN u{now} USING (user_id) JOIN v{now} USING (reg, movie_id)
"""

ONE_FACTOR_ERRORS = f"""
WITH {SPLITS}, {GRID_REGS}, {_INITIAL_FACTORS}, {", ".join(_ITERATIONS[:10])},
scored AS (SELECT * FROM validation JOIN u10 USING (user_id) JOIN v10 USING (reg, movie_id))
SELECT reg, (SELECT count(*) FROM validation) AS n_total, count(rating) AS n_scored,
    sqrt(avg((rating - u * v) ** 2)) AS rmse
FROM regs LEFT JOIN scored USING (reg) GROUP BY reg
"""

ONE_FACTOR_TRAINING_CURVE = f"""
WITH {SPLITS}, regs AS (SELECT 0.1::DOUBLE AS reg), {_INITIAL_FACTORS}, {", ".join(_ITERATIONS)}
{"UNION ALL".join(_ITERATION_METRICS.format(now=iteration) for iteration in range(1, 25))}
"""
