"""DuckDB SQL reference queries that reproduce the results of ``reporting``."""

from reelfactor.plans.shared_sql import GRID_REGS

_CELLS = r"""cells AS (
    SELECT sweep_id, als_rank, TRY_CAST(cell.reg_label AS DOUBLE) AS reg, min(cell.rmse) AS rmse,
        count(*) AS n_cells
    FROM (SELECT sweep_id, als_rank, unnest(cells) AS cell FROM grid_sheets)
    WHERE als_rank IS NOT NULL AND isfinite(cell.rmse)
        AND regexp_full_match(cell.reg_label, ' *[0-9]+(\.[0-9]+)? *')
    GROUP BY ALL
),
best AS (SELECT DISTINCT ON (sweep_id) * FROM cells ORDER BY rmse, als_rank, reg)"""

_ITERATION_SERIES = """series AS (
    SELECT sweep_id, iterations, min(rmse) AS rmse FROM iteration_sheets
    WHERE iterations IS NOT NULL AND isfinite(rmse) GROUP BY ALL
)"""

CHART_POINTS = f"""
WITH {_CELLS}, {_ITERATION_SERIES},
points AS (
    SELECT *, 'convergence' AS chart FROM series
    UNION ALL BY NAME
    SELECT *, 'heatmap' AS chart, round_even(reg * 100, 0) / 100 AS reg_axis FROM cells
    UNION ALL BY NAME
    SELECT *, 'by_rank' AS chart FROM cells QUALIFY reg = max(reg) OVER (PARTITION BY sweep_id)
    UNION ALL BY NAME
    SELECT *, 'by_reg' AS chart FROM cells
    QUALIFY als_rank = max(als_rank) OVER (PARTITION BY sweep_id)
)
SELECT sweep_id, chart,
    row_number() OVER (PARTITION BY sweep_id, chart ORDER BY iterations, als_rank, reg)::INT
        AS point_no,
    iterations, als_rank, reg, reg_axis, rmse
FROM points
"""

UNPIVOTED_ERRORS = f"WITH {_CELLS} SELECT * FROM cells"

ERROR_MATRIX = f"""
WITH {_CELLS}, {GRID_REGS}
SELECT sweep_id, als_rank,
    {", ".join(f"min(rmse) FILTER (k = {k}) AS reg_{k}" for k in range(1, 10))}
FROM cells JOIN regs USING (reg) GROUP BY sweep_id, als_rank
"""

BEST_SETTINGS = f"""
WITH {_CELLS}
SELECT sweep_id, b.als_rank, b.reg, b.rmse, count(*) AS n_settings,
    b.als_rank IN (min(c.als_rank), max(c.als_rank)) OR b.reg IN (min(c.reg), max(c.reg))
        AS on_grid_edge
FROM best b JOIN cells c USING (sweep_id) GROUP BY sweep_id, b.als_rank, b.reg, b.rmse
"""

SLICES_AT_BEST = f"""
WITH {_CELLS}
SELECT sweep_id, 'rank' AS varied, c.als_rank, c.reg, c.rmse, c.rmse - b.rmse AS excess
FROM cells c JOIN best b USING (sweep_id, reg)
UNION ALL
SELECT sweep_id, 'reg', c.als_rank, c.reg, c.rmse, c.rmse - b.rmse
FROM cells c JOIN best b USING (sweep_id, als_rank)
"""

RANK_TRENDS = f"""
WITH {_CELLS},
steps AS (
    SELECT *, rmse >= lag(rmse) OVER (PARTITION BY sweep_id, reg ORDER BY als_rank) AS breaks
    FROM cells
)
SELECT sweep_id, reg, count(*) AS n_ranks, count(*) FILTER (breaks) = 0 AS decreasing,
    min(als_rank) FILTER (breaks) AS first_break_rank
FROM steps GROUP BY sweep_id, reg
"""

MISSING_SETTINGS = f"""
WITH {_CELLS}, {GRID_REGS},
grid AS (
    SELECT row_number() OVER (ORDER BY r, reg)::INT AS fit_no, r::INT AS als_rank, reg
    FROM range(4, 15, 2) AS ranks(r), regs
)
SELECT * FROM (SELECT * FROM (SELECT DISTINCT sweep_id FROM grid_sheets), grid)
ANTI JOIN cells USING (sweep_id, als_rank, reg)
"""

CONVERGENCE = f"""
WITH {_ITERATION_SERIES}
SELECT *, rmse - lag(rmse) OVER (PARTITION BY sweep_id ORDER BY iterations) AS rmse_change,
    rmse BETWEEN 0.8 AND 0.81 AS in_band,
    max(rmse) OVER (PARTITION BY sweep_id ORDER BY iterations DESC)
        <= 1.001 * min(rmse) OVER (PARTITION BY sweep_id) AS settled
FROM series
"""
