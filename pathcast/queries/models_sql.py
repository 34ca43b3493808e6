"""DuckDB reference SQL for the smoothing weight fit, the only fitted model expressible in SQL."""

from pathcast.queries.snapshot_sql import PATH_ROWS_CTE

BEST_SMOOTHING_WEIGHTS = f"""WITH {PATH_ROWS_CTE},
histories AS (
    SELECT archive_id, src_id, dst_id, n, list([y, 0] ORDER BY pos) AS items
    FROM path_rows WHERE n >= 10 GROUP BY ALL),
tried AS (
    SELECT * EXCLUDE (items), list_reduce(items, lambda state, item: [
        state[1] + alpha * (item[1] - state[1]), state[2] + (item[1] - state[1]) ** 2]) AS state
    FROM histories, (SELECT range / 20 AS alpha FROM range(1, 20))),
tied AS (
    FROM tried
    QUALIFY state[2] <= (1 + 1e-9) * min(state[2]) OVER (PARTITION BY archive_id, src_id, dst_id))
SELECT archive_id, src_id, dst_id, n AS n_rows, alpha, sqrt(state[2] / (n - 1)) AS rmse,
       state[1] AS fcast
FROM tied QUALIFY row_number() OVER (PARTITION BY archive_id, src_id, dst_id ORDER BY alpha) = 1"""
