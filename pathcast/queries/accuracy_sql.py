"""DuckDB reference SQL for the accuracy queries."""

from pathcast.queries.snapshot_sql import (
    TEST_TIMESTAMP,
    PAIRS_CTE,
    PATH_ROWS_CTE,
    smooth_model_sql,
)

_PATH_COLUMNS = "archive_id, src_id, dst_id"

FORECASTS_WITH_ACTUALS = f"""WITH {PAIRS_CTE}
SELECT forecast_id, measurement_id, set_id, src_id, dst_id, block, seq, unix_time, fcast, actual,
       miss
FROM pairs"""

ACCURACY_BY_CYCLE = f"""WITH {PAIRS_CTE},
labelled AS (SELECT *, unnest([seq::VARCHAR, 'all']) AS cycle_label FROM pairs)
SELECT set_id, cycle_label, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse,
       avg(IF(fcast + actual = 0, 0, 2 * abs(miss) / (fcast + actual))) AS smape
FROM labelled WHERE fcast IS NOT NULL GROUP BY ALL"""

MOST_ACCURATE_SETS = f"""WITH {PAIRS_CTE},
scores AS (SELECT {_PATH_COLUMNS}, set_id, avg(abs(miss)) AS mae, count(*) AS n_pairs
           FROM pairs JOIN models_registry USING (set_id) WHERE fcast IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY {_PATH_COLUMNS}) AS n_sets, lead(mae) OVER best AS runner_up_mae
FROM scores WINDOW best AS (PARTITION BY {_PATH_COLUMNS} ORDER BY mae, set_id)
QUALIFY row_number() OVER best = 1"""

SHORTFALL_STREAKS = f"""WITH {PAIRS_CTE},
newest AS (
    SELECT *, actual < fcast / 2 AS falls_short FROM pairs WHERE fcast IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY set_id, src_id, dst_id, measurement_id
                               ORDER BY forecast_id DESC) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY set_id, src_id, dst_id
                                 ORDER BY unix_time, measurement_id)
            - row_number() OVER (PARTITION BY set_id, src_id, dst_id, falls_short
                                 ORDER BY unix_time, measurement_id) AS island
    FROM newest)
SELECT set_id, src_id, dst_id,
       first(measurement_id ORDER BY unix_time, measurement_id) AS first_id,
       min(unix_time) AS start_time, max(unix_time) AS end_time, count(*) AS n_pairs,
       sum(actual) / sum(fcast) AS delivered_share
FROM islands WHERE falls_short GROUP BY set_id, src_id, dst_id, island HAVING n_pairs >= 2"""

BANDED_FORECASTS = f"""WITH {PAIRS_CTE},
pools AS (SELECT set_id, seq, count(*) AS n, list(actual / fcast ORDER BY actual / fcast) AS r
          FROM pairs WHERE NOT is_new AND fcast > 0 GROUP BY ALL),
factors AS (SELECT set_id, seq, n, r[(25 * n + 999) // 1000] AS a, r[(n + 9) // 10] AS b,
                   r[(9 * n + 9) // 10] AS c, r[(975 * n + 999) // 1000] AS d
            FROM pools)
SELECT forecast_id, set_id, seq, fcast, coalesce(n, 0) AS n_ratios, fcast * a AS lo95,
       fcast * b AS lo80, fcast * c AS hi80, fcast * d AS hi95
FROM forecasts LEFT JOIN factors USING (set_id, seq) WHERE is_new"""

HISTORY_LENGTH_ERRORS = f"""WITH {PATH_ROWS_CTE},
targets AS (
    SELECT archive_id, y, list(y) OVER (PARTITION BY {_PATH_COLUMNS} ORDER BY pos
                                        ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING) AS earlier
    FROM path_rows QUALIFY pos > 40),
windows AS (SELECT *, earlier[-base:] AS w FROM targets, (VALUES (5), (10), (20), (40)) t(base)),
misses AS (
    SELECT archive_id, base, unnest(['mean', 'median', 'drift']) AS model_name,
           unnest([list_avg(w), list_median(w), greatest(w[-1] + (w[-1] - w[1]) / (base - 1), 0)])
           - y AS miss
    FROM windows)
SELECT archive_id, model_name, base, count(*) AS n_targets, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse
FROM misses GROUP BY ALL"""

GROUPING_ERRORS = f"""WITH {PATH_ROWS_CTE},
targets AS (
    SELECT *, list(y) OVER (PARTITION BY {_PATH_COLUMNS} ORDER BY pos
                            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS by_time,
              list(y) OVER (PARTITION BY {_PATH_COLUMNS}, hour({TEST_TIMESTAMP}) ORDER BY pos
                            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS by_hour
    FROM path_rows QUALIFY len(by_hour) = 10),
errors AS (
    SELECT {_PATH_COLUMNS}, count(*) AS n_targets, avg(abs({smooth_model_sql("by_time")} - y)) AS mae_by_time,
           avg(abs({smooth_model_sql("by_hour")} - y)) AS mae_by_hour
    FROM targets GROUP BY ALL)
SELECT *, IF(mae_by_hour < mae_by_time - 1, 'byHour', 'byTime') AS better FROM errors"""
