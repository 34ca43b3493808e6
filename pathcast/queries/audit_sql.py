"""DuckDB reference SQL for the audit queries."""

from pathcast.queries.snapshot_sql import (
    BLOCK,
    NOW,
    PAIRS_CTE,
    PATH_ROWS_CTE,
    SETS_CTE,
    current_forecast_ctes,
    main_set_sql,
    series_ctes,
)

_PATH_COLUMNS = "archive_id, src_id, dst_id"

STORE_FAULTS = f"""WITH {PAIRS_CTE},
faults(forecast_id, fault) AS (
    SELECT forecast_id, 'missing_forecast' FROM forecast_map ANTI JOIN forecasts USING (forecast_id)
    UNION
    SELECT forecast_id, 'missing_measurement'
    FROM forecast_map SEMI JOIN forecasts USING (forecast_id)
    ANTI JOIN measurements USING (measurement_id)
    UNION
    SELECT forecast_id, 'settled_unmatched' FROM forecasts ANTI JOIN pairs USING (forecast_id)
    WHERE NOT is_new
    UNION
    SELECT forecast_id, 'pending_matched' FROM pairs WHERE is_new
    UNION
    SELECT forecast_id, 'many_measurements' FROM pairs GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT forecast_id, 'shared_measurement' FROM pairs
    QUALIFY count(*) OVER (PARTITION BY set_id, measurement_id) > 1
    UNION
    SELECT forecast_id, 'unknown_node' FROM forecasts
    WHERE src_id NOT IN (SELECT node_id FROM nodes) OR dst_id NOT IN (SELECT node_id FROM nodes))
SELECT forecast_id, fault, set_id FROM faults LEFT JOIN forecasts USING (forecast_id)"""

FOLDED_FORECASTS = f"""WITH {series_ctes()}, {PAIRS_CTE},
matches AS (SELECT forecast_id, last(measurement_id ORDER BY unix_time, measurement_id) AS match_id
            FROM pairs GROUP BY ALL)
SELECT forecast_id, f.set_id, f.src_id, f.dst_id, f.block, seq, fcast, match_id AS measurement_id,
       match_id IS NULL AS is_new, coalesce(last_time, origin.unix_time) AS origin_time
FROM forecasts f LEFT JOIN matches USING (forecast_id)
LEFT JOIN series_rows own ON own.set_id = f.set_id AND own.measurement_id = match_id
LEFT JOIN series_rows origin
  ON origin.set_id = own.set_id AND origin.src_id = own.src_id AND origin.dst_id = own.dst_id
 AND origin.block = own.block AND origin.pos = own.pos - seq
WHERE f.is_new OR match_id IS NOT NULL"""

UNREPORTED_PATHS = f"""WITH {SETS_CTE}, {current_forecast_ctes("set_id, src_id, dst_id")},
measured AS (SELECT set_id, src_id, dst_id, count(*) AS n_rows, max(unix_time) AS newest_time
             FROM measurements JOIN {main_set_sql("byTime")} USING (archive_id) GROUP BY ALL),
classed AS (
    SELECT src_id, dst_id,
           CASE WHEN src_id NOT IN (SELECT node_id FROM nodes)
                  OR dst_id NOT IN (SELECT node_id FROM nodes) THEN 'unknown_node'
                WHEN forecast_id IS NULL AND n_rows < 10 THEN 'too_short'
                WHEN forecast_id IS NULL THEN 'never_forecast'
                WHEN unix_time IS NULL THEN 'undated'
                WHEN {NOW} - unix_time > 72 * 3600 THEN 'stale' END AS reason,
           n_rows, newest_time, unix_time AS dated_time
    FROM measured LEFT JOIN shown USING (set_id, src_id, dst_id))
SELECT * FROM classed WHERE reason IS NOT NULL"""

MONITOR_SPREADS = f"""WITH ties AS (
    SELECT {_PATH_COLUMNS}, unix_time, count(*) AS n, list(DISTINCT mon_id) AS monitors,
           max(coalesce(measure, 0)) AS high, min(coalesce(measure, 0)) AS low,
           IF(high = 0, 0, (high - low) / high) AS spread
    FROM measurements GROUP BY {_PATH_COLUMNS}, unix_time HAVING len(monitors) > 1)
SELECT {_PATH_COLUMNS}, count(*) AS n_ties, sum(n)::BIGINT AS n_tied_rows,
       list_unique(flatten(list(monitors)))::BIGINT AS n_monitors, avg(spread) AS mean_spread,
       max(spread) AS max_spread
FROM ties GROUP BY ALL"""

SCHEDULE_GAPS = f"""WITH steps AS (
    SELECT {_PATH_COLUMNS}, lag(unix_time) OVER (PARTITION BY {_PATH_COLUMNS} ORDER BY unix_time) AS gap_start,
           unix_time AS gap_end, gap_end - gap_start AS gap_seconds
    FROM (SELECT DISTINCT {_PATH_COLUMNS}, unix_time FROM measurements) QUALIFY gap_start IS NOT NULL),
usual AS (
    SELECT {_PATH_COLUMNS}, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM steps GROUP BY ALL)
SELECT * FROM steps JOIN usual USING ({_PATH_COLUMNS}) WHERE gap_seconds > 3 * usual_seconds"""

EXPIRY_OUTCOMES = f"""WITH {series_ctes()},
linked AS (SELECT forecast_id, max(unix_time) AS matched_time, count(*) AS n_links
           FROM forecast_map LEFT JOIN measurements USING (measurement_id) GROUP BY ALL),
newest AS (SELECT max(forecast_id) FROM forecasts WHERE NOT is_new
           GROUP BY set_id, src_id, dst_id, block),
holding AS (SELECT forecast_id FROM forecast_map JOIN forecasts f USING (forecast_id)
            JOIN states s ON s.set_id = f.set_id AND frontier_id = measurement_id),
usable AS (SELECT set_id FROM sets, (SELECT 0::BIGINT AS unix_time) WHERE {BLOCK} IS NOT NULL),
judged AS (
    SELECT forecast_id, set_id, matched_time, coalesce(n_links, 0) AS n_links,
           CASE WHEN is_new THEN 'pending' WHEN matched_time IS NULL THEN 'undated'
                WHEN matched_time >= {NOW} - 7 * 86400 THEN 'recent'
                WHEN forecast_id IN (FROM newest) THEN 'newest'
                WHEN set_id NOT IN (FROM usable) THEN 'unchecked'
                WHEN forecast_id IN (FROM holding) THEN 'frontier' ELSE 'expired' END AS outcome
    FROM forecasts LEFT JOIN linked USING (forecast_id))
SELECT forecast_id, set_id, matched_time, outcome,
       IF(outcome = 'expired', n_links, 0) AS links_removed, n_links - links_removed AS links_left
FROM judged"""


def _union_strays_sql(table: str, id_column: str) -> str:
    return f"(FROM {table} UNION ALL BY NAME FROM stray_{table} ANTI JOIN {table} USING ({id_column}))"


def _survivor_id_sql(column: str) -> str:
    return f"coalesce((SELECT survivor FROM merged_nodes WHERE node_id = {column}), {column})"


NODE_MERGE_CHANGES = f"""WITH merged_nodes AS (
    SELECT node_id,
           min(node_id) OVER (PARTITION BY archive_id, lower(trim(node_ip, ' '))) AS survivor
    FROM {_union_strays_sql("nodes", "node_id")}),
tests AS (SELECT *, {_survivor_id_sql("mon_id")} AS mon, {_survivor_id_sql("src_id")} AS src, {_survivor_id_sql("dst_id")} AS dst
          FROM {_union_strays_sql("measurements", "measurement_id")}),
merged_tests AS (
    SELECT *, min(measurement_id) OVER (PARTITION BY archive_id, unix_time, mon, src, dst, mkey)
              AS survivor
    FROM tests),
moved_forecasts AS (SELECT *, {_survivor_id_sql("src_id")} AS src, {_survivor_id_sql("dst_id")} AS dst
                    FROM {_union_strays_sql("forecasts", "forecast_id")}),
links AS (SELECT map_id, forecast_id, measurement_id, coalesce(survivor, measurement_id) AS linked
          FROM {_union_strays_sql("forecast_map", "map_id")}
          LEFT JOIN merged_tests USING (measurement_id)),
merged(kind, row_id, survivor, changed, mon, src, dst, linked) AS (
    SELECT 'node', node_id, survivor, false, NULL, NULL, NULL, NULL FROM merged_nodes
    UNION ALL
    SELECT 'measurement', measurement_id, survivor, (mon, src, dst) <> (mon_id, src_id, dst_id),
           mon, src, dst, NULL FROM merged_tests
    UNION ALL
    SELECT 'forecast', forecast_id, forecast_id, (src, dst) <> (src_id, dst_id),
           NULL, src, dst, NULL FROM moved_forecasts
    UNION ALL
    SELECT 'link', map_id, min(map_id) OVER (PARTITION BY linked, forecast_id),
           linked <> measurement_id, NULL, NULL, NULL, linked FROM links)
SELECT kind, row_id, nullif(survivor, row_id) AS merged_into,
       IF(survivor = row_id, mon, NULL) AS mon_id, IF(survivor = row_id, src, NULL) AS src_id,
       IF(survivor = row_id, dst, NULL) AS dst_id, IF(survivor = row_id, linked, NULL) AS linked_id
FROM merged WHERE changed OR survivor <> row_id"""

LEVEL_SHIFTS = f"""WITH {PATH_ROWS_CTE},
cuts AS (
    SELECT archive_id, src_id, dst_id, measurement_id AS shift_id, unix_time AS shift_time,
           pos - 1 AS n_before, n - pos + 1 AS n_after,
           avg(y) OVER (path ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS mean_before,
           avg(y) OVER (path ORDER BY pos DESC) AS mean_after,
           var_pop(y) OVER path * n AS squares, min(y) OVER path < max(y) OVER path AS varies
    FROM path_rows WINDOW path AS (PARTITION BY archive_id, src_id, dst_id)),
gains AS (
    SELECT * EXCLUDE (squares, varies),
           (mean_after - mean_before) ** 2 * n_before * n_after / (n_before + n_after) / squares
               AS explained
    FROM cuts WHERE varies AND least(n_before, n_after) >= 10
    QUALIFY explained >= max(explained) OVER (PARTITION BY archive_id, src_id, dst_id) * (1 - 1e-9))
FROM gains QUALIFY n_before = min(n_before) OVER (PARTITION BY archive_id, src_id, dst_id)"""
