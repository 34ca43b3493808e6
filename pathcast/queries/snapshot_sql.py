"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The statements read the snapshot's tables as views of the same names. They favour simplicity
over scalability, so that they provide an independent check of the Spark jobs.
"""

NOW = 1_711_929_600

TEST_TIMESTAMP = "make_timestamp(unix_time * 1000000)"

# DuckDB cannot evaluate a clause stored in a table, so the common clauses are hard-coded.
BLOCK = f"""CAST(CASE clause
    WHEN '0' THEN 0
    WHEN 'HOUR(FROM_UNIXTIME(unix_time))' THEN hour({TEST_TIMESTAMP})
    WHEN 'HOUR(FROM_UNIXTIME(unix_time)) DIV 8' THEN hour({TEST_TIMESTAMP}) // 8
    WHEN 'DAYOFWEEK(FROM_UNIXTIME(unix_time))-1' THEN dayofweek({TEST_TIMESTAMP})
    WHEN 'DAYOFMONTH(FROM_UNIXTIME(unix_time))' THEN day({TEST_TIMESTAMP}) END AS INTEGER)"""

INDEX = "CAST(round_even(fcast / 1e6, 0) AS BIGINT)"
AGE = f"printf('%.1f', (({NOW} - unix_time + 180) // 360) / 10)"


def smooth_model_sql(list_expr: str) -> str:
    """Return SQL that applies the ``smooth`` model (exponential smoothing) to a list."""
    return f"list_reduce({list_expr}, lambda level, y: level + 0.5 * (y - level))"


SETS_CTE = """sets AS (
    SELECT m.*, g.clause, g.group_name, a.archive_name, own.status_name,
           own.status_name = 'Enabled' AND of_archive.status_name = 'Enabled' AS enabled
    FROM models_registry m
    JOIN groups_registry g USING (group_id)
    JOIN archives_registry a USING (archive_id)
    JOIN statuses own ON own.status_id = m.status_id
    JOIN statuses of_archive ON of_archive.status_id = a.status_id)"""

PATH_ROWS_CTE = """path_rows AS (
    SELECT archive_id, src_id, dst_id, unix_time, measurement_id, coalesce(measure, 0) AS y,
           row_number() OVER in_order AS pos, count(*) OVER whole AS n,
           list(coalesce(measure, 0)) OVER (in_order ROWS 9 PRECEDING) AS last_ten
    FROM measurements
    WINDOW whole AS (PARTITION BY archive_id, src_id, dst_id),
           in_order AS (PARTITION BY archive_id, src_id, dst_id
                        ORDER BY unix_time, measurement_id))"""

CYCLES_CTE = "cycles AS (SELECT CAST(range AS INTEGER) AS seq FROM range(1, 5))"

PAIRS_CTE = """pairs AS (
    SELECT f.*, measurement_id, unix_time, coalesce(measure, 0) AS actual,
           fcast - coalesce(measure, 0) AS miss
    FROM forecast_map JOIN forecasts f USING (forecast_id)
    JOIN measurements USING (measurement_id))"""


def series_ctes(
    source_table: str = "measurements",
    links: str = "forecast_map JOIN forecasts USING (forecast_id)",
) -> str:
    """Build the ``series_rows``, ``states`` and ``due`` CTEs for all sets over ``source_table``."""
    return f"""{SETS_CTE},
    links AS (SELECT DISTINCT set_id, measurement_id, true AS linked FROM {links}),
    blocked AS (
        SELECT set_id, src_id, dst_id, {BLOCK} AS block, unix_time, measurement_id, is_new,
               coalesce(measure, 0) AS y, coalesce(linked, false) AS linked
        FROM {source_table} JOIN sets USING (archive_id) LEFT JOIN links USING (set_id, measurement_id)),
    series_rows AS (
        SELECT *, row_number() OVER in_order AS pos,
               list(y) OVER (in_order ROWS 9 PRECEDING) AS last_ten,
               list(unix_time) OVER (in_order ROWS 9 PRECEDING) AS last_ten_times
        FROM blocked WHERE block IS NOT NULL
        WINDOW in_order AS (PARTITION BY set_id, src_id, dst_id, block
                            ORDER BY unix_time, measurement_id)),
    states AS (
        SELECT set_id, src_id, dst_id, block, count(*) AS n_rows,
               count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT linked) AS n_unmatched,
               max(pos) FILTER (linked) AS frontier,
               arg_max(measurement_id, pos) FILTER (linked) AS frontier_id,
               max(unix_time) FILTER (linked) AS frontier_time
        FROM series_rows GROUP BY ALL),
    phased AS (
        SELECT *, CASE WHEN n_rows = 10 AND n_new > 0 THEN 'first'
                       WHEN n_rows > 10 AND frontier IS NULL THEN 'missed'
                       WHEN n_rows > 10 AND n_new > 0 THEN 'latest'
                       WHEN n_rows > 10 AND frontier < n_rows THEN 'catchup' END AS phase
        FROM states),
    due AS (SELECT *, IF(phase IN ('first', 'missed'), 10, frontier) AS pos
            FROM phased WHERE phase IS NOT NULL)"""


def current_forecast_ctes(key_columns: str) -> str:
    """Build the ``shown`` CTE: the forecast to display per key and its reference time, if any."""
    return f"""candidates AS (
        SELECT {key_columns}, max(forecast_id) AS id FROM forecasts WHERE NOT is_new GROUP BY ALL
        UNION ALL
        SELECT {key_columns}, min(forecast_id) FROM forecasts WHERE is_new GROUP BY ALL),
    picks AS (SELECT {key_columns}, max(id) AS forecast_id, min(id) AS dating_id
              FROM candidates GROUP BY ALL),
    link_times AS (SELECT forecast_id AS dating_id, max(unix_time) AS unix_time
                   FROM forecast_map JOIN measurements USING (measurement_id) GROUP BY ALL),
    shown AS (SELECT picks.*, fcast, unix_time
              FROM picks JOIN forecasts USING (forecast_id)
              LEFT JOIN link_times USING (dating_id))"""


def main_set_sql(group_name: str) -> str:
    """Return a subquery that selects the main archive's ``ets`` set for a group."""
    return f"""(SELECT * FROM sets WHERE model_name = 'ets' AND archive_name = 'throughput'
                                     AND group_name = '{group_name}')"""
