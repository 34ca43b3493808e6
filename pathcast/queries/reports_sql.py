"""DuckDB reference SQL for the report queries."""

from pathcast.queries.snapshot_sql import (
    AGE,
    BLOCK,
    INDEX,
    TEST_TIMESTAMP,
    NOW,
    PATH_ROWS_CTE,
    SETS_CTE,
    current_forecast_ctes,
    main_set_sql,
    smooth_model_sql,
)

_PATH = "set_id, src_id, dst_id"
_SERIES = f"{_PATH}, block"


def _report_ctes(key: str, group_expr: str, tie_break: str = "grp, unix_time") -> str:
    """Build the CTEs for ``report``, which has one row per ``key``, numbered within each set."""
    return f"""{SETS_CTE}, {current_forecast_ctes(key)},
    entries AS (
        SELECT shown.*, a.node_name AS source, b.node_name AS destination, {INDEX} AS idx,
               {AGE} AS wrt, CAST({group_expr} AS INTEGER) AS grp
        FROM shown JOIN nodes a ON a.node_id = src_id JOIN nodes b ON b.node_id = dst_id
        WHERE unix_time IS NOT NULL),
    report AS (
        SELECT *, row_number() OVER (
            PARTITION BY set_id ORDER BY lower(source) NULLS FIRST, lower(destination) NULLS FIRST,
                                         {tie_break}, {key}) AS line_no
        FROM entries)"""


_REPORT_COLUMNS = "src_id, dst_id, source, destination, idx, wrt, grp, line_no"

CHRONOLOGICAL_REPORT = f"""WITH {_report_ctes(_PATH, "0", tie_break="src_id, dst_id")}
SELECT {_REPORT_COLUMNS} FROM report SEMI JOIN {main_set_sql("byTime")} USING (set_id)"""

HOURLY_REPORT = f"""WITH {_report_ctes(_SERIES, f"hour({TEST_TIMESTAMP})")}
SELECT block, {_REPORT_COLUMNS} FROM report SEMI JOIN {main_set_sql("byHour")} USING (set_id)"""

HOURLY_REPORT_PER_PATH = f"""WITH {_report_ctes(_PATH, f"hour({TEST_TIMESTAMP})")}
SELECT {_REPORT_COLUMNS} FROM report SEMI JOIN {main_set_sql("byHour")} USING (set_id)"""

CSV_LINES = f"""WITH {_report_ctes(_SERIES, "block")}
SELECT set_id, line_no, concat(source, ',', destination, ',', idx, ',', wrt, ',', grp) AS line_text
FROM report"""

JSON_ELEMENTS = f"""WITH {_report_ctes(_SERIES, "block")}
SELECT set_id, line_no AS pos,
       'Forecast indexes - Archive: ' || archive_name || ' - Grouping: ' || group_name AS title,
       CAST(json_object('src', source, 'dst', destination, 'idx', idx, 'wrt', wrt, 'grp', grp)
            AS VARCHAR) AS row_json,
       source AS src, destination AS dst, idx, wrt, grp
FROM report JOIN sets USING (set_id)"""

REPORT_FROM_MEASUREMENTS = f"""WITH {PATH_ROWS_CTE},
origins AS (
    SELECT archive_id, src_id, dst_id, CAST(least(n - pos + 1, 4) AS INTEGER) AS seq,
           {smooth_model_sql("last_ten[seq:]")} AS fcast
    FROM path_rows WHERE pos >= 10 AND pos % 4 = 2 AND n - pos BETWEEN 1 AND 4)
SELECT o.archive_id, src_id, dst_id, a.node_name AS source, b.node_name AS destination, seq,
       {INDEX} AS idx, {AGE} AS wrt
FROM origins o JOIN (FROM path_rows WHERE pos = n) USING (archive_id, src_id, dst_id)
JOIN nodes a ON a.node_id = src_id JOIN nodes b ON b.node_id = dst_id"""

RANKED_CANDIDATES = f"""WITH {SETS_CTE}, {current_forecast_ctes(_SERIES)},
present AS (SELECT *, {BLOCK} AS block FROM sets, (SELECT {NOW}::BIGINT AS unix_time) WHERE enabled)
SELECT archive_id, src_id, dst_id, set_id, forecast_id, {INDEX} AS idx,
       count(*) OVER (PARTITION BY archive_id, src_id, dst_id) AS n_offers
FROM shown JOIN present USING (set_id, block) WHERE fcast IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY archive_id, src_id, dst_id
                           ORDER BY ranking DESC, set_id) = 1"""

BEST_SOURCES = f"""WITH {SETS_CTE}, {current_forecast_ctes(_PATH)},
offers AS (
    SELECT dst_id, src_id, {INDEX} AS idx, {NOW} - unix_time AS age_seconds
    FROM shown SEMI JOIN {main_set_sql("byTime")} USING (set_id)
    WHERE fcast IS NOT NULL AND unix_time IS NOT NULL)
SELECT dst_id,
       CAST(row_number() OVER (PARTITION BY dst_id ORDER BY idx DESC, age_seconds, src_id)
            AS INTEGER) AS place,
       src_id, idx, age_seconds, count(*) OVER (PARTITION BY dst_id) AS n_sources
FROM offers QUALIFY place <= 3"""

BEST_HOURS = f"""WITH {SETS_CTE}, {current_forecast_ctes(_SERIES)}
SELECT {_PATH}, count(*) AS n_hours, first(block ORDER BY fcast DESC, block) AS best_hour,
       max(fcast) AS best_fcast, first(block ORDER BY fcast, block) AS worst_hour,
       min(fcast) AS worst_fcast
FROM shown JOIN sets USING (set_id) WHERE group_name = 'byHour' AND fcast IS NOT NULL
GROUP BY ALL HAVING n_hours >= 2"""

BEST_RELAYS = f"""WITH {current_forecast_ctes(_SERIES)},
legs AS (
    SELECT {_SERIES}, fcast FROM shown
    WHERE fcast IS NOT NULL AND src_id <> dst_id
      AND src_id IN (SELECT node_id FROM nodes) AND dst_id IN (SELECT node_id FROM nodes))
SELECT set_id, d.src_id, d.dst_id, block, d.fcast AS direct_fcast, a.dst_id AS relay_id,
       least(a.fcast, b.fcast) AS relay_fcast, count(*) OVER leg AS n_relays,
       relay_fcast > direct_fcast AS faster
FROM legs d JOIN legs a USING (set_id, block) JOIN legs b USING (set_id, block)
WHERE a.src_id = d.src_id AND b.src_id = a.dst_id AND b.dst_id = d.dst_id
WINDOW leg AS (PARTITION BY set_id, d.src_id, d.dst_id, block)
QUALIFY row_number() OVER (leg ORDER BY relay_fcast DESC, relay_id) = 1"""
