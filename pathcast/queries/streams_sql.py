"""DuckDB reference SQL for the expected output of the streaming jobs after all input is read."""

from pathcast.queries.ingest_sql import (
    NODE_LOOKUP_CTE,
    ARCHIVED_CTE,
    DEDUP_KEY,
    LAST_MEASUREMENT_ID,
    LINES_CTE,
    STAGED_CTE,
)
from pathcast.queries.snapshot_sql import (
    BLOCK,
    CYCLES_CTE,
    TEST_TIMESTAMP,
    PAIRS_CTE,
    PATH_ROWS_CTE,
    series_ctes,
    smooth_model_sql,
)

_PATH = "archive_id, src_id, dst_id"

STREAMED_TESTS = f"""WITH {LINES_CTE}, {ARCHIVED_CTE}
SELECT {LAST_MEASUREMENT_ID} + row_number() OVER (ORDER BY dropped_at, line_id) AS measurement_id,
       {DEDUP_KEY}, coalesce(measure, 0) AS measure
FROM lines ANTI JOIN archived USING ({DEDUP_KEY}) WHERE accepted AND delivery = 1"""

FIRST_DELIVERIES = f"""WITH {LINES_CTE}
SELECT {DEDUP_KEY}, arg_min(line_id, delivery) AS line_id, count(*) AS n_deliveries
FROM lines WHERE accepted GROUP BY ALL"""

# The watermarked stream must emit every test with an on-time line; it may drop the others.
TEST_LATENESS = f"""WITH {LINES_CTE},
drops AS (
    SELECT dropped_at, max(max(unix_time)) OVER (
        ORDER BY dropped_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM lines WHERE accepted GROUP BY dropped_at)
SELECT {DEDUP_KEY}, bool_or(coalesce(newest_before - unix_time < 21600, true)) AS punctual
FROM lines JOIN drops USING (dropped_at) WHERE accepted GROUP BY ALL"""

# The node id assigned to a new address depends on micro-batch boundaries, so it is null here.
ADDRESS_ACTIVITY = f"""WITH {STAGED_CTE}, {NODE_LOOKUP_CTE},
sightings AS (SELECT archive_id, unix_time, unnest([mon_ip, src_ip, dst_ip]) AS node_ip,
                     unnest([1, 2, 3]) AS part
              FROM staged)
SELECT archive_id, node_ip, node_id, node_id IS NOT NULL AS known,
       count(*) FILTER (part = 1) AS n_as_monitor, count(*) FILTER (part = 2) AS n_as_source,
       count(*) FILTER (part = 3) AS n_as_destination, min(unix_time) AS first_time,
       max(unix_time) AS last_time
FROM sightings LEFT JOIN book USING (archive_id, node_ip) WHERE node_ip <> '' GROUP BY ALL"""

LATEST_HOURLY_FORECASTS = f"""WITH {CYCLES_CTE},
series AS (
    SELECT {_PATH}, hour({TEST_TIMESTAMP})::INTEGER AS block, count(*) AS n_rows,
           list(coalesce(measure, 0) ORDER BY unix_time, measurement_id)[-10:] AS last_ten,
           last(measurement_id ORDER BY unix_time, measurement_id) AS origin_id,
           max(unix_time) AS last_time
    FROM measurements GROUP BY ALL HAVING n_rows >= 10)
SELECT {_PATH}, block, seq, {smooth_model_sql("last_ten[seq:]")} AS fcast, origin_id, last_time, n_rows
FROM series CROSS JOIN cycles"""

LABELLED_ARRIVALS = f"""WITH {series_ctes()}, {STAGED_CTE}, {NODE_LOOKUP_CTE},
arrivals AS (
    SELECT staging_id, set_id, {BLOCK} AS block, unix_time, a.node_id AS src_id,
           b.node_id AS dst_id
    FROM staged s JOIN sets USING (archive_id)
    LEFT JOIN book a ON a.archive_id = s.archive_id AND a.node_ip = src_ip
    LEFT JOIN book b ON b.archive_id = s.archive_id AND b.node_ip = dst_ip
    WHERE is_new AND block IS NOT NULL)
SELECT staging_id, set_id, block, unix_time, frontier_time,
       coalesce(unix_time < frontier_time, false) AS is_late
FROM arrivals LEFT JOIN states USING (set_id, src_id, dst_id, block)"""

DAILY_ERRORS = f"""WITH {PAIRS_CTE}
SELECT set_id, CAST({TEST_TIMESTAMP} AS DATE) AS test_date, count(*) AS n_pairs, avg(abs(miss)) AS mae,
       max(abs(miss)) AS max_abs_error, count(*) FILTER (miss > 0) AS n_over
FROM pairs WHERE fcast IS NOT NULL GROUP BY ALL"""

OVERDUE_FORECASTS = f"""WITH {PATH_ROWS_CTE}
SELECT {_PATH}, measurement_id AS origin_id, unix_time AS last_time,
       unix_time + 172800 AS due_time, {smooth_model_sql("last_ten")} AS fcast
FROM path_rows WHERE pos >= 10
QUALIFY due_time < coalesce(lead(unix_time) OVER (PARTITION BY {_PATH} ORDER BY pos),
                            (SELECT max(unix_time) FROM measurements))"""
