"""DuckDB reference SQL for the expected results of the series queries."""

from pathcast.queries.audit_sql import EXPIRY_OUTCOMES
from pathcast.queries.forecasting_sql import DRAINED_BACKLOG, PENDING_MATCHES
from pathcast.queries.snapshot_sql import BLOCK, TEST_TIMESTAMP, series_ctes

_SERIES = "set_id, src_id, dst_id, block"

SERIES_STATES = f"""WITH {series_ctes()}
SELECT {_SERIES}, n_rows, n_new, n_unmatched, frontier_id, frontier_time,
       n_rows - frontier AS backlog,
       CASE WHEN n_rows < 10 THEN 'short' WHEN n_rows = 10 AND n_new > 0 THEN 'ready'
            WHEN n_rows = 10 THEN 'parked' WHEN frontier IS NULL THEN 'missed'
            WHEN n_new > 0 THEN 'live' WHEN frontier < n_rows THEN 'behind'
            ELSE 'current' END AS series_state
FROM states"""

_FRONTIERS = f"""
SELECT {_SERIES}, frontier_id, frontier_time, n_rows - n_unmatched AS n_matched
FROM states WHERE frontier IS NOT NULL"""

SERIES_FRONTIERS = f"WITH {series_ctes()} {_FRONTIERS}"

FRONTIERS_AFTER_MATCHING = f"""WITH later_links AS (
    SELECT set_id, measurement_id FROM forecast_map JOIN forecasts USING (forecast_id)
    UNION ALL SELECT set_id, measurement_id FROM ({PENDING_MATCHES}) WHERE NOT is_new),
{series_ctes(links="later_links")} {_FRONTIERS}"""

FRONTIERS_AFTER_EXPIRY = f"""WITH later_links AS (
    FROM forecast_map JOIN ({EXPIRY_OUTCOMES}) USING (forecast_id) WHERE outcome <> 'expired'),
{series_ctes(links="later_links")} {_FRONTIERS}"""

RUN_PREVIEW = f"""WITH {series_ctes()},
modes(run_mode, fresh, idle) AS (
    VALUES ('default', true, false), ('catchup', true, true), ('catchuponly', false, true)),
usable AS (SELECT set_id FROM sets, (SELECT 0::BIGINT AS unix_time) WHERE {BLOCK} IS NOT NULL)
SELECT set_id, run_mode, count(n_rows) AS n_series,
       count(*) FILTER (fresh AND phase = 'latest') AS n_continued,
       count(*) FILTER (fresh AND phase IN ('first', 'missed')) AS n_started,
       count(*) FILTER (fresh AND phase = 'missed') AS n_first_matched,
       count(*) FILTER (idle AND phase = 'catchup') AS n_caught_up
FROM usable CROSS JOIN modes LEFT JOIN phased USING (set_id) GROUP BY ALL"""

BACKLOG_PROJECTION = f"""WITH {series_ctes()},
matches AS (FROM ({DRAINED_BACKLOG}) WHERE measurement_id IS NOT NULL)
SELECT set_id, count(*) FILTER (run_no = 1 AND seq = 1) AS n_series_behind,
       count(measurement_id) AS n_waiting, count(*) FILTER (run_no = 1) AS n_in_next_run,
       coalesce(max(run_no), 0) AS runs_needed
FROM (SELECT DISTINCT set_id FROM states) LEFT JOIN matches USING (set_id) GROUP BY ALL"""

DUE_HISTORIES = f"""WITH {series_ctes()}
SELECT {_SERIES}, phase, measurement_id AS origin_id, unix_time AS last_time,
       last_ten_times AS history_times, last_ten AS history_values,
       [last_ten, last_ten[2:], last_ten[3:], last_ten[4:]] AS cycle_windows
FROM due JOIN series_rows USING ({_SERIES}, pos)"""

UNMATCHED_ROWS = f"""WITH {series_ctes()}
SELECT set_id, measurement_id, src_id, dst_id, block, pos,
       CASE WHEN pos <= 10 THEN 'warm_up' WHEN pos < frontier THEN 'passed'
            ELSE 'waiting' END AS reason
FROM series_rows JOIN states USING ({_SERIES}) WHERE NOT linked"""

LATE_ROWS = f"""WITH {series_ctes()}
SELECT set_id, measurement_id, src_id, dst_id, block, frontier_time,
       frontier_time - unix_time AS seconds_late, pos > frontier - 10 AS in_next_history
FROM series_rows JOIN states USING ({_SERIES}) WHERE is_new AND unix_time < frontier_time"""

LOCAL_CALENDAR_FIELDS = f"""WITH local AS (
    SELECT measurement_id, {TEST_TIMESTAMP} AS utc,
           timezone('America/Chicago', to_timestamp(unix_time)) AS clock
    FROM measurements)
SELECT measurement_id, minute(clock)::INTEGER AS minute_of_hour,
       hour(clock)::INTEGER AS hour_of_day, day(clock)::INTEGER AS day_of_month,
       (month(clock) - 1)::INTEGER AS month_index,
       (year(clock) - 1900)::INTEGER AS years_since_1900, dayofweek(clock)::INTEGER AS day_of_week,
       (dayofyear(clock) - 1)::INTEGER AS day_of_year,
       (utc - clock = INTERVAL 5 HOUR)::INTEGER AS is_dst
FROM local"""

SERIES_BY_GROUP = f"""WITH blocked AS (
    SELECT *, {BLOCK} AS block FROM measurements CROSS JOIN groups_registry)
SELECT group_id, archive_id, src_id, dst_id, block,
       concat_ws(':', src_id, dst_id, block) AS series_label, count(*) AS n_rows,
       min(unix_time) AS first_time, max(unix_time) AS last_time,
       avg(coalesce(measure, 0)) AS mean_measure,
       CASE sign(count(*) - 10) WHEN -1 THEN 'below' WHEN 0 THEN 'at' ELSE 'above' END AS size_class
FROM blocked WHERE block IS NOT NULL GROUP BY ALL"""

CLAUSE_AGREEMENT = f"""WITH compared AS (
    SELECT group_id, unix_time, {BLOCK} AS block,
           CASE time_block WHEN 0 THEN 0 WHEN 1 THEN minute({TEST_TIMESTAMP}) WHEN 2 THEN hour({TEST_TIMESTAMP})
                WHEN 3 THEN day({TEST_TIMESTAMP}) WHEN 4 THEN month({TEST_TIMESTAMP}) - 1
                WHEN 5 THEN year({TEST_TIMESTAMP}) - 1900 WHEN 6 THEN dayofweek({TEST_TIMESTAMP})
                WHEN 7 THEN dayofyear({TEST_TIMESTAMP}) - 1 WHEN 8 THEN 0 END AS field,
           NOT coalesce(block = field, false) AS disagrees
    FROM measurements CROSS JOIN groups_registry),
tried AS (SELECT group_id, {BLOCK} IS NOT NULL AS usable
          FROM groups_registry, (SELECT 0::BIGINT AS unix_time))
SELECT group_id, usable, count(unix_time) AS n_rows, count(DISTINCT block) AS n_blocks,
       count(*) FILTER (disagrees) AS n_disagree,
       min(unix_time) FILTER (disagrees) AS first_disagree_time
FROM tried LEFT JOIN compared USING (group_id) GROUP BY ALL"""
