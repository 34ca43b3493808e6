"""DuckDB reference SQL for the backfill queries."""

from pathcast.queries.snapshot_sql import (
    BLOCK,
    CYCLES_CTE,
    TEST_TIMESTAMP,
    PATH_ROWS_CTE,
    SETS_CTE,
    smooth_model_sql,
)

_PATH_COLUMNS = "archive_id, src_id, dst_id"


def _backfill_sql(
    relation: str, key_columns: str, order_by: str = "unix_time, id"
) -> str:
    """Build a backfill subquery; ``relation`` needs the key and sort columns, ``id`` and ``y``."""
    return f"""(WITH {CYCLES_CTE},
    numbered AS (
        SELECT *, row_number() OVER in_order AS pos, count(*) OVER (PARTITION BY {key_columns}) AS n,
               list(y) OVER (in_order ROWS 9 PRECEDING) AS ys,
               list(id) OVER (in_order ROWS 9 PRECEDING) AS ids
        FROM {relation} WINDOW in_order AS (PARTITION BY {key_columns} ORDER BY {order_by})),
    made AS (
        SELECT {key_columns}, id AS origin_id, pos AS origin_pos, seq, {smooth_model_sql("ys[seq:]")} AS fcast,
               ids[seq:] AS window_ids, pos + seq AS pos
        FROM numbered CROSS JOIN cycles
        WHERE numbered.pos >= 10 AND numbered.pos % 4 = 2 AND (numbered.pos < n OR n = 10))
    SELECT made.*, id AS matched_id, y AS actual FROM made LEFT JOIN numbered USING ({key_columns}, pos))"""


_POINTS_CTE = "points AS (SELECT *, measurement_id AS id, coalesce(measure, 0) AS y FROM measurements)"

GROUP_BACKFILL = f"""WITH {_POINTS_CTE},
grouped AS (SELECT *, 'byTime' AS group_name, 0 AS block FROM points
            UNION ALL SELECT *, 'byHour', hour({TEST_TIMESTAMP})::INTEGER FROM points)
SELECT group_name, {_PATH_COLUMNS}, block, origin_id, seq, fcast, matched_id AS measurement_id,
       matched_id IS NULL AS is_new
FROM {_backfill_sql("grouped", f"group_name, {_PATH_COLUMNS}, block")}"""

BACKFILL_CHANGES = f"""WITH {_POINTS_CTE},
earlier AS {_backfill_sql("(FROM points WHERE NOT is_new)", _PATH_COLUMNS)},
later AS {_backfill_sql("points", _PATH_COLUMNS)}
SELECT {_PATH_COLUMNS}, origin_id, seq,
       CASE WHEN earlier.fcast IS NULL THEN 'insert' WHEN later.fcast IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       later.fcast, later.matched_id AS measurement_id
FROM earlier FULL JOIN later USING ({_PATH_COLUMNS}, origin_id, seq)
WHERE earlier.window_ids IS DISTINCT FROM later.window_ids
   OR earlier.matched_id IS DISTINCT FROM later.matched_id"""

# A row is matched by the first run at or after its timestamp, but at least one run later than
# the row four positions earlier.
HOURLY_CADENCE = f"""WITH {PATH_ROWS_CTE},
timed AS (
    SELECT *, pos // 4 + max(CAST(ceil((unix_time - 2700) / 3600) AS BIGINT) - pos // 4)
                         OVER (PARTITION BY {_PATH_COLUMNS}, pos % 4 ORDER BY pos) AS run
    FROM path_rows WHERE pos > 10),
matched AS (
    SELECT measurement_id, {_PATH_COLUMNS}, run * 3600 + 2700 AS run_time,
           CAST(row_number() OVER (PARTITION BY {_PATH_COLUMNS}, run ORDER BY timed.pos) AS INTEGER) AS seq,
           timed.pos - seq AS pos
    FROM timed)
SELECT m.measurement_id, {_PATH_COLUMNS}, run_time, o.measurement_id AS origin_id, seq,
       {smooth_model_sql("last_ten[seq:]")} AS fcast
FROM matched m JOIN path_rows o USING ({_PATH_COLUMNS}, pos)"""

EVENT_BACKFILL = f"""WITH points AS (
    SELECT DISTINCT user_id, event_type, ts, event_id AS id,
           IF(isfinite(value) AND value > 0, value, 0) AS y
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, event_type, origin_pos, seq, fcast, matched_id AS event_id, actual
FROM {_backfill_sql("points", "user_id, event_type", "ts, id, y")}"""

_LOCAL_BLOCK = BLOCK.replace(
    TEST_TIMESTAMP, "timezone('America/Chicago', to_timestamp(unix_time))"
)

LOCAL_TIME_BACKFILL = f"""WITH {_POINTS_CTE}, {SETS_CTE},
grouped AS (SELECT *, {_LOCAL_BLOCK} AS block FROM points JOIN sets USING (archive_id)
            WHERE block IS NOT NULL)
SELECT set_id, src_id, dst_id, block, origin_id, seq, fcast, matched_id AS measurement_id
FROM {_backfill_sql("grouped", "set_id, src_id, dst_id, block")}"""
