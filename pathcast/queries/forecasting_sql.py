"""DuckDB reference SQL for the forecasting queries.

The ``ets`` model cannot be fitted in SQL, so its forecasts are null here unless all values in the
window are equal.
"""

from pathcast.queries.ingest_sql import NODE_LOOKUP_CTE, INGESTED_TESTS, LAST_NODE_ID
from pathcast.queries.snapshot_sql import CYCLES_CTE, series_ctes, smooth_model_sql

_SERIES = "set_id, src_id, dst_id, block"

_FORECAST_BY_MODEL = f"""CASE model_name
    WHEN 'smooth' THEN {smooth_model_sql("w")}
    WHEN 'mean' THEN list_avg(w)
    WHEN 'median' THEN list_median(w)
    WHEN 'drift' THEN greatest(w[-1] + (w[-1] - w[1]) / greatest(len(w) - 1, 1), 0)
    WHEN 'ets' THEN IF(list_min(w) = list_max(w), w[1], NULL) END"""


def _forecast_ctes(origins: str) -> str:
    """Build the CTEs for ``made``, which has four forecasts per series key and ``pos`` in ``origins``."""
    return f"""{CYCLES_CTE},
    made AS (
        SELECT d.*, seq, o.measurement_id AS origin_id, o.unix_time AS origin_time,
               o.last_ten[-(11 - seq):] AS w, {smooth_model_sql("w")} AS fcast, t.measurement_id,
               t.unix_time AS matched_time, t.y AS matched_measure,
               t.measurement_id IS NULL AS is_new,
               IF(t.measurement_id IS NULL, o.unix_time, NULL) AS last_time
        FROM {origins} d JOIN series_rows o USING ({_SERIES}, pos) CROSS JOIN cycles
        LEFT JOIN series_rows t
          ON t.set_id = d.set_id AND t.src_id = d.src_id AND t.dst_id = d.dst_id
         AND t.block = d.block AND t.pos = d.pos + seq)"""


CATCHUP_STEP = f"""WITH {series_ctes()}, {_forecast_ctes("due")}
SELECT {_SERIES}, seq, origin_id, fcast, measurement_id, is_new, last_time FROM made"""

DEFAULT_STEP = f"{CATCHUP_STEP} WHERE phase <> 'catchup'"

FORECASTS_AFTER_IDLE_CATCHUP = f"""WITH {series_ctes()},
idle AS (FROM due WHERE phase = 'catchup'), {_forecast_ctes("idle")}
SELECT forecast_id AS kept_id, {_SERIES}, seq, fcast, last_time, is_new,
       CAST(NULL AS BIGINT) AS matched_id
FROM forecasts LEFT JOIN idle USING ({_SERIES}) WHERE NOT is_new OR phase IS NULL
UNION ALL
SELECT NULL, {_SERIES}, seq, fcast, last_time, is_new, measurement_id FROM made"""

DRAINED_BACKLOG = f"""WITH {series_ctes()},
runs AS (SELECT {_SERIES}, pos AS first, unnest(range(pos, greatest(n_rows, pos + 1), 4)) AS later
         FROM due),
origins AS (SELECT {_SERIES}, later AS pos, (later - first) // 4 + 1 AS run_no FROM runs),
{_forecast_ctes("origins")}
SELECT {_SERIES}, run_no, seq, origin_id, fcast, measurement_id FROM made"""

RESTARTED_SERIES = f"""WITH {series_ctes()},
replaced AS (SELECT {_SERIES}, count(*) AS n_pending FROM forecasts WHERE is_new GROUP BY ALL),
overlong AS (
    SELECT {_SERIES}, n_rows - 1 AS pos, n_rows - coalesce(frontier, 10) - 1 AS n_skipped,
           coalesce(n_pending, 0) AS n_replaced
    FROM states LEFT JOIN replaced USING ({_SERIES}) WHERE n_skipped >= 24),
{_forecast_ctes("overlong")}
SELECT {_SERIES}, seq, origin_id, fcast, measurement_id, is_new, n_skipped, n_replaced FROM made"""

_LINKS_AFTER_CATCHUP_STEP = f"""WITH {series_ctes()}, {_forecast_ctes("due")}
SELECT set_id, measurement_id
FROM forecast_map JOIN forecasts USING (forecast_id) LEFT JOIN due USING ({_SERIES})
WHERE NOT is_new OR phase IS NULL
UNION ALL
SELECT set_id, measurement_id FROM made WHERE NOT is_new"""

SECOND_CATCHUP_STEP = f"""WITH later_links AS ({_LINKS_AFTER_CATCHUP_STEP}),
processed AS (SELECT * REPLACE (false AS is_new) FROM measurements),
{series_ctes("processed", "later_links")}, {_forecast_ctes("due")}
SELECT {_SERIES}, seq, origin_id, fcast, measurement_id, is_new, last_time FROM made"""

ENABLED_SET_FORECASTS = f"""WITH {series_ctes()}, {_forecast_ctes("due")}
SELECT {_SERIES}, seq, model_name, origin_id, {_FORECAST_BY_MODEL} AS fcast, measurement_id
FROM made JOIN sets USING (set_id) WHERE enabled"""

FORECASTS_AFTER_INGEST = f"""WITH ingested AS ({INGESTED_TESTS}), {NODE_LOOKUP_CTE},
seen AS (SELECT DISTINCT archive_id, unnest([src_ip, dst_ip]) AS node_ip FROM ingested),
new_nodes AS MATERIALIZED (
    SELECT *, {LAST_NODE_ID} + row_number() OVER () AS node_id
    FROM seen ANTI JOIN book USING (archive_id, node_ip)),
full_book AS (FROM book UNION ALL BY NAME FROM new_nodes),
all_nodes AS (FROM nodes UNION ALL BY NAME FROM new_nodes),
enlarged AS (
    FROM measurements
    UNION ALL BY NAME
    SELECT measurement_id, i.archive_id, unix_time, a.node_id AS src_id, b.node_id AS dst_id,
           measure, true AS is_new
    FROM ingested i
    JOIN full_book a ON (a.archive_id, a.node_ip) = (i.archive_id, src_ip)
    JOIN full_book b ON (b.archive_id, b.node_ip) = (i.archive_id, dst_ip)),
{series_ctes("enlarged")}, {_forecast_ctes("due")}
SELECT set_id, a.node_ip AS src_ip, b.node_ip AS dst_ip, block, seq, origin_time,
       {_FORECAST_BY_MODEL} AS fcast, matched_time, matched_measure
FROM made JOIN sets USING (set_id)
JOIN all_nodes a ON (a.archive_id, a.node_id) = (sets.archive_id, src_id)
JOIN all_nodes b ON (b.archive_id, b.node_id) = (sets.archive_id, dst_id)
WHERE enabled"""

PENDING_MATCHES = f"""WITH {series_ctes()},
pending AS (FROM forecasts WHERE is_new),
seconds AS (SELECT {_SERIES}, unix_time, min(pos) AS pos FROM series_rows GROUP BY ALL),
awaited AS (
    SELECT p.*, IF(seq > 0, s.pos + seq - 1, NULL) AS pos
    FROM pending p ASOF LEFT JOIN seconds s
      ON s.set_id = p.set_id AND s.src_id = p.src_id AND s.dst_id = p.dst_id
     AND s.block = p.block AND p.last_time < s.unix_time)
SELECT forecast_id, set_id, seq, last_time AS origin_time, measurement_id, y AS actual,
       measurement_id IS NULL AS is_new, IF(measurement_id IS NULL, last_time, NULL) AS last_time
FROM awaited LEFT JOIN series_rows USING ({_SERIES}, pos)"""

PLUG_IN_FORECASTS = f"""WITH {series_ctes()},
newest AS (SELECT {_SERIES}, n_rows AS pos FROM states WHERE n_rows >= 10), {_forecast_ctes("newest")}
SELECT {_SERIES}, seq, model_name, origin_time AS last_time, {_FORECAST_BY_MODEL} AS fcast,
       model_name NOT IN ('smooth', 'mean', 'median', 'drift') AS failed
FROM made JOIN sets USING (set_id) WHERE model_name <> 'ets'"""

PLUG_IN_HORIZONS = f"""WITH {series_ctes()},
newest AS (SELECT {_SERIES}, n_rows AS pos FROM states WHERE n_rows >= 10), {_forecast_ctes("newest")},
steps AS (
    SELECT {_SERIES}, seq, h::INTEGER AS h, model_name, origin_time AS last_time, w, len(w) AS n,
           (w[-1] - w[1]) / (n - 1) AS slope,
           CASE model_name WHEN 'mean' THEN list_avg(w) WHEN 'median' THEN list_median(w)
                           WHEN 'smooth' THEN fcast WHEN 'drift' THEN w[-1] + h * slope END AS point
    FROM made JOIN sets USING (set_id), range(1, 11) AS horizons(h) WHERE model_name <> 'ets'),
spreads AS (
    SELECT *, sqrt(CASE model_name
        WHEN 'smooth' THEN list_sum([(w[i + 1] - {smooth_model_sql("w[:i]")}) ** 2 FOR i IN range(1, n)])
                           / (n - 1) * (1 + (h - 1) / 4)
        WHEN 'drift' THEN list_sum([(w[i + 1] - w[i] - slope) ** 2 FOR i IN range(1, n)])
                          / (n - 2) * h * (1 + h / (n - 1))
        ELSE list_sum([(x - point) ** 2 FOR x IN w]) / (n - 1) * (1 + 1 / n) END) AS sd
    FROM steps)
SELECT {_SERIES}, seq, h, model_name, last_time, point AS fcast, point - 1.281552 * sd AS lo80,
       point + 1.281552 * sd AS hi80, point - 1.959964 * sd AS lo95, point + 1.959964 * sd AS hi95,
       point IS NULL AS failed
FROM spreads"""
