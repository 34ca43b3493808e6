"""DuckDB reference SQL for the ingest queries."""

DEDUP_KEY = "archive_id, unix_time, mon_ip, src_ip, dst_ip, mkey"

LINES_CTE = rf"""fields AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',,,,,,', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), ltrim(f, '"'))) AS f
    FROM drop_lines),
typed AS (
    SELECT line_id, archive_id, dropped_at, line_text,
           try_cast(regexp_extract(f[1], '^[0-9]{{1,10}}$') AS BIGINT) AS unix_time,
           lower(trim(f[2], ' ')) AS mon_ip, lower(trim(f[3], ' ')) AS src_ip,
           lower(trim(f[4], ' ')) AS dst_ip, f[6] AS mkey,
           IF(regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(f[5] AS DOUBLE)), try_cast(f[5] AS DOUBLE), NULL) AS number
    FROM fields),
lines AS (
    SELECT *, IF(number < 0, 0, number) AS measure,
           unix_time IS NOT NULL AND mon_ip <> '' AND src_ip <> '' AND dst_ip <> '' AS accepted,
           row_number() OVER (PARTITION BY {DEDUP_KEY} ORDER BY dropped_at, line_id) AS delivery
    FROM typed)"""

STAGED_CTE = """staged AS (
    SELECT * REPLACE (lower(trim(mon_ip, ' ')) AS mon_ip, lower(trim(src_ip, ' ')) AS src_ip,
                      lower(trim(dst_ip, ' ')) AS dst_ip)
    FROM staged_rows)"""

NODE_LOOKUP_CTE = """book AS (
    SELECT archive_id, lower(trim(node_ip, ' ')) AS node_ip, min(node_id) AS node_id
    FROM nodes WHERE trim(node_ip, ' ') <> '' GROUP BY ALL)"""

ARCHIVED_CTE = """archived AS (
    SELECT m.archive_id, unix_time, mkey, lower(trim(a.node_ip, ' ')) AS mon_ip,
           lower(trim(b.node_ip, ' ')) AS src_ip, lower(trim(c.node_ip, ' ')) AS dst_ip
    FROM measurements m JOIN nodes a ON a.node_id = mon_id JOIN nodes b ON b.node_id = src_id
    JOIN nodes c ON c.node_id = dst_id)"""

LAST_MEASUREMENT_ID = """greatest((SELECT max(staging_id) FROM staged_rows),
                                  (SELECT max(measurement_id) FROM measurements),
                                  (SELECT max(measurement_id) FROM forecast_map), 0)"""
LAST_NODE_ID = """greatest((SELECT max(node_id) FROM nodes),
                           (SELECT max(greatest(mon_id, src_id, dst_id)) FROM measurements),
                           (SELECT max(greatest(src_id, dst_id)) FROM forecasts), 0)"""

NEW_STAGING_ROWS = f"""WITH {LINES_CTE}, {STAGED_CTE}
SELECT {LAST_MEASUREMENT_ID} + row_number() OVER (ORDER BY dropped_at, line_id) AS staging_id,
       {DEDUP_KEY}, measure, true AS is_new
FROM lines ANTI JOIN staged USING ({DEDUP_KEY}) WHERE accepted AND delivery = 1"""

NODES_AFTER_DISCOVERY = f"""WITH {STAGED_CTE}, {NODE_LOOKUP_CTE},
seen AS (SELECT DISTINCT archive_id, unnest([mon_ip, src_ip, dst_ip]) AS node_ip FROM staged)
SELECT node_id, archive_id, node_ip, node_name, false AS added FROM nodes
UNION ALL
SELECT {LAST_NODE_ID} + row_number() OVER (ORDER BY archive_id, node_ip), archive_id, node_ip,
       NULL, true
FROM seen ANTI JOIN book USING (archive_id, node_ip) WHERE node_ip <> ''"""

NAMED_NODES = r"""WITH latest AS (
    SELECT lower(trim(node_ip, ' ')) AS address, answer,
           regexp_extract_all(answer, '[^ \t\n\v\f\r]+')[-1] AS word
    FROM resolver_answers
    QUALIFY row_number() OVER (PARTITION BY address
                               ORDER BY asked_at DESC NULLS LAST, answer DESC NULLS LAST) = 1),
flagged AS (
    SELECT *, node_ip <> '' AND (node_name IS NULL OR node_name = node_ip
                                 OR node_name = 'reache') AS looked_up
    FROM nodes)
SELECT node_id, archive_id, node_ip,
       CASE WHEN NOT looked_up THEN node_name
            WHEN NOT contains(answer, 'not found') AND word LIKE '_%.' THEN word[:-2]
            ELSE node_ip END AS node_name,
       looked_up
FROM flagged LEFT JOIN latest ON address = lower(trim(node_ip, ' '))"""

UPDATED_ARCHIVE = f"""WITH {STAGED_CTE}, {NODE_LOOKUP_CTE},
encoded AS (
    SELECT staging_id AS measurement_id, s.archive_id, unix_time, a.node_id AS mon_id,
           b.node_id AS src_id, c.node_id AS dst_id, coalesce(measure, 0) AS measure, mkey, is_new
    FROM staged s
    JOIN book a ON (a.archive_id, a.node_ip) = (s.archive_id, mon_ip)
    JOIN book b ON (b.archive_id, b.node_ip) = (s.archive_id, src_ip)
    JOIN book c ON (c.archive_id, c.node_ip) = (s.archive_id, dst_ip)
    WHERE is_new)
SELECT * FROM measurements
UNION ALL BY NAME
SELECT * FROM encoded
ANTI JOIN measurements same_id USING (measurement_id)
ANTI JOIN measurements same_test USING (archive_id, unix_time, mon_id, src_id, dst_id, mkey)
QUALIFY row_number() OVER (PARTITION BY archive_id, unix_time, mon_id, src_id, dst_id, mkey
                           ORDER BY measurement_id) = 1"""

INGESTED_TESTS = f"""WITH {STAGED_CTE}, {ARCHIVED_CTE},
waiting AS (SELECT * FROM staged WHERE is_new UNION ALL BY NAME SELECT * FROM ({NEW_STAGING_ROWS}))
SELECT staging_id AS measurement_id, {DEDUP_KEY}, coalesce(measure, 0) AS measure
FROM waiting ANTI JOIN archived USING ({DEDUP_KEY})
WHERE mon_ip <> '' AND src_ip <> '' AND dst_ip <> ''
  AND staging_id NOT IN (SELECT measurement_id FROM measurements)
QUALIFY row_number() OVER (PARTITION BY {DEDUP_KEY} ORDER BY staging_id) = 1"""

LAST_WEEK_OF_MAIN_ARCHIVE = """
SELECT measurement_id, unix_time, CAST(make_timestamp(unix_time * 1000000) AS DATE) AS test_date,
       a.node_ip AS mon_ip, b.node_ip AS src_ip, c.node_ip AS dst_ip, b.node_name AS source,
       c.node_name AS destination, measure, mkey
FROM measurements JOIN archives_registry USING (archive_id)
LEFT JOIN nodes a ON a.node_id = mon_id
LEFT JOIN nodes b ON b.node_id = src_id
LEFT JOIN nodes c ON c.node_id = dst_id
WHERE archive_name = 'throughput' AND unix_time >= 1711324800"""

INVALID_LINES = f"""WITH {LINES_CTE}
SELECT line_id, archive_id,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN unix_time IS NULL THEN 'bad_time'
            WHEN NOT accepted THEN 'empty_address'
            WHEN number IS NULL THEN 'bad_measure'
            ELSE 'negative_measure' END AS reason,
       NOT accepted AS refused, line_text
FROM lines WHERE NOT accepted OR number IS NULL OR number < 0"""

LOAD_LOG = f"""WITH {LINES_CTE}, {STAGED_CTE},
classed AS (
    SELECT *, CASE WHEN NOT accepted THEN 'refused' WHEN known THEN 'known'
                   WHEN delivery > 1 THEN 'repeated' ELSE 'loaded' END AS fate
    FROM lines LEFT JOIN (SELECT DISTINCT {DEDUP_KEY}, true AS known FROM staged) USING ({DEDUP_KEY}))
SELECT archive_id, dropped_at, count(*) AS n_lines,
       count(*) FILTER (fate = 'refused') AS n_refused, count(*) FILTER (fate = 'known') AS n_known,
       count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'loaded') AS n_loaded,
       min(unix_time) FILTER (fate = 'loaded') AS first_time,
       max(unix_time) FILTER (fate = 'loaded') AS last_time
FROM classed GROUP BY ALL"""

CONFLICTING_DELIVERIES = f"""WITH {LINES_CTE}
SELECT {DEDUP_KEY}, count(*) AS n_lines, count(DISTINCT coalesce(measure, 0)) AS n_values,
       first(coalesce(measure, 0) ORDER BY delivery) AS kept_value,
       last(coalesce(measure, 0) ORDER BY delivery) AS latest_value
FROM lines WHERE accepted GROUP BY ALL HAVING n_values > 1"""

STAGING_AFTER_NAMED_FILES = f"""WITH {LINES_CTE}, {STAGED_CTE}
SELECT archive_name, staging_id, unix_time, mon_ip, src_ip, dst_ip, mkey, measure, is_new,
       false AS added
FROM staged_rows JOIN archives_registry USING (archive_id)
WHERE '' NOT IN (trim(mon_ip, ' '), trim(src_ip, ' '), trim(dst_ip, ' '))
   OR archive_id NOT IN (SELECT archive_id FROM drop_lines)
UNION ALL
SELECT archive_name,
       {LAST_MEASUREMENT_ID} + row_number() OVER (ORDER BY archive_id, dropped_at, line_id),
       unix_time, mon_ip, src_ip, dst_ip, mkey, measure, true, true
FROM (FROM lines ANTI JOIN staged USING ({DEDUP_KEY})) JOIN archives_registry USING (archive_id)
WHERE accepted AND delivery = 1"""

WATCHLIST_HOST_TESTS = """WITH ends AS (
    SELECT *, 'source' AS host_role, src_id AS host_id, dst_id AS peer_id FROM measurements
    UNION ALL
    SELECT *, 'destination', dst_id, src_id FROM measurements)
SELECT measurement_id, host_role, host_id, lower(trim(h.node_ip, ' ')) AS host_ip, peer_id,
       p.node_name AS peer_name, ends.archive_id, unix_time, measure
FROM ends JOIN nodes h ON h.node_id = host_id LEFT JOIN nodes p ON p.node_id = peer_id
WHERE host_ip IN ('198.51.100.78', '10.0.0.5', '2001:db8:a00:7::c0')"""
