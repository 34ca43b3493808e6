"""DuckDB reference SQL that computes exact results for the approximate queries."""

BUSIEST_PATHS = """
SELECT archive_id, src_id, dst_id, count(*) AS est_rows,
       CAST(sum(count(*)) OVER (PARTITION BY archive_id) AS BIGINT) AS archive_rows
FROM measurements GROUP BY archive_id, src_id, dst_id QUALIFY 200 * est_rows >= archive_rows"""

EXACT_DAILY_COVERAGE = """WITH dated AS (
    SELECT *, CAST(make_timestamp(unix_time * 1000000) AS DATE) AS test_date FROM measurements),
days AS (
    SELECT archive_id, test_date, count(*) AS n_rows, list(DISTINCT [src_id, dst_id]) AS paths,
           list_unique(flatten(list([mon_id, src_id, dst_id]))) AS n_nodes
    FROM dated GROUP BY ALL)
SELECT archive_id, test_date, n_rows, len(paths) AS n_paths, n_nodes,
       list_unique(flatten(list(paths) OVER (PARTITION BY archive_id ORDER BY test_date
                                             RANGE INTERVAL 6 DAYS PRECEDING))) AS n_paths_7d
FROM days"""
