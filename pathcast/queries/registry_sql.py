"""DuckDB reference SQL for the registry queries."""

from pathcast.queries.snapshot_sql import SETS_CTE


def _name_match_condition(name: str) -> str:
    """Build a predicate matching request ``r`` to stored row ``s`` on a trimmed, lowercased name column."""
    return f"lower(trim(r.{name}, ' ')) = lower(trim(s.{name}, ' '))"


_SET_MATCH_CONDITION = " AND ".join(
    map(_name_match_condition, ("model_name", "archive_name", "group_name"))
)

ARCHIVES_AFTER_REQUESTS = f"""WITH added AS (
    SELECT arg_min(trim(archive_name, ' '), request_id) AS name, min(request_id) AS request_id
    FROM registry_requests r ANTI JOIN archives_registry s ON {_name_match_condition("archive_name")}
    WHERE verb = 'add_archive' AND trim(archive_name, ' ') <> ''
    GROUP BY lower(trim(archive_name, ' ')))
SELECT archive_id, archive_name, status_name, CAST(NULL AS BIGINT) AS request_id
FROM archives_registry JOIN statuses USING (status_id)
UNION ALL
SELECT greatest((SELECT max(archive_id) FROM archives_registry),
                (SELECT max(archive_id) FROM staged_rows),
                (SELECT max(archive_id) FROM measurements), 0)
       + row_number() OVER (ORDER BY request_id), name, 'Enabled', request_id
FROM added"""

GROUPS_AFTER_REQUESTS = f"""WITH added AS (
    SELECT * FROM registry_requests r ANTI JOIN groups_registry s ON {_name_match_condition("group_name")}
    WHERE verb = 'add_group' AND trim(group_name, ' ') <> '' AND clause IS NOT NULL
      AND time_block IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(trim(group_name, ' ')) ORDER BY request_id) = 1)
SELECT group_id, group_name, clause, time_block, CAST(NULL AS BIGINT) AS request_id
FROM groups_registry
UNION ALL
SELECT (SELECT coalesce(max(group_id), 0) FROM groups_registry)
       + row_number() OVER (ORDER BY request_id),
       trim(group_name, ' '), clause, time_block, request_id
FROM added"""

SETS_AFTER_REQUESTS = f"""WITH {SETS_CTE},
resolved AS (
    SELECT request_id, trim(model_name, ' ') AS model_name, ranking,
           IF(lower(trim(status_name, ' ')) = 'enabled', 'Enabled', 'Disabled') AS status_name,
           (SELECT min(archive_id) FROM archives_registry s
            WHERE {_name_match_condition("archive_name")}) AS archive_id,
           (SELECT min(group_id) FROM groups_registry s WHERE {_name_match_condition("group_name")}) AS group_id
    FROM registry_requests r WHERE verb = 'add_model'),
added AS (
    SELECT * FROM resolved r
    ANTI JOIN models_registry s
      ON {_name_match_condition("model_name")} AND r.archive_id = s.archive_id AND r.group_id = s.group_id
    WHERE model_name <> '' AND ranking IS NOT NULL AND archive_id IS NOT NULL
      AND group_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(model_name), archive_id, group_id
                               ORDER BY request_id) = 1)
SELECT set_id, model_name, archive_id, group_id, status_name, ranking, enabled,
       CAST(NULL AS BIGINT) AS request_id
FROM sets
UNION ALL
SELECT greatest((SELECT max(set_id) FROM sets), (SELECT max(set_id) FROM forecasts), 0)
       + row_number() OVER (ORDER BY request_id),
       model_name, archive_id, group_id, added.status_name, ranking,
       added.status_name = 'Enabled' AND statuses.status_name = 'Enabled', request_id
FROM added JOIN archives_registry USING (archive_id) JOIN statuses USING (status_id)"""

SET_CHECKS = f"""WITH {SETS_CTE},
facts AS (
    SELECT *, concat_ws('_', model_name, archive_name, group_name) AS set_label,
           (SELECT count(*) FROM forecasts f WHERE f.set_id = sets.set_id AND is_new) AS n_pending,
           (SELECT count(*) FROM forecasts f
            WHERE f.set_id = sets.set_id AND NOT is_new) AS n_settled
    FROM sets)
SELECT request_id, set_id IS NOT NULL AS registered, set_id, set_label, s.ranking, enabled,
       n_pending, n_settled
FROM registry_requests r LEFT JOIN facts s ON {_SET_MATCH_CONDITION}
WHERE verb = 'check_model'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY set_id) = 1"""

DROP_IMPACT = f"""WITH {SETS_CTE},
facts AS (
    SELECT set_id,
           EXISTS (FROM registry_requests r WHERE verb = 'drop_model' AND {_SET_MATCH_CONDITION}) AS dropped,
           (SELECT count(*) FROM forecasts f WHERE f.set_id = s.set_id) AS n_forecasts,
           (SELECT count(*) FROM forecast_map JOIN forecasts f USING (forecast_id)
            WHERE f.set_id = s.set_id) AS n_links
    FROM sets s)
SELECT set_id, dropped, IF(dropped, n_forecasts, 0) AS forecasts_removed,
       IF(dropped, n_links, 0) AS links_removed, IF(dropped, 0, n_forecasts) AS forecasts_left,
       IF(dropped, 0, n_links) AS links_left
FROM facts"""
