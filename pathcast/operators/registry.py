"""Validate and apply requests to the archive, group and forecast set registries.

Names are normalized before comparison, and duplicate requests for a name resolve to the earliest.
The ``validate_*`` functions add a ``refusal`` column: the rejection reason, or null if valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.functions.text import normalize_text, set_label

ENABLED, DISABLED = "Enabled", "Disabled"
SET_NAME_COLUMNS = ("model_name", "archive_name", "group_name")


def build_set_catalog(
    models: DataFrame, archives: DataFrame, groups: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each set with its names and clause; ``enabled`` if both set and archive are."""
    archive_statuses = archives.join(statuses, "status_id", "left").selectExpr(
        "archive_id", "archive_name", "status_name AS archive_status"
    )
    is_enabled = f"status_name <=> '{ENABLED}' AND archive_status <=> '{ENABLED}'"
    return (
        models.join(statuses, "status_id", "left")
        .join(archive_statuses, "archive_id", "left")
        .join(groups, "group_id")
        .withColumn("enabled", F.expr(is_enabled))
    )


def validate_archive_requests(requests: DataFrame) -> DataFrame:
    """Return the ``add_archive`` requests, with any rejection reason in ``refusal``."""
    return requests.filter("verb = 'add_archive'").selectExpr(
        "request_id",
        "trim(archive_name) AS archive_name",
        f"'{ENABLED}' AS status_name",
        "IF(coalesce(trim(archive_name), '') = '', 'no archive name', NULL) AS refusal",
    )


def validate_group_requests(requests: DataFrame) -> DataFrame:
    """Return the ``add_group`` requests, with any rejection reason in ``refusal``."""
    rejection_reason = """CASE WHEN coalesce(trim(group_name), '') = '' THEN 'no group name'
                      WHEN clause IS NULL THEN 'no clause'
                      WHEN time_block IS NULL THEN 'no calendar field' END"""
    return requests.filter("verb = 'add_group'").selectExpr(
        "request_id",
        "trim(group_name) AS group_name",
        "clause",
        "time_block",
        f"{rejection_reason} AS refusal",
    )


def validate_set_requests(
    requests: DataFrame, archives: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the ``add_model`` requests, with any rejection reason in ``refusal``.

    Archive and group names are resolved to ids. A set is disabled unless the request enables it.
    """
    add_requests = requests.filter("verb = 'add_model'")
    for kind, registry in (("archive", archives), ("group", groups)):
        name = normalize_text(f"{kind}_name").alias("name")
        id_lookup = registry.groupBy(name).agg(F.min(f"{kind}_id").alias(f"{kind}_id"))
        add_requests = (
            add_requests.select("*", name).join(id_lookup, "name", "left").drop("name")
        )
    rejection_reason = """CASE WHEN coalesce(trim(model_name), '') = '' THEN 'no model name'
                      WHEN ranking IS NULL THEN 'no ranking'
                      WHEN archive_id IS NULL THEN 'unknown archive'
                      WHEN group_id IS NULL THEN 'unknown group' END"""
    status = F.when(
        normalize_text("status_name") == ENABLED.lower(), ENABLED
    ).otherwise(DISABLED)
    return add_requests.select(
        "request_id",
        F.trim("model_name").alias("model_name"),
        "archive_id",
        "group_id",
        "ranking",
        status.alias("status_name"),
        F.expr(rejection_reason).alias("refusal"),
    )


def select_new_entries(
    validated: DataFrame,
    registry: DataFrame,
    name_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest valid request per name and scope that is not yet in ``registry``."""
    dedup_key = ["normal_name", *scope_cols]
    window = Window.partitionBy(*dedup_key).orderBy("request_id")
    return (
        validated.filter("refusal IS NULL")
        .withColumn("normal_name", normalize_text(name_col))
        .withColumn("turn", F.row_number().over(window))
        .filter("turn = 1")
        .join(
            registry.withColumn("normal_name", normalize_text(name_col)),
            dedup_key,
            "left_anti",
        )
        .drop("normal_name", "turn", "refusal")
    )


def resolve_check_requests(
    requests: DataFrame, catalog: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the set's registration, status and forecast counts per ``check_model`` request."""
    forecast_counts = forecasts.groupBy("set_id").agg(
        F.expr("count_if(is_new) AS n_pending"),
        F.expr("count_if(NOT is_new) AS n_settled"),
    )
    details = F.struct(
        "set_id",
        set_label().alias("set_label"),
        "ranking",
        "enabled",
        "n_pending",
        "n_settled",
    )
    details_by_name = (
        catalog.join(forecast_counts, "set_id", "left")
        .fillna(0, ["n_pending", "n_settled"])
        .groupBy(*_normalized_set_names())
        .agg(F.min_by(details, "set_id").alias("facts"))
    )
    return (
        requests.filter("verb = 'check_model'")
        .select("request_id", *_normalized_set_names())
        .join(details_by_name, list(SET_NAME_COLUMNS), "left")
        .selectExpr("request_id", "facts IS NOT NULL AS registered", "facts.*")
    )


def sets_to_drop(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``set_id`` of every set that matches a ``drop_model`` request."""
    drop_requests = requests.filter("verb = 'drop_model'").select(
        *_normalized_set_names()
    )
    sets = catalog.select("set_id", *_normalized_set_names())
    return sets.join(drop_requests, list(SET_NAME_COLUMNS), "left_semi").select(
        "set_id"
    )


def count_stored_per_set(forecasts: DataFrame, forecast_map: DataFrame) -> DataFrame:
    """Return ``n_forecasts`` and ``n_links`` for each set that has forecasts."""
    link_counts = forecast_map.groupBy("forecast_id").agg(F.count("*").alias("n"))
    return (
        forecasts.join(link_counts, "forecast_id", "left")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("n_forecasts"), F.expr("coalesce(sum(n), 0) AS n_links")
        )
    )


def _normalized_set_names() -> list[Column]:
    return [normalize_text(name).alias(name) for name in SET_NAME_COLUMNS]
