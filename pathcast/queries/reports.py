"""Queries that publish the current forecasts and derive recommendations from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.operators import advice, relays
from pathcast.operators.report import JSON_ROW_SCHEMA
from pathcast.operators.sets import filter_by_sets
from pathcast.plans import reports
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.registry import list_registered_sets
from pathcast.queries.snapshot import (
    MAIN_ARCHIVE,
    NOW,
    get_chronological_set,
    open_snapshot,
    select_columns,
)
from pathcast.sources.tables import NODES
from pathcast.terms import SET_PATH


def report_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each path's current forecast in Mbps and its age in hours, from the chronological set."""
    warehouse = open_snapshot(spark, data_dir)
    report = reports.generate_set_report(
        warehouse, MAIN_ARCHIVE, "byTime", NOW, per_path=True
    )
    return report.drop("set_id", "block")


def report_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each path's current forecast and its age for every hour of the day that has a forecast."""
    report = reports.generate_set_report(
        open_snapshot(spark, data_dir), MAIN_ARCHIVE, "byHour", NOW
    )
    return report.drop("set_id")


def report_by_hour_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly set's report with at most one row per path, selected across all hours."""
    warehouse = open_snapshot(spark, data_dir)
    report = reports.generate_set_report(
        warehouse, MAIN_ARCHIVE, "byHour", NOW, per_path=True
    )
    return report.drop("set_id", "block")


def report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every set's current forecasts as sorted CSV and return the lines."""
    return reports.publish_csv(open_snapshot(spark, data_dir), NOW)


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every set's JSON document and return its elements as both raw JSON and parsed columns."""
    elements = reports.publish_json(open_snapshot(spark, data_dir), NOW)
    parsed = elements.withColumn("entry", F.from_json("row_json", JSON_ROW_SCHEMA))
    return parsed.selectExpr("set_id", "line_no AS pos", "title", "row_json", "entry.*")


def report_from_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each path's current forecast in Mbps and its age, computed directly from measurements."""
    report = reports.report_from_measurements(open_snapshot(spark, data_dir), NOW)
    return select_columns(
        report, "archive_id src_id dst_id source destination seq idx wrt"
    )


def ranked_forecast_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's forecast for the current time from the highest-ranked enabled set that has one."""
    warehouse = open_snapshot(spark, data_dir)
    enabled_sets = [s for s in list_registered_sets(warehouse) if s.enabled]
    preferred_forecasts = advice.select_preferred_forecasts(
        read_live_forecasts(warehouse), enabled_sets, NOW
    )
    return select_columns(
        preferred_forecasts, "archive_id src_id dst_id set_id forecast_id idx n_offers"
    )


def best_sources_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sources per destination, ranked by highest forecast and then by recency."""
    warehouse = open_snapshot(spark, data_dir)
    _, forecasts = get_chronological_set(warehouse)
    ranked_sources = advice.rank_sources(
        reports.read_dated_forecasts(warehouse, forecasts, SET_PATH), NOW
    )
    return select_columns(
        ranked_sources, "dst_id place src_id idx age_seconds n_sources"
    )


def best_hour_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours at which each path is forecast to be fastest and slowest."""
    warehouse = open_snapshot(spark, data_dir)
    hourly_sets = [
        s for s in list_registered_sets(warehouse) if s.group_name == "byHour"
    ]
    hours = advice.best_and_worst_hours(
        filter_by_sets(read_live_forecasts(warehouse), hourly_sets)
    )
    return select_columns(
        hours,
        "set_id src_id dst_id n_hours best_hour best_fcast worst_hour worst_fcast",
    )


def best_relay_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's best relay host by forecast rate and whether it is faster than the direct path."""
    warehouse = open_snapshot(spark, data_dir)
    legs = relays.current_legs(read_live_forecasts(warehouse), warehouse.read(NODES))
    return select_columns(
        relays.find_best_relays(legs),
        "set_id src_id dst_id block direct_fcast relay_id relay_fcast n_relays faster",
    )
