"""Loaders for the stored series of forecast sets."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from pathcast.errors import EXPRESSION_ERRORS
from pathcast.operators.groups import build_clause_probe
from pathcast.operators.sets import ForecastSet, SetSeries, filter_valid_sets
from pathcast.plans import forecast_store, layouts, series_index
from pathcast.plans.registry import list_registered_sets
from pathcast.session import use_time_zone, materialize
from pathcast.sources.tables import MEASUREMENTS
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import HISTORY_LENGTH


def load_series(
    warehouse: Warehouse, sets: Sequence[ForecastSet] | None = None, zone: str = "UTC"
) -> SetSeries:
    """Load the stored series of ``sets`` (default: all), skipping sets with an invalid clause.

    This is read-only. The series index is used if it is up to date and does not affect results.
    """
    data = _load_unvalidated_series(warehouse, sets, zone)
    validated = replace(
        data, sets=filter_valid_sets(data.measurements, data.sets, zone)
    )
    return series_index.with_index(warehouse, validated)


def load_series_with_sizes(
    warehouse: Warehouse, sets: Sequence[ForecastSet] | None = None, zone: str = "UTC"
) -> SetSeries:
    """Like ``load_series``, but precompute ``sizes``. The same scan also validates the clauses."""

    def materialize_sizes(data: SetSeries) -> SetSeries:
        if data.tallied is None:
            return replace(data, counted=materialize(data.sizes()))
        return replace(data, tallied=materialize(data.tallied))

    data = _load_unvalidated_series(warehouse, sets, zone)
    try:
        build_clause_probe(data.measurements, (fset.clause for fset in data.sets), zone)
        return materialize_sizes(series_index.with_index(warehouse, data))
    except EXPRESSION_ERRORS:
        return materialize_sizes(load_series(warehouse, data.sets, zone))


def load_indexed_series(
    warehouse: Warehouse,
    sets: Sequence[ForecastSet] | None = None,
    zone: str = "UTC",
    history_length: int = HISTORY_LENGTH,
) -> SetSeries:
    """Load series for a forecast step from the series index, building the index where missing."""
    return series_index.ensure_indexed(
        warehouse, _load_unvalidated_series(warehouse, sets, zone), history_length
    )


def index_frontiers(warehouse: Warehouse, zone: str = "UTC") -> DataFrame:
    """Build the series index before the first step and return the frontier of each series."""
    frontiers = load_indexed_series(warehouse, zone=zone).frontiers()
    return frontiers.selectExpr("set_id", "* EXCEPT (set_id)")


def _load_unvalidated_series(
    warehouse: Warehouse, sets: Sequence[ForecastSet] | None, zone: str
) -> SetSeries:
    set_ids = None if sets is None else [fset.set_id for fset in sets]
    # Fail fast on an unknown time zone so the error is not mistaken for an invalid clause.
    with use_time_zone(warehouse.spark, zone):
        return SetSeries(
            warehouse.read(MEASUREMENTS),
            forecast_store.read_live_forecasts(warehouse, set_ids),
            forecast_store.links(warehouse, set_ids),
            list_registered_sets(warehouse) if sets is None else sets,
            zone=zone,
            by_id=layouts.MEASUREMENTS_BY_ID.read(warehouse),
        )
