"""Persisted per-series tallies for every set, used to run forecast steps incrementally.

The index covers all links and all measurements no longer flagged as new. A set's first step builds
its partition in one pass. Later steps read only the tallies, the new measurements and the dates
their frames need, regardless of history size, and append tallies for their own output. Settlement
and expiry update the tallies from the links they change, and compaction preserves them. Any other
change to the forecasts, links or old measurements invalidates the index, and the next step
rebuilds it.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from pathcast.errors import EXPRESSION_ERRORS, summarize_error
from pathcast.operators import tallies
from pathcast.operators.lookup import (
    fits_broadcast,
    join_numeric_table,
    prefilter_by_keys,
)
from pathcast.operators.sets import ForecastSet, SetSeries, filter_valid_sets
from pathcast.plans import forecast_store
from pathcast.plans.stamps import DerivedTableMetadata
from pathcast.session import scratch_scope, materialize_parquet, stored_with
from pathcast.sources.tables import (
    FORECAST_MAP,
    FORECASTS,
    MEASUREMENTS,
    NEW_ROWS,
    OLD_ROWS,
    Table,
)
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import HISTORY_LENGTH, PATH, SERIES, TIME_ORDER

log = logging.getLogger(__name__)

TALLIES = Table("series_tallies", tallies.TALLY_DDL, partition_by=("set_id",))
WRITES_PER_FOLD = 24

_INDEX_METADATA = DerivedTableMetadata(
    "series index", {MEASUREMENTS: OLD_ROWS, FORECASTS: None, FORECAST_MAP: None}
)


def ensure_indexed(
    warehouse: Warehouse, data: SetSeries, base: int = HISTORY_LENGTH
) -> SetSeries:
    """Index any valid sets not yet indexed, and return ``with_index`` for all valid sets."""
    with warehouse.transaction(), scratch_scope():
        metadata = _INDEX_METADATA.read(warehouse)
        if (
            metadata is None
            or metadata["zone"] != data.zone
            or metadata["depth"] < base
        ):
            metadata = {
                "zone": data.zone,
                "depth": max(base, HISTORY_LENGTH),
                "sets": {},
            }
        indexed_sets = _get_indexed_sets(metadata, data.sets)
        unindexed_sets = [s for s in data.sets if s not in indexed_sets]
        sets_to_index = filter_valid_sets(data.measurements, unindexed_sets, data.zone)
        if sets_to_index:
            full_data = replace(data, sets=sets_to_index)
            old_data = replace(
                full_data, measurements=warehouse.read(MEASUREMENTS, OLD_ROWS)
            )
            history_tallies = tallies.of_history(
                _prefilter_linked(full_data), old_data, metadata["depth"]
            )
            warehouse.replace(TALLIES, history_tallies, full_data.set_ids)
            metadata["sets"] |= {
                str(s.set_id): [s.archive_id, s.clause] for s in sets_to_index
            }
            _INDEX_METADATA.write(warehouse, metadata)
        valid_sets = {
            *sets_to_index,
            *filter_valid_sets(
                warehouse.read(MEASUREMENTS, NEW_ROWS), indexed_sets, data.zone
            ),
        }
        return with_index(
            warehouse, replace(data, sets=[s for s in data.sets if s in valid_sets])
        )


def with_index(warehouse: Warehouse, data: SetSeries) -> SetSeries:
    """Attach the indexed frontiers and series totals to ``data`` if all its sets are indexed."""
    metadata = _INDEX_METADATA.read(warehouse)
    if (
        metadata is None
        or metadata["zone"] != data.zone
        or _get_indexed_sets(metadata, data.sets) != list(data.sets)
    ):
        return data
    stored_tallies = warehouse.read(TALLIES, data.set_ids)
    new_data = replace(data, measurements=warehouse.read(MEASUREMENTS, NEW_ROWS))
    frontiers = tallies.standings(stored_tallies).filter("frontier_id IS NOT NULL")
    return replace(
        data,
        frontier_index=frontiers.select(
            *SERIES, "frontier_id", "frontier_time", "n_matched"
        ),
        tallied=tallies.standings(
            stored_tallies, tallies.tally_measurements(new_data, metadata["depth"])
        ),
    )


@contextmanager
def storing_matches(warehouse: Warehouse, made: DataFrame) -> Iterator[None]:
    """Keep the index in sync while the block writes a step's new forecasts, ``made``."""
    with _INDEX_METADATA.kept(warehouse) as metadata:
        yield
        if metadata:
            _append_tallies(warehouse, metadata, tallies.tally_matches(made))


@contextmanager
def clearing_flags(warehouse: Warehouse, cleared: DataFrame) -> Iterator[None]:
    """Keep the index in sync while the block writes measurements with ``is_new`` cleared."""
    with _INDEX_METADATA.kept(warehouse) as metadata:
        yield
        if metadata and metadata["sets"]:
            sets = [
                ForecastSet(int(set_id), "", *definition)
                for set_id, definition in metadata["sets"].items()
            ]
            cleared_data = SetSeries(cleared, None, None, sets, zone=metadata["zone"])
            try:
                _append_tallies(
                    warehouse,
                    metadata,
                    tallies.tally_measurements(cleared_data, metadata["depth"]),
                )
            except EXPRESSION_ERRORS as error:
                log.warning(
                    "the series index will be built again: %s", summarize_error(error)
                )
                metadata["sets"].clear()


@contextmanager
def changing_links(
    warehouse: Warehouse, data: SetSeries, set_ids: Collection[int], rows: DataFrame
) -> Iterator[None]:
    """Keep the index in sync while the block settles or deletes forecasts of the given sets.

    ``data`` is the state before the change; ``rows`` are the measurements that gain or lose a link.
    """
    with _INDEX_METADATA.kept(warehouse) as metadata:
        yield
        if metadata:
            indexed_sets = (
                _get_indexed_sets(metadata, data.sets)
                if metadata["zone"] == data.zone
                else []
            )
            before = replace(
                data, sets=[s for s in indexed_sets if s.set_id in set_ids], by_id=None
            )
            for set_id in {*set_ids} - {*before.set_ids}:
                metadata["sets"].pop(str(set_id), None)
            if before.sets:
                _recompute_tallies(warehouse, before, rows, metadata["depth"])


@contextmanager
def same_series(warehouse: Warehouse) -> Iterator[None]:
    """Keep the index valid while the block rewrites files without changing any rows."""
    with _INDEX_METADATA.kept(warehouse):
        yield


@contextmanager
def dropping_sets(warehouse: Warehouse, set_ids: Collection[int]) -> Iterator[None]:
    """Keep the index in sync while the block deletes the given sets' forecasts and links."""
    with _INDEX_METADATA.kept(warehouse) as metadata:
        yield
        if metadata:
            metadata["sets"] = {
                k: definition
                for k, definition in metadata["sets"].items()
                if int(k) not in set_ids
            }
        if warehouse.folders(TALLIES, set_ids):
            warehouse.replace(TALLIES, warehouse.read(TALLIES, []), set_ids)


def _get_indexed_sets(metadata: dict, sets: Sequence[ForecastSet]) -> list[ForecastSet]:
    return [
        s
        for s in sets
        if metadata["sets"].get(str(s.set_id)) == [s.archive_id, s.clause]
    ]


def _prefilter_linked(data: SetSeries) -> SetSeries:
    """Filter most unlinked measurements out of ``data`` if the join would shuffle them."""
    if data.by_id is not None or fits_broadcast(data.measurements):
        return data
    links = data.forecast_map
    candidates = prefilter_by_keys(
        data.measurements, links, links.count(), ["measurement_id"]
    )
    return replace(data, measurements=candidates)


@scratch_scope()
def _recompute_tallies(
    warehouse: Warehouse, before: SetSeries, rows: DataFrame, depth: int
) -> None:
    """Update tallies for the links of ``rows``, rebuilding paths where that is insufficient."""
    stale_tallies = warehouse.read(TALLIES, before.set_ids)
    after = replace(
        before,
        forecasts=forecast_store.read_live_forecasts(warehouse, before.set_ids),
        forecast_map=forecast_store.links(warehouse, before.set_ids),
    )
    rows = rows.select(*PATH, *TIME_ORDER).union(
        tallies.get_pending_link_measurements(stale_tallies, before)
    )
    rows, row_stats = stored_with(rows.distinct(), count="count(*)")

    def filter_to_affected_rows(data: SetSeries) -> SetSeries:
        ids = rows.select("measurement_id")
        links = join_numeric_table(
            data.forecast_map, ids, row_stats["count"], ids.columns, "forecast_id"
        )
        links = materialize_parquet(links)
        forecasts = materialize_parquet(
            data.forecasts.join(links, "forecast_id", "semi")
        )
        return replace(data, measurements=rows, forecasts=forecasts, forecast_map=links)

    updated_tallies, stale_paths = tallies.apply_link_changes(
        stale_tallies,
        filter_to_affected_rows(before),
        filter_to_affected_rows(after),
        depth,
    )
    stale_paths, path_stats = stored_with(stale_paths, count="count(*)")

    def read_stale_paths(partitions: Collection[bool] | None) -> SetSeries:
        measurements = warehouse.read(MEASUREMENTS, partitions)
        path_measurements = join_numeric_table(
            measurements,
            stale_paths,
            path_stats["count"],
            stale_paths.columns,
            "measurement_id",
        )
        return replace(after, measurements=path_measurements)

    if path_stats["count"]:
        rebuilt_tallies = tallies.of_history(
            read_stale_paths(None), read_stale_paths(OLD_ROWS), depth
        )
        updated_tallies = updated_tallies.join(
            stale_paths, stale_paths.columns, "left_anti"
        ).unionByName(rebuilt_tallies)
    warehouse.replace(TALLIES, updated_tallies, before.set_ids)


def _append_tallies(
    warehouse: Warehouse, metadata: dict, new_tallies: DataFrame
) -> None:
    """Append tallies, then compact any set partition with more than ``WRITES_PER_FOLD`` writes."""
    warehouse.append(TALLIES, new_tallies)
    set_ids = map(int, metadata["sets"])
    if ids_to_compact := [
        set_id
        for set_id in set_ids
        if len(warehouse.folders(TALLIES, [set_id])) > WRITES_PER_FOLD
    ]:
        compacted = tallies.compact_tallies(
            warehouse.read(TALLIES, ids_to_compact), metadata["depth"]
        )
        warehouse.replace(TALLIES, compacted, ids_to_compact)
