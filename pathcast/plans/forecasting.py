"""Jobs that generate forecasts, match them to measurements and maintain the forecast tables.

A run is identified by a caller-supplied ``run_id``, such as the scheduled hour. A set's forecasts,
links and run log entry are committed atomically, and a set that already has an entry for that id is
skipped. An interrupted run can therefore simply be retried.

Steps are incremental. Each takes the series state from ``series_index``, reads only the date
partitions that hold the frames of due series, and appends only its own rows to ``forecast_store``.
"""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pathcast.models.named import with_named_forecasts
from pathcast.operators import backlog, frames, matching, state
from pathcast.operators.ordered import number_rows
from pathcast.operators.sets import (
    ForecastSet,
    SetSeries,
    filter_by_series,
    set_attribute,
)
from pathcast.operators.tallies import frame_days
from pathcast.plans import forecast_store, ingest, layouts, registry, series_index
from pathcast.plans.ids import reserve_ids, with_new_ids
from pathcast.plans.series import load_indexed_series, load_series
from pathcast.session import (
    use_small_partitions,
    materialize,
    observe_aggregates,
    scratch_scope,
    materialize_parquet,
    stored_with,
)
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.tables import FORECAST_DDL, MEASUREMENTS, NEW_ROWS, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import (
    HISTORY_LENGTH,
    BLOCK_KEY,
    FORECAST_HORIZON,
    SERIES,
    SERIES_KEY,
    SHARED_SERIES,
    Mode,
)

log = logging.getLogger(__name__)

RUN_LOG = Table(
    "run_log",
    "run_id string, set_id bigint, mode string, archive_version bigint, n_continued bigint,"
    " n_started bigint, n_first_matched bigint, n_caught_up bigint",
    partition_by=("run_id",),
)
# Each run's forecasts, including the origins that the forecast table discards on settling a row.
RUN_FORECASTS = Table(
    "run_forecasts",
    f"{FORECAST_DDL}, archive_id bigint, model_name string, run_no bigint, origin_id bigint,"
    " origin_time bigint, measurement_id bigint, matched_time bigint, actual double,"
    " map_id bigint, model_error string, run_id string",
    partition_by=("run_id", "set_id"),
)
RESTARTS = Table(
    "restarts",
    f"{' bigint, '.join(SERIES_KEY)} bigint, n_skipped bigint, n_replaced bigint, run_id string",
    partition_by=("run_id",),
)
# The mode that ``skip_backlog`` records in the run log.
SKIP = "skip"

_FRAME_ORDER = ("set_id", "src_id", "dst_id", "block", "run_no")
_FRAME_COLUMNS = (
    *_FRAME_ORDER,
    "archive_id",
    "origin_id",
    "origin_time",
    "history",
    *frames.TARGET_COLUMNS,
)


class _RunConfig(NamedTuple):
    id: str
    model: str | None
    base: int
    cycles: int
    mode: str


def with_set_forecasts(
    windows: DataFrame, sets: Sequence[ForecastSet], model: str | None = None
) -> DataFrame:
    """Add ``model_name`` and ``fcast`` using each set's model, unless ``model`` overrides it."""
    model_name_col = (
        F.lit(model) if model else set_attribute(sets, "model_name").cast("string")
    )
    model_names = {model or forecast_set.model_name for forecast_set in sets}
    return with_named_forecasts(
        windows.withColumn("model_name", model_name_col), model_names
    )


def roll(
    warehouse: Warehouse,
    run_id: str,
    sets: Sequence[ForecastSet] | None = None,
    *,
    model: str | None = None,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    mode: Mode | str = Mode.DEFAULT,
    drain: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Advance every due series by one step and return all forecasts generated under ``run_id``.

    Each due series is refitted, its pending forecasts are replaced, and the new ones are matched
    to any subsequent rows already loaded. The measurements' ``is_new`` flags are not changed.

    Args:
        sets: The sets to run. Defaults to all registered sets.
        model: A model that overrides each set's own.
        drain: Continue until no series has a backlog, instead of taking one step.
        zone: The time zone in which clauses compute their blocks. Use one zone per set, because
            stored forecasts keep the blocks they were generated with.
    """
    run = _RunConfig(run_id, model, base, cycles, Mode(mode).value)
    with warehouse.transaction(), scratch_scope():
        if data := _get_unfinished_series(warehouse, run, sets, zone):
            due_series, due_counts = frames.find_due_series_with_counts(
                data, Mode(mode), base
            )
            pruned_data = data.on_days(
                due_series, frame_days(base, None if drain else cycles)
            )
            count = due_counts.total()
            if drain:
                frames_df, count = _number_frames(
                    frames.build_catch_up_frames(
                        pruned_data, due_series, count, base, cycles
                    )
                )
            else:
                frames_df = frames.build_next_frames(
                    pruned_data, due_series, count, base, cycles
                )
            _forecast_and_store(warehouse, run, data, frames_df, count)
            _log_run(warehouse, run, data.sets, due_counts)
    return warehouse.read(RUN_FORECASTS, partitions=[run_id])


def skip_backlog(
    warehouse: Warehouse,
    run_id: str,
    sets: Sequence[ForecastSet] | None = None,
    *,
    limit: int = 6 * FORECAST_HORIZON,
    model: str | None = None,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    zone: str = "UTC",
) -> DataFrame:
    """Restart every series whose backlog exceeds ``limit`` rows from its latest measurements.

    Each such series is refitted at its second-to-last row, and the first forecast is matched to the
    last row, where later runs resume. Return the forecasts generated under ``run_id``, each with
    its series' counts of rows left unmatched (``n_skipped``) and pending forecasts replaced
    (``n_replaced``). See ``roll`` for the other arguments.
    """
    if limit < 0:
        raise ValueError("the limit cannot be negative")
    run = _RunConfig(run_id, model, base, cycles, SKIP)
    with warehouse.transaction(), scratch_scope():
        if data := _get_unfinished_series(warehouse, run, sets, zone):
            oversized, count = backlog.find_oversized_backlogs(data, limit, base)
            _forecast_and_store(
                warehouse,
                run,
                data,
                backlog.build_restart_frames(data, oversized, count, base),
                count,
            )
            warehouse.append(RESTARTS, oversized.withColumn("run_id", F.lit(run_id)))
            log.info("run %s restarts %d series", run_id, count)
            _log_run(warehouse, run, data.sets, Counter())
    forecasts = warehouse.read(RUN_FORECASTS, [run_id]).selectExpr("*", BLOCK_KEY)
    return forecasts.join(
        warehouse.read(RESTARTS, [run_id]), [*SERIES_KEY, "run_id"]
    ).drop("block_key")


def generate(
    warehouse: Warehouse,
    run_id: str,
    *,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    mode: Mode | str = Mode.CATCHUP,
    archive_ids: Collection[int] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Advance every enabled set with its own model, then mark the measurements as processed.

    An archive's ``is_new`` flags are cleared only if all its enabled sets have processed exactly
    the rows currently flagged. They stay set after a failed set, a catch-up-only run or an
    intervening load.
    """
    enabled_sets = [
        forecast_set
        for forecast_set in registry.list_registered_sets(warehouse)
        if forecast_set.enabled
        and (archive_ids is None or forecast_set.archive_id in archive_ids)
    ]
    forecasts = roll(
        warehouse, run_id, enabled_sets, base=base, cycles=cycles, mode=mode, zone=zone
    )
    with warehouse.transaction():
        up_to_date_set_ids = {
            entry.set_id
            for entry in _read_run_log(warehouse, run_id)
            if entry.mode in (Mode.DEFAULT, Mode.CATCHUP)
            and entry.archive_version == warehouse.version(MEASUREMENTS)
        }
        unfinished_archive_ids = {
            s.archive_id for s in enabled_sets if s.set_id not in up_to_date_set_ids
        }
        mark_processed(
            warehouse, {s.archive_id for s in enabled_sets} - unfinished_archive_ids
        )
    return forecasts


def run_hourly(
    warehouse: Warehouse,
    drop: DropFolder,
    run_id: str,
    *,
    archives: Collection[str] | None = None,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    mode: Mode | str = Mode.CATCHUP,
    zone: str = "UTC",
) -> DataFrame:
    """Ingest the pending files, then generate and return forecasts.

    ``archives`` restricts both stages to the named archives. A catch-up-only run skips
    ingestion.
    """
    selected_ids = None
    if archives is not None:
        ids_by_name = registry.get_archive_ids(warehouse)
        if unknown := set(archives) - ids_by_name.keys():
            raise ValueError(f"unknown archives: {sorted(unknown)}")
        selected_ids = [ids_by_name[name] for name in archives]
    if Mode(mode) is not Mode.CATCHUP_ONLY:
        ingest.ingest(warehouse, drop, selected_ids, run_id)
    return generate(
        warehouse,
        run_id,
        base=base,
        cycles=cycles,
        mode=mode,
        archive_ids=selected_ids,
        zone=zone,
    )


def rebuild_forecasts(
    warehouse: Warehouse,
    zone: str = "UTC",
    model: str | None = None,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> DataFrame:
    """Overwrite all stored forecasts and links with a full backfill of every set, and return it.

    Use this to migrate a warehouse to another time ``zone``. The measurements' ``is_new`` flags
    are neither read nor changed.
    """
    with warehouse.transaction(), scratch_scope():
        data = load_series(warehouse, zone=zone)
        history = frames.backfill_frames(data.rows(), SHARED_SERIES, base, cycles)
        history = data.for_each_set(history).withColumnRenamed("origin_pos", "run_no")
        forecasts = materialize(
            _build_forecasts(
                warehouse, data, *_number_frames(history), model, base, cycles
            )
        )
        forecast_store.overwrite_all(
            warehouse, forecasts, forecasts.filter("NOT is_new")
        )
    return forecasts


def mark_processed(warehouse: Warehouse, archive_ids: Collection[int]) -> None:
    """Clear ``is_new`` on the measurements of the given archives."""
    if not archive_ids:
        return
    with warehouse.transaction():
        still_new = ~F.col("archive_id").isin(list(archive_ids))
        measurements = warehouse.read(MEASUREMENTS, NEW_ROWS).withColumn(
            "is_new", still_new
        )
        index_update = series_index.clearing_flags(
            warehouse, measurements.filter("NOT is_new")
        )
        # The rows are already partitioned by archive and date, and neither changes.
        with index_update, layouts.same_measurements(warehouse), warehouse.in_place(
            MEASUREMENTS
        ):
            warehouse.replace(MEASUREMENTS, measurements, NEW_ROWS)


def settle_pending(warehouse: Warehouse, zone: str = "UTC") -> DataFrame:
    """Match the pending forecasts without refitting; return each with its outcome."""
    with warehouse.transaction():
        data = load_series(warehouse, zone=zone)
        match_results, aggregates = stored_with(
            matching.match_pending(data),
            set_ids="collect_set(IF(is_new, NULL, set_id))",
        )
        if not aggregates["set_ids"]:
            return match_results
        settled = match_results.filter("NOT is_new")
        link_keys = ["forecast_id", "measurement_id"]
        new_links = settled.select("set_id", *link_keys).join(
            data.forecast_map, link_keys, "left_anti"
        )
        new_links = with_new_ids(warehouse, new_links, "map_id", link_keys)
        matched_rows = settled.withColumns(
            {
                "archive_id": set_attribute(data.sets, "archive_id"),
                "unix_time": "matched_time",
            }
        )
        with series_index.changing_links(
            warehouse, data, aggregates["set_ids"], matched_rows
        ):
            forecast_store.append_run(
                warehouse,
                filter_by_series(match_results, settled.select(*SERIES)),
                new_links,
            )
    return match_results


def _get_unfinished_series(
    warehouse: Warehouse, run: _RunConfig, sets: Sequence[ForecastSet] | None, zone: str
) -> SetSeries | None:
    """Load the series of the usable sets that have not finished this run, or return ``None``."""
    if not run.id:
        raise ValueError("a run needs an id")
    finished_set_ids = {entry.set_id for entry in _read_run_log(warehouse, run.id)}
    requested_sets = registry.list_registered_sets(warehouse) if sets is None else sets
    unfinished_sets = [s for s in requested_sets if s.set_id not in finished_set_ids]
    data = (
        load_indexed_series(warehouse, unfinished_sets, zone, run.base)
        if unfinished_sets
        else None
    )
    return data if data and data.sets else None


def _forecast_and_store(
    warehouse: Warehouse,
    run: _RunConfig,
    data: SetSeries,
    frames_df: DataFrame,
    frame_count: int,
) -> None:
    """Generate and match forecasts for the given frames, and store the results."""
    forecasts = _build_forecasts(
        warehouse, data, frames_df, frame_count, run.model, run.base, run.cycles
    )
    if not frame_count:
        return
    with use_small_partitions(warehouse.spark):
        forecasts = warehouse.append(
            RUN_FORECASTS, forecasts.withColumn("run_id", F.lit(run.id))
        )
    observed_df, error_metrics = observe_aggregates(
        forecasts, n_null="count_if(fcast IS NULL)", cause="min(model_error)"
    )
    with series_index.storing_matches(warehouse, forecasts):
        forecast_store.append_run(
            warehouse, observed_df, forecasts.filter("NOT is_new")
        )
    if error_metrics.get["n_null"]:
        log.warning(
            "run %s: %d forecasts are null; one cause: %s",
            run.id,
            *error_metrics.get.values(),
        )


def _number_frames(frames_df: DataFrame) -> tuple[DataFrame, int]:
    return number_rows(
        materialize_parquet(frames_df.select(*_FRAME_COLUMNS)), _FRAME_ORDER
    )


def _build_forecasts(
    warehouse: Warehouse,
    data: SetSeries,
    frames_df: DataFrame,
    frame_count: int,
    model: str | None,
    base: int,
    cycles: int,
) -> DataFrame:
    """Return matched forecasts for the given frames, with ids ordered by ``row_no`` and ``seq``."""
    id_offset = F.expr(f"(row_no - 1) * {cycles} + seq")
    id_kinds = ("forecast_id", "map_id")
    id_columns = {
        kind: id_offset + reserve_ids(warehouse, kind, frame_count * cycles)
        for kind in id_kinds
    }
    windows = frames.cycle_windows(frames_df, base, cycles).withColumn(
        "base", F.lit(base)
    )
    return matching.settle(with_set_forecasts(windows, data.sets, model)).withColumns(
        id_columns
    )


def _log_run(
    warehouse: Warehouse,
    run: _RunConfig,
    sets: Sequence[ForecastSet],
    due_counts: Counter,
) -> None:
    """Log the number of due series per set and phase, and record each set as finished."""
    version = warehouse.version(MEASUREMENTS)
    common_fields = {"run_id": run.id, "mode": run.mode, "archive_version": version}
    entries = []
    for forecast_set in sets:
        counts = {
            name: sum(due_counts[forecast_set.set_id, phase] for phase in phases)
            for name, phases in state.PHASE_COUNTS.items()
        }
        log.info("run %s, set %d: %s", run.id, forecast_set.set_id, counts)
        entries.append({**common_fields, "set_id": forecast_set.set_id, **counts})
    warehouse.append(RUN_LOG, RUN_LOG.frame(warehouse.spark, entries))


def _read_run_log(warehouse: Warehouse, run_id: str) -> list[Row]:
    """Collect the run's log entries, at most one per registered set."""
    return warehouse.read(RUN_LOG, [run_id]).collect()
