"""Jobs that ingest drop files into the archive through the staging table.

Each job commits all its tables atomically and derives its pending work from stored state, so the
pipeline can be restarted after a failure at any point.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY
from pathcast.operators import archive, deliveries, nodes
from pathcast.operators.ordered import (
    MIN_SLICE_ROWS,
    SLICE_ROWS_SETTING,
    number_rows_with_aggregates,
)
from pathcast.plans import registry
from pathcast.plans.ids import reserve_ids, with_new_ids
from pathcast.plans.layouts import append_measurements
from pathcast.session import (
    label_counts_sql,
    scratch_scope,
    stored_with,
    collect_aggregates,
)
from pathcast.sources.drop_files import (
    DropFolder,
    parse_delivery_path,
    read_file,
    move_loaded_files,
)
from pathcast.sources.files import File, Folder
from pathcast.sources.tables import (
    MEASUREMENTS,
    NEW_ROWS,
    NODES,
    RESOLVER_ANSWERS,
    STAGED_ROWS,
    UNNAMED_PARTITION,
    Table,
)
from pathcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A delivery is the set of files with the same archive and drop time. After loading, the files are
# moved from ``drop_folder`` to ``home``.
DELIVERY_LOG = Table(
    "delivery_log",
    "run_id string, archive_id bigint, dropped_at timestamp_ntz, n_lines bigint, n_added bigint,"
    " drop_folder string, home string,"
    " files array<struct<path: string, size: bigint, modified: bigint>>",
)
QUARANTINE = Table(
    "quarantine",
    "archive_id bigint, dropped_at timestamp_ntz, file_path string, line_id bigint,"
    " reason string, line_text string",
)
LOAD_LOG = Table(
    "load_log",
    "archive_id bigint, dropped_at timestamp_ntz, n_lines bigint, n_refused bigint,"
    " n_known bigint, n_repeated bigint, n_loaded bigint, first_time bigint, last_time bigint",
)

_PENDING_RETIREMENT_MARK = "home of the loaded files that may still wait"
_DELIVERY_KEY_SQL = "concat(archive_id, ' ', dropped_at)"
_TEST_DAY = f"unix_time DIV {SECONDS_PER_DAY}"
_MAX_HOT_DAYS = 16


def ingest(
    warehouse: Warehouse,
    drop_folder: DropFolder,
    archive_ids: Collection[int] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest pending files into the archive and return the added measurements.

    If ``archive_ids`` is given, the files and staging rows of other archives remain pending.
    """
    load_files(warehouse, drop_folder, archive_ids, run_id)
    return archive_staged_rows(warehouse, archive_ids)


def archive_staged_rows(
    warehouse: Warehouse, archive_ids: Collection[int] | None = None
) -> DataFrame:
    """Resolve nodes for new staging rows, archive the rows and return the added measurements."""
    with warehouse.transaction(), scratch_scope():
        name_nodes(
            warehouse,
            _build_new_nodes(warehouse, warehouse.read(STAGED_ROWS, NEW_ROWS)),
        )
    return update_archive(warehouse, archive_ids, compare_addresses=True)


def load_files(
    warehouse: Warehouse,
    drop_folder: DropFolder,
    archive_ids: Collection[int] | None = None,
    run_id: str | None = None,
    files_at_once: int = 10_000,
) -> DataFrame:
    """Stage pending files, move them out of the drop folder and return the added rows.

    Each batch of about ``files_at_once`` files is committed together with its ``DELIVERY_LOG``
    entries under ``run_id``, and only then moved. If a run fails between the commit and the move,
    the next run completes the move from that log before listing pending files. Never call this
    inside a transaction, which would defer the commit but not the move.
    """
    if processed_dir := warehouse.mark(_PENDING_RETIREMENT_MARK):
        logged_deliveries = (
            warehouse.read(DELIVERY_LOG)
            .filter(F.col("home") == processed_dir)
            .collect()
        )
        files = [
            File(*file) for delivery in logged_deliveries for file in delivery.files
        ]
        _retire_files(warehouse, logged_deliveries[0].drop_folder, files, processed_dir)
    staged_batches = []
    for files in drop_folder.waiting(warehouse.spark, archive_ids, files_at_once):
        log.info("%d drop files are waiting", len(files))
        processed_dir = drop_folder.new_retirement()
        with warehouse.transaction():
            staged, entries = _stage_files(warehouse, drop_folder, files)
            batch_fields = {
                "run_id": run_id,
                "drop_folder": drop_folder.path,
                "home": processed_dir,
            }
            entries = [entry | batch_fields for entry in entries]
            warehouse.append(DELIVERY_LOG, DELIVERY_LOG.frame(warehouse.spark, entries))
            warehouse.set_mark(_PENDING_RETIREMENT_MARK, processed_dir)
        _retire_files(warehouse, drop_folder.path, files, processed_dir)
        staged_batches.append(staged)
    if staged_batches:
        return reduce(DataFrame.union, staged_batches)
    with warehouse.transaction():
        return _clean_staging(warehouse).limit(0)


def load_file(warehouse: Warehouse, path: str, archive_name: str) -> DataFrame:
    """Stage one plain CSV file for the named archive and return the added rows.

    Raise ``ValueError`` if no archive has exactly this name. A missing file is a no-op.
    """
    archive_id = registry.get_archive_ids(warehouse).get(archive_name)
    if archive_id is None:
        raise ValueError(f"there is no archive named {archive_name!r}")
    if not Folder(warehouse.spark, path).exists():
        log.warning("there is no file %s", path)
        return warehouse.read(STAGED_ROWS, partitions=[])
    return stage_lines(
        warehouse, read_file(warehouse.spark, path, archive_id), archive_id
    )


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, archive_id: int | None = None
) -> DataFrame:
    """Stage the first delivery of each test not already in staging and return the added rows.

    Previously archived staging rows are read only for the dates of the incoming tests. Pass
    ``archive_id`` when all lines belong to one archive to leave other archives' rows unchanged.
    """
    return _stage_lines_with_metrics(warehouse, lines, archive_id)[0]


def parse_and_quarantine(
    warehouse: Warehouse, lines: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Parse ``lines`` once and quarantine rejected ones. Only invalid lines keep their raw text.

    Return the parsed lines and a dict of their test ``dates`` and any additional SQL aggregates.
    """
    text_if_invalid = F.expr("IF(reason IS NULL, NULL, line_text)")
    parsed, metrics = stored_with(
        deliveries.parse_lines(lines).withColumn("line_text", text_if_invalid),
        n_refused="count_if(refused)",
        dates=archive.TEST_DATES_SQL,
        **aggregates,
    )
    if metrics["n_refused"]:
        warehouse.append(QUARANTINE, parsed.filter("refused"))
    return parsed, metrics


def log_load(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Record dry-run load statistics for each file not yet logged and return the full log."""
    entries = deliveries.load_log(
        deliveries.parse_lines(lines), warehouse.read(STAGED_ROWS)
    )
    with warehouse.transaction():
        logged = warehouse.read(LOAD_LOG)
        warehouse.append(
            LOAD_LOG, entries.join(logged, ["archive_id", "dropped_at"], "left_anti")
        )
    return warehouse.read(LOAD_LOG)


def add_nodes(warehouse: Warehouse, tests: DataFrame) -> DataFrame:
    """Add an unnamed node for each unknown address in ``tests`` and return the new nodes."""
    with warehouse.transaction():
        return warehouse.append(NODES, _build_new_nodes(warehouse, tests))


def name_nodes(warehouse: Warehouse, new_nodes: DataFrame | None = None) -> DataFrame:
    """Resolve names for stored unnamed nodes and any ``new_nodes`` from the resolver log.

    Return these nodes. They are written only if a name changes; other nodes are never rewritten.
    """
    with warehouse.transaction():
        unnamed = warehouse.read(NODES, UNNAMED_PARTITION)
        unnamed = unnamed if new_nodes is None else unnamed.unionByName(new_nodes)
        resolved = nodes.resolve_names(unnamed, warehouse.read(RESOLVER_ANSWERS))
        resolved, metrics = stored_with(resolved, n_renamed="count_if(renamed)")
        if metrics["n_renamed"]:
            warehouse.replace(NODES, resolved, UNNAMED_PARTITION)
    return resolved


def update_archive(
    warehouse: Warehouse,
    archive_ids: Collection[int] | None = None,
    compare_addresses: bool = False,
) -> DataFrame:
    """Move new staging rows into the archive and return the added measurements.

    Rows with an empty or unknown address are skipped and stay flagged as new. Tests are
    deduplicated against the archive by node id or, with ``compare_addresses``, by address. The
    two differ only where legacy data has multiple nodes for one address.
    """
    with warehouse.transaction(), scratch_scope():
        known_nodes = warehouse.read(NODES)
        measurements = warehouse.read(MEASUREMENTS)
        is_selected = (
            F.lit(True)
            if archive_ids is None
            else F.col("archive_id").isin(list(archive_ids))
        )
        unresolved_sql = "mon_id IS NULL OR src_id IS NULL OR dst_id IS NULL"
        pending = nodes.with_node_ids(
            warehouse.read(STAGED_ROWS, NEW_ROWS), known_nodes
        )
        pending, metrics = stored_with(
            pending.withColumn("is_new", F.expr(unresolved_sql) | ~is_selected),
            lowest_id="min(staging_id)",
            n_held=f"count_if({unresolved_sql})",
            dates=archive.TEST_DATES_SQL,
            count="count(*)",
            days=label_counts_sql(_TEST_DAY, 4 * _MAX_HOT_DAYS),
        )
        if n_unresolved := metrics["n_held"]:
            log.warning(
                "%d staging rows are held back for an empty or unknown address",
                n_unresolved,
            )

        ready = deliveries.with_normal_addresses(pending.filter("NOT is_new"))
        recent = measurements.filter(F.col("measurement_id") >= metrics["lowest_id"])
        new_measurements = archive.build_new_measurements(
            archive.filter_unused_ids(ready, recent),
            metrics["count"],
            archive.filter_by_dates(measurements, metrics["dates"]),
            known_nodes if compare_addresses else None,
        )
        is_hot_day = _is_hot_day(warehouse, metrics["days"], metrics["count"])
        with warehouse.in_place(MEASUREMENTS, is_hot_day), warehouse.in_place(
            STAGED_ROWS, is_hot_day
        ):
            added = append_measurements(warehouse, new_measurements)
            warehouse.replace(STAGED_ROWS, pending, NEW_ROWS)
    return added


def archive_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the new tests in ``lines`` to the archive, bypassing staging, and return them."""
    with warehouse.transaction(), scratch_scope():
        parsed, _ = parse_and_quarantine(warehouse, lines)
        tests, metrics = stored_with(
            deliveries.first_deliveries(parsed), dates=archive.TEST_DATES_SQL
        )
        existing = archive.filter_by_dates(
            warehouse.read(MEASUREMENTS), metrics["dates"]
        )
        new_tests = archive.find_unarchived_tests(
            tests, existing, warehouse.read(NODES)
        )
        new_tests = with_new_ids(
            warehouse, new_tests, "measurement_id", deliveries.ARRIVAL_ORDER
        )
        name_nodes(warehouse, _build_new_nodes(warehouse, new_tests))
        encoded = nodes.with_node_ids(new_tests, warehouse.read(NODES)).fillna(
            0.0, ["measure"]
        )
        return append_measurements(warehouse, encoded.withColumn("is_new", F.lit(True)))


def _stage_lines_with_metrics(
    warehouse: Warehouse,
    lines: DataFrame,
    archive_id: int | None = None,
    **aggregates: str,
) -> tuple[DataFrame, dict, dict]:
    """Like ``stage_lines``, but also return SQL aggregates over the input lines and added rows."""
    with warehouse.transaction(), scratch_scope():
        parsed, line_metrics = parse_and_quarantine(
            warehouse, lines, count="count(*)", **aggregates
        )
        staged = archive.filter_by_dates(
            _clean_staging(warehouse, archive_id), line_metrics["dates"]
        )
        new_tests = deliveries.deduplicate_new_deliveries(
            parsed, line_metrics["count"], staged
        )
        rows, row_metrics = number_rows_with_aggregates(
            new_tests, deliveries.ARRIVAL_ORDER, **aggregates
        )
        last_id = reserve_ids(warehouse, "measurement_id", row_metrics["count"])
        rows = rows.selectExpr(
            "*", f"row_no + {last_id} AS staging_id", "true AS is_new"
        )
        # All new staging rows belong to the same table partition.
        with warehouse.in_place(STAGED_ROWS):
            return warehouse.append(STAGED_ROWS, rows), line_metrics, row_metrics


def _stage_files(
    warehouse: Warehouse, drop_folder: DropFolder, files: Sequence[File]
) -> tuple[DataFrame, list[dict]]:
    """Stage ``files`` and return the added rows, plus each delivery's files and row counts."""
    entries = defaultdict(lambda: {"n_lines": 0, "n_added": 0, "files": []})
    for file in files:
        entries[parse_delivery_path(file)]["files"].append(file._asdict())
    lines = drop_folder.read(warehouse.spark, files)
    counts_sql = label_counts_sql(_DELIVERY_KEY_SQL, len(entries))
    staged, *all_metrics = _stage_lines_with_metrics(warehouse, lines, sizes=counts_sql)
    for count_column, metrics in zip(("n_lines", "n_added"), all_metrics, strict=True):
        for delivery_key, count in metrics["sizes"]:
            archive_id, dropped_at = delivery_key.split(maxsplit=1)
            entries[int(archive_id), datetime.fromisoformat(dropped_at)][
                count_column
            ] = count
    return staged, [
        {"archive_id": archive_id, "dropped_at": dropped_at, **entry}
        for (archive_id, dropped_at), entry in entries.items()
    ]


def _is_hot_day(
    warehouse: Warehouse, day_counts: Sequence[tuple], total_rows: int
) -> Column:
    """Return a predicate for days with enough of ``total_rows`` to justify one file per task."""
    rows_per_task = int(
        warehouse.spark.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    threshold = max(rows_per_task, total_rows // _MAX_HOT_DAYS)
    hot_days = [
        day for day, count in day_counts if day is not None and count > threshold
    ]
    return F.expr(_TEST_DAY).isin(hot_days) if hot_days else F.lit(False)


def _retire_files(
    warehouse: Warehouse, drop_path: str, files: Sequence[File], processed_dir: str
) -> None:
    move_loaded_files(warehouse.spark, drop_path, files, processed_dir)
    warehouse.set_mark(_PENDING_RETIREMENT_MARK, "")


def _build_new_nodes(warehouse: Warehouse, tests: DataFrame) -> DataFrame:
    """Build an unnamed node with a reserved id for each unknown address in ``tests``."""
    unknown_addresses = nodes.find_unknown_addresses(tests, warehouse.read(NODES))
    new_nodes = with_new_ids(
        warehouse, unknown_addresses, "node_id", ("archive_id", "node_ip")
    )
    return NODES.conform(new_nodes.withColumn("node_name", F.lit(None).cast("string")))


def _clean_staging(warehouse: Warehouse, archive_id: int | None = None) -> DataFrame:
    """Delete rows with an empty address, for one or all archives, and return the staging table.

    Only other loaders have written such rows, so staging is scanned for them just once.
    """
    global_mark = "staging is clean"
    mark = (
        global_mark if archive_id is None else f"{global_mark} in archive {archive_id}"
    )
    if not (warehouse.mark(global_mark) or warehouse.mark(mark)):
        is_invalid = deliveries.has_empty_address()
        if archive_id is not None:
            is_invalid &= F.col("archive_id") == archive_id
        invalid_rows = warehouse.read(STAGED_ROWS).filter(is_invalid).select("is_new")
        if affected_partitions := collect_aggregates(
            invalid_rows, flags="collect_set(is_new)"
        )["flags"]:
            # Record the id high-water mark first so that ids of deleted rows are not reused.
            reserve_ids(warehouse, "measurement_id", 0)
            valid_rows = warehouse.read(STAGED_ROWS, affected_partitions).filter(
                ~is_invalid
            )
            with warehouse.in_place(STAGED_ROWS, F.col("is_new")):
                warehouse.replace(STAGED_ROWS, valid_rows, affected_partitions)
        warehouse.set_mark(mark, 1)
    return warehouse.read(STAGED_ROWS)
