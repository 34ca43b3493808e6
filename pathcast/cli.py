"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pathcast.models.horizons import DEFAULT_HORIZONS
from pathcast.operators.relays import find_best_relays, current_legs
from pathcast.operators.sets import ForecastSet
from pathcast.plans import (
    backfill,
    forecast_store,
    forecasting,
    ingest,
    layouts,
    maintenance,
    registry,
    reports,
    series,
    training,
)
from pathcast.session import build_session
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.tables import (
    NODES,
    REGISTRY_REQUESTS,
    RESOLVER_ANSWERS,
    SERVICE_TABLES,
)
from pathcast.sources.warehouse import Warehouse
from pathcast.streaming.intake import service_job
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, Mode

Command = Callable[[Warehouse, Namespace], None]

_LOG_TABLES = (ingest.DELIVERY_LOG, ingest.QUARANTINE, forecasting.RUN_LOG)
_TABLES = {table.name: table for table in (*SERVICE_TABLES, *_LOG_TABLES)}
_FORMATS = {
    "csv": (reports.publish_csv, reports.CSV_REPORTS),
    "json": (reports.publish_json, reports.JSON_REPORTS),
}

_OPTIONS = {
    "model_name": {"metavar": "MODEL"},
    "archive_name": {"metavar": "ARCHIVE"},
    "group_name": {"metavar": "GROUP"},
    "drop": {"metavar": "DROP_FOLDER"},
    "answers": {"metavar": "PARQUET", "help": "rows of node_ip, asked_at and answer"},
    "file": {"metavar": "CSV", "help": "a plain file of six-field lines"},
    "pairs": {"metavar": "PARQUET", "help": "rows of archive_id, src_id and dst_id"},
    "output": {"metavar": "FOLDER", "help": "where to write; it must not exist"},
    "table": {"choices": list(_TABLES)},
    "format": {"choices": list(_FORMATS)},
    "--snapshot": {"help": "folder of <table>.parquet files to start from"},
    "--clause": {"required": True, "help": "SQL over unix_time that gives the block"},
    "--time-block": {
        "type": int,
        "required": True,
        "help": "calendar field the clause stands for",
    },
    "--ranking": {
        "type": int,
        "required": True,
        "help": "the highest-ranking set is served",
    },
    "--enabled": {"dest": "status_name", "action": "store_const", "const": "Enabled"},
    "--run-id": {"required": True, "help": "names the run; give it again to resume"},
    "--base": {"type": int, "default": HISTORY_LENGTH, "help": "values in a history"},
    "--cycles": {
        "type": int,
        "default": FORECAST_HORIZON,
        "help": "forecasts per series and step",
    },
    "--mode": {"type": Mode, "choices": list(Mode), "default": Mode.CATCHUP},
    "--zone": {
        "default": "UTC",
        "help": "time zone of the blocks, such as America/Chicago",
    },
    "--drain": {"action": "store_true", "help": "go on until no backlog is left"},
    "--archives": {
        "nargs": "+",
        "metavar": "ARCHIVE",
        "help": "leave other archives alone",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--now": {"type": int, "help": "epoch seconds; the present by default"},
    "--per-path": {
        "action": "store_true",
        "help": "one line per path, across its blocks",
    },
    "--retired": {"help": "where loaded files go; DROP_FOLDER-retired by default"},
    "--limit": {
        "type": int,
        "default": 6 * FORECAST_HORIZON,
        "help": "longest backlog that is worked off",
    },
    "--steps": {
        "type": int,
        "default": DEFAULT_HORIZONS,
        "help": "how far to look ahead",
    },
    "--sources": {"nargs": "+", "default": [], "metavar": "ADDRESS"},
    "--destinations": {"nargs": "+", "default": [], "metavar": "ADDRESS"},
    "--since": {"type": int, "help": "epoch seconds"},
    "--buckets": {"type": int, "help": "as many as shuffle partitions by default"},
    "--before": {"type": int, "required": True, "help": "epoch seconds"},
}
_FORECAST_SET_OPTIONS = ("model_name", "archive_name", "group_name")
_DROP_FOLDER_OPTIONS = ("drop", "--retired")
_STEP_OPTIONS = ("--run-id", "--base", "--cycles", "--mode", "--zone")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with these options. Its docstring is the help text."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


@_register_command("--snapshot", "--zone")
def init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the warehouse, empty or on top of existing tables."""
    if args.snapshot:
        warehouse.adopt(args.snapshot)
    registry.create_registry_tables(warehouse)
    series.index_frontiers(warehouse, args.zone)


@_register_command("archive_name")
def add_archive(warehouse: Warehouse, args: Namespace) -> None:
    """Register a metric."""
    registry.add_archives(
        warehouse, _build_registry_request(warehouse, "add_archive", args)
    ).show()


@_register_command("group_name", "--clause", "--time-block")
def add_group(warehouse: Warehouse, args: Namespace) -> None:
    """Register a grouping that splits a path's history into series."""
    registry.add_groups(
        warehouse, _build_registry_request(warehouse, "add_group", args)
    ).show()


@_register_command(*_FORECAST_SET_OPTIONS, "--ranking", "--enabled")
def add_set(warehouse: Warehouse, args: Namespace) -> None:
    """Register a model for an archive and a group."""
    registry.add_sets(
        warehouse, _build_registry_request(warehouse, "add_model", args)
    ).show()


@_register_command(*_FORECAST_SET_OPTIONS)
def check_set(warehouse: Warehouse, args: Namespace) -> None:
    """Show whether a forecast set exists, whether it is enabled, and how much it has stored."""
    registry.check_sets(
        warehouse, _build_registry_request(warehouse, "check_model", args)
    ).show(truncate=False)


@_register_command(*_FORECAST_SET_OPTIONS)
def drop_set(warehouse: Warehouse, args: Namespace) -> None:
    """Delete a forecast set along with its forecasts and links."""
    print(
        "dropped sets:",
        registry.drop_sets(
            warehouse, _build_registry_request(warehouse, "drop_model", args)
        ),
    )


@_register_command("answers")
def name_nodes(warehouse: Warehouse, args: Namespace) -> None:
    """Append reverse DNS answers to the resolver log and fill in missing node hostnames."""
    with warehouse.transaction():
        warehouse.append(RESOLVER_ANSWERS, warehouse.spark.read.parquet(args.answers))
        ingest.name_nodes(warehouse)


@_register_command(*_DROP_FOLDER_OPTIONS)
def load(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest pending files from the drop folder into the archive."""
    print(
        "measurements added:",
        ingest.ingest(warehouse, _build_drop_folder(args)).count(),
    )


@_register_command("file", "archive_name")
def load_file(warehouse: Warehouse, args: Namespace) -> None:
    """Stage one file for an archive; the next load or hourly run archives its rows."""
    print(
        "rows staged:",
        ingest.load_file(warehouse, args.file, args.archive_name).count(),
    )


@_register_command(*_FORECAST_SET_OPTIONS, *_STEP_OPTIONS, "--drain")
def roll(warehouse: Warehouse, args: Namespace) -> None:
    """Generate forecasts and match them to measurements for one set, even if it is disabled."""
    forecast_set = _get_forecast_set(warehouse, args)
    forecasting.roll(
        warehouse,
        args.run_id,
        [forecast_set],
        drain=args.drain,
        **_get_step_kwargs(args)
    )


@_register_command(
    *_FORECAST_SET_OPTIONS, "--run-id", "--limit", "--base", "--cycles", "--zone"
)
def skip_backlog(warehouse: Warehouse, args: Namespace) -> None:
    """Restart one set's series from their latest measurements if the backlog exceeds the limit."""
    settings = {
        name: getattr(args, name) for name in ("limit", "base", "cycles", "zone")
    }
    forecast_sets = [_get_forecast_set(warehouse, args)]
    new_forecasts = forecasting.skip_backlog(
        warehouse, args.run_id, forecast_sets, **settings
    )
    print("series restarted:", new_forecasts.filter("seq = 1").count())


@_register_command(*_STEP_OPTIONS)
def generate(warehouse: Warehouse, args: Namespace) -> None:
    """Generate forecasts and match them to measurements for every enabled set."""
    forecasting.generate(warehouse, args.run_id, **_get_step_kwargs(args))


@_register_command(*_DROP_FOLDER_OPTIONS, *_STEP_OPTIONS, "--archives")
def hourly(warehouse: Warehouse, args: Namespace) -> None:
    """Run load followed by generate. Intended as the scheduled job."""
    drop_folder = _build_drop_folder(args)
    forecasting.run_hourly(
        warehouse,
        drop_folder,
        args.run_id,
        archives=args.archives,
        **_get_step_kwargs(args)
    )


@_register_command(*_DROP_FOLDER_OPTIONS, "--base", "--cycles", "--zone", "--interval")
def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Run load and generate as a streaming job, once per micro-batch of new files."""
    job = service_job(
        warehouse, _build_drop_folder(args), args.base, args.cycles, args.zone
    )
    if args.interval:
        job.start(args.interval).awaitTermination()
    else:
        job.drain()


@_register_command("--zone")
def settle(warehouse: Warehouse, args: Namespace) -> None:
    """Match the pending forecasts without refitting."""
    outcome = forecasting.settle_pending(warehouse, args.zone)
    print("forecasts settled:", outcome.filter("NOT is_new").count())


@_register_command("--base", "--cycles", "--zone")
def start_over(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild all stored forecasts from each set's full history, e.g. after a time zone change."""
    forecasting.rebuild_forecasts(
        warehouse, args.zone, base=args.base, cycles=args.cycles
    )


@_register_command("model_name", "--base", "--cycles", "--zone")
def rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill every series by time and by hour, and print the output folders."""
    backfill.rebuild(
        warehouse, args.model_name, base=args.base, cycles=args.cycles, zone=args.zone
    )
    print(*warehouse.folders(backfill.BACKFILL), sep="\n")


@_register_command(*_FORECAST_SET_OPTIONS, "--steps", "--base", "--cycles", "--zone")
def horizons(warehouse: Warehouse, args: Namespace) -> None:
    """Write multi-step forecasts with bounds for one set, and print the output folder."""
    forecast_set = _get_forecast_set(warehouse, args)
    training.forecast_horizons(
        warehouse, [forecast_set], args.steps, args.base, args.cycles, args.zone
    )
    print(*warehouse.folders(training.SET_HORIZONS, [forecast_set.set_id]), sep="\n")


@_register_command(*_FORECAST_SET_OPTIONS, "output")
def relays(warehouse: Warehouse, args: Namespace) -> None:
    """Write the best relay for each path in one set."""
    forecasts = forecast_store.read_live_forecasts(
        warehouse, [_get_forecast_set(warehouse, args).set_id]
    )
    find_best_relays(current_legs(forecasts, warehouse.read(NODES))).write.parquet(
        args.output
    )


@_register_command("output", "--sources", "--destinations", "--since")
def look_up(warehouse: Warehouse, args: Namespace) -> None:
    """Export the measurements for the given source or destination hosts."""
    measurements = layouts.read_host_measurements(
        warehouse, args.sources, args.destinations, args.since
    )
    measurements.write.parquet(args.output)


@_register_command("pairs", "output")
def estimate(warehouse: Warehouse, args: Namespace) -> None:
    """Train per-node factors and estimate the rates for the given node pairs."""
    training.train_node_factors(warehouse)
    pairs = warehouse.spark.read.parquet(args.pairs)
    training.estimate_pairs(warehouse, pairs).write.parquet(args.output)


@_register_command("format", *_FORECAST_SET_OPTIONS, "--now", "--per-path")
def report(warehouse: Warehouse, args: Namespace) -> None:
    """Write the report for one set and print its output folder."""
    write_report, table = _FORMATS[args.format]
    forecast_set = _get_forecast_set(warehouse, args)
    write_report(warehouse, _resolve_now(args), forecast_set, args.per_path)
    print(*warehouse.folders(table, [forecast_set.set_id]), sep="\n")


@_register_command("format", "--now")
def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write the reports for all sets and print their output folders."""
    write_report, table = _FORMATS[args.format]
    write_report(warehouse, _resolve_now(args))
    print(*warehouse.folders(table), sep="\n")


@_register_command("table")
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small folders that repeated runs have appended to a table."""
    maintenance.compact(warehouse, _TABLES[args.table])


@_register_command("--buckets")
def lay_out(warehouse: Warehouse, args: Namespace) -> None:
    """Build or compact the clustered and bucketed copies used for host lookups and link joins."""
    layouts.cluster_by_host(warehouse)
    layouts.bucket_by_measurement(warehouse, args.buckets)


@_register_command("--before")
def prune_staging(warehouse: Warehouse, args: Namespace) -> None:
    """Delete old staging rows that have already been archived."""
    maintenance.prune_staging(warehouse, args.before)


@_register_command("--before", "--zone")
def expire(warehouse: Warehouse, args: Namespace) -> None:
    """Delete old settled forecasts that no frontier or report depends on."""
    outcomes = maintenance.expire_forecasts(warehouse, args.before, args.zone)
    outcomes.groupBy("outcome").count().show()


@_register_command()
def merge_nodes(warehouse: Warehouse, _args: Namespace) -> None:
    """Merge nodes whose addresses differ only in case or padding."""
    maintenance.merge_duplicate_nodes(warehouse).groupBy("kind").count().show()


@_register_command()
def unused_folders(warehouse: Warehouse, _args: Namespace) -> None:
    """List the folders that are no longer referenced by any table."""
    print(*warehouse.unused_folders(), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed ``command`` is the handler to call."""
    parser = argparse.ArgumentParser(
        prog="pathcast", description="Forecast path throughput."
    )
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument(
        "--plugin",
        action="append",
        default=[],
        help="module to import; it can register models",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pathcast").setLevel(logging.INFO)
    spark = build_session()
    for module in args.plugin:
        importlib.import_module(module)
    args.command(Warehouse(spark, args.warehouse), args)


def _build_registry_request(
    warehouse: Warehouse, verb: str, args: Namespace
) -> DataFrame:
    """Build a single-row registry request from the arguments, with the current time as its id."""
    request = {**vars(args), "verb": verb, "request_id": time.time_ns()}
    return REGISTRY_REQUESTS.frame(warehouse.spark, [request])


def _get_forecast_set(warehouse: Warehouse, args: Namespace) -> ForecastSet:
    forecast_set = registry.find_set(
        warehouse, args.model_name, args.archive_name, args.group_name
    )
    if forecast_set is None:
        raise SystemExit("there is no such set")
    return forecast_set


def _build_drop_folder(args: Namespace) -> DropFolder:
    return DropFolder(args.drop, retired=args.retired)


def _get_step_kwargs(args: Namespace) -> dict:
    return {
        "base": args.base,
        "cycles": args.cycles,
        "mode": args.mode,
        "zone": args.zone,
    }


def _resolve_now(args: Namespace) -> int:
    return int(time.time()) if args.now is None else args.now
