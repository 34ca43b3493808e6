"""Jobs that publish the current forecasts.

Reports are warehouse tables, so a rerun replaces them atomically and readers never see partial
output. ``Warehouse.folders`` lists a report's folders, one per set, whose files sort in line order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators import report
from pathcast.operators.archive import to_model_input
from pathcast.operators.backfill import STANDARD_GROUPS
from pathcast.operators.groups import block_of
from pathcast.operators.matching import join_forecasts_to_actuals
from pathcast.operators.sets import ForecastSet
from pathcast.plans import registry
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.layouts import read_links_and_measurements
from pathcast.session import use_utc, materialize, with_setting
from pathcast.sources.tables import MEASUREMENTS, NODES, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, SERIES

LINES_PER_FILE = 1_000_000

CSV_REPORTS = Table(
    "csv_reports", "value string, set_id bigint", ("set_id",), format="text"
)
JSON_REPORTS = Table(
    "json_reports", "value string, set_id bigint", ("set_id",), format="text"
)
SET_REPORTS = Table(
    "set_reports",
    "block int, src_id bigint, dst_id bigint, source string, destination string, idx bigint,"
    " wrt string, grp int, line_no bigint, set_id bigint",
    partition_by=("set_id",),
)
_TITLES = Table("titles", "set_id bigint, title string")


def generate_set_report(
    warehouse: Warehouse,
    archive_name: str,
    group_name: str,
    now: int,
    model: str = "ets",
    per_path: bool = False,
) -> DataFrame:
    """Write and return one set's report, or return an empty DataFrame if no set has these names.

    The report has one line per series or, with ``per_path``, one per path, selected across its
    blocks. ``grp`` is the block of the measurement that supplies the line's timestamp. Ties between
    paths with equal names are broken by node id in chronological reports, and by ``grp`` and that
    measurement's time otherwise.
    """
    fset = registry.find_set(warehouse, model, archive_name, group_name)
    if fset is None:
        return warehouse.read(SET_REPORTS, partitions=[])
    lines = _lines(warehouse, now, fset, per_path)
    return warehouse.replace(
        SET_REPORTS, _arrange_in_line_order(lines), partitions=[fset.set_id]
    )


def publish_csv(
    warehouse: Warehouse,
    now: int,
    only: ForecastSet | None = None,
    per_path: bool = False,
) -> DataFrame:
    """Write every set's report as headerless CSV text and return the numbered lines.

    If ``only`` is given, write just that set's report, using the same lines as
    ``generate_set_report``.
    """
    lines = _lines(warehouse, now, only, per_path).withColumn(
        "line_text", report.csv_line()
    )
    lines = materialize(lines.select("set_id", "line_no", "line_text"))
    _publish(warehouse, CSV_REPORTS, _arrange_in_line_order(lines), only)
    return lines


def publish_json(
    warehouse: Warehouse,
    now: int,
    only: ForecastSet | None = None,
    per_path: bool = False,
) -> DataFrame:
    """Like ``publish_csv``, but write one JSON document per registered set and return its elements.

    Each document is a single file regardless of size. Its lines are numbered and encoded in
    parallel; one task then streams them to the file from Spark's external sort, which can spill.
    """
    sets = [only] if only else registry.list_registered_sets(warehouse)
    titles = [
        {"set_id": fset.set_id, "title": report.report_title(fset)} for fset in sets
    ]
    titles = _TITLES.frame(warehouse.spark, titles)
    lines = _lines(warehouse, now, only, per_path).withColumn(
        "row_json", report.json_row()
    )
    lines = lines.select("set_id", "line_no", "n_lines", "row_json")
    lines = materialize(lines.join(titles, "set_id"))
    documents = report.json_document_lines(lines, titles).repartition("set_id")
    with with_setting(warehouse.spark, "spark.sql.files.maxRecordsPerFile", "0"):
        _publish(
            warehouse,
            JSON_REPORTS,
            documents.sortWithinPartitions("set_id", "line_no"),
            only,
        )
    return lines


def report_from_measurements(
    warehouse: Warehouse,
    now: int,
    model: str = "smooth",
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute the chronological report a backfill would produce, without using stored forecasts."""
    model_input = to_model_input(warehouse.read(MEASUREMENTS))
    dated_forecasts = report.backfilled_forecasts(model_input, model, base, cycles)
    return report.report_entries(dated_forecasts, warehouse.read(NODES), now)


def read_dated_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the current forecast per ``key``, timestamped using the stored measurement links."""
    return report.dated_forecasts(
        forecasts, *read_links_and_measurements(warehouse), key
    )


def read_forecasts_with_actuals(warehouse: Warehouse) -> DataFrame:
    """Return every stored forecast joined to each measurement it was matched to."""
    return join_forecasts_to_actuals(
        read_live_forecasts(warehouse), *read_links_and_measurements(warehouse)
    )


def _lines(
    warehouse: Warehouse, now: int, only: ForecastSet | None, per_path: bool
) -> DataFrame:
    """Build numbered report lines for one set, or for all sets with the stored block as ``grp``."""
    forecasts = read_live_forecasts(warehouse, only and [only.set_id])
    group_col = block_of(only.clause) if only else F.col("block")
    if per_path:
        forecasts = forecasts.withColumn("block", F.lit(None).cast("int"))
    dated_forecasts = read_dated_forecasts(warehouse, forecasts, SERIES)
    entries = report.report_entries(dated_forecasts, warehouse.read(NODES), now)
    with use_utc(warehouse.spark):
        entries = entries.withColumn("grp", group_col)
    is_chronological = (
        only is not None and only.clause.strip() == STANDARD_GROUPS["byTime"]
    )
    return report.number_lines(
        entries, tie_break=() if is_chronological else ("grp", "unix_time")
    )


def _publish(
    warehouse: Warehouse, table: Table, lines: DataFrame, only: ForecastSet | None
) -> None:
    text = lines.withColumnRenamed("line_text", "value")
    warehouse.replace(table, text, partitions=[only.set_id] if only else None)


def _arrange_in_line_order(lines: DataFrame) -> DataFrame:
    """Range-partition and sort so tasks write consecutive lines and a short report is one file."""
    file_no = F.expr(f"(line_no - 1) DIV {LINES_PER_FILE}")
    return lines.repartitionByRange("set_id", file_no).sortWithinPartitions(
        "set_id", "line_no"
    )
