"""Build the report of each path's current forecast in Mbps and its age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.units import throughput_index, format_elapsed_hours
from pathcast.models.named import with_forecast
from pathcast.operators.frames import collect_latest_points
from pathcast.operators.lookup import with_measurement
from pathcast.operators.nodes import with_endpoint_names
from pathcast.operators.ordered import OrderedSeries
from pathcast.operators.sets import ForecastSet
from pathcast.session import materialize
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, PATH

JSON_ROW_SCHEMA = "src string, dst string, idx bigint, wrt string, grp int"


def current_forecasts(forecasts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``forecast_id`` and ``fcast`` to report, and the ``dating_id``, per ``key``.

    The candidates are the last settled forecast and the first pending one. The newer is reported;
    the older (``dating_id``), which normally has a linked measurement, determines the age. If there
    is only one candidate, it is used for both.
    """
    settled_id = "IF(is_new, NULL, forecast_id)"
    pending_id = "IF(is_new, forecast_id, NULL)"
    use_settled = "pending_id IS NULL OR settled_id > pending_id"
    return (
        forecasts.groupBy(*key)
        .agg(
            F.expr(f"max({settled_id}) AS settled_id"),
            F.expr(f"max_by(fcast, {settled_id}) AS settled_fcast"),
            F.expr(f"min({pending_id}) AS pending_id"),
            F.expr(f"min_by(fcast, {pending_id}) AS pending_fcast"),
        )
        .selectExpr(
            *key,
            "greatest(settled_id, pending_id) AS forecast_id",
            f"IF({use_settled}, settled_fcast, pending_fcast) AS fcast",
            "least(settled_id, pending_id) AS dating_id",
        )
    )


def with_dated_time(
    current: DataFrame, forecast_map: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Add ``dated_time``, the time of the latest measurement linked to ``dating_id``, or null."""
    linked = _join_linked_times(current.select("dating_id"), forecast_map, measurements)
    latest_times = linked.groupBy("dating_id").agg(
        F.max("unix_time").alias("dated_time")
    )
    return current.join(latest_times, "dating_id", "left")


def dated_forecasts(
    forecasts: DataFrame,
    forecast_map: DataFrame,
    measurements: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return the current ``fcast`` and latest linked measurement's ``unix_time`` per ``key``.

    Keys whose ``dating_id`` has no linked measurement are dropped.
    """
    current = current_forecasts(forecasts, key).drop("forecast_id")
    return (
        _join_linked_times(current, forecast_map, measurements)
        .groupBy(*key)
        .agg(F.max("fcast").alias("fcast"), F.max("unix_time").alias("unix_time"))
    )


def backfilled_forecasts(
    df: DataFrame,
    model: str,
    history_length: int = HISTORY_LENGTH,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Return each path's ``seq``, ``fcast`` and ``unix_time`` as reported after a backfill.

    A path's row count determines its last forecast origin, so only its latest rows are needed.
    """
    row_counts = (
        df.groupBy(*PATH)
        .agg(F.count("*").alias("n_rows"))
        .filter(f"n_rows > {history_length}")
    )
    windows = (
        collect_latest_points(df, PATH, history_length + horizon)
        .join(row_counts, list(PATH))
        .selectExpr(
            "*",
            f"CAST((n_rows - {history_length + 1}) % {horizon} + 1 AS INT) AS n_matched",
        )
        .selectExpr("*", f"least(n_matched + 1, {horizon}) AS seq")
        .selectExpr(
            *PATH,
            "seq",
            "element_at(points, -1).unix_time AS unix_time",
            f"slice(points.measure, seq - {history_length + 1} - n_matched, {history_length + 1} - seq) AS window",
        )
    )
    return with_forecast(windows, model)


def report_entries(forecasts: DataFrame, nodes: DataFrame, now: int) -> DataFrame:
    """Add endpoint names, throughput index ``idx`` and age ``wrt``; drop unknown endpoints."""
    return (
        with_endpoint_names(forecasts, nodes)
        .filter("ends_known")
        .withColumns(
            {
                "idx": throughput_index(F.col("fcast")),
                "wrt": format_elapsed_hours(F.col("unix_time"), now),
            }
        )
    )


def number_lines(entries: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Add each entry's ``line_no`` within its set's report, and the total line count ``n_lines``.

    Lines are sorted by name (case-insensitive), then by the ``tie_break`` columns, then by series.
    """
    name_keys = {
        "source_key": F.lower("source"),
        "destination_key": F.lower("destination"),
    }
    order = (*name_keys, *tie_break, "src_id", "dst_id", "block")
    series = OrderedSeries(
        materialize(entries.withColumns(name_keys)), ["set_id"], order
    )
    return series.numbered(series.rows).selectExpr(
        *entries.columns, "pos AS line_no", "n_rows AS n_lines"
    )


def csv_line() -> Column:
    """Format an entry as unquoted ``source,destination,idx,wrt,grp``, leaving nulls empty."""
    fields = ("source", "destination", "idx", "wrt", "grp")
    return F.concat_ws(
        ",", *(F.expr(f"coalesce(string({name}), '')") for name in fields)
    )


def json_row() -> Column:
    """Serialize an entry as JSON matching ``JSON_ROW_SCHEMA``, including null fields."""
    entry = F.expr("struct(source AS src, destination AS dst, idx, wrt, grp)")
    return F.to_json(entry, {"ignoreNullFields": "false"})


def report_title(forecast_set: ForecastSet) -> str:
    """Return the title of a set's JSON document."""
    return f"Forecast indexes - Archive: {forecast_set.archive_name} - Grouping: {forecast_set.group_name}"


def json_document_lines(lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the lines of one JSON document ``{"name": ..., "rows": [...]}`` per set.

    Each element of ``rows`` is a JSON-encoded string, as downstream consumers expect. The first
    line opens the document and the last closes it, so no single row has to hold a whole report.
    """

    def json_quote(column: str) -> str:
        return f"regexp_replace(to_json(array({column})), r'\\A\\[|\\]\\z', '')"

    line_sql = f"""concat(IF(line_no > 1, '', concat('{{"name":', {json_quote("title")}, ',"rows":[')),
                      IF(row_json IS NULL, '', {json_quote("row_json")}),
                      IF(line_no < n_lines, ',', ']}}'))"""
    empty_reports = titles.join(lines.filter("line_no = 1"), "set_id", "left_anti")
    return lines.unionByName(empty_reports, allowMissingColumns=True).selectExpr(
        "set_id", "coalesce(line_no, 1) AS line_no", f"{line_sql} AS line_text"
    )


def _join_linked_times(
    current: DataFrame, forecast_map: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Join each row to every measurement linked to its ``dating_id``, adding ``unix_time``."""
    links = current.join(forecast_map, F.col("dating_id") == F.col("forecast_id"))
    times = measurements.select("measurement_id", "unix_time")
    return with_measurement(links, times, forecast_map).filter("unix_time IS NOT NULL")
