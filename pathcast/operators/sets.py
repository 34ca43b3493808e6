"""Forecast sets and the series into which they partition an archive.

All sets are processed in one query plan. A path's rows for which the grouping clause evaluates to
null form their own series.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.operators.archive import filter_by_archive_days, to_model_input
from pathcast.operators.groups import block_of, collect_registry, find_failing_clauses
from pathcast.operators.lookup import with_measurement
from pathcast.operators.ordered import OrderedSeries
from pathcast.session import use_time_zone
from pathcast.terms import (
    BLOCK_KEY,
    BLOCK_FROM_KEY,
    PATH,
    SERIES,
    SERIES_KEY,
    SHARED_SERIES,
    TIME_ORDER,
)

log = logging.getLogger(__name__)

_FRONTIER_COLUMNS = ("frontier_time", "frontier_id")


def sort_key_sql(unix_time: str, measurement_id: str) -> str:
    """Return SQL that packs the pair into one numeric sort key, as ``max(struct)`` needs a sort."""
    return f"{unix_time} * {2**64}BD + {measurement_id}"


@dataclass(frozen=True)
class ForecastSet:
    """A model applied to an archive with a grouping clause."""

    set_id: int
    model_name: str
    archive_id: int
    clause: str
    archive_name: str | None = None
    group_name: str | None = None
    enabled: bool = True
    ranking: int = 0


def collect_sets(catalog: DataFrame) -> list[ForecastSet]:
    """Collect the sets listed by ``operators.registry.build_set_catalog`` to the driver."""
    columns = [field.name for field in fields(ForecastSet)]
    return [ForecastSet(*row) for row in collect_registry(catalog.selectExpr(*columns))]


def filter_valid_sets(
    df: DataFrame, sets: Sequence[ForecastSet], zone: str = "UTC"
) -> list[ForecastSet]:
    """Return the sets whose clause can be evaluated on their archive's rows, and log the rest."""
    failing_clauses = find_failing_clauses(
        df, {fset.clause: fset.clause for fset in sets}, zone
    )
    valid_sets = []
    for fset in sets:
        error = None
        if fset.clause in failing_clauses:
            archive_df = df.filter(F.col("archive_id") == fset.archive_id)
            error = find_failing_clauses(archive_df, {fset: fset.clause}, zone).get(
                fset
            )
        if error is None:
            valid_sets.append(fset)
        else:
            log.warning(
                "the clause of set %d cannot be evaluated: %s", fset.set_id, error
            )
    return valid_sets


def filter_by_sets(df: DataFrame, sets: Iterable[ForecastSet]) -> DataFrame:
    """Keep the rows whose ``set_id`` matches one of ``sets``."""
    return df.filter(F.col("set_id").isin([fset.set_id for fset in sets]))


def with_series_key(df: DataFrame) -> DataFrame:
    """Replace ``block`` with ``block_key`` so that ``df`` can be joined on ``SERIES_KEY``."""
    return df.selectExpr("* EXCEPT (block)", BLOCK_KEY)


def filter_by_series(
    df: DataFrame, series: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows that belong to one of ``series``, or exclude them with ``left_anti``."""
    filtered = df.selectExpr("*", BLOCK_KEY).join(
        with_series_key(series), list(SERIES_KEY), how
    )
    return filtered.select(df.columns)


def set_attribute(sets: Sequence[ForecastSet], name: str) -> Column:
    """Return a column mapping ``set_id`` to the set's attribute ``name``; null for other sets."""
    entries = (
        F.lit(item) for fset in sets for item in (fset.set_id, getattr(fset, name))
    )
    return F.create_map(*entries)[F.col("set_id")] if sets else F.lit(None)


def explode_by_set(
    df: DataFrame, sets: Sequence[ForecastSet], zone: str = "UTC", outer: bool = False
) -> DataFrame:
    """Replicate each row for every set of its archive, adding ``set_id`` and ``block``.

    With ``outer``, rows that belong to no set are kept, with both columns null.
    """
    set_id = _explode_mapped_ids(
        "archive_id", ((fset.archive_id, fset.set_id) for fset in sets), outer
    )
    return _with_set_block(df.withColumn("set_id", set_id), sets, zone)


@dataclass(frozen=True)
class SetSeries:
    """The series of a list of valid sets, and their coverage by stored forecasts.

    Sets with the same archive and clause share their series, and the first of them is the lead set.
    Shared series are counted or sorted once, keyed by ``SHARED_SERIES``, and only then replicated
    per set, so adding a model to an existing grouping needs no extra shuffle of the archive.

    Optional precomputed inputs avoid work: an up-to-date ``frontier_index`` lets ``frontiers`` skip
    joining the full link history, ``counted`` lets ``sizes`` skip its scan, and ``tallied`` lets
    ``standings`` skip both. ``by_id`` is a copy of the measurements optimized for joins on their
    id. Clauses are evaluated in the time zone ``zone``.
    """

    measurements: DataFrame
    forecasts: DataFrame
    forecast_map: DataFrame
    sets: Sequence[ForecastSet]
    frontier_index: DataFrame | None = None
    zone: str = "UTC"
    counted: DataFrame | None = None
    tallied: DataFrame | None = None
    by_id: DataFrame | None = None

    @property
    def set_ids(self) -> list[int]:
        """The ids of the sets."""
        return [fset.set_id for fset in self.sets]

    def rows(self) -> DataFrame:
        """Return one row per measurement and shared series that it belongs to."""
        lead_sets = list(dict.fromkeys(self._leads().values()))
        df = explode_by_set(
            to_model_input(self.measurements, "is_new"), lead_sets, self.zone
        )
        return df.selectExpr("* EXCEPT (set_id, block)", "set_id AS lead_id", BLOCK_KEY)

    def sizes(self) -> DataFrame:
        """Return ``n_rows``, ``n_new`` and ``newest`` (max ``sort_key_sql``) per shared series."""
        if self.counted is not None:
            return self.counted
        return (
            self.rows()
            .groupBy(*SHARED_SERIES)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if("is_new").alias("n_new"),
                F.expr(f"max({sort_key_sql(*TIME_ORDER)}) AS newest"),
            )
        )

    def standings(self) -> DataFrame:
        """Return the ``sizes`` and frontier, if any, per set and series.

        ``days`` is null unless ``tallied`` is provided.
        """
        if self.tallied is not None:
            return self.tallied
        sizes = self.for_each_set(self.sizes()).withColumn(
            "days", F.lit(None).cast("array<int>")
        )
        return sizes.join(with_series_key(self.frontiers()), list(SERIES_KEY), "left")

    def on_days(self, series: DataFrame, days: Column) -> "SetSeries":
        """Return a copy with the measurements filtered to the archive ``days`` in ``series``."""
        archive_id = set_attribute(self.sets, "archive_id").alias("archive_id")
        archive_days = series.select(archive_id, F.explode(days).alias("day"))
        return replace(
            self, measurements=filter_by_archive_days(self.measurements, archive_days)
        )

    def ordered(self, before: int = 0, after: int = 0) -> OrderedSeries:
        """Return ``rows`` as a time-ordered series that supports the given window frame bounds."""
        return OrderedSeries(self.rows(), SHARED_SERIES, TIME_ORDER, before, after)

    def with_lead(self, df: DataFrame) -> DataFrame:
        """Add the shared series key to rows with ``set_id`` and ``block``, dropping other sets."""
        pairs = ((set_id, lead.set_id) for set_id, lead in self._leads().items())
        return df.withColumn(
            "lead_id", _explode_mapped_ids("set_id", pairs)
        ).selectExpr("*", BLOCK_KEY)

    def for_each_set(self, df: DataFrame) -> DataFrame:
        """Replicate rows per ``set_id`` sharing them, with ``block`` and any attached frontier."""
        pairs = ((lead.set_id, set_id) for set_id, lead in self._leads().items())
        frontier_cols = (
            name for name in _FRONTIER_COLUMNS if f"{name}_by_set" in df.columns
        )
        return df.withColumn(
            "set_id", _explode_mapped_ids("lead_id", pairs)
        ).selectExpr(
            "*",
            BLOCK_FROM_KEY,
            *(f"{name}_by_set[set_id] AS {name}" for name in frontier_cols),
        )

    def links(self) -> DataFrame:
        """Return these sets' forecast-measurement id pairs, with ``set_id`` and ``is_new``."""
        forecasts = filter_by_sets(self.forecasts, self.sets).select(
            "set_id", "forecast_id", "is_new"
        )
        return self.forecast_map.select("forecast_id", "measurement_id").join(
            forecasts, "forecast_id"
        )

    def matched_rows(self) -> DataFrame:
        """Return the ``links`` within each set's archive, with measurement series and time."""
        measurements = self.measurements if self.by_id is None else self.by_id
        linked = with_measurement(
            self.links(), measurements.select(*PATH, *TIME_ORDER), self.forecast_map
        )
        in_set_archive = F.col("archive_id") == set_attribute(self.sets, "archive_id")
        return _with_set_block(linked.filter(in_set_archive), self.sets, self.zone)

    def frontiers(self) -> DataFrame:
        """Return each series' frontier (latest linked row) and linked row count ``n_matched``.

        Series with no linked rows are omitted.
        """
        if self.frontier_index is not None:
            return filter_by_sets(self.frontier_index, self.sets)
        return (
            self.matched_rows()
            .groupBy(*SERIES)
            .agg(
                F.max("unix_time").alias("frontier_time"),
                F.max(F.struct(*TIME_ORDER))["measurement_id"].alias("frontier_id"),
                F.count_distinct("measurement_id").alias("n_matched"),
            )
        )

    def with_frontiers(self, series: OrderedSeries, df: DataFrame) -> DataFrame:
        """Add a ``<column>_by_set`` map for each frontier column to the rows of ``series``."""
        map_cols = (
            F.expr(f"map_from_entries(collect_list((set_id, {name}))) AS {name}_by_set")
            for name in _FRONTIER_COLUMNS
        )
        frontiers = (
            self.with_lead(self.frontiers()).groupBy(*SHARED_SERIES).agg(*map_cols)
        )
        return series.attach(df, frontiers)

    def _leads(self) -> dict[int, ForecastSet]:
        lead_by_key: dict[tuple[int, str], ForecastSet] = {}
        return {
            fset.set_id: lead_by_key.setdefault((fset.archive_id, fset.clause), fset)
            for fset in self.sets
        }


def _with_set_block(df: DataFrame, sets: Sequence[ForecastSet], zone: str) -> DataFrame:
    """Add ``block`` by evaluating the grouping clause of each row's set."""
    set_ids_by_clause = defaultdict(list)
    for fset in sets:
        set_ids_by_clause[fset.clause].append(fset.set_id)
    block = F.lit(None).cast("int")
    for clause, set_ids in set_ids_by_clause.items():
        block = F.when(F.col("set_id").isin(set_ids), block_of(clause)).otherwise(block)
    with use_time_zone(df.sparkSession, zone):
        return df.withColumn("block", block)


def _explode_mapped_ids(
    column: str, pairs: Iterable[tuple[int, int]], outer: bool = False
) -> Column:
    """Generate one row for each id that ``pairs`` maps the value of ``column`` to."""
    ids_by_key = defaultdict(list)
    for key, mapped_id in pairs:
        ids_by_key[key].append(f"{mapped_id}L")
    entries = ", ".join(
        f"{key}L, array({', '.join(ids)})" for key, ids in ids_by_key.items()
    )
    id_array = F.expr(f"CAST(map({entries}) AS MAP<BIGINT, ARRAY<BIGINT>>)[{column}]")
    return F.explode_outer(id_array) if outer else F.explode(id_array)
