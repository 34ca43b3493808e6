"""Skew-resistant window functions over ordered series of any length.

``Window.partitionBy(key)`` sends a whole series to one task, and a single hot path can account for
a third of an archive. ``OrderedSeries`` range-partitions such a series into slices at sampled
boundaries, runs windows per slice, and then corrects for the boundaries:

* window frames: rows near a boundary are replicated into the adjacent slice as context rows;
* row numbers and running aggregates: each slice is offset by the totals of the preceding slices.

Only long series are split, and the number of boundaries is capped regardless of data size, so the
boundaries and the per-slice corrections can be broadcast. The rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.session import parallelism, stored_with

SLICE_ROWS_SETTING = "spark.pathcast.sliceRows"
MIN_SLICE_ROWS = 32_768
MAX_SLICES = 65_536
SLICES_PER_TASK = 16
MIN_SAMPLES_PER_SLICE = 32

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
# monotonically_increasing_id() stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33
_MAX_PARTITIONS = 1 << 24


class OrderedSeries:
    """Rows partitioned by ``key`` and sorted by ``order``, prepared for window functions.

    Keys must not be null, and ``order`` must be unique within a series. ``before`` and ``after``
    are the maximum numbers of preceding and following rows in a window frame. The input is scanned
    more than once, so materialize it if it is expensive to compute.

    Attributes:
        rows: The input with two extra columns. ``slice`` is 0 for an unsplit series and 1-based
            otherwise. ``own`` is false for context rows: filter on it after applying the windows.
        window: The window spec to use on ``rows``.
        size: The number of input rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
    ):
        self._key = list(key)
        self._order = list(order)
        self._slice_key = [*key, "slice"]
        self.window = Window.partitionBy(*self._slice_key).orderBy(*order)
        self._whole_series = Window.partitionBy(*key)
        self._earlier_slices = self._whole_series.orderBy("slice").rowsBetween(
            _FIRST, -1
        )
        self.size = rows.count()
        self._cuts, max_markers = self._choose_cuts(rows, before, after)
        self.rows = self._assign_slices(rows, max_markers)

    def numbered(self, rows: DataFrame, **conditions: str) -> DataFrame:
        """Add the 1-based row number ``pos`` and series length ``n_rows`` to unfiltered ``rows``.

        Each keyword argument adds a column counting the series' rows that match its SQL condition.
        """
        count_conditions = {"n_rows": "true", **conditions}
        slice_window = self.window.rowsBetween(_FIRST, _LAST)
        local_df = rows.select(
            "*",
            F.row_number().over(self.window).cast("bigint").alias("pos"),
            *(
                F.count(F.expr(f"IF({condition}, 1, NULL)"))
                .over(slice_window)
                .alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        if self._cuts is None:
            return local_df

        by_slice = rows.filter("slice > 0").groupBy(*self._slice_key)
        slice_counts = by_slice.agg(
            F.expr("count_if(_home < slice) AS _context"),
            *(
                F.expr(f"count_if(own AND ({cond})) AS {name}")
                for name, cond in count_conditions.items()
            ),
        )
        preceding_count = F.coalesce(
            F.sum("n_rows").over(self._earlier_slices), F.lit(0)
        )
        corrections = slice_counts.select(
            *self._slice_key,
            (preceding_count - F.col("_context")).alias("_shift"),
            *(
                F.sum(name).over(self._whole_series).alias(f"_{name}")
                for name in count_conditions
            ),
        )
        corrected_counts = {
            name: F.coalesce(f"_{name}", name) for name in count_conditions
        }
        return (
            local_df.join(F.broadcast(corrections), self._slice_key, "left")
            .withColumns(
                {"pos": F.expr("pos + coalesce(_shift, 0)"), **corrected_counts}
            )
            .drop("_shift", *(f"_{name}" for name in count_conditions))
        )

    def running_count(self, rows: DataFrame, name: str, condition: str) -> DataFrame:
        """Add a running count, per series, of the rows that match the SQL ``condition``."""
        return self.running_sum(rows, name, F.expr(f"IF({condition}, 1L, 0L)"))

    def running_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a running sum of ``value`` per series."""
        return self._running(
            rows, name, value, F.sum, f"{name} + coalesce(_carried, 0)"
        )

    def running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a running maximum of ``value`` per series."""
        return self._running(rows, name, value, F.max, f"greatest({name}, _carried)")

    def attach(self, rows: DataFrame, per_series: DataFrame) -> DataFrame:
        """Left-join a one-row-per-series table, replicated by slice to reuse the window shuffle."""
        if self._cuts is None:
            return rows.join(per_series, self._key, "left")
        num_slices_df = self._cuts.selectExpr(
            *self._key, "size(_marks) DIV 3 + 1 AS _slices"
        )
        slice_ids = F.explode(
            F.expr("coalesce(sequence(1, CAST(_slices AS INT)), array(0))")
        )
        replicated = per_series.join(F.broadcast(num_slices_df), self._key, "left")
        replicated = replicated.withColumn("slice", slice_ids).drop("_slices")
        return rows.join(replicated, self._slice_key, "left")

    def _running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        agg_fn: Callable[[Column | str], Column],
        merge_sql: str,
    ) -> DataFrame:
        """Aggregate within each slice, then merge in ``_carried`` from the preceding slices."""
        partial_agg = agg_fn(F.when(F.col("own"), value))
        local_df = rows.withColumn(
            name, partial_agg.over(self.window.rowsBetween(_FIRST, 0))
        )
        if self._cuts is None:
            return local_df
        prefix_aggs = (
            rows.filter("slice > 0")
            .groupBy(*self._slice_key)
            .agg(partial_agg.alias("_carried"))
            .withColumn("_carried", agg_fn("_carried").over(self._earlier_slices))
        )
        return (
            local_df.join(F.broadcast(prefix_aggs), self._slice_key, "left")
            .withColumn(name, F.expr(merge_sql))
            .drop("_carried")
        )

    def _choose_cuts(
        self, rows: DataFrame, before: int, after: int
    ) -> tuple[DataFrame | None, int]:
        """Return each long series' sorted boundary markers (``_marks``) and their maximum count.

        Each boundary has three markers: the start of its leading context, the boundary itself, and
        the end of its trailing context. Samples are actual rows, so going back ``before`` samples
        covers at least ``before`` rows. Sampling only affects the boundaries, never the result.
        """
        spark = rows.sparkSession
        default_rows = max(
            MIN_SLICE_ROWS, self.size // (SLICES_PER_TASK * parallelism(spark))
        )
        configured_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows)))
        slice_rows = max(configured_rows, self.size // MAX_SLICES)
        if self.size <= slice_rows:
            return None, 0

        samples_per_slice = max(MIN_SAMPLES_PER_SLICE, 8 * (before + after))
        stride = -(-slice_rows // samples_per_slice)
        ordered_window = self._whole_series.orderBy(*self._order)
        sort_key = F.struct(*self._order)
        markers = (
            rows.filter(F.xxhash64(*self._order) % stride == 0)
            .select(
                *self._key,
                sort_key.alias("point"),
                F.row_number().over(ordered_window).alias("place"),
                F.count("*").over(self._whole_series).alias("sampled"),
            )
            .selectExpr(
                "*", f"explode(array(place + {before}, place, place - {after})) AS cut"
            )
            .filter(
                f"cut % {samples_per_slice} = 0 AND cut BETWEEN 1 AND sampled - {samples_per_slice // 2}"
            )
            .groupBy(*self._key)
            .agg(F.sort_array(F.collect_list("point")).alias("_marks"))
        )
        arrow_table = markers.toArrow()
        marker_counts = [
            len(series_markers) for series_markers in arrow_table["_marks"]
        ]
        if not marker_counts:
            return None, 0
        if sum(marker_counts) // 3 > 2 * MAX_SLICES:
            raise ValueError(
                f"too many cuts: {self._order} cannot be unique within a series"
            )
        return spark.createDataFrame(arrow_table, markers.schema), max(marker_counts)

    def _assign_slices(self, rows: DataFrame, max_markers: int) -> DataFrame:
        if self._cuts is None:
            return rows.selectExpr("*", "0 AS slice", "true AS own")

        # Binary search for the number of markers at or before each row. One projection per step
        # keeps the search in generated code, which avoids copying the array.
        sort_key = f"struct({', '.join(self._order)})"
        df = rows.join(F.broadcast(self._cuts), self._key, "left").selectExpr(
            "*", "0 AS _passed"
        )
        for bit in reversed(range(max_markers.bit_length())):
            step = f"IF(get(_marks, _passed + {2**bit - 1}) <= {sort_key}, {2**bit}, 0)"
            df = df.withColumn("_passed", F.expr(f"_passed + {step}"))

        owner_slice = "coalesce(IF(_marks IS NULL, NULL, CAST((_passed + 1) DIV 3 + 1 AS INT)), 0)"
        slices = """CASE _passed % 3 WHEN 0 THEN array(_home)
                                     WHEN 1 THEN array(_home, _home + 1)
                                     ELSE array(_home - 1, _home) END"""
        return (
            df.withColumn("_home", F.expr(owner_slice))
            .selectExpr(*rows.columns, "_home", f"explode({slices}) AS slice")
            .selectExpr("*", "slice = _home AS own")
        )


def number_rows(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with a gapless 1-based ``row_no`` by ``order``; also return a count."""
    numbered, metrics = number_rows_with_aggregates(rows, order)
    return numbered, metrics["count"]


def number_rows_with_aggregates(
    rows: DataFrame, order: Sequence[str], **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like ``number_rows``, but return a dict of the ``count`` and the given SQL aggregates.

    After a distributed sort, rows are numbered within each partition and offset by the sizes of the
    preceding ones. The sizes are observed during the write, as a histogram with one bin each.
    """
    partition_id = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    sorted_df, metrics = stored_with(
        rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()),
        bins=f"histogram_numeric({partition_id}, {_MAX_PARTITIONS})",
        **aggregates,
    )
    sizes = {int(index): int(size) for index, size in metrics.pop("bins") or ()}
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_no = F.expr(f"{offset_sql} + _place % {2**_ROW_OFFSET_BITS} + 1")
    return sorted_df.withColumn("row_no", row_no).drop("_place"), {
        **metrics,
        "count": offsets[-1],
    }
