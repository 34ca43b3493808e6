"""Alerts for pending forecasts whose path has stopped reporting.

An inactive path sends no rows that could trigger its alert. Each path therefore keeps its last few
values in Spark's keyed state, with an event-time timeout at its forecast's due time. The timeout
fires when rows from any path advance the watermark past it. Until then the forecast stays pending,
so an out-of-order row can still close the gap or become part of the history.

Keyed state sends all of a path's rows to one task, and the data is skewed: one path may hold a
third of all rows. Rows are therefore downsampled before the shuffle. A gap longer than ``silence``
cannot fit inside a period of ``silence`` seconds, so only a path's first row and last ``base``
rows in each period can affect the result. The state is downsampled in the same way.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pathcast.functions.calendar import SECONDS_PER_DAY
from pathcast.models.named import with_forecast
from pathcast.operators.archive import to_model_input
from pathcast.sources.tables import Table
from pathcast.sources.warehouse import Warehouse
from pathcast.streaming.batches import StreamJob
from pathcast.terms import HISTORY_LENGTH, PATH, TIME_ORDER

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALERT_DDL = (
    "archive_id bigint, src_id bigint, dst_id bigint, origin_id bigint, last_time bigint,"
    " due_time bigint"
)
OVERDUE_FORECASTS = Table("overdue_forecasts", f"{_ALERT_DDL}, fcast double")
_STATE_DDL = (
    "times array<bigint>, ids array<bigint>, history array<double>, n_decided int"
)
# One day short of the maximum pandas timestamp (in the year 2262), in epoch seconds.
_MAX_TIMEOUT_SECONDS = pd.Timestamp.max.value // 10**9 - SECONDS_PER_DAY
MAX_BUFFERED_ROWS = 50_000


def overdue_job(
    warehouse: Warehouse,
    measurements: DataFrame,
    silence: int = 2 * SECONDS_PER_DAY,
    model: str = "smooth",
    base: int = HISTORY_LENGTH,
    lateness: int = 0,
) -> StreamJob:
    """Append a forecast to ``OVERDUE_FORECASTS`` when its path is inactive for ``silence`` seconds.

    Each row of a path from the ``base``-th onward is a forecast origin. The forecast is overdue if
    its path has no further row by ``due_time`` and the stream contains any row more than
    ``lateness`` seconds past that time. It is reported once, even if the path resumes.

    Rows may arrive in any order and in batches of any size, provided none is more than ``lateness``
    seconds behind the newest row of an earlier batch. Rows later than that may be ignored and never
    retract an alert. State per path is bounded by about ``base * (3 + lateness / silence)`` rows.
    """
    if silence < 1 or lateness < 0:
        raise ValueError(
            "the silence must be at least a second, and the lateness not negative"
        )
    alerts_df = (
        downsample_rows(to_model_input(measurements), silence, base)
        # Event time is the end of the second, and the watermark stays just inside the newest
        # second, so neither time 0 nor further rows in that second count as late. Rows downsampled
        # together share an event time, because dropping only the first would create a false gap.
        .withColumn(
            "ended_at",
            F.expr(f"timestamp_seconds(least(newest + 1, {_MAX_TIMEOUT_SECONDS}))"),
        )
        .withWatermark("ended_at", f"{lateness} seconds 1 millisecond")
        .groupBy(*PATH)
        .applyInPandasWithState(
            partial(_detect_overdue, silence, lateness, base),
            f"{_ALERT_DDL}, window array<double>",
            _STATE_DDL,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def process_batch(overdue_df: DataFrame, _batch_id: int) -> None:
        warehouse.append(OVERDUE_FORECASTS, with_forecast(overdue_df, model))

    return StreamJob(warehouse, "overdue", alerts_df, process_batch)


def downsample_rows(
    df: DataFrame, silence: int, base: int = HISTORY_LENGTH
) -> DataFrame:
    """Keep the first row and last ``base`` rows per task, path and period of ``silence`` seconds.

    Adds a ``newest`` column with the latest time in each group. Low-volume paths barely shrink, so
    a task flushes its buffer whenever more than ``MAX_BUFFERED_ROWS`` remain after downsampling.
    """

    def downsample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * len(buffer[0]):
                buffer = [_keep_period_boundaries(buffer, silence, base)]
                if len(buffer[0]) > MAX_BUFFERED_ROWS:
                    yield buffer.pop()
        if buffer:
            yield _keep_period_boundaries(buffer, silence, base)

    return df.mapInPandas(downsample_partition, f"{df.schema.toDDL()}, newest bigint")


def _keep_period_boundaries(
    batches: list[pd.DataFrame], silence: int, base: int
) -> pd.DataFrame:
    pdf = pd.concat(batches).sort_values(list(TIME_ORDER), ignore_index=True)
    periods = pdf.groupby([*PATH, pdf["unix_time"] // silence], sort=False)
    is_boundary = (periods.cumcount() == 0) | (periods.cumcount(ascending=False) < base)
    return pdf.assign(newest=periods["unix_time"].transform("max"))[is_boundary]


def _merged(
    finalized_rows: list[tuple], pending_rows: Iterable[tuple], silence: int, base: int
) -> Iterator[tuple]:
    """Yield ``finalized_rows``, then any later ``pending_rows``, sorted and downsampled."""
    yield from finalized_rows
    later_rows = sorted(
        row for row in pending_rows if not finalized_rows or row > finalized_rows[-1]
    )
    for _, (first, *rest) in groupby(later_rows, lambda row: row[0] // silence):
        yield from (first, *rest[-base:])


def _detect_overdue(
    silence: int,
    lateness: int,
    base: int,
    path: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a path's state on new rows or a timeout, reset the timeout and yield overdue origins.

    A row is finalized once no row within the allowed lateness could still fall in the ``silence``
    seconds after it.
    """
    times, ids, values, first_pending = state.get if state.exists else ([], [], [], 0)
    if not state.hasTimedOut:
        state_rows = list(zip(times, ids, values))
        columns = (*TIME_ORDER, "measure")
        for pdf in batches:
            pending_rows = (
                *state_rows[first_pending:],
                *zip(*(pdf[name].tolist() for name in columns)),
            )
            state_rows = list(
                _merged(state_rows[:first_pending], pending_rows, silence, base)
            )
        times, ids, values = zip(*state_rows)

    watermark = max(state.getCurrentWatermarkMs() // 1000, times[-1] - lateness)
    n_finalized = bisect_left(times, watermark - silence, first_pending)
    precedes_gap = [*(np.diff(times) > silence), True]
    origin_indices = [
        i for i in range(max(first_pending, base - 1), len(times)) if precedes_gap[i]
    ]
    n_evicted = max(n_finalized - max(base - 1, 1), 0)
    state.update(
        (
            *(list(column[n_evicted:]) for column in (times, ids, values)),
            n_finalized - n_evicted,
        )
    )
    if pending_indices := [i for i in origin_indices if i >= n_finalized]:
        state.setTimeoutTimestamp(1000 * (times[pending_indices[0]] + silence + 1))
    alerts = [
        (
            *path,
            ids[i],
            times[i],
            times[i] + silence,
            list(values[i + 1 - base : i + 1]),
        )
        for i in origin_indices
        if i < n_finalized
    ]
    if alerts:
        yield pd.DataFrame(
            alerts, columns=[*PATH, "origin_id", "last_time", "due_time", "window"]
        )
