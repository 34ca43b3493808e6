"""Closed-form models. Each takes a non-empty ``array<double>`` column, oldest value first."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def smooth(window: Column) -> Column:
    """Apply simple exponential smoothing with alpha 0.5, initialized with the first value."""
    return F.aggregate(
        window, window[0], lambda level, value: level + 0.5 * (value - level)
    )


def mean(window: Column) -> Column:
    """Return the mean, summing offsets from the first value so that a constant series is exact."""
    first = window[0]
    offset_sum = F.aggregate(
        window, F.lit(0.0), lambda total, value: total + (value - first)
    )
    return first + offset_sum / F.size(window)


def median(window: Column) -> Column:
    """Return the median, averaging the two middle values if the length is even."""
    sorted_values = F.sort_array(window)
    size = F.size(window)
    lower, upper = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) / 2


def drift(window: Column) -> Column:
    """Return the last value plus the mean first difference, which is 0 for a single value."""
    last = F.element_at(window, -1)
    return last + (last - window[0]) / F.greatest(F.size(window) - 1, F.lit(1))
