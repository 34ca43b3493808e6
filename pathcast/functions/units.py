"""Unit conversions for displaying forecast values and ages in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathcast.functions.calendar import HOUR


def throughput_index(bits_per_second: Column) -> Column:
    """Convert to whole megabits per second, rounding half to even."""
    return F.rint(bits_per_second / 1e6).try_cast("bigint")


def format_elapsed_hours(unix_time: Column, now: int) -> Column:
    """Format the hours from ``unix_time`` to ``now`` with one decimal place, rounding half up."""
    hours = (now - unix_time).cast("decimal(20,0)") / HOUR
    return F.round(hours, 1).cast("string")
