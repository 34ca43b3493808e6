"""Calendar fields derived from epoch seconds, independent of the session time zone."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
SECONDS_PER_DAY = 86400

# SQL expressions over a ``unix_time`` column, which is never negative.
UTC_DATE = f"date_from_unix_date(CAST(unix_time DIV {SECONDS_PER_DAY} AS INT))"
UTC_HOUR = f"CAST(unix_time DIV {HOUR} % 24 AS INT)"


class CalendarField(IntEnum):
    """Valid values for a group's ``time_block``."""

    CONSTANT = 0
    MINUTE_OF_HOUR = 1
    HOUR_OF_DAY = 2
    DAY_OF_MONTH = 3
    MONTH_INDEX = 4
    YEARS_SINCE_1900 = 5
    DAY_OF_WEEK = 6
    DAY_OF_YEAR = 7
    IS_DST = 8


def calendar_fields(
    epoch_seconds: Column, zone: str = "UTC"
) -> dict[CalendarField, Column]:
    """Return a column expression for each calendar field of ``epoch_seconds`` in ``zone``.

    Month, day of week (Sunday first) and day of year are 0-based; day of month is 1-based.
    """
    local_seconds = _to_local_seconds(epoch_seconds, zone)
    date = F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))
    # Standard time is the smaller of the January and July offsets, in either hemisphere.
    reference_days = [
        F.unix_date(F.make_date(F.year(date), F.lit(month), F.lit(1)))
        for month in (1, 7)
    ]
    instants = [day.cast("bigint") * SECONDS_PER_DAY for day in reference_days]
    standard_offset = F.least(
        *(_to_local_seconds(instant, zone) - instant for instant in instants)
    )
    return {
        CalendarField.CONSTANT: F.lit(0),
        CalendarField.MINUTE_OF_HOUR: (F.pmod(local_seconds, HOUR) / 60).cast("int"),
        CalendarField.HOUR_OF_DAY: (F.pmod(local_seconds, SECONDS_PER_DAY) / HOUR).cast(
            "int"
        ),
        CalendarField.DAY_OF_MONTH: F.dayofmonth(date),
        CalendarField.MONTH_INDEX: F.month(date) - 1,
        CalendarField.YEARS_SINCE_1900: F.year(date) - 1900,
        CalendarField.DAY_OF_WEEK: F.dayofweek(date) - 1,
        CalendarField.DAY_OF_YEAR: F.dayofyear(date) - 1,
        CalendarField.IS_DST: (local_seconds - epoch_seconds > standard_offset).cast(
            "int"
        ),
    }


def _to_local_seconds(epoch_seconds: Column, zone: str) -> Column:
    """Shift epoch seconds by the UTC offset of ``zone`` at that instant."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )
