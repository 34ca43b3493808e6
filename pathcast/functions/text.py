"""Column expressions for parsing raw text and building labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SECONDS = r"\A[0-9]{1,10}\z"
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
LAST_WORD_BEFORE_DOT = r"(?<!\S)(\S+)\.\s*\z"


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase an address or registry name for comparison."""
    return F.lower(F.trim(text))


def parse_time(text: Column) -> Column:
    """Parse 1-10 digits as epoch seconds. Anything else, such as dates or milliseconds, is null."""
    return F.when(text.rlike(EPOCH_SECONDS), text.try_cast("bigint"))


def parse_measure(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Anything else is null."""
    return finite_or_null(F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def sanitize_rate(number: Column) -> Column:
    """Clamp negative rates to 0 for storage. Null and non-finite values become null."""
    return F.when(F.abs(number) < float("inf"), F.greatest(F.lit(0.0), number))


def hostname_from_answer(answer: Column) -> Column:
    """Extract the hostname from a reverse DNS answer, or return null if the lookup failed.

    A successful answer ends with the hostname and a trailing dot. Requiring the dot prevents the
    last word of a timeout message from being parsed as a hostname.
    """
    hostname = F.regexp_extract(answer, LAST_WORD_BEFORE_DOT, 1)
    return F.when(~answer.contains("not found") & (hostname != ""), hostname)


def series_label() -> Column:
    """Build the series label in the format ``src:dst:block``."""
    return F.concat_ws(":", "src_id", "dst_id", "block")


def set_label() -> Column:
    """Build the forecast set label in the format ``model_archive_group``."""
    return F.concat_ws("_", "model_name", "archive_name", "group_name")
