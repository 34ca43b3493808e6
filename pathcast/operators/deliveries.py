"""Parse, validate and deduplicate the lines of drop files into test records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.functions.text import (
    sanitize_rate,
    normalize_text,
    parse_measure,
    parse_time,
)
from pathcast.operators.lookup import split_unique_keys
from pathcast.terms import ADDRESSES, TEST_KEY

RECORD_SCHEMA = "unix_time string, mon_ip string, src_ip string, dst_ip string, measure string, mkey string"
ARRIVAL_ORDER = ("dropped_at", "piece", "line_id")

# Spark's CSV parser fails on a record with more fields than this. Only the first six fields are
# used, so a line long enough to reach the limit is truncated to six fields before parsing.
_MAX_FIELDS = 20_480
_SIX_FIELDS_PATTERN = r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+,?){6}'

_UNKNOWN_DELIVERY_SQL = "archive_id IS NULL OR dropped_at IS NULL"
_FAULT_REASON_SQL = """CASE WHEN trim(line_text) = '' THEN 'blank'
                 WHEN unix_time IS NULL THEN 'bad_time'
                 WHEN '' IN (mon_ip, src_ip, dst_ip) THEN 'empty_address'
                 WHEN measure IS NULL THEN 'bad_measure'
                 WHEN measure < 0 THEN 'negative_measure' END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns, adding an error ``reason`` and a ``refused`` flag.

    A line is rejected if it lacks a valid time or an address, or its file maps to no archive. An
    invalid measure does not reject the line: it becomes 0 if negative and null if non-numeric.
    """
    text = F.col("line_text")
    record = F.when(F.octet_length(text) < _MAX_FIELDS, text).otherwise(
        F.regexp_extract(text, _SIX_FIELDS_PATTERN, 0)
    )
    fields = F.from_csv(
        record, RECORD_SCHEMA, {"escape": '"', "maxColumns": str(_MAX_FIELDS)}
    )
    if "piece" not in lines.columns:
        lines = lines.withColumn("piece", F.lit(""))
    is_unknown_file = (
        F.expr(_UNKNOWN_DELIVERY_SQL) if "file_path" in lines.columns else F.lit(False)
    )
    return (
        # Use a generator so that each line is parsed once, however many filters use its fields.
        lines.select("*", F.inline(F.array(fields)))
        .fillna("", [*ADDRESSES, "mkey"])
        .transform(with_normal_addresses)
        .withColumn("unix_time", parse_time(F.col("unix_time")))
        .withColumn("measure", parse_measure(F.col("measure")))
        .withColumns(
            {
                "reason": F.when(is_unknown_file, "stray_file").otherwise(
                    F.expr(_FAULT_REASON_SQL)
                ),
                "refused": is_unknown_file
                | F.isnull("unix_time")
                | has_empty_address(),
                "measure": sanitize_rate(F.col("measure")),
            }
        )
    )


def has_empty_address() -> Column:
    """Return a predicate that is true if the monitor, source or destination address is blank."""
    return F.expr("'' IN (trim(mon_ip), trim(src_ip), trim(dst_ip))")


def with_normal_addresses(tests: DataFrame) -> DataFrame:
    """Normalize the three address columns for comparison."""
    return tests.withColumns(
        {address: normalize_text(address) for address in ADDRESSES}
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Deduplicate accepted tests, keeping the first line's arrival order and measure.

    ``n_deliveries`` is the number of lines received for each test.
    """
    return (
        parsed.filter("NOT refused")
        .groupBy(*TEST_KEY)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "measure")).alias("first"),
            F.count("*").alias("n_deliveries"),
        )
        .select(*TEST_KEY, "first.*", "n_deliveries")
    )


def filter_new_tests(tests: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the tests whose key is not in ``existing``, after normalizing its addresses."""
    return tests.join(with_normal_addresses(existing), list(TEST_KEY), "left_anti")


def deduplicate_new_deliveries(
    parsed: DataFrame, line_count: int, existing: DataFrame
) -> DataFrame:
    """Return the ``first_deliveries`` of ``line_count`` parsed lines, except tests in ``existing``.

    Only tests that may have a duplicate are shuffled for comparison.
    """
    accepted = parsed.filter("NOT refused").select(
        *TEST_KEY, *ARRIVAL_ORDER, "measure", "refused"
    )
    existing_keys = with_normal_addresses(existing).select(*TEST_KEY)
    unique, candidates, existing_keys = split_unique_keys(
        accepted, line_count, existing_keys, TEST_KEY
    )
    deduplicated = first_deliveries(candidates).join(
        existing_keys, list(TEST_KEY), "left_anti"
    )
    return deduplicated.unionByName(
        unique.selectExpr("* EXCEPT (refused)", "1L AS n_deliveries")
    )


def load_log(parsed: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the rejected, already staged, duplicate and loaded lines of each file.

    Lines are pre-aggregated by file and test, so that the join and the window see each test once
    per file, however often it was delivered. A file's rejected lines are grouped under a null key.
    """
    file_key = ("archive_id", "dropped_at")
    record_key = [name for name in TEST_KEY if name not in file_key]
    staged_keys = (
        with_normal_addresses(staged).selectExpr(*TEST_KEY, "true AS known").distinct()
    )
    first_dropped_at = F.min("dropped_at").over(Window.partitionBy(*TEST_KEY))
    return (
        parsed.selectExpr(
            *file_key, *(f"IF(refused, NULL, {name}) AS {name}" for name in record_key)
        )
        .groupBy(*record_key, *file_key)
        .agg(F.count("*").alias("n"))
        .join(staged_keys, list(TEST_KEY), "left")
        .withColumn("unseen", F.expr("unix_time IS NOT NULL AND known IS NULL"))
        .withColumn(
            "loaded", F.col("unseen") & (F.col("dropped_at") == first_dropped_at)
        )
        .groupBy(*file_key)
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(IF(unix_time IS NULL, n, 0)) AS n_refused"),
            F.expr("sum(IF(known, n, 0)) AS n_known"),
            F.expr("sum(IF(unseen, n, 0)) - count_if(loaded) AS n_repeated"),
            F.expr("count_if(loaded) AS n_loaded"),
            F.expr("min(IF(loaded, unix_time, NULL)) AS first_time"),
            F.expr("max(IF(loaded, unix_time, NULL)) AS last_time"),
        )
    )


def find_conflicting_deliveries(parsed: DataFrame) -> DataFrame:
    """Find tests delivered with different measures, with the first (kept) and latest values."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    return (
        parsed.filter("NOT refused")
        .fillna(0.0, ["measure"])
        .groupBy(*TEST_KEY, "measure")
        .agg(
            F.count("*").alias("n"),
            F.min(arrival_order).alias("first"),
            F.max(arrival_order).alias("last"),
        )
        .groupBy(*TEST_KEY)
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("*").alias("n_values"),
            F.min_by("measure", "first").alias("kept_value"),
            F.max_by("measure", "last").alias("latest_value"),
        )
        .filter("n_values > 1")
    )
