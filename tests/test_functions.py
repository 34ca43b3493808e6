"""Tests for column expressions against hand-computed cases and the Python standard library."""

import csv
import io
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pathcast.functions.calendar import calendar_fields
from pathcast.functions.text import hostname_from_answer, parse_measure, parse_time
from pathcast.functions.units import throughput_index, format_elapsed_hours
from pathcast.operators.deliveries import parse_lines
from tests.support import frame, values


def assert_column_mapping(spark, data_type, column_fn, cases):
    df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_parse_time_accepts_only_one_to_ten_ascii_digits(spark):
    invalid_inputs = [
        "",
        "-1",
        "+1",
        "1 ",
        "1\n",
        "1.0",
        "17040672000",
        "2024-01-01",
        "١",
    ]
    cases = {
        "0": 0,
        "007": 7,
        "9999999999": 9_999_999_999,
        **dict.fromkeys(invalid_inputs),
    }
    assert_column_mapping(spark, "string", parse_time, cases)


def test_parse_measure_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "",
        " 5",
        *r". NULL \N NaN Infinity 1e999 1,250 0x10 5d 1e".split(),
    ]
    cases = {
        "9.2e8": 9.2e8,
        "+.5": 0.5,
        "7.": 7.0,
        "-5": -5.0,
        **dict.fromkeys(invalid_inputs),
    }
    assert_column_mapping(spark, "string", parse_measure, cases)


def test_hostname_is_extracted_only_from_dotted_last_token(spark):
    # These DNS resolver responses are synthetic.
    cases = {
        "1.2.0.192 pointer A.example.\n": "A.example",
        "pointer a.example.\npointer b.example.": "b.example",
        "not found: 3(NXDOMAIN)": None,
        "not found in example.": None,
        "no servers could be reached": None,
        "pointer .": None,
        "": None,
    }
    assert_column_mapping(spark, "string", hostname_from_answer, cases)


def test_throughput_index_rounds_half_to_even(spark):
    cases = {2.5e6: 2, 3.5e6: 4, 499_999.0: 0, 9.276e8: 928, None: None}
    assert_column_mapping(spark, "double", throughput_index, cases)


def test_elapsed_hours_round_half_up(spark):
    cases = {0: "1.5", 4500: "0.3", 4501: "0.2", 5400: "0.0", 9000: "-1.0"}
    assert_column_mapping(
        spark, "bigint", lambda time: format_elapsed_hours(time, now=5400), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Australia/Adelaide"])
def test_calendar_fields_match_python_datetime(spark, zone):
    dst_start = 1_710_057_600
    times = [0, dst_start - 1, dst_start, *range(1_700_000_000, 1_740_000_000, 333_331)]

    def expected_fields(unix_time):
        t = datetime.fromtimestamp(unix_time, ZoneInfo(zone)).timetuple()
        date_fields = [
            t.tm_mday,
            t.tm_mon - 1,
            t.tm_year - 1900,
            (t.tm_wday + 1) % 7,
            t.tm_yday - 1,
        ]
        return [0, t.tm_min, t.tm_hour, *date_fields, t.tm_isdst]

    def build_fields_array(unix_time):
        return F.array(*calendar_fields(unix_time, zone).values())

    assert_column_mapping(
        spark,
        "bigint",
        build_fields_array,
        {time: expected_fields(time) for time in times},
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    keys=st.lists(st.text(' ,"\\#\té測a', max_size=8), min_size=40, max_size=60),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_keys_round_trip_through_csv_quoting(spark, keys, quoting):
    def to_csv_line(key):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [1, "a", "b", "c", 2, key]
        )
        return buffer.getvalue()

    lines = frame(
        spark, "line_id bigint, line_text string", enumerate(map(to_csv_line, keys))
    )
    assert values(parse_lines(lines), "line_id", "mkey") == list(enumerate(keys))
