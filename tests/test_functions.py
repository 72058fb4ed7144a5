"""Test column expressions against hard-coded expected values and Python's built-in parsers."""

import re
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from legwork.contract import HEADER, FieldType
from legwork.functions import clock, lenient, strict
from legwork.functions.delays import delay_bin, delay_bucket
from legwork.functions.geo import great_circle_miles
from legwork.functions.text import clean_text
from legwork.session import create_literal_df, session_settings
from tests.rows import to_csv_line, leg, values

# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def assert_expression_results(spark, expression, expected: dict, input_type="string"):
    """Assert ``expression`` over column ``v`` matches ``expected`` with ANSI mode on and off."""
    input_df = create_literal_df(
        spark, [(value,) for value in expected], f"v {input_type}"
    )
    for ansi in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert (
                dict(values(input_df.withColumn("out", expression)).keys()) == expected
            )


def test_clean_text_nullifies_tokens_case_insensitively_and_trims_only_spaces(spark):
    null_cases = dict.fromkeys([None, "", "  ", " NA ", "n/A", "Null", "NONE", "NaN"])
    assert_expression_results(
        spark,
        clean_text("v"),
        null_cases | {" Oslo ": "Oslo", "nana": "nana", "\tna": "\tna"},
    )


def test_clean_text_accepts_custom_null_tokens(spark):
    assert_expression_results(
        spark, clean_text("v", ["n'a", "\\N"]), {"N'A": None, "\\n": None, "na": "na"}
    )
    assert_expression_results(
        spark, clean_text("v", ["Not Reported"]), {" NOT reported": None, "": ""}
    )
    assert_expression_results(spark, clean_text("v", []), {" NA ": "NA"})


def test_parses_integers(spark):
    valid = {
        "1,234": 1234,
        " 1 234 ": 1234,
        "+5": 5,
        "007": 7,
        "\t4": 4,
        "-2147483648": -(2**31),
    }
    truncated = {
        "12.7": 12,
        "-12.7": -12,
        ".5": 0,
        "5.": 5,
        ".": 0,
        "2147483647.9": 2**31 - 1,
    }
    invalid = [
        None,
        "",
        "-",
        "1e3",
        "1_000",
        "0x1F",
        "1.2.3",
        "2147483648",
        "４２",
        "1\xa0250",
    ]
    assert_expression_results(
        spark, lenient.to_integer("v"), valid | truncated | dict.fromkeys(invalid)
    )


def test_parses_doubles(spark):
    valid = {
        "1,234.5": 1234.5,
        "1,5": 15.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "-2.5E-1": -0.25,
    }
    invalid = [None, "", ".", "NaN", "Infinity", "1d", "1_0", "0x1p3", "e3", "−12"]
    assert_expression_results(
        spark, lenient.to_double("v"), valid | dict.fromkeys(invalid)
    )


def test_parses_dates(spark):
    valid = dict.fromkeys(["2024-02-29", "20240229", "02/29/2024"], date(2024, 2, 29))
    invalid = [
        None,
        "2026-02-29",
        "2024-3-9",
        "13/01/2024",
        "2024",
        "2024-02-29T00",
        "today",
    ]
    assert_expression_results(
        spark, lenient.to_date("v"), valid | dict.fromkeys(invalid)
    )


def test_parses_local_times_without_time_zone_conversion(spark):
    valid = ["2026-03-08 02:30:00", "2026-03-08T02:30:00", "03/08/2026 02:30"]
    invalid = [
        None,
        "2026-03-08T02:30:00Z",
        "2026-03-08T24:00:00",
        "2026-03-08T02:30",
        "2026-03-08",
    ]
    assert_expression_results(
        spark,
        lenient.to_local_time("v"),
        dict.fromkeys(valid, DST_GAP_TIMESTAMP) | dict.fromkeys(invalid),
    )


def test_parses_load_timestamps_as_utc(spark):
    valid = ["2026-03-08T02:30:00Z", "2026-03-08 02:30:00", "03/08/2026 02:30"]
    invalid = dict.fromkeys(["2026-03-08 02:30:00Z", "2026-03-08T02:30:00+01:00"])
    assert_expression_results(
        spark,
        lenient.to_instant("v"),
        dict.fromkeys(valid, DST_GAP_TIMESTAMP.replace(tzinfo=UTC)) | invalid,
    )


def test_parses_boolean_flags(spark):
    true_cases = dict.fromkeys(["1", "true", "T", " yes ", "Y"], True)
    false_cases = dict.fromkeys(["0", "FALSE", "f", "no", "N"], False)
    assert_expression_results(
        spark,
        lenient.to_flag("v"),
        true_cases | false_cases | dict.fromkeys([None, "on", "2", ""]),
    )


def test_delay_bucket_boundaries(spark):
    boundaries = {
        -1: "on_time",
        0: "on_time",
        1: "0-15",
        15: "0-15",
        16: "16-60",
        60: "16-60",
        61: "60+",
    }
    assert_expression_results(
        spark, delay_bin(col("v")), boundaries | {None: "60+"}, "int"
    )
    assert_expression_results(
        spark, delay_bucket(col("v")), boundaries | {None: "on_time"}, "int"
    )


def test_local_time_differences_ignore_daylight_saving(spark):
    seconds_to_minutes = {0: 0, 59: 0, -59: 0, -61: -1, 3600: 60, -3600: -60}
    expected = {
        DST_GAP_TIMESTAMP + timedelta(seconds=offset): minutes
        for offset, minutes in seconds_to_minutes.items()
    }
    elapsed = clock.whole_minutes_between(
        expr(f"TIMESTAMP_NTZ '{DST_GAP_TIMESTAMP}'"), col("v")
    )
    assert_expression_results(spark, elapsed, expected, "timestamp_ntz")


def test_great_circle_distance_edge_cases(spark):
    coordinates = [
        (10.0, 20.0, 10.0, 20.0),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, 0.0, 90.0, 0.0),
    ]
    pairs_df = create_literal_df(
        spark, coordinates, "a double, b double, c double, d double"
    )
    miles = sorted(values(pairs_df.select(great_circle_miles(*"abcd").alias("miles"))))
    assert miles == pytest.approx([0, 6218.47, 12436.94], abs=0.01)


def test_reports_malformed_record_reasons(spark):
    valid_line = to_csv_line(leg())
    expected = {
        valid_line: None,
        "," * 26: None,
        to_csv_line(
            leg(equipment='a "b", c', cancelled="TRUE", distance_miles="+007")
        ): None,
        valid_line.replace(",700,", ',"700",'): None,
        f"{valid_line},": "field_count",
        valid_line.replace('Ltd."', "Ltd."): "field_count",
        " ": "field_count",
        HEADER: "flight_date",
        to_csv_line(leg(dep_time="2026-03-02T08:05:00Z", cancelled="yes")): "dep_time",
        to_csv_line(leg(distance_miles="1,234")): "distance_miles",
        to_csv_line(leg(ingest_ts="2026-03-03T04:00:00")): "ingest_ts",
    }
    assert_expression_results(spark, strict.malformed_reason("v"), expected)
    assert_expression_results(
        spark,
        strict.is_well_formed("v"),
        {line: not reason for line, reason in expected.items()},
    )


@given(
    st.integers(1, 9999) | st.sampled_from([1900, 2000, 2100, 2400]),
    st.integers(0, 13) | st.just(2),
    st.integers(0, 32) | st.just(29),
)
def test_date_pattern_matches_only_valid_dates(year, month, day):
    text = f"{year:04d}-{month:02d}-{day:02d}"
    try:
        is_valid = bool(date.fromisoformat(text))
    except ValueError:
        is_valid = False
    assert bool(re.fullmatch(strict.DATE, text)) == is_valid


@given(st.integers(-(2**33), 2**33) | st.integers(2**31 - 99, 2**31 + 9), st.booleans())
def test_integer_pattern_matches_only_int32_range(number, negate):
    number = -number if negate else number
    for text in (str(number), f"{number:+015d}"):
        match = re.fullmatch(strict.TYPE_PATTERNS[FieldType.INTEGER], text)
        assert bool(match) == (-(2**31) <= number < 2**31)
