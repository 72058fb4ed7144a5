"""Tests for data quality rules, the quality gate and file checks, with hand-written expectations."""

import random
from datetime import date, datetime

import pytest

from legwork.contract import COLUMNS, HEADER
from legwork.functions import strict
from legwork.quality import completeness, gate, rules, spelling
from legwork.quality.files import scan_folder
from legwork.session import create_literal_df, session_settings
from legwork.sources import raw
from tests.rows import to_csv_line, leg, make_legs_df, values, write_csv

CANCELLED = {
    "cancelled": True,
    "dep_time": None,
    "dep_delay_minutes": None,
    "arr_time": None,
}


def test_each_rule_flags_only_its_own_violations(spark):
    cases = [
        ({}, ""),
        (
            {
                "ingest_ts": None,
                "tail_number": None,
                "taxi_in_minutes": 0,
                "cancellation_code": "",
            },
            "",
        ),
        ({"origin": ""}, "not_null"),
        ({"cancelled": None, "cancellation_code": "??"}, "not_null"),
        ({"airline_code": "Q1"}, "airline_format"),
        ({"dest": "BBB "}, "airport_format"),
        ({"distance_miles": 0, "origin": "aaa"}, "airport_format,ranges"),
        ({"dep_time": datetime(2026, 3, 2, 8, 4, 30)}, ""),
        ({"dep_time": datetime(2026, 3, 2, 7, 59, 30), "dep_delay_minutes": -1}, ""),
        ({"dep_time": datetime(2026, 3, 2, 8, 4, 29)}, "dep_delay"),
        ({"arr_delay_minutes": None}, "arr_delay"),
        ({"cancellation_code": "WX"}, "cancellation_code"),
        (CANCELLED, "cancellation_code"),
        (CANCELLED | {"cancellation_code": "NA"}, ""),
        ({"cancelled": True, "cancellation_code": "MX"}, "status_nulls"),
    ]
    legs_df = make_legs_df(
        spark, [leg(**case, equipment=str(i)) for i, (case, _) in enumerate(cases)]
    )
    violations = dict(
        values(
            legs_df.withColumn("broken", rules.violated_rule_names()),
            "equipment",
            "broken",
        ).keys()
    )
    assert [violations[str(i)] for i in range(len(cases))] == [
        expected for _, expected in cases
    ]


def test_quality_gate_rejects_errors_and_duplicate_keys_but_allows_warnings(spark):
    days = [date(2026, 3, day) for day in range(1, 5)]
    rows = [
        leg(ingest_date=days[0], cancelled=True, cancellation_code="WX"),
        leg(ingest_date=days[1]),
        *[leg(ingest_date=days[2])] * 2,
        leg(ingest_date=days[3], airline_code="Q1"),
    ]
    legs_df = make_legs_df(spark, rows)
    assert gate.get_rejected_dates(legs_df) == {
        days[2]: {"unique_key": 2},
        days[3]: {"airline_format": 1},
    }
    alphanumeric_rule = rules.build_format_rule(
        "airline_format", ["airline_code"], r"[A-Z\d]{2}"
    )
    assert gate.get_rejected_dates(legs_df, [alphanumeric_rule]).keys() == {days[2]}


def test_type_conformance_requires_all_columns_and_logs_extra_columns(spark, caplog):
    raw_df = create_literal_df(
        spark, [], ", ".join(f"{name} string" for name in (*COLUMNS, "gate"))
    )
    assert values(spelling.check_type_conformance(raw_df), "checked", "failed") == {
        (0, 0): 27
    }
    assert "outside the contract: gate" in caplog.text
    with pytest.raises(ValueError, match="wheels_on"):
        spelling.check_type_conformance(raw_df.drop("wheels_on"))


def test_strict_reader_parses_every_well_formed_line(spark, tmp_path):
    # Fuzz the CSV records, mostly by corrupting quotes and delimiters.
    rng = random.Random(3)
    lines = [to_csv_line(leg(airline_name='a,"' * 50_000))]
    for _ in range(20_000):
        fields = to_csv_line(leg(airline_name="Quill")).split(",")
        for position in rng.sample(range(len(fields)), 2):
            tokens = ['"', '"', '""', ",", " ", "\\", "x", fields[position]]
            fields[position] = "".join(rng.choices(tokens, k=rng.randrange(5)))
        lines.append(",".join(fields))
    valid_lines = values(
        create_literal_df(spark, zip(lines), "line string").filter(
            strict.is_well_formed("line")
        )
    )
    assert lines[0] in valid_lines
    assert 1_000 < len(valid_lines) < 10_000
    parsed_df = raw.read_strict(
        spark, str(write_csv(tmp_path / "legs.csv", *valid_lines))
    )
    assert parsed_df.toArrow().num_rows == len(valid_lines)


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_scan_folder_results_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    valid_rows = [leg(), "", leg()] * 10
    write_csv(tmp_path / "deep er/ok.csv", *valid_rows, header=HEADER.upper())
    write_csv(
        tmp_path / "late.csv",
        *valid_rows,
        to_csv_line(leg(diverted="no")),
        *valid_rows,
        "cut",
    )
    write_csv(tmp_path / "joined.csv", *valid_rows, HEADER, *valid_rows)
    write_csv(tmp_path / "shifted.csv", HEADER, *valid_rows, header="")
    write_csv(tmp_path / "ignored.txt", "cut")
    (tmp_path / "windows.csv").write_text(
        f"{HEADER}\r\n{to_csv_line(leg())}", encoding="utf-8-sig"
    )
    (tmp_path / "empty.csv").touch()
    write_csv(tmp_path / "_late/b.csv", *valid_rows, "cut")
    write_csv(tmp_path / "_tag=1/10:30.csv", *valid_rows)
    (tmp_path / ".c.csv").write_text(
        f"{HEADER}\r\n{to_csv_line(leg())}", encoding="utf-8-sig"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert set(values(scan_folder(spark, str(tmp_path)))) == {
            ("deep er/ok.csv", "ok", 20, None),
            ("late.csv", "malformed", None, 32),
            ("joined.csv", "malformed", None, 32),
            ("shifted.csv", "bad_header", None, None),
            ("windows.csv", "ok", 1, None),
            ("empty.csv", "empty", None, None),
            ("_late/b.csv", "malformed", None, 32),
            ("_tag=1/10:30.csv", "ok", 20, None),
            (".c.csv", "ok", 1, None),
        }


def test_finds_long_and_ongoing_reporting_gaps_for_daily_flights(spark):
    missing_days = {
        "a": (),
        "b": (),
        "long": range(8, 22),
        "gone": range(26, 29),
        "weekly": None,
    }
    legs = [
        leg(flight_number=flight_number, flight_date=date(2026, 3, day))
        for flight_number, gap in missing_days.items()
        for day in (range(1, 29, 4) if gap is None else set(range(1, 29)) - set(gap))
    ]
    outlier_leg = leg(flight_number="stray", flight_date=date(2026, 3, 30))
    gaps_df = completeness.find_reporting_gaps(
        make_legs_df(spark, [*legs, outlier_leg])
    )
    assert values(
        gaps_df, "flight_number", "first_date", "missing_days", "ongoing"
    ) == {
        ("long", date(2026, 3, 8), 14, False): 1,
        ("gone", date(2026, 3, 26), 3, True): 1,
    }
