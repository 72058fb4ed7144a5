"""End-to-end CLI tests, from a source folder to reports."""

from datetime import UTC, datetime

import pytest

from legwork.cli import main
from tests.rows import leg, values, write_csv


def run_cli(command: str, *flags: str, **options) -> int:
    return main(
        [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
    )


def test_daily_pipeline_from_landing_to_sql_table(spark, tmp_path, capsys):
    raw_zone = tmp_path / "raw/legs"
    curated_zone = tmp_path / "processed/legs"
    zones = {"raw_zone": raw_zone, "curated_zone": curated_zone}
    write_csv(tmp_path / "drop/legs.csv", leg())
    assert (
        run_cli(
            "land",
            source=tmp_path / "drop",
            raw_zone=raw_zone,
            ingest_date="2026-03-03",
        )
        == 0
    )
    assert run_cli("load", "--validate", run_date="2026-03-03", **zones) == 0
    assert run_cli("compact", curated_zone=curated_zone) == 0
    assert run_cli("publish", curated_zone=curated_zone, table="from_cli") == 0
    assert values(spark.table("from_cli"), "route") == {"AAA→BBB": 1}
    assert "upload" in capsys.readouterr().out

    assert (
        run_cli("audit", report="output", root=tmp_path, output=tmp_path / "report")
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "report")), "origin_count", "status"
    ) == {(1, "ok"): 1}


def test_alternative_load_commands_read_raw_zone(spark, tmp_path):
    def read_values(table: str, *columns: str):
        return values(spark.read.parquet(str(tmp_path / table)), *columns)

    raw_zone = tmp_path / "raw"
    corrected_leg = leg(distance_miles=0, ingest_ts="2026-03-09T04:00:00Z")
    write_csv(raw_zone / "ingest_date=2026-03-03/legs.csv", leg())
    write_csv(raw_zone / "ingest_date=2026-03-09/legs.csv", corrected_leg)
    range_options = {
        "raw_zone": raw_zone,
        "run_date": "2026-03-01",
        "until": "2026-03-10",
    }

    assert (
        run_cli(
            "backfill",
            curated_zone=tmp_path / "all",
            ledger=tmp_path / "ledger",
            **range_options,
        )
        == 0
    )
    assert read_values("all", "day") == {3: 1, 9: 1}
    output_zones = {
        "curated_zone": tmp_path / "valid",
        "quarantine_zone": tmp_path / "bad",
    }
    assert run_cli("load_valid", **output_zones, **range_options) == 0
    assert (read_values("valid", "day"), read_values("bad", "broken")) == (
        {3: 1},
        {"ranges": 1},
    )
    assert run_cli("replay", **output_zones, skip_rules="ranges") == 0
    assert (
        run_cli(
            "summarize",
            curated_zone=tmp_path / "valid",
            output_path=tmp_path / "summary",
        )
        == 0
    )
    assert read_values("summary/totals", "route", "legs") == {("AAA→BBB", 2): 1}
    assert (
        run_cli("load_by_flight_date", output_path=tmp_path / "flown", **range_options)
        == 0
    )
    assert read_values("flown", "day") == {2: 2}
    for day in ("2026-03-09", "2026-03-03"):
        assert (
            run_cli(
                "upsert", raw_zone=raw_zone, output_path=tmp_path / "legs", run_date=day
            )
            == 0
        )
    assert read_values("legs", "distance_miles", "batch") == {(0, "2026-03-09"): 1}


def test_land_lists_every_file(spark, tmp_path, capsys):
    for i in range(130):
        write_csv(tmp_path / f"drop/{i}.csv")
    assert (
        run_cli(
            "land", "--dry_run", source=tmp_path / "drop", raw_zone=tmp_path / "raw"
        )
        == 0
    )
    assert capsys.readouterr().out.count("upload") == 130


def test_load_timestamp_null_tokens_and_rules_are_configurable(spark, tmp_path):
    edge_case_leg = leg(origin="NAN", airline_code="Q1", equipment="?", ingest_ts=None)
    write_csv(tmp_path / "raw/ingest_date=2026-03-03/legs.csv", edge_case_leg)
    load_options = {
        "raw_zone": tmp_path / "raw",
        "curated_zone": tmp_path / "out",
        "run_date": "2026-03-03",
    }
    overrides = {
        "exempt": "origin",
        "null_tokens": "?",
        "loaded_at": "2026-03-04T00:00:00Z",
    }
    assert run_cli("load", "--validate", **load_options, **overrides) == 1
    assert (
        run_cli(
            "load",
            "--validate",
            **load_options,
            **overrides,
            skip_rules="airline_format",
        )
        == 0
    )
    actual = values(
        spark.read.parquet(str(tmp_path / "out")), "origin", "equipment", "ingest_ts"
    )
    assert actual == {("NAN", None, datetime(2026, 3, 4, tzinfo=UTC)): 1}


def test_streaming_commands_load_inbox_into_curated_table(spark, tmp_path):
    write_csv(tmp_path / "inbox/ingest_date=2026-03-03/legs.csv", leg())
    raw_zone = tmp_path / "raw"
    curated_zone = tmp_path / "curated"
    assert (
        run_cli(
            "watch_inbox",
            inbox=tmp_path / "inbox",
            raw_zone=raw_zone,
            state=tmp_path / "a",
        )
        == 0
    )
    assert (
        run_cli(
            "watch_raw",
            raw_zone=raw_zone,
            curated_zone=curated_zone,
            state=tmp_path / "b",
        )
        == 0
    )
    assert values(spark.read.parquet(str(curated_zone)), "route") == {"AAA→BBB": 1}


def test_failures_exit_with_nonzero_status(spark, tmp_path):
    assert run_cli("land", source=tmp_path, raw_zone=tmp_path) == 1
    assert (
        run_cli("load", raw_zone=tmp_path, curated_zone=tmp_path, run_date="2026-03-03")
        == 1
    )
    with pytest.raises(SystemExit, match="2"):
        run_cli(
            "transform",
            input_path=tmp_path,
            output_path=tmp_path,
            run_date="2026-13-01",
        )
    with pytest.raises(SystemExit, match="choose from: .*airline_punctuality"):
        run_cli("query", name="nothing", datasets=tmp_path)


def test_runs_predefined_query_by_name(spark, awkward_folder, capsys):
    assert run_cli("query", name="delay_bins", datasets=awkward_folder) == 0
    assert "measured_rows" in capsys.readouterr().out
    assert (
        run_cli(
            "query", name="curated_extract", datasets=awkward_folder, on="2031-05-06"
        )
        == 0
    )
    assert "\t2031\t5\t6" in capsys.readouterr().out
