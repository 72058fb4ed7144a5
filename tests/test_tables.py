"""Tests for table consistency across reruns, crashes, merges and compaction."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from legwork.audit.table import count_partition_files
from legwork.operators.curate import curate_by_ingest_date
from legwork.plans import backfill, compaction, merges, quarantine
from legwork.plans.summaries import DailySummary
from legwork.session import session_settings
from legwork.sources import catalog
from legwork.sources.ledger import RunLedger
from legwork.sources.tables import CuratedTable, DailyTable
from tests.faults import FailingOverwriteTable
from tests.rows import to_csv_line, file_mtimes, leg, make_legs_df, values, write_csv


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the table"


@pytest.fixture
def table(spark, folder):
    return CuratedTable(spark, str(folder))


def march(day: int) -> date:
    return date(2026, 3, day)


def test_unwritten_table_is_empty(table):
    assert table.days() == set()
    assert table.read().schema == table.schema
    assert (
        table.read_latest_day().count()
        == table.files().count()
        == compaction.compact(table)
        == 0
    )


@pytest.mark.parametrize(
    "name", ["month=03/day=1", "month=2/day=30", "month=3/day=latest"]
)
def test_read_rejects_invalid_partition_directory(table, folder, name):
    (folder / "year=2026" / name).mkdir(parents=True)
    with pytest.raises(ValueError, match="not a day folder"):
        table.read()


def test_ledger_counts_attempts_with_no_finished_dates(spark, folder):
    ledger = RunLedger(spark, str(folder))
    assert [ledger.begin_attempt(), ledger.begin_attempt()] == [1, 2]
    assert ledger.finished_dates() == set()


def test_publish_syncs_catalog_partitions_with_storage(spark, table, tmp_path):
    def load_day(day: int, *origins: str):
        legs = [leg(origin=origin, ingest_date=march(day)) for origin in origins]
        table.replace_days(curate_by_ingest_date(make_legs_df(spark, legs)))

    load_day(1, "K/Z", "A+B%20=", "007")
    catalog.publish(table, "synced")
    expected_initial = {(1, "K/Z"): 1, (1, "A+B%20="): 1, (1, "007"): 1}
    load_day(2, "AAA")
    assert values(spark.table("synced"), "day", "origin") == expected_initial
    assert (
        values(catalog.partitions(table, "synced"), "day", "origin") == expected_initial
    )

    load_day(1, "007")
    catalog.publish(table, "synced")
    expected_updated = {(1, "007"): 1, (2, "AAA"): 1}
    assert values(spark.table("synced"), "day", "origin") == expected_updated
    assert (
        values(catalog.partitions(table, "synced"), "day", "origin") == expected_updated
    )

    load_day(3, "AAA")
    load_day(4, "K'/Z")
    catalog.publish(table, "synced", [march(2), march(4)])
    assert values(spark.table("synced"), "day", "origin") == expected_updated | {
        (4, "K'/Z"): 1
    }
    with pytest.raises(ValueError, match="exists, but not at"):
        catalog.register(CuratedTable(spark, str(tmp_path / "elsewhere")), "synced")


def test_schema_evolution_adds_new_columns_and_retains_dropped_columns(spark, folder):
    def load_day(day: int, **extra_columns) -> list[str]:
        legs_df = make_legs_df(spark, [leg(ingest_date=march(day))])
        curated_df = curate_by_ingest_date(
            legs_df.withColumns({k: lit(v) for k, v in extra_columns.items()})
        )
        table = CuratedTable(spark, str(folder), curated_df.schema)
        table.overwrite_partitions(curated_df)
        return catalog.evolve(table, "evolving", [march(day)])

    assert load_day(1, gate="A1") == []
    mtimes_before = file_mtimes(folder)
    assert [load_day(2, seats=180), load_day(2, seats=180)] == [["seats"], []]
    assert values(spark.table("evolving"), "gate", "seats") == {
        ("A1", None): 1,
        (None, 180): 1,
    }
    assert mtimes_before.items() <= file_mtimes(folder).items()
    with pytest.raises(ValueError, match="seats is stored as string"):
        load_day(3, seats="many")


def test_summary_refresh_reads_only_changed_dates_and_retracts_replaced_rows(
    spark, table, tmp_path
):
    class SpyTable(CuratedTable):
        def read(self, days=None):
            read_calls.append(days)
            return super().read(days)

    def load_day(day: int, *legs: dict) -> None:
        landed_rows = [row | {"ingest_date": march(day)} for row in legs]
        table.replace_days(
            curate_by_ingest_date(make_legs_df(spark, landed_rows)), [march(day)]
        )

    read_calls = []
    summary = DailySummary(SpyTable(spark, table.path), str(tmp_path / "summary"))
    load_day(3, leg(), leg(flight_date=None))
    load_day(
        4, leg(arr_delay_minutes=90), leg(flight_date=march(1)), leg(flight_date=None)
    )
    summary.refresh()
    load_day(4, leg(arr_delay_minutes=20))
    assert summary.refresh() == {march(4)}
    totals = values(
        summary.read(), "flight_date", "legs", "late_legs", "worst_arr_delay"
    )
    assert totals == {(march(2), 2, 1, 20): 1, (None, 1, 0, 7): 1}

    mtimes_before = file_mtimes(tmp_path / "summary")
    assert (
        summary.refresh() == set()
        and file_mtimes(tmp_path / "summary") == mtimes_before
    )
    load_day(3)
    summary.refresh()
    assert values(summary.read(), "flight_date", "legs") == {(march(2), 1): 1}
    assert read_calls == [{march(3), march(4)}, {march(4)}, {march(3)}]


def test_resume_load_reprocesses_only_unfinished_dates(spark, table, folder, tmp_path):
    class PartialWriteTable(CuratedTable):
        def overwrite_partitions(self, df, **options):
            super().overwrite_partitions(
                df.filter("flight_number != 'lost'"), **options
            )
            if march(9) in self.days():
                raise OSError("the storage went away")

    rows = [leg(ingest_date=march(day)) for day in (2, 3, 9, 16)]
    legs_df = make_legs_df(
        spark, [*rows, leg(ingest_date=march(9), flight_number="lost")]
    )
    ledger = RunLedger(spark, str(tmp_path / "ledger"))
    with pytest.raises(OSError, match="went away"):
        backfill.resume_load(legs_df, PartialWriteTable(spark, table.path), ledger)
    mtimes_before = file_mtimes(folder / "year=2026/month=3/day=2")

    backfill.resume_load(legs_df, table, ledger)
    assert values(table.read(), "day") == {2: 1, 3: 1, 9: 2, 16: 1}
    assert file_mtimes(folder / "year=2026/month=3/day=2") == mtimes_before
    attempt_by_day = {
        run_date.day: attempt
        for run_date, attempt in values(ledger.entries(), "run_date", "attempt")
    }
    assert attempt_by_day == {2: 1, 3: 1, 9: 2, 16: 2}


def test_late_rows_merge_into_flight_date_partition_exactly_once(spark, folder):
    table = merges.get_flight_date_table(spark, str(folder))
    initial_rows = [
        leg(flight_date=march(1)),
        leg(flight_date=march(2)),
        leg(flight_date=None),
    ]
    late_rows = [
        leg(flight_date=day, ingest_date=march(9)) for day in (march(2), march(2), None)
    ]
    merges.load_by_flight_date(make_legs_df(spark, initial_rows), table)
    mtimes_before = file_mtimes(folder / "year=2026/month=3/day=1")
    # The first batch simulates a run that was interrupted partway through.
    for batch in (late_rows[:1], late_rows, late_rows):
        merges.load_by_flight_date(make_legs_df(spark, batch), table)
    assert values(table.read(), "day") == {1: 1, 2: 3, None: 2}
    assert file_mtimes(folder / "year=2026/month=3/day=1") == mtimes_before


def test_upsert_ignores_stale_versions_and_is_idempotent(spark, folder):
    def make_version(
        flight_number: str, hour: int | None, delay: int | None, **overrides
    ) -> dict:
        ingest_ts = hour and datetime(2026, 3, 4, hour, tzinfo=UTC)
        return leg(
            flight_number=flight_number,
            ingest_ts=ingest_ts,
            arr_delay_minutes=delay,
            **overrides,
        )

    table = merges.get_leg_table(spark, str(folder))
    existing_rows = [
        make_version("later", 5, 1),
        make_version("tied", 5, 1),
        make_version("undated", None, 1),
    ]
    merges.upsert_legs(
        make_legs_df(
            spark, [*existing_rows, make_version("far", 5, 1, flight_date=march(1))]
        ),
        table,
        "a",
    )
    mtimes_before = file_mtimes(folder / "flight_date=2026-03-01")
    resent_rows = [
        make_version("later", 6, None),
        make_version("tied", 5, 2),
        make_version("undated", 1, 2),
    ]
    for _ in range(2):
        merges.upsert_legs(
            make_legs_df(
                spark, [*resent_rows, make_version("new", None, 2, flight_date=None)]
            ),
            table,
            "b",
        )
        assert values(
            table.read(), "flight_number", "arr_delay_minutes", "batch", "action"
        ) == {
            ("later", None, "b", "updated"): 1,
            ("tied", 1, "a", "inserted"): 1,
            ("undated", 2, "b", "updated"): 1,
            ("far", 1, "a", "inserted"): 1,
            ("new", 2, "b", "inserted"): 1,
        }
    assert file_mtimes(folder / "flight_date=2026-03-01") == mtimes_before


def test_next_upsert_recovers_interrupted_overwrite(spark, folder):
    def upsert(flight_number: str, target_table) -> None:
        merges.upsert_legs(
            make_legs_df(spark, [leg(flight_number=flight_number)]),
            target_table,
            flight_number,
        )

    table = merges.get_leg_table(spark, str(folder))
    upsert("1", table)
    with pytest.raises(OSError, match="went away"):
        upsert(
            "2",
            FailingOverwriteTable(spark, table.path, table.schema, table.date_column),
        )
    assert table.read().count() == 0
    upsert("3", table)
    upsert("4", table)
    assert values(table.read(), "flight_number") == dict.fromkeys("1234", 1)
    assert len(list((folder / "_rewrites").iterdir())) == 1


@pytest.mark.parametrize(
    ("write", "kept"),
    [("append", "1234"), ("overwrite_partitions", "34"), ("replace_days", "34")],
)
def test_interrupted_upsert_does_not_revert_later_write(
    spark, folder, tmp_path, write, kept
):
    def upsert(flight_number: str, target_table) -> None:
        merges.upsert_legs(
            make_legs_df(spark, [leg(flight_number=flight_number)]),
            target_table,
            flight_number,
        )

    table, source_table = (
        merges.get_leg_table(spark, str(path)) for path in (folder, tmp_path / "other")
    )
    upsert("1", table)
    with pytest.raises(OSError, match="went away"):
        upsert(
            "2",
            FailingOverwriteTable(spark, table.path, table.schema, table.date_column),
        )
    upsert("3", source_table)
    getattr(table, write)(source_table.read())
    upsert("4", table)
    assert values(table.read(), "flight_number") == dict.fromkeys(kept, 1)


def test_corrected_row_is_removed_from_quarantine(spark, table, tmp_path):
    def load(*legs):
        quarantine_table = quarantine.load_valid_rows(
            make_legs_df(spark, legs), table, str(tmp_path / "bad")
        )
        return values(table.read(), "origin"), values(
            quarantine_table.read(), "origin", "broken"
        )

    for _ in range(2):
        assert load(leg(), leg(origin=" ccc")) == (
            {"AAA": 1},
            {(" ccc", "airport_format"): 1},
        )
    assert load(leg(), leg(origin="CCC")) == ({"AAA": 1, "CCC": 1}, {})
    assert load(leg(distance_miles=0)) == ({}, {("AAA", "ranges"): 1})


def test_quarantine_replay_loads_each_row_exactly_once_after_failure(
    spark, table, tmp_path
):
    legs = [leg(), *[leg(origin=" aaa", dep_delay_minutes=99)] * 2, leg(origin=" aaaa")]
    quarantine_table = quarantine.load_valid_rows(
        make_legs_df(spark, legs), table, str(tmp_path / "bad")
    )
    with pytest.raises(OSError, match="went away"):
        quarantine.replay_quarantine(
            FailingOverwriteTable(
                spark, quarantine_table.path, quarantine_table.schema, "ingest_date"
            ),
            table,
        )
    for _ in range(2):
        quarantine.replay_quarantine(quarantine_table, table)
        assert values(table.read(), "origin", "dep_delay_minutes") == {("AAA", 5): 3}
        assert values(quarantine_table.read(), "origin") == {" aaaa": 1}


def test_salvage_routes_each_record_to_exactly_one_table(
    spark, table, tmp_path, caplog
):
    partition_dir = tmp_path / "ingest_date=2026-03-03"
    invalid_flag_line = to_csv_line(leg(diverted="no"))
    write_csv(
        partition_dir / "damaged.csv",
        *[leg()] * 20,
        "",
        "cut",
        *[leg()] * 20,
        invalid_flag_line,
        "cut",
    )
    write_csv(partition_dir / "headless.csv", leg(), header="a,b")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        quarantine_table = quarantine.salvage_folders(
            spark, [str(partition_dir)], table, str(tmp_path / "bad")
        )
    assert values(table.read(), "day", "airline_name") == {(3, "Quill Air, Ltd."): 40}
    assert sorted(
        values(quarantine_table.read(), "line_no", "line_text", "reason")
    ) == [
        (23, "cut", "field_count"),
        (44, invalid_flag_line, "diverted"),
        (45, "cut", "field_count"),
    ]
    assert "headless.csv" in caplog.text


@pytest.fixture
def fragmented(spark, table):
    for batch in range(4):
        legs = [leg(flight_number=str(number + batch)) for number in range(50)]
        table.append(
            curate_by_ingest_date(make_legs_df(spark, [*legs, leg(origin=f"X{batch}")]))
        )
    return table


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    fragmented, folder
):
    def count_hub_files() -> int:
        return count_partition_files(fragmented).filter("origin = 'AAA'").first().files

    rows_before = values(fragmented.read())
    mtimes_before = file_mtimes(folder / "year=2026/month=3/day=3/origin=X0")
    half_partition_bytes = (
        count_partition_files(fragmented).agg(F.max("size_bytes")).first()[0] // 2 + 1
    )
    assert compaction.compact(fragmented, target_file_bytes=half_partition_bytes) == 1
    assert count_hub_files() == 2
    assert compaction.compact(fragmented) == 1
    assert count_hub_files() == 1
    assert compaction.compact(fragmented) == 0
    assert values(fragmented.read()) == rows_before
    assert file_mtimes(folder / "year=2026/month=3/day=3/origin=X0") == mtimes_before


def test_compaction_writes_target_number_of_evenly_sized_files(spark, table):
    legs_df = make_legs_df(
        spark, [leg(origin=origin) for origin in ("AAA", "BBB")] * 3000
    )
    table.overwrite_partitions(
        curate_by_ingest_date(legs_df).repartition(12), rebalance=False
    )
    target_bytes = (
        count_partition_files(table).agg(F.max("size_bytes")).first()[0] // 10 + 1
    )
    assert compaction.compact(table, target_file_bytes=target_bytes) == 2
    rows_per_file = values(spark.read.parquet(table.path), "_metadata.file_path")
    assert len(rows_per_file) == 20 and max(rows_per_file.values()) < 1.25 * 300


def test_compaction_preserves_column_present_in_only_some_files(spark, fragmented):
    with_remarks_df = curate_by_ingest_date(
        make_legs_df(spark, [leg()]).withColumn("remarks", lit("de-iced"))
    )
    evolved_table = CuratedTable(spark, fragmented.path, with_remarks_df.schema)
    evolved_table.append(with_remarks_df)
    assert compaction.compact(fragmented) == 1
    assert values(evolved_table.read(), "remarks") == {None: 204, "de-iced": 1}


def test_next_writer_recovers_compaction_interrupted_during_overwrite(spark, folder):
    legs_df = make_legs_df(spark, [leg()])
    with_remarks_df = legs_df.withColumn("remarks", lit("de-iced"))
    table, evolved_table = (
        DailyTable(spark, str(folder), df.schema, "ingest_date")
        for df in (legs_df, with_remarks_df)
    )
    table.append(legs_df)
    evolved_table.append(with_remarks_df)
    with pytest.raises(OSError, match="went away"):
        compaction.compact(
            FailingOverwriteTable(spark, table.path, table.schema, table.date_column)
        )
    assert table.read().count() == 0
    assert compaction.compact(table) == 0
    assert values(evolved_table.read(), "remarks") == {None: 1, "de-iced": 1}


def test_compaction_is_noop_when_all_partitions_are_empty(fragmented):
    fragmented.replace_days(fragmented.read(()), [march(3)])
    assert fragmented.days() == {march(3)} and fragmented.files().collect() == []
    assert compaction.compact(fragmented) == 0


def test_compaction_preserves_original_files_on_row_count_mismatch(
    fragmented, folder, monkeypatch
):
    real_count_check = compaction._require_equal_counts
    monkeypatch.setattr(
        compaction,
        "_require_equal_counts",
        lambda old_df, new_df: real_count_check(old_df, new_df.offset(1)),
    )
    mtimes_before = file_mtimes(folder)
    with pytest.raises(compaction.CompactionError, match="off by 1"):
        compaction.compact(fragmented)
    assert file_mtimes(folder) == mtimes_before
