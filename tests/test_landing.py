"""Test landing source files in the raw zone."""

from datetime import date

import pytest
from pyarrow import fs
from pyspark.sql.functions import lit, spark_partition_id

from legwork.audit.storage import landing_census
from legwork.contract import HEADER
from legwork.plans.landing import LandingError, land, land_inbox
from legwork.plans.quarantine import salvage_folders
from legwork.quality.files import scan_folder
from legwork.sources import objects, raw
from legwork.sources.objects import list_objects
from legwork.sources.tables import CuratedTable
from tests.rows import to_csv_line, file_mtimes, leg, values, write_csv

DAY = date(2026, 3, 3)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "the source"


@pytest.fixture
def zone(tmp_path):
    return tmp_path / "raw/legs"


@pytest.fixture
def actions(spark, source, zone):
    def run_landing(**options) -> dict[str, str]:
        manifest_df = land(spark, str(source), str(zone), DAY, **options)
        return dict(values(manifest_df, "file_path", "action").keys())

    return run_landing


def test_landing_preserves_file_contents_and_relative_paths(actions, source, zone):
    write_csv(source / "legs.csv", leg(), "", "cut")
    write_csv(source / "a b/legs.csv", leg(), header=HEADER.replace("dest,", "to,"))
    (source / "windows.csv").write_text(
        f"{HEADER}\r\n{to_csv_line(leg())}", encoding="utf-8-sig"
    )
    write_csv(source / "notes.txt")
    landed_files = ["legs.csv", "a b/legs.csv", "windows.csv"]
    assert actions() == dict.fromkeys(landed_files, "upload") | {"notes.txt": "ignore"}
    assert file_mtimes(zone).keys() == {
        f"ingest_date={DAY}/{name}" for name in landed_files
    }
    for name in landed_files:
        assert (zone / f"ingest_date={DAY}" / name).read_bytes() == (
            source / name
        ).read_bytes()


def test_rerun_copies_only_new_or_changed_files(actions, source, zone):
    write_csv(source / "same.csv", leg())
    write_csv(source / "grown.csv", leg())
    actions()
    mtimes_before = file_mtimes(zone)
    assert set(actions().values()) == {"keep"}

    write_csv(source / "grown.csv", leg(), leg())
    write_csv(source / "new.csv", leg())
    expected = {"same.csv": "keep", "grown.csv": "replace", "new.csv": "upload"}
    assert actions(dry_run=True) == expected
    assert file_mtimes(zone) == mtimes_before
    assert actions() == expected
    assert dict(file_mtimes(zone).items() & mtimes_before.items()).keys() == {
        f"ingest_date={DAY}/same.csv"
    }


def test_large_file_is_split_without_losing_or_duplicating_records(
    spark, actions, source, zone
):
    def read_flight_numbers():
        return values(raw.read_days(spark, str(zone), [DAY]), "flight_number")

    write_csv(source / "legs.csv", *(leg(flight_number=str(i)) for i in range(60)))
    assert actions(part_bytes=200) == {"legs.csv": "upload"}
    assert len(file_mtimes(zone)) > 60
    assert read_flight_numbers() == {str(i): 1 for i in range(60)}
    assert actions(part_bytes=200) == {"legs.csv": "keep"}

    write_csv(source / "legs.csv", leg(flight_number="only"))
    assert actions() == {"legs.csv": "replace"}
    assert read_flight_numbers() == {"only": 1}
    assert actions() == {"legs.csv": "keep"}


def test_source_names_do_not_collide_with_part_or_escaped_names(
    spark, actions, source, zone
):
    names = [
        "a.csv",
        "a.csv.part-00001.csv",
        "a.csv%part-00001.csv",
        "_b.csv",
        "%5Fb.csv",
    ]
    for name in names:
        write_csv(source / name, *[leg(equipment=name)] * 2)
    actions(part_bytes=300)
    write_csv(source / "a.csv", leg(equipment="a.csv"))
    assert sorted(actions().values()) == ["keep"] * 4 + ["replace"]
    assert set(actions(part_bytes=300).values()) == {"keep"}
    row_counts = values(raw.read_days(spark, str(zone), [DAY]), "equipment")
    assert row_counts == dict.fromkeys(names, 2) | {"a.csv": 1}


@pytest.mark.parametrize("part_bytes", [100, 900, 2**30])
def test_reports_reference_source_file_instead_of_parts(
    spark, actions, source, zone, part_bytes
):
    source_bytes = write_csv(
        source / "legs.csv", *[leg()] * 30, "cut", leg()
    ).read_bytes()
    actions(part_bytes=part_bytes)
    partition_dir = zone / f"ingest_date={DAY}"
    lake_root = zone.parent.parent
    assert (
        b"".join(part.read_bytes() for part in sorted(partition_dir.iterdir()))
        == source_bytes
    )
    assert actions(dry_run=True) == {"legs.csv": "keep"}
    assert values(scan_folder(spark, str(partition_dir))) == {
        ("legs.csv", "malformed", None, 32): 1
    }
    audit_df = landing_census(list_objects(spark, str(lake_root)))
    assert values(audit_df) == {(DAY, 1, 1, len(source_bytes), True): 1}

    table = CuratedTable(spark, str(lake_root / "curated"))
    (quarantined_row,) = (
        salvage_folders(spark, [str(partition_dir)], table, str(lake_root / "bad"))
        .read()
        .collect()
    )
    assert (quarantined_row.file.rpartition("/")[2], quarantined_row.line_no) == (
        "legs.csv",
        32,
    )
    assert table.read().count() == 31


def test_nested_source_files_are_listed_and_read_in_parallel(spark, source):
    def count_nonempty_partitions(df) -> int:
        return len(values(df.select(spark_partition_id())))

    for i in range(60):
        write_csv(source / f"only/branch/{i % 20}/{i}/legs.csv")
    files_df = list_objects(spark, str(source), folders_per_step=4)
    assert len(values(files_df, "object_key")) == files_df.count() == 60
    assert count_nonempty_partitions(files_df) > 1
    assert (
        count_nonempty_partitions(
            objects.with_first_line(files_df.coalesce(1), lit(None).cast("string"))
        )
        > 1
    )


def test_oversized_first_line_is_rejected_as_header(actions, source):
    write_csv(source / "legs.csv", header=HEADER + "x" * objects.MAX_FIRST_LINE_BYTES)
    with pytest.raises(LandingError, match="1 of the 1 CSV files"):
        actions()


def test_object_store_paths_in_same_bucket_reuse_connection(tmp_path):
    def connect(uri: str):
        connections.append(uri)
        return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "lake"

    connections = []
    fs_cache = objects.FileSystemCache(connect)
    content = write_csv(tmp_path / "lake/in box/a%20b.csv", leg()).read_bytes()
    paths = "s3a://lake/in box/a%20b.csv", "s3a://lake/raw/a.csv"
    objects._copy_part(fs_cache, *paths, 0, len(content))
    assert (tmp_path / "lake/raw/a.csv").read_bytes() == content
    assert connections == ["s3://lake/"]


def test_hidden_files_are_readable_by_spark_after_landing(spark, actions, source, zone):
    write_csv(source / "_batch/.legs 10:30.csv", leg())
    actions()
    assert raw.read_days(spark, str(zone), [DAY]).count() == 1


def test_invalid_header_rejects_entire_delivery(actions, source, zone, caplog):
    write_csv(source / "good.csv", leg())
    write_csv(source / "wide.csv", leg(), header=f"{HEADER},gate")
    (source / "empty.csv").touch()
    with pytest.raises(LandingError, match="2 of the 3 CSV files"):
        actions()
    assert "wide.csv has 28 header fields" in caplog.text
    assert "empty.csv has 0 header fields" in caplog.text
    assert not zone.exists()


def test_all_invalid_files_are_written_to_report_table(spark, actions, source, caplog):
    for i in range(30):
        write_csv(source / f"{i}.csv", header="a,b")
    with pytest.raises(LandingError):
        actions()
    (report_path,) = (
        message.split()[-1]
        for message in caplog.messages
        if "all 30 findings" in message
    )
    assert values(spark.read.parquet(report_path), "field_count") == {2: 30}


def test_delivery_without_csv_files_fails(actions, source):
    with pytest.raises(LandingError, match="no CSV files"):
        actions()
    write_csv(source / "legs.CSV", leg())
    with pytest.raises(LandingError, match="no CSV files"):
        actions()


def test_ingest_date_defaults_to_today(spark, source, zone):
    write_csv(source / "legs.csv", leg())
    start_date = date.today()
    (ingest_date,) = values(land(spark, str(source), str(zone)), "ingest_date")
    assert start_date <= ingest_date <= date.today()


def test_rejected_delivery_appears_as_gap_in_landing_audit(
    spark, tmp_path, source, zone
):
    write_csv(source / "ingest_date=2026-03-01/legs.csv", leg())
    write_csv(source / "ingest_date=2026-03-02/legs.csv", leg(), header="a,b")
    write_csv(source / "ingest_date=2026-03-03/deep/legs.csv", leg())
    write_csv(source / "stray.csv", leg())
    land_inbox(spark, str(source), str(zone))
    audit_df = landing_census(list_objects(spark, str(tmp_path)))
    assert sorted(values(audit_df, "ingest_date", "csv_files", "ready")) == [
        (date(2026, 3, 1), 1, True),
        (date(2026, 3, 2), 0, False),
        (date(2026, 3, 3), 1, True),
    ]
