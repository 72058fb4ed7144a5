"""Test the transform job and the loads built on it."""

import gzip
import logging
from datetime import date

import pytest
from pyspark.sql.functions import col
from legwork.contract import COLUMNS, HEADER
from legwork.models.risk import RiskModel
from legwork.plans import daily
from legwork.sources.raw import MalformedInput
from legwork.sources.tables import CuratedTable
from tests.rows import leg, values, write_csv

SWAPPED_HEADER = HEADER.replace("origin,origin_city,dest", "dest,origin_city,origin")


@pytest.fixture
def table(spark, tmp_path):
    return CuratedTable(spark, str(tmp_path / "curated"))


@pytest.mark.parametrize(("days", "validate"), [(1, False), (2, True)])
def test_load_scans_raw_files_once(spark, table, tmp_path, days, validate):
    def get_bytes_read() -> int:
        counters = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    legs = [leg(flight_number=str(i)) for i in range(5000)]
    dates = [date(2026, 3, 1 + offset) for offset in range(days)]
    files = [
        write_csv(tmp_path / f"raw/ingest_date={day}/legs.csv", *legs) for day in dates
    ]
    bytes_before = get_bytes_read()
    runs = daily.load_days(
        spark, str(tmp_path / "raw"), table.path, dates, validate=validate
    )
    assert (
        1
        <= (get_bytes_read() - bytes_before)
        / sum(file.stat().st_size for file in files)
        < 1.5
    )
    assert [(run.status, run.raw_rows) for run in runs] == [("loaded", 5000)] * days


@pytest.fixture
def week(tmp_path):
    """Create a raw zone for 1 to 7 March in which only 1 and 3 March have loadable files."""
    folder = tmp_path / "week"
    write_csv(folder / "ingest_date=2026-03-01/legs.csv", leg())
    write_csv(folder / "ingest_date=2026-03-01/late/legs.csv", leg(origin="CCC"))
    write_csv(folder / "ingest_date=2026-03-03/legs.csv", leg(distance_miles=-1))
    write_csv(folder / "ingest_date=2026-03-04/legs.csv", leg(), "cut")
    write_csv(folder / "ingest_date=2026-03-05/legs.csv", leg(), header="a,b")
    write_csv(folder / "ingest_date=2026-03-06/legs.txt", leg())
    write_csv(folder / "ingest_date=2026-03-07/legs.csv")
    return str(folder)


@pytest.mark.parametrize(("validate", "third"), [(False, "loaded"), (True, "rejected")])
def test_load_failures_are_isolated_per_date(spark, week, table, validate, third):
    days = [date(2026, 3, day) for day in range(7, 0, -1)]
    runs = daily.load_days(spark, week, table.path, days, validate=validate)
    expected = ["loaded", "no_data", third, "failed", "failed", "no_data", "no_data"]
    assert [run.status for run in runs] == expected
    assert "malformed at line 3" in runs[3].detail
    assert ("ranges 1" in runs[2].detail) == validate
    assert values(table.read(), "day") == ({1: 2} if validate else {1: 2, 3: 1})
    with pytest.raises(daily.LoadError, match=r"2026-03-02 \(no_data\)"):
        daily.require_success(runs)


def test_single_date_load_status_matches_multi_date_load(spark, week, table):
    runs = [
        daily.load_days(spark, week, table.path, [date(2026, 3, day)])
        for day in range(1, 8)
    ]
    expected = ["loaded", "no_data", "loaded", "failed", "failed", "no_data", "no_data"]
    assert [run.status for (run,) in runs] == expected


def test_model_can_be_fitted_in_same_session_after_load(spark, week, table):
    daily.load_days(spark, week, table.path, [date(2026, 3, 1)])
    model = RiskModel.fit(table.read(), col("origin") == "AAA")
    assert len(values(model.score(table.read(), "chance"))) == 2


def test_load_deliveries_publishes_table_and_is_idempotent(
    spark, week, table, tmp_path
):
    for _ in range(2):
        runs = daily.load_deliveries(
            spark, week, str(tmp_path / "raw"), table.path, "delivered"
        )
        assert [run.run_date.day for run in runs if run.status == "failed"] == [4, 5]
        assert values(spark.sql("SELECT day FROM delivered")) == {1: 2, 3: 1}
