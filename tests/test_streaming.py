"""Tests for streaming jobs, covering restarts, late-arriving rows and replayed micro-batches."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, make_dt_interval, monotonically_increasing_id
from legwork.operators.curate import curate_by_ingest_date
from legwork.plans.landing import with_landed_record_counts
from legwork.sources.tables import CuratedTable
from legwork.streaming import monitors, resends, sessions, status
from legwork.streaming.resends import ResendMatcher
from tests.rows import LANDED_SCHEMA, file_mtimes, leg, make_legs_df, values, write_csv


class FileStreamSource:
    """A streaming test source backed by a Parquet directory of typed flight legs."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, str(folder)
        folder.mkdir()

    def send(self, *legs: dict):
        make_legs_df(self.spark, legs).coalesce(1).write.mode("append").parquet(
            self.folder
        )
        return self.spark.readStream.schema(LANDED_SCHEMA).parquet(self.folder)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def simulate_crash_before_commit(query, checkpoint_dir: str) -> None:
    """Wait for the query to finish, then delete its last commit so a restart replays that batch."""
    query.awaitTermination()
    for commit_file in Path(checkpoint_dir, "commits").glob(
        f"*{query.lastProgress.batchId}*"
    ):
        commit_file.unlink()


def test_status_upsert_keeps_latest_report_and_counts_each_once(
    spark, feed, progress, output
):
    def make_report(hour: int, delay: int, **overrides) -> dict:
        return leg(
            ingest_ts=datetime(2026, 3, 4, hour, tzinfo=UTC),
            arr_delay_minutes=delay,
            **overrides,
        )

    table = status.status_table(spark, output)
    first_stream = feed.send(
        make_report(5, 10), make_report(5, 10), make_report(5, 1, flight_date=None)
    )
    simulate_crash_before_commit(
        status.start_status_upsert(first_stream, table, progress), progress
    )
    second_stream = feed.send(
        make_report(4, 99, origin=" aaa"), make_report(6, 2, flight_date=None)
    )
    status.start_status_upsert(second_stream, table, progress).awaitTermination()
    assert values(table.current(), "flight_date", "arr_delay_minutes", "reports") == {
        (date(2026, 3, 2), 10, 3): 1,
        (None, 2, 2): 1,
    }


def test_late_report_appends_one_row_without_rewriting_files(
    spark, feed, progress, output
):
    table = status.status_table(spark, output)
    initial_stream = feed.send(
        *(leg(flight_number=str(number)) for number in range(50))
    )
    status.start_status_upsert(initial_stream, table, progress).awaitTermination()
    mtimes_before = file_mtimes(Path(output))
    late_stream = feed.send(leg(flight_number="7"))
    status.start_status_upsert(late_stream, table, progress).awaitTermination()
    assert mtimes_before.items() < file_mtimes(Path(output)).items()
    assert values(table.read(), "batch_id") == {0: 50, 1: 1}
    assert values(table.current(), "reports") == {1: 49, 2: 1}


def test_quality_monitor_updates_after_every_batch(spark, feed, progress, output):
    def get_hourly_counts():
        totals_df = monitors.current_quality(log)
        return set(values(totals_df, "hour_start", "row_count", "failing_rows"))

    log = monitors.quality_log(spark, output)
    hour = datetime(2026, 3, 3, 4, tzinfo=UTC)
    first_stream = feed.send(leg(), leg(ingest_ts=None, origin="x"))
    simulate_crash_before_commit(
        monitors.start_quality_monitor(first_stream, log, progress), progress
    )
    assert get_hourly_counts() == {(hour, 1, 0), (None, 1, 1)}
    second_stream = feed.send(
        leg(ingest_ts=hour + timedelta(seconds=3599), distance_miles=0)
    )
    monitors.start_quality_monitor(second_stream, log, progress).awaitTermination()
    assert get_hourly_counts() == {(hour, 2, 1), (None, 1, 1)}
    log.compact(before=2)
    assert (
        get_hourly_counts() == {(hour, 2, 1), (None, 1, 1)} and log.read().count() == 2
    )


def test_late_events_update_all_three_sliding_windows(spark, feed, progress, output):
    def make_time(hour: int, minute: int = 0) -> datetime:
        return datetime(2026, 3, 8, hour, minute)

    log = monitors.departure_log(spark, output)
    first_stream = feed.send(
        leg(scheduled_dep=make_time(3)),
        leg(scheduled_dep=make_time(3) + timedelta(days=9)),
    )
    simulate_crash_before_commit(
        monitors.start_departure_windows(first_stream, log, progress), progress
    )
    second_stream = feed.send(
        leg(scheduled_dep=make_time(2, 30), cancelled=True), leg(scheduled_dep=None)
    )
    monitors.start_departure_windows(second_stream, log, progress).awaitTermination()
    windows = sorted(values(monitors.current_departures(log).drop("origin")))
    assert len(windows) == 7
    assert windows[:4] == [
        (make_time(0), 1, 1, None),
        (make_time(1), 2, 1, 5),
        (make_time(2), 2, 1, 5),
        (make_time(3), 1, 0, 5),
    ]


def test_late_event_merges_two_sessions(spark, feed, progress, output):
    def make_time(hours: int, seconds: int = 0) -> datetime:
        return datetime(2026, 3, 7, 20) + timedelta(hours=hours, seconds=seconds)

    def get_sessions():
        return sorted(values(sessions.current_sessions(log.read()).drop("tail_number")))

    log = sessions.session_log(spark, output)
    last_leg = leg(dep_time=make_time(24, 1), dep_delay_minutes=None)
    first_stream = feed.send(
        leg(dep_time=make_time(0)),
        leg(dep_time=make_time(16)),
        last_leg,
        leg(tail_number="n/a"),
    )
    sessions.start_sessionization(first_stream, log, progress).awaitTermination()
    assert len(get_sessions()) == 3
    simulate_crash_before_commit(
        sessions.start_sessionization(
            feed.send(leg(dep_time=make_time(8))), log, progress
        ),
        progress,
    )
    sessions.start_sessionization(
        feed.send(leg(dep_time=make_time(8))), log, progress
    ).awaitTermination()
    assert get_sessions() == [
        (make_time(0), make_time(16), 4, 20),
        (make_time(24, 1), make_time(24, 1), 1, None),
    ]
    sessions_before = get_sessions()
    log.compact(before=3)
    assert get_sessions() == sessions_before and log.read().count() == 2


def test_merge_candidates_include_only_nearby_sessions_of_same_aircraft(spark, output):
    log = sessions.session_log(spark, output)
    dep_times = [datetime(2026, 3, day, 12) for day in range(1, 6)]
    legs = [
        leg(tail_number=tail, dep_time=dep_time)
        for tail in "ABC"
        for dep_time in dep_times
    ]
    sessions.add_departures(log, make_legs_df(spark, legs), 0)
    late_df = make_legs_df(
        spark, [leg(tail_number="B", dep_time=datetime(2026, 3, 2, 15))]
    )
    intervals_df = late_df.withColumns(
        {"first_dep": col("dep_time"), "last_dep": col("dep_time")}
    )
    candidates_df = sessions.find_merge_candidates(log, intervals_df)
    assert values(candidates_df, "tail_number", "first_dep") == {("B", dep_times[1]): 1}


def test_resends_match_regardless_of_arrival_order(
    spark, tmp_path, feed, progress, output
):
    def make_report(flight_number: str, hours: int, delay: int) -> dict:
        ingest_ts = datetime(2026, 3, 4, tzinfo=UTC) + timedelta(hours=hours)
        return leg(
            flight_number=flight_number, ingest_ts=ingest_ts, arr_delay_minutes=delay
        )

    matcher = ResendMatcher(spark, output)
    resend_feed = FileStreamSource(spark, tmp_path / "resends")
    original_stream = feed.send(
        *[make_report("a", 0, 0)] * 2, make_report("null", 0, 0)
    )
    simulate_crash_before_commit(
        matcher.start(
            original_stream, resend_feed.send(make_report("b", 168, 70)), progress
        ),
        progress,
    )
    unmatched_reports = [
        make_report("a", 0, 70),
        make_report("a", 169, 70),
        make_report("a", 1, -5),
        make_report("null", 1, 70),
    ]
    resend_stream = resend_feed.send(*[make_report("a", 1, 20)] * 3, *unmatched_reports)
    matcher.start(
        feed.send(make_report("b", 0, 5)), resend_stream, progress
    ).awaitTermination()
    assert values(
        matcher.corrections(), "flight_number", "old_bucket", "new_bucket"
    ) == {
        ("a", "on_time", "16-60"): 6,
        ("b", "0-15", "60+"): 1,
    }


def test_match_batch_does_not_rejoin_earlier_report_pairs(spark, output, monkeypatch):
    def make_batch_df(flight_number: str):
        reports_df = make_legs_df(
            spark, [leg(flight_number=flight_number)] * 2
        ).coalesce(1)
        is_resend = monotonically_increasing_id() > 0
        shifted_ts = col("ingest_ts") + make_dt_interval(is_resend.cast("int"))
        return reports_df.withColumns(
            {
                "resent": is_resend,
                "delay_bucket": is_resend.cast("string"),
                "ingest_ts": shifted_ts,
            }
        )

    def bucket_changes_spy(originals_df, resends_df):
        join_counts.update(
            values(real_bucket_changes(originals_df, resends_df), "flight_number")
        )
        return real_bucket_changes(originals_df, resends_df)

    matcher = ResendMatcher(spark, output)
    real_bucket_changes = resends._bucket_changes
    join_counts = Counter()
    monkeypatch.setattr(resends, "_bucket_changes", bucket_changes_spy)
    for batch_id, flight_number in enumerate("ab"):
        matcher.match_batch(make_batch_df(flight_number), batch_id)
    assert (
        join_counts
        == values(matcher.corrections(), "flight_number")
        == {"a": 1, "b": 1}
    )
