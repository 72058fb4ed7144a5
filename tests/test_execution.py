"""Test the physical plan properties and session handling that jobs rely on at scale."""

from types import SimpleNamespace

import pytest

from legwork import workspace
from legwork.analytics import queries as analytics
from legwork.audit.table import count_partition_files
from legwork.operators import joins
from legwork.operators import queries as operators
from legwork.operators.curate import curate
from legwork.quality import queries as quality
from legwork.session import derive_session, session_settings
from legwork.sources import filesystem, writing
from legwork.sources import queries as sources
from legwork.sources.tables import CuratedTable


@pytest.fixture
def plan_of(spark, awkward_folder, capsys):
    def explain(query) -> str:
        # Disable AQE so the plan shows reused exchanges before the query runs.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            query(spark, awkward_folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [operators.curated_legs, operators.typed_feed])
def test_cleaning_uses_no_shuffle_or_python_udf(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.aircraft_turnarounds,
        analytics.knock_on_chains,
        analytics.airport_daily_traffic,
        analytics.taxi_queue_peaks,
    ],
)
def test_analytics_scan_once_with_column_pruning_and_predicate_pushdown(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert "airline_name" not in plan
    assert "PushedFilters: [IsNotNull" in plan


def test_missed_connections_are_counted_without_join(plan_of):
    assert "Join" not in plan_of(analytics.missed_connections)


def test_key_uniqueness_preaggregates_before_every_shuffle(plan_of):
    nodes = plan_of(quality.key_uniqueness).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert len(shuffle_inputs) == 2 and all(
        "Aggregate" in child for child in shuffle_inputs
    )
    assert not any("Join" in node or "Expand" in node for node in nodes)


def test_latest_day_query_lists_only_latest_partition(spark, awkward_folder):
    files = sources.latest_day_severe_delays(spark, awkward_folder).inputFiles()
    assert files
    assert all("/year=2026/month=3/day=11/" in file for file in files)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writing, "MAX_TASK_BYTES", 50_000)
    legs_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id < 100, 'AAA', 'HUB') AS origin", "string(id) AS dest"
    )
    curated_df = curate(legs_df, "2026-03-03")
    table = CuratedTable(spark, str(tmp_path), curated_df.schema)
    table.overwrite_partitions(curated_df)
    file_counts = dict(count_partition_files(table).select("origin", "files").collect())
    assert file_counts["AAA"] == 1
    assert file_counts["HUB"] >= 4
    assert table.read().count() == 40_000


def test_write_tasks_scale_with_input_size(spark):
    def get_write_sizing(row_count: int) -> tuple[int, int]:
        settings = writing.sized_write_settings(spark.range(row_count))
        task_bytes = settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
        return task_bytes, settings["spark.sql.shuffle.partitions"]

    assert get_write_sizing(10) == (writing.MIN_TASK_BYTES, 8)
    assert get_write_sizing(1000 * writing.MAX_TASK_BYTES // 8) == (
        writing.MAX_TASK_BYTES,
        1000,
    )


def test_largest_write_task_is_at_most_512_mib_uncompressed(spark):
    settings = writing.sized_write_settings(spark.range(2**40))
    assert 4 * settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] <= 2**29


def test_only_small_lookups_are_broadcast(spark):
    lookup_df = spark.range(3)
    assert (
        joins.broadcast_if_small(lookup_df, joins.MAX_BROADCAST_ROWS) is not lookup_df
    )
    assert (
        joins.broadcast_if_small(lookup_df, joins.MAX_BROADCAST_ROWS + 1) is lookup_df
    )


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    derived = derive_session(spark, overrides)
    assert derived.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        derived.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert spark.conf.getAll == original_conf


def test_scratch_folders_use_shared_root_and_are_retained_only_on_failure(spark):
    with workspace.scratch_folder(spark, "done") as success_path:
        spark.range(1).write.parquet(success_path)
    with pytest.raises(KeyError), workspace.scratch_folder(
        spark, "failed"
    ) as failure_path:
        spark.range(1).write.parquet(failure_path)
        raise KeyError
    assert failure_path.startswith(
        filesystem.qualify_path(spark, workspace.shared_root(spark))
    )
    assert filesystem.exists(spark, failure_path)
    assert not filesystem.exists(spark, success_path)


def test_shared_root_falls_back_to_warehouse_instead_of_local_disk():
    settings = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(getCheckpointDir=str)
    )
    assert workspace.shared_root(session) == "hdfs:///warehouse/legwork-scratch"
    settings["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert workspace.shared_root(session) == "hdfs:///checkpoints"
