from legwork.audit.table import count_partition_files
from legwork.operators.curate import curate
from legwork.plans.compaction import compact
from legwork.sources.tables import CuratedTable
from tests.costs import recorded_stages
from tests.rows import values


def test_compaction_writes_files_without_buffering_rows(spark, tmp_path):
    legs_df = spark.range(0, 5000, 1, 4).selectExpr(
        "if(id % 10 = 0, 'AAA', 'HUB') AS origin", "string(id) AS dest"
    )
    curated_df = curate(legs_df, "2026-03-03")
    table = CuratedTable(spark, str(tmp_path), curated_df.schema)
    table.overwrite_partitions(curated_df, rebalance=False)
    with recorded_stages(spark) as stages:
        assert compact(table) == 2
    write_stages = [stage for stage in stages if stage.outputRecords() == 5000]
    assert write_stages[-1].shuffleReadRecords() == 5000
    assert write_stages[-1].peakExecutionMemory() == 0
    assert values(count_partition_files(table), "files") == {1: 2}
    assert values(table.read(), "origin") == {"AAA": 500, "HUB": 4500}
