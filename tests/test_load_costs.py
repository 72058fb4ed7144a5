import bz2
import gzip
from pathlib import Path

import pytest
from legwork.contract import HEADER
from legwork.session import session_settings
from legwork.sources import raw, tables, writing
from tests.rows import to_csv_line, leg, values, write_csv


@pytest.fixture
def table(spark, tmp_path):
    return tables.CuratedTable(spark, str(tmp_path / "curated"))


def write_compressed(path: Path, *lines: str) -> Path:
    codec = bz2 if path.suffix == ".bz2" else gzip
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(codec.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


@pytest.fixture
def one_large_write_task(spark, monkeypatch):
    total_input_bytes = 2**30 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(writing, "input_bytes", lambda df: total_input_bytes)
    single_task_settings = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
    }
    with session_settings(spark, single_task_settings):
        yield


def test_decompression_preserves_source_file_and_line_position(spark, tmp_path):
    folder = write_csv(tmp_path / "csv/plain.txt", leg()).parent
    write_compressed(folder / "empty.csv.gz")
    for name in ("a.csv.gz", "deep/a.csv.gz", "b c%.gz", "d.csv.bz2"):
        write_compressed(
            folder / name, f"\ufeff{HEADER}", "", f" {name} \r", to_csv_line(leg())
        )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 2}):
        direct_lines, decompressed_lines = (
            values(
                raw.read_lines(
                    spark, str(folder), files=raw.ALL_FILES_OPTIONS, unpack_to=target
                )
            )
            for target in (None, str(tmp_path / "unpacked"))
        )
    assert decompressed_lines == direct_lines
    assert decompressed_lines.total() == 18
