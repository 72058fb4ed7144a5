"""Distributed file listing, reading and copying in Spark tasks.

Spark's built-in readers skip empty files and marker files, and its writers preserve neither file
names nor exact bytes. Landing needs all of these, so tasks access storage through ``pyarrow.fs``.
Paths must include a scheme, like those returned by ``filesystem.qualify_path``.
"""

import io
import itertools
import posixpath
import sys
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    sequence,
    substr,
    zeroifnull,
)
from pyspark.sql.types import StructType

from legwork.session import create_literal_df
from legwork.sources import filesystem
from legwork.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 512 * 2**20
FOLDERS_PER_STEP = 128
MAX_FIRST_LINE_BYTES = 2**16

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 8 * 2**20
_ENTRIES_PER_BATCH = 10_000
_BYTE_ORDER_MARK = "\ufeff".encode()
_ENTRY_DDL = "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_objects(
    spark: SparkSession,
    directory: str,
    subdirs: Iterable[str] | None = None,
    folders_per_step: int = FOLDERS_PER_STEP,
) -> DataFrame:
    """Recursively list the files under ``directory``, optionally limited to ``subdirs``.

    Returns ``object_key, size_bytes, modified_at``, with keys relative to ``directory``. A missing
    directory is treated as empty. Each task lists up to ``folders_per_step`` directories of a tree
    breadth-first and returns the unvisited ones. These are redistributed across all tasks for the
    next step, so a large tree does not bottleneck on one task.
    """
    root = filesystem.qualify_path(spark, directory).rstrip("/")
    start_paths = [root] if subdirs is None else [f"{root}/{name}" for name in subdirs]
    pending_df = create_literal_df(spark, zip(start_paths), "path string")
    walk = partial(_walk, folders=folders_per_step)
    listing_dfs = []
    while True:
        listing_dfs.append(materialize(pending_df.mapInArrow(walk, _ENTRY_DDL)))
        pending_df = listing_dfs[-1].filter("is_folder").select("path")
        if not pending_df.count():
            break
        pending_df = pending_df.repartition(spark.sparkContext.defaultParallelism)
    return (
        reduce(DataFrame.union, listing_dfs)
        .filter("NOT is_folder")
        .withColumn("object_key", substr("path", lit(len(root) + 2)))
        .select("object_key", "size_bytes", "modified_at")
    )


def with_first_line(files: DataFrame, path: Column) -> DataFrame:
    """Add a binary ``first_line`` column by reading only the first line of the file at ``path``.

    The value includes the line terminator. It is null if the path is null, the file is empty, or
    the line exceeds ``MAX_FIRST_LINE_BYTES`` and therefore cannot be a header.
    """
    schema = StructType(list(files.schema)).add("first_line", "binary")
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("first_line", path).mapInArrow(
        _read_first_lines, schema
    )


def split_into_parts(
    files: DataFrame, part_bytes: int, min_parts: Column | None = None
) -> DataFrame:
    """Split files by ``size_bytes`` into one row per ``part``, with ``start`` and ``end`` offsets.

    The rows are repartitioned evenly so that each task processes about ``part_bytes``.
    """
    (total_bytes,) = files.agg(zeroifnull(F.sum("size_bytes"))).first()
    num_tasks = max(
        total_bytes // part_bytes, files.sparkSession.sparkContext.defaultParallelism
    )
    required = greatest(ceil(col("size_bytes") / part_bytes), lit(1))
    num_parts = required if min_parts is None else greatest(required, min_parts)
    part = col("part")
    return (
        files.withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .withColumn("start", least(part * part_bytes, "size_bytes"))
        .withColumn("end", least((part + 1) * part_bytes, "size_bytes"))
        .repartition(num_tasks)
    )


def copy_parts(parts_df: DataFrame) -> int:
    """Copy the lines starting in byte range ``[start, end)`` of each ``source`` to ``target``.

    A target only becomes visible once complete, so a failed or retried task never leaves it
    partially written. Returns the number of files written.
    """
    parts_df = parts_df.select("source", "target", "start", "end")
    return parts_df.mapInArrow(_copy_parts, parts_df.schema).count()


def copy_folder(spark: SparkSession, source: str, target: str, suffix: str) -> None:
    """Copy files ending in ``suffix`` from ``source`` to ``target``, preserving relative paths."""
    source_path, target_path = (
        concat_ws("/", lit(filesystem.qualify_path(spark, directory)), "object_key")
        for directory in (source, target)
    )
    files = list_objects(spark, source).filter(col("object_key").endswith(suffix))
    parts_df = files.withColumns(
        {
            "source": source_path,
            "target": target_path,
            "start": lit(0),
            "end": files.size_bytes,
        }
    )
    copy_parts(parts_df.repartition(spark.sparkContext.defaultParallelism))


def read_lines(files: DataFrame) -> DataFrame:
    """Read each ``file``, given its ``size_bytes``, into the same format as ``raw.read_lines``."""
    parts_df = split_into_parts(files, _CHUNK_BYTES).select("file", "start", "end")
    schema = "file string, split bigint, line_index bigint, line_text binary"
    lines_df = parts_df.mapInArrow(_read_parts, schema)
    return lines_df.withColumn("line_text", col("line_text").cast("string"))


class FileSystemCache:
    """Per-task cache of filesystem connections, keyed by scheme and host."""

    def __init__(self, connect=fs.FileSystem.from_uri):
        self._connect, self._open = connect, {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``path`` to its filesystem and the path within that filesystem."""
        scheme, _, rest = path.partition(":")
        host, _, relative_path = rest.removeprefix("//").partition("/")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(host, safe='@:')}/"
        if uri not in self._open:
            self._open[uri] = self._connect(uri)
        arrow_fs, base_path = self._open[uri]
        return arrow_fs, f"{base_path.rstrip('/')}/{relative_path}"

    def read(self, path: str) -> io.BufferedReader:
        """Open ``path`` as a seekable buffered reader."""
        arrow_fs, fs_path = self.locate(path)
        return io.BufferedReader(arrow_fs.open_input_file(fs_path))


def _walk(batches: Iterable[pa.RecordBatch], folders: int) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    roots = (root for batch in batches for root in batch["path"].to_pylist())
    entries = (
        entry for root in roots for entry in _iter_tree_entries(fs_cache, root, folders)
    )
    while entry_batch := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def _iter_tree_entries(
    fs_cache: FileSystemCache, root: str, folders: int
) -> Iterator[dict]:
    """Yield files from up to ``folders`` directories breadth-first, then unvisited directories."""
    pending_dirs = deque([root])
    while pending_dirs and folders:
        directory = pending_dirs.popleft()
        folders = folders - 1
        arrow_fs, fs_path = fs_cache.locate(directory)
        for info in arrow_fs.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            path = directory + info.path.removeprefix(fs_path.rstrip("/"))
            if info.is_file:
                yield dict(
                    path=path,
                    is_folder=False,
                    size_bytes=info.size,
                    modified_at=info.mtime,
                )
            else:
                pending_dirs.append(path)
    yield from (dict(path=path, is_folder=True) for path in pending_dirs)


def _read_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each path in the last column with the first line of that file."""
    fs_cache = FileSystemCache()

    def read_first_line(path: str) -> bytes | None:
        with fs_cache.read(path) as reader:
            line = reader.readline(MAX_FIRST_LINE_BYTES + 1)
        return line if 0 < len(line) <= MAX_FIRST_LINE_BYTES else None

    for batch in batches:
        *other_columns, paths = batch.columns
        lines = pa.array(
            [path and read_first_line(path) for path in paths.to_pylist()], pa.binary()
        )
        yield pa.record_batch([*other_columns, lines], names=batch.schema.names)


def _copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for batch in batches:
        for part in batch.to_pylist():
            _copy_part(fs_cache, **part)
        yield batch


def _copy_part(
    fs_cache: FileSystemCache, source: str, target: str, start: int, end: int
) -> None:
    target_fs, target_path = fs_cache.locate(target)
    target_dir = posixpath.dirname(target_path)
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}.copying"
    target_fs.create_dir(target_dir)
    with fs_cache.read(source) as reader, target_fs.open_output_stream(
        temp_path
    ) as sink:
        for chunk in _read_complete_lines(reader, start, end):
            sink.write(chunk)
    target_fs.move(temp_path, target_path)


def _read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for file, start, end in (
        part.values() for batch in batches for part in batch.to_pylist()
    ):
        with fs_cache.read(file) as reader:
            content = b"".join(_read_complete_lines(reader, start, end))
        lines = (
            content if start else content.removeprefix(_BYTE_ORDER_MARK)
        ).splitlines()
        if lines:
            metadata = {
                "file": pa.repeat(file, len(lines)),
                "split": pa.repeat(start, len(lines)),
            }
            yield pa.record_batch(
                metadata | {"line_index": range(len(lines)), "line_text": lines}
            )


def _read_complete_lines(
    source: io.BufferedReader, start: int, end: int
) -> Iterator[bytes]:
    position = _find_next_line_start(source, start, give_up_at=end)
    if position >= end:
        return
    aligned_end = _find_next_line_start(source, end)
    source.seek(position)
    while chunk := source.read(min(aligned_end - position, _CHUNK_BYTES)):
        position += len(chunk)
        yield chunk


def _find_next_line_start(
    source: io.BufferedReader, offset: int, give_up_at: int = sys.maxsize
) -> int:
    """Return the first line start at or after ``offset``, scanning long lines in chunks."""
    source.seek(max(offset - 1, 0))
    while offset > 0 and source.tell() < give_up_at:
        chunk = source.readline(_CHUNK_BYTES)
        if not chunk or chunk.endswith(b"\n"):
            break
    return source.tell()
