"""The raw zone: delivered CSV files, at any depth under ``ingest_date=YYYY-MM-DD/``.

Every job reads files as lines, judges the lines with ``judge_lines`` and parses the records in the
same pass. So loads, rehearsals, scans and streams all agree on what is malformed.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    endswith,
    explode,
    expr,
    format_string,
    from_csv,
    inline,
    instr,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    replace,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from legwork import contract
from legwork.functions import ColumnOrName, strict
from legwork.operators.joins import broadcast_if_small
from legwork.sources import filesystem, layout
from legwork.workspace import materialize, save_table, scratch_tables

CSV_FORMAT_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}
FRACTIONAL_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
}
CSV_FILES_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[!_.]*"}

_MALFORMED_ERROR_PREFIX = "refused CSV input: "
_MAX_EXCERPT_CHARS = 200

_COMPRESSED_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)
# Spark sizes splits by on-disk bytes and splits at row group boundaries, so decompressed lines are
# staged without compression and in small row groups.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#line_text": "false",
    "parquet.block.size": str(4 * 2**20),
}


class MalformedInput(Exception):
    """Raised when a file has an invalid header or a malformed record."""


@dataclass(frozen=True)
class RecordFormat:
    """Validation and parsing rules for a CSV record.

    If ``fractions`` is true, timestamps may have up to six fractional digits, which are preserved.
    If ``typed`` is false, only the field count is validated and all values remain strings.
    """

    typed: bool = True
    fractions: bool = False

    def accepts(self, line: ColumnOrName) -> Column:
        """Check whether a line is a well-formed record."""
        if self.typed:
            return strict.is_well_formed(line, self.fractions)
        return strict.has_all_fields(line)

    def parse(self, line: ColumnOrName) -> Column:
        """Parse a well-formed line into a struct of the contract columns."""
        string_schema = ", ".join(f"{name} string" for name in contract.COLUMNS)
        options = (
            CSV_FORMAT_OPTIONS
            | (FRACTIONAL_TIMESTAMP_OPTIONS if self.fractions else {})
            | {"mode": "FAILFAST"}
        )
        return from_csv(
            line, contract.SCHEMA.toDDL() if self.typed else string_schema, options
        )


STRICT_FORMAT = RecordFormat()


def day_name(ingest_date: date) -> str:
    """Return the partition directory name for an ingest date."""
    return f"ingest_date={ingest_date.isoformat()}"


def ingest_date_path(raw_zone: str, ingest_date: date) -> str:
    """Return the partition path for an ingest date."""
    return f"{raw_zone}/{day_name(ingest_date)}"


def list_landed_days(
    spark: SparkSession, raw_zone: str, days: Iterable[date]
) -> list[date]:
    """Return the ``days`` that have a directory in the raw zone."""
    return [
        day for day in days if filesystem.exists(spark, ingest_date_path(raw_zone, day))
    ]


def is_csv(path: ColumnOrName) -> Column:
    """Check whether a path is a delivery data file, i.e. ends in ``.csv`` (case-sensitive)."""
    return endswith(path, lit(".csv"))


def extract_ingest_date(path: ColumnOrName) -> Column:
    """The date of the first ``ingest_date=`` folder in a path."""
    prefix = "ingest_date="
    start = instr(path, prefix) + len(prefix)
    return substring(path, start, len("YYYY-MM-DD")).try_cast("date")


def uri_to_relative_path(
    spark: SparkSession, base_dir: str, uri: ColumnOrName
) -> Column:
    """Convert a file URI reported by Spark to a decoded path relative to ``base_dir``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return substr(
        decoded, lit(len(filesystem.qualify_path(spark, base_dir).rstrip("/")) + 2)
    )


def read_strict(
    spark: SparkSession,
    path: str,
    record_format: RecordFormat = STRICT_FORMAT,
    *,
    unpack_to: str | None = None,
) -> DataFrame:
    """Read and validate records from a file, or all files under a directory, of any extension.

    Compressed files are decompressed as in ``read_lines``. Names starting with ``_`` or ``.`` are
    skipped.
    """
    lines_df = read_lines(spark, path, files=ALL_FILES_OPTIONS, unpack_to=unpack_to)
    return _parse_strict_records(lines_df, record_format).select(*contract.COLUMNS)


def read_days(
    spark: SparkSession,
    raw_zone: str,
    days: Iterable[date],
    record_format: RecordFormat = STRICT_FORMAT,
) -> DataFrame:
    """Read records from the ``.csv`` files for ``days``, adding an ``ingest_date`` column."""
    lines_df = read_lines(spark, *(ingest_date_path(raw_zone, day) for day in days))
    return _parse_strict_records(lines_df, record_format).select(
        *contract.COLUMNS, "ingest_date"
    )


@contextmanager
def typed_days(
    spark: SparkSession, raw_zone: str, days: Iterable[date]
) -> Iterator[DataFrame]:
    """Materialize ``read_days`` for a ``with`` block so that multi-pass jobs parse only once."""
    with scratch_tables(spark, "typed-legs") as save_scratch_table:
        yield save_scratch_table(read_days(spark, raw_zone, days))


def stream_days(
    spark: SparkSession,
    raw_zone: str,
    max_batch_bytes: int,
    record_format: RecordFormat = STRICT_FORMAT,
) -> DataFrame:
    """Stream records as files land under any ingest date, parsing them as in ``read_days``."""
    reader = spark.readStream.options(
        **CSV_FILES_OPTIONS, **stream_options(max_batch_bytes)
    )
    lines_df = index_lines(reader.text(f"{raw_zone}/ingest_date=*"))
    return _parse_strict_records(lines_df, record_format).select(
        *contract.COLUMNS, "ingest_date"
    )


def stream_options(max_batch_bytes: int) -> dict[str, str]:
    """Return file stream options that limit micro-batch size and accept files of any age."""
    return {"maxBytesPerTrigger": str(max_batch_bytes), "maxFileAge": "36500d"}


@contextmanager
def reporting_malformed_input() -> Iterator[None]:
    """Raise ``MalformedInput`` if an action in the block fails strict read validation."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        # Unrelated errors may include the query plan, which contains the unformatted error template.
        if match := re.search(
            f"(?m){_MALFORMED_ERROR_PREFIX}(?!%s)(.*?)( SQLSTATE.*)?$", str(error)
        ):
            raise MalformedInput(match[1]) from error
        raise


def read_text(
    spark: SparkSession, *paths: str, files: Mapping[str, str] = CSV_FILES_OPTIONS
) -> DataFrame:
    """Read ``paths`` with Spark's text source, using ``files`` as the file selection options."""
    with filesystem.single_listing_job(spark):
        return spark.read.options(**files).text(list(paths))


def read_lines(
    spark: SparkSession,
    *paths: str,
    files: Mapping[str, str] = CSV_FILES_OPTIONS,
    unpack_to: str | None = None,
) -> DataFrame:
    """Read the files under ``paths`` selected by ``files``, in the ``index_lines`` format.

    A task reading compressed files gets many times more lines than from an uncompressed split, and
    reads an entire gzip file regardless of size. If ``unpack_to`` is set to a new directory, these
    files are first staged there line by line, then read in splits like the others.
    """
    text_df = read_text(spark, *paths, files=files)
    extension = lower(substring_index("_metadata.file_name", ".", -1))
    is_compressed = extension.isin(*_COMPRESSED_EXTENSIONS)
    if unpack_to is None or text_df.filter(is_compressed).isEmpty():
        return index_lines(text_df)
    decompressed_df = _stage_and_index_lines(text_df.filter(is_compressed), unpack_to)
    return index_lines(text_df.filter(~is_compressed)).unionByName(decompressed_df)


def _stage_and_index_lines(text_df: DataFrame, staging_dir: str) -> DataFrame:
    """Index lines via a staged copy, avoiding the in-memory buffering of the ``index_lines`` UDF."""
    numbered_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines_df = save_table(
        numbered_df, f"{staging_dir}/lines", **_UNCOMPRESSED_PARQUET_OPTIONS
    )
    first_position = F.min("position").alias("first_position")
    splits_df = save_table(
        lines_df.groupBy("file", "split").agg(first_position), f"{staging_dir}/splits"
    )
    return lines_df.join(
        broadcast_if_small(splits_df, splits_df.count()), ["file", "split"]
    ).selectExpr(
        "file", "split", "position - first_position AS line_index", "line_text"
    )


def index_lines(text_df: DataFrame) -> DataFrame:
    """Convert a text scan to ``file, split, line_index, line_text``.

    Large files are read in splits. ``file`` is the URI of a file or stored part, ``split`` is the
    split's starting byte offset, and ``line_index`` is the zero-based index within the split. No
    built-in function can compute this index in a stream or without a shuffle, so one integer per
    line is passed through a Python UDF.
    """

    def index_within_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, next_index = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            positions = np.arange(len(batch))
            is_split_start = np.append(
                split_ids[0] != current_split, split_ids[1:] != split_ids[:-1]
            )
            indexes = positions - np.maximum.accumulate(
                np.where(is_split_start, positions, -next_index)
            )
            current_split = split_ids[-1]
            next_index = indexes[-1] + 1
            yield pa.array(indexes)

    file = col("_metadata.file_path")
    split = col("_metadata.file_block_start")
    index = arrow_udf(index_within_split, "bigint").asNondeterministic()(
        xxhash64(file, split)
    )
    return text_df.select(file, split, index, "value").toDF(
        "file", "split", "line_index", "line_text"
    )


def classify_lines(
    lines_df: DataFrame, record_format: RecordFormat = STRICT_FORMAT
) -> DataFrame:
    """Add each line's ``role``: header, bad_header, blank, record or malformed."""
    is_first_line = expr("split = 0 AND line_index = 0") & (layout.part_of("file") == 0)
    header_role = when(strict.is_contract_header("line_text"), "header").otherwise(
        "bad_header"
    )
    role = (
        when(is_first_line, header_role)
        .when(col("line_text") == "", "blank")
        .when(record_format.accepts("line_text"), "record")
        .otherwise("malformed")
    )
    # The generator blocks predicate pushdown, so ``role`` is evaluated only once per line.
    return lines_df.withColumn("role", explode(array(role)))


def is_invalid_line() -> Column:
    """Check whether a classified line would make its file fail a strict load."""
    return col("role").isin("bad_header", "malformed")


def parse_lines(
    classified_df: DataFrame, record_format: RecordFormat = STRICT_FORMAT
) -> DataFrame:
    """Replace ``line_text`` with ``ingest_date`` and, for record lines, the parsed columns."""
    record = record_format.parse(when(col("role") == "record", col("line_text")))
    ingest_date = extract_ingest_date("file").alias("ingest_date")
    return classified_df.select("*", ingest_date, inline(array(record))).drop(
        "line_text"
    )


def _parse_strict_records(
    lines_df: DataFrame, record_format: RecordFormat
) -> DataFrame:
    """Parse records. An invalid header or malformed record fails any action on the result."""
    excerpt = left("line_text", lit(_MAX_EXCERPT_CHARS))
    error_expr = raise_error(
        format_string(f"{_MALFORMED_ERROR_PREFIX}%s: %s: %s", "file", "role", excerpt)
    )
    record_filter = when(is_invalid_line(), error_expr).otherwise(
        col("role") == "record"
    )
    return parse_lines(
        classify_lines(lines_df, record_format).filter(record_filter), record_format
    )


def split_line_offset(line_count: ColumnOrName) -> Column:
    """Count the lines before each split in the whole file, given one row per file and split."""
    file_window = Window.partitionBy(layout.file_of("file")).orderBy(
        layout.part_of("file"), "split"
    )
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return zeroifnull(F.sum(line_count).over(preceding_splits))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert ``read_lines`` output to ``file, line_no, line_text``.

    Lines are numbered from 1 across each whole file, without sorting them.
    """
    lines_df = materialize(lines_df)
    line_offset = split_line_offset("count")
    splits_df = (
        lines_df.groupBy("file", "split").count().withColumn("before", line_offset)
    )
    return lines_df.join(splits_df, ["file", "split"]).select(
        layout.file_of("file").alias("file"),
        expr("before + line_index + 1 AS line_no"),
        "line_text",
    )
