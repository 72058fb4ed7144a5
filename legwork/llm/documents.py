"""Spark helpers shared by the operators: text processing, document keys and row replication."""

import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.llm.texts import BATCH_BYTES, TextBatch, iter_text_batches
from legwork.sources.writing import input_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_BYTES_PER_CORE = 4 * 2**20
_COPIES_PER_CHUNK = 1000


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def split_words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def spread(documents: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, as it may be one row group read by one task."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    is_small = 0 < input_bytes(documents) < cores * _SMALL_BYTES_PER_CORE
    return documents.repartition(cores) if is_small else documents


def with_text_metrics(
    documents: DataFrame,
    compute_metrics: Callable[[TextBatch], Mapping[str, Sequence]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by running ``compute_metrics`` on batches of whole texts.

    Only the text column is sent to Python, with nulls converted to empty strings. Existing columns
    with the same names as the new ones are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def to_struct_array(metrics: Mapping[str, Sequence]) -> pa.Array:
        values = [pa.array(metrics[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(values, fields=fields)

    def evaluate(column: pa.Array) -> pa.Array:
        batches = iter_text_batches(column, batch_bytes)
        return pa.concat_arrays(
            [to_struct_array(compute_metrics(texts)) for texts in batches]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each filter on it.
    metrics_udf = arrow_udf(evaluate, schema).asNondeterministic()
    metrics_col = temp_column_name()
    return (
        spread(documents)
        .withColumn(metrics_col, metrics_udf(sanitized_text()))
        .withColumns({name: col(metrics_col)[name] for name in schema.names})
        .drop(metrics_col)
    )


def build_skew_safe_lookup(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` into a lookup table that is safe to join on a skewed key.

    Adaptive query execution splits a skewed partition only if both sides of the join are freshly
    shuffled. The redundant grouping column leaves the groups unchanged, but prevents Spark from
    reusing the aggregation's shuffle.
    """
    hash_col = temp_column_name()
    return df.groupBy(key, F.hash(key).alias(hash_col)).agg(*aggregates).drop(hash_col)


def sample_bottom_k(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows with the lowest 64-bit hashes in ``draw``.

    A hash threshold first reduces the ``total_rows`` rows to about twice the sample size. Without
    that filter, every task would send its own lowest ``sample_size`` rows.
    """
    max_hash = min(2 * sample_size * 2**64 // max(total_rows, 1), 2**64 - 1) - 2**63
    candidates = df.where(col("draw") <= max_hash).distinct()
    return candidates.orderBy("draw", *df.columns).limit(sample_size)


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, replacing that column with a zero-based ``copy`` index.

    Rows with many copies are first split into chunks and repartitioned to avoid skew.
    """
    copies = col("copies")
    first_copy = col("first_copy")
    unchunked_df = df.where(copies.between(1, _COPIES_PER_CHUNK)).withColumn(
        "first_copy", lit(0)
    )
    chunk_starts = explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK)))
    chunked_df = df.where(copies > _COPIES_PER_CHUNK).withColumn(
        "first_copy", chunk_starts
    )
    last_copy = least(first_copy + _COPIES_PER_CHUNK, copies) - 1
    return (
        unchunked_df.unionByName(chunked_df.repartition("first_copy"))
        .withColumn("copy", explode(sequence(first_copy, last_copy)))
        .drop("copies", "first_copy")
    )
