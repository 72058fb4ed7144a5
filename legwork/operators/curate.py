"""Transform raw records into curated records.

Every step is a projection: one output row per input row and no shuffle, in batch or streaming.
Steps skip missing contract columns and pass unknown columns through.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    get,
    isnull,
    lit,
    month,
    transform,
    upper,
    year,
)
from pyspark.sql.types import DataType, NumericType, StringType

from legwork import contract
from legwork.contract import FieldType, require_columns
from legwork.dates import parse_date
from legwork.functions.delays import delay_bucket
from legwork.functions.lenient import LENIENT_PARSERS
from legwork.functions.text import clean_text


@dataclass(frozen=True)
class Cleaning:
    """Per-job cleaning options.

    ``null_tokens`` are replaced with null in all string columns except those in ``exempt``. If set,
    ``loaded_at`` fills in missing ingest timestamps.
    """

    null_tokens: Sequence[str] = contract.NULL_TOKENS
    exempt: Collection[str] = ()
    loaded_at: datetime | None = None


DEFAULT_CLEANING = Cleaning()


def select_contract_columns(legs: DataFrame) -> DataFrame:
    """Select the contract columns in file order; raise ``ValueError`` on missing or extra ones."""
    if extra_cols := contract.extra_columns(legs):
        raise ValueError(f"columns outside the contract: {', '.join(extra_cols)}")
    return require_columns(legs, contract.COLUMNS).select(*contract.COLUMNS)


def normalize_text(
    legs: DataFrame,
    null_tokens: Sequence[str] = contract.NULL_TOKENS,
    exempt: Collection[str] = (),
) -> DataFrame:
    """Trim all string columns, including non-contract ones, and replace null tokens with null.

    The default tokens also match the cancellation reason ``NA`` and the airport code ``NAN``.
    Columns listed in ``exempt`` are only trimmed.
    """
    string_cols = [
        field.name for field in legs.schema if isinstance(field.dataType, StringType)
    ]
    return legs.withColumns(
        {
            name: clean_text(name, () if name in exempt else null_tokens)
            for name in string_cols
        }
    )


def uppercase_codes(legs: DataFrame) -> DataFrame:
    """Uppercase only the airport and airline code columns."""
    return legs.withColumns(
        {name: upper(name) for name in contract.CODE_COLUMNS if name in legs.columns}
    )


def coerce_types(legs: DataFrame) -> DataFrame:
    """Coerce contract columns to their declared types; unconvertible values become null."""
    cols_to_parse: dict[FieldType, list[str]] = {}
    for field in legs.schema:
        target_type = contract.COLUMN_TYPES.get(field.name)
        if (
            target_type not in LENIENT_PARSERS
            or field.dataType == target_type.spark_type
        ):
            continue
        if _needs_parsing(field.dataType, target_type):
            cols_to_parse.setdefault(target_type, []).append(field.name)
        else:
            legs = legs.withColumn(
                field.name, col(field.name).try_cast(target_type.spark_type)
            )
    # Map one parser over all columns of a type to keep the generated code small enough to compile.
    for target_type, names in cols_to_parse.items():
        raw_values = array(*(col(name).cast("string") for name in names))
        legs = (
            legs.withColumn(
                "_repaired",
                transform(raw_values, lambda text: LENIENT_PARSERS[target_type](text)),
            )
            .withColumns(
                {name: get("_repaired", index) for index, name in enumerate(names)}
            )
            .drop("_repaired")
        )
    return legs


def _needs_parsing(source_type: DataType, target_type: FieldType) -> bool:
    """Return whether the source is a string, or a numeric date or time such as 20260309."""
    if isinstance(source_type, NumericType):
        return target_type not in (FieldType.INTEGER, FieldType.FLAG)
    return isinstance(source_type, StringType)


def with_route(legs: DataFrame) -> DataFrame:
    """Add ``route``, e.g. ``AAA→BBB``. A null endpoint and its separator are omitted."""
    return legs.withColumn(
        "route", concat_ws(contract.ROUTE_SEPARATOR, "origin", "dest")
    )


def with_delay_bucket(legs: DataFrame) -> DataFrame:
    """Add ``delay_bucket``. Legs with no arrival delay count as on time, even if cancelled."""
    delay = (
        col("arr_delay_minutes") if "arr_delay_minutes" in legs.columns else lit(None)
    )
    return legs.withColumn("delay_bucket", delay_bucket(delay))


def with_date_parts(legs: DataFrame, day: date | str | Column) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` from a fixed run date or a date column."""
    if not isinstance(day, Column):
        day = lit(parse_date(day).isoformat()).cast("date")
    return legs.withColumns(
        {"year": year(day), "month": month(day), "day": dayofmonth(day)}
    )


def fill_unknown_origin(legs: DataFrame) -> DataFrame:
    """Fill null origins with the placeholder code so that every leg has a partition value."""
    return legs.withColumn("origin", coalesce("origin", lit(contract.UNKNOWN_ORIGIN)))


def fill_missing_ingest_ts(legs: DataFrame, loaded_at: datetime) -> DataFrame:
    """Fill a missing ``ingest_ts`` with ``loaded_at`` and flag those rows as ``stamped``.

    The timestamp is passed in rather than read from the clock so that reruns are deterministic.
    """
    if loaded_at.utcoffset() is None:
        raise ValueError("the load time needs a time zone")
    default_ts = lit(loaded_at.isoformat()).cast("timestamp")
    return legs.withColumn("stamped", isnull("ingest_ts")).withColumn(
        "ingest_ts", coalesce("ingest_ts", default_ts)
    )


def standardize(legs: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Normalize text, uppercase codes and coerce types. A missing origin stays null."""
    normalized = normalize_text(legs, cleaning.null_tokens, cleaning.exempt)
    typed = coerce_types(uppercase_codes(normalized))
    if cleaning.loaded_at is None or "ingest_ts" not in legs.columns:
        return typed
    return fill_missing_ingest_ts(typed, cleaning.loaded_at).drop("stamped")


def clean(legs: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Standardize the input columns and fill null origins, without adding any columns."""
    return fill_unknown_origin(standardize(legs, cleaning))


def curate(
    legs: DataFrame,
    run_date: date | str | Column,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> DataFrame:
    """Clean ``legs`` and add ``route``, ``delay_bucket`` and the date parts of ``run_date``.

    Only ``origin`` and ``dest`` are required. The route is built before null origins are filled,
    so it only contains airport codes from the source record.
    """
    curated = (
        require_columns(legs, ("origin", "dest"))
        .transform(standardize, cleaning)
        .transform(with_route)
        .transform(with_delay_bucket)
        .transform(with_date_parts, run_date)
        .transform(fill_unknown_origin)
    )
    return require_columns(
        curated, (*contract.PARTITION_COLUMNS, "route", "delay_bucket")
    )


def curate_by_ingest_date(
    legs: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Curate multiple ingest dates at once, using each row's ``ingest_date`` as its run date."""
    return curate(legs, col("ingest_date"), cleaning).drop("ingest_date")
