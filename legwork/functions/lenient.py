"""Lenient parsers that convert strings in various source formats to typed values.

Each parser normalizes the supported formats to a canonical one before casting. Any other input
returns null, with or without ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

from legwork.contract import FieldType
from legwork.functions import ColumnOrName, strict
from legwork.functions.clock import to_utc_instant
from legwork.functions.text import anchored, full_match

# Accepted boolean strings, compared after trimming and lowercasing.
TRUE_TOKENS = ("1", "true", "t", "yes", "y")
FALSE_TOKENS = ("0", "false", "f", "no", "n")

# Regex replacements that convert the other accepted formats to ISO 8601:
# yyyyMMdd and MM/dd/yyyy for dates, MM/dd/yyyy HH:mm for timestamps.
DATE_REWRITES = {
    anchored(r"(\d{4})(\d\d)(\d\d)"): "$1-$2-$3",
    anchored(r"(\d\d)/(\d\d)/(\d{4})"): "$3-$1-$2",
}
TIME_REWRITES = {anchored(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)"): "$3-$1-$2 $4:00"}

_DROP_SEPARATORS = {r"[,\s]": ""}
_DROP_FRACTION = {anchored(r"(?<sign>[+-]?)(?<whole>\d*)\.\d*"): "${sign}0${whole}"}
_DROP_UTC_SUFFIX = {anchored("(.{10}T.{8})Z"): "$1"}


def _canonicalize(
    value: ColumnOrName, rewrites: Mapping[str, str], target_pattern: str
) -> Column:
    """Normalize a value to ``target_pattern``, rewriting only if needed; null if that fails."""
    rewritten = value = col(value) if isinstance(value, str) else value
    for pattern, replacement in rewrites.items():
        rewritten = regexp_replace(rewritten, pattern, replacement)
    normalized = regexp_substr(rewritten, lit(anchored(target_pattern)))
    return when(full_match(value, target_pattern), value).otherwise(normalized)


def to_integer(value: ColumnOrName) -> Column:
    """Parse a 32-bit integer, ignoring commas and whitespace and truncating toward zero."""
    return _canonicalize(
        value, _DROP_SEPARATORS | _DROP_FRACTION, r"[+-]?\d+"
    ).try_cast("int")


def to_double(value: ColumnOrName) -> Column:
    """Parse a double with an optional exponent, ignoring commas and whitespace."""
    pattern = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
    return _canonicalize(value, _DROP_SEPARATORS, pattern).try_cast("double")


def to_date(value: ColumnOrName, rewrites: Mapping[str, str] = DATE_REWRITES) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or any format handled by ``rewrites``."""
    return _canonicalize(value, rewrites, strict.DATE).try_cast("date")


def to_local_time(
    value: ColumnOrName, rewrites: Mapping[str, str] = TIME_REWRITES
) -> Column:
    """Parse a ``timestamp_ntz``, preserving the wall-clock time even in a daylight-saving gap."""
    pattern = f"{strict.DATE}[ T]{strict.TIME_OF_DAY}"
    return _canonicalize(value, rewrites, pattern).try_cast("timestamp_ntz")


def to_instant(
    value: ColumnOrName, rewrites: Mapping[str, str] = TIME_REWRITES
) -> Column:
    """Parse a UTC timestamp in a ``to_local_time`` format or ISO 8601 with a trailing ``Z``."""
    return to_utc_instant(to_local_time(value, {**rewrites, **_DROP_UTC_SUFFIX}))


def to_flag(value: ColumnOrName) -> Column:
    """Parse a boolean from ``TRUE_TOKENS`` or ``FALSE_TOKENS``, ignoring case."""
    token = lower(trim(value))
    return when(token.isin(*TRUE_TOKENS), True).when(token.isin(*FALSE_TOKENS), False)


LENIENT_PARSERS = {
    FieldType.INTEGER: to_integer,
    FieldType.FLAG: to_flag,
    FieldType.DATE: to_date,
    FieldType.LOCAL_TIME: to_local_time,
    FieldType.INSTANT: to_instant,
}
