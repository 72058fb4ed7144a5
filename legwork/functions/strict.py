"""Strict validation of values, headers and CSV records against the contract's formats.

The patterns also enforce valid calendar dates and the 32-bit integer range, so a single regex can
validate an entire line without splitting it or parsing any of its fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, size, split, when

from legwork.contract import FIELDS, HEADER, FieldType
from legwork.functions import ColumnOrName
from legwork.functions.text import full_match


def _integer_range_pattern(max_value: int) -> str:
    """Build a regex for the integers from 0 to ``max_value``.

    A match has fewer digits, has a smaller digit after a common prefix, or equals ``max_value``.
    """
    digits = str(max_value)
    smaller_digit_patterns = [
        rf"{digits[:position]}[0-{int(digit) - 1}]\d{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([rf"\d{{1,{len(digits) - 1}}}", *smaller_digit_patterns, digits])


_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"

DATE = rf"(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
LOCAL_TIME = f"{DATE}T{TIME_OF_DAY}"
UTC_OFFSET = r"[+-]\d\d:\d\d"

TYPE_PATTERNS = {
    FieldType.INTEGER: rf"(?:[+-]?0*(?:{_integer_range_pattern(2**31 - 1)})|-0*{2**31})",
    FieldType.FLAG: "(?i:true|false)",
    FieldType.DATE: DATE,
    FieldType.LOCAL_TIME: LOCAL_TIME,
    FieldType.INSTANT: f"{LOCAL_TIME}Z",
}

_FRACTION = r"(?:\.\d{1,6})?"
_FRACTIONAL_TYPE_PATTERNS = TYPE_PATTERNS | {
    FieldType.LOCAL_TIME: f"{LOCAL_TIME}{_FRACTION}",
    FieldType.INSTANT: f"{LOCAL_TIME}{_FRACTION}Z",
}

# A field ends at the next comma. If it starts with a quote, the quote must be closed first.
_ANY_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'


def _field_pattern(field_type: FieldType, fractions: bool = False) -> str:
    if field_type is FieldType.TEXT:
        return _ANY_FIELD
    pattern = (_FRACTIONAL_TYPE_PATTERNS if fractions else TYPE_PATTERNS)[field_type]
    return f'(?:{pattern}||"(?:{pattern})?")'


def header_fields(line: ColumnOrName) -> Column:
    """Split a header line on every comma, even inside quotes. Null returns an empty array."""
    return coalesce(split(line, ","), array())


def has_contract_width(line: ColumnOrName) -> Column:
    """Check that a header line has the same number of columns as the contract."""
    return size(header_fields(line)) == len(FIELDS)


def is_contract_header(line: ColumnOrName) -> Column:
    """Check that a line matches the contract header, ignoring case. Null returns false."""
    return coalesce(full_match(line, f"(?i){HEADER}"), lit(False))


def has_all_fields(line: ColumnOrName) -> Column:
    """Check that a CSV line has one field per contract column."""
    return full_match(line, ",".join([_ANY_FIELD] * len(FIELDS)))


def is_well_formed(line: ColumnOrName, fractions: bool = False) -> Column:
    """Check that a CSV line has one empty or correctly typed field per contract column.

    Set ``fractions`` to allow fractional seconds in timestamps.
    """
    return full_match(
        line, ",".join(_field_pattern(field.kind, fractions) for field in FIELDS)
    )


def malformed_reason(line: ColumnOrName) -> Column:
    """Return why a line is malformed: ``field_count`` or the name of the first invalid column."""
    reason = when(~has_all_fields(line), "field_count")
    for position, field in enumerate(FIELDS):
        if field.kind is not FieldType.TEXT:
            pattern = (
                f"(?:{_ANY_FIELD},){{{position}}}{_field_pattern(field.kind)}(?s:,.*)?"
            )
            reason = reason.when(~full_match(line, pattern), field.name)
    return reason
