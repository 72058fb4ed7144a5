"""String helpers for cleaning, SQL quoting, regex matching and concatenation."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, regexp_like, when

from legwork.contract import NULL_TOKENS
from legwork.functions import ColumnOrName

# A token of n letters has 2**n case variants, so only enumerate them up to this length.
_MAX_LISTED_LENGTH = 6


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL. Names outside the contract may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text(column_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim spaces (not tabs) from a column and replace null tokens with null, ignoring case."""
    trimmed = f"trim({quote_identifier(column_name)})"
    if not null_tokens:
        return expr(trimmed)
    # Matching against all case variants of the tokens is much cheaper than lowercasing each value.
    if max(map(len, null_tokens)) <= _MAX_LISTED_LENGTH:
        value = trimmed
        variants = {text for token in null_tokens for text in _case_variants(token)}
    else:
        value = f"lower({trimmed})"
        variants = {token.lower() for token in null_tokens}
    in_list = ", ".join(map(quoted_text, sorted(variants)))
    return expr(f"if({value} IN ({in_list}), NULL, {trimmed})")


def _case_variants(token: str) -> Iterator[str]:
    return map(
        "".join, product(*({letter.lower(), letter.upper()} for letter in token))
    )


def anchored(pattern: str) -> str:
    """Anchor a regex so that it only matches the entire string."""
    return rf"\A(?:{pattern})\z"


def full_match(value: ColumnOrName, pattern: str) -> Column:
    """Check that the entire value matches a regex. Null input returns null."""
    return regexp_like(value, lit(anchored(pattern)))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
