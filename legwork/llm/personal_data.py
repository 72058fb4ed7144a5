"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes produce the base spans. A character-level tagger also scans every text and adds what
they miss: mistyped card numbers, phone numbers without a country code and obfuscated addresses.
"""

import re
import string
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from legwork.llm.spans import Span, redact_spans, with_spans
from legwork.llm.tagger import Tagger
from legwork.llm.texts import TextBatch

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting only at the first digit of a run finds the same matches, and keeps the search linear.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")

# Minimum requirement for a tagged span of each kind: an "@" or "at", or enough digits.
_VALIDATION_PATTERNS = {
    "email": re.compile(r".(@|\Wat\W).", re.IGNORECASE),
    "ip": re.compile(r"(\d\D*){4}"),
    "card": re.compile(r"(\d\D*){12}"),
    "phone": re.compile(r"(\d\D*){7}"),
}


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``added_spans`` (tagger predictions) to every row.

    Texts are scanned in full, without a shuffle. A tagged span is added unless it overlaps a base
    span of the same kind. Null or empty texts have no spans, identical texts get identical spans,
    and existing columns with the output names are overwritten.
    """
    return with_spans(documents, _find_by_pattern, partial(_find_by_tagger, tagger))


def redact_personal_data(
    documents: DataFrame, tagger: Tagger, placeholder: str = "[PERSONAL]"
) -> DataFrame:
    """Replace each PII span in ``text`` with ``placeholder``, preserving rows, columns and nulls."""
    return redact_spans(
        documents, _find_by_pattern, partial(_find_by_tagger, tagger), placeholder
    )


def pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind that pass validation.

    IP address octets must be at most 255, and phone numbers must have 9 to 15 digits. Card numbers
    must have 13 to 19 digits and, if ``check_cards`` is set, pass the Luhn check.
    """
    spans = list(_find_emails(text))
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            spans.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and (not check_cards or _passes_luhn(digits)):
            spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def _find_by_pattern(texts: TextBatch) -> list[list[Span]]:
    return list(map(pattern_spans, texts.array.to_pylist()))


def _find_by_tagger(tagger: Tagger, texts: TextBatch) -> list[list[Span]]:
    """Return the tagged spans, dropping spurious fragments caused by out-of-distribution text."""

    def is_valid_span(text: str, span: Span) -> bool:
        pattern = _VALIDATION_PATTERNS.get(span.kind)
        return pattern is None or bool(pattern.search(text, span.start, span.end))

    tagged = zip(texts.array.to_pylist(), tagger.find(texts))
    return [
        [span for span in spans if is_valid_span(text, span)] for text, spans in tagged
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend it left. Matching the local part first would be quadratic."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
