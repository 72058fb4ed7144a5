"""Annotation and redaction of text spans, represented as code point ranges."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from legwork.llm.documents import temp_column_name, with_text_metrics
from legwork.llm.texts import TextBatch

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A text range labelled with a ``kind``. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Returns one list of spans per text in the batch.
SpanFinder = Callable[[TextBatch], list[list[Span]]]


def with_spans(
    documents: DataFrame, base: SpanFinder, further: SpanFinder
) -> DataFrame:
    """Add ``base_spans`` from ``base`` and ``added_spans`` from ``further``.

    ``added_spans`` excludes spans that overlap a base span of the same kind.
    """

    def find_spans(texts: TextBatch) -> dict:
        spans = base(texts)
        return {
            "base_spans": spans,
            "added_spans": list(map(_filter_new_spans, spans, further(texts))),
        }

    return with_text_metrics(
        documents, find_spans, f"base_spans {_SPANS_TYPE}, added_spans {_SPANS_TYPE}"
    )


def redact_spans(
    documents: DataFrame, base: SpanFinder, further: SpanFinder, placeholder: str
) -> DataFrame:
    """Replace detected spans in ``text`` with ``placeholder``, leaving other texts unchanged."""
    redacted_col = temp_column_name()

    def redact_batch(texts: TextBatch) -> dict:
        rows = zip(texts.array.to_pylist(), base(texts), further(texts))
        return {
            redacted_col: [
                redact(text, a + b, placeholder) if a or b else None
                for text, a, b in rows
            ]
        }

    redacted = with_text_metrics(documents, redact_batch, f"{redacted_col} string")
    return redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def redact(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace each span in ``text`` with ``placeholder``, merging overlapping spans."""
    parts, position = [], 0
    for start, end in sorted((span.start, span.end) for span in spans):
        if start >= position:
            parts += text[position:start], placeholder
        position = max(position, end)
    return "".join(parts) + text[position:]


def _filter_new_spans(known: list[Span], further: list[Span]) -> list[Span]:
    """Return the spans in ``further`` that do not overlap a ``known`` span of the same kind."""
    if not known or not further:
        return further
    max_end = max(span.end for span in known)
    masks = {kind: bytearray(max_end) for kind in {span.kind for span in known}}
    for kind, start, end in known:
        masks[kind][start:end] = b"\1" * (end - start)
    return [
        span
        for span in further
        if 1 not in masks.get(span.kind, b"")[span.start : span.end]
    ]
