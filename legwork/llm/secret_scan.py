"""Secret scanning with regex patterns and structural validation.

Three patterns produce the base spans: ``assign`` (a long value assigned to a name such as
``password``), ``access`` (a cloud access key ID) and ``hex`` (16 or more lowercase hex digits).

In addition, base64 and hex candidates are decoded and reported only if they parse as one of:

- ``private_key``: a DER or OpenSSH private key, either single-line or line-wrapped.
- ``signed_token``: a JSON Web Token (JWT) with an algorithm in its header and a signature.
- ``basic_auth``: the username and password in an HTTP Authorization header.
- ``encoded``: encoded text that itself contains a secret, as in deployment manifests.
"""

import base64
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from legwork.llm.key_formats import private_key_size
from legwork.llm.spans import Span, redact_spans, with_spans
from legwork.llm.texts import TextBatch

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")

# Covers standard and URL-safe base64, and therefore hex. Lines may be separated by whitespace or
# escaped newlines.
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\s|\\[nr])++"
# The shortest secret, an unpadded Authorization header, is 17 bytes. Base spans need at least 18.
_MIN_ENCODED_CHARS = 23
_ENCODED_RUN = rf"{_BASE64_CHAR}{{{_MIN_ENCODED_CHARS},}}+"
_ENCODED_BLOCK = re.compile(rf"{_ENCODED_RUN}(?:{_LINE_BREAK}{_ENCODED_RUN})*+")
_LAST_LINE = re.compile(rf"{_LINE_BREAK}{_BASE64_CHAR}+")
_LINE = re.compile(rf"(?<!\\){_BASE64_CHAR}+")
_CANDIDATE_START = re.compile(r"^|(?<=-)(?=[^-])")
_PADDING = re.compile("={0,2}")
_HEX_RUN = re.compile("[0-9A-Fa-f]+")
_NOT_HEX = re.compile("[^0-9A-Fa-f]")

# A JWT header is a JSON object, so its base64 encoding starts with "ew" or "ey".
_JWT = re.compile(
    r"(e[wy](?<![\w-]..)[\w-]{8,}+)\.[\w-]*+((?:\.[\w-]++){3}|\.[\w-]++)", re.ASCII
)
_MIN_SIGNATURE_BYTES = 16
_BASIC_AUTH = re.compile(r"Basic +([A-Za-z0-9+/]{8,}={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@-]{3,}:[!-~]{4,}")
_PRINTABLE = re.compile(rb"[\t\n\r -~]*")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add regex-matched ``base_spans`` and structurally validated ``added_spans`` to every row.

    Texts are scanned in full, without a shuffle. Spans of different kinds may overlap. Null or
    empty texts have no spans, and identical texts get identical spans. Existing columns with these
    names are overwritten.
    """
    return with_spans(documents, _find_by_pattern, _find_by_structure)


def redact_secrets(documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, preserving rows, columns and nulls."""
    return redact_spans(documents, _find_by_pattern, _find_by_structure, placeholder)


def pattern_spans(text: str) -> list[Span]:
    """Return the base spans: the leftmost non-overlapping regex matches for each kind."""
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = assignments, _ACCESS_KEY.finditer(text), _LONG_HEX.finditer(text)
    return [
        Span(kind, *m.span())
        for kind, matches in zip(BASE_KINDS, matches_by_kind)
        for m in matches
    ]


def confirmed_spans(text: str) -> list[Span]:
    """Return the candidate spans whose decoded bytes match a known secret format."""
    return [
        *_find_jwts(text),
        *_find_basic_auth_credentials(text),
        *_find_encoded_secrets(text),
    ]


def _find_by_pattern(texts: TextBatch) -> list[list[Span]]:
    return list(map(pattern_spans, texts.array.to_pylist()))


def _find_by_structure(texts: TextBatch) -> list[list[Span]]:
    return list(map(confirmed_spans, texts.array.to_pylist()))


def _find_jwts(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        try:
            header = json.loads(_decode_base64(match[1]))
        except (ValueError, RecursionError):
            continue
        if not isinstance(header, dict) or str(header.get("alg")).lower() == "none":
            continue
        # An encrypted token (JWE) has five parts and ends with its authentication tag.
        # A signed token (JWS) has three.
        parts = match[2].split(".")[1 : 4 if "enc" in header else 2]
        if len(_decode_base64(parts[-1])) >= _MIN_SIGNATURE_BYTES:
            yield Span(
                "signed_token", match.start(), match.start(2) + 1 + len(".".join(parts))
            )


def _find_basic_auth_credentials(text: str) -> Iterator[Span]:
    for match in _BASIC_AUTH.finditer(text):
        if _USER_AND_PASSWORD.fullmatch(_decode_base64(match[1].rstrip("="))):
            yield Span("basic_auth", *match.span(1))


def _find_encoded_secrets(text: str) -> Iterator[Span]:
    """Scan encoded blocks for secrets that begin at a line start or after a run of dashes."""
    for block in _ENCODED_BLOCK.finditer(text):
        end = (_LAST_LINE.match(text, block.end()) or block).end()
        lines = list(_LINE.finditer(text, block.start(), end))
        offsets = list(accumulate((len(line[0]) for line in lines), initial=0))
        decoded = _DecodedBlock("".join(line[0] for line in lines))
        cursor = 0
        candidate_starts = (
            (line.start() + match.start(), offset + match.start())
            for line, offset in zip(lines, offsets)
            for match in _CANDIDATE_START.finditer(line[0])
        )
        for start, offset in candidate_starts:
            if offset < cursor:
                continue
            kind, cursor = decoded.parse(offset)
            if kind:
                last_idx = bisect_left(offsets, cursor) - 1
                end = _PADDING.match(
                    text, lines[last_idx].start() + cursor - offsets[last_idx]
                ).end()
                yield Span(kind, start, end)
            else:
                # Backtrack, since the non-secret text may extend into the first bytes of a secret.
                cursor -= _MIN_ENCODED_CHARS


class _DecodedBlock:
    """A block decoded as hex and base64 at every alignment, so parsing can start at any offset."""

    def __init__(self, encoded: str):
        self._hex_ends = [run.end() for run in _HEX_RUN.finditer(encoded)]
        self._digits = encoded
        self._hex = [memoryview(_decode_hex(encoded[shift:])) for shift in range(2)]
        self._base64 = [
            memoryview(_decode_base64(encoded[shift:])) for shift in range(4)
        ]

    def parse(self, offset: int) -> tuple[str | None, int]:
        """Return the kind of secret at ``offset`` (or None) and the offset where parsing ended."""
        if not _NOT_HEX.match(self._digits, offset):
            max_bytes = (
                self._hex_ends[bisect_left(self._hex_ends, offset)] - offset
            ) // 2
            kind, size = _detect_secret(
                self._hex[offset % 2][offset // 2 :][:max_bytes]
            )
            if size:
                return kind, offset + 2 * size
        kind, size = _detect_secret(self._base64[offset % 4][offset // 4 * 3 :])
        return kind, offset + (4 * size + 2) // 3


def _detect_secret(data: memoryview) -> tuple[str | None, int]:
    """Return the kind and byte length of the secret at the start of ``data``.

    If there is no secret, return None and the number of plaintext bytes to skip.
    """
    if size := private_key_size(data):
        return "private_key", size
    size = _PRINTABLE.match(data).end()
    if size < _MIN_VALUE_LENGTH:
        return None, 0
    plaintext = bytes(data[:size]).decode()
    nested_spans = pattern_spans(plaintext) + confirmed_spans(plaintext)
    return "encoded" if any(span.kind != "hex" for span in nested_spans) else None, size


def _decode_hex(encoded: str) -> bytes:
    """Decode hex digit pairs, treating non-hex characters as ``f`` to preserve offsets."""
    return bytes.fromhex(_NOT_HEX.sub("f", encoded[: len(encoded) // 2 * 2]))


def _decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64.

    A single leftover character is dropped because it cannot encode a full byte.
    """
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(trimmed + "=" * (-len(trimmed) % 4))
