"""Private key detection based on binary structure.

Each parser follows a format's nested length fields and returns the size of the key at the start of
the data, or ``None``. Public keys, certificates and random bytes are rejected.
"""

import re
import struct
from typing import NamedTuple

_CONSTRUCTED = 0x20
_MAX_DEPTH = 12

# Maps DER tags to the single-letter codes used in the layout patterns below.
_TAG_LETTERS = {
    0x02: "i",
    0x04: "b",
    0x06: "o",
    0x30: "s",
    0x81: "x",
    0xA0: "x",
    0xA1: "x",
}
# Field pattern (i=integer, b=bytes, s=sequence, x=extra) and valid versions of each key format.
_DER_LAYOUTS = {
    "PKCS #1 (RSA)": ("i{9}s?", (0, 1)),
    "DSA": ("i{6}", (0,)),
    "SEC 1 (elliptic curves)": ("ibx{0,2}", (1,)),
    "PKCS #8": ("isbx{0,2}", (0, 1)),
    "PKCS #12": ("iss?", (3,)),
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_ENCRYPTION_ARCS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"


class _DerElement(NamedTuple):
    tag: int
    content: memoryview
    children: list
    size: int


def private_key_size(data: bytes | memoryview) -> int | None:
    """Return the size of the private key at the start of ``data``, or ``None`` if unrecognised."""
    return _der_key_size(memoryview(data)) or _openssh_key_size(memoryview(data))


def _der_key_size(data: memoryview) -> int | None:
    key = _parse_der_element(data) if data[:1] == b"\x30" else None
    if key is None:
        return None
    fields = key.children
    layout = _tag_layout(key.children)
    if layout == "sb" and _tag_layout(fields[0].children).startswith("o"):
        scheme_oid = bytes(fields[0].children[0].content)
        return key.size if scheme_oid.startswith(_ENCRYPTION_ARCS) else None
    if layout.startswith("is") and not _tag_layout(fields[1].children).startswith("o"):
        return None
    for pattern, versions in _DER_LAYOUTS.values():
        if (
            re.fullmatch(pattern, layout)
            and int.from_bytes(fields[0].content, "big") in versions
        ):
            return key.size
    return None


def _tag_layout(elements: list[_DerElement]) -> str:
    return "".join(_TAG_LETTERS.get(element.tag, "?") for element in elements)


def _parse_der_element(data: memoryview, depth: int = 0) -> _DerElement | None:
    """Parse the first DER element of ``data``, or return ``None`` if it is invalid.

    The children of a constructed element must fill its content exactly.
    """
    if len(data) < 2 or depth > _MAX_DEPTH:
        return None
    tag, length, start = data[0], data[1], 2
    if length >= 0x80:
        start += length - 0x80
        length = int.from_bytes(data[2:start], "big")
        if length < 0x80:
            return None
    if start + length > len(data):
        return None
    content = data[start : start + length]
    children = []
    remaining = content if tag & _CONSTRUCTED else content[:0]
    while remaining:
        child = _parse_der_element(remaining, depth + 1)
        if child is None:
            return None
        children.append(child)
        remaining = remaining[child.size :]
    return _DerElement(tag, content, children, start + length)


def _openssh_key_size(data: memoryview) -> int | None:
    """Return the size of the OpenSSH private key at the start of ``data``, or ``None``.

    The magic bytes are followed by the cipher, KDF, KDF options, public keys and private section.
    """
    if data[: len(_OPENSSH_MAGIC)] != _OPENSSH_MAGIC:
        return None

    def skip_strings(position: int, count: int) -> int:
        for _ in range(count):
            position += 4 + struct.unpack_from(">I", data, position)[0]
        return position

    try:
        position = skip_strings(len(_OPENSSH_MAGIC), 3)
        (key_count,) = struct.unpack_from(">I", data, position)
        end = skip_strings(position + 4, key_count + 1)
    except struct.error:
        return None
    return end if key_count and end <= len(data) else None
