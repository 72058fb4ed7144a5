"""Batches of texts as flat arrays, for the code that runs inside tasks."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from legwork.llm import arrays

# Small enough for a batch's arrays to stay in the processor's cache.
BATCH_BYTES = 2**19

WHITESPACE = b" \t\n\v\f\r"
ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def build_byte_class_table(classify: Callable[[int], int]) -> bytes:
    """A table that gives every byte value a class. Class 0 is for bytes that make no token."""
    return bytes(map(classify, range(256)))


WORDS = build_byte_class_table(lambda byte: byte not in WHITESPACE)


class Tokens(NamedTuple):
    """Byte ranges in a batch of texts, and the offsets that divide them among the texts."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """Some whole texts: their UTF-8 ``data`` end to end, and the ``offsets`` that divide it."""

    def __init__(self, array: pa.Array):
        self.array = array.cast(pa.large_string())
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(array) + 1, 8 * self.array.offset
        )
        self.data = data[offsets[0] : offsets[-1]].to_pybytes()
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def encoded(self) -> list[bytes]:
        """Each text's bytes."""
        return self.array.cast(pa.large_binary()).to_pylist()

    def classes(self, table: bytes) -> np.ndarray:
        """The class of every byte, by a table from ``byte_classes``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def tokens(self, table: bytes = WORDS) -> Tokens:
        """The runs of bytes of one class. By default they are the words."""
        classes = self.classes(table)
        changes = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=changes[1:-1])
        changes[self.offsets] = True
        inside = classes != 0
        starts = np.flatnonzero(changes[:-1] & inside)
        ends = np.flatnonzero(changes[1:] & inside) + 1
        return Tokens(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, tokens: Tokens, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each token. With ``fold_case``, A to Z count as lower case."""
        data = self.data.lower() if fold_case else self.data
        starts, ends, _ = tokens
        lengths = ends - starts
        blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        heads = blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.splitmix64(
            heads + (lengths * 0x2545F4914F6CDD1D).view(np.uint64)
        )
        longer = np.flatnonzero(lengths > 8)
        hashes[longer] = arrays.splitmix64(hashes[longer] ^ blocks[ends[longer] - 8])
        # The first and last eight bytes cover most words. The others are hashed one at a time.
        longest = longer[lengths[longer] > 16]
        bounds = zip(starts[longest].tolist(), ends[longest].tolist())
        digests = (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds)
        hashes[longest] = np.fromiter(digests, np.uint64)
        return hashes

    def characters(
        self, code_of: Callable[[str], int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """A code for every character, and their offsets. Each distinct one is looked up once."""
        points = np.frombuffer(self.data.decode().encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        table = np.bincount(points).astype(np.uint32)
        present = np.flatnonzero(table)
        table[present] = [code_of(chr(point)) for point in present.tolist()]
        return table[points], arrays.offsets_from_lengths(
            pc.utf8_length(self.array).to_numpy()
        )


def iter_text_batches(
    column: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[TextBatch]:
    """The texts of a column without nulls, about ``batch_bytes`` at a time. No text is cut."""
    offsets = arrays.offsets_from_lengths(pc.binary_length(column).to_numpy())
    firsts = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes, prepend=-1)).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(column)]):
        yield TextBatch(column[first:end])
