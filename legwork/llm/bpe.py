"""Vectorised byte-pair encoding (BPE), using rank-synchronous merging of ragged arrays.

Texts are split into pieces at guaranteed pre-token boundaries, and each distinct piece is encoded
once. The pre-tokens are stored in one flat array. Each iteration merges the lowest-ranked pair of
every pre-token at once, until no mergeable pair remains. The ids match the ``tokenizers`` library.
"""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from legwork.llm import arrays
from legwork.llm.texts import TextBatch, build_byte_class_table

_NO_RANK = np.iinfo(np.int32).max
_STALE = -1
_PIECES_PER_BATCH = 10_000

# Fast path: a word of Latin letters is one pre-token. Other pieces use the tokenizer's own rules.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LETTERS = build_byte_class_table(lambda byte: chr(byte) in string.ascii_letters)
_VALIDATION_TEXT = (
    "It's  a PROBE,\n\n(of 1234.5 Été-wörds)...\nx\t中文 e\u0301\u00a0 end-to-end!  "
)


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class MergeTable:
    """BPE merge rules in rank order, given as ``left, right, merged`` token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)

    def apply(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply the merges within each sequence. ``is_last`` marks the sequence ends.

        Return an array with each token id at the position of its first symbol, and -1 elsewhere.
        """
        token_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        symbols = symbols.astype(np.int32)
        ranks = self._ranks(symbols, is_last, positions)
        while len(symbols):
            offsets = np.concatenate(([0], np.flatnonzero(is_last) + 1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            token_ids[positions[finished]] = symbols[finished]

            merge_starts = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_starts + 1] = self._merged[ranks[merge_starts]]
            positions[merge_starts + 1] = positions[merge_starts]
            ranks[merge_starts + 1] = _STALE
            is_active[merge_starts] = False
            active_indices = np.flatnonzero(is_active)
            symbols, positions, ranks, is_last = (
                values.take(active_indices)
                for values in (symbols, positions, ranks, is_last)
            )

            merged = np.flatnonzero(ranks == _STALE)
            changed = np.concatenate((merged - 1, merged))
            ranks[changed] = self._ranks(symbols, is_last, changed)
        return token_ids

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs that start at ``positions``."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        ranks = self._pairs.get_indexer(pairs).astype(np.int32)
        ranks[(ranks < 0) | is_last[positions]] = _NO_RANK
        return ranks


class ArrayTokenizer:
    """A byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file.

    Special tokens are never added, but are recognised when they appear in a text. A file with
    unsupported rules raises ``ValueError``. An instance takes about 1 MB.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        model = json.loads(tokenizer.to_str())["model"]
        alphabet = _byte_alphabet()
        vocabulary = tokenizer.get_vocab()
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or any(
            char + suffix not in vocabulary for char in alphabet
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")

        self._merges = MergeTable(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in model["merges"]
            ]
        )
        self._inner_ids = {char: vocabulary[char] for char in alphabet}
        self._final_ids = {char: vocabulary[char + suffix] for char in alphabet}
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        excluded_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            special.encode()[0] for special in special_tokens
        )
        delimiters = set(string.punctuation).difference(*special_tokens)
        self._word_starts = build_byte_class_table(
            lambda byte: byte > 0x20 and byte not in excluded_bytes
        )
        self._word_stops = build_byte_class_table(lambda byte: chr(byte) in delimiters)

        word = "".join(self._pre_tokens(" Ab"))
        self._keeps_space = len(word) == 3
        self._lowers = "a" in word
        expected = tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False).ids
        if self.encode(TextBatch(pa.array([_VALIDATION_TEXT])))[0].tolist() != expected:
            raise ValueError(f"{path} splits text by rules that are not supported")

    def count(self, texts: TextBatch) -> np.ndarray:
        """Count the tokens in each text."""
        pieces, offsets = self._pieces(texts)
        _, _, lengths = self._encode_pieces(pieces.dictionary)
        return arrays.row_sums(lengths[pieces.indices.to_numpy()], offsets)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        pieces, offsets = self._pieces(texts)
        ids, starts, lengths = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        lengths = lengths[indices]
        return (
            ids[arrays.ranges(starts[indices], lengths)],
            arrays.offsets_from_lengths(lengths)[offsets],
        )

    def _pieces(self, texts: TextBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded pieces and return them with the per-text offsets.

        Splits fall before a space or around a newline that precedes a word, and between a letter
        and a punctuation delimiter.
        """
        data = np.frombuffer(texts.data, np.uint8)
        starts_word = np.append(texts.classes(self._word_starts).view(bool), False)
        starts_word[texts.offsets] = False
        newlines = (data == ord("\n")) & starts_word[1:]
        is_boundary = np.append(
            ((data == ord(" ")) & starts_word[1:]) | newlines, False
        )
        is_boundary[1:] |= newlines
        ends_word = texts.classes(_LETTERS)[:-1] & texts.classes(self._word_stops)[1:]
        is_boundary[1:-1] |= ends_word.view(bool)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(texts.data)
        pieces = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return pieces.dictionary_encode(), np.searchsorted(boundaries, texts.offsets)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each piece's start and length within it."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids, token_count = [np.empty(0, np.int32)], 0
        starts, lengths = np.zeros((2, len(pieces)), np.int64)
        for mask, to_symbols in (is_plain, self._plain_symbols), (
            ~is_plain,
            self._other_symbols,
        ):
            indices = np.flatnonzero(mask)
            for batch_start in range(0, len(indices), _PIECES_PER_BATCH):
                batch = indices[batch_start : batch_start + _PIECES_PER_BATCH]
                symbols, is_last, offsets = to_symbols(pieces.take(batch))
                merged_ids = self._merges.apply(symbols, is_last)
                lengths[batch] = arrays.row_sums(merged_ids >= 0, offsets)
                starts[batch] = (
                    token_count + arrays.offsets_from_lengths(lengths[batch])[:-1]
                )
                ids.append(merged_ids[merged_ids >= 0])
                token_count += len(ids[-1])
        return np.concatenate(ids), starts, lengths

    def _plain_symbols(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged symbols, pre-token end mask and offsets for plain words."""
        words = words if self._keeps_space else pc.ascii_ltrim(words, " ")
        words = TextBatch(pc.utf8_lower(words) if self._lowers else words)
        data = np.frombuffer(words.data, np.uint8)
        ends = words.offsets[1:] - 1
        symbols = np.fromiter(self._inner_ids.values(), np.int32)[data]
        symbols[ends] = np.fromiter(self._final_ids.values(), np.int32)[data[ends]]
        is_last = np.zeros(len(symbols), bool)
        is_last[ends] = True
        return symbols, is_last, words.offsets

    def _other_symbols(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged symbols, pre-token end mask and offsets for arbitrary pieces."""
        symbols, ends, offsets = [], [], [0]
        for piece in pieces.to_pylist():
            for part in self._specials.split(piece):
                if part in self._special_ids:
                    ends.append(len(symbols))
                    symbols.append(self._special_ids[part])
                    continue
                for pre_token in self._pre_tokens(part):
                    symbols.extend(map(self._inner_ids.get, pre_token[:-1]))
                    ends.append(len(symbols))
                    symbols.append(self._final_ids[pre_token[-1]])
            offsets.append(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[ends] = True
        return np.array(symbols, np.int32), is_last, np.array(offsets)

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run, leftmost first, so ``aaa`` merges to ``aa a``."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[((positions - np.maximum.accumulate(run_starts)) & 1) == 0]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character, remapping non-visible bytes to U+0100 onwards."""
    replacements = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(replacements) for c in chars]
