"""An inverted index over one shard of documents, scored by BM25 with corpus-wide statistics."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from legwork.llm import arrays
from legwork.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    build_byte_class_table,
    iter_text_batches,
)

TERM_BITS = 20

# Standard BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75
# Terms in more than this fraction of a shard's documents are faster to sum as dense rows.
_COMMON_SHARE = 1 / 16
_TERM_BYTE_CLASSES = build_byte_class_table(lambda byte: byte in ALPHANUMERIC)


class TermCounts(NamedTuple):
    """The distinct terms of each document and their frequencies, as ragged arrays."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def hash_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive hash of each alphanumeric token, and the per-text offsets."""
    tokens = texts.tokens(_TERM_BYTE_CLASSES)
    return texts.hashes(tokens, fold_case=True), tokens.offsets


def count_terms(hashes: np.ndarray, offsets: np.ndarray) -> TermCounts:
    """Bucket the output of ``hash_terms`` into a fixed-size vocabulary and count terms per text."""
    terms = hashes & np.uint64(2**TERM_BITS - 1)
    rows = arrays.row_indices(offsets)
    return TermCounts(*arrays.sparse_counts(rows, terms, len(offsets) - 1, TERM_BITS))


def compute_idf(doc_frequencies: np.ndarray, doc_count: int) -> np.ndarray:
    """Compute the inverse document frequency of each term."""
    return np.log1p(
        (doc_count - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
    ).astype(np.float32)


class Bm25Index:
    """Scores the documents of a shard, using any one of them as the query."""

    def __init__(self, column: pa.Array, idf: np.ndarray, mean_length: float):
        batches = [
            count_terms(*hash_terms(texts)) for texts in iter_text_batches(column)
        ]
        offsets = arrays.offsets_from_lengths(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        )
        terms = np.concatenate([batch.terms for batch in batches])
        counts = np.concatenate([batch.counts for batch in batches])
        length_norms = _K1 * (
            1 - _B + _B * arrays.row_sums(counts, offsets) / mean_length
        )

        # Drop terms that occur in only one document, since they cannot match any other.
        shared = np.flatnonzero(np.bincount(terms)[terms] > 1)
        rows = arrays.row_indices(offsets)[shared]
        terms = terms[shared]
        counts = counts[shared]
        self._offsets = np.searchsorted(shared, offsets)
        self._terms = terms
        self._weights = idf[terms] * counts * (_K1 + 1) / (counts + length_norms[rows])

        term_order = np.sort(terms << 32 | np.arange(len(terms))) & 0xFFFFFFFF
        self._posting_offsets = arrays.offsets_from_lengths(np.bincount(terms))
        self._posting_rows, self._posting_weights = (
            rows[term_order],
            self._weights[term_order],
        )

        doc_count = len(offsets) - 1
        is_common = np.diff(self._posting_offsets) > doc_count * _COMMON_SHARE
        self._common_rows = np.where(is_common, is_common.cumsum() - 1, -1)
        self._common_weights = np.zeros((is_common.sum(), doc_count), np.float32)
        is_dense = is_common[terms]
        self._common_weights[self._common_rows[terms[is_dense]], rows[is_dense]] = (
            self._weights[is_dense]
        )

    def scores(self, query_row: int, max_terms: int | None = None) -> np.ndarray:
        """Score every document against the document at ``query_row``.

        If ``max_terms`` is set, use only that many of the query's highest-weighted terms.
        """
        query_slice = slice(self._offsets[query_row], self._offsets[query_row + 1])
        terms = self._terms[query_slice]
        if max_terms is not None and len(terms) > max_terms:
            terms = terms[
                np.argpartition(self._weights[query_slice], -max_terms)[-max_terms:]
            ]
        rows = self._common_rows[terms]
        common_scores = self._common_weights[rows[rows >= 0]].sum(axis=0)
        rare_terms = terms[rows < 0]
        starts = self._posting_offsets[rare_terms]
        postings = arrays.ranges(starts, self._posting_offsets[rare_terms + 1] - starts)
        weights = self._posting_weights[postings]
        return common_scores + np.bincount(
            self._posting_rows[postings], weights, len(common_scores)
        )
