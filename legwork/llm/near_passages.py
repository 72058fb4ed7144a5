"""NumPy routines for the exact search for near-duplicate passages that MinHash matching misses.

A similar passage lacks only a few of the query passage's shingles, so it must contain one of the
rarest few (the prefix filter of Xiao et al., 2008). Only their posting lists need to be scanned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from legwork.llm import arrays
from legwork.llm.compact_windows import PassageSearchConfig, DuplicateSpan

_PASSAGES_PER_BATCH = 8192
_EPSILON = 1e-9
# Posting lists up to this size are scanned directly, without looking for cheaper probes.
_SHORT_POSTING_LIST_SIZE = 64


class Probe(NamedTuple):
    """A posting list lookup of the shingle at position ``at``, for passages ``[first, stop)``.

    Only candidates with at most ``max_size`` distinct shingles can reach the similarity threshold.
    """

    at: int
    first: int
    stop: int
    max_size: int


def count_distinct_shingles(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return the number of distinct shingles in each passage."""
    return arrays.count_range_coverage(
        *_first_occurrence_ranges(shingles, width), len(shingles) - width + 1
    )


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask over ``size`` shingles, marking those covered by the passages at ``starts``."""
    return arrays.count_range_coverage(starts, starts + width, size) > 0


def hash_contexts(
    shingles: np.ndarray, shared_positions: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Hash the passages around each shingle, using only what affects similarity to other texts.

    A shingle outside ``shared_positions`` only adds to a passage's set size, so it is encoded as
    the distance to its previous occurrence. Positions with equal hashes are equally similar to any
    passage. The margin covers the neighbours that can extend a trimmed duplicate span.
    """
    radius = round(search.width * (2 - search.min_similarity))
    previous = _previous_occurrences(shingles)
    distances = np.where(
        previous < 0, search.width, np.arange(len(shingles)) - previous
    )
    encoded = np.zeros(len(shingles) + 2 * radius, np.uint64)
    encoded[radius : radius + len(shingles)] = np.minimum(distances, search.width)
    encoded[radius + shared_positions] = shingles[shared_positions]
    return arrays.window_hashes(encoded, 2 * radius + 1)


def choose_probes(
    query: np.ndarray,
    starts: np.ndarray,
    posting_counts: np.ndarray,
    min_sizes: np.ndarray,
    is_duplicate: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[Probe]:
    """Yield rare shingles such that every source of the passages at ``starts`` contains one.

    For each shingle, ``posting_counts`` is 0 if no earlier text contains it, and ``min_sizes`` is
    the smallest set size of a passage containing it. ``is_duplicate`` marks known duplicate words.
    """
    width = search.width
    threshold = search.min_similarity - _EPSILON
    range_starts, range_stops = _first_occurrence_ranges(query, width)
    starts = starts[
        _meets_min_overlap(range_starts, range_stops, posting_counts > 0, search)[
            starts
        ]
    ]
    if not len(starts):
        return
    span_ids = np.zeros(len(query), np.int32)
    for span_id, (low, high) in enumerate(zip(*arrays.find_true_runs(is_duplicate)), 1):
        span_ids[low : high - search.shingle_words + 1] = span_id
    first = np.full(len(query), len(query))
    stop = np.zeros(len(query), np.int64)
    max_sizes = np.zeros(len(query), np.int64)
    is_candidate = np.zeros(len(query), bool)
    for offset in range(0, len(starts), _PASSAGES_PER_BATCH):
        batch_starts = starts[offset : offset + _PASSAGES_PER_BATCH, None]
        positions = batch_starts + np.arange(width)
        is_distinct = range_starts[positions] <= batch_starts
        positions = batch_starts + np.where(
            is_distinct, posting_counts[positions], np.inf
        ).argsort(kind="stable")
        # A source with none of the rarer shingles can overlap only on the remaining ones.
        sizes = is_distinct.sum(axis=1, keepdims=True)
        remaining = sizes - np.arange(width)
        size_bounds = (remaining / max(threshold, _EPSILON) + remaining - sizes).astype(
            np.int64
        )
        probe_mask = (
            (remaining >= threshold * sizes)
            & (posting_counts[positions] > 0)
            & (min_sizes[positions] <= size_bounds)
        )

        # A source that overlaps only one known duplicate span cannot remove more words. Skipping it
        # avoids comparing the edges of a frequent passage with every document that contains it.
        costs = posting_counts[positions] * probe_mask
        costliest_span = span_ids[
            np.take_along_axis(positions, costs.argmax(axis=1, keepdims=True), 1)
        ]
        max_bound = (size_bounds * probe_mask).max(axis=1, keepdims=True)
        outside_mask = (span_ids[positions] != costliest_span) & (
            posting_counts[positions] > 0
        )
        outside_mask &= min_sizes[positions] <= max_bound
        is_cheaper = (posting_counts[positions] * outside_mask).sum(axis=1) < costs.sum(
            axis=1
        )
        skip_span = (
            is_cheaper
            & (costliest_span[:, 0] > 0)
            & (costs.max(axis=1) > _SHORT_POSTING_LIST_SIZE)
        )
        probe_mask[skip_span], size_bounds[skip_span] = (
            outside_mask[skip_span],
            max_bound[skip_span],
        )

        passages = batch_starts[probe_mask.nonzero()[0], 0]
        np.minimum.at(first, positions[probe_mask], passages)
        np.maximum.at(stop, positions[probe_mask], passages + 1)
        np.maximum.at(
            max_sizes, positions[probe_mask], size_bounds[probe_mask].clip(max=width)
        )
        is_candidate[passages] = True

    for low, high in zip(
        *arrays.find_true_runs(
            coverage_mask(np.flatnonzero(is_candidate), width, len(query))
        )
    ):
        probe_positions = low + np.flatnonzero(stop[low:high])
        # A duplicate covers a full passage, so it extends past any shorter span. Probing outside
        # that span avoids scanning the postings of a frequent line just below the minimum length.
        outside_counts = posting_counts[low:high].copy()
        costliest_span = (
            sliding_window_view(outside_counts, width - 1).sum(axis=1).argmax()
        )
        outside_counts[costliest_span : costliest_span + width - 1] = 0
        if (
            outside_counts.sum() < posting_counts[probe_positions].sum()
            and not is_duplicate[low:high].any()
        ):
            yield from (
                Probe(pos, low, high, width)
                for pos in low + np.flatnonzero(outside_counts)
            )
        else:
            yield from (
                Probe(pos, first[pos], stop[pos], max_sizes[pos])
                for pos in probe_positions
            )


def pairwise_jaccard(query: np.ndarray, source: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity matrix between the passages of ``query`` and ``source``."""
    (query_shingles, *rows), (source_shingles, *columns) = _shingle_spans(
        query, width
    ), _shingle_spans(source, width)
    query_idx, source_idx = np.nonzero(query_shingles[:, None] == source_shingles)
    # Each shingle match covers a rectangle of passage pairs, recorded in a 2D difference array.
    deltas = np.zeros((len(query) - width + 2, len(source) - width + 2), np.int64)
    for row, column in np.ndindex(2, 2):
        np.add.at(
            deltas,
            (rows[row][query_idx], columns[column][source_idx]),
            1 if row == column else -1,
        )
    overlap = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    sizes = arrays.count_range_coverage(*rows, len(overlap))[
        :, None
    ] + arrays.count_range_coverage(*columns, len(overlap.T))
    return overlap / (sizes - overlap)


def compare_all_alignments(
    query: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[DuplicateSpan, np.ndarray]]:
    """Yield each duplicate of ``source`` in ``query`` at any alignment, with its passage starts.

    Passages are merged and trimmed as in ``verify_duplicates``.
    """
    width = search.width
    shingle_words = search.shingle_words
    rows = _find_candidate_starts(query, source, search)
    if not len(rows) or not len(
        columns := _find_candidate_starts(source, query, search)
    ):
        return
    row_offset, column_offset = rows[0], columns[0]
    candidates = (
        query[row_offset : rows[-1] + width],
        source[column_offset : columns[-1] + width],
    )
    similarity = pairwise_jaccard(*candidates, width)
    match_starts = row_offset + np.flatnonzero(
        similarity.max(axis=1) >= search.min_similarity
    )
    for low, high in zip(
        *arrays.find_true_runs(coverage_mask(match_starts, width, len(query)))
    ):
        starts = match_starts[(match_starts >= low) & (match_starts < high)]
        source_mask = coverage_mask(
            column_offset + similarity[starts - row_offset].argmax(axis=1),
            width,
            len(source),
        )
        query_idx, source_idx = np.nonzero(
            (query[low:high, None] == source) & source_mask
        )
        if len(query_idx) and query_idx[-1] - query_idx[0] + 1 >= width:
            bounds = (
                low + query_idx[0],
                low + query_idx[-1] + shingle_words,
                source_idx.min(),
                source_idx.max() + shingle_words,
            )
            yield DuplicateSpan(*map(int, bounds)), starts


def _find_candidate_starts(
    query: np.ndarray, other: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return the starts of the ``query`` passages with enough shingles anywhere in ``other``."""
    (shingles, first, stop), other = _shingle_spans(query, search.width), np.sort(other)
    is_shared = other.take(other.searchsorted(shingles), mode="clip") == shingles
    return np.flatnonzero(_meets_min_overlap(first, stop, is_shared, search))


def _meets_min_overlap(
    first: np.ndarray,
    stop: np.ndarray,
    is_shared: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Flag passages with enough shared shingles, counting each for passages ``[first, stop)``."""
    num_passages = stop.max()
    min_overlap = (search.min_similarity - _EPSILON) * arrays.count_range_coverage(
        first, stop, num_passages
    )
    return (
        arrays.count_range_coverage(first[is_shared], stop[is_shared], num_passages)
        >= min_overlap
    )


def _shingle_spans(
    shingles: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle once per contiguous range of passages containing it, with the bounds."""
    order = shingles.argsort(kind="stable")
    sorted_shingles = shingles[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (sorted_shingles[1:] != sorted_shingles[:-1]) | (
        order[1:] - order[:-1] > width
    )
    first = np.maximum(order[is_boundary[:-1]] - width + 1, 0)
    return (
        sorted_shingles[is_boundary[:-1]],
        first,
        np.minimum(order[is_boundary[1:]], len(order) - width) + 1,
    )


def _previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the index of each shingle's previous occurrence, or -1 if there is none."""
    order = shingles.argsort(kind="stable")
    is_repeat = shingles[order[1:]] == shingles[order[:-1]]
    previous = np.full(len(shingles), -1)
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def _first_occurrence_ranges(
    shingles: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle, return the range of passages in which it is the first occurrence."""
    positions = np.arange(len(shingles))
    stop = np.minimum(positions, len(shingles) - width) + 1
    return (
        np.minimum(
            np.maximum(_previous_occurrences(shingles), positions - width) + 1, stop
        ),
        stop,
    )
