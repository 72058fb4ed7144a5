"""NumPy routines for near-duplicate passage detection.

A text is a sequence of shingles, and a passage is ``width`` consecutive shingles, identified by its
start position. For a given hash function, a node of the text's Cartesian tree is the minimum of
every passage that contains it and lies within its subtree. Those passages form a compact window: a
range of start positions that share one MinHash signature (Peng, Wang and Deng, 2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from legwork.llm import arrays
from legwork.llm.texts import TextBatch

# Multiplying by this permutes 32-bit positions; its modular inverse restores them.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 2**32)
_PASSAGES_PER_BATCH = 8192


@dataclass(frozen=True)
class PassageSearchConfig:
    """Similarity thresholds and MinHash settings for duplicate passage detection.

    Two passages of ``min_words`` words match if the Jaccard similarity of their shingles is at
    least ``min_similarity``. They are a candidate pair if ``min_matches`` of their ``hashes``
    MinHash values agree. With the defaults, candidate recall is 98% at the threshold and higher
    above it.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_matches: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_matches <= self.hashes
        ):
            raise ValueError(
                "shingles must fit into a passage, and matches into the hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes, ignoring ASCII case, and the per-text offsets."""
        words = texts.tokens()
        hashes = texts.hashes(words, fold_case=True)
        return arrays.ngram_hashes(hashes, words.offsets, self.shingle_words)


class CompactWindows(NamedTuple):
    """Compact windows, each covering the passages of ``text`` that start in ``[first, stop)``."""

    text: np.ndarray
    signature: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class DuplicateSpan(NamedTuple):
    """A duplicated word range ``[start, end)`` and the matching range in the source text."""

    start: int
    end: int
    source_start: int
    source_end: int


def build_compact_windows(
    shingles: np.ndarray, offsets: np.ndarray, search: PassageSearchConfig
) -> CompactWindows:
    """Build the compact windows. Every passage is in exactly one window per hash function."""
    rows = arrays.row_indices(offsets)
    width = search.width
    row_starts = offsets[rows]
    # Break hash ties by permuted position to keep the tree shallow for repetitive texts.
    tie_breaks = (np.arange(len(shingles)) - row_starts).astype(np.uint32) * np.uint32(
        _PERMUTATION_MULTIPLIER
    )
    windows = []
    for multiplier in arrays.odd_multipliers(search.hashes):
        hashes = shingles * multiplier
        keys = hashes >> 32 << 32 | tie_breaks
        left, pivot, right = _find_wide_tree_nodes(keys, offsets, row_starts, width)
        starts = np.maximum(left, pivot - width + 1) - row_starts[pivot]
        stops = np.minimum(pivot, right - width) + 1 - row_starts[pivot]
        windows.append((rows[pivot], hashes[pivot].view(np.int64), starts, stops))
    return CompactWindows(*map(np.concatenate, zip(*windows)))


def find_overlap_ranges(
    window_starts: np.ndarray, window_stops: np.ndarray, min_coverage: int
) -> list[tuple[int, int]]:
    """Return the ranges of start positions covered by at least ``min_coverage`` windows."""
    if len(window_starts) < min_coverage:
        return []
    boundaries, inverse = np.unique(
        np.concatenate((window_starts, window_stops)), return_inverse=True
    )
    starts, ends = arrays.find_true_runs(
        arrays.count_range_coverage(*inverse.reshape(2, -1), len(boundaries))
        >= min_coverage
    )
    return list(zip(boundaries[starts].tolist(), boundaries[ends].tolist()))


def join_intervals(
    matches: np.ndarray, search: PassageSearchConfig
) -> Iterator[DuplicateSpan]:
    """Yield candidate spans where at least ``min_matches`` matching windows overlap in both texts.

    ``matches`` has one column per pair of windows with equal signatures: ``first`` and ``stop`` in
    the text, then in the source. Overlap ranges are found in the text first, and then among each
    range's paired source windows.
    """
    end_offset = search.min_words - 1
    for start, stop in find_overlap_ranges(*matches[:2], search.min_matches):
        source_windows = matches[2:, (matches[0] < stop) & (matches[1] > start)]
        if source_ranges := find_overlap_ranges(*source_windows, search.min_matches):
            yield DuplicateSpan(
                start,
                stop + end_offset,
                source_ranges[0][0],
                source_ranges[-1][1] + end_offset,
            )


def verify_duplicates(
    target: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> tuple[list[DuplicateSpan], np.ndarray, np.ndarray]:
    """Find the spans of ``target`` that duplicate ``source``, both given as shingle sequences.

    Return the spans, a mask of the passages that form them, and a mask of exact-match passages.
    Overlapping matches are merged, then trimmed to their outermost shared shingles so that
    non-duplicate words at the edges are excluded.
    """
    width = search.width
    if np.array_equal(target, source):
        word_count = len(target) + search.shingle_words - 1
        all_true = np.ones(len(target) - width + 1, bool)
        return [DuplicateSpan(0, word_count, 0, word_count)], all_true, all_true

    source_hashes = np.sort(arrays.window_hashes(source, width))
    target_hashes = arrays.window_hashes(target, width)
    is_exact = (
        source_hashes.take(source_hashes.searchsorted(target_hashes), mode="clip")
        == target_hashes
    )
    counts, source_positions = _find_occurrences(target, source)

    is_match = is_exact.copy()
    # Align each inexact passage on the next shingle found in the source, preferring unique ones.
    anchors = np.flatnonzero(counts == 1 if (counts == 1).any() else counts)
    candidates = np.flatnonzero(~is_exact) if len(anchors) else anchors
    target_has_repeats = _has_repeated_shingle(target, width)
    source_has_repeats = _has_repeated_shingle(source, width)
    for batch_start in range(0, len(candidates), _PASSAGES_PER_BATCH):
        starts = candidates[batch_start : batch_start + _PASSAGES_PER_BATCH]
        anchor = anchors.take(anchors.searchsorted(starts), mode="clip")
        source_starts = (source_positions[anchor] - anchor + starts).clip(
            0, len(source) - width
        )
        distances = (
            source_positions[starts[:, None] + np.arange(width)]
            - source_starts[:, None]
        )
        intersection_size = ((distances >= 0) & (distances < width)).sum(axis=1)
        similarity = intersection_size / (2 * width - intersection_size)
        # The count is exact unless a shingle repeats. Only then fall back to set-based Jaccard.
        if (
            has_repeats := target_has_repeats[starts]
            | source_has_repeats[source_starts]
        ).any():
            passages = sliding_window_view(target, width)[starts[has_repeats]]
            similarity[has_repeats] = _jaccard(
                passages, sliding_window_view(source, width)[source_starts[has_repeats]]
            )
        is_match[starts] = similarity >= search.min_similarity

    starts, spans = np.flatnonzero(is_match), []
    for start, end in zip(
        *arrays.find_true_runs(
            arrays.count_range_coverage(starts, starts + width, len(target)) > 0
        )
    ):
        shared = start + np.flatnonzero(counts[start:end])
        if len(shared) and shared[-1] - shared[0] + 1 >= width:
            source_shared = source_positions[shared]
            shingle_words = search.shingle_words
            bounds = (
                shared[0],
                shared[-1] + shingle_words,
                source_shared.min(),
                source_shared.max() + shingle_words,
            )
            spans.append(DuplicateSpan(*map(int, bounds)))
        else:
            is_match[start:end] = False
    return spans, is_match, is_exact


def _find_wide_tree_nodes(
    keys: np.ndarray, offsets: np.ndarray, row_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, pivot and exclusive end of each Cartesian subtree at least ``width`` wide.

    All trees are built together, level by level, by splitting each range at its minimum.
    """
    keys = np.append(keys, np.uint64(0))
    ranges = np.stack((offsets[:-1], offsets[1:]), axis=1)
    nodes = [np.empty((3, 0), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= width]):
        left, right = ranges.T
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], ranges.ravel())[::2]
        pivot = row_starts[left] + min_keys.astype(np.uint32) * np.uint32(
            _INVERSE_MULTIPLIER
        )
        nodes.append(np.stack((left, pivot, right)))
        ranges = np.stack((left, pivot, pivot + 1, right), axis=1).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)


def _find_occurrences(
    queries: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's occurrence count in ``shingles`` and its first index (-1 if absent)."""
    order = shingles.argsort(kind="stable")
    start, end = (
        shingles[order].searchsorted(queries, side) for side in ("left", "right")
    )
    return end - start, np.where(end > start, order.take(start, mode="clip"), -1)


def _has_repeated_shingle(shingles: np.ndarray, width: int) -> np.ndarray:
    """Flag the passages containing a shingle that occurs more than once in the sequence."""
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return np.zeros(len(shingles) - width + 1, bool)
    prefix_sums = arrays.offsets_from_lengths(
        duplicates.take(duplicates.searchsorted(shingles), mode="clip") == shingles
    )
    return prefix_sums[width:] > prefix_sums[:-width]


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_size = count_distinct(np.hstack((left, right)))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
