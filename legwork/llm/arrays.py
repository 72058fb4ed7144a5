"""NumPy helpers for ragged arrays and hashing.

A ragged array is a flat array of values with ``offsets``: row ``i`` holds the values from
``offsets[i]`` up to ``offsets[i + 1]``.
"""

import numpy as np

_WINDOW_WEIGHTS: dict[int, np.ndarray] = {}


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row along the first axis of ``values``. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]


def count_range_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ranges that cover each position below ``size``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def sparse_counts(
    rows: np.ndarray, columns: np.ndarray, row_count: int, column_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count (row, column) pairs and return a CSR matrix as ``offsets, columns, counts``."""
    key_dtype = np.uint32 if row_count << column_bits < 2**32 else np.uint64
    keys = rows.astype(key_dtype) << column_bits | columns.astype(key_dtype, copy=False)
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(row_count + 1, dtype=key_dtype) << column_bits
    )
    return offsets, (keys & (2**column_bits - 1)).astype(np.intp), counts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers. Each permutes the 64-bit integers."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    if len(hashes) < width:
        return hashes[:0]
    if width not in _WINDOW_WEIGHTS:
        _WINDOW_WEIGHTS[width] = odd_multipliers(width, seed=width)
    return splitmix64(np.correlate(hashes, _WINDOW_WEIGHTS[width]))


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``window_hashes`` that do not cross a row boundary, and their row offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return window_hashes(hashes, width)[
        ranges(offsets[:-1], counts)
    ], offsets_from_lengths(counts)
