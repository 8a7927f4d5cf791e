"""NumPy helpers for flattened ragged arrays, where list ``i`` is ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, default=0
) -> np.ndarray:
    """Reduce each list with ``ufunc``, such as add or maximum; empty lists get ``default``."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], axis=0)
    result = np.full((len(non_empty), *values.shape[1:]), default, reduced.dtype)
    result[non_empty] = reduced
    return result


def pad_lists(
    values: np.ndarray, lengths: np.ndarray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Pad lists of at most ``width`` elements into a matrix with one row per list."""
    matrix = np.full((len(lengths), width), fill_value, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def split_into_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lists of any length into padded rows. Return the rows and each list's row offsets."""
    lengths = np.diff(offsets)
    row_counts = -(-lengths // width)
    remaining = np.repeat(lengths, row_counts) - width * concat_ranges(0, row_counts)
    return pad_lists(values, remaining, width, fill_value), lengths_to_offsets(
        row_counts
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:-1] > 0


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or ``default``."""
    if not len(keys):
        return np.full(query_keys.shape, default, values.dtype)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def find_matching_indices(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into the sorted ``keys`` and into ``query_keys`` of all matching pairs."""
    starts = np.searchsorted(keys, query_keys)
    counts = np.searchsorted(keys, query_keys, "right") - starts
    return concat_ranges(starts, counts), np.repeat(np.arange(len(query_keys)), counts)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= _GOLDEN
        combined += hashes[offset : offset + num_windows]
    return hash_integers(combined)


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all sliding windows that fit in a list, and per-list window offsets."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)
