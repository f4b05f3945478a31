"""Find repeated substrings in a symbol sequence using a suffix array.

Each sequence must end in a unique sentinel symbol. Multiple sequences can be concatenated and
processed together if their alphabets are disjoint.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[positions[sort_order]]
        keys = keys[sort_order]
        suffix_array[positions] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, using growing strides."""
    lengths, active, stride = np.zeros(len(left), np.int64), np.arange(len(left)), 2
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        windows = [
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        ]
        mismatches = windows[0] != windows[1]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(2 * stride, len(symbols) // max(1, len(active)))
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Only neighbours preceded by different symbols are compared. Every other LCP ends where that of
    the suffix one position to the left does (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    first = symbols[suffix_array]
    preceding = symbols[suffix_array - 1]
    irreducible = (
        np.flatnonzero((first[1:] == first[:-1]) & (preceding[1:] != preceding[:-1]))
        + 1
    )
    ends = np.arange(len(symbols))
    ends[suffix_array[irreducible]] += _common_prefix_lengths(
        symbols, suffix_array[irreducible], suffix_array[irreducible - 1]
    )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the repeat length at each start position, or 0 if absent or nested in a longer repeat.

    Suffixes that share a repeat form an interval of the suffix array. The innermost interval
    containing a suffix gives its longest repeat, and its depth is the larger of two adjacent LCPs.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return np.where(repeat_lengths >= np.r_[0, repeat_lengths[:-1]], repeat_lengths, 0)


def repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeat of at least ``min_length`` symbols."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )
