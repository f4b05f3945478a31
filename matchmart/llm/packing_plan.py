"""Build a sequence packing plan using only the histogram of piece lengths.

A pattern lists the piece lengths packed into one sequence. Repeat counts for patterns of up to
three pieces that fill a sequence exactly are fitted to the histogram by non-negative least squares
(Krell et al., 2021) and rounded. The remaining pieces are packed by best fit. Runtime depends on
the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np

Pattern = tuple[int, ...]
# Given piece lengths in descending order, selects a subset that fits the remaining capacity.
FillStrategy = Callable[[Iterator[int], int], Iterator[int]]

FIT_ROUNDS = 8
GRADIENT_STEPS = 100
# Padding ratio above which a fallback rounding strategy is tried.
PADDING_TOLERANCE = 0.005


def _add_patterns(
    repeats: dict[Pattern, float], residual: np.ndarray, lengths: np.ndarray
) -> None:
    """For each length, increase the repeat count of the pattern that reduces the error fastest.

    Patterns are zero-padded to three entries. They are enumerated one length at a time, so only
    the selected patterns need to be stored.
    """
    capacity = len(residual) - 1
    gains = np.full(capacity + 1, -np.inf)
    gains[lengths], gains[0] = residual[lengths], 0
    for length in lengths[::-1].tolist():
        room = capacity - length
        pair_gains = gains[: room // 2 + 1] + gains[room - room // 2 : room + 1][::-1]
        shorter_length = int(pair_gains.argmax())
        if (gain := gains[length] + pair_gains[shorter_length]) > 0:
            pattern = tuple(
                sorted((length, room - shorter_length, shorter_length), reverse=True)
            )
            pieces = [piece_length for piece_length in pattern if piece_length]
            step_size = gain / sum(map(pieces.count, pieces))
            repeats[pattern] = repeats.get(pattern, 0) + step_size
            np.subtract.at(gains, pieces, step_size)


def _compute_demand(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the length histogram required by the zero-padded patterns and their repeat counts."""
    demand = np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), num_bins)
    demand[0] = 0
    return demand


def _refit(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve least squares over the given patterns using accelerated projected gradient descent."""
    step_size = 1 / _compute_demand(patterns, np.ones(len(repeats)), len(histogram))[
        patterns
    ].sum(axis=0)
    lookahead = repeats
    for iteration in range(GRADIENT_STEPS):
        residual = histogram - _compute_demand(patterns, lookahead, len(histogram))
        prev_repeats = repeats
        repeats = np.maximum(0, lookahead + step_size * residual[patterns].sum(axis=0))
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev_repeats)
    return repeats


def fit_patterns(histogram: np.ndarray) -> dict[Pattern, float]:
    """Fit non-negative pattern repeat counts that minimise squared error against the histogram."""
    repeats: dict[Pattern, float] = {}
    residual = histogram.astype(float)
    for _ in range(FIT_ROUNDS):
        _add_patterns(repeats, residual, np.flatnonzero(histogram))
        if not repeats:
            break
        patterns = np.array(list(repeats)).T.copy()
        fitted = _refit(patterns, np.array(list(repeats.values())), histogram)
        residual = histogram - _compute_demand(patterns, fitted, len(histogram))
        repeats = {
            pattern: count
            for pattern, count in zip(repeats, fitted.tolist())
            if count > 0
        }
    return {tuple(filter(None, pattern)): count for pattern, count in repeats.items()}


def _iter_fitting_pieces(available: np.ndarray, room: int) -> Iterator[int]:
    for length in np.flatnonzero(available[: room + 1])[::-1].tolist():
        yield from [length] * min(int(available[length]), room // length)


def _tightest_fill(pieces: Iterator[int], room: int) -> Iterator[int]:
    """Yield the subset that minimises unused capacity, using as few short pieces as possible."""
    # Subset-sum bitset: bit n is set if some subset of the pieces seen so far sums to n.
    reachable_sums = 1
    capacity_mask = (2 << room) - 1
    history = []
    for length in pieces:
        history.append((length, reachable_sums))
        reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> room:
            break
    remaining_sum = reachable_sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> remaining_sum & 1:
            yield length
            remaining_sum -= length


def _greedy_fill(pieces: Iterator[int], room: int) -> Iterator[int]:
    """Repeatedly yield the longest piece that fits the remaining capacity."""
    for length in pieces:
        if length <= room:
            yield length
            room -= length


def _next_pattern(available: np.ndarray, fill_strategy: FillStrategy) -> Pattern:
    """Start a pattern with the longest available piece and complete it using ``fill_strategy``."""
    longest = int(np.flatnonzero(available)[-1])
    room = len(available) - 1 - longest
    remaining = available.copy()
    remaining[longest] -= 1
    return (
        longest,
        *sorted(
            fill_strategy(_iter_fitting_pieces(remaining, room), room), reverse=True
        ),
    )


def _round_and_complete(
    fitted: dict[Pattern, float], histogram: np.ndarray, fill_strategy: FillStrategy
) -> dict[Pattern, int]:
    """Round the fitted counts, capped by the available pieces, and pack the rest by best fit."""
    available, plan = histogram.copy(), Counter()

    def allocate_pattern(pattern: Pattern, max_repeats: int) -> None:
        repeats = min(
            max_repeats,
            *(int(available[length]) // n for length, n in Counter(pattern).items()),
        )
        np.subtract.at(available, list(pattern), repeats)
        plan[pattern] += repeats

    for pattern in sorted(fitted, key=lambda pattern: (len(pattern), -fitted[pattern])):
        allocate_pattern(pattern, round(fitted[pattern]))
    while num_remaining := int(available.sum()):
        allocate_pattern(_next_pattern(available, fill_strategy), num_remaining)
    return dict(+plan)


def plan_packing(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return the number of sequences per pattern, such that every piece has exactly one slot.

    ``histogram[n]`` is the number of pieces of length ``n``, for ``n`` from 0 to the capacity.
    ``histogram[0]`` must be zero.
    """
    capacity = len(histogram) - 1
    fitted = fit_patterns(histogram)
    plan = _round_and_complete(fitted, histogram, _tightest_fill)
    padding = {
        pattern: (capacity - sum(pattern)) * repeats
        for pattern, repeats in plan.items()
    }
    if sum(padding.values()) <= PADDING_TOLERANCE * capacity * sum(plan.values()):
        return plan
    # A dominant length leaves many equal gaps. Short pieces are better used to fill those gaps
    # than in three-piece patterns.
    gap = capacity - sum(max(padding, key=padding.get))
    filtered = {
        pattern: count
        for pattern, count in fitted.items()
        if len(pattern) < 3 or min(pattern) > gap
    }
    fallback_plan = _round_and_complete(filtered, histogram, _greedy_fill)
    return min(plan, fallback_plan, key=lambda candidate: sum(candidate.values()))
