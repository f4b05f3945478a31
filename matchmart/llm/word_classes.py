"""Exchange clustering: assign words to classes to maximize a class bigram model's likelihood.

Up to a constant, the log likelihood is the sum of ``n log n`` over class bigram counts, minus
twice that sum over class unigram counts (Brown et al., 1992). Each word in turn is removed from
its class and reassigned to the class with the largest gain (Kneser and Ney, 1993).
"""

from __future__ import annotations

import numpy as np

# A gain below this fraction of the likelihood's largest term may be a rounding error.
RELATIVE_TOLERANCE = 1e-14


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def class_pair_counts(
    word_pairs: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ word_pairs @ membership


def log_likelihood(class_pairs: np.ndarray) -> float:
    return float(
        _n_log_n(class_pairs).sum() - 2 * _n_log_n(class_pairs.sum(axis=1)).sum()
    )


def _compute_class_gains(
    class_pairs: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the bigram term's gain from adding a word to each class, given its neighbour counts."""
    baseline = _n_log_n(class_pairs)
    diagonal = class_pairs.diagonal()
    deltas = (
        _n_log_n(class_pairs + next_counts)
        - baseline
        + (_n_log_n(class_pairs.T + prev_counts) - baseline.T)
    )
    np.fill_diagonal(
        deltas,
        _n_log_n(diagonal + next_counts + prev_counts + self_count)
        - baseline.diagonal(),
    )
    return deltas.sum(axis=1)


def exchange_classes(
    word_pairs: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Cluster words with the exchange algorithm and return the class of each.

    ``word_pairs[i, j]`` counts how often word ``j`` follows word ``i``. Word 0 is the end-of-text
    marker and the only member of class 0.
    """
    word_counts = word_pairs.sum(axis=1)
    by_frequency = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(word_pairs), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (n_classes - 1)
    class_pairs = class_pair_counts(word_pairs, classes, n_classes)
    class_counts = class_pairs.sum(axis=1)

    def reassign_word(word: int) -> None:
        self_count = word_pairs[word, word]
        next_counts = np.bincount(classes, word_pairs[word], n_classes)
        prev_counts = np.bincount(classes, word_pairs[:, word], n_classes)
        next_counts[classes[word]] -= self_count
        prev_counts[classes[word]] -= self_count

        def update_counts(sign: int) -> None:
            current_class = classes[word]
            class_pairs[current_class] += sign * next_counts
            class_pairs[:, current_class] += sign * prev_counts
            class_pairs[current_class, current_class] += sign * self_count
            class_counts[current_class] += sign * word_counts[word]

        update_counts(-1)
        gains = _compute_class_gains(class_pairs, next_counts, prev_counts, self_count)
        gains -= 2 * (
            _n_log_n(class_counts + word_counts[word]) - _n_log_n(class_counts)
        )
        classes[word] = 1 + gains[1:].argmax()
        update_counts(1)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in by_frequency[word_counts[by_frequency] > 0]:
            reassign_word(word)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _add_side_gains(
    gains: np.ndarray, class_pairs: np.ndarray, neighbour_counts: np.ndarray
) -> None:
    """Accumulate the gain from adding each word's neighbour counts to each ``class_pairs`` row."""
    n_classes = len(class_pairs)
    words, neighbour_classes = np.divmod(
        np.flatnonzero(neighbour_counts > 0), n_classes
    )
    # Most counts are small and repeat across words, so compute each distinct term only once.
    keys = (
        neighbour_counts[words, neighbour_classes].astype(np.int64) * n_classes
        + neighbour_classes
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    terms = _n_log_n_delta(
        class_pairs.T[unique_keys % n_classes], (unique_keys // n_classes)[:, None]
    )
    lengths = np.bincount(words, minlength=len(gains))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        gains[rows] += terms[inverse[starts[rows] + np.arange(length)[:, None]]].sum(
            axis=0
        )


def best_classes(
    class_pairs: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return each given word's maximum-likelihood class, holding all other words fixed.

    ``class_pairs`` includes the words under their ``current_classes``. ``self_counts`` holds how
    often each word follows itself, and its rows of ``next_counts`` and ``prev_counts`` count its
    other neighbours by class. A word is reassigned only if the likelihood improves, and never to
    or from class 0.
    """
    rows = np.arange(len(current_classes))
    class_counts = class_pairs.sum(axis=1)
    word_counts = next_counts.sum(axis=1) + self_counts
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_counts, unique_counts[:, None]))[inverse]
    _add_side_gains(gains, class_pairs, next_counts)
    _add_side_gains(gains, class_pairs.T, prev_counts)

    # Correct the cells where the current and target classes intersect: a move applies several
    # updates to each of them at once.
    is_affected = (next_counts > 0) | (prev_counts > 0) | (self_counts > 0)[:, None]
    is_affected[rows, current_classes] = False
    words, targets = np.divmod(np.flatnonzero(is_affected), len(class_pairs))
    to_target = next_counts[words, targets]
    from_target = prev_counts[words, targets]
    to_current = next_counts[rows, current_classes]
    from_current = prev_counts[rows, current_classes]
    outgoing = class_pairs[current_classes[words], targets]
    incoming = class_pairs[targets, current_classes[words]]
    within_target = class_pairs[targets, targets]
    for counts, delta, increment in (
        (within_target, to_target, from_target),
        (incoming, -from_target, to_current[words]),
        (outgoing, -to_target, from_current[words]),
    ):
        overlap = np.flatnonzero((delta != 0) & (increment != 0))
        counts = counts[overlap]
        delta = delta[overlap]
        increment = increment[overlap]
        gains[words[overlap], targets[overlap]] += _n_log_n_delta(
            counts + delta, increment
        ) - _n_log_n_delta(counts, increment)
    self_loops = np.flatnonzero(self_counts)
    gains[self_loops] += _n_log_n_delta(
        class_pairs.diagonal() + next_counts[self_loops] + prev_counts[self_loops],
        self_counts[self_loops, None],
    )

    removal_deltas = _n_log_n_delta(outgoing, -to_target) + _n_log_n_delta(
        incoming, -from_target
    )
    baseline_gains = (
        2 * _n_log_n_delta(class_counts[current_classes], -word_counts)
        - _n_log_n_delta(
            class_pairs[current_classes, current_classes],
            -(to_current + from_current + self_counts),
        )
        - np.bincount(words, removal_deltas, len(current_classes))
    )
    gains[rows, current_classes] = baseline_gains + RELATIVE_TOLERANCE * _n_log_n(
        class_counts.sum()
    )
    best = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        (current_classes > 0) & (gains[rows, best] > gains[rows, current_classes]),
        best,
        current_classes,
    )
