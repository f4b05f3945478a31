"""Streaming Viterbi segmentation of a character stream into vocabulary pieces.

Each character boundary stores the last piece of the best path to it, and that piece's length is
the backpointer. A path can only be extended from a boundary that starts a partial piece match, so
the window of active boundaries never exceeds the longest piece. Everything before the point where
the active paths converge is final, so it is emitted and dropped from the buffer.
"""

from __future__ import annotations

import math
import sys
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
STEP_CACHE_SIZE = 2**18

# Takes the multi-character pieces ending at a new character (longest first) and that character.
PieceSelector = Callable[[Sequence[str], str], str]


def _find_convergence_point(last_pieces: list[str], window_size: int) -> int:
    """Return the last boundary shared by the paths to all boundaries in the window."""
    active = set(range(len(last_pieces) - window_size - 1, len(last_pieces)))
    while len(active) > 1:
        latest = max(active)
        active.remove(latest)
        active.add(latest - len(last_pieces[latest]))
    return active.pop()


def _backtrack(last_pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(piece := last_pieces[boundary])
        boundary -= len(piece)
    return path[::-1]


class Segmenter(ABC):
    """Splits text into scored pieces. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._longest = max(map(len, scores), default=1)
        self._step = lru_cache(STEP_CACHE_SIZE)(self._endings)

    def _endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a proper prefix of a piece, and the suffix matches.

        The matches are the multi-character suffixes that are complete pieces, longest first.
        """
        suffixes = [sys.intern(text[start:]) for start in range(len(text))]
        partial_match = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return partial_match, tuple(
            suffix for suffix in suffixes[:-1] if suffix in self._scores
        )

    @abstractmethod
    def _chooser(self, last_pieces: list[str]) -> PieceSelector:
        """Return a per-stream function that selects the last piece for each new boundary."""

    def split(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of the best path in batches, each shortly after it becomes final."""
        last_pieces = [""]
        window = ""
        flush_threshold = self._longest
        step = self._step
        select_piece = self._chooser(last_pieces)
        for char in characters:
            window, candidates = step(window + char)
            last_pieces.append(select_piece(candidates, char))
            if len(last_pieces) > flush_threshold:
                convergence_point = _find_convergence_point(last_pieces, len(window))
                yield _backtrack(last_pieces, convergence_point)
                del last_pieces[:convergence_point]
                flush_threshold = max(self._longest, 2 * len(last_pieces))
        yield _backtrack(last_pieces, len(last_pieces) - 1)


class UnigramSegmenter(Segmenter):
    """Selects the path with the highest sum of scores, which are log probabilities."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def _chooser(self, last_pieces: list[str]) -> PieceSelector:
        path_scores = deque([0.0], self._longest)

        def score_path(piece: str) -> float:
            return path_scores[-len(piece)] + self._scores.get(piece, self._unknown)

        def select_piece(candidates: Sequence[str], char: str) -> str:
            best_piece = max((*candidates, char), key=score_path)
            path_scores.append(score_path(best_piece))
            return best_piece

        return select_piece


class MergeSegmenter(Segmenter):
    """Selects the path that byte-pair encoding (BPE) would produce.

    Scores only rank merges, so their sum is meaningless. Instead, a path is the BPE result if and
    only if re-encoding each pair of adjacent pieces in isolation reproduces that pair. Allowing
    only those transitions, at zero cost, leaves exactly one path to each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = lru_cache(STEP_CACHE_SIZE)(self._merges_back)

    def _merges_back(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
        return symbols[-1] == right

    def _chooser(self, last_pieces: list[str]) -> PieceSelector:
        is_valid_transition = self._may_follow

        def select_piece(candidates: Sequence[str], char: str) -> str:
            for piece in candidates:
                if is_valid_transition(last_pieces[-len(piece)], piece):
                    return piece
            return char

        return select_piece
