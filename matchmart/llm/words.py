"""Array representation of a batch of texts tokenized on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens in order, each with an index into ``distinct`` and a text index."""

    distinct: pa.StringArray
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        return cls.of_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_parts(cls, token_lists: pa.ListArray) -> Words:
        """Build from one token list per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(token_lists),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        sums = np.bincount(self.owners, values, self.n_texts)
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def places(self) -> np.ndarray:
        """Return the index of each word in the result of :meth:`with_ends`."""
        return np.arange(len(self.owners)) + self.owners

    def with_ends(
        self, values: np.ndarray, end_markers: np.ndarray | int
    ) -> np.ndarray:
        """Return the per-word values with an end marker inserted after each text."""
        return np.insert(values, np.cumsum(self.counts()), end_markers)


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()
