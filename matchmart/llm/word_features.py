"""Extraction of word and stem features from text."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchmart.llm.batches import text_buffers, texts_from_buffers
from matchmart.llm.words import Words, lookup_indices

# Stems are fixed-length prefixes, which let a word's inflections share one weight.
STEM_CHARS = (4, 5, 6, 7)
CONTEXT_WORDS = 800
# Non-ASCII punctuation to trim from both ends of a word.
UNICODE_PUNCTUATION = "¡¿«»‹›“”„‘’‚…–—、。，！？"

_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")


def _tokenize_without_punctuation(texts: pa.StringArray) -> Words:
    data, offsets = text_buffers(texts)
    return Words.of(texts_from_buffers(_PUNCTUATION_TO_SPACE[data], offsets))


def _extract_features(words: Words) -> Iterator[pa.StringArray]:
    """Yield the normalized distinct words, then their stems (e.g. ``walk-``) at each length."""
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, UNICODE_PUNCTUATION))
    yield normalized
    lengths = pc.utf8_length(normalized)
    for stem_length in STEM_CHARS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)


def count_document_frequencies(texts: pa.StringArray) -> Iterator[pa.RecordBatch]:
    """Yield batches with each ``feature`` and its document frequency in the ``texts`` column."""
    words = _tokenize_without_punctuation(texts)
    for features in _extract_features(words):
        encoded = features.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        n_features = max(1, len(encoded.dictionary))
        keys = np.sort(words.owners * n_features + codes[words.codes])
        counts = np.bincount(keys[np.diff(keys, prepend=-1) > 0] % n_features)
        yield pa.record_batch(
            {"feature": encoded.dictionary, "texts": counts}
        ).drop_null()


def build_feature_matrix(
    texts: pa.StringArray, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as text indices (ascending), feature indices and values.

    Values are counts normalized by the square root of the text length, so an isolated word weighs
    less in a longer text. Only the ``CONTEXT_WORDS`` around each occurrence count towards that
    length, so a passage has the same weight in a book as in a long article.
    """
    words = _tokenize_without_punctuation(texts)
    n_features = max(1, len(vocabulary))
    feature_ids = np.stack(
        [lookup_indices(features, vocabulary) for features in _extract_features(words)]
    )
    feature_types, positions = np.nonzero((feature_ids >= 0)[:, words.codes])
    keys = (
        words.owners[positions] * n_features
        + feature_ids[feature_types, words.codes[positions]]
    )
    order = np.argsort(keys, kind="stable")
    keys, group_starts, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    # Count the overlapping context of nearby occurrences only once.
    added_context = np.minimum(np.diff(positions[order], prepend=0), CONTEXT_WORDS)
    added_context[group_starts] = CONTEXT_WORDS
    rows, columns = np.divmod(keys, n_features)
    effective_lengths = np.minimum(
        words.counts()[rows], np.add.reduceat(added_context, group_starts)
    )
    return rows, columns, counts / np.sqrt(1 + effective_lengths / 100)
