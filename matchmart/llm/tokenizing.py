"""Batch tokenization with a public tokenizer file and a per-word cache.

A tokenizer never merges certain character pairs, such as a letter and the space after it. The
position between them is a safe boundary: encoding the two sides separately gives the same token ids
as encoding the whole text. Splitting there bounds the work per call regardless of text length, and
lets a worker cache the token ids of frequent words between such boundaries.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchmart.llm.batches import (
    BATCH_BYTES,
    balanced_batches,
    text_buffers,
    texts_from_buffers,
)
from matchmart.llm.words import lookup_indices

ID_LIST_TYPE = pa.list_(pa.int32())
SPACE_MARK = "▁"
SEGMENT_BYTES = 2**16
# Tokenizer libraries use hundreds of bytes of memory per token in a call.
LIBRARY_BATCH_BYTES = 2**17
WORD_CACHE_SIZE = 600_000
# Appending these bytes to a SentencePiece model disables its dummy prefix and whitespace trimming.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

BatchEncodeFunction = Callable[[list[str]], list[list[int]]]


def _build_trailing_whitespace_table() -> np.ndarray:
    """Build a lookup table of trailing byte pairs that may end in whitespace or ``SPACE_MARK``."""
    is_whitespace = np.zeros((256, 256), bool)
    for char in (SPACE_MARK, "\u180e", *filter(str.isspace, map(chr, range(0x3001)))):
        *prefix, last_byte = char.encode()
        is_whitespace[prefix[-1] if prefix else slice(None), last_byte] = True
    return is_whitespace


_TRAILING_WHITESPACE_TABLE = _build_trailing_whitespace_table()


def split_at_safe_boundaries(
    texts: pa.StringArray, safe_pairs: np.ndarray, min_bytes: int = 1
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at safe boundaries about ``min_bytes`` or more apart, never after whitespace.

    ``safe_pairs[a, b]`` is true if it is safe to split between bytes ``a`` and ``b``. Returns the
    segments and the segment offsets at which each text starts and ends.
    """
    data, offsets = text_buffers(texts)
    if np.diff(offsets).max(initial=0) <= min_bytes:
        return texts, np.arange(len(offsets))
    boundaries = 2 + np.flatnonzero(
        safe_pairs.ravel()[data[1:-1].astype(np.uint16) << 8 | data[2:]]
    )
    boundaries = boundaries[
        ~_TRAILING_WHITESPACE_TABLE[data[boundaries - 2], data[boundaries - 1]]
    ]
    if min_bytes > 1:
        boundaries = boundaries[np.diff(boundaries // min_bytes, prepend=0) > 0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts_from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


class Encoder:
    """Caching encoder equivalent to applying ``normalize`` and then ``encode_batch`` to full texts.

    If the tokenizer has no ``safe_pairs``, texts are encoded without splitting.
    """

    def __init__(
        self,
        encode_batch: BatchEncodeFunction,
        safe_pairs: np.ndarray,
        normalize: Callable[[pa.StringArray], pa.StringArray] = lambda texts: texts,
        cache_size: int = WORD_CACHE_SIZE,
    ):
        self._encode_all = encode_batch
        self._safe_pairs = safe_pairs
        self._normalize = normalize
        self._capacity = cache_size
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)

    def lengths(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's token count without materializing its token id sequence."""
        segments, bounds = split_at_safe_boundaries(
            self._normalize(texts), self._safe_pairs, SEGMENT_BYTES
        )
        lengths = [
            np.zeros(0, np.int64),
            *(lengths for lengths, _, _ in self._encoded(segments)),
        ]
        return np.diff(_offsets(np.concatenate(lengths))[bounds])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, bounds = split_at_safe_boundaries(
            self._normalize(texts), self._safe_pairs, SEGMENT_BYTES
        )
        lengths = [np.zeros(0, np.int64)]
        ids = [pa.array([], pa.int32())]
        for batch_lengths, word_ids, codes in self._encoded(segments):
            lengths.append(batch_lengths)
            ids.append(word_ids.take(codes).flatten())
        offsets = _offsets(np.concatenate(lengths))[bounds]
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(ids))

    def _encoded(
        self, segments: pa.StringArray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray, np.ndarray]]:
        """Yield segment token counts, distinct words' token ids and dictionary codes per batch."""
        for batch in balanced_batches(segments, BATCH_BYTES + BATCH_BYTES // 2):
            words, bounds = split_at_safe_boundaries(batch, self._safe_pairs)
            words = words.dictionary_encode()
            ids = self._recall(words.dictionary)
            codes = words.indices.to_numpy()
            yield np.diff(
                _offsets(ids.value_lengths().to_numpy()[codes])[bounds]
            ), ids, codes

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        word_indices = lookup_indices(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            pa.array(self._encode_all(batch.to_pylist()), ID_LIST_TYPE)
            for batch in balanced_batches(new_words, LIBRARY_BATCH_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.r_[self._uses, np.zeros(len(new_words), np.int64)]
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        """Evict rarely used words when over capacity. Each word costs 1, plus 1 per 32 bytes."""
        costs = 1 + pc.binary_length(self._words).to_numpy() // 32
        if costs.sum() > self._capacity:
            ranked = np.argsort(-self._uses / costs)
            keep_indices = np.sort(
                ranked[np.cumsum(costs[ranked]) <= 0.75 * self._capacity]
            )
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices]


def _adjacent_byte_pairs(tokens: Iterable[str]) -> np.ndarray:
    """Return a lookup table of the byte pairs that are adjacent in any token."""
    is_adjacent = np.zeros((256, 256), bool)
    for pair in {pair for token in tokens for pair in pairwise(token.encode())}:
        is_adjacent[pair] = True
    return is_adjacent


def _byte_level_safe_pairs(config: dict) -> np.ndarray:
    """Return a ``tokenizers`` config's safe pairs. Only plain byte-level configs guarantee any."""
    safe_pairs = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
    ):
        safe_pairs[:, ord(" ")] = True
        if not pre_tokenizer["add_prefix_space"]:
            letters = list(string.ascii_letters.encode())
            punctuation = list(string.punctuation.encode())
            safe_pairs[:, ord("\n")] = safe_pairs[np.ix_(letters, punctuation)] = True
    return safe_pairs & ~_adjacent_byte_pairs(
        token["content"] for token in added_tokens
    )


def _build_tokenizers_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Encoder(encode_batch, _byte_level_safe_pairs(json.loads(content)))


def build_piece_encoder(content: bytes, encode_batch: BatchEncodeFunction) -> Encoder:
    """Build a SentencePiece encoder. ``encode_batch`` gets normalised text with plain spaces."""
    model = SentencePieceProcessor(model_proto=content)
    pieces = {
        piece.replace(SPACE_MARK, " ")
        for piece in model.id_to_piece(list(range(len(model))))
    }

    def normalize(texts: pa.StringArray) -> pa.StringArray:
        normalized = (model.normalize(text) for text in texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.string()
        )

    # Consecutive unknown characters collapse into one token unless the model uses byte fallback.
    known_bytes = [
        byte for byte in range(128) if {chr(byte), f"<0x{byte:02X}>"} & pieces
    ]
    safe_pairs = np.zeros((256, 256), bool)
    safe_pairs[:, known_bytes] = True
    return Encoder(encode_batch, safe_pairs & ~_adjacent_byte_pairs(pieces), normalize)


@lru_cache(maxsize=1)
def library_encoder(content: bytes) -> Encoder:
    """Load an encoder from ``tokenizers`` JSON or a SentencePiece model, cached across tasks."""
    if content.startswith(b"{"):
        return _build_tokenizers_encoder(content)
    model = SentencePieceProcessor(model_proto=content + _PRESERVE_WHITESPACE_SPEC)
    return build_piece_encoder(
        content, lambda texts: model.encode(texts, num_threads=1)
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a fixed-size tokenizer file so that executors need no copy on disk."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
