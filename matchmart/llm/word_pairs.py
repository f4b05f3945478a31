"""A distributed table of word bigram counts, and exchange clustering sweeps over it.

Words have contiguous ids and are partitioned into blocks. A block's row holds the left and right
neighbours of all its words, so a sweep needs no join: it broadcasts the classes, one byte per word.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
)

from matchmart.llm.batches import map_batches, map_text_partitions
from matchmart.llm.word_classes import best_classes, log_likelihood
from matchmart.llm.words import Words
from matchmart.scratch import materialize

END_ID = 0
# How much data a worker processes at once. These sizes do not affect the counts or classes.
CHUNK_TOKENS = 2**21
BLOCK_TOKENS = 2**20
RUN_WORDS = 2**12
_HEADER = struct.Struct("<BQ")
_BLOCK_SCHEMA = "block long, after binary, before binary"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with byte stream splitting followed by zstd."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    data = b"".join(plane.copy() for plane in planes)
    return _HEADER.pack(width, len(values)) + pa.compress(data, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    width, size = _HEADER.unpack_from(packed)
    data = pa.decompress(packed[_HEADER.size :], width * size, "zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8).reshape(width, size)
    return np.stack(list(planes), axis=1).ravel().view(f"<u{width}").astype(np.int64)


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    packed_deltas = pack(np.diff(keys, prepend=0))
    return len(packed_deltas).to_bytes(8) + packed_deltas + pack(counts)


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = 8 + int.from_bytes(packed[:8])
    return unpack(packed[8:end]).cumsum(), unpack(packed[end:])


def _merge_counts(parts: list[bytes]) -> bytes:
    keys, counts = map(np.concatenate, zip(*map(_unpack_counts, parts)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return _pack_counts(keys[starts], np.add.reduceat(counts[order], starts))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _encode_chunk(batches: list[Words]) -> pa.RecordBatch:
    """Dictionary-encode a chunk as one row: distinct words and 1-based codes (0 is end of text)."""
    encoded = pa.concat_arrays(
        [words.distinct for words in batches]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy() + 1
    codes = []
    for words in batches:
        codes.append(words.with_ends(indices[words.codes], 0))
        indices = indices[len(words.distinct) :]
    distinct_words = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    return pa.record_batch(
        {"words": distinct_words, "codes": [pack(np.concatenate(codes))]}
    )


def _iter_chunks(batches: Iterable[Words]) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for words in batches:
        buffer.append(words)
        if (n_tokens := n_tokens + len(words.codes) + words.n_texts) >= CHUNK_TOKENS:
            yield _encode_chunk(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield _encode_chunk(buffer)


def _merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each block's partial counts incrementally, so memory scales with distinct bigrams."""
    for block, rows in groupby(_iter_rows(batches), itemgetter("block")):
        buffers, pending_bytes = {"after": [], "before": []}, 0
        for row in rows:
            for side, parts in buffers.items():
                parts.append(row[side])
            pending_bytes += len(row["after"])
            if pending_bytes > max(4 * BLOCK_TOKENS, len(buffers["after"][0])):
                buffers, pending_bytes = {
                    side: [_merge_counts(parts)] for side, parts in buffers.items()
                }, 0
        merged = {side: [_merge_counts(parts)] for side, parts in buffers.items()}
        yield pa.record_batch({"block": [block], **merged})


@dataclass(frozen=True)
class BlockLayout:
    """Maps word ``i`` to offset ``i // n_blocks`` in block ``i % n_blocks``.

    Within a block, the key of a bigram is ``offset * n_ids + neighbour``.
    """

    n_ids: int
    n_blocks: int

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's partial bigram counts, one row per block."""
        for batch in batches:
            for codes, id_mapping in zip(batch["codes"], batch["found"]):
                ids = np.r_[END_ID, np.sort(id_mapping.values.to_numpy()) % self.n_ids]
                token_ids = ids[unpack(codes.as_py())]
                prev_ids = np.roll(token_ids, 1)
                sides = {
                    "after": self._deal(prev_ids, token_ids),
                    "before": self._deal(token_ids, prev_ids),
                }
                yield pa.record_batch({"block": np.arange(self.n_blocks), **sides})

    def _deal(self, words: np.ndarray, neighbours: np.ndarray) -> list[bytes]:
        stride = -(-self.n_ids // self.n_blocks) * self.n_ids
        keys = (
            words % self.n_blocks * stride
            + words // self.n_blocks * self.n_ids
            + neighbours
        )
        keys, counts = np.unique(keys, return_counts=True)
        bounds = pairwise(np.searchsorted(keys, stride * np.arange(self.n_blocks + 1)))
        return [
            _pack_counts(keys[start:end] % stride, counts[start:end])
            for start, end in bounds
        ]

    def _neighbours(self, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = _unpack_counts(packed)
        offsets = keys // self.n_ids
        keys -= offsets * self.n_ids
        return offsets, keys, counts

    def class_pairs(self, row: dict, classes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return both classes and the count of each bigram whose first word is in the block."""
        offsets, neighbours, counts = self._neighbours(row["after"])
        return (
            classes[row["block"] :: self.n_blocks][offsets],
            classes[neighbours],
            counts,
        )

    def best_classes(
        self, row: dict, classes: np.ndarray, class_pairs: np.ndarray
    ) -> np.ndarray:
        """Return the best class for each word in a block, holding all other words fixed."""
        current_classes = classes[row["block"] :: self.n_blocks]
        n_classes = len(class_pairs)
        sides = [self._neighbours(row[side]) for side in ("after", "before")]
        best = current_classes.copy()
        for start in range(0, len(current_classes), RUN_WORDS):
            batch_classes, counts_by_class = (
                current_classes[start : start + RUN_WORDS].astype(np.int64),
                [],
            )
            for side in sides:
                batch_slice = slice(
                    *np.searchsorted(side[0], [start, start + RUN_WORDS])
                )
                offsets, neighbours, counts = (column[batch_slice] for column in side)
                flat_indices = (offsets - start) * n_classes + classes[neighbours]
                counts_by_class.append(
                    np.bincount(flat_indices, counts, len(batch_classes) * n_classes)
                )
            # A word that follows itself is counted equally on both sides, so either side will do.
            is_self_loop = neighbours == offsets * self.n_blocks + row["block"]
            self_counts = np.bincount(
                offsets[is_self_loop] - start, counts[is_self_loop], len(batch_classes)
            )
            next_counts, prev_counts = (
                counts.reshape(len(batch_classes), n_classes)
                for counts in counts_by_class
            )
            next_counts[np.arange(len(batch_classes)), batch_classes] -= self_counts
            prev_counts[np.arange(len(batch_classes)), batch_classes] -= self_counts
            best[start : start + RUN_WORDS] = best_classes(
                class_pairs, batch_classes, next_counts, prev_counts, self_counts
            )
        return best


@dataclass(frozen=True)
class WordPairs:
    """Word bigram counts for a corpus, partitioned into blocks."""

    blocks: DataFrame
    layout: BlockLayout

    def by_class(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Aggregate word bigram counts into class bigram counts, given the class of each id."""
        layout = self.layout
        broadcast_classes = self.blocks.sparkSession.sparkContext.broadcast(classes)

        def count_class_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_classes * n_classes, np.int64)
            for row in _iter_rows(batches):
                left_classes, right_classes, counts = layout.class_pairs(
                    row, broadcast_classes.value
                )
                np.add.at(
                    sums,
                    left_classes.astype(np.int64) * n_classes + right_classes,
                    counts,
                )
            nonzero_keys = np.flatnonzero(sums).astype(np.int32)
            yield from pa.table(
                {"pair": nonzero_keys, "count": sums[nonzero_keys]}
            ).to_batches(2**16)

        partial_counts = map_batches(
            self.blocks, count_class_pairs, "pair int, count long"
        )
        class_pairs = np.zeros(n_classes * n_classes)
        for batch in partial_counts.groupBy("pair").sum("count").toArrow().to_batches():
            class_pairs[batch[0].to_numpy()] = batch[1].to_numpy()
        broadcast_classes.destroy()
        return class_pairs.reshape(n_classes, n_classes)

    def best_classes(self, classes: np.ndarray, class_pairs: np.ndarray) -> np.ndarray:
        """Return the best class for every word, holding all other words fixed."""
        layout = self.layout
        broadcast_classes = self.blocks.sparkSession.sparkContext.broadcast(classes)

        def select_classes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                block_classes = layout.best_classes(
                    row, broadcast_classes.value, class_pairs
                )
                yield pa.record_batch(
                    {"block": [row["block"]], "classes": [pack(block_classes)]}
                )

        best = classes.copy()
        for row in map_batches(
            self.blocks, select_classes, "block long, classes binary"
        ).collect():
            best[row.block :: layout.n_blocks] = unpack(row.classes)
        broadcast_classes.destroy()
        return best


def count_word_pairs(
    docs: DataFrame,
    tokenize: Callable[[pa.StringArray], Words],
    vocabulary: DataFrame,
    n_words: int,
    n_tokens: int,
) -> WordPairs:
    """Count all bigrams, given a 1-based ``id`` for every ``word``. ``END_ID`` separates texts.

    Each word is joined to its id once per chunk that contains it, which avoids hot join keys.
    """
    layout = BlockLayout(n_words + 1, 1 + n_tokens // BLOCK_TOKENS)
    chunks = map_text_partitions(
        docs,
        lambda batches: _iter_chunks(map(tokenize, batches)),
        "words array<string>, codes binary",
    )
    chunks = materialize(chunks.withColumn("chunk", monotonically_increasing_id()))
    id_mappings = (
        chunks.select("chunk", posexplode("words").alias("place", "word"))
        .join(vocabulary.select("word", "id"), "word")
        .groupBy("chunk")
        .agg(
            collect_list(col("place").cast("long") * layout.n_ids + col("id")).alias(
                "ids"
            )
        )
    )
    encoded_chunks = chunks.join(id_mappings, "chunk", "left").select(
        "codes", coalesce("ids", array()).alias("found")
    )
    partial_counts = map_batches(
        encoded_chunks, layout.pieces, _BLOCK_SCHEMA
    ).repartition("block")
    blocks = map_batches(
        partial_counts.sortWithinPartitions("block"), _merge_blocks, _BLOCK_SCHEMA
    )
    return WordPairs(materialize(blocks), layout)


def exchange_all_words(
    word_pairs: WordPairs, classes: np.ndarray, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the class of every word id, and return the classes and class bigram counts.

    A sweep reassigns all words simultaneously, so moves that help individually may lower the
    likelihood together. If so, every second move is deferred to the next sweep, repeating until
    the likelihood improves or only one move remains.
    """
    class_pairs = word_pairs.by_class(classes, n_classes)
    for _ in range(max_sweeps):
        best = word_pairs.best_classes(classes, class_pairs)
        changed_ids = np.flatnonzero(best != classes)
        if not len(changed_ids):
            break
        while True:
            candidate_classes = classes.copy()
            candidate_classes[changed_ids] = best[changed_ids]
            candidate_pairs = word_pairs.by_class(candidate_classes, n_classes)
            if len(changed_ids) == 1 or log_likelihood(
                candidate_pairs
            ) > log_likelihood(class_pairs):
                break
            changed_ids = changed_ids[::2]
        classes = candidate_classes
        class_pairs = candidate_pairs
    return classes, class_pairs
