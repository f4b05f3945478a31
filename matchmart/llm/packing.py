"""Pack tokenised documents into training sequences with minimal padding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matchmart.llm.batches import (
    balanced_batches,
    map_batches,
    prepare_workers,
    build_struct_array,
    text_or_empty,
)
from matchmart.llm.packing_plan import Pattern, plan_packing
from matchmart.llm.tokenizing import library_encoder, broadcast_tokenizer
from matchmart.operators.running import with_preceding_aggregates
from matchmart.scratch import materialize
from matchmart.session import get_shuffle_partitions

CAPACITY, END_ID = 2048, 0
# Blocks are hash-partitioned, so several per task are needed to spread a frequent length evenly.
BLOCKS_PER_TASK = 16
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _split_encoded_documents(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Append ``end_id`` to each encoded document and split it into pieces that fit ``capacity``."""
    ids = np.insert(encoded.flatten().to_numpy(), encoded.offsets[1:], end_id).astype(
        "<u4"
    )
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    byte_offsets = (np.r_[0, np.cumsum(lengths)] * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32 values). Only a document's first piece can be shorter than ``capacity``.

    Null or empty text yields a single piece containing ``end_id``. Each row is split independently,
    including rows with null or duplicate ids. Other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = library_encoder(tokenizer.value)
            doc_ids = batch["doc_id"]
            for texts in balanced_batches(batch["text"]):
                yield _split_encoded_documents(
                    doc_ids, encoder.encode(texts), capacity, end_id
                )
                doc_ids = doc_ids[len(texts) :]

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, split_batches, PIECE_SCHEMA)


class Slots:
    """Index of the slots a packing plan allocates to each piece length, in a fixed order."""

    def __init__(self, plan: dict[Pattern, int]):
        first_sequence_ids = accumulate(plan.values(), initial=0)
        runs = sorted(
            (length, first_sequence_id, offset, repeats)
            for (pattern, repeats), first_sequence_id in zip(
                plan.items(), first_sequence_ids
            )
            for length, offset in zip(pattern, accumulate(pattern, initial=0))
        )
        columns = np.array(runs, np.int64).reshape(-1, 4).T
        self._lengths, self._first_sequences, self._offsets, repeats = columns
        self._starts = np.cumsum(repeats) - repeats

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.StructArray:
        """Return each piece's slot, given its zero-based rank among pieces of the same length."""
        positions = self._starts[np.searchsorted(self._lengths, lengths)] + ranks
        run_indices = np.searchsorted(self._starts, positions, side="right") - 1
        sequence_ids = (
            self._first_sequences[run_indices] + positions - self._starts[run_indices]
        )
        return build_struct_array(
            sequence_id=sequence_ids, offset=self._offsets[run_indices]
        )


def _collect_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length = col("length")
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    for piece_length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _block(histogram: np.ndarray, num_tasks: int) -> Column:
    """Salt each length across enough blocks that none has a large share of the pieces or tokens."""
    token_counts = histogram * np.arange(len(histogram))
    shares = np.maximum(
        histogram / max(1, histogram.sum()), token_counts / max(1, token_counts.sum())
    )
    block_counts = 1 + (shares * num_tasks * BLOCKS_PER_TASK).astype(int)
    blocks_by_length = expr(f"array({', '.join(map(str, block_counts))})")
    return pmod(xxhash64("row_no"), blocks_by_length[col("length").cast("int")])


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, preserving other columns.

    Only the length histogram is collected to the driver. Pieces of each length are then ranked
    across salted blocks to avoid skew, even if a third of the corpus has the same length. Pieces of
    equal length may swap slots between runs. Duplicate rows are treated as separate pieces, and
    empty input produces empty output.
    """
    spark = pieces.sparkSession
    columns = ["length", monotonically_increasing_id(), struct("*")]
    indexed = (
        pieces.drop("sequence_id", "offset")
        .select(*columns)
        .toDF("length", "row_no", "piece")
    )
    indexed = materialize(indexed)
    histogram = _collect_length_histogram(indexed, capacity)
    indexed = indexed.withColumn(
        "block", _block(histogram, get_shuffle_partitions(spark))
    )
    # The plan is small enough to broadcast: only a few patterns per possible length.
    slots = spark.sparkContext.broadcast(Slots(plan_packing(histogram)))
    prepare_workers(spark)

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return slots.value.place(lengths.to_numpy(), ranks.to_numpy())

    ranked = with_preceding_aggregates(
        indexed, ["length"], ["block"], ["row_no"], sums={"rank": lit(1)}
    )
    return ranked.withColumn("place", assign_slots("length", "rank")).select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``ids`` and ``pieces``.

    Each piece has ``offset``, ``length``, ``doc_id`` and ``start``, which can be used to build
    attention masks. Each aggregation group is bounded by the size of one sequence.
    """
    fields = ["offset", "length", "doc_id", "start"]
    sorted_pieces = sort_array(collect_list(struct(*fields, "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
