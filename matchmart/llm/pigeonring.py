"""Connect all 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into a ring of ``m = distance + 1`` segments. If two fingerprints are within the
distance, there is a starting segment from which every chain of ``l`` consecutive segments has at
most ``l * distance / m`` differing bits (Qin and Xiao, 2018). That segment matches exactly, so it
serves as the bucket key, and the longer chains prune candidate pairs before the full comparison.

A bucket too large for one task is split recursively: the bits in which its members still differ
form a new ring. Splitting continues until every bucket fits, so no match is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_and, bit_or, col, count, lit

from matchmart.llm.batches import map_batches
from matchmart.operators.lookup import join_lookup
from matchmart.operators.rows import union_all
from matchmart.scratch import materialize, materialize_with_metrics

# Bucket key: the ring's bit mask, the chains' starting segment, and the bits all members share.
BUCKET_COLUMNS = ["ring", "start", "shared"]
ENTRY_SCHEMA = "fingerprint long, ring long, start long, shared long"


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


@lru_cache(maxsize=4096)
def _ring_chain_masks(ring: int, segments: int) -> np.ndarray:
    """Return the bit mask of every chain, indexed by ``[start_segment, length - 1]``."""
    bits = [1 << position for position in range(64) if ring >> position & 1]
    bounds = [len(bits) * i // segments for i in range(segments + 1)]
    masks = np.array(
        [sum(bits[low:high]) for low, high in zip(bounds, bounds[1:])], np.uint64
    )
    rotations = np.stack([np.roll(masks, -start) for start in range(segments)])
    return np.bitwise_or.accumulate(rotations, axis=1).view(np.int64)


def _entry_chain_masks(
    rings: np.ndarray, starts: np.ndarray, segments: int
) -> np.ndarray:
    """Return the masks of the chains that begin at each entry's starting segment."""
    unique_rings, inverse = np.unique(rings, return_inverse=True)
    return np.stack([_ring_chain_masks(int(ring), segments) for ring in unique_rings])[
        inverse, starts
    ]


def _deal(batches: Iterable[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one bucket per segment of its ring."""
    for batch in filter(len, batches):
        fingerprints = batch["fingerprint"].to_numpy()
        rings = batch["ring"].to_numpy()
        for start in range(segments):
            starts = np.full(len(batch), start)
            shared_bits = fingerprints & (
                ~rings | _entry_chain_masks(rings, starts, segments)[:, 0]
            )
            yield pa.record_batch(
                [fingerprints, rings, starts, shared_bits],
                ["fingerprint", *BUCKET_COLUMNS],
            )


def _iter_bucket_aligned_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted entries into ``(columns, entries)`` arrays without splitting any bucket."""
    carryover = np.empty((1 + len(BUCKET_COLUMNS), 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack(
            [carryover, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = np.argmax((entries[1:] == entries[1:, -1:]).all(axis=0))
        carryover = entries[:, last_bucket_start:]
        if last_bucket_start:
            yield entries[:, :last_bucket_start]
    if carryover.size:
        yield carryover


def _find_close_pairs(
    entries: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of same-bucket pairs within ``distance``, scanning offsets 1, 2, 3, ..."""
    fingerprints, rings, starts, _ = entries
    segments = distance + 1
    chain_masks = _entry_chain_masks(rings, starts, segments).T.copy()
    is_bucket_start = np.r_[
        True, (entries[1:, 1:] != entries[1:, :-1]).any(axis=0), True
    ]
    active, offset = np.arange(len(fingerprints)), 1
    while len(active := active[~is_bucket_start[active + offset]]):
        left = active
        diff_bits = fingerprints[active] ^ fingerprints[active + offset]
        for length in range(2, segments):
            threshold = length * distance // segments
            is_candidate = (
                _popcount(diff_bits & chain_masks[length - 1][left]) <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[_popcount(diff_bits) <= distance]
        yield left, left + offset
        offset += 1


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets. ``roots`` is fully path-compressed on input and output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _emit_spanning_edges(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's close pairs, with at most one edge per entry."""
    for entries in _iter_bucket_aligned_blocks(batches):
        fingerprints = entries[0]
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(entries, distance):
            roots = _union_sets(roots, left, right)
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"src": fingerprints[roots[is_non_root]], "dst": fingerprints[is_non_root]}
        )


def build_spanning_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = 2048
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connectivity as all pairs within ``distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Buckets larger
    than ``max_bucket_rows`` are split; this setting affects only performance.
    """
    if not 0 <= distance < 64:
        raise ValueError(f"The distance must be between 0 and 63, not {distance}.")
    # Any larger bucket has at least one varying bit per segment, so it is guaranteed to split.
    max_bucket_rows = max(max_bucket_rows, 2**distance)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    pending = fingerprints.select("fingerprint", lit(-1).cast("long").alias("ring"))
    finalized = []
    while True:
        entries = map_batches(
            pending, partial(_deal, segments=distance + 1), ENTRY_SCHEMA
        )
        bucket_stats = entries.groupBy(*BUCKET_COLUMNS).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(col("size") > max_bucket_rows).drop("size")
        oversized, metrics = materialize_with_metrics(oversized, buckets=count("*"))
        if not metrics["buckets"]:
            break
        entries = materialize(join_lookup(entries, oversized, BUCKET_COLUMNS, "left"))
        finalized.append(
            entries.filter("varying IS NULL").select("fingerprint", *BUCKET_COLUMNS)
        )
        # Deduplicate, since different buckets can produce the same ring.
        pending = (
            entries.selectExpr("fingerprint", "varying AS ring").dropna().distinct()
        )

    buckets = (
        union_all([entries, *finalized])
        .repartition(*BUCKET_COLUMNS)
        .sortWithinPartitions(*BUCKET_COLUMNS)
    )
    return map_batches(
        buckets, partial(_emit_spanning_edges, distance=distance), "src long, dst long"
    ).distinct()
