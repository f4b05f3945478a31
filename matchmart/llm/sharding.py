"""Partition ordered rows into contiguous shards, minimising the size of the largest shard.

The minimum feasible capacity is found by binary search with a greedy feasibility check. Rather than
collecting every key group, the search uses a histogram of key ranges aggregated by Spark. It
assumes that a multi-key range can be split anywhere, which gives a lower bound on the capacity.
Any range it splits is then re-aggregated at a finer granularity. Once every split point falls on a
range boundary, the capacity is both feasible and a lower bound, so it is the exact optimum.

All row-level processing uses built-in Spark expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from matchmart.operators.keys import number_rows
from matchmart.scratch import materialize

# One pass returns about 2**SUMMARY_BITS key ranges, or a few per shard if that is more.
SUMMARY_BITS = 14


class KeyRange(NamedTuple):
    """An inclusive key range with its total size and row count."""

    first_key: int
    last_key: int
    size: int = 0
    rows: int = 0

    @property
    def divisible(self) -> bool:
        return self.first_key != self.last_key


class RangeHistogram:
    """Histogram of sorted key ranges. Boundary ``n`` precedes range ``n``, at ``offsets[n]``."""

    def __init__(self, ranges: Sequence[KeyRange]):
        self.stretches = sorted(ranges)
        self.offsets = list(accumulate((r.size for r in self.stretches), initial=0))
        self.total = self.offsets[-1]

    def fill(self, capacity: int, num_shards: int) -> set[KeyRange] | None:
        """Fill shards greedily and return the ranges that get split, or None if infeasible."""
        offset, split_ranges = 0, set()
        for _ in range(num_shards):
            offset += capacity
            if offset >= self.total:
                return split_ranges
            boundary = bisect_right(self.offsets, offset) - 1
            if self.stretches[boundary].divisible and self.offsets[boundary] < offset:
                split_ranges.add(self.stretches[boundary])
            else:
                offset = self.offsets[boundary]
        return None

    def smallest_capacity(self, num_shards: int) -> int:
        capacities = range(self.total + 1)
        return bisect_left(
            capacities, True, key=lambda size: self.fill(size, num_shards) is not None
        )

    def cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return the shard boundaries for a feasible capacity.

        Filling every shard to capacity would underfill the last ones. Instead, each boundary is
        the one closest to an even split of the remaining size that keeps later shards feasible.
        """
        offsets = self.offsets
        min_boundaries = [len(self.stretches)]
        for _ in range(num_shards - 1):
            min_boundaries.append(
                bisect_left(offsets, offsets[min_boundaries[-1]] - capacity)
            )
        boundaries = [0]
        for remaining_shards in range(num_shards - 1, 0, -1):
            start = offsets[boundaries[-1]]
            target = start + (self.total - start) / (remaining_shards + 1)
            low = max(min_boundaries[remaining_shards], boundaries[-1])
            high = bisect_right(offsets, start + capacity) - 1
            # Leave a shard empty only if no ranges remain.
            low = min(max(low, boundaries[-1] + 1), high)
            upper = bisect_left(offsets, target, low, high)
            boundaries.append(
                min(max(low, upper - 1), upper, key=lambda i: abs(offsets[i] - target))
            )
        return boundaries[1:]


def _bucketize(column_name: str, thresholds: Sequence[int]) -> Column:
    """Build a binary search expression counting sorted thresholds at or below a column's value."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        left_expr = build_search_expr(low, middle)
        right_expr = build_search_expr(middle + 1, high)
        return f"if({column_name} < {thresholds[middle]}L, {left_expr}, {right_expr})"

    return expr(build_search_expr(0, len(thresholds)))


def _long_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _subdivide_ranges(
    df: DataFrame, ranges: Sequence[KeyRange], summary_bits: int
) -> list[KeyRange]:
    """Split sorted key ranges into subranges and aggregate them in a single pass."""
    bits = max(2, summary_bits - (len(ranges) - 1).bit_length())
    first_keys = [r.first_key for r in ranges]
    last_keys = [r.last_key for r in ranges]
    shifts = [
        max(0, (last - first).bit_length() - bits)
        for first, last in zip(first_keys, last_keys)
    ]
    key, range_index = col("key"), col("stretch")
    subrange_id = call_function(
        "shiftright", key, _long_array_literal(shifts)[range_index].cast("int")
    )
    subranges = (
        df.withColumn("stretch", _bucketize("key", first_keys[1:]))
        .filter(
            key.between(
                _long_array_literal(first_keys)[range_index],
                _long_array_literal(last_keys)[range_index],
            )
        )
        .groupBy(range_index, subrange_id)
        .agg(F.min(key), F.max(key), F.sum("size"), count("*"))
    )
    return [KeyRange(*row[2:]) for row in subranges.collect()]


def _find_min_capacity(
    df: DataFrame, num_shards: int, summary_bits: int
) -> tuple[RangeHistogram, int]:
    """Refine the histogram until no range needs splitting; return it and the minimum capacity."""
    ranges = split_ranges = {KeyRange(-(2**63), 2**63 - 1)}
    while split_ranges:
        ranges = (ranges - split_ranges).union(
            _subdivide_ranges(df, sorted(split_ranges), summary_bits)
        )
        histogram = RangeHistogram(ranges)
        capacity = histogram.smallest_capacity(num_shards)
        split_ranges = histogram.fill(capacity, num_shards)
    return histogram, capacity


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    carry: Sequence[Column | str] = (),
    summary_bits: int = SUMMARY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``size``, the ``carry`` columns, ``shard`` and ``slot`` per document.

    Documents are ordered by the integer ``key`` and then by id. Documents with the same key stay
    in one shard, and the maximum total ``size`` per shard is minimised. ``slot`` is the zero-based
    row number within a shard; numbering is distributed across tasks even for a heavily skewed key.

    Null keys sort first, and null or negative sizes are treated as 0. Null and duplicate ids get
    slots as usual. With fewer distinct keys than shards, the trailing shards are empty. Other
    columns are ignored; empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    keyed_docs = materialize(
        docs.select(
            coalesce(key.cast("long"), lit(-(2**63))).alias("key"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            monotonically_increasing_id().alias("row_no"),
            struct("doc_id", *carry).alias("document"),
        )
    )
    histogram, capacity = _find_min_capacity(keyed_docs, num_shards, summary_bits)
    row_offsets = list(accumulate((r.rows for r in histogram.stretches), initial=0))
    shard_starts = [
        row_offsets[boundary] for boundary in histogram.cuts(capacity, num_shards)
    ]

    numbered_docs = number_rows(
        keyed_docs, ["key", "document.doc_id", "row_no"], "position", after=-1
    )
    doc_columns = (
        col("document")[name].alias(name)
        for name in keyed_docs.select("document.*").columns
    )
    return numbered_docs.withColumn(
        "shard", _bucketize("position", shard_starts)
    ).select(
        next(doc_columns),
        "size",
        *doc_columns,
        "shard",
        (col("position") - _long_array_literal([0, *shard_starts])[col("shard")]).alias(
            "slot"
        ),
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
