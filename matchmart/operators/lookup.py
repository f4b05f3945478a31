"""Skew-resistant lookup joins, for data where a single key may hold a large share of the rows.

A lookup table within the session's broadcast threshold uses a plain join, which Spark broadcasts.
A larger table needs a shuffle, which would send all rows of a hot key to one task. In that case
hot keys are detected first, their rows are salted, and only their lookup rows are replicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from matchmart.scratch import materialize
from matchmart.session import get_broadcast_threshold, get_shuffle_partitions

SALT, PIECE = "_salt", "_piece"
# The hot key threshold and target salt bucket size, as fractions of an average shuffle partition.
HOT_SIZE, PIECE_SIZE = 1 / 4, 1 / 32
# Keys are counted in this many hash buckets per shuffle partition, regardless of cardinality.
BUCKETS_PER_PARTITION = 256


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, times: int = 1) -> bool:
    return estimated_bytes(rows) * times <= get_broadcast_threshold(rows.sparkSession)


@dataclass(frozen=True)
class Lookup:
    """A lookup table to join. Join key names and types must match on both sides.

    Every broadcast passes through the driver. A job that joins the table repeatedly should set
    ``uses`` to the number of joins, so that the broadcast threshold is split between them.
    """

    table: DataFrame
    on: str | Sequence[str]
    how: str = "inner"
    uses: int = field(default=1, kw_only=True)

    @property
    def key(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)

    def small_table(self) -> DataFrame | None:
        """Return the table if it is small enough to broadcast, otherwise ``None``."""
        return self.table if fits_broadcast(self.table, self.uses) else None

    def join_to(self, rows: DataFrame) -> DataFrame:
        """Join the table to ``rows`` without skew handling."""
        # Spark applies the threshold per join, and would broadcast the table every time.
        over_budget = self.uses > 1 and self.small_table() is None
        return rows.join(
            self.table.hint("merge") if over_budget else self.table, self.key, self.how
        )


@dataclass(frozen=True)
class TinyLookup(Lookup):
    """A lookup table that stays tiny as the data grows, such as a list of years.

    If it fits in ``max_bytes``, it is broadcast regardless of the session's broadcast threshold.
    """

    max_bytes: int = 2**20

    def small_table(self) -> DataFrame | None:
        if estimated_bytes(self.table) <= self.max_bytes:
            return broadcast(self.table)
        return super().small_table()


@dataclass(frozen=True)
class LargeLookup(Lookup):
    """A lookup table with too many rows to broadcast, regardless of its size on disk."""

    def small_table(self) -> DataFrame | None:
        return None

    def join_to(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.table.hint("merge"), self.key, self.how)


def add_salt(rows: DataFrame) -> DataFrame:
    """Add a salt column that is deterministic across task retries.

    The salt hashes the first two columns, where tables keep their ids, with the partition id, so
    even exact duplicates get different salts in different partitions.
    """
    return rows.withColumn(SALT, xxhash64(spark_partition_id(), *rows.columns[:2]))


def _bucket(key: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(num_buckets))


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, shared by other keys in its hash bucket."""

    key: list[str]
    pieces: dict[int, int]
    buckets: int

    def is_hot(self) -> Column:
        return _bucket(self.key, self.buckets).isin(list(self.pieces))

    def deal(self, salted: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return self._with_piece(salted, pmod(SALT, "_pieces").cast("int"))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_piece(table, explode(sequence(lit(0), col("_pieces") - 1)))

    def _with_piece(self, rows: DataFrame, salt_bucket: Column) -> DataFrame:
        columns = {
            "_hash": pa.array(self.pieces.keys(), pa.int64()),
            "_pieces": pa.array(self.pieces.values(), pa.int32()),
        }
        # Safe to broadcast: fewer than 1 / HOT_SIZE values per shuffle partition can be hot.
        hot_buckets = broadcast(rows.sparkSession.createDataFrame(pa.table(columns)))
        return (
            rows.join(
                hot_buckets, _bucket(self.key, self.buckets) == col("_hash"), "left"
            )
            .fillna({"_pieces": 1})
            .withColumn(PIECE, salt_bucket)
            .drop(*columns)
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[list[str]]) -> list[HotKeys]:
    """Detect the hot values of several keys in one pass."""
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    # The trailing constant puts all rows in one group, so the maximum count is the total row count.
    hashes = array(*(_bucket(key, num_buckets) for key in keys), lit(0))
    exploded = rows.select(posexplode(hashes).alias("key_no", "hash"))
    counts = exploded.groupBy("key_no", "hash").count()
    total = counts.agg(F.max("count")).scalar()
    size = col("count") / total * get_shuffle_partitions(rows.sparkSession)
    hot_buckets = (
        counts.filter(size > HOT_SIZE)
        .withColumn("pieces", ceil(size / PIECE_SIZE))
        .collect()
    )
    return [
        HotKeys(
            key,
            {row.hash: row.pieces for row in hot_buckets if row.key_no == i},
            num_buckets,
        )
        for i, key in enumerate(keys)
    ]


def _join_lookup(rows: DataFrame, item: Lookup) -> DataFrame:
    return item.join_to(rows)


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    *,
    costly: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join several lookup tables to ``rows``, which must contain all the join keys.

    Hot key detection scans ``rows`` a second time. Set ``costly`` if they come from a shuffle, to
    materialize them instead of computing them twice. Alternatively, pass a cheaper DataFrame with
    a similar key distribution as ``like``, to be scanned instead.
    """
    candidates = [(item, item.small_table()) for item in lookups]
    small = [
        replace(item, table=table) for item, table in candidates if table is not None
    ]
    large = [item for item, table in candidates if table is None]
    if large and costly:
        rows = materialize(rows)
    if not large or fits_broadcast(rows):
        return reduce(_join_lookup, small + large, rows)

    all_hot_keys = find_hot_keys(
        rows if like is None else like, [item.key for item in large]
    )
    rows = reduce(_join_lookup, small, add_salt(rows))
    for item, hot_keys in zip(large, all_hot_keys):
        if hot_keys.pieces:
            rows = hot_keys.deal(rows)
            item = replace(item, table=hot_keys.copy(item.table), on=[*item.key, PIECE])
        rows = _join_lookup(rows, item)
    return rows.drop(SALT, PIECE)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Run ``rows.join(table, on, how)`` with skew handling, for inner, left, semi or anti joins."""
    return join_lookups(rows, [Lookup(table, on, how)], costly=costly)
