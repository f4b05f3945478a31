"""Deduplication, union and top-k operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchmart.operators.bloom import prefilter_by_keys
from matchmart.operators.keys import ROW_BITS
from matchmart.operators.lookup import estimated_bytes
from matchmart.scratch import materialize_with_metrics

# The number of extra top-k candidates to keep beyond the requested limit.
TOP_K_BUFFER_ROWS = 1000
MERGE_GROUPS = 512
# The scan size above which a single task should no longer merge every partition's top-k rows.
TWO_LEVEL_MERGE_THRESHOLD_BYTES = MERGE_GROUPS * 128 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_merge_group(rows: DataFrame) -> DataFrame:
    """Add a ``merge_group`` column shared by all rows of a partition.

    A large scan has hundreds of thousands of tasks. Merging their sketches or top-k candidates by
    group first prevents a single task from receiving them all.
    """
    return rows.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``.

    Spark applies a ``row_number() = 1`` filter before the shuffle as well as after it, so even a
    hot key shuffles at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def get_rows_to_insert(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the first incoming row for each new key, as in ``ON CONFLICT DO NOTHING``."""
    existing = prefilter_by_keys(existing.select(*key), incoming, key)
    return first_per_key(incoming, key, order).join(existing, list(key), "left_anti")


def top_k(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows. Each task keeps its local top k, avoiding a global sort."""
    return rows.orderBy(*order).limit(limit)


def top_k_in_two_levels(
    rows: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the same rows as :func:`top_k`, merging per-partition results in groups first."""
    partition_rank = monotonically_increasing_id() % (1 << ROW_BITS)
    group_rank = (
        F.row_number().over(Window.partitionBy("merge_group").orderBy(*order)) - 1
    )
    candidates = with_merge_group(rows.sortWithinPartitions(*order))
    for rank in (partition_rank, group_rank):
        candidates = candidates.withColumn("_place", rank).filter(col("_place") < limit)
    return top_k(candidates.select(*rows.columns), order, limit)


def top_k_resolved(
    rows: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Compute ``top_k(resolve(rows))``, where ``resolve`` joins extra columns and may drop rows.

    To avoid joining the whole table for a few rows, the top candidates are resolved first. If fewer
    than ``limit`` remain, this falls back to resolving all rows.
    """
    top_k_fn = (
        top_k_in_two_levels
        if estimated_bytes(rows) > TWO_LEVEL_MERGE_THRESHOLD_BYTES
        else top_k
    )
    candidates = top_k_fn(rows, order, limit + TOP_K_BUFFER_ROWS)
    resolved, metrics = materialize_with_metrics(
        resolve(candidates), survivors=count("*")
    )
    return top_k(
        resolved if metrics["survivors"] >= limit else resolve(rows), order, limit
    )
