"""Running totals and trailing sums over groups too large for one task.

A plain window sends a whole group to one task. These operators split each group into consecutive
ranges of its sort order. Each range is windowed independently, and the contribution of earlier
ranges is computed from one aggregate row per range.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, greatest, lit, sequence

from matchmart.session import get_shuffle_partitions

TRAILING_BLOCK_ROWS = 4096


def with_quantile_buckets(
    df: DataFrame, input_col: str, output_col: str, num_buckets: int | None = None
) -> DataFrame:
    """Add a quantile bucket index that is non-decreasing in the numeric, non-null ``input_col``.

    Buckets have roughly equal row counts; by default there is one per shuffle partition.
    """
    num_buckets = num_buckets or get_shuffle_partitions(df.sparkSession)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    splits = sorted(set(df.approxQuantile(input_col, probabilities, 0.1 / num_buckets)))
    if not splits:
        return df.withColumn(output_col, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=input_col, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    stretch: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    Each group is ordered by the ``stretch`` columns, which define its ranges, and then by
    ``order``. The ``group`` and ``stretch`` columns must not be null. With no preceding row, a sum
    is 0 and a maximum is null.
    """
    sums, maxima = sums or {}, maxima or {}
    exprs = {**sums, **maxima}
    agg_fns = {name: F.sum if name in sums else F.max for name in exprs}
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group).orderBy(*stretch).rowsBetween(*preceding)
    local_window = (
        Window.partitionBy(*group, *stretch).orderBy(*order).rowsBetween(*preceding)
    )

    prefix_aggs = (
        df.groupBy(*group, *stretch)
        .agg(*(agg_fns[name](expr).alias(name) for name, expr in exprs.items()))
        .withColumns({name: agg_fns[name](name).over(group_window) for name in exprs})
    )
    running_sums = {
        name: coalesce(name, lit(0)) + coalesce(F.sum(expr).over(local_window), lit(0))
        for name, expr in sums.items()
    }
    running_maxima = {
        name: greatest(name, F.max(expr).over(local_window))
        for name, expr in maxima.items()
    }
    return df.join(prefix_aggs, [*group, *stretch]).withColumns(
        running_sums | running_maxima
    )


def with_trailing_sums(
    df: DataFrame,
    group: Sequence[str],
    index_col: str,
    window_size: int,
    sums: Mapping[str, Column],
    block_rows: int = TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add sums over up to ``window_size`` preceding rows in each row's group.

    ``index_col`` must number each group's rows from 0 without gaps. Groups are windowed in
    overlapping blocks, each of which includes the last rows of the previous block.
    """
    block_size = max(block_rows, window_size)
    current_block = floor(col(index_col) / block_size)
    end_block = floor((col(index_col) + window_size) / block_size)
    window = (
        Window.partitionBy(*group, "_block")
        .orderBy(index_col)
        .rowsBetween(-window_size, -1)
    )
    trailing_sums = {
        name: coalesce(F.sum(expr).over(window), lit(0)) for name, expr in sums.items()
    }
    return (
        df.withColumn("_block", explode(sequence(current_block, end_block)))
        .withColumns(trailing_sums)
        .filter(col("_block") == current_block)
        .drop("_block")
    )
