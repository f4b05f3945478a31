"""Gapless id assignment without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from matchmart.scratch import materialize_with_metrics

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition id above.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids from ``after + 1``, sorted by ``order``, which must be a unique key.

    Rows are range-partitioned, then sorted and numbered within each partition. They are
    materialized before the partitions are counted, so the ids are stable across task retries.
    """
    partitioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", ROW_BITS).cast("int")
    indexed, metrics = materialize_with_metrics(
        partitioned, last_range=F.max(partition_id)
    )

    last_partition = metrics["last_range"] or 0
    sizes = (
        dict(indexed.groupBy(partition_id).count().collect()) if last_partition else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(last_partition)), initial=after + 1
    )
    first_id = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_id = first_id + col("_place") % (1 << ROW_BITS)
    return indexed.select(row_id.alias(output_col), *df.columns)
