"""Unique, not-null and foreign key checks, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Keys with a null are ignored."""
    key_counts = df.dropna(subset=list(key)).groupBy(*key).count()
    return key_counts.filter("count > 1").withColumnRenamed("count", "copies")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` per column, in a single scan."""
    null_counts = (f"count_if(`{column}` IS NULL) AS `{column}`" for column in columns)
    return (
        df.selectExpr("count(*) AS row_count", *null_counts)
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select("column_name", "row_count", "null_count")
    )


def find_orphan_keys(
    child: DataFrame, foreign_keys: Sequence[str], parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``column_name``, ``missing_id`` and ``row_count`` for non-null ids not in ``parent``.

    Ids are aggregated before the join, so a hot id contributes only one row per column.
    """
    return (
        child.unpivot([], list(foreign_keys), "column_name", "missing_id")
        .dropna()
        .groupBy("column_name", "missing_id")
        .agg(count("*").alias("row_count"))
        .join(parent.select(parent_key).toDF("missing_id"), "missing_id", "left_anti")
        .select("column_name", "missing_id", "row_count")
    )
