"""Exact profiling of a flat string table, used to inform its normalisation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from matchmart.functions.text import blank_to_null
from matchmart.operators.lookup import join_lookup
from matchmart.scratch import materialize


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _values_to_df(
    spark: SparkSession, values: Sequence[int], column_name: str
) -> DataFrame:
    """Return one row per value. Union it in before aggregating to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing, padded and distinct counts and the mode of each string column.

    Value counts for all columns are computed in one scan. All other metrics derive from them.
    """
    text = col("text")
    value = col("value")
    size = col("size")
    value_counts = (
        df.select(posexplode(array(*columns)).alias("column_no", "text"))
        .groupBy("column_no", trim(text).alias("value"))
        .agg(
            count("*").alias("size"),
            count_if(text != trim(text)).alias("padded"),
            F.max(length(text)).alias("longest"),
        )
    )
    all_columns = _values_to_df(df.sparkSession, range(len(columns)), "column_no")
    is_populated = value != ""
    most_frequent = F.min(when(is_populated, struct((-size).alias("rarity"), value)))
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(get(lit(list(columns)), "column_no").alias("column_name"))
        .agg(
            _sum_or_zero(when(value.isNull(), size)).alias("null_count"),
            _sum_or_zero(when(value == "", size)).alias("blank_count"),
            _sum_or_zero(when(is_populated, size)).alias("filled_count"),
            _sum_or_zero(when(is_populated, col("padded"))).alias("padded_count"),
            count_if(is_populated).alias("distinct_count"),
            F.max("longest").cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def _count_repeated_value_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``from_no``, ``to_no``, ``value`` and ``size`` for value pairs in multiple rows.

    Counts are symmetric, so each column pair is aggregated once and emitted in both directions.
    """
    positions = {name: index for index, name in enumerate(df.columns)}
    stack_args = ", ".join(
        f"{positions[a]}, {positions[b]}, `{a}`, `{b}`" for a, b in pairs
    )
    return (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (a_no, b_no, a, b)")
        .dropna()
        .groupBy("a_no", "b_no", "a", "b")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
        .selectExpr(
            "stack(2, a_no, b_no, a, b_no, a_no, b) AS (from_no, to_no, value)", "size"
        )
    )


def measure_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how closely each ordered pair of columns satisfies a functional dependency.

    ``rows_against`` is the minimum number of rows to remove so that each value of the first column
    maps to a single value of the second. Rows where either column is blank are ignored.

    Each value retains at least one row, and more only if the same value pair repeats. List the
    highest-cardinality column first, so that its many unique values skip pair counting.
    """
    cleaned = df.select(*(blank_to_null(name).alias(name) for name in columns))
    indices, (key_column, *other_columns) = range(len(columns)), columns

    # For each value, count the non-null entries of every column in the rows containing it.
    non_null_flags = [
        isnotnull(name).alias(f"with_{i}") for i, name in enumerate(columns)
    ]
    value_counts = materialize(
        cleaned.select(
            posexplode(array(*columns)).alias("from_no", "value"), *non_null_flags
        )
        .filter(isnotnull("value"))
        .groupBy("from_no", "value")
        .agg(*(count_if(f"with_{i}").alias(f"with_{i}") for i in indices))
    )

    duplicate_keys = value_counts.filter("from_no = 0 AND with_0 > 1").select(
        col("value").alias(key_column)
    )
    keyed_rows = cleaned.dropna(subset=key_column)
    duplicate_key_rows = join_lookup(
        keyed_rows, materialize(duplicate_keys), key_column, "left_semi"
    ).select(*columns)
    pair_counts = _count_repeated_value_pairs(
        duplicate_key_rows, [(key_column, other) for other in other_columns]
    )
    if len(other_columns) > 1:
        pair_counts = pair_counts.union(
            _count_repeated_value_pairs(cleaned, list(combinations(other_columns, 2)))
        )
    max_count_exprs = [F.max(when(col("to_no") == i, col("size"))) for i in indices]
    max_counts = pair_counts.groupBy("from_no", "value").agg(
        array(*max_count_exprs).alias("kept")
    )

    size = col("size")
    violations = col("size") - coalesce(get("kept", "to_no"), lit(1))
    sizes = posexplode(array(*(f"with_{i}" for i in indices))).alias("to_no", "size")
    column_names = lit(list(columns))
    return (
        value_counts.join(max_counts, ["from_no", "value"], "left")
        .unionByName(
            _values_to_df(df.sparkSession, indices, "from_no"), allowMissingColumns=True
        )
        .select("from_no", "kept", sizes)
        .filter(col("from_no") != col("to_no"))
        .groupBy("from_no", "to_no")
        .agg(
            get(column_names, "from_no").alias("from_column"),
            get(column_names, "to_no").alias("to_column"),
            _sum_or_zero(size).alias("row_count"),
            count_if(size > 0).alias("value_count"),
            count_if(violations > 0).alias("ambiguous_values"),
            _sum_or_zero(when(violations > 0, violations)).alias("rows_against"),
        )
        .drop("from_no", "to_no")
    )
