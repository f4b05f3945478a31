"""Read and write Parquet tables, each stored at ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from matchmart.schema import FEED_SCHEMA, NAME_PAIRS_SCHEMA, RAW_SCHEMA, Table
from matchmart.session import get_compression_codec
from matchmart.sources import files

RAW_TABLE = "raw_matches"
FEED_TABLE = "match_feed"
NAME_PAIRS_TABLE = "team_name_pairs"


class LayoutError(RuntimeError):
    """Raised when a write would add files at a partitioned table's root, which Spark ignores."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def _cast_to_field(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the declared columns, in schema order."""
    df = spark.read.schema(schema).parquet(path)
    # Spark puts partition columns last and includes them even if they aren't in the schema.
    return df if df.columns == schema.names else df.select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist."""
    if files.exists(spark, path):
        return read_table(spark, path, schema)
    return (
        spark.range(0)
        .selectExpr(*(_cast_to_field("NULL", field) for field in schema))
        .limit(0)
    )


def read_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the raw export, which has string columns and a ``row_no`` for the source order."""
    return read_table(spark, table_path(base_dir, RAW_TABLE), RAW_SCHEMA)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the feed of typed but unvalidated match records, one row per message delivery."""
    return read_table(spark, table_path(base_dir, FEED_TABLE), FEED_SCHEMA)


def read_name_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the pairs of names confirmed to be aliases of the same team."""
    return read_table(spark, table_path(base_dir, NAME_PAIRS_TABLE), NAME_PAIRS_SCHEMA)


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast columns by name to match the table schema, followed by ``extra_columns``.

    Missing columns are filled with the table's default, or null if there is none.
    """
    exprs = {**table.defaults, **{name: name for name in df.columns}}
    columns = (
        _cast_to_field(exprs.get(field.name, "NULL"), field) for field in table.fields
    )
    return df.selectExpr(*columns, *extra_columns)


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table with ``df`` and return the written table."""
    # Each task writes its own files per partition directory, so large partitions need no shuffle.
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, compression=get_compression_codec(df.sparkSession))
    return read_table(df.sparkSession, path, df.schema)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to an unpartitioned table and return the full table."""
    if files.count_glob_matches(df.sparkSession, path, "*=*"):
        raise LayoutError(
            f"{path} is partitioned, so Spark would not see files added at its top."
        )
    df.write.mode("append").parquet(
        path, compression=get_compression_codec(df.sparkSession)
    )
    return read_table(df.sparkSession, path, df.schema)


def get_or_create_working_copy(df: DataFrame, path: str) -> DataFrame:
    """Return the table at ``path``, initializing it from ``df`` if it doesn't exist.

    An existing table is only overwritten if it was left by an interrupted copy.
    """
    spark = df.sparkSession
    marker_path = f"{path}.copy"
    if files.exists(spark, path) and files.read_text(spark, marker_path) in (
        None,
        "finished",
    ):
        return read_table(spark, path, df.schema)
    files.write_text(spark, marker_path, "started")
    working_copy = replace_table(df, path)
    files.write_text(spark, marker_path, "finished")
    return working_copy
