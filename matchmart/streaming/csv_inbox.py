"""Ingest CSV exports as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from matchmart.functions.text import is_filled
from matchmart.sources.csv_import import (
    MALFORMED_SCHEMA,
    MALFORMED_TABLE,
    RECORD_SCHEMA,
    import_lines,
    read_lines,
)
from matchmart.sources.tables import RAW_TABLE, table_path
from matchmart.streaming.runner import (
    BatchTable,
    Trigger,
    create_file_stream_reader,
    start_batches,
)

# Each batch gets its own range of row numbers, so ``row_no`` follows arrival order.
ROWS_PER_BATCH = 2**40


def _open_output_tables(
    spark: SparkSession, output_dir: str
) -> tuple[BatchTable, BatchTable]:
    return (
        BatchTable(spark, table_path(output_dir, RAW_TABLE), RECORD_SCHEMA),
        BatchTable(spark, table_path(output_dir, MALFORMED_TABLE), MALFORMED_SCHEMA),
    )


def start_csv_import(
    spark: SparkSession, inbox: str, output_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Append each file in ``inbox`` to the raw table exactly once, quarantining malformed lines."""
    raw_table, malformed_table = _open_output_tables(spark, output_dir)

    def import_batch(lines: DataFrame, batch_id: int) -> None:
        batch_dirs = raw_table.folder(batch_id), malformed_table.folder(batch_id)
        import_lines(lines, *batch_dirs, after_row_no=batch_id * ROWS_PER_BATCH)

    lines = read_lines(create_file_stream_reader(spark), inbox)
    return start_batches(lines, import_batch, output_dir, "csv_import", trigger)


def count_rows_by_file(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count malformed lines, imported rows and rows with a match ID and year per source file."""
    raw_table, malformed_table = _open_output_tables(spark, output_dir)
    has_keys = is_filled("match_id") & is_filled("edition_year")
    return (
        raw_table.read()
        .select("source_file", lit(True).alias("imported"), has_keys.alias("keyed"))
        .union(malformed_table.read().select("source_file", lit(False), lit(False)))
        .groupBy("source_file")
        .agg(
            count_if(~col("imported")).alias("malformed_lines"),
            count_if("imported").alias("imported_rows"),
            count_if("keyed").alias("keyed_rows"),
        )
    )
