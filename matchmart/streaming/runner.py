"""Shared streaming utilities: file sources, query startup and batch-partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from matchmart.schema import LONG, required_field
from matchmart.scratch import scratch_scope
from matchmart.session import CODEC_SETTING, default_settings, get_compression_codec
from matchmart.sources import files
from matchmart.sources.tables import LayoutError, read_or_empty, replace_table
from matchmart.sources.upsert import KeyedTable

CHECKPOINT_FOLDER = "_checkpoints"
# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30
# By default Spark ignores files over a week older than the newest, which would skip backfills.
MAX_FILE_AGE = "365000d"

# Keyword arguments for DataStreamWriter.trigger, such as {"availableNow": True}.
Trigger = dict[str, object]


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories, regardless of file age."""
    reader = create_file_stream_reader(spark, max_batch_bytes).schema(schema)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    trigger: Trigger | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its ID.

    Scratch tables are cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark), default_settings(
            spark, {CODEC_SETTING: get_compression_codec(spark)}
        ):
            batch_handler(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/{CHECKPOINT_FOLDER}/{name}")
        .foreachBatch(process_batch)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def upsert_idempotently(
    table: KeyedTable,
    updates: DataFrame,
    update_exprs: Mapping[str, Column],
    batch_id: int,
) -> None:
    """Upsert the result of evaluating ``update_exprs`` on each update joined to its current row.

    Each row stores the ID of the batch that last changed it, so a retry skips rows already updated.
    """
    table = table.with_columns(required_field("batch_id", LONG))
    table.upsert(
        updates.join(table.rows_near(updates), list(table.key), "left")
        .filter(~col("batch_id").eqNullSafe(batch_id))
        .withColumns({**update_exprs, "batch_id": lit(batch_id).cast(LONG)})
    )


@dataclass(frozen=True, eq=False)
class BatchTable:
    """A table partitioned by ``batch_id``. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        if files.count_glob_matches(self.spark, self.path, "*.parquet"):
            raise LayoutError(
                f"A folder per batch would hide the files that {self.path} has."
            )
        return f"{self.path}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and return the written rows."""
        return replace_table(df.select(*self.schema.names), self.folder(batch_id))

    def read(self) -> DataFrame:
        """Return all rows, including the ``batch_id`` partition column."""
        schema = StructType([*self.schema, required_field("batch_id", LONG)])
        return read_or_empty(self.spark, self.path, schema)

    def read_before(self, batch_id: int) -> DataFrame:
        """Return rows from earlier batches, so a retry sees the same data as the first attempt."""
        return self.read().filter(col("batch_id") < batch_id)
