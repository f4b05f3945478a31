"""Feed health metrics, aggregated hourly by event time (``sent_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchmart.load.feed import with_missing_reason
from matchmart.schema import INSTANT, LONG, required_field
from matchmart.scratch import materialize
from matchmart.session import default_settings
from matchmart.sources.tables import table_path
from matchmart.sources.upsert import KeyedTable
from matchmart.streaming.runner import Trigger, start_batches, upsert_idempotently

LATE_AFTER_MICROS = 3600 * 10**6
# The query keeps state for every message ID, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MESSAGE_COUNTS = ["messages", "incomplete_messages", "late_messages"]


def hours_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    count_fields = (
        required_field(name, LONG) for name in ("deliveries", *_MESSAGE_COUNTS)
    )
    schema = StructType([required_field("hour_start", INSTANT), *count_fields])
    return KeyedTable(
        spark, table_path(output_dir, "feed_health"), schema, ["hour_start"]
    )


def _count_deliveries(feed: DataFrame) -> DataFrame:
    """Return running delivery counts per message, plus hourly totals with a null ``message_id``.

    Uses an aggregation instead of ``dropDuplicates`` so that bursts of duplicates are combined
    before the shuffle. ``is_new`` is true when all of a message's deliveries arrived in one batch.
    This is detected with ``current_timestamp()``, which in a streaming query is the batch timestamp
    and is stable across retries.
    """
    delay_micros = unix_micros("received_at") - unix_micros("sent_at")
    group_columns = ["hour_start", "message_id", "incomplete", "late"]
    return (
        with_missing_reason(feed.filter(isnotnull("sent_at")))
        .select(
            window("sent_at", "1 hour")["start"].alias("hour_start"),
            "message_id",
            isnotnull("reason").alias("incomplete"),
            (delay_micros > LATE_AFTER_MICROS).alias("late"),
            current_timestamp().alias("batch_time"),
        )
        .groupingSets([group_columns, ["hour_start"]], *group_columns)
        .agg(
            count("*").alias("so_far"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def _compute_hourly_updates(changed_counts: DataFrame) -> DataFrame:
    """Return the running delivery total and new message counts for each hour in the batch."""
    is_hourly_total = isnull("message_id")
    is_new = ~is_hourly_total & col("is_new")
    count_conditions = zip(
        _MESSAGE_COUNTS, (is_new, is_new & col("incomplete"), is_new & col("late"))
    )
    return changed_counts.groupBy("hour_start").agg(
        F.max(when(is_hourly_total, col("so_far"))).alias("so_far"),
        *(
            count_if(condition).alias(f"new_{name}")
            for name, condition in count_conditions
        ),
    )


def start_feed_health(
    feed: DataFrame, output_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Maintain counts of deliveries and of distinct, incomplete and late messages per UTC hour.

    There is deliberately no watermark, so late messages are always counted and duplicates are
    always detected. The state store therefore keeps one small entry per message.
    """
    spark = feed.sparkSession
    metrics_table = hours_table(spark, output_dir).for_writing()
    update_exprs = {
        name: zeroifnull(name) + col(f"new_{name}") for name in _MESSAGE_COUNTS
    }
    update_exprs["deliveries"] = col("so_far")

    def upsert_hourly_metrics(changed_counts: DataFrame, batch_id: int) -> None:
        upsert_idempotently(
            metrics_table,
            materialize(_compute_hourly_updates(changed_counts)),
            update_exprs,
            batch_id,
        )

    with default_settings(spark, ROCKSDB_STATE_STORE_CONF):
        counts = _count_deliveries(feed)
        return start_batches(
            counts, upsert_hourly_metrics, output_dir, "feed_health", trigger, "update"
        )


def read_feed_health(spark: SparkSession, output_dir: str) -> DataFrame:
    return hours_table(spark, output_dir).read()
