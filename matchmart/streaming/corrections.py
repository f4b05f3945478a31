"""Apply a stream of match results and corrections to a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchmart.load import feed as rules
from matchmart.schema import FEED_SCHEMA, MATCHES, TEXT, required_field
from matchmart.scratch import materialize
from matchmart.sources.store import open_model_tables, read_model
from matchmart.sources.tables import table_path
from matchmart.sources.upsert import KeyedTable
from matchmart.streaming.runner import BatchTable, Trigger, start_batches
from matchmart.streaming.versions import get_newer_versions, open_version_table


def applied_versions(spark: SparkSession, model_dir: str) -> KeyedTable:
    return open_version_table(spark, table_path(model_dir, "applied_versions"))


def rejected_corrections(spark: SparkSession, model_dir: str) -> BatchTable:
    schema = StructType([*FEED_SCHEMA, required_field("reason", TEXT)])
    return BatchTable(spark, table_path(model_dir, "rejected_corrections"), schema)


def start_corrections(
    feed: DataFrame, model_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Upsert the latest valid version of each match in the feed and quarantine invalid messages.

    Any valid message overwrites a match that was loaded into the model from another source.
    """
    spark = feed.sparkSession
    tables = open_model_tables(spark, model_dir)
    rejected_table = rejected_corrections(spark, model_dir)
    match_table = tables[MATCHES].for_writing()
    version_table = applied_versions(spark, model_dir).for_writing()

    def apply_batch(messages: DataFrame, batch_id: int) -> None:
        validated = materialize(
            rules.with_invalid_reason(materialize(messages), read_model(tables))
        )
        rejected_table.write(rules.filter_rejected(validated), batch_id)
        changes = get_newer_versions(rules.filter_accepted(validated), version_table)
        # Update the version table last so that a retried batch computes the same changes.
        match_table.upsert(changes)
        version_table.upsert(changes)

    return start_batches(feed, apply_batch, model_dir, "corrections", trigger)
