"""Model maintenance: incremental updates and compaction without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchmart.operators.rows import union_all
from matchmart.plans.end_to_end import REPORTS_FOLDER
from matchmart.plans.merge import merge_export
from matchmart.reports.book import publish_reports
from matchmart.schema import FEED_SCHEMA, MATCHES
from matchmart.sources.store import (
    open_model_tables,
    open_model,
    get_or_create_working_tables,
)
from matchmart.sources.tables import read_raw
from matchmart.streaming.corrections import applied_versions, start_corrections
from matchmart.streaming.feed_health import hours_table
from matchmart.streaming.runner import MAX_BATCH_BYTES, read_parquet_stream
from matchmart.streaming.team_totals import counted_versions, totals_table
from matchmart.views import denormalize_scores

_STREAM_TABLES = (applied_versions, counted_versions, totals_table, hours_table)


def compact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact pending changes from upserts and streams into the tables in ``folder``.

    Table contents are unchanged. Reads get cheaper, and corrections become visible to plain
    Parquet readers. Run this only while no stream is writing to the folder.
    """
    tables = [open_model_tables(spark, folder)[MATCHES]]
    tables += [open_table(spark, folder) for open_table in _STREAM_TABLES]
    compaction_stats = union_all(
        spark.range(1)
        .select(lit(table.path), lit(table.compact()))
        .toDF("path", "changes")
        for table in tables
    )
    return compaction_stats.filter("changes > 0")


def maintain_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    inbox: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the ``inbox`` feed into the model, merge the export, compact, and publish reports.

    Runs against a copy of the model in ``output_dir``, or in place if that is the model's own
    folder. Every step is incremental, so the job is safe to rerun after an interruption.
    """
    tables = get_or_create_working_tables(open_model(spark, data_dir), output_dir)
    feed = read_parquet_stream(spark, inbox, FEED_SCHEMA, max_batch_bytes)
    start_corrections(feed, output_dir, {"availableNow": True}).awaitTermination()
    merge_export(read_raw(spark, data_dir), tables)
    compact_tables(spark, output_dir)
    model = open_model(spark, output_dir)
    publish_reports(model, f"{output_dir}/{REPORTS_FOLDER}")
    return denormalize_scores(model)
