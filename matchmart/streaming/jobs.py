"""Job entry points that run the streaming queries against a landing directory.

By default, a job processes the available files and stops. Set ``every`` to a trigger interval, such
as ``"1 minute"``, to keep polling for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.schema import FEED_SCHEMA, RAW_SCHEMA
from matchmart.sources.store import open_model
from matchmart.streaming import (
    corrections,
    csv_inbox,
    feed_health,
    match_inserts,
    match_load,
    team_totals,
)
from matchmart.streaming.runner import Trigger, read_parquet_stream
from matchmart.views import denormalize_scores


def _build_trigger(every: str | None) -> Trigger:
    return {"processingTime": every} if every else {"availableNow": True}


def watch_csv_exports(
    spark: SparkSession, inbox: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Ingest CSV files from ``inbox`` and return row counts per file."""
    csv_inbox.start_csv_import(
        spark, inbox, output_dir, _build_trigger(every)
    ).awaitTermination()
    return csv_inbox.count_rows_by_file(spark, output_dir)


def watch_raw_rows(
    spark: SparkSession, inbox: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally load raw rows from the files in ``inbox`` into a model."""
    raw = read_parquet_stream(spark, inbox, RAW_SCHEMA)
    match_load.start_match_load(
        raw, output_dir, _build_trigger(every)
    ).awaitTermination()
    return match_load.read_loaded_scores(spark, output_dir)


def watch_new_matches(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    *,
    model_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Accept valid matches from a feed that are not already in the model at ``model_dir``."""
    feed = read_parquet_stream(spark, inbox, FEED_SCHEMA)
    model = open_model(spark, model_dir)
    match_inserts.start_match_inserts(
        feed, model, output_dir, _build_trigger(every)
    ).awaitTermination()
    return match_inserts.read_inserted_scores(model, output_dir)


def watch_corrections(
    spark: SparkSession, inbox: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each match in a feed into the model at ``output_dir``."""
    feed = read_parquet_stream(spark, inbox, FEED_SCHEMA)
    corrections.start_corrections(
        feed, output_dir, _build_trigger(every)
    ).awaitTermination()
    return denormalize_scores(open_model(spark, output_dir))


def watch_team_totals(
    spark: SparkSession, inbox: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain running totals per team and edition from a feed, applying its corrections."""
    feed = read_parquet_stream(spark, inbox, FEED_SCHEMA)
    team_totals.start_team_totals(
        feed, output_dir, _build_trigger(every)
    ).awaitTermination()
    return team_totals.read_team_totals(spark, output_dir)


def watch_feed_health(
    spark: SparkSession, inbox: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain hourly metrics on a feed's duplicate, incomplete and late messages."""
    feed = read_parquet_stream(spark, inbox, FEED_SCHEMA)
    feed_health.start_feed_health(
        feed, output_dir, _build_trigger(every)
    ).awaitTermination()
    return feed_health.read_feed_health(spark, output_dir)
