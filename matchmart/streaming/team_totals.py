"""Running totals per team and edition, with support for out-of-order corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchmart.schema import LONG, required_field
from matchmart.scratch import materialize
from matchmart.sources.tables import table_path
from matchmart.sources.upsert import KeyedTable
from matchmart.streaming.runner import Trigger, start_batches, upsert_idempotently
from matchmart.streaming.versions import get_newer_versions, open_version_table
from matchmart.views import appearances, exclude_self_matches

_KEY = ["edition_id", "team_id"]
_MEASURES = ["match_count", "wins", "goals_for", "goals_against"]
_TRACKED_COLUMNS = [
    "edition_id",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
]


def totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = StructType([required_field(name, LONG) for name in (*_KEY, *_MEASURES)])
    return KeyedTable(spark, table_path(output_dir, "team_totals"), schema, _KEY)


def counted_versions(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table that tracks which version of each match is included in the totals."""
    return open_version_table(
        spark, table_path(output_dir, "counted_versions"), _TRACKED_COLUMNS
    )


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Compute deltas to the totals by adding new versions and subtracting superseded ones."""
    sign = col("sign")
    signed_versions = stack(lit(2), lit(1), "version", lit(-1), "replaced").alias(
        "sign", "match"
    )
    return (
        appearances(
            exclude_self_matches(
                changes.select(signed_versions).select("sign", "match.*")
            )
        )
        .groupBy(*_KEY)
        .agg(
            F.sum(sign).alias("more_match_count"),
            F.sum(sign * col("won").cast("int")).alias("more_wins"),
            F.sum(sign * col("goals_for")).alias("more_goals_for"),
            F.sum(sign * col("goals_against")).alias("more_goals_against"),
        )
    )


def start_team_totals(
    feed: DataFrame, output_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Maintain totals over the latest complete version of each match in a feed.

    Each batch applies only deltas. It retracts a corrected match's previous contribution, even if
    the teams changed, and never recomputes matches that are not in the batch.
    """
    spark = feed.sparkSession
    totals = totals_table(spark, output_dir).for_writing()
    version_table = counted_versions(spark, output_dir).for_writing()
    update_exprs = {name: zeroifnull(name) + col(f"more_{name}") for name in _MEASURES}

    def update_totals(messages: DataFrame, batch_id: int) -> None:
        changes = get_newer_versions(messages, version_table)
        # Update the version table last so that a retried batch computes the same changes.
        upsert_idempotently(
            totals, materialize(_compute_deltas(changes)), update_exprs, batch_id
        )
        version_table.upsert(changes)

    return start_batches(feed, update_totals, output_dir, "team_totals", trigger)


def read_team_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current totals, excluding teams whose matches have all been retracted."""
    return totals_table(spark, output_dir).read().filter(col("match_count") > 0)
