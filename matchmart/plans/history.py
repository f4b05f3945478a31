"""Match version history with validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from matchmart.operators.bloom import prefilter_by_keys, anti_join_keys
from matchmart.operators.keys import number_rows
from matchmart.operators.lookup import join_lookup
from matchmart.schema import MATCHES
from matchmart.scratch import materialize, scratch_dir
from matchmart.sources.store import open_model
from matchmart.sources.tables import read_feed, replace_table, table_path

HISTORY_TABLE = "match_history"
_VERSION_METADATA_COLUMNS = [
    "version_no",
    "message_id",
    "valid_from",
    "valid_to",
    "is_current",
]


def _with_neighbour(df: DataFrame, offset: int, value: Column) -> DataFrame:
    """Add a ``neighbour`` column with ``value`` from the row at ``offset``, like lead or lag."""
    neighbours = df.select(
        (col("place") - offset).alias("place"), value.alias("neighbour")
    )
    return df.join(neighbours, "place", "left")


def build_version_history(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each match's history: the stored row, then complete feed messages by send time.

    Consecutive duplicate versions are dropped. The stored version has a null ``message_id`` and
    ``valid_from``, and the current version has a null ``valid_to``.

    Adjacent versions are found by self-joining on a global row number, so a match with many
    messages is spread across tasks without skew. Matches without messages are not shuffled.
    """
    messages = feed.dropna(subset=MATCHES.required_columns).select(
        *MATCHES.columns, "message_id", col("sent_at").alias("valid_from")
    )
    feed_ids = materialize(messages.select("match_id").distinct())
    stored_versions = prefilter_by_keys(matches, feed_ids, ["match_id"]).join(
        feed_ids, "match_id", "left_semi"
    )
    # Nulls sort first, so the stored row precedes even messages with a null send time.
    sort_columns = ["match_id", "valid_from", "message_id"]
    versions = messages.distinct().unionByName(
        stored_versions, allowMissingColumns=True
    )
    row_struct = struct(*MATCHES.columns)
    with_previous = _with_neighbour(
        number_rows(versions, sort_columns, "place"), -1, row_struct
    )
    changes = with_previous.filter(~row_struct.eqNullSafe(col("neighbour"))).select(
        *versions.columns
    )

    changes = number_rows(changes, sort_columns, "place")
    first_positions = changes.groupBy("match_id").agg(
        F.min("place").alias("first_place")
    )
    version_numbers = join_lookup(
        changes.select("match_id", "place"), first_positions, "match_id"
    ).selectExpr("place", "place - first_place + 1 AS version_no")
    is_superseded = col("neighbour.match_id").eqNullSafe(col("match_id"))
    periods = (
        _with_neighbour(changes, 1, struct("match_id", "valid_from"))
        .join(version_numbers, "place")
        .withColumn("valid_to", when(is_superseded, col("neighbour.valid_from")))
        .withColumn("is_current", ~is_superseded)
    )
    initial_metadata = {"version_no": lit(1), "is_current": lit(True)}
    unchanged = anti_join_keys(matches, feed_ids, ["match_id"]).withColumns(
        initial_metadata
    )
    history = periods.unionByName(unchanged, allowMissingColumns=True)
    return history.select("match_id", *_VERSION_METADATA_COLUMNS, *MATCHES.columns[1:])


def matches_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the match table as of ``timestamp``. A null ``valid_from`` means no lower bound."""
    has_started = coalesce(col("valid_from") <= timestamp, lit(True))
    not_expired = col("is_current") | (col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select(*MATCHES.columns)


def match_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every match in the model and the feed, with its validity period."""
    history = build_version_history(
        open_model(spark, data_dir).matches, read_feed(spark, data_dir)
    )
    folder = output_dir or scratch_dir(spark, "history")
    return replace_table(history, table_path(folder, HISTORY_TABLE))
