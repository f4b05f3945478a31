"""Insert new matches from a stream of feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchmart.load import feed as rules
from matchmart.model import Model
from matchmart.operators.lookup import TinyLookup, join_lookups
from matchmart.schema import FEED_SCHEMA, LONG, MATCHES, TEXT, required_field
from matchmart.scratch import materialize
from matchmart.session import map_concurrently
from matchmart.sources.tables import table_path
from matchmart.streaming.runner import BatchTable, Trigger, start_batches
from matchmart.views import home_away_team_lookups


def accepted_matches(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = MATCHES.schema_with(required_field("message_id", LONG))
    return BatchTable(spark, table_path(output_dir, "accepted_matches"), schema)


def rejected_offers(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = StructType([*FEED_SCHEMA, required_field("reason", TEXT)])
    return BatchTable(spark, table_path(output_dir, rules.REJECTED_TABLE), schema)


def start_match_inserts(
    feed: DataFrame, model: Model, output_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Accept the first valid message for each match not in the model, and quarantine invalid ones.

    Messages are deduplicated against the accepted table itself. There is no watermark, so
    duplicates are detected no matter how late they arrive.
    """
    spark = feed.sparkSession
    accepted_table = accepted_matches(spark, output_dir)
    rejected_table = rejected_offers(spark, output_dir)

    def insert_batch(messages: DataFrame, batch_id: int) -> None:
        validated = materialize(rules.with_invalid_reason(materialize(messages), model))
        existing_ids = model.matches.select("match_id").union(
            accepted_table.read_before(batch_id).select("match_id")
        )
        outputs = {
            accepted_table: rules.get_earliest_new_records(
                rules.filter_accepted(validated), existing_ids
            ),
            rejected_table: rules.filter_rejected(validated),
        }
        map_concurrently(
            spark, lambda table: table.write(outputs[table], batch_id), outputs
        )

    return start_batches(feed, insert_batch, output_dir, "match_inserts", trigger)


def read_inserted_scores(model: Model, output_dir: str) -> DataFrame:
    """Return accepted match scores with their edition year, team names and source message ID."""
    lookups = [TinyLookup(model.editions, "edition_id"), *home_away_team_lookups(model)]
    matches = accepted_matches(model.teams.sparkSession, output_dir).read()
    return join_lookups(matches, lookups).select(
        "match_id",
        "message_id",
        "edition_year",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    )
