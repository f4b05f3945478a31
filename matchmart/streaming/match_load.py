"""Incrementally load a stream of raw rows into a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, lit, when
from pyspark.sql.streaming import StreamingQuery

from matchmart.load.dimensions import extend_dimensions
from matchmart.load.facts import match_facts
from matchmart.load.normalize import append_members
from matchmart.model import Model
from matchmart.operators.bloom import anti_join_keys
from matchmart.schema import LONG, MATCHES, OFFICIALS, ROLES, optional_field
from matchmart.scratch import materialize
from matchmart.sources import files
from matchmart.sources.store import (
    open_model_tables,
    read_model,
    get_or_create_model_tables,
)
from matchmart.sources.upsert import KeyedTable
from matchmart.streaming.runner import Trigger, start_batches
from matchmart.views import denormalize_scores

_SCORE_COLUMNS = (
    "match_id",
    "edition_id",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
)


def _open_fact_table(spark: SparkSession, model_dir: str) -> KeyedTable:
    metadata_fields = optional_field("row_no", LONG), optional_field(
        "unnamed_roles", LONG
    )
    return open_model_tables(spark, model_dir)[MATCHES].with_columns(*metadata_fields)


def _filter_new_or_earlier_matches(
    incoming: DataFrame, fact_table: KeyedTable
) -> DataFrame:
    """Return incoming matches that are new or have a lower ``row_no`` than the stored row."""
    existing = fact_table.rows_near(incoming).select(
        "match_id", col("row_no").alias("known_row")
    )
    # Compare only IDs and row numbers to avoid shuffling full match rows.
    conflicts = incoming.select("match_id", "row_no").join(existing, "match_id")
    is_earlier = (col("row_no") < col("known_row")).eqNullSafe(True)
    ids_to_skip = materialize(conflicts.filter(~is_earlier).select("match_id"))
    return anti_join_keys(incoming, ids_to_skip, ["match_id"])


def _backfill_unnamed_officials(fact_table: KeyedTable, officials: DataFrame) -> None:
    """Backfill roles flagged in ``unnamed_roles`` once an official with an empty name exists."""
    marker_path = f"{fact_table.path}/_UNNAMED_ROLES_FILLED"
    if files.exists(fact_table.spark, marker_path):
        return
    [unnamed_id] = (
        officials.filter(col("official_name") == "").agg(F.min("official_id")).first()
    )
    if unnamed_id is None:
        return
    backfill_exprs = {
        column: when(getbit("unnamed_roles", lit(bit)) == 1, unnamed_id).otherwise(
            col(column)
        )
        for bit, column in enumerate(f"{role}_id" for role in ROLES)
    }
    pending_matches = fact_table.rows_where(col("unnamed_roles") > 0)
    fact_table.upsert(
        pending_matches.withColumns(
            backfill_exprs | {"unnamed_roles": lit(0).cast(LONG)}
        )
    )
    files.write_text(fact_table.spark, marker_path, "")


def start_match_load(
    raw: DataFrame, model_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Load a stream of raw rows into a model, producing the same matches as a full rebuild.

    Dimension members keep their original IDs. A streamed match is replaced if a row with a lower
    ``row_no`` arrives late. Matches written by other jobs are left unchanged.
    """
    spark = raw.sparkSession
    tables = get_or_create_model_tables(spark, model_dir)
    fact_table = _open_fact_table(spark, model_dir)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read several times; materializing it as Parquet lets each read prune columns.
        batch_df = materialize(batch_df)
        new_members, dimensions = extend_dimensions(batch_df, read_model(tables))
        append_members(new_members, tables)
        fact_table.upsert(
            _filter_new_or_earlier_matches(
                materialize(match_facts(batch_df, dimensions)), fact_table
            )
        )
        _backfill_unnamed_officials(fact_table, tables[OFFICIALS].read())

    return start_batches(raw, load_batch, model_dir, "match_load", trigger)


def read_loaded_scores(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return loaded match scores with their edition year, team names and source row number."""
    model = read_model(open_model_tables(spark, model_dir))
    # Denormalizing reads the matches several times, so materialize them to deduplicate only once.
    scores = materialize(
        _open_fact_table(spark, model_dir).read().select(*_SCORE_COLUMNS, "row_no")
    )
    return denormalize_scores(
        Model(lambda table: scores if table is MATCHES else model[table]), "row_no"
    )
