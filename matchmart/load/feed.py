"""Validate and deduplicate the feed of incoming match records for an existing model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from matchmart.model import Model
from matchmart.operators.bloom import prefilter_by_keys
from matchmart.operators.constraints import find_orphan_keys
from matchmart.operators.lookup import TinyLookup, fits_broadcast, join_lookups
from matchmart.operators.rows import get_rows_to_insert, first_per_key
from matchmart.schema import MATCHES, Table
from matchmart.scratch import materialize
from matchmart.session import map_concurrently
from matchmart.sources.tables import conform_to_schema

REJECTED_TABLE = "rejected_offers"
# Columns that are known before a match is played.
FIXTURE_COLUMNS = (
    "match_id",
    "edition_id",
    "stage_id",
    "stadium_id",
    "home_team_id",
    "away_team_id",
    "kickoff_text",
)


def with_missing_reason(feed: DataFrame) -> DataFrame:
    """Add ``reason``, set to ``missing_<column>`` for the first null required column, if any."""
    null_checks = [
        when(isnull(name), f"missing_{name}") for name in MATCHES.required_columns
    ]
    return feed.withColumn("reason", coalesce(*null_checks))


def with_invalid_reason(feed: DataFrame, model: Model) -> DataFrame:
    """Extend :func:`with_missing_reason` with ``unknown_<column>`` for orphan foreign keys.

    Joining a large dimension would shuffle the feed once per foreign key column. To avoid that,
    the feed's few orphan keys are computed first and joined instead.
    """

    def find_orphan_ids(parent: Table) -> DataFrame:
        columns = MATCHES.columns_by_parent[parent]
        referenced_ids = feed.select(explode(array(*columns)).alias(parent.key))
        orphans = find_orphan_keys(
            feed,
            columns,
            prefilter_by_keys(parent_ids[parent], referenced_ids, [parent.key]),
            parent.key,
        )
        return materialize(orphans.select("missing_id").distinct())

    parent_ids = {
        parent: model[parent].select(parent.key) for parent in MATCHES.columns_by_parent
    }
    large_parents = [
        parent for parent, ids in parent_ids.items() if not fits_broadcast(ids)
    ]
    orphan_ids = map_concurrently(feed.sparkSession, find_orphan_ids, large_parents)

    lookups, fk_checks = [], []
    for column, parent in MATCHES.parents.items():
        marker_column = f"_listed_{column}"
        ids = (
            orphan_ids.get(parent, parent_ids[parent])
            .toDF(column)
            .withColumn(marker_column, lit(True))
        )
        is_orphan = (
            isnotnull(marker_column) if parent in orphan_ids else isnull(marker_column)
        )
        lookups.append(TinyLookup(ids, column, "left"))
        fk_checks.append(when(isnotnull(column) & is_orphan, f"unknown_{column}"))
    checked = join_lookups(with_missing_reason(feed), lookups)
    return checked.select(*feed.columns, coalesce("reason", *fk_checks).alias("reason"))


def filter_accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(isnull("reason")).drop("reason")


def filter_rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(isnotnull("reason"))


def get_earliest_new_records(incoming: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the earliest record for each match not in ``matches``, with ``message_id`` last."""
    new_records = get_rows_to_insert(incoming, matches, ["match_id"], ["message_id"])
    return conform_to_schema(new_records, MATCHES, "message_id")


def get_new_fixtures(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return unplayed matches not in ``matches``, with table defaults for non-fixture columns."""
    required_columns = [
        name for name in FIXTURE_COLUMNS if name in MATCHES.required_columns
    ]
    fixtures = (
        feed.filter(isnull("home_goals") & isnull("away_goals"))
        .dropna(subset=required_columns)
        .select("message_id", *FIXTURE_COLUMNS)
    )
    return get_earliest_new_records(fixtures, matches).drop("message_id")


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest complete record for each match. A null ``sent_at`` counts as oldest."""
    complete = feed.dropna(subset=MATCHES.required_columns)
    newest_first = [desc_nulls_last("sent_at"), desc("message_id")]
    return first_per_key(complete, ["match_id"], newest_first)
