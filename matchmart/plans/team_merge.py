"""Deduplicate teams whose names are confirmed aliases of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from matchmart.functions.text import blank_to_null
from matchmart.operators.bloom import add_bloom_flag
from matchmart.operators.graph import connected_components
from matchmart.operators.lookup import Lookup, join_lookup, join_lookups
from matchmart.quality.integrity import IntegrityError
from matchmart.schema import MATCHES, TEAMS
from matchmart.scratch import materialize, scratch_dir
from matchmart.sources.store import open_model, get_or_create_working_tables
from matchmart.sources.tables import read_name_pairs
from matchmart.views import appearances

_TEAM_COLUMNS = MATCHES.columns_by_parent[TEAMS]
_RECORD_MEASURES = ["match_count", "goals_for", "goals_against"]


def resolve_canonical_ids(teams: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Map each ``old_team_id`` to the lowest ``team_id`` with the same or a linked name.

    Pairs link names transitively, to any depth, including through names that no team has.
    """
    edges = name_pairs.select(blank_to_null("name_a"), blank_to_null("name_b")).toDF(
        "src", "dst"
    )
    components = materialize(
        connected_components(edges.dropna()).toDF("team_name", "component")
    )
    team_components = materialize(
        join_lookup(teams, components, "team_name", "left").select(
            col("team_id").alias("old_team_id"),
            coalesce("component", "team_name").alias("component"),
        )
    )
    canonical_ids = team_components.groupBy("component").agg(
        F.min("old_team_id").alias("team_id")
    )
    return materialize(
        join_lookup(team_components, canonical_ids, "component").select(
            "old_team_id", "team_id"
        )
    )


def _remap_team_ids(matches: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return merged teams' matches with canonical team ids, without shuffling other matches."""
    mappings = {
        column: id_mapping.toDF(column, f"new_{column}") for column in _TEAM_COLUMNS
    }
    for column, mapping in mappings.items():
        matches = add_bloom_flag(matches, mapping, [column], f"check_{column}")
    candidates = matches.filter("check_home_team_id OR check_away_team_id")
    lookups = [Lookup(mapping, column, "left") for column, mapping in mappings.items()]
    return (
        join_lookups(candidates, lookups)
        .filter("new_home_team_id IS NOT NULL OR new_away_team_id IS NOT NULL")
        .withColumns(
            {column: coalesce(f"new_{column}", column) for column in _TEAM_COLUMNS}
        )
    )


def merge_team_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge teams linked by confirmed name pairs and return each team's combined totals.

    Runs against a copy of the teams and matches in ``output_dir``, or in place if that is the
    model's own folder. Teams are deleted only once unreferenced, so a failure leaves no orphans.
    """
    folder = output_dir or scratch_dir(spark, "model")
    teams, matches = get_or_create_working_tables(
        open_model(spark, data_dir), folder, [TEAMS, MATCHES]
    ).values()
    id_mapping = resolve_canonical_ids(teams.read(), read_name_pairs(spark, data_dir))
    id_changes = materialize(id_mapping.filter("old_team_id <> team_id"))
    matches.upsert(_remap_team_ids(matches.read(), id_changes))
    matches.compact()

    totals = materialize(
        appearances(matches.read())
        .groupBy("team_id")
        .agg(count("*"), F.sum("goals_for"), F.sum("goals_against"))
        .toDF("team_id", *_RECORD_MEASURES)
    )
    removed_ids = id_changes.select(col("old_team_id").alias("team_id"))
    if stale_reference := totals.join(removed_ids, "team_id").first():
        raise IntegrityError(
            f"Matches still refer to the merged team {stale_reference.team_id}"
        )
    if not id_changes.isEmpty():
        teams.rewrite(teams.read().join(removed_ids, "team_id", "left_anti"))

    teams_with_totals = (
        teams.read().join(totals, "team_id", "left").fillna(0, _RECORD_MEASURES)
    )
    return join_lookup(id_mapping, teams_with_totals, "team_id").select(
        "old_team_id", *TEAMS.columns, *_RECORD_MEASURES
    )
