"""Build and extend the six dimension tables.

Members are extracted from all raw rows, including rows whose match can't be loaded. Every function
here deduplicates the export's values before its first shuffle, so frequent names cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, struct, when

from matchmart.functions.numbers import to_integer
from matchmart.functions.text import blank_to_null
from matchmart.load.clean import (
    extract_official_values,
    split_official,
    extract_team_mentions,
)
from matchmart.model import Model
from matchmart.operators.bloom import prefilter_by_keys
from matchmart.operators.keys import number_rows
from matchmart.operators.lookup import fits_broadcast, join_lookup
from matchmart.schema import (
    CITIES,
    DIMENSIONS,
    EDITIONS,
    OFFICIALS,
    ROLES,
    STADIUMS,
    STAGES,
    TEAMS,
    Table,
)
from matchmart.scratch import materialize
from matchmart.session import map_concurrently

VENUE_NAME_COLUMNS = ["stadium_name", "city_name"]
MAX_TEAMS_IN_ERROR = 20


class ConflictingInitialsError(ValueError):
    """Raised when a strict load finds teams with conflicting initials."""


def _distinct_non_blank(raw: DataFrame, *columns: str) -> DataFrame:
    return (
        raw.select(*(blank_to_null(name).alias(name) for name in columns))
        .dropna()
        .distinct()
    )


def offered_editions(raw: DataFrame) -> DataFrame:
    """Return the distinct edition years. Text without a leading number is parsed as year 0."""
    year = to_integer(blank_to_null("edition_year")).alias("edition_year")
    return raw.select(year).distinct().dropna()


def _first_mention_row(column: str, value: int) -> Column:
    """Return the minimum ``row_no`` among the mentions for a given side or role."""
    return F.min(when(col(column) == value, col("row_no")))


def offered_teams(raw: DataFrame) -> DataFrame:
    """Return each team name with its first-seen initials and a flag for conflicting initials."""
    first_side = when(_first_mention_row("side_no", 0) == F.min("row_no"), 0).otherwise(
        1
    )
    return (
        extract_team_mentions(raw)
        .groupBy("team_name", "initials")
        .agg(F.min("row_no").alias("row_no"), first_side.alias("side_no"))
        .groupBy("team_name")
        .agg(
            min_by("initials", struct("row_no", "side_no")).alias("initials"),
            # Wrap in a struct so that min and max compare nulls instead of ignoring them.
            (F.min(struct("initials")) != F.max(struct("initials"))).alias(
                "initials_conflict"
            ),
        )
    )


def offered_officials(raw: DataFrame) -> DataFrame:
    """Return each official with the country from the earliest row in their most senior role."""
    first_row = coalesce(
        *(_first_mention_row("role_no", role_no) for role_no in range(len(ROLES)))
    )
    return (
        extract_official_values(raw)
        .groupBy("value")
        .agg(F.min("role_no").alias("role_no"), first_row.alias("row_no"))
        .transform(split_official)
        .groupBy("official_name")
        .agg(min_by("country", struct("role_no", "row_no")).alias("country"))
    )


CANDIDATE_EXTRACTORS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    EDITIONS: offered_editions,
    CITIES: lambda raw: _distinct_non_blank(raw, "city_name"),
    STADIUMS: lambda raw: _distinct_non_blank(raw, *VENUE_NAME_COLUMNS),
    TEAMS: offered_teams,
    OFFICIALS: offered_officials,
    STAGES: lambda raw: _distinct_non_blank(raw, "stage_name"),
}


def _build_member_sources(raw: DataFrame) -> dict[Table, DataFrame]:
    """Return a source DataFrame per dimension that yields the same members as the full export.

    Editions, stages, cities and stadiums need only distinct values, so one scan serves all four.
    Teams and officials need the raw rows, because they depend on where a name first occurs.
    """
    grouping_sets = [
        natural_key_columns(table) for table in (EDITIONS, STAGES, STADIUMS)
    ]
    columns = [name for grouping_set in grouping_sets for name in grouping_set]
    cleaned = raw.select(*(blank_to_null(name).alias(name) for name in columns))
    distinct = materialize(
        cleaned.groupingSets(grouping_sets, *columns).count().select(*columns)
    )
    return {
        table: raw if table in (TEAMS, OFFICIALS) else distinct for table in DIMENSIONS
    }


class DimensionExtension(NamedTuple):
    """An export's new members (``added``) and the id lookup for all its members (``named``)."""

    added: DataFrame
    named: DataFrame


def natural_key_columns(table: Table) -> list[str]:
    """Return the columns that identify a dimension member in an export."""
    return VENUE_NAME_COLUMNS if table is STADIUMS else list(table.natural_key)


def get_venues(model: Model) -> DataFrame:
    """Return the stadiums with their city name, which is null if the city is unknown."""
    return join_lookup(model.stadiums, model.cities, "city_id", "left")


def get_max_id(members: DataFrame, table: Table) -> int:
    """Return the highest surrogate key, with a minimum of 0 so that new ids are positive."""
    return members.agg(greatest(F.max(table.key), lit(0))).first()[0]


def build_dimension(raw: DataFrame, table: Table) -> DataFrame:
    """Build a dimension from an export, assigning consecutive ids from 1 in natural key order.

    Stadiums include their city name; :func:`link_to_cities` resolves it to an id.
    """
    return number_rows(
        CANDIDATE_EXTRACTORS[table](raw), natural_key_columns(table), table.key
    )


def link_to_cities(stadiums: DataFrame, cities: DataFrame) -> DataFrame:
    joined = join_lookup(stadiums, cities, "city_name")
    return joined.select("stadium_id", "stadium_name", "city_id", "city_name")


def build_dimensions(raw: DataFrame) -> dict[Table, DataFrame]:
    """Run :func:`build_dimension` for all six dimensions and resolve each stadium's city id."""
    sources = _build_member_sources(raw)
    members = map_concurrently(
        raw.sparkSession,
        lambda table: build_dimension(sources[table], table),
        DIMENSIONS,
    )
    return members | {
        STADIUMS: materialize(link_to_cities(members[STADIUMS], members[CITIES]))
    }


def _prefilter_existing_members(
    model: Model, table: Table, candidates: DataFrame
) -> DataFrame:
    if table is not STADIUMS:
        return prefilter_by_keys(model[table], candidates, table.natural_key)
    cities = prefilter_by_keys(model.cities, candidates, ["city_name"])
    stadiums = prefilter_by_keys(model.stadiums, candidates, ["stadium_name"])
    return get_venues(
        Model.of(
            {CITIES: cities, STADIUMS: prefilter_by_keys(stadiums, cities, ["city_id"])}
        )
    )


def extend_dimension(raw: DataFrame, model: Model, table: Table) -> DimensionExtension:
    """Assign ids to an export's new members in natural key order, after the highest existing id.

    Existing members are prefiltered so that only possible matches for the export are shuffled. A
    natural key that is duplicated in the stored dimension resolves to its lowest id.
    """
    key_columns = natural_key_columns(table)
    candidates = CANDIDATE_EXTRACTORS[table](raw)
    if not fits_broadcast(model[table]):
        candidates = materialize(candidates)
    prefiltered = _prefilter_existing_members(model, table, candidates)
    existing = materialize(
        prefiltered.groupBy(*key_columns).agg(F.min(table.key).alias(table.key))
    )
    unmatched = candidates.join(existing, key_columns, "left_anti")
    added = number_rows(
        unmatched, key_columns, table.key, after=get_max_id(model[table], table)
    )
    return DimensionExtension(
        added, existing.unionByName(added.select(*existing.columns))
    )


def extend_dimensions(
    raw: DataFrame, model: Model
) -> tuple[dict[Table, DataFrame], Model]:
    """Return the new members of all six dimensions, and a model for the export's key lookups."""
    sources = _build_member_sources(raw)
    extensions = map_concurrently(
        raw.sparkSession,
        lambda table: extend_dimension(sources[table], model, table),
        DIMENSIONS,
    )
    added = {table: extension.added for table, extension in extensions.items()}
    added[STADIUMS] = materialize(
        link_to_cities(added[STADIUMS], extensions[CITIES].named)
    )
    return added, Model(lambda table: extensions[table].named)


def find_conflicting_teams(teams: DataFrame) -> DataFrame:
    """Filter the output of :func:`offered_teams` to teams with conflicting initials."""
    return teams.filter("initials_conflict").drop("initials_conflict")


def validate_team_initials(teams: DataFrame) -> None:
    """Raise if any team in the output of :func:`offered_teams` has conflicting initials."""
    conflicts = (
        find_conflicting_teams(teams).orderBy("team_name").take(MAX_TEAMS_IN_ERROR + 1)
    )
    if conflicts:
        names = ", ".join(team.team_name for team in conflicts[:MAX_TEAMS_IN_ERROR])
        suffix = " and more" if len(conflicts) > MAX_TEAMS_IN_ERROR else ""
        raise ConflictingInitialsError(
            f"Teams with conflicting initials: {names}{suffix}"
        )
