"""Match views and column expressions shared by reports, analyses and ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, when

from matchmart.model import Model
from matchmart.operators.blocks import (
    BlockPartitioner,
    RolePlayingDimension,
    needs_block_join,
)
from matchmart.operators.lookup import Lookup, TinyLookup, join_lookups
from matchmart.schema import SIDES

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1
# Total number of team name joins across the fifteen reports.
NAME_JOINS_IN_REPORTS = 15


def matches_with_year(model: Model) -> DataFrame:
    """Add ``edition_year`` to the matches, dropping those with an unknown edition."""
    return join_lookups(model.matches, [TinyLookup(model.editions, "edition_id")])


def team_names(
    model: Model, id_column: str = "team_id", name_column: str = "team"
) -> DataFrame:
    return model.teams.select("team_id", "team_name").toDF(id_column, name_column)


def report_team_lookup(
    model: Model, id_column: str = "team_id", name_column: str = "team"
) -> Lookup:
    """Return a team name lookup for a report, assuming all reports may run in the same job."""
    return Lookup(
        team_names(model, id_column, name_column), id_column, uses=NAME_JOINS_IN_REPORTS
    )


def home_away_team_lookups(model: Model) -> list[Lookup]:
    """Return the lookups that add ``home_team`` and ``away_team`` to a match."""
    return [
        Lookup(team_names(model, f"{side}_team_id", f"{side}_team"), f"{side}_team_id")
        for side in SIDES
    ]


def denormalize_scores(model: Model, *extra_columns: str) -> DataFrame:
    """Return each match with its year, team names and full-time goals. Unknown IDs yield nulls."""
    name_to_id_column = {f"{side}_team_name": f"{side}_team_id" for side in SIDES}
    matches = model.matches
    teams = team_names(model, "key", "name")
    lookups = [TinyLookup(model.editions, "edition_id", "left")]
    if needs_block_join(teams):
        partitioner = BlockPartitioner.sized_for("match_id", matches)
        join_keys = {name: col(column) for name, column in name_to_id_column.items()}
        partitioned = partitioner.deal(matches).withColumns(join_keys)
        source = matches.withColumns(join_keys)
        joined = partitioner.lookup_by_role(
            partitioned, [RolePlayingDimension(teams, list(name_to_id_column))], source
        )
        matches = joined.withColumns(
            {name: col(name)["name"] for name in name_to_id_column}
        )
    else:
        lookups += [
            Lookup(team_names(model, key, name), key, "left")
            for name, key in name_to_id_column.items()
        ]
    output_columns = ["edition_year", *name_to_id_column, "home_goals", "away_goals"]
    return join_lookups(matches, lookups).select(
        "match_id", *extra_columns, *output_columns
    )


def _filter_matches_by_members(model: Model, members: DataFrame, key: str) -> DataFrame:
    """Filter matches by a small set of dimension members, at most one per requested label or year.

    Unlike a join, an ID list is pushed down to the scan, which can then skip the other matches.
    """
    ids = [member[key] for member in members.select(key).collect()]
    return model.matches.filter(col(key).isin(ids))


def matches_in_stages(model: Model, labels: Sequence[str]) -> DataFrame:
    """Return the matches whose stage name exactly equals one of ``labels``."""
    stages = model.stages.filter(col("stage_name").isin(list(labels)))
    return _filter_matches_by_members(model, stages, "stage_id")


def matches_in_years(model: Model, first_year: int, last_year: int) -> DataFrame:
    """Return the matches of editions from ``first_year`` to ``last_year``, inclusive."""
    editions = model.editions.filter(col("edition_year").between(first_year, last_year))
    return _filter_matches_by_members(model, editions, "edition_id")


def exclude_self_matches(matches: DataFrame) -> DataFrame:
    """Filter out erroneous matches in which the home and away team are the same."""
    return matches.filter(col("home_team_id") != col("away_team_id"))


def appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, from that team's perspective.

    This avoids a join on "home or away", which Spark could only run as a nested loop join. A team
    that plays itself appears once, as the home side, with both ``won`` and ``lost`` set unless the
    match is a draw.
    """
    is_decisive_self_match = "(team_id = opponent_id AND goals_for <> goals_against)"
    return (
        matches.selectExpr("*", "explode(array(true, false)) AS is_home")
        .filter("is_home OR home_team_id <> away_team_id")
        .selectExpr(
            "*",
            "if(is_home, home_team_id, away_team_id) AS team_id",
            "if(is_home, away_team_id, home_team_id) AS opponent_id",
            "if(is_home, home_goals, away_goals) AS goals_for",
            "if(is_home, away_goals, home_goals) AS goals_against",
        )
        .selectExpr(
            "*",
            f"goals_for > goals_against OR {is_decisive_self_match} AS won",
            f"goals_for < goals_against OR {is_decisive_self_match} AS lost",
        )
    )


def points() -> Column:
    """Return the league points earned in an appearance."""
    return (
        when(col("won"), POINTS_FOR_WIN).when(col("lost"), 0).otherwise(POINTS_FOR_DRAW)
    )


def goal_margin() -> Column:
    """Return goals scored minus goals conceded in an appearance."""
    return col("goals_for") - col("goals_against")


def total_goals() -> Column:
    """Return the sum of a match's full-time home and away goals."""
    return col("home_goals") + col("away_goals")


def outcome(home_goals: str = "home_goals", away_goals: str = "away_goals") -> Column:
    """Return ``'home'``, ``'draw'`` or ``'away'``, based on full-time goals by default."""
    home, away = col(home_goals), col(away_goals)
    return when(home > away, "home").when(home < away, "away").otherwise("draw")


def team_pair_key() -> list[Column]:
    """Return ``team_a_id`` and ``team_b_id``, ordered by ID regardless of which team is at home."""
    id_columns = ("home_team_id", "away_team_id")
    return [
        least(*id_columns).alias("team_a_id"),
        greatest(*id_columns).alias("team_b_id"),
    ]
