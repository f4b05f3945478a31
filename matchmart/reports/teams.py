"""Reports that rank teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    try_divide,
    when,
)

from matchmart.functions.numbers import round_half_away
from matchmart.model import Model
from matchmart.operators.lookup import join_lookups
from matchmart.operators.rows import top_k
from matchmart.views import (
    appearances,
    matches_with_year,
    matches_in_stages,
    matches_in_years,
    team_pair_key,
    report_team_lookup,
    total_goals,
)

# Stage names that have been used for the group stage.
GROUP_STAGES = (
    "Group 1",
    "Group 2",
    "Group 3",
    "Group 4",
    "Group 5",
    "Group 6",
    "Group A",
    "Group B",
    "Group C",
    "Group D",
    "Group E",
    "Group F",
    "Group G",
    "Group H",
    "First round",
    "Preliminary round",
)


def team_editions(model: Model) -> DataFrame:
    """Aggregate match statistics by team and edition. Shared by four reports."""
    goals_for = col("goals_for")
    return (
        appearances(matches_with_year(model))
        .groupBy("team_id", "edition_year")
        .agg(
            count("*").alias("match_count"),
            count_if("won").alias("wins"),
            F.sum(goals_for).alias("goals_for"),
            F.sum(when(goals_for > 0, goals_for)).alias("positive_goals"),
            F.sum("goals_against").alias("goals_against"),
            F.sum("attendance").alias("spectators"),
            count("attendance").alias("crowds_counted"),
        )
    )


def goals_by_team(matches: DataFrame) -> DataFrame:
    return (
        appearances(matches)
        .groupBy("team_id")
        .agg(F.sum("goals_for").alias("total_goals"))
    )


def _rank_teams(
    model: Model,
    totals: DataFrame,
    metric_columns: Sequence[str],
    limit: int,
    *tiebreakers: str,
) -> DataFrame:
    """Join team names and return the top rows by descending metrics, name and tiebreakers."""
    columns = [name for name in totals.columns if name != "team_id"]
    enriched = report_team_lookup(model).join_to(totals).select("team", *columns)
    return top_k(
        enriched, [*map(desc_nulls_last, metric_columns), "team", *tiebreakers], limit
    )


def _mean_attendance(attendance_sum: Column, attendance_count: Column) -> Column:
    return round_half_away(try_divide(attendance_sum, attendance_count)).alias(
        "avg_attendance"
    )


def top_scorers(
    model: Model, first_year: int = 2002, last_year: int = 2010, limit: int = 10
) -> DataFrame:
    """Rank teams by total goals scored in a range of years."""
    totals = goals_by_team(matches_in_years(model, first_year, last_year))
    return _rank_teams(model, totals, ["total_goals"], limit)


def underdog_winners(model: Model, max_editions: int = 3, limit: int = 10) -> DataFrame:
    """Rank teams with at most ``max_editions`` editions by wins, then average attendance.

    Teams without a win are excluded. Attendance is averaged over all of a team's matches, not
    only its wins.
    """
    totals = (
        team_editions(model)
        .groupBy("team_id")
        .agg(
            count("*").alias("editions"),
            F.sum("wins").alias("wins"),
            _mean_attendance(F.sum("spectators"), F.sum("crowds_counted")),
        )
        .filter((col("editions") <= max_editions) & (col("wins") > 0))
    )
    return _rank_teams(model, totals, ["wins", "avg_attendance"], limit)


def best_debuts(model: Model, min_goals: int = 5, limit: int = 10) -> DataFrame:
    """Rank teams by goals scored in their debut edition."""
    # Window partitions stay small: each team has one row per edition, not per match.
    debut_year = F.min("edition_year").over(Window.partitionBy("team_id"))
    debuts = (
        team_editions(model)
        .withColumn("debut_year", debut_year)
        .filter(
            (col("edition_year") == col("debut_year")) & (col("goals_for") >= min_goals)
        )
        .select(
            "team_id",
            "debut_year",
            "match_count",
            "goals_for",
            "goals_against",
            _mean_attendance(col("spectators"), col("crowds_counted")),
        )
    )
    return _rank_teams(model, debuts, ["goals_for", "avg_attendance"], limit)


def most_conceded(model: Model, limit: int = 10) -> DataFrame:
    """Rank teams by goals conceded in a single edition."""
    totals = team_editions(model).select("team_id", "edition_year", "goals_against")
    return _rank_teams(model, totals, ["goals_against"], limit, "edition_year")


def scoring_editions(model: Model, limit: int = 10) -> DataFrame:
    """Rank teams by the number of editions in which they scored."""
    totals = (
        team_editions(model)
        .filter(col("positive_goals") > 0)
        .groupBy("team_id")
        .agg(
            count("*").alias("scoring_editions"),
            F.sum("positive_goals").alias("total_goals"),
        )
    )
    return _rank_teams(model, totals, ["scoring_editions", "total_goals"], limit)


def away_wins(model: Model, min_matches: int = 5, limit: int = 10) -> DataFrame:
    """Rank teams by wins as the designated away team."""
    totals = (
        model.matches.groupBy(col("away_team_id").alias("team_id"))
        .agg(
            count("*").alias("away_matches"),
            count_if(col("away_goals") > col("home_goals")).alias("away_wins"),
        )
        .filter(col("away_matches") >= min_matches)
    )
    return _rank_teams(model, totals, ["away_wins"], limit)


def group_stage_wins(
    model: Model,
    stages: Sequence[str] = GROUP_STAGES,
    min_matches: int = 6,
    limit: int = 10,
) -> DataFrame:
    """Rank teams by group-stage wins."""
    totals = (
        appearances(matches_in_stages(model, stages))
        .groupBy("team_id")
        .agg(count("*").alias("group_matches"), count_if("won").alias("wins"))
        .filter(col("group_matches") >= min_matches)
    )
    return _rank_teams(model, totals, ["wins"], limit)


def rivalries(model: Model, min_meetings: int = 3, limit: int = 10) -> DataFrame:
    """Rank team pairs by the number of head-to-head matches.

    ``team_a`` is the team with the smaller id.
    """
    pairs = (
        model.matches.groupBy(*team_pair_key())
        .agg(count("*").alias("meetings"), F.sum(total_goals()).alias("total_goals"))
        .filter(col("meetings") >= min_meetings)
    )
    lookups = [
        report_team_lookup(model, f"{team}_id", team) for team in ("team_a", "team_b")
    ]
    enriched = join_lookups(pairs, lookups, costly=True)
    return top_k(
        enriched.select("team_a", "team_b", "meetings", "total_goals"),
        [desc("meetings"), "team_a", "team_b"],
        limit,
    )
