"""Team, head-to-head and edition statistics. Match outcomes are based on full-time goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    struct,
    when,
)

from matchmart.model import Model
from matchmart.operators.lookup import join_lookup
from matchmart.operators.running import with_preceding_aggregates
from matchmart.scratch import materialize
from matchmart.views import (
    appearances,
    exclude_self_matches,
    matches_with_year,
    goal_margin,
    points,
)


def all_time_records(model: Model) -> DataFrame:
    """Compute all-time statistics per team, including teams with no matches. Skip self-matches."""
    team_appearances = appearances(exclude_self_matches(matches_with_year(model)))
    count_measures = {
        "match_count": count("*"),
        "wins": count_if("won"),
        "draws": count_if(col("home_goals") == col("away_goals")),
        "losses": count_if("lost"),
        "away_wins": count_if(col("won") & ~col("is_home")),
        "goals_for": F.sum("goals_for"),
        "goals_against": F.sum("goals_against"),
        "editions": count_distinct("edition_year"),
    }
    nullable_measures = {
        "debut_year": F.min("edition_year"),
        "last_year": F.max("edition_year"),
        "avg_attendance": avg("attendance"),
    }
    totals = team_appearances.groupBy("team_id").agg(
        *(
            measure.alias(name)
            for name, measure in (count_measures | nullable_measures).items()
        )
    )
    # A second distinct count in the same aggregate would make Spark expand every row into three.
    opponent_counts = team_appearances.groupBy("team_id").agg(
        count_distinct("opponent_id").alias("opponents")
    )
    return (
        model.teams.join(totals.join(opponent_counts, "team_id"), "team_id", "left")
        .fillna(0, [*count_measures, "opponents"])
        .select(
            "team_id", "team_name", *count_measures, "opponents", *nullable_measures
        )
    )


def standings(model: Model) -> DataFrame:
    """Return each team's rank per edition, along with its rank in the previous edition it played.

    Teams are ranked by points, goal difference and goals scored; ties share a rank. Ranks are
    computed from team counts per distinct score to avoid sorting an edition's teams in one task.
    """
    rank_keys = ["edition_year", "points", "goal_difference", "goals_for"]
    team_totals = materialize(
        appearances(exclude_self_matches(matches_with_year(model)))
        .groupBy("edition_year", "team_id")
        .agg(
            count("*").alias("match_count"),
            F.sum(points()).alias("points"),
            F.sum(goal_margin()).alias("goal_difference"),
            F.sum("goals_for").alias("goals_for"),
        )
    )
    ranks = with_preceding_aggregates(
        team_totals.groupBy(*rank_keys)
        .count()
        .withColumn("points_descending", -col("points")),
        group=["edition_year"],
        stretch=["points_descending"],
        order=[desc("goal_difference"), desc("goals_for")],
        sums={"teams_ahead": col("count")},
    ).select(*rank_keys, (col("teams_ahead") + 1).alias("place"))
    team_window = Window.partitionBy("team_id").orderBy("edition_year")
    return join_lookup(team_totals, materialize(ranks), rank_keys).select(
        *team_totals.columns,
        "place",
        lag("place").over(team_window).alias("previous_place"),
    )


def head_to_head(model: Model) -> DataFrame:
    """Compute statistics for each pair of teams that played each other. Team A has the lower id."""
    return (
        appearances(matches_with_year(model))
        .filter(col("team_id") < col("opponent_id"))
        .groupBy(
            col("team_id").alias("team_a_id"), col("opponent_id").alias("team_b_id")
        )
        .agg(
            count("*").alias("meetings"),
            count_if("won").alias("wins_a"),
            count_if("lost").alias("wins_b"),
            count_if(col("home_goals") == col("away_goals")).alias("draws"),
            F.sum("goals_for").alias("goals_a"),
            F.sum("goals_against").alias("goals_b"),
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
            F.max(struct("edition_year", "match_id"))["match_id"].alias(
                "last_match_id"
            ),
        )
    )


def comebacks(matches: DataFrame) -> DataFrame:
    """Count each team's wins after trailing and losses after leading at half-time."""
    halftime_lead = expr("(home_goals_ht - away_goals_ht) * if(is_home, 1, -1)")
    is_comeback = (halftime_lead < 0) & col("won")
    return (
        appearances(
            exclude_self_matches(matches).dropna(
                subset=["home_goals_ht", "away_goals_ht"]
            )
        )
        .groupBy("team_id")
        .agg(
            count("*").alias("match_count"),
            count_if(halftime_lead < 0).alias("trailed"),
            count_if(is_comeback).alias("comeback_wins"),
            count_if(halftime_lead > 0).alias("led"),
            count_if((halftime_lead > 0) & col("lost")).alias("leads_lost"),
            F.max(when(is_comeback, -halftime_lead)).alias("biggest_comeback"),
        )
    )


def edition_summaries(model: Model) -> DataFrame:
    """Count matches, goals and teams per edition, including editions with no matches."""
    is_home = col("is_home")
    match_goals = when(is_home, col("goals_for") + col("goals_against"))
    totals = (
        appearances(model.matches)
        .groupBy("edition_id")
        .agg(
            count_if(is_home).alias("match_count"),
            F.sum(match_goals).alias("total_goals"),
            count_distinct("team_id").alias("team_count"),
        )
    )
    return (
        model.editions.join(totals, "edition_id", "left").drop("edition_id").fillna(0)
    )
