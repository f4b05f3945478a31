"""Reports that rank individual matches. Matches that fail any dimension lookup are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from matchmart.model import Model
from matchmart.operators.lookup import Lookup, TinyLookup, join_lookup, join_lookups
from matchmart.operators.rows import top_k_resolved
from matchmart.schema import SIDES
from matchmart.views import appearances, goal_margin, report_team_lookup


def top_attendance(model: Model, limit: int = 10) -> DataFrame:
    """Which matches drew the largest crowds?"""
    lookups = [
        TinyLookup(model.editions, "edition_id"),
        *(
            report_team_lookup(model, f"{side}_team_id", f"{side}_team")
            for side in SIDES
        ),
        Lookup(model.stadiums, "stadium_id"),
    ]
    top_matches = top_k_resolved(
        model.matches.filter(isnotnull("attendance")).select(
            "match_id",
            "home_goals",
            "away_goals",
            "attendance",
            *(lookup.on for lookup in lookups),
        ),
        lambda df: join_lookup(
            join_lookups(df, lookups), model.cities, "city_id", costly=True
        ),
        [desc("attendance"), "match_id"],
        limit,
    )
    return top_matches.select(
        "edition_year",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        col("stadium_name").alias("stadium"),
        col("city_name").alias("city"),
        "attendance",
    )


def _rank_wins_by_margin(
    model: Model, team_appearances: DataFrame, limit: int
) -> DataFrame:
    lookups = [
        TinyLookup(model.editions, "edition_id"),
        TinyLookup(model.stages.withColumnRenamed("stage_name", "stage"), "stage_id"),
        report_team_lookup(model, "team_id", "winner"),
        report_team_lookup(model, "opponent_id", "loser"),
    ]
    wins = team_appearances.filter(col("goals_for") > col("goals_against")).select(
        "match_id",
        col("goals_for").alias("winner_goals"),
        col("goals_against").alias("loser_goals"),
        goal_margin().alias("margin"),
        *(lookup.on for lookup in lookups),
    )
    top_wins = top_k_resolved(
        wins, lambda df: join_lookups(df, lookups), [desc("margin"), "match_id"], limit
    )
    return top_wins.select(
        "edition_year",
        "winner",
        "loser",
        "winner_goals",
        "loser_goals",
        "margin",
        "stage",
    )


def biggest_home_wins(model: Model, limit: int = 10) -> DataFrame:
    """Which home wins had the widest margins?

    Away wins are excluded regardless of margin; :func:`biggest_wins` ranks both.
    """
    return _rank_wins_by_margin(
        model, appearances(model.matches).filter("is_home"), limit
    )


def biggest_wins(model: Model, limit: int = 10) -> DataFrame:
    """Which wins had the widest margins, at home or away?"""
    return _rank_wins_by_margin(model, appearances(model.matches), limit)
