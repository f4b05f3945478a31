"""Plausibility checks for match data errors that constraints don't catch."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from matchmart.model import Model
from matchmart.operators.lookup import join_lookup, join_lookups
from matchmart.reports.finals import FINAL, win_note_mentions
from matchmart.schema import FIXTURE_KEY, GOAL_COLUMNS, ROLES, SIDES
from matchmart.scratch import materialize
from matchmart.views import (
    exclude_self_matches,
    matches_in_stages,
    home_away_team_lookups,
)


def _build_row_rules() -> dict[str, Column]:
    """Return each row-level rule's violation condition. A null comparison is not a violation."""
    exceeds_full_time = (
        col(f"{side}_goals_ht") > col(f"{side}_goals") for side in SIDES
    )
    same_official = (
        col(f"{a}_id") == col(f"{b}_id") for a, b in combinations(ROLES, 2)
    )
    return {
        "self_match": col("home_team_id") == col("away_team_id"),
        "negative_goals": least(*GOAL_COLUMNS) < 0,
        "halftime_above_fulltime": reduce(or_, exceeds_full_time),
        "official_twice": reduce(or_, same_official),
        "no_crowd": col("attendance") <= 0,
    }


def _find_duplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Return the matches whose fixture is also stored under a lower match id."""
    with_kickoff = matches.filter(col("kickoff_text") != "").select(
        "match_id", *FIXTURE_KEY
    )
    duplicate_keys = (
        with_kickoff.groupBy(*FIXTURE_KEY)
        .agg(F.min("match_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_lookup(with_kickoff, materialize(duplicate_keys), FIXTURE_KEY)
    return duplicates.filter(col("match_id") > col("first_id"))


def find_rule_violations(matches: DataFrame) -> DataFrame:
    """Return ``match_id`` and ``rule_name`` for every plausibility rule that a match violates."""
    rule_names = array(
        *(when(is_violated, name) for name, is_violated in _build_row_rules().items())
    )
    row_violations = matches.select(
        "match_id", explode(rule_names).alias("rule_name")
    ).dropna()
    return row_violations.union(
        _find_duplicate_fixtures(matches).select("match_id", lit("entered_twice"))
    )


def unclear_finals(model: Model, stage: str = FINAL) -> DataFrame:
    """Return finals where the two finals reports disagree on the winner, with the ``problem``.

    The reports agree if the win note names only the winner by score (the away team in a draw),
    or if there is no note and the match is not a draw.
    """
    mentions_home = win_note_mentions("home_team")
    mentions_away = win_note_mentions("away_team")
    is_draw = col("home_goals") == col("away_goals")
    problem = (
        when(is_draw & isnull("win_note"), "level_without_note")
        .when(mentions_home & mentions_away, "note_names_both")
        .when(~mentions_home & ~mentions_away, "note_names_neither")
        .when(is_draw & mentions_home, "level_won_by_home")
        .when(
            mentions_home != (col("home_goals") > col("away_goals")), "note_names_loser"
        )
    )
    return (
        join_lookups(
            exclude_self_matches(matches_in_stages(model, [stage])),
            home_away_team_lookups(model),
        )
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .select(
            "match_id", "home_team", "away_team", "home_goals", "away_goals", "problem"
        )
    )
