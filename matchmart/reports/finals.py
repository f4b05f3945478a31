"""Reports on finals.

The two reports deliberately use different rules to determine the winner of a tied final: one uses
the win note, and the other awards the title to the away team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, contains, count, count_if, desc, when

from matchmart.functions.text import ascii_lower
from matchmart.model import Model
from matchmart.operators.lookup import join_lookups
from matchmart.views import appearances, matches_in_stages, report_team_lookup

FINAL = "Final"


def win_note_mentions(team_name: Column | str) -> Column:
    """Check if the win note contains the team name, ignoring ASCII case. Null notes yield null."""
    return contains(ascii_lower("win_note"), ascii_lower(team_name))


def winner_without_note() -> Column:
    """Return the home team's id if it scored more goals, otherwise the away team's id."""
    home_won = col("home_goals") > col("away_goals")
    return when(home_won, col("home_team_id")).otherwise(col("away_team_id"))


def final_appearances(model: Model, stage: str = FINAL) -> DataFrame:
    """Return one row per team per final. Both reports share this base table."""
    return appearances(matches_in_stages(model, [stage])).select(
        "team_id",
        "match_id",
        "won",
        "lost",
        "win_note",
        winner_without_note().alias("winner_id"),
    )


def unbeaten_finalists(model: Model, stage: str = FINAL) -> DataFrame:
    """Which finalists never lost a final?

    A final counts as a title if the team scored more goals or the win note mentions it, and as a
    loss if it scored fewer or a note exists that omits it. A final can count as both or neither.
    """
    finalists = join_lookups(
        final_appearances(model, stage), [report_team_lookup(model)]
    )
    is_mentioned = win_note_mentions("team")
    return (
        finalists.groupBy("team_id", "team")
        .agg(
            count("*").alias("finals"),
            count_if(col("won") | is_mentioned).alias("titles"),
            count_if(col("lost") | ~is_mentioned).alias("final_losses"),
        )
        .filter(col("final_losses") == 0)
        .drop("team_id")
        .orderBy(desc("titles"), "team")
    )


def finalists_without_title(model: Model, stage: str = FINAL) -> DataFrame:
    """Which finalists never won a final?

    The win note is ignored, and a tied final counts as a win for the away team.
    """
    winless_finalists = (
        final_appearances(model, stage)
        .groupBy("team_id")
        .agg(
            count("*").alias("finals"),
            bool_or(col("team_id") == col("winner_id")).alias("has_title"),
        )
        .filter(~col("has_title"))
    )
    with_team_names = report_team_lookup(model).join_to(winless_finalists)
    return with_team_names.select("team", "finals").orderBy(desc("finals"), "team")
