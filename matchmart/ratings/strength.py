"""Team ratings adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from matchmart.model import Model
from matchmart.operators.linear import solve_symmetric
from matchmart.operators.lookup import Lookup, join_lookups
from matchmart.operators.rows import union_all
from matchmart.scratch import materialize, scratch_dir
from matchmart.sources.tables import replace_table
from matchmart.views import (
    appearances,
    exclude_self_matches,
    matches_with_year,
    goal_margin,
)

# Rating difference at which a win is ten times as likely as a loss.
ELO_SCALE = 400


def compute_margin_ratings(
    matches: DataFrame, prior_matches: int = 5, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each team's rating as its mean goal margin plus the mean rating of its opponents.

    The means include ``prior_matches`` draws against an average team. This regularises ratings
    based on few matches and gives the system a unique solution, computed to within ``tolerance``.
    """
    edges = materialize(
        appearances(exclude_self_matches(matches))
        .groupBy(col("team_id").alias("src"), col("opponent_id").alias("dst"))
        .agg(count("*").alias("weight"), F.sum(goal_margin()).alias("margin"))
    )
    equations = materialize(
        edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("match_count"),
            (F.sum("weight") + prior_matches).alias("diagonal"),
            F.sum("margin").alias("constant"),
        )
    )
    ratings = solve_symmetric(equations, edges.drop("margin"), tolerance)
    return equations.join(ratings, "node").select(
        col("node").alias("team_id"), "match_count", col("value").alias("rating")
    )


def _update_elo_for_edition(
    matchups: DataFrame, ratings: DataFrame, start: float, pace: float, editions: int
) -> DataFrame:
    """Return one edition's match counts and before/after ratings for all teams seen so far."""
    lookups = [
        Lookup(
            ratings.toDF(join_key, rating_column), join_key, "left", uses=2 * editions
        )
        for join_key, rating_column in (
            ("team_id", "rating"),
            ("opponent_id", "opponent_rating"),
        )
    ]
    expected_score = (
        f"match_count / (1 + pow(10, (opponent_rating - rating) / {ELO_SCALE}))"
    )
    # The union carries forward teams that didn't play, with zero matches and no rating change.
    return (
        join_lookups(matchups, lookups)
        .fillna(start, ["rating", "opponent_rating"])
        .selectExpr(
            "team_id", "rating", "match_count", f"result - {expected_score} AS surprise"
        )
        .union(ratings.selectExpr("*", "0", "0D"))
        .groupBy("team_id", "rating")
        .sum("match_count", "surprise")
        .toDF("team_id", "rating_before", "match_count", "surprise")
        .selectExpr(
            "* EXCEPT (surprise)",
            f"rating_before + {pace}D * surprise / greatest(match_count, 1) AS rating_after",
        )
    )


def compute_elo_by_edition(
    model: Model, start: float = 1500.0, pace: float = 100.0
) -> DataFrame:
    """Compute each team's Elo rating before and after every edition it played in.

    ``start`` is the initial rating and ``pace`` is the per-edition K-factor. All matches in an
    edition use the pre-edition ratings. Editions are processed sequentially, and the teams within
    each edition are rated in parallel.
    """
    actual_score = when(col("won"), 1.0).when(col("lost"), 0.0).otherwise(0.5)
    matchup_totals = (
        appearances(exclude_self_matches(matches_with_year(model)))
        .groupBy("edition_year", "team_id", "opponent_id")
        .agg(count("*").alias("match_count"), F.sum(actual_score).alias("result"))
    )
    staging_dir = scratch_dir(matchup_totals.sparkSession, "meetings")
    matchups = replace_table(matchup_totals, staging_dir, partition_by="edition_year")
    # Safe to collect: the number of years is bounded by the size of the edition dimension.
    years = sorted(
        year for (year,) in matchups.select("edition_year").distinct().collect()
    )

    initial_ratings = {
        "rating_before": lit(float(start)),
        "rating_after": lit(float(start)),
    }
    state = (
        matchups.select("edition_year", "team_id", "match_count")
        .withColumns(initial_ratings)
        .limit(0)
    )
    history = [state]
    for year in years:
        edition_matchups = matchups.filter(col("edition_year") == year)
        ratings = state.select("team_id", "rating_after")
        state = materialize(
            _update_elo_for_edition(edition_matchups, ratings, start, pace, len(years))
        )
        history.append(state.withColumn("edition_year", lit(year).cast("long")))
    return union_all(history).filter(col("match_count") > 0)
