"""Predict goals and match outcomes from team attack and defence strengths."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from matchmart.operators.lookup import Lookup, join_lookup, join_lookups
from matchmart.schema import SIDES
from matchmart.scratch import materialize
from matchmart.views import appearances, outcome

OUTCOMES = ("home", "draw", "away")
# Scale factor at which the logistic function best approximates the normal CDF.
_LOGISTIC_SLOPE = 1.702
# Lower bound that prevents any outcome from having zero probability.
_MIN_PROBABILITY = 1e-6


def clip_goals(column: str) -> Column:
    """Clip goal counts at 0, since negative scores are data errors."""
    return greatest(column, lit(0))


@dataclass(frozen=True)
class GoalModel:
    """Multiplicative model: expected goals = home or away mean * attack * opponent's defence.

    ``strengths`` has ``team_id``, ``attack`` and ``defence``. Both factors are 1 for average and
    unseen teams; a higher ``defence`` means more goals conceded.
    """

    mean_goals: dict[str, float]
    outcome_shares: dict[str, float]
    strengths: DataFrame

    def expected_goals(self, matches: DataFrame) -> DataFrame:
        """Add ``expected_home_goals`` and ``expected_away_goals`` using only the team ids."""
        aliases = {
            side: [f"{side}_{name}" for name in self.strengths.columns]
            for side in SIDES
        }
        lookups = [
            Lookup(self.strengths.toDF(*aliases[side]), f"{side}_team_id", "left")
            for side in SIDES
        ]
        expected_cols = {
            f"expected_{side}_goals": self.mean_goals[side]
            * coalesce(f"{side}_attack", lit(1.0))
            * coalesce(f"{opponent}_defence", lit(1.0))
            for side, opponent in (SIDES, reversed(SIDES))
        }
        joined_df = join_lookups(matches, lookups)
        return joined_df.withColumns(expected_cols).select(
            *matches.columns, *expected_cols
        )

    def outcome_chances(self, matches: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away`` using an ordered logit on the expected margin.

        The margin is scaled by its standard deviation, which for Poisson goals is the square root
        of the expected total. Two average teams get the outcome frequencies of the training set.
        """
        home = col("expected_home_goals")
        away = col("expected_away_goals")
        mean_margin = self.mean_goals["home"] - self.mean_goals["away"]
        z_score = try_divide(home - away - mean_margin, sqrt(home + away))
        logit_shift = _LOGISTIC_SLOPE * coalesce(z_score, lit(0.0))

        def win_probability(side: str, logit_shift: Column) -> Column:
            base_rate = self.outcome_shares[side]
            return 1 / (1 + exp(math.log((1 - base_rate) / base_rate) - logit_shift))

        p_home = win_probability("home", logit_shift)
        p_away = win_probability("away", -logit_shift)
        probabilities = zip(OUTCOMES, (p_home, 1 - p_home - p_away, p_away))
        scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
        return self.expected_goals(matches).withColumns(
            {
                f"p_{name}": _MIN_PROBABILITY + scale * prob
                for name, prob in probabilities
            }
        )


def fit_goal_model(
    matches: DataFrame, prior_goals: float = 10.0, half_life_years: float = 60.0
) -> GoalModel:
    """Fit a goal model. ``matches`` must have an ``edition_year`` and exclude self-matches.

    A strength is the ratio of actual to expected goals. ``prior_goals`` is added to both, which
    shrinks small-sample estimates towards 1, and older matches are down-weighted. Attack is fitted
    first so that defence can be adjusted for the opponents' attack strength.
    """
    stats = matches.agg(
        count("*").alias("matches"),
        F.max("edition_year").alias("last_year"),
        *(avg(clip_goals(f"{side}_goals")).alias(f"{side}_goals") for side in SIDES),
        *(count_if(outcome() == name).alias(name) for name in OUTCOMES),
    ).first()
    mean_goals = {side: stats[f"{side}_goals"] or 0.0 for side in SIDES}
    # Add-one smoothing keeps every outcome share strictly between 0 and 1.
    shares = {
        name: (stats[name] + 1) / (stats.matches + len(OUTCOMES)) for name in OUTCOMES
    }

    age = float(stats.last_year or 0) - col("edition_year")
    weight = F.pow(0.5, age / half_life_years)
    baseline_goals = when(col("is_home"), mean_goals["home"]).otherwise(
        mean_goals["away"]
    )
    goals_df = appearances(matches).select(
        "team_id",
        "opponent_id",
        (weight * clip_goals("goals_for")).alias("scored"),
        (weight * baseline_goals).alias("usual"),
    )

    def strength(expected: Column) -> Column:
        return (F.sum("scored") + prior_goals) / (F.sum(expected) + prior_goals)

    attacks = materialize(
        goals_df.groupBy("team_id").agg(strength(col("usual")).alias("attack"))
    )
    defences = (
        join_lookup(goals_df, attacks, "team_id")
        .groupBy(col("opponent_id").alias("team_id"))
        .agg(strength(col("usual") * col("attack")).alias("defence"))
    )
    return GoalModel(mean_goals, shares, materialize(attacks.join(defences, "team_id")))
