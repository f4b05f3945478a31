"""Training and prediction jobs that read from a data model directory.

Each prediction job trains on the editions before ``from_year`` and writes its predictions and
evaluation to ``output_dir``. The actual results of predicted matches are used only for evaluation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when

from matchmart.learning.attendance import fit_attendance_model
from matchmart.learning.evaluation import PredictionErrors, publish_predictions
from matchmart.learning.goals import OUTCOMES, GoalModel, clip_goals, fit_goal_model
from matchmart.learning.profiles import fit_team_profiles
from matchmart.schema import SIDES
from matchmart.scratch import scratch_dir
from matchmart.sources.store import open_model
from matchmart.views import exclude_self_matches, matches_with_year, outcome

FIRST_PREDICTED_YEAR = 2018
GOALS_TABLE = "goals"
OUTCOMES_TABLE = "outcomes"
ATTENDANCE_TABLE = "attendance"


def _split_and_fit_goal_model(
    spark: SparkSession, data_dir: str, from_year: int
) -> tuple[GoalModel, DataFrame]:
    """Fit a model on the matches before ``from_year`` and return it with the held-out matches."""
    matches = exclude_self_matches(matches_with_year(open_model(spark, data_dir)))
    is_train = col("edition_year") < from_year
    return fit_goal_model(matches.filter(is_train)), matches.filter(~is_train)


def predict_match_goals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_year: int = FIRST_PREDICTED_YEAR,
) -> DataFrame:
    """Predict home and away goals for held-out matches, with mean goals as the baseline."""
    model, test_df = _split_and_fit_goal_model(spark, data_dir, from_year)

    def squared_error(predict: Callable[[str], Column | float]) -> Column:
        return (
            sum((clip_goals(f"{side}_goals") - predict(side)) ** 2 for side in SIDES)
            / 2
        )

    errors = PredictionErrors(
        "mean squared error",
        model=squared_error(lambda side: col(f"expected_{side}_goals")),
        baseline=squared_error(model.mean_goals.get),
    )
    columns = ["match_id", "expected_home_goals", "expected_away_goals"]
    folder = output_dir or scratch_dir(spark, "predictions")
    return publish_predictions(
        model.expected_goals(test_df), columns, errors, folder, GOALS_TABLE
    )


def predict_match_outcome(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_year: int = FIRST_PREDICTED_YEAR,
) -> DataFrame:
    """Predict outcome probabilities for held-out matches, with class priors as the baseline."""
    model, test_df = _split_and_fit_goal_model(spark, data_dir, from_year)

    def log_loss(get_prob: Callable[[str], Column | float]) -> Column:
        return -log(
            coalesce(*(when(outcome() == name, get_prob(name)) for name in OUTCOMES))
        )

    errors = PredictionErrors(
        "mean negative log probability",
        model=log_loss(lambda name: col(f"p_{name}")),
        baseline=log_loss(model.outcome_shares.get),
    )
    columns = ["match_id", "p_home", "p_draw", "p_away"]
    folder = output_dir or scratch_dir(spark, "predictions")
    predictions = model.outcome_chances(test_df)
    return publish_predictions(predictions, columns, errors, folder, OUTCOMES_TABLE)


def estimate_attendance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_year: int = FIRST_PREDICTED_YEAR,
) -> DataFrame:
    """Estimate attendance for held-out matches and for earlier ones with no valid attendance."""
    matches = matches_with_year(open_model(spark, data_dir))
    attendance = col("attendance")
    is_train = (col("edition_year") < from_year) & coalesce(attendance > 0, lit(False))
    model = fit_attendance_model(matches.filter(is_train))

    def absolute_error(prediction: Column | float) -> Column:
        return when(attendance > 0, F.abs(attendance - prediction))

    errors = PredictionErrors(
        "mean absolute error",
        model=absolute_error(col("estimate")),
        baseline=absolute_error(model.median),
    )
    columns = ["match_id", "attendance", "estimate"]
    folder = output_dir or scratch_dir(spark, "predictions")
    estimates = model.estimate(matches.filter(~is_train))
    return publish_predictions(estimates, columns, errors, folder, ATTENDANCE_TABLE)


def cluster_team_profiles(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Cluster teams by goals scored, goals conceded, win rate and draw rate."""
    return fit_team_profiles(open_model(spark, data_dir).matches, **parameters)
