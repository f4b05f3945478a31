"""Model attendance as a yearly trend multiplied by stage, stadium and team effects."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    regr_intercept,
    regr_slope,
)

from matchmart.operators.lookup import Lookup, join_lookups
from matchmart.scratch import materialize


class Factor(NamedTuple):
    """Categorical columns with one effect per id, shrunk towards zero by pseudo-count ``prior``."""

    columns: tuple[str, ...]
    prior: float


# Listed in fitting order. Stadium effects need few observations to estimate; team effects are
# small and noisy, so they get stronger shrinkage.
FACTORS = (
    Factor(("stage_id",), prior=1.0),
    Factor(("stadium_id",), prior=0.5),
    Factor(("home_team_id", "away_team_id"), prior=30.0),
)


@dataclass(frozen=True)
class AttendanceModel:
    """An additive model of log attendance, with predictions clipped to the training range.

    ``effects`` maps each factor column to a lookup table of ids and their effects.
    """

    median: float
    intercept: float
    yearly_growth: float
    log_range: tuple[float, float]
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_log_estimate(self, matches: DataFrame) -> DataFrame:
        """Add a ``log_estimate`` column. Null or unseen factor levels contribute zero."""
        lookups = [
            Lookup(table.toDF(column, f"{column}_effect"), column, "left")
            for column, table in self.effects.items()
        ]
        trend = self.intercept + self.yearly_growth * col("edition_year")
        effects = (coalesce(f"{column}_effect", lit(0.0)) for column in self.effects)
        log_estimate = sum(effects, start=trend).alias("log_estimate")
        return join_lookups(matches, lookups).select(*matches.columns, log_estimate)

    def estimate(self, matches: DataFrame) -> DataFrame:
        """Add an ``estimate`` column with the predicted attendance."""
        log_min, log_max = map(lit, self.log_range)
        estimate = exp(least(greatest("log_estimate", log_min), log_max)).alias(
            "estimate"
        )
        return self.with_log_estimate(matches).select(*matches.columns, estimate)


def fit_attendance_model(
    matches: DataFrame, factors: Sequence[Factor] = FACTORS
) -> AttendanceModel:
    """Train on matches with positive, finite attendance, fitting factors in turn to the residuals."""
    attendance = col("attendance")
    log_attendance = log("attendance")
    training_matches = matches.filter((attendance > 0) & (attendance < math.inf))
    global_stats = training_matches.agg(
        percentile_approx(attendance, 0.5).alias("median"),
        coalesce(regr_intercept(log_attendance, "edition_year"), avg(log_attendance)),
        regr_slope(log_attendance, "edition_year"),
        F.min(log_attendance),
        F.max(log_attendance),
    ).first()
    median, intercept, slope, log_min, log_max = (
        value or 0.0 for value in global_stats
    )

    model = AttendanceModel(median, intercept, slope, (log_min, log_max))
    for columns, prior in factors:
        shrunk_mean = F.sum(log_attendance - col("log_estimate")) / (count("*") + prior)
        effects = materialize(
            model.with_log_estimate(training_matches)
            .withColumn("member", explode(array(*columns)))
            .filter(isnotnull("member"))
            .groupBy("member")
            .agg(shrunk_mean.alias("effect"))
        )
        model = replace(
            model, effects={**model.effects, **dict.fromkeys(columns, effects)}
        )
    return model
