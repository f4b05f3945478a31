"""Running aggregates over matches ordered by edition year, then match id.

Matches may be heavily skewed towards one team or stadium, so no window spans a key's full history.
Windows are also partitioned by year and match id bucket. Ids are unique, so buckets stay balanced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
)

from matchmart.model import Model
from matchmart.operators.running import (
    with_quantile_buckets,
    with_preceding_aggregates,
    with_trailing_sums,
)
from matchmart.schema import EDITIONS, MATCHES
from matchmart.scratch import materialize
from matchmart.views import (
    appearances,
    exclude_self_matches,
    matches_with_year,
    goal_margin,
    points,
)


def _banded_matches(model: Model) -> DataFrame:
    bucketed = with_quantile_buckets(model.matches, "match_id", "id_band")
    return matches_with_year(Model.of({MATCHES: bucketed, EDITIONS: model.editions}))


def _with_prior_aggregates(
    df: DataFrame, group_cols: list[str], **aggregates: Mapping[str, Column]
) -> DataFrame:
    return with_preceding_aggregates(
        df, group_cols, ["edition_year", "id_band"], ["match_id"], **aggregates
    )


def form_before_match(model: Model, recent: int = 5) -> DataFrame:
    """Compute each team's pre-match running totals and form over its last ``recent`` matches."""
    cumulative_sums = {
        "prior_matches": lit(1),
        "prior_wins": col("won").cast("int"),
        "prior_goals": col("goals_for"),
    }
    trailing_sums = {
        "form_points": col("points"),
        "form_goal_difference": col("margin"),
    }
    team_appearances = appearances(
        exclude_self_matches(_banded_matches(model))
    ).withColumns({"points": points(), "margin": goal_margin()})
    running_totals = _with_prior_aggregates(
        team_appearances, ["team_id"], sums=cumulative_sums
    )
    return with_trailing_sums(
        running_totals, ["team_id"], "prior_matches", recent, trailing_sums
    ).select("match_id", "team_id", *cumulative_sums, *trailing_sums)


def longest_unbeaten_runs(model: Model) -> DataFrame:
    """Return each team's longest unbeaten run, choosing the earliest on ties."""
    team_appearances = appearances(exclude_self_matches(_banded_matches(model)))
    sort_key = struct("edition_year", "match_id")
    # Gaps and islands: matches in the same run have the same number of preceding defeats.
    runs = (
        _with_prior_aggregates(
            team_appearances, ["team_id"], sums={"defeats": col("lost").cast("int")}
        )
        .filter(~col("lost"))
        .groupBy("team_id", "defeats")
        .agg(
            count("*").alias("run_length"),
            count_if("won").alias("wins"),
            F.min(sort_key)["match_id"].alias("first_match_id"),
            F.max(sort_key)["match_id"].alias("last_match_id"),
        )
    )
    run_stats = struct("run_length", "wins", "first_match_id", "last_match_id")
    longest_run = max_by(run_stats, struct("run_length", -col("defeats")))
    return (
        runs.groupBy("team_id").agg(longest_run.alias("run")).select("team_id", "run.*")
    )


def attendance_records(model: Model) -> DataFrame:
    """Return matches with higher attendance than any earlier match in the same stadium."""
    attendance = col("attendance")

    def is_new_record(record_col: str) -> Column:
        return coalesce(attendance > col(record_col), lit(True))

    eligible_matches = _banded_matches(model).filter(
        attendance.isNotNull() & isnotnull("stadium_id")
    )
    output_cols = [
        "match_id",
        "stadium_id",
        "edition_year",
        "attendance",
        "previous_record",
    ]
    stadium_records = materialize(
        _with_prior_aggregates(
            eligible_matches, ["stadium_id"], maxima={"previous_record": attendance}
        )
        .filter(is_new_record("previous_record"))
        .select(*output_cols, "id_band")
    )
    # Every all-time record is also a stadium record, so only stadium records need to be scanned.
    return _with_prior_aggregates(
        stadium_records, [], maxima={"best_anywhere": attendance}
    ).select(*output_cols, is_new_record("best_anywhere").alias("all_time_record"))
