"""Job entry points for running analytics on a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.analytics import matchdays, records, timelines
from matchmart.sources.store import open_model
from matchmart.views import appearances


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per match, one from each team's perspective."""
    return appearances(open_model(spark, data_dir).matches).select(
        "match_id",
        "team_id",
        "opponent_id",
        "edition_id",
        "stage_id",
        "is_home",
        "goals_for",
        "goals_against",
        "won",
        "lost",
    )


def team_all_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time statistics for every team."""
    return records.all_time_records(open_model(spark, data_dir))


def edition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams within every edition."""
    return records.standings(open_model(spark, data_dir))


def edition_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, goals and teams per edition."""
    return records.edition_summaries(open_model(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head statistics for every pair of teams that played each other."""
    return records.head_to_head(open_model(spark, data_dir))


def halftime_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins after trailing and losses after leading at half-time."""
    return records.comebacks(open_model(spark, data_dir).matches)


def team_form_before_match(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Compute each team's pre-match running totals and form over its last ``recent`` matches."""
    return timelines.form_before_match(open_model(spark, data_dir), **parameters)


def longest_unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest unbeaten run."""
    return timelines.longest_unbeaten_runs(open_model(spark, data_dir))


def attendance_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that set a stadium or all-time attendance record."""
    return timelines.attendance_records(open_model(spark, data_dir))


def venue_attendance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match counts and attendance per stadium, per city and overall."""
    return matchdays.venue_totals(open_model(spark, data_dir))


def kickoff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match counts and attendance by kick-off date and hour."""
    return matchdays.calendar(open_model(spark, data_dir).matches)


def official_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each official's match counts by role, edition count and most frequent colleague."""
    return matchdays.workloads(open_model(spark, data_dir))
