"""Report jobs that read a model directory. Keyword arguments are forwarded to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.reports import editions, finals, matches, teams
from matchmart.reports.book import ReportSelection, publish_reports
from matchmart.scratch import scratch_dir
from matchmart.sources.store import open_model, register_views

# Pre-aggregate matches per venue before the joins to avoid skew from frequently used stadiums.
STAGE_OVERVIEW = """
WITH per_venue AS (
    SELECT edition_id, stage_id, stadium_id,
           count(*) AS match_count, sum(home_goals + away_goals) AS total_goals
    FROM stored_matches
    GROUP BY edition_id, stage_id, stadium_id
),
per_stage AS (
    SELECT edition_id, stage_id,
           CAST(sum(match_count) AS BIGINT) AS match_count,
           CAST(sum(total_goals) AS BIGINT) AS total_goals,
           count(DISTINCT city_id) AS city_count
    FROM per_venue LEFT JOIN stored_stadiums USING (stadium_id)
    GROUP BY edition_id, stage_id
)
SELECT edition_year, stage_name, match_count, total_goals, city_count
FROM per_stage JOIN stored_editions USING (edition_id) JOIN stored_stages USING (stage_id)
"""


def report_top_scorers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the teams with the most goals from ``first_year`` to ``last_year``."""
    return teams.top_scorers(open_model(spark, data_dir), **parameters)


def report_underdog_winners(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the teams with the most wins in no more than ``max_editions`` editions."""
    return teams.underdog_winners(open_model(spark, data_dir), **parameters)


def report_best_debuts(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the best team debuts with at least ``min_goals`` goals in that edition."""
    return teams.best_debuts(open_model(spark, data_dir), **parameters)


def report_most_conceded(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the teams that conceded the most goals in a single edition."""
    return teams.most_conceded(open_model(spark, data_dir), **parameters)


def report_scoring_editions(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the teams that scored in the most editions."""
    return teams.scoring_editions(open_model(spark, data_dir), **parameters)


def report_away_wins(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the top teams by away wins, among those with at least ``min_matches`` away matches."""
    return teams.away_wins(open_model(spark, data_dir), **parameters)


def report_group_stage_wins(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the top teams by wins in ``stages``, requiring ``min_matches`` in those stages."""
    return teams.group_stage_wins(open_model(spark, data_dir), **parameters)


def report_rivalries(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the pairs of teams that met most often, and at least ``min_meetings`` times."""
    return teams.rivalries(open_model(spark, data_dir), **parameters)


def report_unbeaten_finalists(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return all teams that played a final (or the given ``stage``) and never lost one."""
    return finals.unbeaten_finalists(open_model(spark, data_dir), **parameters)


def report_finalists_without_title(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return all teams that played a final (or the given ``stage``) and never won one."""
    return finals.finalists_without_title(open_model(spark, data_dir), **parameters)


def report_edition_goals(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the editions with the most goals."""
    return editions.edition_goals(open_model(spark, data_dir), **parameters)


def report_draw_rate(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the editions with the highest draw rate."""
    return editions.draw_rate(open_model(spark, data_dir), **parameters)


def report_lowest_attendance(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the editions with the lowest average attendance."""
    return editions.lowest_attendance(open_model(spark, data_dir), **parameters)


def report_top_attendance(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the matches with the highest attendance."""
    return matches.top_attendance(open_model(spark, data_dir), **parameters)


def report_biggest_home_wins(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the home wins with the largest goal margins."""
    return matches.biggest_home_wins(open_model(spark, data_dir), **parameters)


def biggest_wins_either_side(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the largest wins by goal margin, including the away wins the standard report omits."""
    return matches.biggest_wins(open_model(spark, data_dir), **parameters)


def publish_report_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reports: ReportSelection | None = None,
) -> DataFrame:
    """Write all fifteen reports, or the selected ``reports``, and return the table of contents."""
    target_dir = output_dir or scratch_dir(spark, "reports")
    return publish_reports(open_model(spark, data_dir), target_dir, reports)


def query_model_by_sql(
    spark: SparkSession, data_dir: str, *, statement: str = STAGE_OVERVIEW
) -> DataFrame:
    """Run a SQL ``statement`` against the model. Defaults to an overview per edition and stage."""
    register_views(open_model(spark, data_dir))
    return spark.sql(statement)
