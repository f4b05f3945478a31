"""End-to-end pipelines from raw exports to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from matchmart.load.clean import deduplicate_loadable_rows
from matchmart.operators.rows import top_k
from matchmart.plans.rebuild import rebuild_model
from matchmart.quality.integrity import row_counts
from matchmart.reports.book import publish_reports
from matchmart.reports.teams import goals_by_team
from matchmart.sources.csv_import import import_csv_folder
from matchmart.sources.tables import read_raw, replace_table, table_path

REPORTS_FOLDER = "reports"
AUDIT_TABLE = "row_counts"


def run_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Import a folder of CSV exports, rebuild the model, write all reports and audit the load."""
    raw = import_csv_folder(spark, input_dir, output_dir)
    model = rebuild_model(raw, output_dir, strict=strict)
    publish_reports(model, f"{output_dir}/{REPORTS_FOLDER}")
    return replace_table(row_counts(model), table_path(output_dir, AUDIT_TABLE))


def raw_to_top_scorers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2002,
    last_year: int = 2010,
    limit: int = 10,
) -> DataFrame:
    """Return the top-scoring teams from a raw export, matching the report after a full rebuild.

    Nothing is persisted, so team names serve as ids. The year filter is applied after
    deduplication, because a match's year is determined by its first row.
    """
    matches = (
        deduplicate_loadable_rows(read_raw(spark, data_dir))
        .filter(col("edition_year").between(first_year, last_year))
        .withColumnsRenamed(
            {"home_team_name": "home_team_id", "away_team_name": "away_team_id"}
        )
    )
    totals = goals_by_team(matches).withColumnRenamed("team_id", "team")
    return top_k(totals, [desc("total_goals"), "team"], limit)
