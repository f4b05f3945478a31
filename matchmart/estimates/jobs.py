"""Job entry points for approximate aggregates. Keyword parameters control precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.estimates import sketches
from matchmart.scratch import scratch_dir
from matchmart.sources.store import open_model
from matchmart.sources.tables import read_raw, replace_table, table_path
from matchmart.views import matches_with_year

SUMMARIES_TABLE = "pairing_summaries"


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's cardinality from the raw export."""
    return sketches.estimate_dimension_sizes(read_raw(spark, data_dir))


def approx_frequent_teams(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Find the most frequent team names in the raw export, with approximate counts."""
    return sketches.estimate_frequent_teams(read_raw(spark, data_dir), **parameters)


def approx_attendance_quantiles(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Estimate attendance percentiles per edition and over all editions."""
    return sketches.estimate_attendance_quantiles(
        matches_with_year(open_model(spark, data_dir)), **parameters
    )


def approx_pairings_to_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pairing sketches and use them to estimate per-edition and cumulative distinct counts."""
    summaries = sketches.build_pairing_summaries(
        matches_with_year(open_model(spark, data_dir))
    )
    path = table_path(output_dir or scratch_dir(spark, "summaries"), SUMMARIES_TABLE)
    return sketches.estimate_cumulative_pairings(replace_table(summaries, path))
