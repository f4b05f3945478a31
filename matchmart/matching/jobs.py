"""Name matching jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.matching import officials, teams
from matchmart.sources.tables import read_raw


def similar_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw export's team names that differ only by case or by one character."""
    return teams.find_similar_names(read_raw(spark, data_dir))


def resolve_official_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the spelling variants of officials in the raw export to canonical identities."""
    return officials.resolve_identities(read_raw(spark, data_dir))
