"""Standalone jobs for each load step, reading from a data directory.

Jobs that write accept an ``output_dir``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchmart.load import clean
from matchmart.load.dimensions import (
    link_to_cities,
    build_dimension,
    validate_team_initials,
)
from matchmart.load.facts import NAMED_COLUMNS, flat_matches, with_names
from matchmart.load.normalize import normalize
from matchmart.operators.blocks import BLOCK, BlockPartitioner
from matchmart.schema import CITIES, EDITIONS, OFFICIALS, STADIUMS, STAGES, TEAMS, Table
from matchmart.scratch import scratch_dir
from matchmart.session import fits_in_one_task, map_concurrently
from matchmart.sources.store import open_model, write_model
from matchmart.sources.tables import read_raw, replace_table, table_path

FLAT_TABLE = "flat_matches"


def _write_dimension(
    members: DataFrame, table: Table, output_dir: str | None
) -> DataFrame:
    target_dir = output_dir or scratch_dir(members.sparkSession, "dimension")
    return replace_table(members, table_path(target_dir, table.name))


def clean_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the raw rows that have a year and a match id."""
    return clean.get_typed_rows(read_raw(spark, data_dir))


def split_official_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each raw row's officials by role, splitting them into name and country."""
    return clean.extract_official_mentions(read_raw(spark, data_dir))


def load_editions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edition dimension from the export's years, with ids assigned in year order."""
    return _write_dimension(
        build_dimension(read_raw(spark, data_dir), EDITIONS), EDITIONS, output_dir
    )


def load_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the city dimension, with ids assigned in name order."""
    return _write_dimension(
        build_dimension(read_raw(spark, data_dir), CITIES), CITIES, output_dir
    )


def load_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stage dimension, with ids assigned in name order."""
    return _write_dimension(
        build_dimension(read_raw(spark, data_dir), STAGES), STAGES, output_dir
    )


def load_officials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the officials dimension from the three role columns, with ids in name order."""
    officials = build_dimension(read_raw(spark, data_dir), OFFICIALS)
    return _write_dimension(officials, OFFICIALS, output_dir)


def load_stadiums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stadium dimension, with one row per stadium name and city."""
    raw = read_raw(spark, data_dir)
    members = map_concurrently(
        spark, lambda table: build_dimension(raw, table), [STADIUMS, CITIES]
    )
    stadiums = link_to_cities(members[STADIUMS], members[CITIES])
    return _write_dimension(stadiums, STADIUMS, output_dir)


def load_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the team dimension. Flag conflicting initials, or raise on them if ``strict``."""
    teams = build_dimension(read_raw(spark, data_dir), TEAMS)
    if strict:
        validate_team_initials(teams)
    return _write_dimension(teams, TEAMS, output_dir)


def load_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension and fact tables, and return the matches with ids resolved to names."""
    target_dir = output_dir or scratch_dir(spark, "model")
    model = write_model(normalize(read_raw(spark, data_dir)), target_dir)
    return with_names(model.matches, model, col("official_name")).select(*NAMED_COLUMNS)


def flatten_match_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model as one wide table with the export's columns, partitioned by edition year."""
    model = open_model(spark, data_dir)
    # Each write task sorts its wide rows by edition, so split a large input across tasks.
    partitioner = (
        None
        if fits_in_one_task([model.matches])
        else BlockPartitioner.sized_for("match_id", model.matches)
    )
    flat = flat_matches(model, partitioner).drop(BLOCK)
    target_dir = output_dir or scratch_dir(spark, "flat")
    return replace_table(
        flat, table_path(target_dir, FLAT_TABLE), partition_by="edition_year"
    )
