"""Jobs that run the data quality checks against a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchmart.load.normalize import normalize
from matchmart.operators.rows import union_all
from matchmart.quality import integrity, load_audit, model_diff, plausibility, profile
from matchmart.schema import (
    DIMENSIONS,
    FIXTURE_KEY,
    MATCHES,
    RAW_TEXT_COLUMNS,
    STADIUMS,
)
from matchmart.scratch import scratch_dir
from matchmart.sources.store import open_model, write_model
from matchmart.sources.tables import (
    FEED_TABLE,
    read_feed,
    read_raw,
    replace_table,
    table_path,
)

DROPPED_TABLE = "dropped_raw_rows"
DEPENDENCY_COLUMNS = (
    "match_id",
    "edition_year",
    "stage_name",
    "stadium_name",
    "city_name",
    "home_team_name",
    "home_initials",
)


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the model's seven tables."""
    return integrity.row_counts(
        open_model(spark, data_dir), lambda table: table.stored_name
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that would be duplicated if the feed were appended without validation."""
    model = open_model(spark, data_dir)
    matches = model.matches.unionByName(
        read_feed(spark, data_dir).select(*MATCHES.columns)
    )
    checks = [
        (model[table], table.stored_name, table.unique_keys) for table in DIMENSIONS
    ]
    checks.append((matches, MATCHES.stored_name, [*MATCHES.unique_keys, FIXTURE_KEY]))
    return union_all(integrity.find_key_violations(*check) for check in checks)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required match column, for both the stored matches and the feed."""
    tables = {
        MATCHES.stored_name: open_model(spark, data_dir).matches,
        FEED_TABLE: read_feed(spark, data_dir),
    }
    return union_all(
        integrity.count_required_column_nulls(df, name, MATCHES)
        for name, df in tables.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the model's nine relationships and in the feed."""
    model = open_model(spark, data_dir)
    checks = [
        (model.matches, MATCHES.stored_name, MATCHES),
        (model.stadiums, STADIUMS.stored_name, STADIUMS),
        (read_feed(spark, data_dir), FEED_TABLE, MATCHES),
    ]
    return union_all(
        integrity.find_foreign_key_violations(*check, model) for check in checks
    )


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dimension members that no match references."""
    return integrity.find_unused_members(open_model(spark, data_dir))


def implausible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matches that pass every constraint but would distort the reports."""
    return plausibility.find_rule_violations(open_model(spark, data_dir).matches)


def unclear_finals(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """List the finals whose winner depends on whether the win note is used."""
    return plausibility.unclear_finals(open_model(spark, data_dir), **parameters)


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows that a load drops to a quarantine table and return the reasons."""
    path = table_path(output_dir or scratch_dir(spark, "quarantine"), DROPPED_TABLE)
    quarantined = replace_table(
        load_audit.find_dropped_rows(read_raw(spark, data_dir)), path
    )
    return quarantined.select("row_no", "reason", "kept_row_no")


def reconcile_load_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's raw row count with its loaded, duplicate and invalid row counts."""
    return load_audit.reconcile_load_counts(read_raw(spark, data_dir))


def misread_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed raw numbers that a load parses only partially or coerces to 0."""
    return load_audit.find_malformed_numbers(read_raw(spark, data_dir))


def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teams with conflicting initials and officials with conflicting countries."""
    return load_audit.find_attribute_conflicts(read_raw(spark, data_dir))


def compare_export_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored matches whose score differs in the raw export."""
    return load_audit.find_changed_scores(
        read_raw(spark, data_dir), open_model(spark, data_dir).matches
    )


def diff_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members and matches that a rebuild from the raw export would add, drop or change."""
    return model_diff.diff_against_rebuild(
        read_raw(spark, data_dir), open_model(spark, data_dir)
    )


def normalization_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw export into a scratch model and list the values that don't round-trip."""
    raw = read_raw(spark, data_dir)
    return load_audit.find_round_trip_mismatches(
        raw, write_model(normalize(raw), scratch_dir(spark, "model"))
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the raw export."""
    return profile.profile_columns(read_raw(spark, data_dir), RAW_TEXT_COLUMNS)


def find_column_dependencies(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = DEPENDENCY_COLUMNS
) -> DataFrame:
    """Measure the functional dependencies between the given raw ``columns``."""
    return profile.measure_functional_dependencies(read_raw(spark, data_dir), columns)
