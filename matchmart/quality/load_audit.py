"""Audit the data that a load silently drops, coerces or overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from matchmart.functions.numbers import (
    DECIMAL,
    INTEGER,
    extract_leading_number,
    to_integer,
)
from matchmart.functions.text import blank_to_null
from matchmart.load.clean import (
    INTEGER_COLUMNS,
    deduplicate_loadable_rows,
    rejection_reason,
    get_loadable_rows,
    extract_official_mentions,
    extract_team_mentions,
)
from matchmart.load.facts import flat_matches
from matchmart.model import Model
from matchmart.operators.blocks import BLOCK, BlockPartitioner
from matchmart.operators.bloom import prefilter_by_keys
from matchmart.operators.lookup import join_lookup
from matchmart.schema import CSV_HEADERS, SIDES
from matchmart.scratch import materialize
from matchmart.views import outcome


def find_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that a load drops, unmodified, with a ``reason`` column.

    A valid row is dropped as a ``'repeat'`` if an earlier row, ``kept_row_no``, has its match id.
    """
    duplicate_ids = materialize(
        get_loadable_rows(raw)
        .groupBy(col("match_id").alias("_id"))
        .agg(F.min("row_no").alias("kept_row_no"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    with_reason = raw.withColumn("reason", rejection_reason())
    # Only valid rows whose id may be duplicated need the join.
    valid_rows = with_reason.filter(isnull("reason")).withColumn(
        "_id", to_integer("match_id")
    )
    duplicates = (
        join_lookup(
            prefilter_by_keys(valid_rows, duplicate_ids, ["_id"]), duplicate_ids, "_id"
        )
        .filter(col("row_no") > col("kept_row_no"))
        .select(*raw.columns, lit("repeat").alias("reason"), "kept_row_no")
    )
    return duplicates.unionByName(
        with_reason.filter(isnotnull("reason")), allowMissingColumns=True
    )


def reconcile_load_counts(raw: DataFrame) -> DataFrame:
    """Count the raw, loaded, duplicate and invalid rows for each year given in the export.

    Rows without a usable year are counted under a null year.
    """
    year = to_integer(blank_to_null("edition_year")).alias("edition_year")
    source_rows = raw.select(
        year, lit(False).alias("loaded"), rejection_reason().alias("fault")
    )
    loaded_rows = deduplicate_loadable_rows(raw).select(
        "edition_year", lit(True).alias("loaded")
    )
    raw_count = count_if(~col("loaded"))
    loaded_count = count_if("loaded")
    return (
        source_rows.unionByName(loaded_rows, allowMissingColumns=True)
        .groupBy("edition_year")
        .agg(
            raw_count.alias("raw_rows"),
            loaded_count.alias("loaded_rows"),
            (raw_count - loaded_count - count("fault")).alias("repeated_rows"),
            count("fault").alias("faulty_rows"),
        )
    )


def find_malformed_numbers(raw: DataFrame) -> DataFrame:
    """Return the malformed numeric fields and the values that the load parses from them."""

    def find_malformed(columns: list[str], pattern: str) -> DataFrame:
        return (
            raw.unpivot("row_no", columns, "column_name", "raw_value")
            .filter(~col("raw_value").rlike(rf"\A *(?>{pattern}) *\z"))
            .withColumn("read_as", extract_leading_number("raw_value", pattern))
        )

    return find_malformed(list(INTEGER_COLUMNS), INTEGER).union(
        find_malformed(["attendance"], DECIMAL)
    )


def find_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Return conflicting team initials and official countries, each with its count and first row.

    Null and the empty string each count as a distinct value.
    """
    member_key = ["kind", "member_name"]
    teams = extract_team_mentions(raw).select(
        lit("team"), "team_name", "initials", "row_no"
    )
    officials = extract_official_mentions(raw).select(
        lit("official"), "official_name", "country", "row_no"
    )
    value_counts = materialize(
        teams.union(officials)
        .toDF(*member_key, "attribute_value", "row_no")
        .groupBy(*member_key, "attribute_value")
        .agg(count("*").alias("mentions"), F.min("row_no").alias("first_row_no"))
    )
    conflicting_members = (
        value_counts.groupBy(*member_key).count().filter(col("count") > 1)
    )
    return join_lookup(value_counts, conflicting_members, member_key, "left_semi")


def find_changed_scores(raw: DataFrame, matches: DataFrame) -> DataFrame:
    """Return stored matches whose score differs in an export. An insert-only load ignores them."""
    export_columns, stored_columns = (
        [f"{source}_{side}_goals" for side in SIDES] for source in ("export", "stored")
    )
    score_columns = ["home_goals", "away_goals"]
    export = deduplicate_loadable_rows(raw).select("match_id", "row_no", *score_columns)
    return (
        export.toDF("match_id", "row_no", *export_columns)
        .join(
            matches.select("match_id", *score_columns).toDF(
                "match_id", *stored_columns
            ),
            "match_id",
        )
        .filter(array(*export_columns) != array(*stored_columns))
        .withColumn(
            "outcome_changed", outcome(*export_columns) != outcome(*stored_columns)
        )
    )


def find_round_trip_mismatches(raw: DataFrame, model: Model) -> DataFrame:
    """Return every field that differs between a loaded row and the denormalised model.

    An empty result means that normalisation was lossless. Fields are compared after casting.
    """
    columns = [name for name in CSV_HEADERS.values() if name != "match_id"]
    stack_args = ", ".join(
        f"'{name}', string(loaded.{name}), string(modelled.{name})" for name in columns
    )
    partitioner = BlockPartitioner.sized_for("match_id", raw, model.matches)
    join_inputs = {
        "loaded": deduplicate_loadable_rows(raw, partitioner),
        "modelled": flat_matches(model, partitioner),
    }
    loaded, modelled = (
        df.select(BLOCK, "match_id", struct(*columns).alias(name))
        for name, df in join_inputs.items()
    )
    return (
        partitioner.pair(loaded, modelled)
        .filter("loaded <> modelled")
        .selectExpr("match_id", f"stack({len(columns)}, {stack_args})")
        .toDF("match_id", "column_name", "raw_value", "model_value")
        .filter("raw_value IS DISTINCT FROM model_value")
    )
