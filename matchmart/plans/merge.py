"""Adding an export to an existing model without rebuilding it.

The jobs work on a copy of the model in ``output_dir``, which is made on first use. If that is the
model's own folder, they change the model in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchmart.functions.numbers import to_integer
from matchmart.load.dimensions import extend_dimension, extend_dimensions, get_max_id
from matchmart.load.facts import match_facts
from matchmart.load.normalize import append_members
from matchmart.model import Model
from matchmart.quality.integrity import row_counts, validate_constraints
from matchmart.schema import MATCHES, OFFICIALS, Table
from matchmart.scratch import cached, materialize, scratch_dir, scratch_scope
from matchmart.sources.store import open_model, read_model, get_or_create_working_tables
from matchmart.sources.tables import read_raw
from matchmart.sources.upsert import KeyedTable


def merge_export(raw: DataFrame, tables: Mapping[Table, KeyedTable]) -> None:
    """Append an export's new members and matches to the tables of a model.

    Existing rows and ids stay. The additions are validated first and appended parents first, so
    a merge that stops leaves a sound model and the next one adds only what is still missing.
    """
    with scratch_scope(raw.sparkSession):
        added, dimensions = extend_dimensions(raw, read_model(tables))
        matches = tables[MATCHES]
        stored = matches.keys_near(raw.select(to_integer("match_id").alias("match_id")))
        added[MATCHES] = match_facts(raw, dimensions, stored).select(*MATCHES.columns)
        with cached(added[MATCHES]):
            validate_constraints(Model.of(added), parents=dimensions)
            append_members(added, tables)
            matches.append(added[MATCHES])


def merge_export_into_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw export into a working copy of the model, and count what each table gained."""
    tables = get_or_create_working_tables(
        open_model(spark, data_dir), output_dir or scratch_dir(spark, "model")
    )

    def counts(name: str) -> DataFrame:
        counted = row_counts(read_model(tables), lambda table: table.stored_name)
        return counted.toDF("table_name", name)

    before = materialize(counts("rows_before"))
    merge_export(read_raw(spark, data_dir), tables)
    return (
        before.join(counts("rows_after"), "table_name")
        .withColumn("rows_added", col("rows_after") - col("rows_before"))
        .select("table_name", "rows_before", "rows_added", "rows_after")
    )


def insert_new_officials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the raw export's unknown officials to a working copy of the stored ones."""
    stored = open_model(spark, data_dir)
    last_stored_id = get_max_id(stored.officials, OFFICIALS)
    tables = get_or_create_working_tables(
        stored, output_dir or scratch_dir(spark, "officials"), [OFFICIALS]
    )
    with scratch_scope(spark):
        extension = extend_dimension(
            read_raw(spark, data_dir), read_model(tables), OFFICIALS
        )
        tables[OFFICIALS].append(extension.added)
    return (
        tables[OFFICIALS]
        .read()
        .withColumn("is_new", col("official_id") > last_stored_id)
    )
