"""Validate a model against its unique, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
)

from matchmart.model import Model
from matchmart.operators.constraints import (
    count_nulls,
    find_orphan_keys,
    find_duplicate_keys,
)
from matchmart.operators.rows import union_all
from matchmart.schema import CITIES, DIMENSIONS, MATCHES, STADIUMS, TABLES, Table
from matchmart.session import map_concurrently

MAX_REPORTED_VIOLATIONS_PER_TABLE = 10


class IntegrityError(ValueError):
    """Raised when rows about to be written violate the model's constraints."""


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def row_counts(
    model: Model, get_name: Callable[[Table], str] = lambda table: table.name
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each of the seven tables."""
    return union_all(
        _with_table_name(
            model[table].agg(count("*").alias("row_count")), get_name(table)
        )
        for table in TABLES
    )


def find_key_violations(
    df: DataFrame, table_name: str, unique_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the duplicate values of each unique key."""
    duplicates = union_all(
        find_duplicate_keys(df, key).select(
            lit(",".join(key)).alias("key_columns"),
            concat_ws("|", *key).alias("key_value"),
            "copies",
        )
        for key in unique_keys
    )
    return _with_table_name(duplicates, table_name)


def count_required_column_nulls(
    df: DataFrame, table_name: str, table: Table
) -> DataFrame:
    """Return the null count for each required column of ``table``, including zero counts."""
    return _with_table_name(count_nulls(df, table.required_columns), table_name)


def find_foreign_key_violations(
    df: DataFrame, table_name: str, table: Table, model: Model
) -> DataFrame:
    """Return foreign keys with no parent row in the model. ``df`` has the schema of ``table``."""
    orphans = union_all(
        find_orphan_keys(df, columns, model[parent], parent.key)
        for parent, columns in table.columns_by_parent.items()
    )
    return _with_table_name(orphans, table_name)


def find_violations(df: DataFrame, table: Table, parents: Model) -> DataFrame:
    """Return one message for each constraint violation in a table's rows."""

    def format_violations(
        violations: DataFrame, template: str, *columns: str
    ) -> DataFrame:
        return violations.select(
            format_string(f"{table.name}: {template}", *columns)
        ).toDF("violation")

    duplicates = find_key_violations(df, table.name, table.unique_keys)
    null_counts = count_nulls(df, table.required_columns).filter(col("null_count") > 0)
    messages = [
        format_violations(
            duplicates, "%s = %s is repeated", "key_columns", "key_value"
        ),
        format_violations(null_counts, "%s has nulls", "column_name"),
    ]
    if table.parents:
        orphans = find_foreign_key_violations(df, table.name, table, parents)
        messages.append(
            format_violations(
                orphans, "%s = %d is unknown", "column_name", "missing_id"
            )
        )
    return union_all(messages)


def validate_constraints(model: Model, parents: Model | None = None) -> None:
    """Raise ``IntegrityError`` if any table violates a constraint.

    Foreign keys are checked against ``parents``, which is needed if ``model`` holds only new rows.
    """

    def collect_violations(table: Table) -> list[str]:
        violations = find_violations(model[table], table, parents or model).orderBy(
            "violation"
        )
        return [
            row.violation for row in violations.take(MAX_REPORTED_VIOLATIONS_PER_TABLE)
        ]

    violations_by_table = map_concurrently(
        model.matches.sparkSession, collect_violations, TABLES
    )
    if any(violations_by_table.values()):
        raise IntegrityError(
            "; ".join(chain.from_iterable(violations_by_table.values()))
        )


def find_unused_members(model: Model) -> DataFrame:
    """Return dimension rows that no match references. Cities are referenced through stadiums."""
    used_keys = {
        parent: model.matches.select(
            explode(array(*columns)).alias(parent.key)
        ).distinct()
        for parent, columns in MATCHES.columns_by_parent.items()
    }
    used_stadiums = model.stadiums.join(used_keys[STADIUMS], STADIUMS.key, "left_semi")
    used_keys[CITIES] = used_stadiums.select(CITIES.key).distinct()

    def find_unused(table: Table) -> DataFrame:
        members = model[table].join(used_keys[table], table.key, "left_anti")
        name = col(table.natural_key[0]).cast("string")
        return members.select(
            col(table.key).alias("member_id"), name.alias("member_name")
        )

    return union_all(
        _with_table_name(find_unused(table), table.stored_name) for table in DIMENSIONS
    )
