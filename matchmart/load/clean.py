"""Type casting and validation of raw match rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from matchmart.functions.numbers import to_double, to_integer
from matchmart.functions.text import (
    blank_to_null,
    is_filled,
    has_official_format,
    official_country,
    official_name,
)
from matchmart.operators.blocks import BlockPartitioner
from matchmart.operators.rows import first_per_key
from matchmart.schema import CSV_HEADERS, GOAL_COLUMNS, ROLES, SIDES

INTEGER_COLUMNS = ("match_id", "edition_year", *GOAL_COLUMNS)
KEY_COLUMNS = ("edition_year", "match_id")


class ColumnRequirements(NamedTuple):
    """Columns that must not be blank, and columns that must parse as integers."""

    filled: Sequence[str] = ()
    integers: Sequence[str] = ()


# Validation rules for raw rows, keyed by rejection reason. An empty score is parsed as 0, so only
# a null or overflowing score is rejected.
REQUIREMENTS = {
    "no_year_or_id": ColumnRequirements(filled=KEY_COLUMNS, integers=KEY_COLUMNS),
    "no_stage": ColumnRequirements(filled=["stage_name"]),
    "no_venue": ColumnRequirements(filled=["stadium_name", "city_name"]),
    "no_team": ColumnRequirements(filled=["home_team_name", "away_team_name"]),
    "no_score": ColumnRequirements(integers=["home_goals", "away_goals"]),
}

# Columns not listed here are only trimmed.
_CONVERSIONS = {
    **dict.fromkeys(INTEGER_COLUMNS, to_integer),
    "attendance": to_double,
    "win_note": blank_to_null,
}


def _cast_columns(raw_df: DataFrame) -> DataFrame:
    columns = [
        _CONVERSIONS.get(name, trim)(name).alias(name) for name in CSV_HEADERS.values()
    ]
    return raw_df.select("row_no", *columns)


def _all_filled(columns: Sequence[str]) -> Column:
    return reduce(and_, map(is_filled, columns))


def rejection_reason() -> Column:
    """Return a raw row's first rejection reason, or null if the row is valid."""
    reasons = []
    for reason, rule in REQUIREMENTS.items():
        values = [*map(blank_to_null, rule.filled), *map(to_integer, rule.integers)]
        reasons.append(when(reduce(or_, map(isnull, values)), reason))
    return coalesce(*reasons)


def get_typed_rows(raw_df: DataFrame) -> DataFrame:
    """Trim and cast the rows that have a year and a match id, keeping duplicates."""
    return _cast_columns(raw_df.filter(_all_filled(KEY_COLUMNS)))


def get_loadable_rows(raw_df: DataFrame) -> DataFrame:
    """Trim and cast the rows that pass validation, keeping duplicates."""
    required_columns = [
        column for rule in REQUIREMENTS.values() for column in rule.filled
    ]
    integer_columns = [
        column for rule in REQUIREMENTS.values() for column in rule.integers
    ]
    typed_df = _cast_columns(raw_df.filter(_all_filled(required_columns)))
    # The generator blocks predicate pushdown of the null filter. Otherwise Spark would cast every
    # number twice, in a generated method too large for the JVM to compile.
    other_columns = [
        column for column in typed_df.columns if column not in integer_columns
    ]
    return typed_df.select(
        *other_columns, inline(array(struct(*integer_columns)))
    ).dropna(subset=integer_columns)


def deduplicate_loadable_rows(
    raw_df: DataFrame, partitioner: BlockPartitioner | None = None
) -> DataFrame:
    """Return the first valid row per match id. An invalid row never hides a later valid one.

    If ``partitioner`` is given, the result is partitioned into its blocks.
    """
    if partitioner:
        return partitioner.deal_firsts(get_loadable_rows(raw_df), ["row_no"])
    return first_per_key(get_loadable_rows(raw_df), ["match_id"], ["row_no"])


def extract_team_mentions(raw_df: DataFrame) -> DataFrame:
    """Return ``row_no``, ``side_no`` (home is 0), ``team_name`` and ``initials`` per named side."""
    names = array(*(trim(f"{side}_team_name") for side in SIDES))
    initials = when(col("side_no") == 0, col("home_initials")).otherwise(
        col("away_initials")
    )
    return (
        raw_df.select("*", posexplode(names).alias("side_no", "team_name"))
        .filter(col("team_name") != "")
        .select("row_no", "side_no", "team_name", trim(initials).alias("initials"))
    )


def extract_official_values(raw_df: DataFrame) -> DataFrame:
    """Unpivot well-formed officials into ``row_no``, ``role_no`` (referee is 0) and ``value``."""
    return raw_df.select(
        "row_no", posexplode(array(*ROLES)).alias("role_no", "value")
    ).filter(has_official_format("value"))


def split_official(values: DataFrame) -> DataFrame:
    """Replace a ``value`` of the form ``NAME (COUNTRY)`` with ``official_name`` and ``country``."""
    parsed_columns = {
        "official_name": official_name("value"),
        "country": official_country("value"),
    }
    return values.withColumns(parsed_columns).drop("value")


def extract_official_mentions(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw row and role that names an official, split into name and country."""
    role_name = get(lit(list(ROLES)), "role_no").alias("role_name")
    return split_official(extract_official_values(raw_df)).select(
        "row_no", role_name, "official_name", "country"
    )
