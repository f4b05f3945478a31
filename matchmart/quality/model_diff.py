"""Find the rows that rebuilding a model from an export would add, drop or change.

Surrogate keys differ between models, so rows are compared by natural key. No rebuild is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when

from matchmart.functions.text import official_name
from matchmart.load.clean import deduplicate_loadable_rows
from matchmart.load.dimensions import (
    CANDIDATE_EXTRACTORS,
    natural_key_columns,
    get_venues,
)
from matchmart.load.facts import NAMED_COLUMNS, with_names
from matchmart.model import Model
from matchmart.operators.blocks import BLOCK, BlockPartitioner
from matchmart.operators.rows import first_per_key, union_all
from matchmart.schema import DIMENSIONS, OFFICIALS, ROLES, STADIUMS, TEAMS, TEXT, Table
from matchmart.scratch import materialize

_ATTRIBUTES = {TEAMS: ["initials"], OFFICIALS: ["country"]}


def _version_struct(value_columns: Sequence[str]) -> Column:
    return struct(lit(True).alias("present"), *value_columns)


def _diff_versions(
    kind: str,
    versions: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the keys whose ``old`` or ``new`` version is missing, or whose versions differ."""
    old, new = col("old"), col("new")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(value_columns)
    )
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    return versions.filter(~old.eqNullSafe(new)).select(
        lit(kind).alias("kind"),
        col(key_columns[0]).cast(TEXT).alias("natural_key"),
        (col(key_columns[1]) if key_columns[1:] else lit(None).cast(TEXT)).alias(
            "city_name"
        ),
        change_kind.alias("change_kind"),
        when(old != new, concat_ws(",", *changed_columns)).alias("changed_columns"),
    )


def diff_against_rebuild(raw: DataFrame, model: Model) -> DataFrame:
    """Return each ``added``, ``dropped`` or ``changed`` member or match, with its changed columns.

    Stadiums are keyed by name and ``city_name``. Stored duplicates resolve to the lowest id.
    """
    candidates = {table: CANDIDATE_EXTRACTORS[table](raw) for table in DIMENSIONS}
    candidates[OFFICIALS] = materialize(candidates[OFFICIALS])

    def diff_dimension(table: Table) -> DataFrame:
        kind = table.key.removesuffix("_id")
        natural_key = natural_key_columns(table)
        stored = get_venues(model) if table is STADIUMS else model[table]
        stored = first_per_key(stored, natural_key, [table.key])
        value_columns = _ATTRIBUTES.get(table, [])
        old = stored.select(*natural_key, _version_struct(value_columns).alias("old"))
        new = candidates[table].select(
            *natural_key, _version_struct(value_columns).alias("new")
        )
        return _diff_versions(
            kind, old.join(new, natural_key, "full"), natural_key, value_columns
        )

    official_names = {role: official_name(role) for role in ROLES}
    if candidates[OFFICIALS].filter(col("official_name") == "").isEmpty():
        official_names = {
            role: nullif(name, lit("")) for role, name in official_names.items()
        }
    partitioner = BlockPartitioner.sized_for("match_id", raw, model.matches)
    rebuilt = deduplicate_loadable_rows(raw, partitioner).withColumns(official_names)
    stored = with_names(model.matches, model, col("official_name"), partitioner)
    key_columns = NAMED_COLUMNS[:1]
    value_columns = NAMED_COLUMNS[1:]
    versions = partitioner.pair(
        rebuilt.select(
            BLOCK, *key_columns, _version_struct(value_columns).alias("new")
        ),
        stored.select(BLOCK, *key_columns, _version_struct(value_columns).alias("old")),
    )
    match_diff = _diff_versions("match", versions, key_columns, value_columns)
    return union_all([*map(diff_dimension, DIMENSIONS), match_diff])
