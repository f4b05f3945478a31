"""Normalise a raw export into a new model, or append new members to an existing one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchmart.load.dimensions import build_dimensions, validate_team_initials
from matchmart.load.facts import match_facts
from matchmart.model import Model
from matchmart.schema import DIMENSIONS, MATCHES, TEAMS, Table
from matchmart.session import map_concurrently
from matchmart.sources.tables import conform_to_schema
from matchmart.sources.upsert import KeyedTable


def normalize(raw: DataFrame, *, strict: bool = False) -> Model:
    """Build the star schema from an export. Dimension ids are assigned eagerly; matches stay lazy.

    Teams with conflicting initials keep their first-seen initials and are flagged. With ``strict``,
    a conflict fails the load.
    """
    dimensions = build_dimensions(raw)
    if strict:
        validate_team_initials(dimensions[TEAMS])
    matches = conform_to_schema(match_facts(raw, Model.of(dimensions)), MATCHES)
    return Model.of(dimensions | {MATCHES: matches})


def append_members(
    new_members: Mapping[Table, DataFrame], tables: Mapping[Table, KeyedTable]
) -> None:
    """Append new members to the stored dimension tables.

    Parent tables are written first, so an interrupted load never leaves a stadium without its city.
    """

    def append(table: Table) -> None:
        # Skip empty appends: each would still write a file, once per streaming micro-batch.
        if not new_members[table].isEmpty():
            tables[table].append(new_members[table])

    for has_parents in (False, True):
        level_tables = [
            table for table in DIMENSIONS if bool(table.parents) == has_parents
        ]
        map_concurrently(new_members[TEAMS].sparkSession, append, level_tables)
