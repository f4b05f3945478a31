"""Build the fact table by resolving surrogate keys, and denormalise it back to names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    trim,
    when,
    xxhash64,
)

from matchmart.functions.numbers import to_integer
from matchmart.functions.text import is_filled, official_name
from matchmart.load.clean import get_loadable_rows
from matchmart.load.dimensions import (
    VENUE_NAME_COLUMNS,
    natural_key_columns,
    get_venues,
)
from matchmart.model import Model
from matchmart.operators.blocks import (
    BLOCK,
    BlockPartitioner,
    RolePlayingDimension,
    needs_block_join,
)
from matchmart.operators.constraints import find_duplicate_keys
from matchmart.operators.lookup import Lookup, TinyLookup, join_lookups
from matchmart.operators.rows import first_per_key, union_all
from matchmart.schema import (
    CSV_HEADERS,
    GOAL_COLUMNS,
    MATCHES,
    OFFICIALS,
    ROLES,
    SIDES,
    STADIUMS,
    TEAMS,
    TEXT,
    Table,
)
from matchmart.scratch import materialize

# Match columns with natural keys (years and names) in place of the foreign keys.
NAMED_COLUMNS = (
    "match_id",
    "edition_year",
    "stage_name",
    *VENUE_NAME_COLUMNS,
    "home_team_name",
    "away_team_name",
    *ROLES,
    "kickoff_text",
    *GOAL_COLUMNS,
    "attendance",
    "win_note",
)
# Dimensions that grow with the fact table, and the natural key columns for each foreign key.
_GROWING_DIMENSIONS = (STADIUMS, TEAMS, OFFICIALS)
_NATURAL_KEYS_BY_FK = {
    "stadium_id": VENUE_NAME_COLUMNS,
    **{f"{side}_team_id": [f"{side}_team_name"] for side in SIDES},
    **{f"{role}_id": [role] for role in ROLES},
}
_ATTRIBUTES_BY_FK = _NATURAL_KEYS_BY_FK | {
    f"{side}_team_id": [f"{side}_team_name", f"{side}_initials"] for side in SIDES
}
_ATTRIBUTE_FIELDS = ("name", "detail")


def _stadiums_with_city_names(model: Model) -> DataFrame:
    """Return the stadiums with ``city_name``. A newly built dimension already has the column."""
    has_city_name = "city_name" in model.stadiums.columns
    return model.stadiums if has_city_name else materialize(get_venues(model))


def _name_code(names: Sequence[str], seed: int) -> Column:
    """Hash a natural key for use in shuffles. The result is null if its first column is null."""
    return when(isnotnull(names[0]), xxhash64(lit(seed), *names))


def _find_collision_free_seed(members: Mapping[Table, DataFrame]) -> int:
    """Return the first seed that hashes each dimension's natural keys without collisions."""
    # Include the empty name: it is the only lookup key that may be missing from its dimension.
    empty_name = members[OFFICIALS].sparkSession.range(1).select(lit(""))
    officials = members[OFFICIALS].select("official_name").filter("official_name <> ''")
    natural_keys = {
        table: df.select(*natural_key_columns(table)) for table, df in members.items()
    }
    natural_keys[OFFICIALS] = officials.union(empty_name)
    key_columns = ["table", "code"]

    def has_collisions(seed: int) -> bool:
        hashed = union_all(
            df.select(
                lit(table.name), _name_code(df.columns, seed), array(*df.columns)
            ).toDF(*key_columns, "names")
            for table, df in natural_keys.items()
        )
        # Short-circuit so that the natural keys are shuffled only if a hash is duplicated.
        return not any(
            find_duplicate_keys(df, key_columns).isEmpty()
            for df in (hashed, hashed.distinct())
        )

    return next(seed for seed in count() if not has_collisions(seed))


def _select_fact_columns(resolved: DataFrame) -> DataFrame:
    unnamed_flags = (col(role).eqNullSafe("") & isnull(f"{role}_id") for role in ROLES)
    bitmask = sum(
        shiftleft(flag.cast("long"), bit) for bit, flag in enumerate(unnamed_flags)
    )
    return resolved.select(*MATCHES.columns, "row_no", bitmask.alias("unnamed_roles"))


def match_facts(
    raw: DataFrame, dimensions: Model, stored: DataFrame | None = None
) -> DataFrame:
    """Build one fact row per match id not in ``stored``, using its earliest loadable row.

    The dimensions must contain every member of the export exactly once. An official without a
    country is looked up by the empty name, so the role's id is null unless such a member exists.
    The output has the match columns, then ``row_no``, then ``unnamed_roles``, a bitmask of the
    roles left null for that reason.

    Small dimensions are joined before deduplication, so the only shuffle carries ids rather than
    names. With large dimensions, the rows are still shuffled once, carrying hashed natural keys
    that are checked for collisions, and a block join then resolves the ids.
    """
    members = {table: dimensions[table] for table in _GROWING_DIMENSIONS}
    members[STADIUMS] = _stadiums_with_city_names(dimensions)
    members = {
        table: df.select(table.key, *natural_key_columns(table))
        for table, df in members.items()
    }
    officials = {role: official_name(role) for role in ROLES}
    loadable = get_loadable_rows(raw).withColumns(officials)
    lookups = [
        TinyLookup(dimensions.editions, "edition_year", "left"),
        TinyLookup(dimensions.stages, "stage_name", "left"),
    ]
    if not needs_block_join(*members.values()):
        for column, names in _NATURAL_KEYS_BY_FK.items():
            id_lookup = members[MATCHES.parents[column]].toDF(column, *names)
            lookups.append(Lookup(id_lookup, names, "left"))
        deduped = first_per_key(
            _select_fact_columns(join_lookups(loadable, lookups)),
            ["match_id"],
            ["row_no"],
        )
        return (
            deduped if stored is None else deduped.join(stored, "match_id", "left_anti")
        )

    seed = _find_collision_free_seed(members)
    partitioner = BlockPartitioner.sized_for("match_id", raw)
    key_hashes = {
        column: _name_code(names, seed) for column, names in _NATURAL_KEYS_BY_FK.items()
    }

    def id_lookup(table: Table) -> RolePlayingDimension:
        hashed = members[table].select(
            _name_code(natural_key_columns(table), seed), table.key
        )
        return RolePlayingDimension(
            hashed.toDF("key", "id"), MATCHES.columns_by_parent[table]
        )

    # Detect skewed ids and names on the raw export, which needs only one type conversion.
    trimmed = {
        name: trim(name) for names in _NATURAL_KEYS_BY_FK.values() for name in names
    }
    with_match_id = raw.filter(is_filled("match_id"))
    cleaned = with_match_id.withColumns(
        trimmed | officials | {"match_id": to_integer("match_id")}
    )
    role_dimensions = [*map(id_lookup, _GROWING_DIMENSIONS)]
    hot_ids, hot_names = partitioner.find_hot(
        cleaned.withColumns(key_hashes), role_dimensions
    )

    empty_name_markers = {role: when(col(role) == "", "") for role in ROLES}
    text_columns = [
        name
        for names in _ATTRIBUTES_BY_FK.values()
        for name in names
        if name not in ROLES
    ]
    hashed_rows = loadable.withColumns(key_hashes | empty_name_markers).drop(
        *text_columns
    )
    deduped = partitioner.deal_firsts(
        hashed_rows, ["row_no", *hashed_rows.drop("row_no").columns], hot_ids
    )
    if stored is not None:
        deduped = partitioner.without(deduped, stored)
    joined = partitioner.lookup_by_role(deduped, role_dimensions, deduped, hot_names)
    resolved = joined.withColumns({column: col(column)["id"] for column in key_hashes})
    return _select_fact_columns(join_lookups(resolved, lookups))


def with_names(
    matches: DataFrame,
    model: Model,
    official_label: Column,
    partitioner: BlockPartitioner | None = None,
) -> DataFrame:
    """Join dimension attributes onto the matches. A null or unmatched foreign key yields nulls.

    ``official_label`` is an expression over the officials table that populates the role columns.
    If ``partitioner`` is given, the result is partitioned into its blocks.
    """
    members = {
        STADIUMS: _stadiums_with_city_names(model).select(
            "stadium_id", *VENUE_NAME_COLUMNS
        ),
        TEAMS: model.teams.select(*TEAMS.columns),
        OFFICIALS: model.officials.select("official_id", official_label.alias("label")),
    }
    lookups = [
        TinyLookup(model.editions, "edition_id", "left"),
        TinyLookup(model.stages, "stage_id", "left"),
    ]
    if not needs_block_join(*members.values()):
        for column, names in _ATTRIBUTES_BY_FK.items():
            with_attributes = members[MATCHES.parents[column]].toDF(column, *names)
            lookups.append(Lookup(with_attributes, column, "left"))
        return join_lookups(
            partitioner.deal(matches) if partitioner else matches, lookups
        )

    def attribute_lookup(table: Table) -> RolePlayingDimension:
        df = members[table]
        if table is OFFICIALS:
            df = df.withColumn("detail", lit(None).cast(TEXT))
        columns = [f"_{column}" for column in MATCHES.columns_by_parent[table]]
        return RolePlayingDimension(df.toDF("key", *_ATTRIBUTE_FIELDS), columns)

    join_keys = {f"_{column}": col(column) for column in _ATTRIBUTES_BY_FK}
    attributes = {
        name: col(f"_{column}")[field]
        for column, names in _ATTRIBUTES_BY_FK.items()
        for name, field in zip(names, _ATTRIBUTE_FIELDS)
    }
    join_partitioner = partitioner or BlockPartitioner.sized_for("match_id", matches)
    partitioned = join_partitioner.deal(matches).withColumns(join_keys)
    source = matches.withColumns(join_keys)
    with_attributes = join_partitioner.lookup_by_role(
        partitioned, [*map(attribute_lookup, _GROWING_DIMENSIONS)], source
    )
    enriched = join_lookups(
        with_attributes.withColumns(attributes).drop(*join_keys), lookups
    )
    return enriched if partitioner else enriched.drop(BLOCK)


def flat_matches(
    model: Model, partitioner: BlockPartitioner | None = None
) -> DataFrame:
    """Denormalise all matches to the export's columns, formatting officials as ``NAME (COUNTRY)``.

    If ``partitioner`` is given, the result is partitioned into its blocks.
    """
    with_country = concat("official_name", lit(" ("), "country", lit(")"))
    label = when(col("country") != "", with_country).otherwise(col("official_name"))
    enriched = with_names(model.matches, model, label, partitioner)
    return enriched.select(*CSV_HEADERS.values(), *([BLOCK] if partitioner else []))
