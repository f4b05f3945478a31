"""Explicit schemas, keys and relationships for all tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
TEXT = StringType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a model table. The first field is the primary key.

    ``name`` is the table name in models built by this library, and ``stored_name`` is its name
    in models inherited from earlier loads. ``defaults`` maps columns to default SQL expressions,
    and ``parents`` maps each foreign key column to the table it references.
    """

    name: str
    stored_name: str
    fields: tuple[StructField, ...]
    natural_key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, Table] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return self.schema_with()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [key for key in ((self.key,), self.natural_key) if key]

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.fields if not column.nullable]

    @property
    def columns_by_parent(self) -> dict[Table, list[str]]:
        foreign_keys: dict[Table, list[str]] = {}
        for column, parent in self.parents.items():
            foreign_keys.setdefault(parent, []).append(column)
        return foreign_keys

    def schema_with(self, *extra_fields: StructField) -> StructType:
        """Return the declared schema with job-specific metadata columns appended."""
        return StructType([*self.fields, *extra_fields])


EDITIONS = Table(
    "dim_edition",
    "stored_editions",
    (required_field("edition_id", LONG), required_field("edition_year", LONG)),
    natural_key=("edition_year",),
)
CITIES = Table(
    "dim_city",
    "stored_cities",
    (required_field("city_id", LONG), required_field("city_name", TEXT)),
    natural_key=("city_name",),
)
STADIUMS = Table(
    "dim_stadium",
    "stored_stadiums",
    (
        required_field("stadium_id", LONG),
        required_field("stadium_name", TEXT),
        required_field("city_id", LONG),
    ),
    natural_key=("stadium_name", "city_id"),
    parents={"city_id": CITIES},
)
TEAMS = Table(
    "dim_team",
    "stored_teams",
    (
        required_field("team_id", LONG),
        required_field("team_name", TEXT),
        optional_field("initials", TEXT),
    ),
    natural_key=("team_name",),
)
OFFICIALS = Table(
    "dim_official",
    "stored_officials",
    (
        required_field("official_id", LONG),
        required_field("official_name", TEXT),
        optional_field("country", TEXT),
    ),
    natural_key=("official_name",),
)
STAGES = Table(
    "dim_stage",
    "stored_stages",
    (required_field("stage_id", LONG), required_field("stage_name", TEXT)),
    natural_key=("stage_name",),
)
MATCHES = Table(
    "fact_match",
    "stored_matches",
    (
        required_field("match_id", LONG),
        required_field("edition_id", LONG),
        required_field("stage_id", LONG),
        optional_field("stadium_id", LONG),
        required_field("home_team_id", LONG),
        required_field("away_team_id", LONG),
        optional_field("referee_id", LONG),
        optional_field("assistant1_id", LONG),
        optional_field("assistant2_id", LONG),
        optional_field("kickoff_text", TEXT),
        required_field("home_goals", LONG),
        required_field("away_goals", LONG),
        optional_field("home_goals_ht", LONG),
        optional_field("away_goals_ht", LONG),
        optional_field("attendance", DOUBLE),
        optional_field("win_note", TEXT),
    ),
    defaults={"home_goals": "0", "away_goals": "0"},
    parents={
        "edition_id": EDITIONS,
        "stage_id": STAGES,
        "stadium_id": STADIUMS,
        "home_team_id": TEAMS,
        "away_team_id": TEAMS,
        "referee_id": OFFICIALS,
        "assistant1_id": OFFICIALS,
        "assistant2_id": OFFICIALS,
    },
)

DIMENSIONS = (EDITIONS, CITIES, STADIUMS, TEAMS, OFFICIALS, STAGES)
TABLES = (*DIMENSIONS, MATCHES)

SIDES = ("home", "away")
# Match official columns, in order of precedence.
ROLES = ("referee", "assistant1", "assistant2")
GOAL_COLUMNS = ("home_goals", "away_goals", "home_goals_ht", "away_goals_ht")
# Business key of a match. Duplicates are reported, but uniqueness is not enforced.
FIXTURE_KEY = ("edition_id", "stage_id", "home_team_id", "away_team_id", "kickoff_text")

# Maps CSV export headers to raw column names.
CSV_HEADERS = {
    "MatchID": "match_id",
    "Year": "edition_year",
    "Datetime": "kickoff_text",
    "Stage": "stage_name",
    "Stadium": "stadium_name",
    "City": "city_name",
    "Home Team Name": "home_team_name",
    "Away Team Name": "away_team_name",
    "Home Team Initials": "home_initials",
    "Away Team Initials": "away_initials",
    "Home Team Goals": "home_goals",
    "Away Team Goals": "away_goals",
    "Half-time Home Goals": "home_goals_ht",
    "Half-time Away Goals": "away_goals_ht",
    "Attendance": "attendance",
    "Win conditions": "win_note",
    "Referee": "referee",
    "Assistant 1": "assistant1",
    "Assistant 2": "assistant2",
}
# Exports also include a sheet code, which is profiled but never loaded.
RAW_TEXT_COLUMNS = (*CSV_HEADERS.values(), "sheet_code")
RAW_SCHEMA = StructType(
    [
        required_field("row_no", LONG),
        *(optional_field(name, TEXT) for name in RAW_TEXT_COLUMNS),
    ]
)

FEED_SCHEMA = StructType(
    [
        required_field("message_id", LONG),
        optional_field("sent_at", INSTANT),
        required_field("received_at", INSTANT),
        *(optional_field(column.name, column.dataType) for column in MATCHES.fields),
    ]
)

NAME_PAIRS_SCHEMA = StructType(
    [
        required_field("pair_id", LONG),
        optional_field("name_a", TEXT),
        optional_field("name_b", TEXT),
    ]
)
