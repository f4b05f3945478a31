"""What the quality checks return, stated independently in DuckDB SQL. The tests compare the two."""

from matchmart.load import sql as load
from matchmart.load.sql import DECIMAL_PATTERN, INTEGER_PATTERN, RAW_VIEWS
from matchmart.reports.sql import ascii_lower

# Each dimension, its id and its natural key.
_DIMENSIONS = [
    ("stored_editions", "edition_id", "edition_year"),
    ("stored_cities", "city_id", "city_name"),
    ("stored_stadiums", "stadium_id", "stadium_name,city_id"),
    ("stored_teams", "team_id", "team_name"),
    ("stored_officials", "official_id", "official_name"),
    ("stored_stages", "stage_id", "stage_name"),
]
# Each id column of a match, and the ids that it may hold.
_FOREIGN_KEY_SOURCES = {
    "edition_id": "edition_id FROM stored_editions",
    "stage_id": "stage_id FROM stored_stages",
    "stadium_id": "stadium_id FROM stored_stadiums",
    "home_team_id": "team_id FROM stored_teams",
    "away_team_id": "team_id FROM stored_teams",
    "referee_id": "official_id FROM stored_officials",
    "assistant1_id": "official_id FROM stored_officials",
    "assistant2_id": "official_id FROM stored_officials",
}

_union_all = "\nUNION ALL\n".join

ROW_COUNTS = _union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ["stored_matches", *(table for table, _, _ in _DIMENSIONS)]
)


def _duplicate_keys_sql(label: str, source: str, key: str) -> str:
    return f"""
SELECT '{label}' AS table_name, '{key}' AS key_columns, concat_ws('|', {key}) AS key_value,
       count(*) AS copies
FROM (SELECT {key} FROM {source}) WHERE COLUMNS(*) IS NOT NULL
GROUP BY {key} HAVING copies > 1"""


_MATCHES_WITH_FEED = (
    "(SELECT * FROM stored_matches UNION ALL BY NAME SELECT * FROM match_feed)"
)
DUPLICATE_KEYS = _union_all(
    [
        *(
            _duplicate_keys_sql(table, table, key)
            for table, *keys in _DIMENSIONS
            for key in keys
        ),
        *(
            _duplicate_keys_sql("stored_matches", _MATCHES_WITH_FEED, key)
            for key in (
                "match_id",
                "edition_id,stage_id,home_team_id,away_team_id,kickoff_text",
            )
        ),
    ]
)

REQUIRED_COLUMN_NULLS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count FROM {table}"""
    for table in ("stored_matches", "match_feed")
    for column in (
        "match_id edition_id stage_id home_team_id away_team_id home_goals away_goals".split()
    )
)

FOREIGN_KEY_VIOLATIONS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
               count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {allowed})
        GROUP BY {column}"""
    for table, columns in [
        ("stored_matches", _FOREIGN_KEY_SOURCES),
        ("match_feed", _FOREIGN_KEY_SOURCES),
        ("stored_stadiums", {"city_id": "city_id FROM stored_cities"}),
    ]
    for column, allowed in columns.items()
)

UNUSED_MEMBERS = """
SELECT 'stored_editions' AS table_name, edition_id AS member_id,
       edition_year::VARCHAR AS member_name
FROM stored_editions ANTI JOIN stored_matches USING (edition_id)
UNION ALL
SELECT 'stored_stages', stage_id, stage_name
FROM stored_stages ANTI JOIN stored_matches USING (stage_id)
UNION ALL
SELECT 'stored_stadiums', stadium_id, stadium_name
FROM stored_stadiums ANTI JOIN stored_matches USING (stadium_id)
UNION ALL
SELECT 'stored_cities', city_id, city_name
FROM stored_cities ANTI JOIN (FROM stored_matches NATURAL JOIN stored_stadiums) USING (city_id)
UNION ALL
SELECT 'stored_teams', team_id, team_name
FROM stored_teams
ANTI JOIN (SELECT unnest([home_team_id, away_team_id]) AS team_id FROM stored_matches)
USING (team_id)
UNION ALL
SELECT 'stored_officials', official_id, official_name
FROM stored_officials
ANTI JOIN (
    SELECT unnest([referee_id, assistant1_id, assistant2_id]) AS official_id FROM stored_matches
) USING (official_id)
"""

RULE_VIOLATIONS = """
WITH tested AS (
    SELECT match_id,
           home_team_id = away_team_id AS self_match,
           home_goals < 0 OR away_goals < 0 OR home_goals_ht < 0 OR away_goals_ht < 0
               AS negative_goals,
           home_goals_ht > home_goals OR away_goals_ht > away_goals AS halftime_above_fulltime,
           referee_id IN (assistant1_id, assistant2_id) OR assistant1_id = assistant2_id
               AS official_twice,
           attendance <= 0 AS no_crowd,
           kickoff_text <> '' AND match_id > min(match_id) OVER (
               PARTITION BY edition_id, stage_id, home_team_id, away_team_id, kickoff_text
           ) AS entered_twice
    FROM stored_matches
)
SELECT match_id, rule_name
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE match_id) INTO NAME rule_name VALUE broken)
WHERE broken
"""

AMBIGUOUS_FINALS = f"""
WITH finals AS (
    SELECT match_id, home.team_name AS home_team, away.team_name AS away_team,
           home_goals, away_goals,
           contains({ascii_lower("win_note")}, {ascii_lower("home_team")}) AS home_named,
           contains({ascii_lower("win_note")}, {ascii_lower("away_team")}) AS away_named
    FROM stored_matches NATURAL JOIN stored_stages
    JOIN stored_teams AS home ON home.team_id = home_team_id
    JOIN stored_teams AS away ON away.team_id = away_team_id
    WHERE stage_name = 'Final' AND home_team_id <> away_team_id
)
SELECT * EXCLUDE (home_named, away_named),
       CASE WHEN home_named IS NULL THEN if(home_goals = away_goals, 'level_without_note', NULL)
            WHEN home_named = away_named
                THEN if(home_named, 'note_names_both', 'note_names_neither')
            WHEN home_named AND home_goals = away_goals THEN 'level_won_by_home'
            WHEN home_named AND home_goals < away_goals THEN 'note_names_loser'
            WHEN away_named AND home_goals > away_goals THEN 'note_names_loser'
       END AS problem
FROM finals WHERE problem IS NOT NULL
"""

DROPPED_ROWS = f"""{RAW_VIEWS}
SELECT screened.row_no, coalesce(screened.fault, 'repeat') AS reason, loaded.row_no AS kept_row_no
FROM screened LEFT JOIN loaded ON screened.fault IS NULL AND screened.match_id = loaded.match_id
WHERE screened.row_no IS DISTINCT FROM loaded.row_no
"""

LOAD_RECONCILIATION = f"""{RAW_VIEWS},
fates AS (SELECT *, row_no IN (SELECT row_no FROM loaded) AS is_loaded FROM screened)
SELECT edition_year, count(*) AS raw_rows, count(*) FILTER (is_loaded) AS loaded_rows,
       count(*) FILTER (fault IS NULL AND NOT is_loaded) AS repeated_rows,
       count(fault) AS faulty_rows
FROM fates GROUP BY edition_year
"""

MALFORMED_NUMBERS = f"""
WITH cells AS (
    SELECT row_no, column_name, raw_value, trim(raw_value, ' ') AS text,
           if(column_name = 'attendance', regexp_extract(text, '^{DECIMAL_PATTERN}'),
              regexp_extract(text, '^{INTEGER_PATTERN}')) AS number
    FROM raw_matches UNPIVOT (raw_value FOR column_name IN (
        match_id, edition_year, home_goals, away_goals, home_goals_ht, away_goals_ht, attendance
    ))
)
SELECT row_no, column_name, raw_value, if(number = '', '0', number) AS read_as
FROM cells WHERE number <> text OR text = ''
"""

ATTRIBUTE_CONFLICTS = f"""{RAW_VIEWS},
mentioned (kind, member_name, attribute_value, row_no) AS (
    SELECT 'team', team_name, initials, row_no FROM team_offers
    UNION ALL
    SELECT 'official', official_name, country, row_no FROM official_offers
)
SELECT kind, member_name, attribute_value, count(*) AS mentions, min(row_no) AS first_row_no
FROM mentioned GROUP BY kind, member_name, attribute_value
QUALIFY count(*) OVER (PARTITION BY kind, member_name) > 1
"""

CHANGED_SCORES = f"""{RAW_VIEWS}
SELECT match_id, row_no,
       loaded.home_goals AS export_home_goals, loaded.away_goals AS export_away_goals,
       kept.home_goals AS stored_home_goals, kept.away_goals AS stored_away_goals,
       sign(export_home_goals - export_away_goals) <> sign(stored_home_goals - stored_away_goals)
           AS outcome_changed
FROM loaded JOIN stored_matches AS kept USING (match_id)
WHERE export_home_goals <> stored_home_goals OR export_away_goals <> stored_away_goals
"""

# Only initials and officials pass through a dimension that can overrule them.
ROUND_TRIP_MISMATCHES = f"""{RAW_VIEWS},
cells AS (
    SELECT *, if(column_name = 'home_initials', home_team_name, away_team_name) AS side_name
    FROM loaded UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (home_initials, away_initials, referee, assistant1, assistant2)
    )
),
teams AS (
    SELECT team_name, first(initials ORDER BY row_no, side) AS initials
    FROM team_offers GROUP BY team_name
)
SELECT match_id, column_name, raw_value,
       if(column_name LIKE '%initials', initials,
          official_name || coalesce(' (' || nullif(country, '') || ')', '')) AS model_value
FROM cells JOIN teams ON team_name = side_name
LEFT JOIN best_offers ON official_name = trim(regexp_extract(raw_value, '^([^(]*)[(]', 1), ' ')
WHERE raw_value IS DISTINCT FROM model_value
"""

COLUMN_PROFILES = """
WITH cells AS (
    SELECT column_name, text, nullif(trim(text, ' '), '') AS value, true AS is_cell
    FROM raw_matches UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS size
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY size DESC, value) = 1
)
SELECT column_name, count(is_cell) - count(text) AS null_count,
       count(text) - count(value) AS blank_count, count(value) AS filled_count,
       count(*) FILTER (value <> text) AS padded_count, count(DISTINCT value) AS distinct_count,
       max(length(text)) AS max_length, top_value, coalesce(size, 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_matches) WHERE column_name <> 'row_no')
LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name, top_value, size
"""

_DEPENDENCY_COLUMNS = "match_id edition_year stage_name stadium_name city_name home_team_name home_initials".split()
COLUMN_DEPENDENCIES = _union_all(
    f"""
SELECT '{source}' AS from_column, '{target}' AS to_column,
       coalesce(sum(list_sum(sizes)), 0)::BIGINT AS row_count, count(*) AS value_count,
       count(*) FILTER (len(sizes) > 1) AS ambiguous_values,
       coalesce(sum(list_sum(sizes) - list_max(sizes)), 0)::BIGINT AS rows_against
FROM (
    SELECT map_values(histogram(trim({target}, ' '))) AS sizes FROM raw_matches
    WHERE trim({source}, ' ') <> '' AND trim({target}, ' ') <> '' GROUP BY trim({source}, ' ')
)"""
    for source in _DEPENDENCY_COLUMNS
    for target in _DEPENDENCY_COLUMNS
    if source != target
)

_MATCH_DIFF_COLUMNS = """
    edition_year stage_name stadium_name city_name home_team_name away_team_name referee assistant1
    assistant2 kickoff_text home_goals away_goals home_goals_ht away_goals_ht attendance win_note
""".split()


def _comparison_rows_sql(tables: dict[str, str]) -> str:
    """One row per member and match of a model, with its compared values as (name, text) pairs."""

    def part(kind: str, key: str, *compared: str, city: str = "NULL") -> str:
        pairs = ", ".join(f"['{name}', {name}::VARCHAR]" for name in sorted(compared))
        return f"""
            SELECT '{kind}' AS kind, {key}::VARCHAR AS natural_key, {city}::VARCHAR AS city,
                   [{pairs}]::VARCHAR[][] AS pairs
            FROM ({tables[kind]})
            QUALIFY row_number() OVER (PARTITION BY natural_key, city ORDER BY {kind}_id) = 1"""

    parts = [
        part("edition", "edition_year"),
        part("stage", "stage_name"),
        part("city", "city_name"),
        part("stadium", "stadium_name", city="city_name"),
        part("team", "team_name", "initials"),
        part("official", "official_name", "country"),
        part("match", "match_id", *_MATCH_DIFF_COLUMNS),
    ]
    return " UNION ALL ".join(parts)


_STORED_MODEL = {
    "edition": "FROM stored_editions",
    "stage": "FROM stored_stages",
    "city": "FROM stored_cities",
    "stadium": "FROM stored_stadiums LEFT JOIN stored_cities USING (city_id)",
    "team": "FROM stored_teams",
    "official": "FROM stored_officials",
    "match": load.build_flat_matches_sql("official_name"),
}
_REBUILT_MODEL = {
    "edition": load.EDITION_DIMENSION,
    "stage": load.STAGE_DIMENSION,
    "city": load.CITY_DIMENSION,
    "stadium": load.STADIUM_DIMENSION,
    "team": load.TEAM_DIMENSION,
    "official": load.OFFICIAL_DIMENSION,
    "match": load.LOADED_MATCHES,
}

REBUILD_DIFFERENCES = f"""
WITH sides AS (
    SELECT kind, natural_key, city AS city_name, any_value(pairs) FILTER (was_stored) AS earlier,
           any_value(pairs) FILTER (NOT was_stored) AS later
    FROM (
        SELECT *, true AS was_stored FROM ({_comparison_rows_sql(_STORED_MODEL)})
        UNION ALL
        SELECT *, false FROM ({_comparison_rows_sql(_REBUILT_MODEL)})
    ) GROUP BY ALL
)
SELECT kind, natural_key, city_name,
       if(earlier IS NULL, 'added', if(later IS NULL, 'dropped', 'changed')) AS change_kind,
       CASE change_kind WHEN 'changed' THEN array_to_string([
           pair[1][1] FOR pair IN list_zip(earlier, later) IF pair[1][2] IS DISTINCT FROM pair[2][2]
       ], ',') END AS changed_columns
FROM sides WHERE earlier IS DISTINCT FROM later
"""
