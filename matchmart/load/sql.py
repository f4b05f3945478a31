"""Independent DuckDB reference queries that the tests compare with the load jobs' output."""


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ')"


def filled(expr: str) -> str:
    return f"nullif({trim_sql(expr)}, '')"


def _leading_number_sql(expr: str, pattern: str, sql_type: str) -> str:
    number = f"regexp_extract({trim_sql(expr)}, '^{pattern}')"
    return f"TRY_CAST(CASE {number} WHEN '' THEN '0' ELSE {number} END AS {sql_type})"


INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def to_integer_sql(expr: str) -> str:
    return _leading_number_sql(expr, INTEGER_PATTERN, "BIGINT")


# Common table expressions over the raw export, shared by the queries that read it.
RAW_VIEWS = f"""
WITH typed AS (
    SELECT row_no,
           {to_integer_sql(filled("match_id"))} AS match_id,
           {to_integer_sql(filled("edition_year"))} AS edition_year,
           trim(COLUMNS('kickoff_text|stage_name|stadium_name|city_name'), ' '),
           {trim_sql("home_team_name")} AS home_team_name,
           {trim_sql("away_team_name")} AS away_team_name,
           {trim_sql("home_initials")} AS home_initials,
           {trim_sql("away_initials")} AS away_initials,
           {to_integer_sql("home_goals")} AS home_goals,
           {to_integer_sql("away_goals")} AS away_goals,
           {to_integer_sql("home_goals_ht")} AS home_goals_ht,
           {to_integer_sql("away_goals_ht")} AS away_goals_ht,
           {_leading_number_sql("attendance", DECIMAL_PATTERN, "DOUBLE")} AS attendance,
           {filled("win_note")} AS win_note,
           trim(COLUMNS('referee|assistant1|assistant2'), ' '),
           {filled("raw_matches.match_id")} || {filled("raw_matches.edition_year")} IS NOT NULL
               AS is_keyed
    FROM raw_matches
),
screened AS (
    SELECT *,
           CASE WHEN match_id IS NULL OR edition_year IS NULL THEN 'no_year_or_id'
                WHEN coalesce(stage_name, '') = '' THEN 'no_stage'
                WHEN '' IN (coalesce(stadium_name, ''), coalesce(city_name, '')) THEN 'no_venue'
                WHEN '' IN (coalesce(home_team_name, ''), coalesce(away_team_name, ''))
                    THEN 'no_team'
                WHEN home_goals IS NULL OR away_goals IS NULL THEN 'no_score'
           END AS fault
    FROM typed
),
loaded AS (
    SELECT * FROM screened WHERE fault IS NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY match_id)
),
team_offers AS (
    SELECT row_no, 1 AS side, home_team_name AS team_name, home_initials AS initials
    FROM typed WHERE home_team_name <> ''
    UNION ALL
    SELECT row_no, 2, away_team_name, away_initials FROM typed WHERE away_team_name <> ''
),
official_offers AS (
    SELECT row_no, role_name,
           list_position(['referee', 'assistant1', 'assistant2'], role_name) AS seniority,
           trim(split_part(written, '(', 1), ' ') AS official_name,
           trim(regexp_replace(regexp_replace(written, '^[^(]*', ''), '[()]', '', 'g'), ' ')
               AS country
    FROM raw_matches UNPIVOT (written FOR role_name IN (referee, assistant1, assistant2))
    WHERE contains(written, '(')
),
best_offers AS (
    SELECT official_name, first(country ORDER BY seniority, row_no) AS country
    FROM official_offers GROUP BY official_name
),
numbered_cities AS (
    SELECT row_number() OVER (ORDER BY city_name) AS city_id, city_name
    FROM typed WHERE city_name <> '' GROUP BY city_name
)"""

TYPED_ROWS = f"""{RAW_VIEWS}
SELECT * EXCLUDE (is_keyed) FROM typed WHERE is_keyed
"""

OFFICIAL_NAMES = f"""{RAW_VIEWS}
SELECT row_no, role_name, official_name, country FROM official_offers
"""

EDITION_DIMENSION = f"""{RAW_VIEWS}
SELECT row_number() OVER (ORDER BY edition_year) AS edition_id, edition_year
FROM typed WHERE edition_year IS NOT NULL GROUP BY edition_year
"""

CITY_DIMENSION = f"""{RAW_VIEWS}
SELECT * FROM numbered_cities
"""

STAGE_DIMENSION = f"""{RAW_VIEWS}
SELECT row_number() OVER (ORDER BY stage_name) AS stage_id, stage_name
FROM typed WHERE stage_name <> '' GROUP BY stage_name
"""

STADIUM_DIMENSION = f"""{RAW_VIEWS}
SELECT row_number() OVER (ORDER BY stadium_name, city_id) AS stadium_id,
       stadium_name, city_id, city_name
FROM typed JOIN numbered_cities USING (city_name)
WHERE stadium_name <> ''
GROUP BY stadium_name, city_id, city_name
"""

TEAM_DIMENSION = f"""{RAW_VIEWS}
SELECT row_number() OVER (ORDER BY team_name) AS team_id, team_name,
       first(initials ORDER BY row_no, side) AS initials,
       count(DISTINCT [team_offers.initials]) > 1 AS initials_conflict
FROM team_offers GROUP BY team_name
"""

OFFICIAL_DIMENSION = f"""{RAW_VIEWS}
SELECT row_number() OVER (ORDER BY official_name) AS official_id, * FROM best_offers
"""


def _resolve_official_sql(role: str) -> str:
    return f"""(
        SELECT official_name FROM best_offers
        WHERE official_name = trim(regexp_extract({role}, '^([^(]*)[(]', 1), ' ')
    ) AS {role}"""


LOADED_MATCHES = f"""{RAW_VIEWS}
SELECT match_id, edition_year, stage_name, stadium_name, city_name, home_team_name, away_team_name,
       {_resolve_official_sql("referee")},
       {_resolve_official_sql("assistant1")},
       {_resolve_official_sql("assistant2")},
       kickoff_text, home_goals, away_goals, home_goals_ht, away_goals_ht, attendance, win_note
FROM loaded
"""


def build_flat_matches_sql(official_label: str) -> str:
    return f"""
WITH labels AS (SELECT official_id, {official_label} AS label FROM stored_officials)
SELECT match_id, edition_year, kickoff_text, stage_name, stadium_name, city_name,
       home.team_name AS home_team_name, away.team_name AS away_team_name,
       home.initials AS home_initials, away.initials AS away_initials,
       home_goals, away_goals, home_goals_ht, away_goals_ht, attendance, win_note,
       (SELECT label FROM labels WHERE official_id = referee_id) AS referee,
       (SELECT label FROM labels WHERE official_id = assistant1_id) AS assistant1,
       (SELECT label FROM labels WHERE official_id = assistant2_id) AS assistant2
FROM stored_matches
LEFT JOIN stored_editions USING (edition_id)
LEFT JOIN stored_stages USING (stage_id)
LEFT JOIN stored_stadiums USING (stadium_id)
LEFT JOIN stored_cities USING (city_id)
LEFT JOIN stored_teams AS home ON home.team_id = home_team_id
LEFT JOIN stored_teams AS away ON away.team_id = away_team_id
"""


FLAT_MATCHES = build_flat_matches_sql(
    "concat(official_name, ' (' || nullif(country, '') || ')')"
)
