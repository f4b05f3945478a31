"""Independent DuckDB reference queries that the tests compare with the multi-step jobs' output."""

from matchmart.load.sql import RAW_VIEWS

# Common table expressions over the feed, shared by the queries that read it.
FEED_CTES = """
WITH complete AS (
    SELECT DISTINCT * FROM match_feed
    WHERE COLUMNS('^(match_id|edition_id|stage_id|.*_team_id|.*_goals)$') IS NOT NULL
),
latest AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY sent_at DESC NULLS LAST, message_id DESC
    ) = 1
),
sound AS (
    SELECT * FROM complete
    WHERE edition_id IN (SELECT edition_id FROM stored_editions)
      AND stage_id IN (SELECT stage_id FROM stored_stages)
      AND home_team_id IN (SELECT team_id FROM stored_teams)
      AND away_team_id IN (SELECT team_id FROM stored_teams)
      AND (stadium_id IS NULL OR stadium_id IN (SELECT stadium_id FROM stored_stadiums))
      AND (referee_id IS NULL OR referee_id IN (SELECT official_id FROM stored_officials))
      AND (assistant1_id IS NULL OR assistant1_id IN (SELECT official_id FROM stored_officials))
      AND (assistant2_id IS NULL OR assistant2_id IN (SELECT official_id FROM stored_officials))
),
inserted AS (
    SELECT * FROM sound WHERE match_id NOT IN (SELECT match_id FROM stored_matches)
    QUALIFY message_id = min(message_id) OVER (PARTITION BY match_id)
)"""

MATCHES_AFTER_INSERT = f"""{FEED_CTES}
SELECT * FROM stored_matches
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, received_at) FROM inserted
"""

MATCHES_AFTER_UPSERT = f"""{FEED_CTES},
changed AS (
    SELECT * EXCLUDE (message_id, sent_at, received_at) FROM latest
    EXCEPT
    SELECT * FROM stored_matches
)
SELECT *, 'unchanged' AS change_kind FROM stored_matches ANTI JOIN changed USING (match_id)
UNION ALL
SELECT *, if(match_id IN (SELECT match_id FROM stored_matches), 'updated', 'inserted') FROM changed
"""

APPENDED_FIXTURES = """
SELECT match_id, edition_id, stage_id, stadium_id, home_team_id, away_team_id,
       NULL::BIGINT AS referee_id, NULL::BIGINT AS assistant1_id, NULL::BIGINT AS assistant2_id,
       kickoff_text, 0::BIGINT AS home_goals, 0::BIGINT AS away_goals,
       NULL::BIGINT AS home_goals_ht, NULL::BIGINT AS away_goals_ht,
       NULL::DOUBLE AS attendance, NULL::VARCHAR AS win_note
FROM (
    SELECT * FROM match_feed ANTI JOIN stored_matches USING (match_id)
    WHERE coalesce(home_goals, away_goals) IS NULL
      AND COLUMNS('^(match_id|edition_id|stage_id|.*_team_id)$') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY message_id) = 1
)
"""

OFFICIALS_AFTER_INSERT = f"""{RAW_VIEWS}
SELECT *, false AS is_new FROM stored_officials
UNION ALL
SELECT (SELECT greatest(max(official_id), 0) FROM stored_officials)
           + row_number() OVER (ORDER BY official_name),
       official_name, country, true
FROM best_offers ANTI JOIN stored_officials USING (official_name)
"""

# An export's candidate rows for each table, with their natural keys as lists of strings.
_INCOMING_MEMBERS_CTES = f"""{RAW_VIEWS},
offered (name, member) AS (
    SELECT 'edition', [edition_year::VARCHAR] FROM typed WHERE edition_year IS NOT NULL
    UNION SELECT 'city', [city_name] FROM numbered_cities
    UNION SELECT 'stadium', [stadium_name, city_name] FROM typed
          WHERE stadium_name <> '' AND city_name <> ''
    UNION SELECT 'team', [team_name] FROM team_offers
    UNION SELECT 'official', [official_name] FROM best_offers
    UNION SELECT 'stage', [stage_name] FROM typed WHERE stage_name <> ''
    UNION SELECT 'match', [match_id::VARCHAR] FROM loaded
),
labels (name, built_name, stored_name) AS (
    VALUES ('edition', 'dim_edition', 'stored_editions'), ('city', 'dim_city', 'stored_cities'),
           ('stadium', 'dim_stadium', 'stored_stadiums'), ('team', 'dim_team', 'stored_teams'),
           ('official', 'dim_official', 'stored_officials'),
           ('stage', 'dim_stage', 'stored_stages'), ('match', 'fact_match', 'stored_matches')
)"""

REBUILT_ROW_COUNTS = f"""{_INCOMING_MEMBERS_CTES}
SELECT built_name AS table_name, count(member) AS row_count
FROM labels LEFT JOIN offered USING (name) GROUP BY built_name
"""

MERGED_ROW_COUNTS = f"""{_INCOMING_MEMBERS_CTES},
kept (name, member) AS (
    SELECT 'edition', [edition_year::VARCHAR] FROM stored_editions
    UNION ALL SELECT 'city', [city_name] FROM stored_cities
    UNION ALL SELECT 'stadium', [stadium_name, city_name]
              FROM stored_stadiums LEFT JOIN stored_cities USING (city_id)
    UNION ALL SELECT 'team', [team_name] FROM stored_teams
    UNION ALL SELECT 'official', [official_name] FROM stored_officials
    UNION ALL SELECT 'stage', [stage_name] FROM stored_stages
    UNION ALL SELECT 'match', [match_id::VARCHAR] FROM stored_matches
),
added AS (FROM offered EXCEPT FROM kept)
SELECT *, rows_before + rows_added AS rows_after
FROM (
    SELECT stored_name AS table_name,
           (SELECT count(*) FROM kept WHERE kept.name = labels.name) AS rows_before,
           (SELECT count(*) FROM added WHERE added.name = labels.name) AS rows_added
    FROM labels
)
"""

RAW_TOP_SCORERS = f"""{RAW_VIEWS},
scorers (edition_year, team, goals) AS (
    SELECT edition_year, home_team_name, home_goals FROM loaded
    UNION ALL
    SELECT edition_year, away_team_name, away_goals FROM loaded
    WHERE away_team_name <> home_team_name
)
SELECT team, sum(goals)::BIGINT AS total_goals
FROM scorers WHERE edition_year >= 2002 AND edition_year <= 2010 GROUP BY team
ORDER BY total_goals DESC, team LIMIT 10
"""

MAINTAINED_SCORES = f"""{FEED_CTES},
corrected AS (
    SELECT * FROM (FROM sound UNION ALL BY NAME FROM stored_matches)
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY sent_at DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
)
SELECT match_id, edition_year, home.team_name AS home_team_name, away.team_name AS away_team_name,
       home_goals, away_goals
FROM corrected
LEFT JOIN stored_editions USING (edition_id)
LEFT JOIN stored_teams AS home ON home.team_id = home_team_id
LEFT JOIN stored_teams AS away ON away.team_id = away_team_id
UNION ALL
SELECT match_id, edition_year, home_team_name, away_team_name, home_goals, away_goals
FROM ({RAW_VIEWS} FROM loaded) ANTI JOIN corrected USING (match_id)
"""

MATCH_VERSIONS = f"""{FEED_CTES},
versions AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (message_id, sent_at, received_at))) AS content
    FROM (FROM complete UNION ALL BY NAME FROM stored_matches)
),
changes AS (
    SELECT * FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY match_id ORDER BY sent_at NULLS FIRST, message_id NULLS FIRST
    )
)
SELECT match_id, row_number() OVER sent AS version_no, message_id, sent_at AS valid_from,
       lead(sent_at) OVER sent AS valid_to, lead(match_id) OVER sent IS NULL AS is_current,
       * EXCLUDE (match_id, message_id, sent_at, received_at, content)
FROM changes
WINDOW sent AS (PARTITION BY match_id ORDER BY sent_at NULLS FIRST, message_id NULLS FIRST)
"""

MERGED_TEAM_RECORDS = """
WITH RECURSIVE links AS (
    SELECT unnest([a, b]) AS name, unnest([b, a]) AS other
    FROM (SELECT trim(name_a, ' ') AS a, trim(name_b, ' ') AS b FROM team_name_pairs)
    WHERE a <> '' AND b <> ''
),
reached (team_id, name) AS (
    SELECT team_id, team_name FROM stored_teams
    UNION
    SELECT team_id, other FROM reached JOIN links USING (name)
),
survivors AS (
    SELECT stored_teams.team_id AS old_team_id, min(reached.team_id) AS team_id
    FROM stored_teams JOIN reached ON name = team_name GROUP BY ALL
),
sides (old_team_id, own, other) AS (
    SELECT home_team_id, home_goals, away_goals FROM stored_matches
    UNION ALL
    SELECT away_team_id, away_goals, home_goals FROM stored_matches
    WHERE (SELECT team_id FROM survivors WHERE old_team_id = away_team_id)
          IS DISTINCT FROM (SELECT team_id FROM survivors WHERE old_team_id = home_team_id)
),
records AS (
    SELECT team_id, count(own) AS match_count, coalesce(sum(own), 0)::BIGINT AS goals_for,
           coalesce(sum(other), 0)::BIGINT AS goals_against
    FROM survivors LEFT JOIN sides USING (old_team_id) GROUP BY team_id
)
SELECT old_team_id, team_id, team_name, initials, match_count, goals_for, goals_against
FROM survivors JOIN stored_teams USING (team_id) JOIN records USING (team_id)
"""
