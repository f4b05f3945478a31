"""What the reports return, stated independently in DuckDB SQL. The tests compare the two."""

from matchmart.reports.teams import GROUP_STAGES

# One row per match and team, shared by the statements that look at teams.
SIDES_CTES = """
WITH sides AS (
    SELECT *, true AS is_home, home_team_id AS team_id, away_team_id AS opponent_id,
           home_goals AS scored, away_goals AS conceded,
           scored > conceded OR (team_id = opponent_id AND scored < conceded) AS won,
           scored < conceded OR (team_id = opponent_id AND scored > conceded) AS lost
    FROM stored_matches
    UNION ALL
    SELECT *, false, away_team_id, home_team_id, away_goals, home_goals,
           away_goals > home_goals, away_goals < home_goals
    FROM stored_matches WHERE home_team_id <> away_team_id
),
sides_by_year AS (
    SELECT *, team_name AS team
    FROM sides JOIN stored_teams USING (team_id) JOIN stored_editions USING (edition_id)
),
sides_by_stage AS (
    SELECT *, team_name AS team
    FROM sides JOIN stored_teams USING (team_id) JOIN stored_stages USING (stage_id)
)"""


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


TOP_SCORERS = f"""{SIDES_CTES}
SELECT team, sum(scored)::BIGINT AS total_goals
FROM sides_by_year WHERE edition_year >= 2002 AND edition_year <= 2010
GROUP BY team_id, team
ORDER BY total_goals DESC, team LIMIT 10
"""

UNDERDOG_WINNERS = f"""{SIDES_CTES}
SELECT team, count(DISTINCT edition_year) AS editions, count(*) FILTER (won) AS wins,
       round(avg(attendance)) AS avg_attendance
FROM sides_by_year GROUP BY team_id, team HAVING editions <= 3 AND bool_or(won)
ORDER BY wins DESC, avg_attendance DESC NULLS LAST, team LIMIT 10
"""

BEST_DEBUTS = f"""{SIDES_CTES},
debut_sides AS (
    SELECT * FROM sides_by_year
    QUALIFY rank() OVER (PARTITION BY team_id ORDER BY edition_year) = 1
)
SELECT team, edition_year AS debut_year, count(*) AS match_count,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       round(avg(attendance)) AS avg_attendance
FROM debut_sides GROUP BY team_id, team, edition_year HAVING goals_for >= 5
ORDER BY goals_for DESC, avg_attendance DESC NULLS LAST, team LIMIT 10
"""

MOST_CONCEDED = f"""{SIDES_CTES}
SELECT team, edition_year, sum(conceded)::BIGINT AS goals_against
FROM sides_by_year GROUP BY team_id, team, edition_year
ORDER BY goals_against DESC, team, edition_year LIMIT 10
"""

SCORING_EDITIONS = f"""{SIDES_CTES}
SELECT team, count(DISTINCT edition_year) AS scoring_editions, sum(scored)::BIGINT AS total_goals
FROM sides_by_year WHERE scored > 0 GROUP BY team_id, team
ORDER BY scoring_editions DESC, total_goals DESC, team LIMIT 10
"""

AWAY_WINS = """
SELECT team_name AS team, count(*) AS away_matches,
       count(*) FILTER (away_goals > home_goals) AS away_wins
FROM stored_matches JOIN stored_teams ON team_id = away_team_id
GROUP BY team_id, team HAVING away_matches >= 5
ORDER BY away_wins DESC, team LIMIT 10
"""

GROUP_STAGE_WINS = f"""{SIDES_CTES}
SELECT team, count(*) AS group_matches, count(*) FILTER (won) AS wins
FROM sides_by_stage
WHERE stage_name IN {GROUP_STAGES}
GROUP BY team_id, team HAVING group_matches >= 6
ORDER BY wins DESC, team LIMIT 10
"""

RIVALRIES = f"""{SIDES_CTES}
SELECT a.team_name AS team_a, b.team_name AS team_b, count(*) AS meetings,
       sum(scored + conceded)::BIGINT AS total_goals
FROM sides JOIN stored_teams AS a USING (team_id) JOIN stored_teams AS b ON b.team_id = opponent_id
WHERE a.team_id <= b.team_id
GROUP BY a.team_id, b.team_id, team_a, team_b HAVING meetings >= 3
ORDER BY meetings DESC, team_a, team_b LIMIT 10
"""

UNBEATEN_FINALISTS = f"""{SIDES_CTES},
finalists AS (
    SELECT *, contains({ascii_lower("win_note")}, {ascii_lower("team")}) AS named
    FROM sides_by_stage WHERE stage_name = 'Final'
)
SELECT team, count(*) AS finals, count(*) FILTER (won OR named) AS titles,
       count(*) FILTER (lost OR NOT named) AS final_losses
FROM finalists GROUP BY team_id, team HAVING final_losses = 0
ORDER BY titles DESC, team
"""

FINALISTS_WITHOUT_TITLE = f"""{SIDES_CTES}
SELECT team, count(*) AS finals
FROM sides_by_stage WHERE stage_name = 'Final'
GROUP BY team_id, team
HAVING bool_and(team_id <> opponent_id AND (lost OR (is_home AND scored = conceded)))
ORDER BY finals DESC, team
"""

EDITION_GOALS = """
SELECT edition_year, count(*) AS match_count, sum(home_goals + away_goals)::BIGINT AS total_goals,
       round(total_goals / match_count * 100) / 100 AS avg_goals
FROM stored_matches JOIN stored_editions USING (edition_id) GROUP BY edition_year
ORDER BY total_goals DESC, edition_year LIMIT 10
"""

DRAW_RATE = """
SELECT edition_year, count(*) AS match_count, count(*) FILTER (home_goals = away_goals) AS draws,
       round(draws / match_count * 100 * 10) / 10 AS draw_pct
FROM stored_matches JOIN stored_editions USING (edition_id) GROUP BY edition_year
ORDER BY draw_pct DESC, edition_year LIMIT 10
"""

LOWEST_ATTENDANCE = """
SELECT edition_year, count(attendance) AS matches_with_attendance,
       round(avg(attendance)) AS avg_attendance,
       min(attendance) AS min_attendance, max(attendance) AS max_attendance
FROM stored_matches JOIN stored_editions USING (edition_id)
GROUP BY edition_year HAVING matches_with_attendance > 0
ORDER BY avg_attendance, edition_year LIMIT 10
"""

TOP_ATTENDANCE = """
SELECT edition_year, home.team_name AS home_team, away.team_name AS away_team,
       home_goals, away_goals, stadium_name AS stadium, city_name AS city, attendance
FROM stored_matches
NATURAL JOIN stored_editions NATURAL JOIN stored_stadiums NATURAL JOIN stored_cities
JOIN stored_teams AS home ON home.team_id = home_team_id
JOIN stored_teams AS away ON away.team_id = away_team_id
WHERE attendance IS NOT NULL
ORDER BY attendance DESC, match_id LIMIT 10
"""


def _biggest_wins_sql(condition: str) -> str:
    return f"""{SIDES_CTES}
SELECT edition_year, team AS winner, beaten.team_name AS loser, scored AS winner_goals,
       conceded AS loser_goals, scored - conceded AS margin, stage_name AS stage
FROM sides_by_year JOIN stored_stages USING (stage_id)
JOIN stored_teams AS beaten ON beaten.team_id = opponent_id
WHERE {condition}
ORDER BY margin DESC, match_id LIMIT 10
"""


BIGGEST_HOME_WINS = _biggest_wins_sql("margin > 0 AND is_home")
BIGGEST_WINS = _biggest_wins_sql("margin > 0")

STAGE_OVERVIEW = """
SELECT edition_year, stage_name, count(*) AS match_count,
       sum(home_goals + away_goals)::BIGINT AS total_goals, count(DISTINCT city_id) AS city_count
FROM stored_matches NATURAL JOIN stored_editions NATURAL JOIN stored_stages
LEFT JOIN stored_stadiums USING (stadium_id)
GROUP BY edition_id, stage_id, edition_year, stage_name
"""
