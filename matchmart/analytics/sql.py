"""What the analyses return, stated independently in DuckDB SQL. The tests compare the two."""

from matchmart.reports.sql import SIDES_CTES

_PLAYED_CTE = f"""{SIDES_CTES},
played AS (
    SELECT *, 3 * won::INT + (scored = conceded)::INT AS points_won, scored - conceded AS margin
    FROM sides JOIN stored_editions USING (edition_id) WHERE team_id <> opponent_id
)"""

APPEARANCES = f"""{SIDES_CTES}
SELECT match_id, team_id, opponent_id, edition_id, stage_id, is_home,
       scored AS goals_for, conceded AS goals_against, won, lost
FROM sides
"""

ALL_TIME_RECORDS = f"""{_PLAYED_CTE}
SELECT team_id, team_name, count(match_id) AS match_count, count(*) FILTER (won) AS wins,
       count(*) FILTER (margin = 0) AS draws, count(*) FILTER (lost) AS losses,
       count(*) FILTER (won AND NOT is_home) AS away_wins,
       coalesce(sum(scored), 0)::BIGINT AS goals_for,
       coalesce(sum(conceded), 0)::BIGINT AS goals_against,
       count(DISTINCT edition_year) AS editions, count(DISTINCT opponent_id) AS opponents,
       min(edition_year) AS debut_year, max(edition_year) AS last_year,
       avg(attendance) AS avg_attendance
FROM stored_teams LEFT JOIN played USING (team_id) GROUP BY team_id, team_name
"""

STANDINGS = f"""{_PLAYED_CTE},
ranked AS (
    SELECT edition_year, team_id, count(*) AS match_count, sum(points_won)::BIGINT AS points,
           sum(margin)::BIGINT AS goal_difference, sum(scored)::BIGINT AS goals_for,
           rank() OVER (
               PARTITION BY edition_year ORDER BY points DESC, goal_difference DESC, goals_for DESC
           ) AS place
    FROM played GROUP BY edition_year, team_id
)
SELECT *, lag(place) OVER (PARTITION BY team_id ORDER BY edition_year) AS previous_place
FROM ranked
"""

EDITION_SUMMARIES = f"""{SIDES_CTES}
SELECT edition_year, count(DISTINCT match_id) AS match_count,
       coalesce(sum(scored + conceded) FILTER (is_home), 0)::BIGINT AS total_goals,
       count(DISTINCT team_id) AS team_count
FROM stored_editions LEFT JOIN sides USING (edition_id) GROUP BY edition_year
"""

HEAD_TO_HEAD = f"""{_PLAYED_CTE}
SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings,
       count(*) FILTER (won) AS wins_a, count(*) FILTER (lost) AS wins_b,
       count(*) FILTER (margin = 0) AS draws,
       sum(scored)::BIGINT AS goals_a, sum(conceded)::BIGINT AS goals_b,
       min(edition_year) AS first_year, max(edition_year) AS last_year,
       last(match_id ORDER BY edition_year, match_id) AS last_match_id
FROM played WHERE team_id < opponent_id GROUP BY team_id, opponent_id
"""

COMEBACKS = f"""{SIDES_CTES},
halves AS (
    SELECT *, (away_goals_ht - home_goals_ht) * if(is_home, 1, -1) AS deficit
    FROM sides WHERE team_id <> opponent_id AND deficit IS NOT NULL
)
SELECT team_id, count(*) AS match_count, count(*) FILTER (deficit > 0) AS trailed,
       count(*) FILTER (deficit > 0 AND won) AS comeback_wins, count(*) FILTER (deficit < 0) AS led,
       count(*) FILTER (deficit < 0 AND lost) AS leads_lost,
       max(deficit) FILTER (deficit > 0 AND won) AS biggest_comeback
FROM halves GROUP BY team_id
"""

FORM_BEFORE_MATCH = f"""{_PLAYED_CTE}
SELECT match_id, team_id, count(*) OVER career AS prior_matches,
       count(*) FILTER (won) OVER career AS prior_wins,
       coalesce(sum(scored) OVER career, 0)::BIGINT AS prior_goals,
       coalesce(sum(points_won) OVER recent, 0)::BIGINT AS form_points,
       coalesce(sum(margin) OVER recent, 0)::BIGINT AS form_goal_difference
FROM played
WINDOW in_order AS (PARTITION BY team_id ORDER BY edition_year, match_id),
       career AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (in_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

LONGEST_UNBEATEN_RUNS = f"""{_PLAYED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY edition_year, match_id) AS nth,
           row_number() OVER (PARTITION BY team_id, lost ORDER BY edition_year, match_id) AS alike
    FROM played
)
SELECT team_id, count(*) AS run_length, count(*) FILTER (won) AS wins,
       arg_min(match_id, nth) AS first_match_id, arg_max(match_id, nth) AS last_match_id
FROM numbered WHERE NOT lost GROUP BY team_id, nth - alike
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY run_length DESC, min(nth)) = 1
"""

ATTENDANCE_RECORDS = """
SELECT match_id, stadium_id, edition_year, attendance,
       max(attendance) OVER (
           PARTITION BY stadium_id ORDER BY edition_year, match_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_record,
       (attendance > max(attendance) OVER (
           ORDER BY edition_year, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) IS NOT FALSE AS all_time_record
FROM stored_matches JOIN stored_editions USING (edition_id)
WHERE attendance IS NOT NULL AND stadium_id IS NOT NULL
QUALIFY (attendance > previous_record) IS NOT FALSE
"""

VENUE_TOTALS = """
SELECT CASE grouping(city_name, stadium_name) WHEN 0 THEN 'stadium' WHEN 1 THEN 'city' ELSE 'all'
       END AS grain,
       city_name, stadium_name, count(*) AS match_count, count(DISTINCT edition_id) AS editions,
       sum(attendance) AS total_attendance, avg(attendance) AS avg_attendance,
       max(attendance) AS max_attendance
FROM stored_matches NATURAL JOIN stored_stadiums NATURAL JOIN stored_cities
GROUP BY ROLLUP (city_name, stadium_name)
"""

KICKOFF_CALENDAR = """
WITH parsed AS (
    SELECT *, try_strptime(kickoff_text, ['%d %b %Y - %H:%M', '%d %B %Y - %H:%M']) AS moment
    FROM stored_matches
),
checked AS (
    SELECT attendance,
           CASE WHEN year(moment) >= 1900 AND kickoff_text IN (
               strftime(moment, '%d %b %Y - %H:%M'), strftime(moment, '%d %B %Y - %H:%M')
           ) THEN moment END AS kickoff
    FROM parsed
)
SELECT kickoff::DATE AS kickoff_date, hour(kickoff) AS kickoff_hour, count(*) AS match_count,
       sum(attendance) AS total_attendance
FROM checked GROUP BY kickoff_date, kickoff_hour
"""

WORKLOADS = """
WITH duties AS (
    SELECT match_id, edition_id, role, official_id
    FROM stored_matches UNPIVOT (official_id FOR role IN (referee_id, assistant1_id, assistant2_id))
),
closest AS (
    SELECT own.official_id, other.official_id AS top_colleague_id,
           count(DISTINCT match_id) AS together
    FROM duties AS own JOIN duties AS other USING (match_id)
    WHERE own.official_id <> other.official_id
    GROUP BY own.official_id, other.official_id
    QUALIFY row_number() OVER (
        PARTITION BY own.official_id ORDER BY together DESC, top_colleague_id
    ) = 1
)
SELECT official_id, official_name, country, count(*) FILTER (role = 'referee_id') AS as_referee,
       count(*) FILTER (role = 'assistant1_id') AS as_assistant1,
       count(*) FILTER (role = 'assistant2_id') AS as_assistant2,
       count(DISTINCT match_id) AS match_count, count(DISTINCT edition_id) AS editions,
       top_colleague_id, coalesce(together, 0) AS shared_matches
FROM stored_officials LEFT JOIN duties USING (official_id) LEFT JOIN closest USING (official_id)
GROUP BY official_id, official_name, country, top_colleague_id, together
"""
