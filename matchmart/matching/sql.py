"""All-pairs DuckDB reference query that the tests compare with the similar team names job."""

from matchmart.load.sql import RAW_VIEWS
from matchmart.reports.sql import ascii_lower

# DuckDB's levenshtein counts bytes (up to four per code point), so it is only a prefilter. Two
# names are at edit distance 1 if their common prefix and suffix cover all but one code point.
SIMILAR_TEAM_NAMES = f"""{RAW_VIEWS},
names AS (
    SELECT team_name, count(*) AS mentions, {ascii_lower("team_name")} AS lowered
    FROM team_offers GROUP BY team_name
),
pairs AS (
    SELECT a.team_name AS name_a, b.team_name AS name_b, a.mentions AS mentions_a,
           b.mentions AS mentions_b, a.lowered AS x, b.lowered AS y,
           greatest(length(x), length(y)) AS longer
    FROM names AS a JOIN names AS b ON a.team_name < b.team_name
    WHERE abs(length(x) - length(y)) <= 1 AND levenshtein(x, y) <= 4
)
SELECT name_a, name_b, (x <> y)::BIGINT AS distance, mentions_a, mentions_b
FROM pairs
WHERE list_bool_or([
    left(x, cut) = left(y, cut) AND right(x, longer - cut - 1) = right(y, longer - cut - 1)
    FOR cut IN range(longer)
])
"""
