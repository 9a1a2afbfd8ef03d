"""Reference SQL for the match reports, written for DuckDB over the raw ``match_lines`` table."""

_FIELDS = ("match_id", "season", "matchday", "home_team", "away_team", "home_goals", "away_goals", "match_date")

# Every line as nine text fields; a missing field is NULL and only the last one is trimmed.
LOADED_MATCHES = (
    "SELECT "
    + ", ".join(f"string_split(value, '::')[{i + 1}] AS {name}" for i, name in enumerate(_FIELDS))
    + r""", regexp_replace(string_split(value, '::')[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS match_ts
FROM match_lines"""
)

_WITH_LOADED = f"WITH m AS ({LOADED_MATCHES})\n"

SCHEDULE = _WITH_LOADED + "SELECT season, matchday, 'Name: ' || coalesce(season, 'null') AS label FROM m"

BEST_AWAY_SEASON = (
    _WITH_LOADED
    + """SELECT sum(TRY_CAST(away_goals AS DOUBLE)) AS goals, season
FROM m WHERE away_team = 'Union Arenal' GROUP BY season
ORDER BY goals DESC NULLS LAST, season LIMIT 1"""
)

SEASONS_PLAYED = (
    _WITH_LOADED
    + """SELECT 'Union Arenal' AS team, count(DISTINCT season) FILTER (WHERE home_team = 'Union Arenal') AS seasons FROM m
UNION ALL
SELECT 'Deportivo Castrillo', count(DISTINCT season) FILTER (WHERE home_team = 'Deportivo Castrillo') FROM m"""
)

_VALID = """valid AS (
    SELECT DISTINCT * FROM m
    WHERE match_ts IS NOT NULL AND regexp_full_match(home_goals, '[0-9]+') AND regexp_full_match(away_goals, '[0-9]+'))"""

LEAGUE_TABLE = (
    _WITH_LOADED
    + ", "
    + _VALID
    + """,
sides AS (
    SELECT season, home_team AS team, CAST(home_goals AS BIGINT) AS gf, CAST(away_goals AS BIGINT) AS ga FROM valid
    UNION ALL
    SELECT season, away_team, CAST(away_goals AS BIGINT), CAST(home_goals AS BIGINT) FROM valid),
tab AS (
    SELECT season, team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
        count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
        CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
    FROM sides GROUP BY season, team)
SELECT *, won * 3 + drawn AS points,
    CAST(row_number() OVER (PARTITION BY season
        ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team) AS INTEGER) AS position
FROM tab"""
)

SEASON_OUTCOMES = (
    _WITH_LOADED
    + ", "
    + _VALID
    + """
SELECT season, count(*) AS matches,
    count(*) FILTER (WHERE CAST(home_goals AS BIGINT) > CAST(away_goals AS BIGINT)) AS home_wins,
    count(*) FILTER (WHERE CAST(home_goals AS BIGINT) = CAST(away_goals AS BIGINT)) AS draws,
    count(*) FILTER (WHERE CAST(home_goals AS BIGINT) < CAST(away_goals AS BIGINT)) AS away_wins,
    sum(CAST(home_goals AS BIGINT) + CAST(away_goals AS BIGINT)) / count(*) AS goals_per_match
FROM valid GROUP BY season ORDER BY season"""
)

BAD_LINES = """
SELECT value, problem FROM (
    SELECT value, CASE
        WHEN len(string_split(value, '::')) < 9 THEN 'short'
        WHEN len(string_split(value, '::')) > 9 THEN 'long'
        WHEN NOT regexp_full_match(string_split(value, '::')[6], '[0-9]+')
            OR NOT regexp_full_match(string_split(value, '::')[7], '[0-9]+') THEN 'bad_goals'
    END AS problem
    FROM match_lines)
WHERE problem IS NOT NULL
"""

HEAD_TO_HEAD = (
    _WITH_LOADED
    + ", "
    + _VALID
    + """,
paired AS (
    SELECT season, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
        CASE WHEN home_team <= away_team THEN CAST(home_goals AS BIGINT) ELSE CAST(away_goals AS BIGINT) END AS goals_a,
        CASE WHEN home_team <= away_team THEN CAST(away_goals AS BIGINT) ELSE CAST(home_goals AS BIGINT) END AS goals_b
    FROM valid)
SELECT season, team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE goals_a > goals_b) AS wins_a,
    count(*) FILTER (WHERE goals_a < goals_b) AS wins_b, count(*) FILTER (WHERE goals_a = goals_b) AS draws,
    CAST(sum(goals_a) AS BIGINT) AS goals_a, CAST(sum(goals_b) AS BIGINT) AS goals_b
FROM paired GROUP BY season, team_a, team_b"""
)
