"""DuckDB reference queries for the fixture reports."""

from touchline.functions.expressions_sql import hours_between
from touchline.operators.tables_sql import (
    FIXTURES,
    PLAYERS,
    standings_sql,
    next_fixtures_sql,
    match_sides_sql,
)

_RESULTS = f"FROM ({match_sides_sql(FIXTURES)}) WHERE finished AND scored IS NOT NULL AND conceded IS NOT NULL"

NEXT_FIXTURES = next_fixtures_sql(PLAYERS, FIXTURES)

FIXTURE_LISTING = f"""
SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY kickoff_time, line)::INT AS kickoff_order
FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY id, fixture_rank)::INT AS line
    FROM ({NEXT_FIXTURES}) QUALIFY line <= 10
)
"""

FINISHED_FIXTURES = f"""
SELECT league_id, match_id, gameweek, kickoff_time, home_team_id, home_team, team_h_score,
    away_team_id, away_team, team_a_score
FROM ({FIXTURES}) WHERE finished
"""

FIXTURE_OUTLOOK = f"""
WITH coming AS (
    SELECT *, row_number() OVER in_turn AS turn, {hours_between("lag(kickoff_time) OVER in_turn", "kickoff_time")} AS rest
    FROM ({match_sides_sql(FIXTURES)}) WHERE NOT finished AND kickoff_time IS NOT NULL
    WINDOW in_turn AS (PARTITION BY league_id, team ORDER BY kickoff_time, match_id, fixture_home_away DESC)
), clubs AS (
    SELECT league_id, team, team_name, count(*)::INT AS matches,
        (count(*) FILTER (fixture_home_away = 'Home'))::INT AS home_matches,
        list(opponent_id ORDER BY turn) AS opponent_ids, avg(fixture_difficulty_rating) AS mean_difficulty,
        min(rest) AS shortest_rest_hours
    FROM coming WHERE turn <= 5 GROUP BY ALL
)
SELECT *, CASE WHEN mean_difficulty IS NOT NULL
    THEN rank() OVER (PARTITION BY league_id ORDER BY mean_difficulty NULLS LAST) END::INT AS ease_rank
FROM clubs
"""

BLANK_AND_DOUBLE_GAMEWEEKS = """
SELECT *, if(matches = 0, 'blank', 'double') AS kind,
    (SELECT count(*) FROM players p WHERE p.team = weeks.team AND news = '') AS available_players
FROM (
    SELECT league_id, id AS team, name AS team_name, gameweek, (
        SELECT count(*) FROM fixtures f
        WHERE f.league_id = t.league_id AND f.event = gameweek AND t.id IN (f.team_h, f.team_a)
    ) AS matches
    FROM teams t JOIN (
        SELECT DISTINCT league_id, event AS gameweek FROM fixtures WHERE NOT finished AND event IS NOT NULL
    ) USING (league_id)
) weeks WHERE matches <> 1
"""

LEAGUE_STANDINGS = f"""
SELECT * FROM ({standings_sql(FIXTURES)}) JOIN (
    SELECT league_id, team, team_name, coalesce(left(string_agg(
        CASE sign(scored - conceded) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END, ''
        ORDER BY kickoff_time DESC, match_id DESC, fixture_home_away DESC
    ) FILTER (kickoff_time IS NOT NULL), 5), '') AS last_five
    {_RESULTS} GROUP BY ALL
) USING (league_id, team)
"""

DIFFICULTY_CALIBRATION = f"""
SELECT fixture_difficulty_rating AS rating, coalesce(fixture_home_away, 'All') AS venue, count(*) AS sides,
    count(DISTINCT league_id) AS leagues, avg((scored > conceded)::INT) AS win_rate,
    avg((scored = conceded)::INT) AS draw_rate, avg((conceded = 0)::INT) AS clean_sheet_rate, avg(scored) AS mean_goals
{_RESULTS} AND fixture_difficulty_rating IS NOT NULL
GROUP BY fixture_difficulty_rating, ROLLUP (fixture_home_away)
"""
