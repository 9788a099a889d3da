"""DuckDB reference queries for the history reports."""

from touchline.functions.expressions_sql import (
    hours_between,
    parse_kickoff,
    percentile_rank,
)
from touchline.operators.squads_sql import best_splits_sql, metric_squads_sql
from touchline.operators.tables_sql import FIXTURES, PULLS
from touchline.rules import SQUAD_METRICS

HISTORY_WINDOW = "WINDOW career AS (PARTITION BY id ORDER BY fetched_at)"

FIXTURE_RESCHEDULES = f"""
SELECT match_id, league_id, fetched_at, CASE
        WHEN old_kickoff IS NOT NULL AND new_kickoff IS NULL THEN 'postponed'
        WHEN old_kickoff IS NULL AND new_kickoff IS NOT NULL THEN 'dated'
        WHEN old_kickoff <> new_kickoff THEN 'moved' ELSE 'gameweek_only' END AS kind,
    old_kickoff, new_kickoff, old_gameweek, new_gameweek, {hours_between("old_kickoff", "new_kickoff")} AS shift_hours
FROM (
    SELECT id AS match_id, league_id, fetched_at, row_number() OVER career AS turn,
        lag(new_kickoff) OVER career AS old_kickoff, new_kickoff,
        lag(event) OVER career AS old_gameweek, event AS new_gameweek
    FROM (SELECT DISTINCT *, {parse_kickoff("kickoff_time")} AS new_kickoff FROM fixture_pulls) {HISTORY_WINDOW}
) WHERE turn > 1 AND (old_kickoff IS DISTINCT FROM new_kickoff OR old_gameweek IS DISTINCT FROM new_gameweek)
"""

MATCH_POINTS = f"""
SELECT league_id, id, match_id, fetched_at, gameweek, if(team = home_team_id, 'Home', 'Away') AS fixture_home_away,
    if(team = home_team_id, team_h_difficulty, team_a_difficulty) AS fixture_difficulty_rating, points, minutes
FROM (
    SELECT league_id, id, team, fetched_at, lag(fetched_at) OVER career AS opened_at,
        total_points - lag(total_points) OVER career AS points, minutes - lag(minutes) OVER career AS minutes
    FROM ({PULLS}) WHERE total_points IS NOT NULL {HISTORY_WINDOW}
) JOIN ({FIXTURES}) USING (league_id)
WHERE finished AND team IN (home_team_id, away_team_id)
    AND kickoff_time + INTERVAL 2 HOUR > opened_at AND kickoff_time + INTERVAL 2 HOUR <= fetched_at
QUALIFY count(*) OVER (PARTITION BY id, fetched_at) = 1
"""

AVAILABILITY_SPELLS = f"""
SELECT id, first(league_id ORDER BY fetched_at) AS league_id, min(fetched_at) AS started_at,
    last(next_at ORDER BY fetched_at) AS returned_at, first(news ORDER BY fetched_at) AS first_news, count(*) AS pulls,
    {hours_between("started_at", "returned_at")} AS hours_out,
    last(next_cost ORDER BY fetched_at) - first(now_cost ORDER BY fetched_at) AS price_change
FROM (
    SELECT *, sum(available::INT) OVER career AS spell, lead(fetched_at) OVER career AS next_at,
        lead(now_cost) OVER career AS next_cost
    FROM ({PULLS}) {HISTORY_WINDOW}
) WHERE NOT available GROUP BY id, spell
"""

PERCENTILE_HISTORY = f"""
SELECT *, lag(form_percentile) OVER career AS previous_form_percentile
FROM (
    SELECT id, league_id, fetched_at, position, {percentile_rank("total_points", "league_id, fetched_at, position")},
        {percentile_rank("form", "league_id, fetched_at, position")}
    FROM ({PULLS})
) {HISTORY_WINDOW}
"""

TRANSFER_LEADERS = f"""
SELECT league_id, week_start, row_number() OVER (market ORDER BY bought DESC, id)::INT AS place, id, bought,
    bought / sum(bought) OVER market AS league_share
FROM (
    SELECT league_id, date_trunc('week', fetched_at)::DATE AS week_start, id, sum(greatest(gain, 0))::BIGINT AS bought
    FROM (
        SELECT *, transfers_in - lag(transfers_in) OVER career AS gain
        FROM ({PULLS}) WHERE transfers_in IS NOT NULL {HISTORY_WINDOW}
    ) GROUP BY ALL
) WHERE bought > 0 WINDOW market AS (PARTITION BY league_id, week_start) QUALIFY place <= 10
"""

_PULL_POOLS = f"""
SELECT struct_pack(league_id, fetched_at) AS pool, id, position, now_cost AS cost,
    CASE WHEN available THEN total_points END AS score
FROM ({PULLS})
"""
SQUAD_TURNOVER = f"""
SELECT * EXCLUDE (former), [id FOR id IN player_ids IF NOT list_contains(former, id)] AS ids_in,
    [id FOR id IN former IF NOT list_contains(player_ids, id)] AS ids_out
FROM (
    SELECT pool.league_id, pool.fetched_at, ids AS player_ids, score AS total_points, cost / 10 AS total_cost,
        coalesce(lag(ids) OVER (PARTITION BY pool.league_id ORDER BY pool.fetched_at), []) AS former
    FROM ({best_splits_sql(_PULL_POOLS)})
)
"""

SQUAD_BACKTEST = f"""
WITH pulls AS MATERIALIZED ({PULLS}),
starts AS (SELECT league_id, min(fetched_at) AS fetched_at FROM pulls GROUP BY league_id),
earnings AS (
    SELECT league_id, metric, id, (
        SELECT arg_max(p.total_points, p.fetched_at) FROM pulls p
        WHERE p.id = s.id AND p.league_id = s.league_id AND p.total_points IS NOT NULL
    ) - total_points AS earned
    FROM ({metric_squads_sql("FROM pulls JOIN starts USING (league_id, fetched_at)", SQUAD_METRICS)}) s
)
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY points_earned DESC)::INT AS place
FROM (
    SELECT league_id, metric, fetched_at AS picked_at, count(id)::INT AS squad_size,
        coalesce(sum(earned), 0)::BIGINT AS points_earned
    FROM (SELECT *, unnest({list(SQUAD_METRICS)}) AS metric FROM starts) LEFT JOIN earnings USING (league_id, metric)
    GROUP BY ALL
)
"""
