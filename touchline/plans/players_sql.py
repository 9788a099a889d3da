"""DuckDB SQL equivalents of the player reports."""

from touchline.functions.expressions_sql import percentile_rank
from touchline.operators.squads_sql import QUOTAS
from touchline.operators.tables_sql import PLAYERS
from touchline.rules import PERCENTILE_METRICS
from touchline.schemas import CLEAN_PLAYER

LEAGUE_PERCENTILES = ", ".join(
    percentile_rank(metric, "league_id, position") for metric in PERCENTILE_METRICS
)

CLEAN_PLAYERS = f"SELECT {', '.join(CLEAN_PLAYER.names)} FROM ({PLAYERS})"

POSITION_PERCENTILES = (
    f"SELECT league_id, id, position, {LEAGUE_PERCENTILES} FROM ({PLAYERS})"
)

DIFFERENTIALS = f"""
SELECT league_id, id, name, team_name, position, selected_by_percent, form, actual_cost, total_points
FROM ({PLAYERS}) WHERE news = '' AND selected_by_percent <= 20
"""

TOP_PLAYERS = f"""
SELECT league_id, row_number() OVER (PARTITION BY league_id ORDER BY total_points DESC NULLS LAST, id)::INT AS place,
    id, name, team_name, position, actual_cost, total_points
FROM ({PLAYERS}) QUALIFY place <= 10
"""

VALUE_SHORTLIST = f"""
WITH candidates AS (
    FROM ({PLAYERS}) JOIN ({QUOTAS}) USING (position) WHERE news = '' AND now_cost >= 0 AND total_points > 0
)
SELECT c.league_id, c.id, c.position, c.now_cost, c.total_points, count(r.id)::INT AS beaten_by
FROM candidates c LEFT JOIN candidates r
    ON r.league_id = c.league_id AND r.position = c.position AND r.now_cost <= c.now_cost
    AND (-r.total_points, r.now_cost, r.id) < (-c.total_points, c.now_cost, c.id)
GROUP BY ALL HAVING beaten_by < min(c.quota)
"""

REPLACEMENT_OPTIONS = f"""
WITH everyone AS ({PLAYERS})
SELECT league_id, p.id, position,
    row_number() OVER (PARTITION BY p.id ORDER BY o.total_points DESC, o.now_cost, o.id)::INT AS option_rank,
    o.id AS replacement_id, p.now_cost - o.now_cost AS saving, o.total_points AS replacement_points
FROM everyone p JOIN everyone o USING (league_id, position)
WHERE p.news IS DISTINCT FROM '' AND o.news = '' AND o.total_points IS NOT NULL AND o.now_cost <= p.now_cost
QUALIFY option_rank <= 3
"""

CLUB_SUMMARY = f"""
SELECT *, total_points / nullif(sum(total_points) OVER (PARTITION BY league_id), 0) AS league_share
FROM (
    SELECT league_id, team, team_name, count(*) AS player_count, count(*) FILTER (news = '') AS available_count,
        median(now_cost::DOUBLE) / 10 AS median_cost, coalesce(sum(p.total_points), 0)::BIGINT AS total_points,
        coalesce(sum(p.total_points) FILTER (position = 'Goalkeeper'), 0)::BIGINT AS goalkeeper_points,
        coalesce(sum(p.total_points) FILTER (position = 'Defender'), 0)::BIGINT AS defender_points,
        coalesce(sum(p.total_points) FILTER (position = 'Midfielder'), 0)::BIGINT AS midfielder_points,
        coalesce(sum(p.total_points) FILTER (position = 'Forward'), 0)::BIGINT AS forward_points,
        first(id ORDER BY p.total_points DESC, id) FILTER (p.total_points IS NOT NULL) AS top_player_id
    FROM ({PLAYERS}) p GROUP BY league_id, team, team_name
)
"""
