"""DuckDB reference queries for the entrant reports."""

from touchline.operators.tables_sql import PLAYERS
from touchline.plans.squads_sql import OPTIMAL_SQUAD
from touchline.rules import LINES

_FORMATION = sorted(line.position for line in LINES for _ in range(line.quota))

ENTRANT_REVIEW = f"""
WITH squads AS MATERIALIZED (
    SELECT e.entrant_id, e.league_id,
        CASE WHEN count(k.entrant_id) = 0 THEN 'no_squad' WHEN bool_or(p.id IS NULL) THEN 'unknown_player'
            WHEN list_sort(list(position)) IS DISTINCT FROM {_FORMATION} THEN 'wrong_shape' ELSE 'ok' END AS status,
        coalesce(sum(total_points), 0)::BIGINT AS total_points, coalesce(sum(now_cost), 0) / 10 AS total_cost,
        (count(*) FILTER (news IS DISTINCT FROM ''))::INT AS unavailable, list(p.id) AS ids
    FROM entrants e
    LEFT JOIN (SELECT DISTINCT entrant_id, player_id FROM entrant_picks) k ON k.entrant_id = e.entrant_id
    LEFT JOIN ({PLAYERS}) p ON p.id = k.player_id AND p.league_id = e.league_id
    GROUP BY e.entrant_id, e.league_id
), best AS (
    SELECT league_id, sum(total_points)::BIGINT AS points, list(id ORDER BY id) AS members
    FROM ({OPTIMAL_SQUAD}) GROUP BY league_id
), figures AS (
    SELECT entrant_id, total_points, total_cost, unavailable,
        rank() OVER (PARTITION BY league_id ORDER BY total_points DESC) AS place,
        coalesce(points, 0) - total_points AS points_behind,
        [member FOR member IN coalesce(members, []) IF NOT list_contains(ids, member)] AS missing_ids
    FROM squads LEFT JOIN best USING (league_id) WHERE status = 'ok'
)
FROM (SELECT entrant_id, league_id, status FROM squads) LEFT JOIN figures USING (entrant_id)
"""
