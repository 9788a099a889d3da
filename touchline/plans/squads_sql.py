"""DuckDB SQL equivalents of the squad reports."""

from touchline.functions.expressions_sql import score
from touchline.operators.squads_sql import (
    QUOTAS,
    frontiers_sql,
    metric_squads_sql,
    squad_members_sql,
    undominated_sql,
)
from touchline.operators.tables_sql import PLAYERS
from touchline.plans.fixtures_sql import NEXT_FIXTURES
from touchline.rules import COMPARED_METRICS
from touchline.schemas import SQUAD_MEMBER

AVAILABLE = f"FROM ({PLAYERS}) WHERE news = ''"
LINE_CANDIDATES = f"""
SELECT league_id AS pool, line, quota, id, now_cost AS cost, total_points AS score
FROM ({AVAILABLE}) JOIN ({QUOTAS}) USING (position)
"""
_ANY_POSITION_CANDIDATES = f"""
SELECT league_id AS pool, 1 AS line, 15 AS quota, id, now_cost AS cost, total_points AS score {AVAILABLE}
"""
_METRIC_SQUADS = metric_squads_sql(AVAILABLE, COMPARED_METRICS)
_MEMBER_COLUMNS = ", ".join(["league_id", *SQUAD_MEMBER.names])
_PICK_COLUMNS = "league_id, id, position, now_cost, total_points"


def _add_line_sql(squads_query: str, line: int) -> str:
    extended_query = f"""
    SELECT pool, s.cost + c.cost AS cost, s.score + c.score AS score, list_reverse_sort(s.ids || c.ids) AS ids
    FROM ({squads_query}) s JOIN choices c USING (pool) WHERE c.line = {line} AND s.cost + c.cost <= 1000
    """
    return undominated_sql(extended_query, "pool")


OPTIMAL_SQUAD = f"SELECT {_MEMBER_COLUMNS} FROM ({squad_members_sql(AVAILABLE)})"

BEST_BY_POSITION = f"""
SELECT {_MEMBER_COLUMNS} FROM ({PLAYERS}) WHERE id IN (
    SELECT unnest(arg_max(ids, score)) FROM ({frontiers_sql(LINE_CANDIDATES, 300)})
    WHERE cost <= [80, 250, 300, 200][line] GROUP BY pool, line
)
"""

SELECT_UNDER_BUDGET = f"""
SELECT league_id, id, web_name AS name, now_cost, total_points FROM players
WHERE id IN (SELECT unnest(arg_max(ids, score)) FROM ({frontiers_sql(_ANY_POSITION_CANDIDATES, 1000)}) GROUP BY pool)
"""

FULL_SQUAD = f"SELECT {_PICK_COLUMNS} FROM ({squad_members_sql(AVAILABLE, fill=True)})"

STARTING_ELEVEN = f"""
WITH squad AS MATERIALIZED (
    SELECT *, coalesce(form, 0) AS merit, row_number() OVER (PARTITION BY league_id ORDER BY merit DESC, id) AS place,
        row_number() OVER (PARTITION BY league_id, position ORDER BY merit DESC, id) AS depth
    FROM ({squad_members_sql(AVAILABLE, fill=True)}) JOIN ({QUOTAS}) USING (position)
), elevens AS (
    SELECT league_id, list(id) AS ids
    FROM squad, generate_series(3, 5) d(d), generate_series(2, 5) m(m), generate_series(1, 3) f(f)
    WHERE d + m + f = 10 AND depth <= [1, d, m, f][line] GROUP BY league_id, d, m, f
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY sum(merit::DECIMAL(38, 12)) DESC, sum(place)) = 1
)
SELECT league_id, id, name, position, form,
    CASE WHEN NOT list_contains(ids, id) THEN 'bench' WHEN place = 1 THEN 'captain' ELSE 'starter' END AS role
FROM squad JOIN elevens USING (league_id)
"""

FREE_SPLIT_SQUAD = f"SELECT {_PICK_COLUMNS}, position_share FROM ({squad_members_sql(AVAILABLE, rising=False)})"

DIFFERENTIAL_SQUAD = f"""
SELECT {_PICK_COLUMNS}, selected_by_percent FROM ({squad_members_sql(f"{AVAILABLE} AND selected_by_percent <= 20")})
"""

RESERVE_SQUADS = f"""
WITH first_tier AS MATERIALIZED ({squad_members_sql(AVAILABLE)}),
after_first AS ({AVAILABLE} AND id NOT IN (SELECT id FROM first_tier)),
second_tier AS MATERIALIZED ({squad_members_sql("FROM after_first")}),
third_tier AS ({squad_members_sql("FROM after_first WHERE id NOT IN (SELECT id FROM second_tier)")})
SELECT league_id, tier, id, position, now_cost, total_points
FROM (SELECT 1 AS tier, * FROM first_tier UNION ALL SELECT 2, * FROM second_tier UNION ALL SELECT 3, * FROM third_tier)
"""

SINGLE_BUDGET_SQUAD = f"""
WITH choices AS MATERIALIZED ({frontiers_sql(LINE_CANDIDATES, 1000, fill=True)})
SELECT {_PICK_COLUMNS} FROM ({PLAYERS}) WHERE id IN (
    SELECT unnest(arg_max(ids, score))
    FROM ({_add_line_sql(_add_line_sql(_add_line_sql("FROM choices WHERE line = 1", 2), 3), 4)}) GROUP BY pool
)
"""

_WITH_EASE = f"""
FROM ({AVAILABLE}) JOIN (
    SELECT id, sum(6 - coalesce(fixture_difficulty_rating, 3))::BIGINT AS ease FROM ({NEXT_FIXTURES}) GROUP BY id
) USING (id)
"""
FIXTURE_WEIGHTED_SQUAD = f"""
SELECT league_id, id, position, now_cost, form, ease FROM ({squad_members_sql(_WITH_EASE, score("form") + " * ease")})
"""

SQUADS_BY_METRIC = (
    f"SELECT league_id, metric, id, position, now_cost, value FROM ({_METRIC_SQUADS})"
)

SQUAD_TOTALS = f"""
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY total_points DESC)::INT AS points_rank
FROM (
    SELECT league_id, metric, count(*)::INT AS squad_size, sum(now_cost) / 10 AS total_cost, sum(value) AS total_value,
        sum(coalesce(total_points, 0))::BIGINT AS total_points,
        list_max(map_values(histogram(team)))::INT AS most_from_one_club
    FROM ({_METRIC_SQUADS}) GROUP BY league_id, metric
)
"""

CONSENSUS_PICKS = f"""
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY squads DESC)::INT AS place
FROM (
    SELECT league_id, id, name, position, actual_cost, count(*)::INT AS squads, list(metric ORDER BY metric) AS metrics
    FROM ({_METRIC_SQUADS}) GROUP BY ALL
) WHERE squads >= 2
"""

ATTACH_IDENTITY = f"""
SELECT s.league_id, s.id AS squad_player_id, p.id, s.first_name, s.second_name, p.image_path,
    count(*) OVER (PARTITION BY s.id) AS matches
FROM ({OPTIMAL_SQUAD}) s JOIN ({PLAYERS}) p ON p.league_id = s.league_id
    AND p.first_name IS NOT DISTINCT FROM s.first_name AND p.second_name IS NOT DISTINCT FROM s.second_name
"""

SQUAD_FIXTURES = f"""
WITH squad AS MATERIALIZED ({OPTIMAL_SQUAD})
SELECT s.league_id, s.id, s.name, fixture_home_away, opponent, kickoff_time, gameweek, fixture_difficulty_rating,
    coalesce(fixture_rank, 0) AS fixture_rank, s.team_name, s.position, (
        SELECT count(*) FROM squad mate
        WHERE mate.league_id = s.league_id AND mate.id <> s.id AND mate.team_name = f.opponent
    )::INT AS mates_faced
FROM squad s LEFT JOIN ({NEXT_FIXTURES}) f ON f.id = s.id
"""
