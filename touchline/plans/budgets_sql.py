"""DuckDB reference queries for the budget reports."""

from touchline.functions.expressions_sql import score
from touchline.operators.squads_sql import (
    QUOTAS,
    best_splits_sql,
    frontiers_sql,
    unpivot_metrics_sql,
    scored_splits_sql,
    splits,
)
from touchline.operators.tables_sql import PLAYERS
from touchline.plans.squads_sql import LINE_CANDIDATES
from touchline.rules import COMPARED_METRICS

_METRICS = [*COMPARED_METRICS, "assists"]
_REQUESTS = """
SELECT DISTINCT request_id, league_id, metric, coalesce(pool, 'available') AS kind, coalesce(budget, 100) AS budget
FROM squad_requests
"""


def _league_pools_sql(score_expr: str) -> str:
    return f"""
    SELECT league_id AS pool, id, position, now_cost AS cost, CASE WHEN news = '' THEN {score_expr} END AS score
    FROM ({PLAYERS})
    """


VALUE_FRONTIER = f"""
SELECT pool AS league_id, position, cost, score AS total_points
FROM ({frontiers_sql(LINE_CANDIDATES, 370)}) JOIN ({QUOTAS}) USING (line) WHERE score > 0
"""

SCORE_SPLITS = f"""
SELECT pool AS league_id, shares[1] AS goalkeeper_share, shares[2] AS defender_share, shares[3] AS midfielder_share,
    shares[4] AS forward_share, len(ids)::INT AS squad_size, cost / 10 AS total_cost, score AS total_points
FROM ({scored_splits_sql(_league_pools_sql("total_points"))})
"""

BEST_SPLIT = f"""
SELECT pool AS league_id, shares AS costs, cost / 10 AS total_cost, score / 1000000 AS ict_index
FROM ({best_splits_sql(_league_pools_sql(score("ict_index")))})
"""

_LEAGUE_BUDGET_GRID = (
    "SELECT DISTINCT league_id AS pool, budget FROM players, range(93, 111) t(budget)"
)
BUDGET_SENSITIVITY = f"""
SELECT pool AS league_id, budget::INT AS budget, score AS total_points, cost / 10 AS total_cost,
    score - lag(score) OVER (PARTITION BY pool ORDER BY budget) AS gain
FROM ({best_splits_sql(_league_pools_sql("total_points"), asked=_LEAGUE_BUDGET_GRID, most=110)})
"""

BUDGET_SPLITS = f"""
SELECT budget, shares[1] AS goalkeeper_share, shares[2] AS defender_share, shares[3] AS midfielder_share,
    shares[4] AS forward_share, count(*) AS requests
FROM ({_REQUESTS}) JOIN ({splits(120)}) USING (budget) GROUP BY ALL
"""

_REQUESTED_POOLS = f"""
SELECT pool, id, position, now_cost AS cost, {score("value")} AS score
FROM ({unpivot_metrics_sql(PLAYERS, _METRICS)}) p
JOIN (SELECT DISTINCT pool FROM checked WHERE status = 'ok') ON pool.league_id = p.league_id AND pool.metric = p.metric
WHERE pool.kind = 'all' OR news = '' AND (pool.kind = 'available' OR selected_by_percent <= 20)
"""
REQUESTED_SQUADS = f"""
WITH checked AS MATERIALIZED (
    SELECT *, struct_pack(league_id, metric, kind) AS pool, CASE
        WHEN metric IS NULL OR metric NOT IN {tuple(_METRICS)} THEN 'bad_metric'
        WHEN kind NOT IN ('available', 'differentials', 'all') THEN 'bad_pool'
        WHEN budget NOT BETWEEN 93 AND 120 THEN 'bad_budget'
        WHEN league_id NOT IN (SELECT league_id FROM players) THEN 'unknown_league'
        ELSE 'ok' END AS status
    FROM ({_REQUESTS})
)
SELECT request_id, league_id, status, ids AS player_ids, cost / 10 AS total_cost, score / 1000000 AS total_value
FROM checked LEFT JOIN (
    {best_splits_sql(_REQUESTED_POOLS, asked="SELECT DISTINCT pool, budget FROM checked WHERE status = 'ok'", most=120)}
) USING (pool, budget)
"""
