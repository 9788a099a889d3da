"""DuckDB SQL for budget-constrained selection. The ``pool`` column, which may be a struct, is the grouping key."""

from collections.abc import Sequence

from touchline.functions.expressions_sql import score

QUOTAS = """
FROM (VALUES (1, 'Goalkeeper', 2), (2, 'Defender', 5), (3, 'Midfielder', 5), (4, 'Forward', 3)) t(line, position, quota)
"""


def undominated_sql(choices: str, partition_by: str) -> str:
    """Build SQL for the Pareto-optimal ``choices`` by cost and score, breaking ties by ids."""
    return f"""
    FROM ({choices}) QUALIFY coalesce(score > max(score) OVER (
        PARTITION BY {partition_by} ORDER BY cost, score DESC, ids ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
    """


def frontiers_sql(candidates: str, budget: int, fill: bool = False) -> str:
    """Build SQL for the undominated sets of up to ``quota`` candidates per ``pool`` and ``line``, recursing over ids."""
    recursive_step = f"""
        SELECT pool, line, i.step, i.steps, i.quota, size + taken AS size, s.cost + taken * i.cost AS cost,
            s.score + taken * i.score AS score, if(taken = 1, list_prepend(i.id, ids), ids) AS ids
        FROM subsets s JOIN items i USING (pool, line), (VALUES (0), (1)) t(taken)
        WHERE i.step = s.step + 1 AND s.size + taken <= i.quota AND s.cost + taken * i.cost <= {budget}
    """
    final_subsets = f"SELECT pool, line, cost, score, ids FROM subsets WHERE step = steps AND (size = quota OR NOT {fill})"
    return f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        FROM ({candidates}) WHERE cost BETWEEN 0 AND {budget} AND score IS NOT NULL AND (score > 0 OR {fill})
    ), items AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY pool, line ORDER BY id) AS step,
            count(*) OVER (PARTITION BY pool, line) AS steps
        FROM usable c
        WHERE quota > (SELECT count(*) FROM usable r
                       WHERE r.pool = c.pool AND r.line = c.line AND r.cost <= c.cost
                           AND (-r.score, r.cost, r.id) < (-c.score, c.cost, c.id))
    ), subsets AS (
        SELECT pool, line, 0::BIGINT AS step, steps, quota, 0 AS size, 0::BIGINT AS cost, 0::BIGINT AS score,
            []::BIGINT[] AS ids
        FROM items WHERE step = 1
        UNION ALL ({undominated_sql(recursive_step, "pool, line, size")})
    )
    {undominated_sql(final_subsets, "pool, line")}
    """


def splits(most: int = 100, rising: bool = True) -> str:
    """Build SQL that lists the ``shares`` of every allowed split for each ``budget`` up to ``most``."""
    min_shares = {"g": 8, "d": 25, "m": 30, "f": 20}
    slack = most - sum(min_shares.values())
    share_ranges = (
        f"generate_series({min_share}, {min_share + slack}) {name}({name})"
        for name, min_share in min_shares.items()
    )
    return f"""
    SELECT g + d + m + f AS budget, [g, d, m, f]::INT[] AS shares FROM {", ".join(share_ranges)}
    WHERE budget <= {most} AND (g <= d AND d <= m AND m <= f OR NOT {rising})
    """


def scored_splits_sql(
    players: str,
    asked: str | None = None,
    most: int = 100,
    rising: bool = True,
    fill: bool = False,
) -> str:
    """Build SQL for the ``cost``, ``score`` and ``ids`` of the squad selected under each split.

    ``players`` must provide pool, id, position, cost and score. ``asked`` is a query for the pools
    and budgets to evaluate, and defaults to every pool with a budget of 100.
    """
    asked = asked or "SELECT DISTINCT pool, 100 AS budget FROM everyone"
    max_share = most - 8 - 25 - (30 if rising else 20)
    candidates = f"FROM everyone JOIN ({QUOTAS}) USING (position)"
    return f"""
    WITH everyone AS MATERIALIZED ({players}),
    choices AS MATERIALIZED ({frontiers_sql(candidates, max_share * 10, fill)}),
    purses AS MATERIALIZED (
        SELECT pool, budget, shares, line, shares[line] AS share
        FROM ({asked}) JOIN ({splits(most, rising)}) USING (budget),
            ({QUOTAS})
    ), bought AS (
        SELECT pool, line, share, max(cost) AS cost, max(score) AS score, arg_max(ids, score) AS ids
        FROM (SELECT DISTINCT pool, line, share FROM purses) JOIN choices USING (pool, line)
        WHERE cost <= share * 10 GROUP BY ALL
    )
    SELECT pool, budget, shares, coalesce(sum(cost), 0)::BIGINT AS cost, coalesce(sum(score), 0)::BIGINT AS score,
        list_sort(flatten(list(coalesce(ids, [])))) AS ids
    FROM purses LEFT JOIN bought USING (pool, line, share)
    GROUP BY pool, budget, shares HAVING count(bought.ids) = 4 OR NOT {fill}
    """


def best_splits_sql(players: str, **options) -> str:
    """Build SQL for the best split from :func:`scored_splits_sql` for each pool and budget."""
    return f"""
    FROM ({scored_splits_sql(players, **options)})
    QUALIFY row_number() OVER (PARTITION BY pool, budget ORDER BY score DESC, cost, shares) = 1
    """


def squad_members_sql(
    players: str,
    value_expr: str = "total_points",
    pool_expr: str = "league_id",
    **options,
) -> str:
    """Build SQL for the ``players`` in each pool's best squad by the integer expression ``value_expr``."""
    entries = f"SELECT {pool_expr} AS pool, id, position, now_cost AS cost, {value_expr} AS score FROM offered"
    return f"""
    WITH offered AS MATERIALIZED ({players})
    SELECT offered.*, shares[line] AS position_share
    FROM offered JOIN ({QUOTAS}) USING (position)
    JOIN ({best_splits_sql(entries, **options)}) best ON best.pool = {pool_expr} AND list_contains(ids, id)
    """


def unpivot_metrics_sql(players: str, metrics: Sequence[str]) -> str:
    """Build SQL that unpivots ``metrics`` into ``metric`` and ``value``, with one row per player and metric."""
    values = ", ".join(f"{metric}::DOUBLE" for metric in metrics)
    return f"SELECT *, unnest({list(metrics)}) AS metric, unnest([{values}]) AS value FROM ({players})"


def metric_squads_sql(players: str, metrics: Sequence[str]) -> str:
    """Build SQL for the members of each league's best squad for every metric."""
    return squad_members_sql(
        unpivot_metrics_sql(players, metrics),
        score("value"),
        "struct_pack(league_id, metric)",
    )
