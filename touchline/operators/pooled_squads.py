"""Full squad selection under a shared budget, with an optional per-club limit."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, inline, lit

from touchline.operators import knapsack
from touchline.operators.selection import (
    SCORE_SUM_TYPE,
    top_n_per_price,
    entry_struct,
    is_candidate,
    get_picked_rows,
    solve_shortlists,
)
from touchline.operators.skew import repartition_for_parallelism
from touchline.operators.squads import LEAGUE_KEYS, to_squad_entries
from touchline.rules import MAX_PER_CLUB, STANDARD_RULES, TENTHS_PER_UNIT, SquadRules


def select_shared_budget_squads(
    players: DataFrame,
    value: Column | str,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
    estimated_rows: int = 0,
) -> DataFrame:
    """Return the players in each pool's best squad that fills every quota, or no rows if none is within budget.

    Per-line floors and budget shares are ignored. Ties go to the lowest cost, then the smallest descending id list.
    ``estimated_rows`` is the approximate row count of ``players``, used to scale the number of partitions.
    """
    quotas = [line.quota for line in rules.lines]
    budget = rules.budget * TENTHS_PER_UNIT

    def solve(
        shortlist_indices: list[int],
        lines: np.ndarray,
        costs: np.ndarray,
        scores: np.ndarray,
    ) -> list[int] | None:
        best = knapsack.solve_with_shared_budget(lines, costs, scores, quotas, budget)
        return best and [shortlist_indices[item] for item in best.picks]

    shortlisted = top_n_per_price(
        _get_candidates(players, value, keys, rules), [*keys, "_line"], max(quotas)
    )
    pools = (
        repartition_for_parallelism(shortlisted, keys, estimated_rows)
        .groupBy(*keys)
        .agg(collect_list(entry_struct("_line")).alias("_shortlist"))
    )
    picks = solve_shortlists(
        col("_shortlist"), ["_line", "_cost", "_score"], solve, pa.list_(pa.int32())
    )
    squad = get_picked_rows(col("_shortlist"), col("_picks"))
    return (
        pools.withColumn("_picks", picks)
        .select(*keys, inline(squad))
        .select(players.columns)
    )


def select_club_limited_squads(
    players: DataFrame,
    value: Column | str,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
    max_per_club: int = MAX_PER_CLUB,
) -> DataFrame:
    """Select each pool's best full squad with at most ``max_per_club`` players per ``team``.

    Returns one row per pool with a feasible squad: the players in ``squad``, their total ``cost``
    and ``score``, and the ``unlimited_score`` achievable without the limit. Both optima are exact.
    """
    quotas = [line.quota for line in rules.lines]
    budget = rules.budget * TENTHS_PER_UNIT

    def solve(
        shortlist_indices: list[int],
        lines: np.ndarray,
        costs: np.ndarray,
        scores: np.ndarray,
        clubs: np.ndarray,
    ) -> tuple | None:
        best = unlimited = knapsack.solve_with_shared_budget(
            lines, costs, scores, quotas, budget
        )
        if best and max(Counter(clubs[best.picks]).values()) > max_per_club:
            best = knapsack.solve_with_club_limit(
                lines, costs, scores, clubs, quotas, budget, max_per_club
            )
        return best and (
            [shortlist_indices[item] for item in best.picks],
            best.cost,
            best.score,
            unlimited.score,
        )

    pools = _build_club_shortlists(
        _get_candidates(players, value, keys, rules), keys, quotas, max_per_club
    )
    total_fields = {
        "cost": pa.int64(),
        "score": SCORE_SUM_TYPE,
        "unlimited_score": SCORE_SUM_TYPE,
    }
    result_type = pa.struct({"picks": pa.list_(pa.int32()), **total_fields})
    best = solve_shortlists(
        col("_shortlist"), ["_line", "_cost", "_score", "_club"], solve, result_type
    )
    solved = pools.withColumn("_best", best).where(col("_best").isNotNull())
    squad = get_picked_rows(col("_shortlist"), col("_best.picks"))
    return solved.select(
        *keys, squad.alias("squad"), *(f"_best.{name}" for name in total_fields)
    )


def _build_club_shortlists(
    entries: DataFrame, keys: Sequence[str], quotas: Sequence[int], max_per_club: int
) -> DataFrame:
    """Build one shortlist row per pool, with enough players per line and price to solve with or without the club limit.

    No club can supply more than a line's quota. The rest of a squad excludes only its own players and the
    clubs it fills, so keeping one quota per full club, plus one more, always leaves an eligible replacement.
    """
    max_full_clubs = (sum(quotas) - 1) // max_per_club
    max_quota = max(quotas)
    top_per_club = top_n_per_price(
        entries.withColumn("_club", col("_row.team")),
        [*keys, "_line", "_club"],
        max_quota,
    )
    shortlisted = top_n_per_price(
        top_per_club, [*keys, "_line"], (max_full_clubs + 1) * max_quota
    )
    return (
        repartition_for_parallelism(shortlisted, keys)
        .groupBy(*keys)
        .agg(collect_list(entry_struct("_line", "_club")).alias("_shortlist"))
    )


def _get_candidates(
    players: DataFrame, value: Column | str, keys: Sequence[str], rules: SquadRules
) -> DataFrame:
    entries = to_squad_entries(players, value, keys, rules.lines)
    return entries.where(
        col("_line").isNotNull()
        & is_candidate(lit(rules.budget * TENTHS_PER_UNIT), fill_quota=True)
    )
