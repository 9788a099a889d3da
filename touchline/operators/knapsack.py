"""NumPy knapsack solvers that run dynamic programming (DP) on one shortlist already bounded by Spark.

Items are identified by array index. Ties on score and cost go to the choice whose indices,
sorted in descending order, are lexicographically smallest. The quota-constrained
recurrence follows Caprara, Kellerer, Pferschy and Pisinger (EJOR 123, 2000).
"""

from bisect import insort
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

# Up to this size, a dense (cost, count) table is faster than sparse lists of reachable states.
_SMALL_TABLE_THRESHOLD = 250_000


class Choice(NamedTuple):
    """Selected item indices, in descending order, with their total cost and score."""

    cost: int
    score: int
    picks: list[int]


class _Transition(NamedTuple):
    """An item added to one of a club's DP tables, with a bitmask of the source cells that gave a better score."""

    item: int
    room: int
    improved: np.ndarray


def compute_pareto_frontier(
    costs: np.ndarray,
    scores: np.ndarray,
    quota: int,
    budget: int,
    fill: bool,
    min_budget: int = 0,
) -> list[Choice]:
    """Return the optimal choices for budgets from ``min_budget`` to ``budget``, by strictly increasing cost and score.

    Each choice has at most ``quota`` items, or exactly ``quota`` if ``fill`` is set.
    """
    scores, score_bound = _downcast_scores(scores, quota)
    # Cell ``total_cost * width + count`` holds the best score, so adding an item is a shift along the array.
    width = quota + 1
    table = _init_dp_table((budget + 1) * width, scores, score_bound)
    table[: 1 if fill else width] = 0
    zero_count_scores = table[::width].copy()
    transitions = []
    for item, cost in _prune_dominated(costs, scores, quota, budget):
        shift = cost * width + 1
        candidate_scores = table[:-shift] + scores[item]
        current_scores = table[shift:]
        transitions.append((item, shift, (candidate_scores > current_scores).data))
        np.maximum(candidate_scores, current_scores, out=current_scores)
        # The shift wraps full-quota states into the next zero-count cell, so restore those cells.
        table[::width] = zero_count_scores

    frontier_costs = _find_improving_indices(table[quota::width], score_bound)
    choices = []
    for total_cost in frontier_costs[
        max(np.count_nonzero(frontier_costs <= min_budget) - 1, 0) :
    ].tolist():
        cell = total_cost * width + quota
        choices.append(Choice(total_cost, int(table[cell]), []))
        for item, shift, improved in reversed(transitions):
            if cell >= shift and improved[cell - shift]:
                choices[-1].picks.append(item)
                cell -= shift
    return choices


def find_best_choice(
    costs: np.ndarray, scores: np.ndarray, quota: int, budget: int, fill: bool
) -> Choice | None:
    """Return the best choice on the Pareto frontier for a budget and quota of any size, or None if infeasible.

    Large problems use a sparse DP that keeps only non-dominated choices per count (Nemhauser and Ullmann, 1969).
    """
    if (budget + 1) * quota <= _SMALL_TABLE_THRESHOLD:
        return max(
            compute_pareto_frontier(costs, scores, quota, budget, fill, budget),
            default=None,
        )
    frontiers = [[Choice(0, 0, [])], *([] for _ in costs[:quota])]
    for item, cost in _prune_dominated(costs, scores, quota, budget):
        score = int(scores[item])
        for count in range(len(frontiers) - 1, 0, -1):
            extended = (
                Choice(base.cost + cost, base.score + score, [item, *base.picks])
                for base in frontiers[count - 1]
            )
            candidates, frontiers[count] = (
                sorted(
                    [*frontiers[count], *extended],
                    key=lambda choice: (choice.cost, -choice.score),
                ),
                [],
            )
            for candidate in candidates:
                if candidate.cost <= budget and (
                    not frontiers[count] or candidate.score > frontiers[count][-1].score
                ):
                    frontiers[count].append(candidate)
    best_per_count = (
        choices[-1] for choices in frontiers[quota if fill else 0 :] if choices
    )
    return min(
        best_per_count,
        key=lambda choice: (-choice.score, choice.cost, choice.picks),
        default=None,
    )


def solve_with_shared_budget(
    lines: np.ndarray,
    costs: np.ndarray,
    scores: np.ndarray,
    quotas: Sequence[int],
    budget: int,
) -> Choice | None:
    """Return the best choice that fills every line's quota from a shared budget, or None if infeasible."""
    scores, score_bound = _downcast_scores(scores, sum(quotas))
    frontiers = (
        compute_pareto_frontier(
            np.where(lines == line, costs, budget + 1), scores, quota, budget, fill=True
        )
        for line, quota in enumerate(quotas)
    )
    return max(
        reduce(
            lambda acc, frontier: _merge_frontiers(acc, frontier, budget, score_bound),
            frontiers,
        ),
        default=None,
    )


def solve_with_club_limit(
    lines: np.ndarray,
    costs: np.ndarray,
    scores: np.ndarray,
    clubs: np.ndarray,
    quotas: Sequence[int],
    budget: int,
    limit: int,
) -> Choice | None:
    """Solve like :func:`solve_with_shared_budget`, with at most ``limit`` items per club and arbitrary tie-breaking.

    Clubs are processed sequentially, so the DP table needs only one axis per line and one for cost.
    """
    scores, score_bound = _downcast_scores(scores, sum(quotas))
    # Quotas are exact, so the table only needs to track cost above each line's minimum price.
    min_costs = np.array(
        [costs[lines == line].min(initial=budget + 1) for line in range(len(quotas))]
    )
    remaining_budget = budget - int(min_costs @ quotas)
    if remaining_budget < 0:
        return None
    offsets = np.column_stack(
        [np.eye(len(quotas), dtype=np.int64)[lines], costs - min_costs[lines]]
    )
    items = _prune_with_club_limit(lines, costs, scores, clubs, quotas, limit)
    table = _init_dp_table(
        [*(quota + 1 for quota in quotas), remaining_budget + 1], scores, score_bound
    )
    table.flat[0] = 0
    transitions_by_club = []
    for club in np.unique(clubs[items]):
        table, transitions = _add_club_to_table(
            table, items[clubs[items] == club].tolist(), offsets, scores, limit
        )
        transitions_by_club.append(transitions)

    full_squad_scores = table[tuple(quotas)]
    if full_squad_scores.max() < -score_bound:
        return None
    picks = _backtrack(
        np.append(quotas, full_squad_scores.argmax()), transitions_by_club, offsets
    )
    return Choice(
        int(costs[picks].sum()),
        int(full_squad_scores.max()),
        sorted(picks, reverse=True),
    )


def _downcast_scores(scores: np.ndarray, count: int) -> tuple[np.ndarray, int]:
    """Return integer scores in the smallest (fastest) dtype safe for the DP, and a bound on any sum of ``count`` scores.

    Falls back to Python's arbitrary-precision integers beyond 64 bits.
    """
    score_bound = count * max(int(scores.max(initial=1)), -int(scores.min(initial=0)))
    dtype = np.min_scalar_type(-4 * score_bound)
    return (
        np.array([int(score) for score in scores], dtype)
        if dtype.hasobject
        else scores.astype(dtype)
    ), score_bound


def _init_dp_table(
    shape: int | list[int], scores: np.ndarray, score_bound: int
) -> np.ndarray:
    """Create a DP table filled with an unreachable-state sentinel that stays below ``-score_bound`` as scores are added."""
    return np.full(shape, -3 * score_bound, scores.dtype)


def _find_improving_indices(scores: np.ndarray, score_bound: int) -> np.ndarray:
    """Return the indices of reachable scores that exceed all preceding scores."""
    is_new_max = np.concatenate(
        [[True], scores[1:] > np.maximum.accumulate(scores)[:-1]]
    )
    return np.flatnonzero(is_new_max & (scores >= -score_bound))


def _prune_dominated(
    costs: np.ndarray, scores: np.ndarray, quota: int, budget: int
) -> list[tuple[int, int]]:
    """Return sorted ``(index, cost)`` pairs for items within budget and dominated by fewer than ``quota`` others."""
    order = np.lexsort((-scores, costs))[: np.count_nonzero(costs <= budget)]
    top_scores, candidates = [], []
    for item, cost, score in zip(
        order.tolist(), costs[order].tolist(), scores[order].tolist()
    ):
        if len(top_scores) < quota or score > top_scores[-quota]:
            insort(top_scores, score)
            candidates.append((item, cost))
    return sorted(candidates)


def _prune_with_club_limit(
    lines: np.ndarray,
    costs: np.ndarray,
    scores: np.ndarray,
    clubs: np.ndarray,
    quotas: Sequence[int],
    limit: int,
) -> np.ndarray:
    """Return the items left after pruning those that any squad could swap for a dominating item of the same line.

    A dominating item (no lower score, no higher cost) is unavailable only if already selected or its club is
    at the limit. The rest of a squad can fill at most ``max_full_clubs`` clubs, and never the replaced item's.
    """
    max_full_clubs = (sum(quotas) - 1) // limit
    order = np.lexsort((-scores, costs))
    retained_by_line = [[] for _ in quotas]
    candidates = []
    for item, line, score, club in zip(
        order.tolist(), *(values[order].tolist() for values in (lines, scores, clubs))
    ):
        dominator_counts = Counter(
            other_club
            for other_score, other_club in retained_by_line[line]
            if other_score >= score
        )
        same_club_count = dominator_counts.pop(club, 0)
        if (
            same_club_count < limit
            and same_club_count
            + sum(sorted(dominator_counts.values(), reverse=True)[max_full_clubs:])
            < quotas[line]
        ):
            retained_by_line[line].append((score, club))
            candidates.append(item)
    return np.array(candidates, np.int64)


def _add_club_to_table(
    table: np.ndarray,
    club_items: list[int],
    offsets: np.ndarray,
    scores: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, list[_Transition]]:
    """Return the DP table extended with up to ``limit`` items from one club, and the transitions evaluated."""
    # Table ``n`` has capacity for ``n`` more of the club's items; the last table includes none of them yet.
    tables_by_capacity = [*(table.copy() for _ in club_items[:limit]), table]
    transitions = []
    for index, item in enumerate(club_items):
        offset = offsets[item].tolist()
        source = tuple(slice(None, -shift or None) for shift in offset)
        target = tuple(slice(shift, None) for shift in offset)
        for capacity in range(min(limit, len(club_items) - index)):
            candidate_scores = tables_by_capacity[capacity + 1][source] + scores[item]
            current_scores = tables_by_capacity[capacity][target]
            transitions.append(
                _Transition(
                    item,
                    capacity,
                    np.packbits(candidate_scores > current_scores, axis=-1),
                )
            )
            np.maximum(candidate_scores, current_scores, out=current_scores)
    return tables_by_capacity[0], transitions


def _backtrack(
    cell: np.ndarray, transitions_by_club: list[list[_Transition]], offsets: np.ndarray
) -> list[int]:
    """Reconstruct the items selected for a cell of the final DP table from each club's transitions."""
    picks = []
    for transitions in reversed(transitions_by_club):
        later_club_pick_count = len(picks)
        for item, capacity, improved in reversed(transitions):
            source_cell = cell - offsets[item]
            is_feasible = (
                capacity == len(picks) - later_club_pick_count
                and source_cell.min() >= 0
            )
            if (
                is_feasible
                and np.unpackbits(improved[tuple(source_cell[:-1])])[source_cell[-1]]
            ):
                picks.append(item)
                cell = source_cell
    return picks


def _merge_frontiers(
    left_frontier: list[Choice],
    right_frontier: list[Choice],
    budget: int,
    score_bound: int,
) -> list[Choice]:
    """Return the Pareto frontier of all pairwise combinations from two frontiers over disjoint items."""
    if not left_frontier or not right_frontier:
        return []
    costs = np.add.outer(
        [left.cost for left in left_frontier], [right.cost for right in right_frontier]
    )
    dtype = np.min_scalar_type(-4 * score_bound)
    scores = np.add.outer(
        *(
            np.array([choice.score for choice in frontier], dtype)
            for frontier in (left_frontier, right_frontier)
        )
    )
    best_scores = _init_dp_table(2 * budget + 1, scores, score_bound)
    np.maximum.at(best_scores, costs.ravel(), scores.ravel())
    on_frontier = np.isin(
        np.arange(len(best_scores)),
        _find_improving_indices(best_scores[: budget + 1], score_bound),
    )
    best_by_cost = {}
    for left_index, right_index in np.argwhere(
        on_frontier[costs] & (scores == best_scores[costs])
    ).tolist():
        left, right = left_frontier[left_index], right_frontier[right_index]
        merged = Choice(
            left.cost + right.cost,
            left.score + right.score,
            sorted(left.picks + right.picks, reverse=True),
        )
        best_by_cost[merged.cost] = min(merged, best_by_cost.get(merged.cost, merged))
    return sorted(best_by_cost.values())
