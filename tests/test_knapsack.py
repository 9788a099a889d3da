"""Test the dynamic programming solvers against brute force, on items with many ties, zero costs and negative scores."""

from collections import Counter
from itertools import chain, combinations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.operators import knapsack

LINE, COST, SCORE, CLUB = range(4)
QUOTAS = [1, 2, 2]

items = st.lists(
    st.tuples(
        st.integers(0, 2), st.integers(0, 6), st.integers(-2, 5), st.integers(0, 4)
    ),
    max_size=9,
)
item_lists = st.lists(
    st.tuples(
        st.integers(0, 2), st.integers(0, 6), st.integers(-2, 5), st.integers(0, 5)
    ),
    min_size=8,
    max_size=20,
)
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def columns(rows):
    return np.array(rows, np.int64).reshape(-1, 4).T


def selection_sort_key(rows, selection):
    """Return a key that sorts by highest score, then lowest cost, with item indices as the tiebreaker."""
    return (
        -sum(rows[i][SCORE] for i in selection),
        sum(rows[i][COST] for i in selection),
        sorted(selection, reverse=True),
    )


def best_within_budget(rows, selections, budget):
    return min(
        (
            sort_key
            for selection in selections
            if (sort_key := selection_sort_key(rows, selection))[1] <= budget
        ),
        default=None,
    )


def enumerate_full_squads(rows):
    indices_by_position = (
        [i for i, row in enumerate(rows) if row[LINE] == position]
        for position in range(len(QUOTAS))
    )
    return [
        list(chain(*position_picks))
        for position_picks in product(*map(combinations, indices_by_position, QUOTAS))
    ]


@thorough_settings
@given(items, st.integers(1, 4), st.integers(0, 15), st.integers(0, 15), st.booleans())
def test_pareto_frontier_is_optimal_for_every_budget(
    rows, quota, budget_a, budget_b, fill_quota
):
    min_budget, max_budget = sorted((budget_a, budget_b))
    frontier = knapsack.compute_pareto_frontier(
        columns(rows)[COST],
        columns(rows)[SCORE],
        quota,
        max_budget,
        fill_quota,
        min_budget,
    )
    frontier_keys = [(-score, cost, picks) for cost, score, picks in frontier]
    sizes = [quota] if fill_quota else range(quota + 1)
    selections = [
        selection
        for size in sizes
        for selection in combinations(range(len(rows)), size)
    ]
    for budget in range(min_budget, max_budget + 1):
        affordable = [
            None,
            *(sort_key for sort_key in frontier_keys if sort_key[1] <= budget),
        ]
        assert affordable[-1] == best_within_budget(rows, selections, budget)


@thorough_settings
@given(item_lists, st.integers(0, 25))
def test_shared_budget_solver_returns_optimal_full_squad(rows, budget):
    solution = knapsack.solve_with_shared_budget(*columns(rows)[:CLUB], QUOTAS, budget)
    assert (
        solution and (-solution.score, solution.cost, solution.picks)
    ) == best_within_budget(rows, enumerate_full_squads(rows), budget)


@thorough_settings
@given(item_lists, st.integers(0, 25), st.integers(1, 3))
def test_club_limit_solver_returns_optimal_feasible_squad(rows, budget, club_limit):
    feasible_squads = [
        squad
        for squad in enumerate_full_squads(rows)
        if max(Counter(rows[i][CLUB] for i in squad).values()) <= club_limit
    ]
    expected = best_within_budget(rows, feasible_squads, budget)
    solution = knapsack.solve_with_club_limit(
        *columns(rows), QUOTAS, budget, club_limit
    )
    if expected is None:
        assert solution is None
    else:
        assert sorted(solution.picks) in map(sorted, feasible_squads)
        assert (
            selection_sort_key(rows, solution.picks)[:2]
            == (-solution.score, solution.cost)
            == expected[:2]
        )


@thorough_settings
@given(
    items,
    st.integers(1, 12),
    st.integers(0, 15),
    st.sampled_from([1, 10**17]),
    st.booleans(),
)
def test_best_choice_is_invariant_to_cost_scale(rows, quota, budget, scale, fill_quota):
    solution = knapsack.find_best_choice(
        columns(rows)[COST] * scale,
        columns(rows)[SCORE],
        quota,
        budget * scale,
        fill_quota,
    )
    selections = chain(
        *(
            combinations(range(len(rows)), size)
            for size in ([quota] if fill_quota else range(quota + 1))
        )
    )
    assert (
        solution and (-solution.score, solution.cost // scale, solution.picks)
    ) == best_within_budget(rows, selections, budget)


@thorough_settings
@given(item_lists, st.integers(0, 25))
def test_sums_beyond_64_bits_are_exact(rows, budget):
    rows = [
        (position, cost, score + 2**63 - 6, club)
        for position, cost, score, club in rows
    ]
    expected = best_within_budget(rows, enumerate_full_squads(rows), budget)
    solution = knapsack.solve_with_shared_budget(*columns(rows)[:CLUB], QUOTAS, budget)
    assert (solution and (-solution.score, solution.cost, solution.picks)) == expected
    solution = knapsack.solve_with_club_limit(
        *columns(rows), QUOTAS, budget, sum(QUOTAS)
    )
    assert (solution and -solution.score) == (expected and expected[0])


def test_club_limit_solver_handles_few_clubs_with_candidates_at_every_cost():
    positions, costs, clubs = np.array(
        list(product(range(4), range(40, 130), range(5)))
    ).T
    solution = knapsack.solve_with_club_limit(
        positions, costs, 2 * costs + clubs, clubs, [2, 5, 5, 3], 1000, 3
    )
    assert (solution.cost, solution.score) == (1000, 2 * 1000 + 3 * sum(range(5)))
    assert Counter(clubs[solution.picks]) == dict.fromkeys(range(5), 3)
    assert costs[solution.picks].sum() == 1000
