"""Squad and budget report tests on small datasets with hand-computed results."""

from tests.support.compare import to_sorted_tuples, values
from tests.support.rows import (
    COACH,
    SQUAD_POSITIONS,
    FORWARD,
    GOALKEEPER,
    match,
    player,
    team,
)
from touchline.plans import budgets, squads


def make_goalkeeper(id, cost, points, **fields):
    return player(
        id, element_type=GOALKEEPER, now_cost=cost, total_points=points, **fields
    )


def test_minimum_position_budget_can_select_one_strong_player_over_two_weak_ones(run):
    players = [
        make_goalkeeper(1, 40, 10),
        make_goalkeeper(2, 40, 10),
        make_goalkeeper(3, 80, 21),
        make_goalkeeper(4, 81, 99),
    ]
    assert values(
        run(squads.best_by_position, players=[*players, player(5, element_type=COACH)]),
        "id",
    ) == [3]


def test_reserve_squads_breaks_ties_by_cost_then_id_in_each_tier(run):
    players = [
        make_goalkeeper(1, 50, 10),
        make_goalkeeper(2, 50, 10),
        make_goalkeeper(3, 50, 10),
        make_goalkeeper(4, 45, 10),
        make_goalkeeper(5, 0, 0),
    ]
    assert to_sorted_tuples(
        run(squads.reserve_squads, players=players), "tier", "id"
    ) == [(1, 1), (1, 4), (2, 2), (2, 3)]


def test_only_single_budget_squad_can_afford_expensive_goalkeeper(run):
    players = [
        player(id, element_type=position, total_points=0)
        for id, position in enumerate(SQUAD_POSITIONS, start=1)
    ]
    players += [
        make_goalkeeper(16, 300, 5),
        make_goalkeeper(17, 301, 9),
        player(18, league_id=2),
    ]
    assert values(run(squads.single_budget_squad, players=players), "id") == [
        1,
        *range(3, 17),
    ]
    assert values(run(squads.full_squad, players=players), "id") == list(range(1, 16))


def test_differential_squad_ownership_threshold_is_inclusive(run):
    players = [
        player(id, selected_by_percent=ownership)
        for id, ownership in enumerate(["20.0", "20.1", None, "4,5", " 3 "])
    ]
    assert values(run(squads.differential_squad, players=players), "id") == [0, 4]


def test_form_is_weighted_by_fixture_ease_without_64_bit_overflow(run):
    forms = {1: "9000000000000", 2: "2", 3: "2.9", 4: "9"}
    players = [
        make_goalkeeper(id, 50, 0, form=form, team=max(1, id - 1))
        for id, form in forms.items()
    ]
    upcoming = [match(1, 1, 2, team_h_difficulty=1, team_a_difficulty=None)]
    result_df = run(
        squads.fixture_weighted_squad,
        players=players,
        fixtures=upcoming,
        teams=[team(1), team(2), team(3)],
    )
    assert to_sorted_tuples(result_df, "id", "ease") == [(1, 5), (2, 5)]


def test_squad_totals_aggregate_by_metric_and_consensus_picks_share_tied_ranks(run):
    defaults = {"goals_scored": 0, "now_cost": 50}
    players = [
        player(1, total_points=10, bonus=2, **defaults),
        player(2, total_points=5, team=2, **defaults),
        player(3, total_points=None, bonus=1, form="1.5", **defaults),
        player(4, total_points=0, clean_sheets=3, **defaults),
    ]
    assert to_sorted_tuples(
        run(squads.squad_totals, players=players).drop("league_id")
    ) == [
        ("bonus", 2, 10.0, 3.0, 10, 2, 3),
        ("clean_sheets", 1, 5.0, 3.0, 0, 1, 4),
        ("form", 1, 5.0, 1.5, 0, 1, 4),
        ("points_per_million", 2, 10.0, 3.0, 15, 1, 1),
        ("total_points", 2, 10.0, 15.0, 15, 1, 1),
    ]
    assert to_sorted_tuples(
        run(squads.consensus_picks, players=players), "id", "metrics", "place"
    ) == [
        (1, ["bonus", "points_per_million", "total_points"], 1),
        (2, ["points_per_million", "total_points"], 2),
        (3, ["bonus", "form"], 2),
    ]


def test_squad_fixtures_counts_opposing_squad_members_and_keeps_players_without_fixtures(
    run,
):
    players = [
        player(id, team=team_id) for id, team_id in enumerate([1, 2, 2, 9], start=1)
    ]
    upcoming = [match(1, 1, 2), match(2, 9, 1)]
    result_df = run(
        squads.squad_fixtures,
        players=players,
        fixtures=upcoming,
        teams=[team(1), team(2)],
    )
    assert to_sorted_tuples(
        result_df, "id", "fixture_rank", "opponent", "mates_faced"
    ) == [
        (1, 1, "Club 2", 2),
        (1, 2, None, 0),
        (2, 1, "Club 1", 1),
        (3, 1, "Club 1", 1),
        (4, 0, None, 0),
    ]


def test_value_frontier_lists_only_costs_that_increase_points(run):
    players = [
        make_goalkeeper(1, 0, 2),
        make_goalkeeper(2, 40, 5),
        make_goalkeeper(3, 50, 5),
        make_goalkeeper(4, 370, 20),
        make_goalkeeper(5, 371, 99),
    ]
    result_df = run(budgets.value_frontier, players=players)
    assert to_sorted_tuples(result_df, "cost", "total_points") == [
        (0, 2),
        (40, 7),
        (90, 10),
        (370, 22),
    ]


def test_budget_sensitivity_reports_gain_only_when_squad_improves(run):
    result_df = run(
        budgets.budget_sensitivity,
        players=[make_goalkeeper(1, 80, 10), make_goalkeeper(2, 15, 3)],
    ).drop("league_id")
    assert to_sorted_tuples(result_df) == [
        (93, 10, 8.0, None),
        (94, 10, 8.0, 0),
        (95, 13, 9.5, 3),
        *((budget, 13, 9.5, 0) for budget in range(96, 111)),
    ]


def test_budget_splits_are_listed_only_for_valid_budgets(run):
    requests = [
        {"request_id": request_id, "budget": budget}
        for request_id, budget in enumerate([92, 93, 94, 94, 121, None])
    ]
    actual = to_sorted_tuples(run(budgets.budget_splits, squad_requests=requests * 2))
    assert actual[:4] == [
        (93, 8, 25, 30, 30, 1),
        (94, 8, 25, 30, 31, 2),
        (94, 8, 26, 30, 30, 2),
        (94, 9, 25, 30, 30, 2),
    ]
    assert [budget for budget, *_ in actual[4:]] == [100] * 67


def test_unspent_budget_does_not_carry_over_between_positions(run):
    players = [
        make_goalkeeper(1, 150, 7, ict_index="0.5"),
        player(2, element_type=FORWARD, now_cost=370, total_points=9, ict_index="0.5"),
        player(3, league_id=2, news=None),
    ]
    scored_df = run(budgets.score_splits, players=players)
    assert scored_df.count() == 2 * 67
    assert to_sorted_tuples(scored_df.where("squad_size > 0")) == [
        (1, 8, 25, 30, 37, 1, 37.0, 9),
        (1, 15, 25, 30, 30, 1, 15.0, 7),
    ]
    best_df = run(budgets.best_split, players=players)
    assert to_sorted_tuples(best_df) == [
        (1, [15, 25, 30, 30], 15.0, 0.5),
        (2, [8, 25, 30, 37], 0.0, 0.0),
    ]
