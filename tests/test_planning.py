"""Test squad selection under a per-club limit and transfer planning over multiple gameweeks."""

import random
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.support.compare import query_duckdb, to_sorted_tuples
from tests.support.rows import match, player, finished_match, team, write_source
from touchline.models.transfers import (
    forecast_transfer_plan,
    fit_match_forecast,
    plan_transfers,
    get_played_matches,
)
from touchline.operators import knapsack
from touchline.operators.fixtures import parse_fixtures
from touchline.operators.squads_sql import QUOTAS
from touchline.operators.tables_sql import PLAYERS
from touchline.plans.squads import club_limited_squad
from touchline.rules import Line, SquadRules
from touchline.sources.tables import FeedTables

FORECAST_SCHEMA = (
    "league_id long, id long, position string, now_cost long, scores array<long>"
)
FORMATION = {"Goalkeeper": 2, "Defender": 5, "Midfielder": 5, "Forward": 3}


def assert_full_squad(members: pd.DataFrame):
    assert members.id.is_unique
    assert members.position.value_counts().to_dict() == FORMATION
    assert members.now_cost.sum() <= 1000


def test_club_limited_squads_are_valid_and_optimal_after_pruning(spark, source):
    sql = f"FROM ({PLAYERS}) JOIN ({QUOTAS}) USING (position) WHERE news = '' AND now_cost >= 0 AND total_points >= 0"
    squads_by_league = {
        row.league_id: row for row in club_limited_squad(spark, source).collect()
    }
    for league, pool in query_duckdb(source, sql).groupby("league_id"):
        lines, costs, points, clubs = (
            column.to_numpy(np.int64)
            for column in (pool.line - 1, pool.now_cost, pool.total_points, pool.team)
        )
        optimum = knapsack.solve_with_club_limit(
            lines, costs, points, clubs, list(FORMATION.values()), 1000, 3
        )
        if optimum:
            squad = squads_by_league.pop(league)
            members = pool[pool.id.isin(squad.player_ids)]
            assert_full_squad(members)
            assert members.team.value_counts().max() <= 3
            assert squad.player_ids == sorted(members.id)
            assert squad.total_cost == members.now_cost.sum() / 10
            assert squad.total_points == members.total_points.sum() == optimum.score
            unlimited = knapsack.solve_with_shared_budget(
                lines, costs, points, list(FORMATION.values()), 1000
            )
            assert squad.unlimited_points == unlimited.score
    assert not squads_by_league


def test_plan_has_valid_squads_and_at_most_one_transfer_per_week(spark, source):
    plans = (
        forecast_transfer_plan(spark, source)
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )
    assert (plans.forecast_points >= 0).all()
    assert (plans.move == "buy").any()
    for _, plan in plans.groupby("league_id"):
        initial_squad, *later_squads = (squad for _, squad in plan.groupby("gameweek"))
        assert len(later_squads) < 5
        assert_full_squad(initial_squad)
        assert set(initial_squad.move) == {"start"}
        for previous_squad, squad in zip([initial_squad, *later_squads], later_squads):
            assert_full_squad(squad)
            bought = squad[squad.move == "buy"]
            assert len(bought) <= 1
            assert set(bought.id) == set(squad.id) - set(previous_squad.id)
            assert set(bought.replaces_id) == set(previous_squad.id) - set(squad.id)


def test_plan_starts_with_top_scorer_then_buys_best_affordable_player(spark):
    players = {
        "early": (50, [9, 0, 0]),
        "steady": (50, [4, 4, 4]),
        "late": (50, [0, 6, 6]),
        "too dear": (51, [0, 9, 9]),
    }
    rows = [
        (1, id, "Forward", cost, scores)
        for id, (cost, scores) in enumerate(players.values())
    ]
    forecasts = spark.createDataFrame(rows, FORECAST_SCHEMA)
    plan = plan_transfers(
        forecasts, 3, SquadRules(lines=(Line("Forward", 1, 1),), budget=5)
    )
    assert to_sorted_tuples(plan, "week", "id", "score", "move", "replaces_id") == [
        (1, 0, 9, "start", None),
        (2, 2, 6, "buy", 0),
        (3, 2, 6, "keep", None),
    ]


def test_plan_buys_for_one_week_when_a_later_transfer_improves_total_score(spark):
    rows = [
        (1, id, "Forward", 50, scores)
        for id, scores in enumerate([[9, 0, 0], [0, 9, 0], [0, 0, 9], [0, 5, 5]])
    ]
    forecasts = spark.createDataFrame(rows, FORECAST_SCHEMA)
    plan = plan_transfers(
        forecasts, 3, SquadRules(lines=(Line("Forward", 1, 1),), budget=5)
    )
    assert to_sorted_tuples(plan, "week", "id", "score") == [
        (1, 0, 9),
        (2, 1, 9),
        (3, 2, 9),
    ]


def test_plans_for_small_leagues_come_close_to_exhaustive_search(spark):
    rng, rows, optima = random.Random(4), [], {}
    for league in range(40):
        players = [
            (
                league,
                id,
                position,
                rng.randint(40, 70),
                tuple(rng.randrange(10**6) for _ in range(4)),
            )
            for id, position in enumerate(["Defender"] * 7 + ["Forward"] * 6)
        ]
        pairs = product(combinations(players[:7], 2), combinations(players[7:], 2))
        squads = [
            {*defenders, *forwards}
            for defenders, forwards in pairs
            if sum(row[3] for row in defenders + forwards) <= 230
        ]
        reachable = np.array(
            [
                [len(from_squad - to_squad) <= 1 for from_squad in squads]
                for to_squad in squads
            ]
        )
        best_scores = np.zeros(len(squads))
        for week in range(4):
            best_scores = (reachable * best_scores).max(axis=1) + [
                sum(row[4][week] for row in squad) for squad in squads
            ]
        rows, optima[league] = rows + players, best_scores.max()
    rules = SquadRules(lines=(Line("Defender", 2, 1), Line("Forward", 2, 1)), budget=23)
    plans = plan_transfers(spark.createDataFrame(rows, FORECAST_SCHEMA), 4, rules)
    ratios = np.array(
        [
            total / optima[league]
            for league, total in to_sorted_tuples(
                plans.groupBy("league_id").sum("score")
            )
        ]
    )
    assert (
        len(ratios) == 40
        and ratios.max() == 1
        and ratios.min() >= 0.98
        and (ratios == 1).mean() >= 0.9
    )


def test_forecast_is_stable_when_one_training_example_is_added(spark):
    columns = {
        "form": col("id") % 7,
        "points_per_game": lit(2),
        "available": lit(1),
        "points": lit(2),
    }
    matches = spark.range(1000).withColumns(
        columns
        | {"fixture_home_away": lit("Home"), "fixture_difficulty_rating": lit(3)}
    )
    forecasts = (
        fit_match_forecast(matches.where(col("id") < count))
        for count in (0, 199, 200, 1000)
    )
    assert list(matches.where("id = 6").select(*forecasts).first()) == pytest.approx(
        [6, 4, 4, 2.67], abs=0.01
    )


def test_match_forecast_beats_form_baseline_on_holdout(spark, sample):
    tables = FeedTables(spark, sample)
    matches = get_played_matches(tables.player_pulls, parse_fixtures(tables.fixtures))
    is_training = col("fetched_at") < "2025-01-06"
    predictions = (
        fit_match_forecast(matches.where(is_training)),
        col("available") * col("form"),
    )
    errors = (avg((prediction - col("points")) ** 2) for prediction in predictions)
    model_mse, baseline_mse = matches.where(~is_training).agg(*errors).first()
    assert model_mse < 0.95 * baseline_mse


def test_forecasts_handle_double_and_blank_gameweeks_and_fall_back_to_form(
    spark, tmp_path
):
    element_types = [
        type_id
        for type_id, quota in enumerate(FORMATION.values(), start=1)
        for _ in range(quota)
    ]
    players = [
        player(id, element_type=type_id, form="3.0")
        for id, type_id in enumerate(element_types)
    ]
    past_week = [finished_match(1, 3, 4, 0, 0), finished_match(2, 5, 6, 0, 0), match(3)]
    double_week = [match(4, event=2), match(5, 2, 1, event=2)]
    blank_week = [match(6, 3, 4, event=3)]
    source = write_source(
        tmp_path,
        players=players,
        teams=[team(1)],
        fixtures=past_week + double_week + blank_week,
    )
    plan = forecast_transfer_plan(spark, source)
    assert (
        to_sorted_tuples(plan, "gameweek", "forecast_points")
        == [(2, 6.0)] * 15 + [(3, 0.0)] * 15
    )
