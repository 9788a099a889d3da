"""Test ratings and clusters against reference solutions, and forecasts against simple baselines on held-out rows."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support.compare import query_duckdb, to_sorted_tuples, values
from tests.support.rows import (
    kickoff_at,
    match,
    player,
    with_pull_timestamps,
    finished_match,
    write_source,
)
from touchline.models.next_pull import points_forecast, price_rise_model
from touchline.models.outcomes import (
    OUTCOMES,
    match_outcome_model,
    predict_outcome_probabilities,
    projected_standings,
)
from touchline.models.prices import PRICE_FEATURES, fair_price_model
from touchline.models.strength import team_strength
from touchline.models.styles import (
    ARCHETYPE_FEATURES,
    STYLE_FEATURES,
    player_archetypes,
    similar_players,
)
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.operators.skew import MAX_GROUP_ROWS_SETTING
from touchline.operators.tables_sql import (
    FIXTURES,
    PLAYERS,
    PULLS,
    standings_sql,
    match_sides_sql,
)
from touchline.plans.inputs import load_fixtures_with_clubs


def get_regular_players(source, features, condition="true"):
    """Return players with at least 450 minutes, with ``features`` normalised per 90 minutes."""
    rates = ", ".join(f"{name} * 90 / minutes AS {name}" for name in features)
    sql = f"SELECT league_id, id, position, now_cost, {rates} FROM ({PLAYERS}) WHERE minutes >= 450 AND {condition}"
    return (
        query_duckdb(source, sql)
        .dropna(subset=list(features))
        .set_index("id")
        .sort_index()
    )


def examples(source, target_col):
    sql = f"""
    SELECT id, fetched_at, {target_col} - lag({target_col}) OVER career AS change, fetched_at < '2025-01-13' AS is_training,
        epoch(fetched_at - lag(fetched_at) OVER career) / 86400 * coalesce(lag(form) OVER career, 0) AS expected
    FROM ({PULLS}) WHERE {target_col} IS NOT NULL
    WINDOW career AS (PARTITION BY id ORDER BY fetched_at) QUALIFY change IS NOT NULL ORDER BY id, fetched_at
    """
    df = query_duckdb(source, sql)
    return df[df.is_training], df[~df.is_training]


def assert_exact_neighbours(
    points: pd.DataFrame, keys, feature_cols, actual: pd.DataFrame
):
    actual = dict(list(actual.sort_values("neighbour_rank").groupby("id")))
    for _, group in points.groupby(keys):
        vectors = group[list(feature_cols)].to_numpy()
        for id, vector in zip(group.index, vectors) if len(group) > 1 else ():
            distances = pd.Series(
                np.linalg.norm(vectors - vector, axis=1), group.index
            ).drop(id)
            neighbours = actual.pop(id)
            assert neighbours.neighbour_id.is_unique
            assert list(neighbours.neighbour_rank) == list(
                range(1, min(5, len(distances)) + 1)
            )
            np.testing.assert_allclose(
                neighbours.distance, distances.nsmallest(5), atol=1e-9
            )
            np.testing.assert_allclose(
                neighbours.distance, distances[neighbours.neighbour_id], atol=1e-9
            )
    assert not actual


def assert_valid_archetypes(spark, source):
    players = get_regular_players(source, ARCHETYPE_FEATURES)
    actual = player_archetypes(spark, source).toPandas().set_index("id").sort_index()
    assert list(actual.index) == list(players.index)
    rates = players[list(ARCHETYPE_FEATURES)]
    features = ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0)
    centroids = features.groupby(actual.archetype).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == min(6, len(rates.drop_duplicates()))
    assert set(centroids.index) <= set(range(6))
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(features - centroids.loc[actual.archetype].to_numpy(), axis=1),
        atol=1e-9,
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        actual.groupby([rates[name] for name in rates]).archetype.nunique().max() == 1
    )
    buckets = 6 * (features.threat.rank(method="min") - 1) // len(features)
    baseline_residuals = features - features.groupby(buckets).transform("mean")
    assert (actual.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum() + 1e-9


@pytest.mark.parametrize(
    "task_rows", [1_000_000, 100], ids=["within tasks", "across tasks"]
)
def test_ratings_match_direct_linear_solution(spark, source, configure, task_rows):
    configure({MAX_GROUP_ROWS_SETTING: task_rows})
    results = query_duckdb(
        source,
        f"FROM ({match_sides_sql(FIXTURES)}) WHERE finished AND scored + conceded IS NOT NULL AND team <> opponent_id",
    )
    expected = []
    for league, played in results.groupby("league_id"):
        match_counts = pd.crosstab(played.team, played.opponent_id)
        margins = (
            (played.scored - played.conceded).groupby(played.team).sum().to_numpy(float)
        )
        ratings = np.linalg.solve(
            np.diag(match_counts.sum(axis=1) + 2) - match_counts.to_numpy(),
            200 + 10 * margins,
        )
        expected += [
            (league, *club, pytest.approx(rating, abs=1e-5))
            for club, rating in zip(match_counts.sum(axis=1).items(), ratings)
        ]
    assert to_sorted_tuples(team_strength(spark, source)) == expected


def test_distributed_ratings_converge_when_many_iterations_are_needed(
    spark, tmp_path, configure
):
    chain = [
        finished_match(100 * club + game, club, club + 1, club % 3, 1)
        for club in range(40)
        for game in range(30)
    ]
    source = write_source(tmp_path, fixtures=chain)
    single_task_ratings = to_sorted_tuples(team_strength(spark, source))
    configure({MAX_GROUP_ROWS_SETTING: 100})
    assert to_sorted_tuples(team_strength(spark, source)) == [
        pytest.approx(club, abs=1e-5) for club in single_task_ratings
    ]


def test_fair_prices_match_least_squares_fit(spark, source):
    players = get_regular_players(
        source, PRICE_FEATURES, "now_cost > 0 AND position IS NOT NULL"
    )
    actual = fair_price_model(spark, source).toPandas().set_index("id")
    assert sorted(actual.index) == list(players.index)
    for _, group in players.groupby("position"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group[list(PRICE_FEATURES)]]
        )
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix, group.now_cost.to_numpy(float))[0]
        )
        np.testing.assert_allclose(actual.fair_cost[group.index], fitted, rtol=1e-9)


def test_fair_price_model_handles_constant_and_collinear_features(spark, tmp_path):
    collinear = [
        player(
            id, now_cost=40 + 10 * id, total_points=7 * id, goals_scored=id, minutes=777
        )
        for id in (1, 2, 3)
    ]
    constant = [
        player(4, element_type=1, now_cost=40, minutes=777),
        player(5, element_type=1, now_cost=50, minutes=777),
    ]
    source = write_source(
        tmp_path,
        players=[*collinear, *constant, player(6, element_type=2, now_cost=99)],
    )
    fair_costs = [
        cost
        for _, cost in to_sorted_tuples(
            fair_price_model(spark, source), "id", "fair_cost"
        )
    ]
    assert fair_costs == pytest.approx([50, 60, 70, 45, 45, 99])


def test_points_forecast_beats_form_baseline(spark, sample):
    training, holdout = examples(sample, "total_points")
    result = points_forecast(spark, sample).orderBy("id", "fetched_at").toPandas()
    assert list(zip(result.id, result.fetched_at, result.gain)) == list(
        zip(holdout.id, holdout.fetched_at, holdout.change)
    )
    baseline = np.polyval(
        np.polyfit(training.expected, training.change, 1), holdout.expected
    )
    assert ((result.predicted - result.gain) ** 2).mean() < (
        (baseline - holdout.change) ** 2
    ).mean()


def test_price_rise_probabilities_beat_form_baseline(spark, sample):
    training, holdout = examples(sample, "now_cost")
    result = price_rise_model(spark, sample).orderBy("id", "fetched_at").toPandas()
    assert list(zip(result.id, result.fetched_at, result.rose)) == list(
        zip(holdout.id, holdout.fetched_at, holdout.change > 0)
    )
    assert result.probability.between(0, 1).all()
    baseline = np.polyval(
        np.polyfit(training.expected, training.change > 0, 1), holdout.expected
    ).clip(0, 1)
    assert ((result.probability - result.rose) ** 2).mean() < (
        (baseline - (holdout.change > 0)) ** 2
    ).mean()


@pytest.mark.parametrize("place", range(4))
def test_single_league_forecast_error_is_within_tolerance_of_form_baseline(
    spark, sample, tmp_path, place
):
    pulls = pq.read_table(f"{sample}/player_pulls.parquet")
    league = pulls["league_id"].to_pandas().value_counts().index[3 * place]
    source = write_source(
        tmp_path, player_pulls=pulls.filter(pc.field("league_id") == league).to_pylist()
    )
    training, holdout = examples(source, "total_points")
    result = points_forecast(spark, source).toPandas()
    baseline = np.polyval(
        np.polyfit(training.expected, training.change, 1), holdout.expected
    )
    assert ((result.predicted - result.gain) ** 2).mean() <= 1.01**2 * (
        (baseline - holdout.change) ** 2
    ).mean()
    training, holdout = examples(source, "now_cost")
    result = price_rise_model(spark, source).toPandas()
    baseline = np.polyval(
        np.polyfit(training.expected, training.change > 0, 1), holdout.expected
    ).clip(0, 1)
    assert ((result.probability - result.rose) ** 2).mean() <= 1.02 * (
        (baseline - (holdout.change > 0)) ** 2
    ).mean()


def test_large_form_values_are_not_clipped_and_forecasts_stay_finite(spark, tmp_path):
    def run_forecast(name, form_fn):
        pulls = [
            with_pull_timestamps(
                player(id, form=form_fn(id), total_points=id * week), 168 * (week - 6)
            )
            for id in range(3)
            for week in range(8)
        ]
        return values(
            points_forecast(spark, write_source(tmp_path / name, player_pulls=pulls)),
            "predicted",
        )

    assert run_forecast("huge", lambda id: str(id * 10**9)) == pytest.approx(
        [0, 1, 2], abs=1e-6
    )
    assert np.isfinite(
        run_forecast("beyond doubles", lambda id: str(10 ** (200 * id)))
    ).all()


@pytest.mark.parametrize(
    ("model", "column"),
    [(points_forecast, "predicted"), (price_rise_model, "probability")],
)
def test_forecast_has_no_leakage_from_target_pull(spark, tmp_path, model, column):
    def run_forecast(name, cutoff, **last_pull):
        pulls = [
            with_pull_timestamps(
                player(
                    id,
                    form=str(id),
                    total_points=id * week,
                    now_cost=50 + id * week // 3,
                ),
                168 * (week - 6),
            )
            for id in range(5)
            for week in range(7)
        ]
        pulls += [with_pull_timestamps(player(id, **last_pull), 200) for id in range(5)]
        return values(
            model(spark, write_source(tmp_path / name, player_pulls=pulls), cutoff),
            column,
        )

    baseline = run_forecast(
        "quiet", date(2025, 1, 13), form="0", total_points=0, now_cost=1, news="Knock"
    )
    assert run_forecast(
        "loud", date(2025, 1, 13), form="9", total_points=99, now_cost=99
    ) == pytest.approx(baseline)
    assert max(baseline) > 0
    assert set(run_forecast("untrained", date(2020, 1, 1))) == {0.0}


def test_outcome_log_loss_is_within_tolerance_of_frequency_baseline(spark, sample):
    sql = f"""
    SELECT match_id, coalesce(team_a_difficulty - team_h_difficulty, 99) AS edge,
        CASE WHEN finished THEN ['away', 'draw', 'home'][sign(team_h_score - team_a_score) + 2] END AS outcome,
        coalesce(outcome IS NOT NULL AND kickoff_time < '2025-01-01', false) AS is_training
    FROM ({FIXTURES}) ORDER BY match_id
    """
    matches = query_duckdb(sample, sql)
    training = matches[matches.is_training]
    holdout = matches[~matches.is_training]
    result = match_outcome_model(spark, sample).orderBy("match_id").toPandas()
    assert list(zip(result.match_id, result.outcome)) == list(
        zip(holdout.match_id, holdout.outcome)
    )
    probabilities = result[[f"p_{name}" for name in OUTCOMES]]
    assert (probabilities > 0).all(axis=None)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    counts = (
        pd.crosstab(training.edge, training.outcome).reindex(
            matches.edge.unique(), fill_value=0
        )
        + 1
    )
    baseline = [
        counts.at[row.edge, row.outcome] / counts.loc[row.edge].sum()
        for row in holdout.dropna().itertuples()
    ]
    predicted = [
        getattr(row, f"p_{row.outcome}") for row in result.dropna().itertuples()
    ]
    assert -np.log(predicted).mean() <= -np.log(baseline).mean() * 1.005


def test_holdout_scores_do_not_affect_outcome_probabilities(spark, tmp_path):
    holdout = [
        finished_match(1, 1, 2, 5, 0),
        finished_match(2, 1, 2, 0, 5, kickoff_time=None),
        match(3),
    ]
    untrained = match_outcome_model(
        spark, write_source(tmp_path / "untrained", fixtures=holdout)
    )
    assert values(untrained, "p_home") == pytest.approx([1 / 3] * 3)
    source = write_source(
        tmp_path / "trained",
        fixtures=[
            *holdout,
            finished_match(4, 1, 2, 1, 1, kickoff_time=kickoff_at(-500)),
        ],
    )
    ((home, draw, away),) = set(
        to_sorted_tuples(
            match_outcome_model(spark, source), "p_home", "p_draw", "p_away"
        )
    )
    assert draw > home == away


def test_large_difficulty_gaps_are_counted_separately(spark, tmp_path):
    training_fields = {"kickoff_time": kickoff_at(-500), "team_h_difficulty": 0}
    training = [
        finished_match(
            id, 1, 2, id % 2, 0, team_a_difficulty=(50, 90)[id % 2], **training_fields
        )
        for id in range(400)
    ]
    holdout = [
        match(1000 + gap, team_h_difficulty=0, team_a_difficulty=gap)
        for gap in (50, 90)
    ]
    probabilities = match_outcome_model(
        spark, write_source(tmp_path, fixtures=training + holdout)
    )
    assert [
        round(home, 1)
        for _, home in to_sorted_tuples(probabilities, "match_id", "p_home")
    ] == [0, 1]


def test_projections_add_expected_points_to_current_points(spark, source):
    standings = query_duckdb(source, standings_sql(FIXTURES)).set_index(
        ["league_id", "team"]
    )
    predictions = (
        predict_outcome_probabilities(load_fixtures_with_clubs(spark, source), date.max)
        .where("NOT finished")
        .collect()
    )
    expected = defaultdict(list)
    for prediction in predictions:
        expected[prediction.league_id, prediction.home_team_id].append(
            3 * prediction.p_home + prediction.p_draw
        )
        expected[prediction.league_id, prediction.away_team_id].append(
            3 * prediction.p_away + prediction.p_draw
        )
    projected = (
        projected_standings(spark, source).toPandas().set_index(["league_id", "team"])
    )
    assert sorted(projected.index) == sorted({*standings.index, *expected})
    for club, row in projected.iterrows():
        assert (row.played, row.points) == (
            standings.played.get(club, 0),
            standings.points.get(club, 0),
        )
        assert row.remaining == len(expected[club])
        assert row.projected_points == pytest.approx(
            row.points + sum(expected[club]), abs=1e-4
        )
    ranked = projected.sort_values(
        ["projected_points", "team"], ascending=[False, True]
    )
    assert list(ranked.projected_place) == list(
        ranked.groupby("league_id").cumcount() + 1
    )


def test_similar_players_are_exact_nearest_neighbours(spark, source):
    players = get_regular_players(source, STYLE_FEATURES, "position IS NOT NULL")
    assert_exact_neighbours(
        players,
        ["league_id", "position"],
        STYLE_FEATURES,
        similar_players(spark, source).toPandas(),
    )


def test_tiled_neighbour_search_is_exact_for_duplicate_coplanar_and_outlier_points(
    spark,
):
    rng = np.random.default_rng(5)
    shapes = {
        "mixed": np.vstack(
            [
                rng.lognormal(size=(900, 3)),
                np.ones((500, 3)),
                [[1e6, 0, 0], [-1e6, 5, 5]],
            ]
        ),
        "flat": rng.integers(0, 12, (400, 3)) * [0.0, 1.0, 1.0],
        "just over": rng.normal(size=(21, 3)),
        "few": rng.normal(size=(3, 3)),
        "alone": np.zeros((1, 3)),
    }
    points = pd.concat(
        [
            pd.DataFrame(coords, columns=list("xyz")).assign(shape=name)
            for name, coords in shapes.items()
        ],
        ignore_index=True,
    )
    actual = find_nearest_neighbours(
        spark.createDataFrame(points.reset_index(names="id")),
        ["shape"],
        list("xyz"),
        5,
        tile_size=20,
    )
    assert_exact_neighbours(points, ["shape"], "xyz", actual.toPandas())


def test_archetypes_converge_and_beat_threat_quantile_baseline(spark, source):
    assert_valid_archetypes(spark, source)


@pytest.mark.parametrize("different", [1, 4, 6])
def test_archetypes_handle_few_distinct_feature_vectors(spark, tmp_path, different):
    influence_values = [0] * 40 + list(range(different))
    players = [
        player(id, influence=f"{value}.1", creativity="3.3", threat="0", saves=0)
        for id, value in enumerate(influence_values)
    ]
    assert_valid_archetypes(spark, write_source(tmp_path, players=players))
