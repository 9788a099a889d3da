"""Points forecasts and squad transfer plans for upcoming gameweeks."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    when,
)

from touchline.functions.logic import all_not_null
from touchline.functions.numbers import sum_columns, array_sum, from_score, to_score
from touchline.models.linear import LinearModel, Moments, compute_moments_by_group
from touchline.models.next_pull import CONDITION_FEATURES, with_condition_features
from touchline.operators.bargains import filter_undominated_players
from touchline.operators.fixtures import HOME, explode_match_sides, parse_fixtures
from touchline.operators.history import find_single_match_intervals, with_previous_pull
from touchline.operators.players import parse_players, with_club
from touchline.operators.pooled_squads import select_shared_budget_squads
from touchline.operators.skew import (
    top_n_per_group,
    join_lookup,
    reduce_groups,
    repartition_for_parallelism,
    semi_join,
)
from touchline.plans.inputs import load_players_with_position
from touchline.rules import (
    NEUTRAL_DIFFICULTY,
    STANDARD_RULES,
    TENTHS_PER_UNIT,
    SquadRules,
)
from touchline.session import materialize, register_module_by_value
from touchline.sources.tables import FeedTables

register_module_by_value(__name__)

# Weekly discount factors for selecting initial squads. Each factor yields one initial squad.
DISCOUNTS = (1.0, 0.7, 0.4, 0.1)

# Weight, in past matches, of the prior that an available player's points equal their form.
_FORM_PRIOR_WEIGHT = 200
_PLAYER_COLUMNS = ("league_id", "id", "position", "now_cost", "scores")
_PLAN_SCHEMA = "league_id long, id long, position string, now_cost long, week long, score long, move string, replaces_id long"


def forecast_transfer_plan(
    spark: SparkSession, source: str, weeks: int = 5
) -> DataFrame:
    """Plan each league's squad for the next ``weeks`` gameweeks, with at most one transfer between gameweeks.

    Returns one row per gameweek and player, with the ``forecast_points`` for that gameweek. ``move`` is
    ``start`` in the first gameweek, then ``keep`` or ``buy``; for a buy, ``replaces_id`` is the player
    sold. Leagues with a finished season or no affordable full squad produce no rows.
    """
    tables = FeedTables(spark, source)
    fixtures = parse_fixtures(tables.fixtures)
    players = load_players_with_position(spark, source)
    calendar = get_upcoming_gameweeks(fixtures, weeks)
    match_forecast = fit_match_forecast(
        get_played_matches(tables.player_pulls, fixtures)
    )
    forecasts = build_weekly_forecasts(
        players, fixtures, calendar, match_forecast, weeks
    )
    plan = plan_transfers(materialize(forecasts), weeks).join(
        calendar, ["league_id", "week"]
    )
    enriched = with_club(
        plan.join(players.select("id", "name", "team"), "id"), tables.teams
    )
    points = from_score(col("score")).alias("forecast_points")
    return enriched.select(
        "league_id",
        "gameweek",
        "id",
        "name",
        "team_name",
        "position",
        "now_cost",
        points,
        "move",
        "replaces_id",
    )


def get_played_matches(player_pulls: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return each player's ``points`` per single-match interval, with match details and the preceding pull's condition features."""
    pulls = with_condition_features(
        parse_players(player_pulls.where(all_not_null("total_points")))
    )
    pulls = pulls.select(
        "id", "league_id", "fetched_at", "team", "total_points", *CONDITION_FEATURES
    )
    previous_features = (
        col(f"previous_{name}").alias(name) for name in CONDITION_FEATURES
    )
    points = (col("total_points") - col("previous_total_points")).alias("points")
    intervals = with_previous_pull(pulls, "total_points", *CONDITION_FEATURES)
    intervals = intervals.select(
        "id",
        "league_id",
        "team",
        "previous_fetched_at",
        "fetched_at",
        points,
        *previous_features,
    )
    return find_single_match_intervals(intervals, fixtures, sized_by=pulls)


def fit_match_forecast(played_matches: DataFrame) -> Column:
    """Fit a model of points per match on condition, difficulty and venue. Small samples shrink it towards form."""
    features = _match_features()
    moments = compute_moments_by_group(
        played_matches, lit("all"), features, col("points")
    ).get("all", Moments.of_nothing(len(features)))
    form_prior = LinearModel(0.0, (1.0, *[0.0] * (len(features) - 1)))
    model = form_prior.blend(
        moments.fit(), moments.count / (moments.count + _FORM_PRIOR_WEIGHT)
    )
    return greatest(model.predict(features), lit(0.0))


def get_upcoming_gameweeks(fixtures: DataFrame, weeks: int) -> DataFrame:
    """Return each league's first ``weeks`` mostly unplayed gameweeks, numbered from 1 in ``week``.

    Requiring a majority stops a single abandoned match from marking a past gameweek as upcoming.
    """
    gameweeks = fixtures.where(all_not_null("gameweek")).groupBy(
        "league_id", "gameweek"
    )
    unplayed = gameweeks.agg(avg(col("finished").cast("int")).alias("played")).where(
        col("played") < 0.5
    )
    return top_n_per_group(
        unplayed.drop("played"), ["league_id"], ["gameweek"], weeks, "week"
    )


def build_weekly_forecasts(
    players: DataFrame,
    fixtures: DataFrame,
    calendar: DataFrame,
    match_forecast: Column,
    weeks: int,
) -> DataFrame:
    """Return players from the leagues in ``calendar`` with ``scores``, an array of weekly forecasts in millionths of a point.

    Each week sums over the club's matches, so a blank gameweek scores 0 and a double gameweek counts both matches.
    """
    club_keys = ["league_id", "team"]
    player_columns = ["league_id", "id", "position", "now_cost"]
    sides = join_lookup(
        explode_match_sides(fixtures.where(~col("finished"))),
        calendar,
        ["league_id", "gameweek"],
    )
    match_type_keys = ["week", "fixture_home_away", "fixture_difficulty_rating"]
    match_counts = sides.groupBy(*club_keys, *match_type_keys).agg(
        count("*").alias("matches")
    )
    in_season = semi_join(with_condition_features(players), calendar, ["league_id"])
    matches = join_lookup(in_season, match_counts, club_keys, "left").withColumn(
        "score", to_score(match_forecast * col("matches"))
    )
    scores = (
        F.sum(when(col("week") == week + 1, col("score")).otherwise(0))
        for week in range(weeks)
    )
    return matches.groupBy(*player_columns).agg(array(*scores).alias("scores"))


def plan_transfers(
    forecasts: DataFrame,
    weeks: int,
    rules: SquadRules = STANDARD_RULES,
    discounts: Sequence[float] = DISCOUNTS,
    beam_width: int = 12,
) -> DataFrame:
    """Plan each league's full squad per ``week`` from :func:`build_weekly_forecasts`, on one budget at current prices.

    Beam search starts from the optimal squad for each discount factor and extends plans by at most one
    transfer per week. It keeps the best ``beam_width`` plans for each possible holding period, so a
    player may be bought for a single week and then sold. The result scores at least as much as the
    best squad with no transfers, but is not guaranteed to be optimal.
    """
    if weeks < 2:
        raise ValueError("a plan with transfers needs at least two weeks")
    budget = rules.budget * TENTHS_PER_UNIT
    discounted_score = floor(
        sum_columns(
            col("scores")[week] * col("discount") ** week for week in range(weeks)
        )
    )
    row_count = forecasts.count()
    range_count = weeks * (weeks + 1) // 2

    def select_candidates(leagues: DataFrame) -> DataFrame:
        with_discount = leagues.withColumn("discount", explode(lit(list(discounts))))
        initial_squads = select_shared_budget_squads(
            with_discount,
            discounted_score,
            ["league_id", "discount"],
            rules,
            row_count * len(discounts),
        )
        return initial_squads.unionByName(
            _shortlist_candidates(leagues, weeks, rules), allowMissingColumns=True
        )

    # Each player is ranked once per week range, so repartition before exploding the rows.
    candidates = repartition_for_parallelism(
        reduce_groups(
            forecasts, ["league_id"], select_candidates, row_weight=range_count
        ),
        ["league_id"],
        row_count * range_count,
    )
    candidates = candidates.groupBy(*_PLAYER_COLUMNS).agg(
        collect_set("discount").alias("discounts")
    )
    return candidates.groupBy("league_id").applyInArrow(
        lambda league: _plan_league(league, budget, beam_width), _PLAN_SCHEMA
    )


def _match_features() -> list[Column]:
    form, average, available = map(col, CONDITION_FEATURES)
    fixture_ease = NEUTRAL_DIFFICULTY - coalesce(
        "fixture_difficulty_rating", lit(NEUTRAL_DIFFICULTY)
    )
    is_home = (col("fixture_home_away") == HOME).cast("int")
    baseline = available * average
    return [
        available * form,
        baseline,
        available,
        form,
        average,
        baseline * fixture_ease,
        baseline * is_home,
    ]


def _shortlist_candidates(
    forecasts: DataFrame, weeks: int, rules: SquadRules
) -> DataFrame:
    """Return the players worth holding for at least one range of consecutive weeks.

    Players dominated in every range by enough others to fill their position's quota are dropped, so the budget bounds the result size.
    """
    week_ranges = combinations_with_replacement(range(1, weeks + 1), 2)
    range_scores = array(
        *(
            array_sum(F.slice("scores", first, last - first + 1))
            for first, last in week_ranges
        )
    )
    affordable = forecasts.where(
        col("now_cost").between(0, rules.budget * TENTHS_PER_UNIT)
    )
    scored = affordable.select(
        *_PLAYER_COLUMNS, posexplode(range_scores).alias("run", "worth")
    )
    return filter_undominated_players(
        scored, "worth", ["league_id", "run"], rules.lines
    ).select(*_PLAYER_COLUMNS)


def _plan_league(league: pa.Table, budget: int, beam_width: int) -> pa.Table:
    """Return the best plan found for one league's candidates, or an empty table if there is no initial squad."""
    league = league.sort_by("id")
    ids = league["id"].to_numpy()
    costs = league["now_cost"].to_numpy()
    scores = np.array(league["scores"].to_pylist())
    _, positions = np.unique(league["position"].to_pylist(), return_inverse=True)
    player_discounts = league["discounts"].to_pylist()
    initial_squads = [
        [row for row, discounts in enumerate(player_discounts) if discount in discounts]
        for discount in sorted(set().union(*player_discounts))
    ]
    squads = (
        _beam_search(
            np.array(initial_squads), positions, costs, scores, budget, beam_width
        )
        if initial_squads
        else np.zeros((1, 0), np.int64)
    )
    week = np.repeat(np.arange(len(squads)), squads.shape[1])
    player_idx = squads.ravel()
    previous_idx = np.vstack([squads[:1], squads[:-1]]).ravel()
    plan_columns = {
        "week": week + 1,
        "score": scores[player_idx, week],
        "move": pa.array(
            np.select(
                [week == 0, player_idx != previous_idx], ["start", "buy"], "keep"
            ),
            pa.string(),
        ),
        "replaces_id": pa.array(ids[previous_idx], mask=player_idx == previous_idx),
    }
    return pa.table(
        {name: league[name].take(player_idx) for name in _PLAYER_COLUMNS[:-1]}
        | plan_columns
    )


def _beam_search(
    squads: np.ndarray,
    positions: np.ndarray,
    costs: np.ndarray,
    scores: np.ndarray,
    budget: int,
    beam_width: int,
) -> np.ndarray:
    """Return the best plan found as player indices by week and slot. One transfer is also allowed before the first week."""
    plans = squads[:, None]
    total_scores = np.zeros(len(squads))
    weeks = scores.shape[1]
    for week in range(weeks):
        slot_budgets = budget - costs[squads].sum(axis=1, keepdims=True) + costs[squads]
        not_in_squad = (squads[:, :, None] != np.arange(len(costs))).all(
            axis=1, keepdims=True
        )
        allowed = (
            not_in_squad
            & (positions[squads][:, :, None] == positions)
            & (costs <= slot_budgets[:, :, None])
        )
        # Encode "no transfer" as selling and rebuying the first player.
        allowed[np.arange(len(squads)), 0, squads[:, 0]] = True
        plan_idx, slot_idx, bought = np.nonzero(allowed)
        sold, next_beam = squads[plan_idx, slot_idx], {}
        for horizon_scores in np.cumsum(scores[:, week:], axis=1, dtype=float).T:
            projected_scores = (
                (total_scores + horizon_scores[squads].sum(axis=1))[plan_idx]
                + horizon_scores[bought]
                - horizon_scores[sold]
            )
            target_size = len(next_beam) + beam_width
            for move in np.lexsort((bought != sold, -projected_scores)):
                squad = squads[plan_idx[move]].copy()
                squad[slot_idx[move]] = bought[move]
                next_beam.setdefault(frozenset(squad.tolist()), (plan_idx[move], squad))
                if len(next_beam) == target_size:
                    break
        parents, squads = map(np.array, zip(*next_beam.values()))
        plans = np.hstack([plans[parents], squads[:, None]])
        total_scores = total_scores[parents] + scores[squads, week].sum(axis=1)
    return plans[total_scores.argmax(), 1:]
