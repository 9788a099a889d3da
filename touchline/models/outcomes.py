"""Match outcome probabilities (home win, draw, away win) and the league standings projected from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from touchline.functions.numbers import sum_columns, clamp, from_score, to_score
from touchline.operators.fixtures import (
    HOME,
    POINTS_PER_WIN,
    has_result,
    explode_match_sides,
    parse_fixtures,
)
from touchline.operators.ordered import build_ordered_groups, count_before
from touchline.operators.skew import broadcast_if_small, join_lookup
from touchline.session import materialize
from touchline.sources.tables import FeedTables

TRAINING_CUTOFF = date(2025, 1, 1)
OUTCOMES = ("home", "draw", "away")

# Prior strength: the global trend carries the weight of this many matches with the same edge.
_TREND_REGULARIZATION = 30
# Lower bound on each outcome's trend probability, however one-sided the match.
_MIN_PROBABILITY = 0.05
_MAX_BROADCAST_EDGES = 100_000


def predict_outcome_probabilities(fixtures: DataFrame, cutoff: date) -> DataFrame:
    """Train on results before ``cutoff`` and return the other parsed fixtures with ``outcome`` and ``p_<outcome>``.

    The only feature is the *edge*: the feed's difficulty rating for the away team minus that for the
    home team. Probabilities are the outcome frequencies among training matches with the same edge,
    smoothed towards a linear trend across all edges where data is sparse. For the trend, a null
    edge is treated as 0.
    """
    goal_diff = col("team_h_score") - col("team_a_score")
    outcome = when(
        has_result(),
        when(goal_diff > 0, "home").when(goal_diff == 0, "draw").otherwise("away"),
    )
    is_training = (
        has_result() & (col("kickoff_time").cast("date") < cutoff)
    ).eqNullSafe(True)
    edge = col("team_a_difficulty").cast("double") - col("team_h_difficulty")
    matches = fixtures.withColumns({"outcome": outcome, "edge": edge})
    count_exprs = (count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    counts_df = materialize(
        matches.where(is_training).groupBy("edge").agg(*count_exprs)
    )

    weights = {
        name: coalesce(name, lit(0)) + _TREND_REGULARIZATION * trend
        for name, trend in _fit_linear_trends(counts_df).items()
    }
    probabilities = {
        f"p_{name}": weight / sum_columns(weights.values())
        for name, weight in weights.items()
    }
    scoring_df = join_lookup(
        matches.where(~is_training),
        broadcast_if_small(counts_df, _MAX_BROADCAST_EDGES),
        ["edge"],
        "left",
    )
    return scoring_df.withColumns(probabilities).drop("edge", *OUTCOMES)


def match_outcome_model(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on results before ``cutoff`` and predict outcome probabilities for every later or unplayed match."""
    predictions_df = predict_outcome_probabilities(
        parse_fixtures(FeedTables(spark, source).fixtures), cutoff
    )
    return predictions_df.select(
        "match_id", "league_id", "outcome", *(f"p_{name}" for name in OUTCOMES)
    )


def projected_standings(spark: SparkSession, source: str) -> DataFrame:
    """Project the standings from each team's current points plus its expected points from unfinished matches.

    The model is trained on all dated results. Ties are broken by team id.
    """
    fixtures = parse_fixtures(FeedTables(spark, source).fixtures)
    scored = col("goals_for")
    conceded = col("goals_against")
    match_points = (
        when(scored > conceded, POINTS_PER_WIN).when(scored == conceded, 1).otherwise(0)
    )
    played_df = explode_match_sides(fixtures.where(has_result())).select(
        "league_id", "team", match_points.alias("earned")
    )
    predictions_df = predict_outcome_probabilities(fixtures, date.max).where(
        ~col("finished")
    )
    win_probability = when(col("fixture_home_away") == HOME, col("p_home")).otherwise(
        col("p_away")
    )
    # Fixed-point millionths sum exactly, so floating-point error cannot break ties between teams.
    expected_points = to_score(POINTS_PER_WIN * win_probability + col("p_draw")).alias(
        "expected"
    )
    remaining_df = explode_match_sides(
        predictions_df, keep=[f"p_{name}" for name in OUTCOMES]
    ).select("league_id", "team", expected_points)

    total_earned, total_expected = (
        coalesce(F.sum(name), lit(0)) for name in ("earned", "expected")
    )
    team_totals_df = (
        played_df.unionByName(remaining_df, allowMissingColumns=True)
        .groupBy("league_id", "team")
        .agg(
            count("earned").alias("played"),
            total_earned.alias("points"),
            count("expected").alias("remaining"),
            (total_earned + from_score(total_expected)).alias("projected_points"),
        )
    )
    standings = build_ordered_groups(
        materialize(team_totals_df), ["league_id"], [-col("projected_points"), "team"]
    )
    rank = (col("ahead") + 1).cast("int").alias("projected_place")
    return standings.add(ahead=count_before()).rows.select(
        *team_totals_df.columns, rank
    )


def _fit_linear_trends(counts_df: DataFrame) -> dict[str, Column]:
    """Fit each outcome's probability as a linear function of the edge. With no data, the probabilities are uniform."""
    edge = coalesce("edge", lit(0.0))
    n_matches = sum_columns(map(col, OUTCOMES))
    terms = {
        "matches": n_matches,
        "edges": n_matches * edge,
        "squares": n_matches * edge * edge,
    }
    terms |= {name: col(name) for name in OUTCOMES} | {
        f"{name}_edges": col(name) * edge for name in OUTCOMES
    }
    sums = (
        counts_df.agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .fillna(0)
        .first()
    )
    mean_edge = sums.edges / max(sums.matches, 1)
    trends = {}
    for name in OUTCOMES:
        base_rate = (sums[name] + 1) / (sums.matches + len(OUTCOMES))
        slope = (sums[f"{name}_edges"] - mean_edge * sums[name]) / (
            sums.squares - mean_edge * sums.edges + _TREND_REGULARIZATION
        )
        trends[name] = clamp(
            base_rate + slope * (edge - mean_edge), _MIN_PROBABILITY, 1.0
        )
    return trends
