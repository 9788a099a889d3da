"""Club ratings adjusted for opponent strength.

A club's rating is the average, over its matches, of the opponent's rating plus ten times the goal
difference, regularised by a prior of two draws against a club rated 100. This gives one linear
equation per club. The system is symmetric and diagonally dominant, so the conjugate gradient method
converges quickly, and the error in any rating is at most half the largest absolute residual.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from touchline.operators.fixtures import has_result, explode_match_sides, parse_fixtures
from touchline.operators.skew import (
    join_lookup,
    split_by_group_size,
    repartition_for_parallelism,
)
from touchline.schemas import DOUBLE, LONG, build_schema
from touchline.session import materialize, register_module_by_value
from touchline.sources.tables import FeedTables

BASE_RATING = 100
PRIOR_DRAWS = 2
RATING_PER_GOAL = 10
RATING = build_schema(league_id=LONG, team=LONG, played=LONG, rating=DOUBLE)

_RESIDUAL_TOLERANCE = 1e-6
_MAX_ITERATIONS = 10_000
_CLUB_KEYS = ("league_id", "team")

register_module_by_value(__name__)


def compute_club_ratings(fixtures: DataFrame) -> DataFrame:
    """Compute a rating for each club with a result against another club in the parsed fixtures.

    Each normal-sized league is solved in a single task. Larger leagues are solved together across
    the cluster, with one join per iteration.
    """
    sides = explode_match_sides(
        fixtures.where(has_result() & (col("home_team_id") != col("away_team_id")))
    )
    small, large = split_by_group_size(sides, ["league_id"])
    ratings = (
        _aggregate_pairings(repartition_for_parallelism(small, ["league_id"]))
        .groupBy("league_id")
        .applyInArrow(_solve_league, RATING)
    )
    return (
        ratings
        if large is None
        else ratings.unionByName(
            _solve_distributed(materialize(_aggregate_pairings(large)))
        )
    )


def team_strength(spark: SparkSession, source: str) -> DataFrame:
    """Return each club's opponent-adjusted rating. Ratings average 100 within each league."""
    return compute_club_ratings(parse_fixtures(FeedTables(spark, source).fixtures))


def _aggregate_pairings(sides: DataFrame) -> DataFrame:
    rating_margin = (
        F.sum(col("goals_for") - col("goals_against")).cast("double") * RATING_PER_GOAL
    )
    return sides.groupBy(*_CLUB_KEYS, "opponent_id").agg(
        count("*").alias("meetings"), rating_margin.alias("lead")
    )


def _solve_league(pairings: pa.Table) -> pa.Table:
    clubs, club_idx = np.unique(pairings["team"].to_numpy(), return_inverse=True)
    opponent_idx = np.searchsorted(clubs, pairings["opponent_id"].to_numpy())
    meetings = pairings["meetings"].to_numpy()
    played = np.bincount(club_idx, meetings).astype(np.int64)
    diagonal = played + PRIOR_DRAWS
    rating = np.full(len(clubs), float(BASE_RATING))
    residual = np.bincount(club_idx, pairings["lead"].to_numpy())
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.abs(residual).max() <= _RESIDUAL_TOLERANCE:
            return pa.table(
                [pairings["league_id"][: len(clubs)], clubs, played, rating],
                RATING.names,
            )
        matvec = diagonal * direction - np.bincount(
            club_idx, meetings * direction[opponent_idx]
        )
        curvature = direction @ matvec
        step_size = direction @ residual / curvature
        rating = rating + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal - (residual / diagonal) @ matvec / curvature * direction
        )
    raise ArithmeticError(
        f"the ratings of league {pairings['league_id'][0]} do not converge"
    )


def _solve_distributed(pairings: DataFrame) -> DataFrame:
    residual = col("residual")
    direction = col("direction")
    matvec = col("effect")
    diagonal = col("played") + PRIOR_DRAWS
    clubs = pairings.groupBy(*_CLUB_KEYS).agg(
        F.sum("meetings").alias("played"), F.sum("lead").alias("residual")
    )
    clubs = clubs.withColumns(
        {"rating": lit(float(BASE_RATING)), "direction": residual / diagonal}
    )
    for _ in range(_MAX_ITERATIONS):
        clubs = materialize(_with_matrix_vector_product(clubs, pairings))
        (
            max_residual,
            curvature,
            direction_dot_residual,
            residual_dot_matvec,
            matvec_dot_matvec,
        ) = clubs.agg(
            F.max(F.abs(residual)),
            F.sum(direction * matvec),
            F.sum(direction * residual),
            F.sum(residual / diagonal * matvec),
            F.sum(matvec / diagonal * matvec),
        ).first()
        if max_residual <= _RESIDUAL_TOLERANCE:
            return clubs.select(RATING.names)
        step_size = direction_dot_residual / curvature
        # Derive the next preconditioned residual's dot product from these sums to avoid a second pass per iteration.
        next_residual_dot_matvec = residual_dot_matvec - step_size * matvec_dot_matvec
        next_residual = residual - step_size * matvec
        clubs = clubs.withColumns(
            {
                "rating": col("rating") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                - next_residual_dot_matvec / curvature * direction,
            }
        )
    raise ArithmeticError("the ratings of the large leagues do not converge")


def _with_matrix_vector_product(clubs: DataFrame, pairings: DataFrame) -> DataFrame:
    """Add ``effect``, the product of the system matrix and the ``direction`` vector."""
    direction = col("direction")
    opponents = clubs.select("league_id", col("team").alias("opponent_id"), "direction")
    joined = join_lookup(pairings, opponents, ["league_id", "opponent_id"])
    off_diagonal_terms = joined.select(
        *_CLUB_KEYS, (-col("meetings") * direction).alias("effect")
    )
    diagonal_terms = clubs.withColumn(
        "effect", (col("played") + PRIOR_DRAWS) * direction
    )
    # Joining back to clubs would square Spark's size estimate on every iteration and eventually stall query planning.
    state_aggs = (
        F.max(name).alias(name)
        for name in ("played", "rating", "residual", "direction")
    )
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    return terms.groupBy(*_CLUB_KEYS).agg(*state_aggs, F.sum("effect").alias("effect"))
