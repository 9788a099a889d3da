"""Forecasts of a player's points and price rises at the next pull.

Each example is a pair of consecutive pulls for a player. Features come from the earlier pull and the
later pull's timestamp. Examples that end before the cutoff are used for training; the rest are scored.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, when

from touchline.functions.numbers import clamp, finite_or_null
from touchline.functions.times import days_between, weekend_days_between
from touchline.models.linear import (
    Moments,
    estimate_blend_weight,
    compute_moments_by_group,
)
from touchline.operators.history import with_previous_pull
from touchline.operators.players import is_available, parse_players
from touchline.sources.tables import FeedTables

TRAINING_CUTOFF = date(2025, 1, 13)
CONDITION_FEATURES = ("form", "points_per_game", "available")

_VALIDATION_SPAN = timedelta(weeks=2)
# Approximate form value at which prices start to rise.
_GOOD_FORM_THRESHOLD = 3


def points_forecast(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each player's actual and predicted points gain for every pull on or after ``cutoff``.

    The features are interactions of form, season average and availability with elapsed days and with
    elapsed weekend days, when most matches are played.
    """
    examples = _build_examples(
        FeedTables(spark, source).player_pulls, "total_points"
    ).withColumns(
        {
            "gain": col("total_points") - col("previous_total_points"),
            "weekend_days": weekend_days_between(
                col("previous_fetched_at"), col("fetched_at")
            ),
        }
    )
    form, points_per_game, available = (
        col(f"previous_{name}") for name in CONDITION_FEATURES
    )
    rates = (form, lit(1), available, available * form, available * points_per_game)
    features = [
        col(duration_col) * rate
        for duration_col in ("days", "weekend_days")
        for rate in rates
    ]
    predicted = _fit_blended_model(examples, features, col("gain"), cutoff)
    scoring_df = examples.where(~_is_fetched_before(cutoff))
    return scoring_df.select(
        "id", "league_id", "fetched_at", "gain", predicted.alias("predicted")
    )


def price_rise_model(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return whether each player's price rose, and the predicted probability, for every pull on or after ``cutoff``.

    The probability increases with form, more steeply above the good-form threshold, and sublinearly with time.
    """
    examples = _build_examples(FeedTables(spark, source).player_pulls, "now_cost")
    examples = examples.withColumn("rose", col("now_cost") > col("previous_now_cost"))
    form, days = col("previous_form"), col("days")
    rates = (
        form,
        lit(1),
        greatest(form - _GOOD_FORM_THRESHOLD, lit(0)),
        col("previous_available") * form,
    )
    features = [duration * rate for duration in (days, sqrt(days)) for rate in rates]
    probability = clamp(
        _fit_blended_model(examples, features, col("rose"), cutoff), 0.0, 1.0
    )
    scoring_df = examples.where(~_is_fetched_before(cutoff))
    return scoring_df.select(
        "id", "league_id", "fetched_at", "rose", probability.alias("probability")
    )


def with_condition_features(players: DataFrame) -> DataFrame:
    """Add numeric ``CONDITION_FEATURES`` columns to parsed players, replacing null or non-finite values with 0."""
    imputed_cols = {
        name: coalesce(finite_or_null(col(name)), lit(0.0))
        for name in ("form", "points_per_game")
    }
    return players.withColumns(
        {**imputed_cols, "available": is_available().cast("int")}
    )


def _build_examples(player_pulls: DataFrame, value_col: str) -> DataFrame:
    pulls = with_condition_features(
        parse_players(player_pulls.where(col(value_col).isNotNull()))
    )
    pull_pairs = with_previous_pull(
        pulls.select("id", "league_id", "fetched_at", value_col, *CONDITION_FEATURES),
        value_col,
        *CONDITION_FEATURES,
    )
    return pull_pairs.withColumn(
        "days", days_between(col("previous_fetched_at"), col("fetched_at"))
    )


def _fit_blended_model(
    examples: DataFrame, features: Sequence[Column], target: Column, cutoff: date
) -> Column:
    """Predict with a blend of a first-feature baseline and the full model, tuned on the last training weeks."""
    validation_day = when(
        ~_is_fetched_before(cutoff - _VALIDATION_SPAN), col("fetched_at").cast("date")
    )
    moments_by_day = compute_moments_by_group(
        examples.where(_is_fetched_before(cutoff)), validation_day, features, target
    )
    train_moments = moments_by_day.pop(None, Moments.of_nothing(len(features)))
    blend_weight = estimate_blend_weight(
        train_moments.fit(1), train_moments.fit(), list(moments_by_day.values())
    )
    all_moments = sum(moments_by_day.values(), train_moments)
    return coalesce(
        finite_or_null(
            all_moments.fit(1).blend(all_moments.fit(), blend_weight).predict(features)
        ),
        lit(0.0),
    )


def _is_fetched_before(day: date) -> Column:
    return col("fetched_at").cast("date") < day
