"""Fair price estimates based on player performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.logic import all_not_null, switch
from touchline.functions.numbers import per_90
from touchline.models.linear import compute_moments_by_group
from touchline.operators.players import is_regular
from touchline.plans.inputs import load_players_with_position

PRICE_FEATURES = ("total_points", "goals_scored", "assists")


def with_fair_cost(players: DataFrame) -> DataFrame:
    """Return regular, priced players with ``fair_cost``, a per-position least-squares fit of price on per-90 stats."""
    regulars = players.where(
        is_regular() & (col("now_cost") > 0) & all_not_null("position", *PRICE_FEATURES)
    )
    features = [per_90(col(name)) for name in PRICE_FEATURES]
    moments_by_position = compute_moments_by_group(
        regulars, col("position"), features, col("now_cost")
    )
    predicted_prices = {
        position: moments.fit().predict(features)
        for position, moments in moments_by_position.items()
    }
    return regulars.withColumn(
        "fair_cost", switch(col("position"), predicted_prices).cast("double")
    )


def fair_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Return each regular player's actual and fair price, in tenths, fitted per position across all leagues.

    A player who costs less than ``fair_cost`` is underpriced.
    """
    return with_fair_cost(load_players_with_position(spark, source)).select(
        "league_id", "id", "position", "now_cost", "fair_cost"
    )
