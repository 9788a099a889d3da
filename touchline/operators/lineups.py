"""Starting lineup and captain selection for full squads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from touchline.functions.logic import switch
from touchline.operators.squads import LEAGUE_KEYS
from touchline.rules import FORMATION_LIMITS, STARTERS


def with_roles(
    squads: DataFrame, value: str, keys: Sequence[str] = LEAGUE_KEYS
) -> DataFrame:
    """Add each player's ``role`` based on the valid lineup with the highest total ``value``, treating null as 0.

    Each position's minimum is filled first. The remaining slots go to the best players whose
    position is below its maximum. The best starter is the captain, and ties go to the lowest id.
    """
    rank_order = [coalesce(value, lit(0)).desc(), "id"]
    min_starters, max_starters = (
        switch(col("position"), dict(zip(FORMATION_LIMITS, limits)))
        for limits in zip(*FORMATION_LIMITS.values())
    )
    position_rank = row_number().over(
        Window.partitionBy(*keys, "position").orderBy(*rank_order)
    )
    squad_window = Window.partitionBy(*keys)
    lineup_rank = row_number().over(
        squad_window.orderBy(
            col("_depth") > max_starters, col("_depth") > min_starters, *rank_order
        )
    )
    is_captain = row_number().over(squad_window.orderBy(*rank_order)) == 1
    role = (
        when(is_captain, "captain")
        .when(lineup_rank <= STARTERS, "starter")
        .otherwise("bench")
    )
    return (
        squads.repartition(*keys)
        .withColumn("_depth", position_rank)
        .withColumn("role", role)
        .drop("_depth")
    )
