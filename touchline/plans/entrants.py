"""Reports on the squads picked by entrants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from touchline.functions.logic import any_of
from touchline.functions.numbers import to_budget_units
from touchline.operators.ordered import build_ordered_groups, sum_before
from touchline.operators.players import is_available
from touchline.operators.skew import join_lookup
from touchline.operators.squads import select_best_squads
from touchline.plans.inputs import load_players_with_position
from touchline.rules import LINES
from touchline.session import materialize
from touchline.sources.tables import FeedTables

_REVIEW_COLUMNS = (
    "total_points",
    "total_cost",
    "unavailable",
    "place",
    "points_behind",
    "missing_ids",
)


def entrant_review(spark: SparkSession, source: str) -> DataFrame:
    """Rank each entrant's squad within its league and compare its points and players with the optimal squad.

    ``status`` is the first that applies of ``no_squad``, ``unknown_player`` (a pick is not a player
    in the entrant's league), ``wrong_shape`` (the position quotas are not met exactly) and ``ok``.
    Metrics are null unless the status is ``ok``. Entrants with equal points share a rank.
    """
    players = load_players_with_position(spark, source)
    available = players.where(is_available()).select(
        "league_id", "id", "position", "now_cost", "total_points"
    )
    best_squads = materialize(select_best_squads(available, "total_points"))
    flagged_players = players.join(
        best_squads.select("id", lit(True).alias("is_best")), "id", "left"
    )
    squads = materialize(
        _summarise_entrant_squads(FeedTables(spark, source), flagged_players)
    )

    is_ok = col("status") == "ok"
    score_keys = ["league_id", "total_points"]
    score_counts = squads.where(is_ok).groupBy(*score_keys).count()
    ordered_scores = build_ordered_groups(
        score_counts, ["league_id"], [-col("total_points")], sized_by=squads
    )
    ranks = ordered_scores.add(ahead=sum_before("count")).rows.select(
        *score_keys, (col("ahead") + 1).alias("place")
    )
    benchmarks = best_squads.groupBy("league_id").agg(
        F.sum("total_points").alias("best_points"),
        sort_array(collect_list("id")).alias("best_ids"),
    )
    compared = join_lookup(
        join_lookup(squads, ranks, score_keys, "left"),
        benchmarks,
        ["league_id"],
        "left",
    ).withColumns(
        {
            "points_behind": coalesce("best_points", lit(0)) - col("total_points"),
            "missing_ids": array_except(coalesce("best_ids", array()), "best_held"),
        }
    )
    metric_columns = (when(is_ok, col(name)).alias(name) for name in _REVIEW_COLUMNS)
    return compared.select("entrant_id", "league_id", "status", *metric_columns)


def _summarise_entrant_squads(tables: FeedTables, players: DataFrame) -> DataFrame:
    """Return one row per entrant with the squad's ``status``, its totals and the picked ids flagged ``is_best``."""
    picks = tables.entrant_picks.select(
        "entrant_id", col("player_id").alias("id")
    ).distinct()
    entrants_with_picks = tables.entrants.join(
        picks.withColumn("is_pick", lit(True)), "entrant_id", "left"
    )
    known_players = players.withColumn("is_known", lit(True))
    squad_size = count("is_pick")
    violates_quota = any_of(
        count_if(col("position") == line.position) != line.quota for line in LINES
    )
    status = (
        when(squad_size == 0, "no_squad")
        .when(count("is_known") < squad_size, "unknown_player")
        .when(
            violates_quota | (squad_size != sum(line.quota for line in LINES)),
            "wrong_shape",
        )
        .otherwise("ok")
    )
    return (
        entrants_with_picks.join(known_players, ["league_id", "id"], "left")
        .groupBy("entrant_id", "league_id")
        .agg(
            status.alias("status"),
            coalesce(F.sum("total_points"), lit(0)).alias("total_points"),
            to_budget_units(coalesce(F.sum("now_cost"), lit(0))).alias("total_cost"),
            count_if(~is_available()).cast("int").alias("unavailable"),
            collect_list(when(col("is_best"), col("id"))).alias("best_held"),
        )
    )
