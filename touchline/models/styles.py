"""Playing style similarity and clustering, based on regular players' per-90-minute statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from touchline.functions.logic import all_not_null
from touchline.functions.numbers import sum_columns, finite_or_null, per_90
from touchline.models.clusters import refine_clusters
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.operators.ordered import group_sum, build_ordered_groups, sum_before
from touchline.operators.players import is_regular, parse_players
from touchline.plans.inputs import load_players_with_position
from touchline.session import materialize
from touchline.sources.tables import FeedTables

STYLE_FEATURES = ("influence", "creativity", "threat")
ARCHETYPE_FEATURES = (*STYLE_FEATURES, "saves")


def similar_players(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Find each regular player's ``count`` nearest neighbours by style features, within the same league and position."""
    group_keys = ["league_id", "position"]
    profiles = _build_profiles(
        load_players_with_position(spark, source).where(all_not_null("position")),
        STYLE_FEATURES,
    )
    neighbours = find_nearest_neighbours(profiles, group_keys, STYLE_FEATURES, count)
    return neighbours.select(
        "league_id", "id", "position", "neighbour_rank", "neighbour_id", "distance"
    )


def player_archetypes(spark: SparkSession, source: str, count: int = 6) -> DataFrame:
    """Cluster regular players from all leagues into ``count`` archetypes, with each player's distance to the centroid.

    Features are standardised. Clusters are initialised from quantile buckets of threat and refined with k-means.
    """
    players = _build_profiles(
        parse_players(FeedTables(spark, source).players), ARCHETYPE_FEATURES
    )
    standardised = materialize(
        _standardise(
            players.select("league_id", "id", *ARCHETYPE_FEATURES), ARCHETYPE_FEATURES
        )
    )
    initial_cluster = sum_columns(
        [
            lit(0),
            *(
                (col("threat") >= boundary).cast("int")
                for boundary in _compute_quantile_boundaries(
                    standardised, "threat", count
                )
            ),
        ]
    )
    clustered = refine_clusters(
        standardised, ARCHETYPE_FEATURES, initial_cluster, count
    )
    return clustered.select(
        "league_id", "id", col("group").alias("archetype"), "distance"
    )


def _build_profiles(players: DataFrame, features: Sequence[str]) -> DataFrame:
    rates = {name: finite_or_null(per_90(col(name))) for name in features}
    return players.where(is_regular()).withColumns(rates).where(all_not_null(*features))


def _standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return df.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats)
        }
    )


def _compute_quantile_boundaries(
    df: DataFrame, feature: str, count: int
) -> list[float]:
    """Return the lower bounds of ``count`` quantile buckets, omitting the first. Tied values share a bucket."""
    value_counts = df.groupBy(lit(feature).alias("axis"), feature).agg(
        F.count("*").alias("ties")
    )
    ranked = (
        build_ordered_groups(value_counts, ["axis"], [feature])
        .add(below=sum_before("ties"), everyone=group_sum("ties"))
        .rows
    )
    buckets = ranked.groupBy(expr(f"(below * {count}) div everyone")).agg(
        F.min(feature)
    )
    return sorted(boundary for _, boundary in buckets.collect())[1:]
