"""Parsing, enrichment and ranking of the feed's player rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, try_element_at
from pyspark.sql.types import NumericType

from touchline.functions.numbers import to_budget_units, ratio
from touchline.functions.text import badge_path, plain_decimal
from touchline.operators.documents import index_by_id
from touchline.operators.percentiles import percentiles_in_small_groups
from touchline.operators.skew import repartition_for_memory
from touchline.rules import (
    MAX_DIFFERENTIAL_OWNERSHIP,
    MATCH_MINUTES,
    PERCENTILE_METRICS,
    MIN_REGULAR_MINUTES,
)
from touchline.schemas import NUMERIC_STRING_COLUMNS


def is_available() -> Column:
    """Check whether ``news`` is an empty string. Null or whitespace means unavailable."""
    return col("news").eqNullSafe("")


def is_differential(max_ownership: float = MAX_DIFFERENTIAL_OWNERSHIP) -> Column:
    """Check whether a parsed player is available and owned by at most ``max_ownership`` percent of entrants."""
    return is_available() & (col("selected_by_percent") <= max_ownership)


def is_regular() -> Column:
    """Check whether a player has enough minutes for per-90 rates to be meaningful."""
    return col("minutes") >= MIN_REGULAR_MINUTES


def with_position(players: DataFrame, element_types: DataFrame) -> DataFrame:
    """Add the ``position`` name by looking up ``element_type``; null if unmatched."""
    positions = element_types.select(
        col("id").alias("element_type"), col("singular_name").alias("position")
    )
    return players.join(positions, "element_type", "left")


def with_club(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name``, ``team_short_name`` and ``image_path`` by looking up ``team``; null if unmatched.

    The club table grows with the number of leagues, so there is no hint: Spark broadcasts it only while it is small.
    """
    clubs = teams.select(
        col("id").alias("team"), *_club_columns(col("name"), col("short_name"))
    )
    return df.join(clubs, "team", "left")


def parse_players(players: DataFrame) -> DataFrame:
    """Parse numeric string columns, rename ``web_name`` to ``name`` and derive price and rate metrics.

    Also accepts pulls, which have only a subset of the string columns. Spark prunes any unused columns.
    """
    numeric_columns = {
        name: plain_decimal(col(name))
        for name in NUMERIC_STRING_COLUMNS
        if name in players.columns
    }
    points = col("total_points")
    price = to_budget_units(col("now_cost"))
    games = col("minutes") / MATCH_MINUTES
    contributions = col("goals_scored") + col("assists")
    derived_columns = {
        "actual_cost": price,
        "games_completed": games,
        "points_per_90_mins": ratio(points, games),
        "ga_per_90_mins": ratio(contributions, games),
        "goal_contributions": contributions,
        "points_per_million": ratio(points, price),
    }
    return players.withColumns(numeric_columns | derived_columns).withColumnRenamed(
        "web_name", "name"
    )


def extract_players(snapshots: DataFrame) -> DataFrame:
    """Extract cleaned players from parsed snapshots, keeping the source ``doc_id`` and ``fetched_at``.

    Clubs and positions are looked up within each document to avoid a join.
    """
    content = col("content")
    lookups = snapshots.withColumns(
        {
            "_clubs": index_by_id(content["teams"]),
            "_positions": index_by_id(content["element_types"]),
        }
    )
    players = lookups.select(
        "league_id",
        "doc_id",
        "fetched_at",
        "_clubs",
        "_positions",
        inline(content["elements"]),
    )
    club = try_element_at("_clubs", col("team"))
    position = try_element_at("_positions", col("element_type"))["singular_name"]
    enriched = players.select(
        "*",
        position.alias("position"),
        *_club_columns(club["name"], club["short_name"]),
    )
    return parse_players(enriched.drop("_clubs", "_positions"))


def extract_ranked_players(
    snapshots: DataFrame, player_count: int | None = None
) -> DataFrame:
    """Extract players from one snapshot per league and add their percentiles within league and position.

    ``player_count`` is used only to size partitions. If it is omitted, the players are counted first.
    """
    players = extract_players(snapshots)
    group_keys = ["league_id", "position"]
    # Each group comes from a single document, so it fits in one task. That task sorts it once per metric.
    players = repartition_for_memory(
        players, group_keys, (player_count or players.count()) * len(PERCENTILE_METRICS)
    )
    return percentiles_in_small_groups(players, group_keys, PERCENTILE_METRICS)


def unpivot_metrics(
    players: DataFrame, metrics: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric ``metrics`` to one row per player and metric, with ``id_columns``, ``metric`` and ``value``."""
    numeric_columns = {
        field.name
        for field in players.schema
        if isinstance(field.dataType, NumericType)
    }
    if not metrics or not numeric_columns.issuperset(metrics):
        raise ValueError(
            f"metrics must be some of {sorted(numeric_columns)}, not {list(metrics)}"
        )
    metric_structs = (
        struct(lit(metric).alias("metric"), col(metric).cast("double").alias("value"))
        for metric in dict.fromkeys(metrics)
    )
    return players.select(*id_columns, inline(array(*metric_structs)))


def _club_columns(name: Column, short_name: Column) -> list[Column]:
    return [
        name.alias("team_name"),
        short_name.alias("team_short_name"),
        badge_path(name).alias("image_path"),
    ]
