"""Reports on the current player snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lit,
    median,
    min_by,
    struct,
    try_divide,
    when,
)

from touchline.functions.logic import all_not_null
from touchline.functions.numbers import to_budget_units
from touchline.operators.bargains import (
    find_affordable_options,
    filter_undominated_players,
)
from touchline.operators.percentiles import estimated_percentiles, exact_percentiles
from touchline.operators.players import is_available, is_differential, with_club
from touchline.operators.skew import top_n_per_group, join_lookup
from touchline.plans.inputs import load_players_with_club, load_players_with_position
from touchline.rules import LINES, PERCENTILE_METRICS
from touchline.schemas import CLEAN_PLAYER
from touchline.sources.tables import FeedTables


def clean_players(spark: SparkSession, source: str) -> DataFrame:
    """Return all players with club, position, parsed numeric columns, price, rates and badge path.

    No rows are dropped: unknown clubs or positions and malformed numeric strings become null.
    """
    return load_players_with_club(spark, source).select(CLEAN_PLAYER.names)


def position_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's exact percentile rank on ten metrics, partitioned by league and position."""
    players = load_players_with_position(spark, source).select(
        "league_id", "id", "position", *PERCENTILE_METRICS
    )
    return exact_percentiles(
        players, ["league_id", "position"], PERCENTILE_METRICS
    ).drop(*PERCENTILE_METRICS)


def approx_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentile ranks for points, form and ICT index by position across all leagues, to within 0.01."""
    metrics = ["total_points", "form", "ict_index"]
    players = load_players_with_position(spark, source).select(
        "league_id", "id", "position", *metrics
    )
    return estimated_percentiles(players, ["position"], metrics).drop(*metrics)


def differentials(spark: SparkSession, source: str) -> DataFrame:
    """Return available players owned by at most 20 percent of entrants."""
    columns = [
        "league_id",
        "id",
        "name",
        "team_name",
        "position",
        "selected_by_percent",
        "form",
    ]
    return (
        load_players_with_club(spark, source)
        .where(is_differential())
        .select(*columns, "actual_cost", "total_points")
    )


def top_players(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return each league's highest-scoring players regardless of availability, breaking ties by lowest id."""
    order_by = [desc_nulls_last("total_points"), "id"]
    top_scorers = top_n_per_group(
        load_players_with_position(spark, source),
        ["league_id"],
        order_by,
        count,
        "place",
    )
    enriched = with_club(top_scorers, FeedTables(spark, source).teams)
    return enriched.select(
        "league_id",
        "place",
        "id",
        "name",
        "team_name",
        "position",
        "actual_cost",
        "total_points",
    )


def value_shortlist(spark: SparkSession, source: str) -> DataFrame:
    """Return available players dominated on points and cost by fewer players than their position's quota."""
    is_eligible = is_available() & (col("now_cost") >= 0) & (col("total_points") > 0)
    players = load_players_with_position(spark, source).where(is_eligible)
    return filter_undominated_players(
        players.select("league_id", "id", "position", "now_cost", "total_points"),
        "total_points",
    )


def replacement_options(spark: SparkSession, source: str, count: int = 3) -> DataFrame:
    """Find the best available replacements for each unavailable player: same league and position, no higher cost."""
    players = load_players_with_position(spark, source).where(
        all_not_null("position", "now_cost")
    )
    unavailable = players.where(~is_available()).select(
        "league_id", "id", "position", "now_cost"
    )
    candidates = players.where(is_available() & all_not_null("total_points"))
    return find_affordable_options(
        unavailable, candidates, "total_points", count
    ).select(
        "league_id",
        "id",
        "position",
        "option_rank",
        col("option.id").alias("replacement_id"),
        (col("now_cost") - col("option.now_cost")).alias("saving"),
        col("option.value").alias("replacement_points"),
    )


def club_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each club's availability, median price, points by position, top scorer and share of league points."""
    points = col("total_points")

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    players = load_players_with_position(spark, source)
    club_stats = players.groupBy("league_id", "team").agg(
        F.count("*").alias("player_count"),
        count_if(is_available()).alias("available_count"),
        # Spark's exact median keeps one counter per distinct price rather than buffering every row.
        to_budget_units(median("now_cost")).alias("median_cost"),
        sum_or_zero(points).alias("total_points"),
        *(
            sum_or_zero(when(col("position") == line.position, points)).alias(
                f"{line.label}_points"
            )
            for line in LINES
        ),
        min_by("id", when(points.isNotNull(), struct(-points, "id"))).alias(
            "top_player_id"
        ),
    )
    tables = FeedTables(spark, source)
    league_totals = tables.players.groupBy("league_id").agg(
        F.sum(points).alias("league_points")
    )
    enriched = with_club(
        join_lookup(club_stats, league_totals, ["league_id"]), tables.teams
    )
    league_share = try_divide(points, col("league_points")).alias("league_share")
    return enriched.select(
        "league_id", "team", "team_name", *club_stats.columns[2:], league_share
    )
