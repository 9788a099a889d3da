"""Squad selection reports on the current player snapshot.

Unless stated otherwise, a squad has up to 2 goalkeepers, 5 defenders, 5 midfielders and 3
forwards, selected from available players using the best of the 67 valid splits of a budget of 100.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    struct,
)

from touchline.functions.numbers import to_budget_units, to_score
from touchline.operators import selection
from touchline.operators.fixtures import get_upcoming_sides, with_next_fixtures
from touchline.operators.lineups import with_roles
from touchline.operators.players import (
    is_available,
    is_differential,
    parse_players,
    with_club,
)
from touchline.operators.pooled_squads import (
    select_club_limited_squads,
    select_shared_budget_squads,
)
from touchline.operators.skew import join_lookup, join_salted
from touchline.operators.squads import (
    select_best_squads,
    select_best_squads_by_metric,
    select_tiered_squads,
)
from touchline.plans.inputs import (
    load_fixtures_with_clubs,
    load_players_with_club,
    load_players_with_position,
)
from touchline.rules import (
    COMPARED_METRICS,
    MAX_DIFFICULTY,
    LINES,
    NEUTRAL_DIFFICULTY,
    STANDARD_RULES,
    TENTHS_PER_UNIT,
    SquadRules,
)
from touchline.schemas import PLAYER_FIXTURE, SQUAD_MEMBER
from touchline.session import materialize
from touchline.sources.tables import FeedTables

_PICK_COLUMNS = ("league_id", "id", "position", "now_cost", "total_points")


def optimal_squad(
    spark: SparkSession, source: str, rules: SquadRules = STANDARD_RULES
) -> DataFrame:
    """Select each league's highest-scoring squad. Slots may stay unfilled if fewer players score more points."""
    detail_columns = [
        "first_name",
        "second_name",
        "name",
        "team",
        "selected_by_percent",
        "actual_cost",
    ]
    squads = select_best_squads(
        _load_available_players(spark, source).select(*_PICK_COLUMNS, *detail_columns),
        "total_points",
        rules=rules,
    )
    return with_club(squads, FeedTables(spark, source).teams).select(
        "league_id", *SQUAD_MEMBER.names
    )


def best_by_position(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best players per position, limiting each position to its minimum budget."""
    return optimal_squad(
        spark,
        source,
        SquadRules(budget=sum(line.floor for line in LINES), rising_shares=False),
    )


def select_under_budget(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best 15 available players within a budget of 100, regardless of position."""
    players = parse_players(FeedTables(spark, source).players).where(is_available())
    return selection.select_under_budget(
        players.select("league_id", "id", "name", "now_cost", "total_points"),
        group_by=["league_id"],
        id_column="id",
        cost_column="now_cost",
        value_column="total_points",
        budget=STANDARD_RULES.budget * TENTHS_PER_UNIT,
        quota=sum(line.quota for line in LINES),
    )


def full_squad(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best squad of exactly 15, even if some add no points. Infeasible leagues have no rows."""
    rules = SquadRules(fill_quotas=True)
    return select_best_squads(
        _load_available_players(spark, source).select(*_PICK_COLUMNS),
        "total_points",
        rules=rules,
    ).select(*_PICK_COLUMNS)


def starting_eleven(spark: SparkSession, source: str) -> DataFrame:
    """Assign roles by form in each league's full squad: one ``captain``, ten ``starter`` and four ``bench``."""
    players = _load_available_players(spark, source).select(
        *_PICK_COLUMNS, "name", "form"
    )
    squads = select_best_squads(
        players, "total_points", rules=SquadRules(fill_quotas=True)
    )
    return with_roles(squads, "form").select(
        "league_id", "id", "name", "position", "form", "role"
    )


def free_split_squad(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best squad over all 1,140 splits that meet the minimum position budgets.

    Budget shares need not be non-decreasing, so midfielders may get more than forwards.
    """
    return select_best_squads(
        _load_available_players(spark, source).select(*_PICK_COLUMNS),
        "total_points",
        rules=SquadRules(rising_shares=False),
    )


def differential_squad(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best squad from players owned by at most 20 percent of entrants."""
    players = (
        load_players_with_position(spark, source)
        .where(is_differential())
        .select(*_PICK_COLUMNS, "selected_by_percent")
    )
    return select_best_squads(players, "total_points").select(players.columns)


def reserve_squads(spark: SparkSession, source: str, tiers: int = 3) -> DataFrame:
    """Select ``tiers`` squads per league, each excluding the players selected in earlier tiers."""
    return select_tiered_squads(
        _load_available_players(spark, source).select(*_PICK_COLUMNS),
        "total_points",
        tiers,
    )


def single_budget_squad(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's globally optimal full squad: position quotas apply, but all 15 players share one budget."""
    return select_shared_budget_squads(
        _load_available_players(spark, source).select(*_PICK_COLUMNS), "total_points"
    )


def club_limited_squad(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best full squad on a shared budget with at most three players per club.

    For comparison, ``unlimited_points`` is the best score without the club limit.
    """
    players = (
        _load_available_players(spark, source)
        .where(col("total_points") >= 0)
        .select(*_PICK_COLUMNS, "team")
    )
    return select_club_limited_squads(players, "total_points").select(
        "league_id",
        sort_array("squad.id").alias("player_ids"),
        col("score").cast("long").alias("total_points"),
        to_budget_units(col("cost")).alias("total_cost"),
        col("unlimited_score").cast("long").alias("unlimited_points"),
    )


def fixture_weighted_squad(spark: SparkSession, source: str) -> DataFrame:
    """Select each league's best squad by form, weighted by the ease of each club's next five fixtures."""
    club_keys = ["league_id", "team_name"]
    ease = F.sum(
        MAX_DIFFICULTY
        + 1
        - coalesce("fixture_difficulty_rating", lit(NEUTRAL_DIFFICULTY))
    )
    ease_by_club = (
        get_upcoming_sides(load_fixtures_with_clubs(spark, source), "team_name")
        .groupBy(*club_keys)
        .agg(ease.alias("ease"))
    )
    players = join_lookup(
        load_players_with_club(spark, source).where(is_available()),
        ease_by_club,
        club_keys,
    )
    players = players.select("league_id", "id", "position", "now_cost", "form", "ease")
    weighted_form = to_score(col("form")).cast("decimal(19, 0)") * col("ease")
    return select_best_squads(players, weighted_form).select(players.columns)


def squads_by_metric(
    spark: SparkSession, source: str, metrics: Sequence[str] = COMPARED_METRICS
) -> DataFrame:
    """Select each league's best squad per metric in one run. A metric can be any numeric cleaned player column."""
    return select_best_squads_by_metric(_load_available_players(spark, source), metrics)


def squad_totals(
    spark: SparkSession, source: str, metrics: Sequence[str] = COMPARED_METRICS
) -> DataFrame:
    """Summarize squads by league and metric: size, cost, metric total, season points and most players from one club."""
    members = select_best_squads_by_metric(
        _load_available_players(spark, source), metrics, keep=["team", "total_points"]
    )
    members = members.repartition("league_id")
    club_player_count = count("*").over(
        Window.partitionBy("league_id", "metric", "team")
    )
    squads = (
        members.withColumn("club_mates", club_player_count)
        .groupBy("league_id", "metric")
        .agg(
            count("*").cast("int").alias("squad_size"),
            to_budget_units(F.sum("now_cost")).alias("total_cost"),
            F.sum("value").alias("total_value"),
            coalesce(F.sum("total_points"), lit(0)).alias("total_points"),
            F.max("club_mates").cast("int").alias("most_from_one_club"),
        )
    )
    return squads.withColumn(
        "points_rank",
        F.rank().over(Window.partitionBy("league_id").orderBy(desc("total_points"))),
    )


def consensus_picks(
    spark: SparkSession, source: str, metrics: Sequence[str] = COMPARED_METRICS
) -> DataFrame:
    """Return players selected for their league's best squad under at least two metrics."""
    members = select_best_squads_by_metric(
        _load_available_players(spark, source), metrics, keep=["name", "actual_cost"]
    )
    members = members.repartition("league_id")
    players = members.groupBy("league_id", "id", "name", "position", "actual_cost").agg(
        count("*").cast("int").alias("squads"),
        sort_array(collect_list("metric")).alias("metrics"),
    )
    rank = F.rank().over(Window.partitionBy("league_id").orderBy(desc("squads")))
    return players.where(col("squads") > 1).withColumn("place", rank)


def attach_identity(spark: SparkSession, source: str) -> DataFrame:
    """Join squad members to their league's players on full name, to show where names are not unique keys."""
    tables = FeedTables(spark, source)
    join_keys = ["league_id", "first_name", "second_name"]
    squads = select_best_squads(
        _load_available_players(spark, source).select(
            *_PICK_COLUMNS, "first_name", "second_name"
        ),
        "total_points",
    )
    members = materialize(squads.select(*join_keys, col("id").alias("squad_player_id")))
    all_players = tables.players.select(*join_keys, "id", "team")
    member_names = members.select(join_keys).distinct()
    matched_players = join_salted(
        all_players, member_names, join_keys, spread="id", how="left_semi"
    )
    match_counts = join_lookup(
        members,
        matched_players.groupBy(*join_keys).agg(count("*").alias("matches")),
        join_keys,
    )
    joined = join_salted(
        with_club(matched_players, tables.teams), match_counts, join_keys, spread="id"
    )
    return joined.select(
        "league_id",
        "squad_player_id",
        "id",
        "first_name",
        "second_name",
        "image_path",
        "matches",
    )


def squad_fixtures(spark: SparkSession, source: str) -> DataFrame:
    """Return each optimal squad member's next five fixtures, counting the other members on the opposing team.

    A player with no upcoming fixtures keeps one row, with a ``fixture_rank`` of 0.
    """
    squad = collect_list(struct("id", "team_name")).over(
        Window.partitionBy("league_id")
    )
    members = optimal_squad(spark, source).withColumn("squad", squad)
    upcoming_fixtures = with_next_fixtures(
        members, load_fixtures_with_clubs(spark, source), how="left"
    ).fillna(0, ["fixture_rank"])
    opposing_members = F.filter(
        "squad",
        lambda member: (member["team_name"] == col("opponent"))
        & (member["id"] != col("id")),
    )
    return upcoming_fixtures.select(
        *PLAYER_FIXTURE.names,
        "team_name",
        "position",
        size(opposing_members).alias("mates_faced")
    )


def _load_available_players(spark: SparkSession, source: str) -> DataFrame:
    return load_players_with_position(spark, source).where(is_available())
