"""Reports on the current state of the fixtures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from touchline.functions.times import hours_between
from touchline.operators.fixtures import (
    HOME,
    has_result,
    home_first_sort_key,
    explode_match_sides,
    standings,
    parse_fixtures,
    get_upcoming_sides,
)
from touchline.operators.ordered import (
    previous_non_null,
    build_ordered_groups,
    lag_value,
    count_before,
)
from touchline.operators.players import is_available, with_club
from touchline.operators.skew import top_n_per_group, join_lookup
from touchline.plans.inputs import load_fixtures_with_clubs, load_players_with_club
from touchline.rules import NEXT_MATCH_COUNT
from touchline.schemas import CLEAN_PLAYER, FIXTURE
from touchline.session import materialize
from touchline.sources.tables import FeedTables

RECENT_RESULTS = 5

# Rank matches per club before the join. The join key is a struct so that Spark can split a skewed club's partition.
_NEXT_FIXTURES_SQL = """
WITH sides AS (
    SELECT league_id, match_id, kickoff_time, gameweek,
           stack(2, 'Home', home_team, away_team, team_h_difficulty,
                    'Away', away_team, home_team, team_a_difficulty)
               AS (fixture_home_away, team_name, opponent, fixture_difficulty_rating)
    FROM {fixtures}
    WHERE NOT finished AND kickoff_time IS NOT NULL
), coming AS (
    SELECT *, row_number() OVER (
        PARTITION BY league_id, team_name ORDER BY kickoff_time, match_id, fixture_home_away DESC
    ) AS fixture_rank
    FROM sides
    WHERE team_name IS NOT NULL
)
SELECT p.league_id, p.id, p.name, c.fixture_home_away, c.opponent, c.kickoff_time, c.gameweek,
       c.fixture_difficulty_rating, c.fixture_rank
FROM {players} AS p
JOIN coming AS c ON struct(p.league_id, p.team_name) = struct(c.league_id, c.team_name)
WHERE c.fixture_rank <= :matches
"""


def run_sql(spark: SparkSession, source: str, text: str, **parameters) -> DataFrame:
    """Run SQL over the cleaned players and fixtures without persisting them.

    In ``text``, refer to the tables as ``{players}`` and ``{fixtures}``, and to keyword arguments as ``:name``.
    """
    players = load_players_with_club(spark, source).select(CLEAN_PLAYER.names)
    fixtures = load_fixtures_with_clubs(spark, source).select(FIXTURE.names)
    return spark.sql(text, parameters, players=players, fixtures=fixtures)


def next_fixtures_sql(
    spark: SparkSession, source: str, count: int = NEXT_MATCH_COUNT
) -> DataFrame:
    """Query each player's next ``count`` unfinished, scheduled matches with SQL, starting from the raw tables.

    Players and matches are joined on league and exact club name, so clubs with the same name share their matches.
    """
    return run_sql(spark, source, _NEXT_FIXTURES_SQL, matches=count)


def fixture_listing(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Preview each league's first ``count`` player fixtures by player id and fixture rank, with their kickoff order."""
    preview = top_n_per_group(
        next_fixtures_sql(spark, source),
        ["league_id"],
        ["id", "fixture_rank"],
        count,
        "line",
    )
    kickoff_window = Window.partitionBy("league_id").orderBy("kickoff_time", "line")
    return preview.withColumn("kickoff_order", row_number().over(kickoff_window))


def finished_fixtures(spark: SparkSession, source: str) -> DataFrame:
    """Return the matches marked finished, with both club names and scores. Scores may be null."""
    home_columns = ["home_team_id", "home_team", "team_h_score"]
    away_columns = ["away_team_id", "away_team", "team_a_score"]
    finished = load_fixtures_with_clubs(spark, source).where("finished")
    return finished.select(
        "league_id",
        "match_id",
        "gameweek",
        "kickoff_time",
        *home_columns,
        *away_columns
    )


def fixture_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Return each club's next five opponents, shortest rest between them and league rank by lowest mean difficulty."""
    tables = FeedTables(spark, source)
    fixtures = parse_fixtures(tables.fixtures)
    club_window = Window.partitionBy("league_id", "team").orderBy("fixture_rank")
    rest_hours = hours_between(
        lag("kickoff_time").over(club_window), col("kickoff_time")
    )
    clubs = (
        get_upcoming_sides(fixtures, "team")
        .withColumn("rest", rest_hours)
        .groupBy("league_id", "team")
        .agg(
            F.count("*").cast("int").alias("matches"),
            count_if(col("fixture_home_away") == HOME)
            .cast("int")
            .alias("home_matches"),
            sort_array(collect_list(struct("fixture_rank", "opponent_id")))[
                "opponent_id"
            ].alias("opponent_ids"),
            avg("fixture_difficulty_rating").alias("mean_difficulty"),
            F.min("rest").alias("shortest_rest_hours"),
        )
    )
    difficulty = col("mean_difficulty")
    ordered_clubs = build_ordered_groups(
        materialize(clubs), ["league_id"], [difficulty.isNull(), difficulty, "team"]
    )
    new_rank = when(~difficulty.eqNullSafe(col("easier")), col("ahead") + 1)
    ranked = (
        ordered_clubs.add(ahead=count_before(), easier=lag_value(difficulty))
        .add(shared_rank=previous_non_null(new_rank))
        .rows
    )
    rank = when(difficulty.isNotNull(), coalesce(new_rank, "shared_rank")).cast("int")
    return with_club(ranked, tables.teams).select(
        "league_id", "team", "team_name", *clubs.columns[2:], rank.alias("ease_rank")
    )


def blank_and_double_gameweeks(spark: SparkSession, source: str) -> DataFrame:
    """Find the open gameweeks in which a club has zero or multiple matches, with its available player count."""
    tables = FeedTables(spark, source)
    fixtures = parse_fixtures(tables.fixtures).where(col("gameweek").isNotNull())
    open_weeks = (
        fixtures.where(~col("finished")).select("league_id", "gameweek").distinct()
    )
    team = explode(array_distinct(array("home_team_id", "away_team_id"))).alias("team")
    match_counts = (
        fixtures.select("league_id", "gameweek", team)
        .groupBy("league_id", "team", "gameweek")
        .count()
    )
    player_counts = (
        tables.players.where(is_available())
        .groupBy("team")
        .agg(F.count("*").alias("available_players"))
    )
    clubs = tables.teams.select(
        "league_id", col("id").alias("team"), col("name").alias("team_name")
    )
    calendar = join_lookup(
        clubs.join(player_counts, "team", "left"), open_weeks, ["league_id"]
    )
    club_weeks = calendar.join(
        match_counts, ["league_id", "team", "gameweek"], "left"
    ).fillna(0, ["count", "available_players"])
    num_matches = col("count")
    gameweek_type = when(num_matches == 0, "blank").otherwise("double")
    return club_weeks.where(num_matches != 1).select(
        *clubs.columns,
        "gameweek",
        num_matches.alias("matches"),
        gameweek_type.alias("kind"),
        "available_players"
    )


def league_standings(spark: SparkSession, source: str) -> DataFrame:
    """Compute each league's standings from finished matches, with each club's last five results, newest first."""
    tables = FeedTables(spark, source)
    fixtures = parse_fixtures(tables.fixtures)
    club_keys = ["league_id", "team"]
    dated_results = explode_match_sides(
        fixtures.where(has_result() & col("kickoff_time").isNotNull())
    )
    recent_results = top_n_per_group(
        dated_results,
        club_keys,
        [desc("kickoff_time"), desc("match_id"), home_first_sort_key()],
        RECENT_RESULTS,
        "age",
    )
    scored = col("goals_for")
    conceded = col("goals_against")
    result_code = (
        when(scored > conceded, "W")
        .when(scored == conceded, "D")
        .otherwise("L")
        .alias("letter")
    )
    club_form = recent_results.groupBy(*club_keys).agg(
        sort_array(collect_list(struct("age", result_code))).alias("results")
    )
    league_table = standings(fixtures)
    enriched = with_club(league_table.join(club_form, club_keys, "left"), tables.teams)
    return enriched.select(
        *league_table.columns,
        "team_name",
        concat_ws("", "results.letter").alias("last_five")
    )


def difficulty_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate results across leagues by the feed's difficulty rating and venue to check if ratings predict them."""
    sides = explode_match_sides(
        parse_fixtures(FeedTables(spark, source).fixtures).where(has_result())
    )
    rated_sides = sides.withColumnRenamed("fixture_difficulty_rating", "rating").where(
        col("rating").isNotNull()
    )
    scored = col("goals_for")
    conceded = col("goals_against")
    sides_by_venue = rated_sides.withColumn(
        "venue", explode(array("fixture_home_away", lit("All")))
    )
    return sides_by_venue.groupBy("rating", "venue").agg(
        F.count("*").alias("sides"),
        count_distinct("league_id").alias("leagues"),
        avg((scored > conceded).cast("int")).alias("win_rate"),
        avg((scored == conceded).cast("int")).alias("draw_rate"),
        avg((conceded == 0).cast("int")).alias("clean_sheet_rate"),
        avg(scored).alias("mean_goals"),
    )
