"""Fixture transformations: parsing, home and away sides, upcoming matches and standings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_element_at,
)

from touchline.functions.text import kickoff
from touchline.operators.documents import index_by_id
from touchline.operators.ordered import build_ordered_groups, count_before
from touchline.operators.skew import top_n_per_group, join_lookup, get_latest_rows
from touchline.rules import NEXT_MATCH_COUNT
from touchline.schemas import FIXTURE, PLAYER_FIXTURE, STANDING, UPCOMING_MATCH
from touchline.session import materialize

HOME, AWAY = "Home", "Away"
POINTS_PER_WIN = 3

# Maps feed field names to fixture table column names.
_COLUMN_RENAMES = {
    "id": "match_id",
    "event": "gameweek",
    "team_a": "away_team_id",
    "team_h": "home_team_id",
}
# Maps each per-side column to its source columns for the (home, away) sides.
_SIDE_COLUMNS = {
    "team": ("home_team_id", "away_team_id"),
    "opponent_id": ("away_team_id", "home_team_id"),
    "team_name": ("home_team", "away_team"),
    "opponent": ("away_team", "home_team"),
    "goals_for": ("team_h_score", "team_a_score"),
    "goals_against": ("team_a_score", "team_h_score"),
    "fixture_difficulty_rating": ("team_h_difficulty", "team_a_difficulty"),
}


def is_upcoming() -> Column:
    """Check whether a parsed match is unfinished and has a kickoff time. Ignores the current time, so overdue matches count."""
    return ~col("finished") & col("kickoff_time").isNotNull()


def has_result() -> Column:
    """Check whether a match is finished and has both scores."""
    return (
        col("finished")
        & col("team_h_score").isNotNull()
        & col("team_a_score").isNotNull()
    )


def home_first_sort_key() -> Column:
    """Return a sort key that orders the home side of a match before the away side."""
    return col("fixture_home_away") != HOME


def parse_fixtures(matches: DataFrame) -> DataFrame:
    """Rename feed columns to match the fixture table and parse kickoff times. Unparseable times become null."""
    return matches.withColumnsRenamed(_COLUMN_RENAMES).withColumn(
        "kickoff_time", kickoff(col("kickoff_time"))
    )


def with_club_names(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_team`` and ``away_team`` names to parsed fixtures. Unknown clubs get null."""
    for side in ("home_team", "away_team"):
        names = teams.select(col("id").alias(f"{side}_id"), col("name").alias(side))
        fixtures = fixtures.join(names, f"{side}_id", "left")
    return fixtures


def extract_fixtures(fixture_documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the fixture table from one parsed fixture document per league, with club names from its single snapshot."""
    clubs = snapshots.select(
        "league_id", index_by_id(col("content.teams")).alias("_clubs")
    )
    matches = fixture_documents.join(clubs, "league_id", "left").select(
        "league_id", "_clubs", inline("content")
    )
    names = {
        side: try_element_at("_clubs", col(f"{side}_id"))["name"]
        for side in ("home_team", "away_team")
    }
    return parse_fixtures(matches).withColumns(names).select(FIXTURE.names)


def newest_states(pulls: DataFrame) -> DataFrame:
    """Return each match's latest parsed pull by ``fetched_at``. The whole row is kept, so nulls overwrite older values."""
    return get_latest_rows(pulls, ["match_id"], "fetched_at")


def explode_match_sides(fixtures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each parsed match into a home row and an away row, retaining the ``keep`` columns and any club names."""
    available_columns = {
        name: sources
        for name, sources in _SIDE_COLUMNS.items()
        if sources[0] in fixtures.columns
    }
    sides = (
        struct(
            lit(venue).alias("fixture_home_away"),
            *(
                col(sources[index]).alias(name)
                for name, sources in available_columns.items()
            ),
        )
        for index, venue in enumerate((HOME, AWAY))
    )
    return fixtures.select(
        "league_id",
        "match_id",
        "gameweek",
        "kickoff_time",
        *keep,
        inline(array(*sides)),
    )


def get_upcoming_sides(
    fixtures: DataFrame, club_col: str, count: int = NEXT_MATCH_COUNT
) -> DataFrame:
    """Return each club's next ``count`` match sides, ranked in ``fixture_rank``. ``club_col`` is ``team`` or ``team_name``."""
    sides = explode_match_sides(fixtures.where(is_upcoming())).where(
        col(club_col).isNotNull()
    )
    return top_n_per_group(
        sides,
        ["league_id", club_col],
        ["kickoff_time", "match_id", home_first_sort_key()],
        count,
        "fixture_rank",
    )


def with_next_fixtures(
    players: DataFrame,
    fixtures: DataFrame,
    count: int = NEXT_MATCH_COUNT,
    how: str = "inner",
) -> DataFrame:
    """Join players to their club's next ``count`` matches on league and exact club name.

    Matches are ranked per club before the join, so each player joins to at most ``count`` rows.
    """
    join_keys = ["league_id", "team_name"]
    upcoming = get_upcoming_sides(fixtures, "team_name", count).select(
        *join_keys, *UPCOMING_MATCH.names
    )
    return join_lookup(players, upcoming, join_keys, how)


def build_player_fixtures(
    players: DataFrame, fixtures: DataFrame, count: int = NEXT_MATCH_COUNT
) -> DataFrame:
    """Build the player-fixtures table, with one row per player and upcoming match. Players with none are omitted."""
    player_details = players.select("league_id", "id", "name", "team_name")
    return with_next_fixtures(player_details, fixtures, count).select(
        PLAYER_FIXTURE.names
    )


def standings(fixtures: DataFrame) -> DataFrame:
    """Compute league standings from parsed fixtures, ranked by points, goal difference, goals scored, then club id."""
    scored = col("goals_for")
    conceded = col("goals_against")
    club_totals = (
        explode_match_sides(fixtures.where(has_result()))
        .groupBy("league_id", "team")
        .agg(
            F.count("*").alias("played"),
            count_if(scored > conceded).alias("won"),
            count_if(scored == conceded).alias("drawn"),
            count_if(scored < conceded).alias("lost"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
        )
    )
    clubs = club_totals.withColumn("points", POINTS_PER_WIN * col("won") + col("drawn"))
    sort_keys = [-col("points"), conceded - scored, -scored, "team"]
    ranked = build_ordered_groups(materialize(clubs), ["league_id"], sort_keys).add(
        ahead=count_before()
    )
    return ranked.rows.withColumn("place", (col("ahead") + 1).cast("int")).select(
        STANDING.names
    )
