"""Cleaned views of the unpacked tables, shared as inputs by several reports."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.fixtures import parse_fixtures, with_club_names
from touchline.operators.players import parse_players, with_club, with_position
from touchline.sources.tables import FeedTables


def load_players_with_position(spark: SparkSession, source: str) -> DataFrame:
    """Load parsed players with their position, but no club name."""
    tables = FeedTables(spark, source)
    return parse_players(with_position(tables.players, tables.element_types))


def load_players_with_club(spark: SparkSession, source: str) -> DataFrame:
    """Load parsed players with their position and club."""
    return with_club(
        load_players_with_position(spark, source), FeedTables(spark, source).teams
    )


def load_pulls_with_position(spark: SparkSession, source: str) -> DataFrame:
    """Load parsed player pulls with their position. The result may contain duplicates."""
    tables = FeedTables(spark, source)
    return parse_players(with_position(tables.player_pulls, tables.element_types))


def load_fixtures_with_clubs(spark: SparkSession, source: str) -> DataFrame:
    """Load parsed fixtures with the home and away club names."""
    tables = FeedTables(spark, source)
    return with_club_names(parse_fixtures(tables.fixtures), tables.teams)
