"""Streaming jobs for match pulls."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.incremental import IncrementalJob
from touchline.operators.fixtures import (
    explode_match_sides,
    newest_states,
    build_player_fixtures,
    standings,
    parse_fixtures,
    with_club_names,
)
from touchline.operators.players import parse_players, with_club
from touchline.operators.skew import broadcast_if_small, semi_join
from touchline.schemas import (
    PLAYER_FIXTURE,
    STANDING,
    TIMESTAMP_NTZ,
    UNNAMED_FIXTURE,
    build_schema,
)
from touchline.session import materialize
from touchline.sources.store import DEFAULT_BUCKETS, KeyedTable
from touchline.streaming.runner import BATCHES, backfill

MATCH_STATE = build_schema(UNNAMED_FIXTURE, fetched_at=TIMESTAMP_NTZ)
_MAX_BROADCAST_LEAGUES = 1_000_000


class MatchStateProcessor(IncrementalJob):
    """Base class for jobs that maintain the latest state of each match and a table derived from it."""

    inputs = ("fixture_pulls",)

    @cached_property
    def matches(self) -> KeyedTable:
        return self.keyed_table("matches", MATCH_STATE, "match_id")

    @cached_property
    def league_matches(self) -> KeyedTable:
        """A copy of ``matches`` bucketed by league, so a batch reads only the affected leagues."""
        return self.keyed_table("league_matches", MATCH_STATE, "league_id")

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_fixtures(df).select(MATCH_STATE.names)

    def apply(self, batch_df: DataFrame) -> None:
        versions_df = batch_df.unionByName(self.matches.lookup(batch_df))
        clubs_df = materialize(
            explode_match_sides(versions_df).select("league_id", "team").distinct()
        )
        latest_matches_df = materialize(
            newest_states(self.league_matches.lookup(clubs_df).unionByName(batch_df))
        )
        self.update(clubs_df, latest_matches_df)
        self.league_matches.replace(clubs_df, latest_matches_df)
        # Commit the match states last so that a retried batch still sees the previous states,
        # including any clubs and leagues that a match no longer belongs to.
        self.matches.merge(batch_df, newest_states)

    @abstractmethod
    def update(self, clubs_df: DataFrame, latest_matches_df: DataFrame) -> None:
        """Update the derived table.

        ``clubs_df`` holds the ``league_id`` and ``team`` of every club currently or previously in the batch's
        matches. ``latest_matches_df`` holds every match in those leagues with the batch applied.
        """


class NextFixtures(MatchStateProcessor):
    """Maintain each player's next five matches, recomputing only players whose club is affected by the batch."""

    name = "next_fixtures"

    @cached_property
    def player_fixtures(self) -> KeyedTable:
        return self.keyed_table("player_fixtures", PLAYER_FIXTURE, "id")

    def update(self, clubs_df: DataFrame, latest_matches_df: DataFrame) -> None:
        teams_df = self.tables.teams
        join_keys = ["league_id", "team_name"]
        # This join enables dynamic partition pruning when the players table is partitioned by league.
        leagues_df = broadcast_if_small(
            clubs_df.select("league_id").distinct(), _MAX_BROADCAST_LEAGUES
        )
        players_df = self.tables.players.join(leagues_df, "league_id", "left_semi")
        players_df = with_club(parse_players(players_df), teams_df).select(
            "id", "name", *join_keys
        )
        affected_df = materialize(
            semi_join(players_df, with_club(clubs_df, teams_df), join_keys)
        )
        self.player_fixtures.replace(
            affected_df,
            build_player_fixtures(
                affected_df, with_club_names(latest_matches_df, teams_df)
            ),
        )

    def read(self) -> DataFrame:
        return self.player_fixtures.read()


class Standings(MatchStateProcessor):
    """Maintain league standings, recomputing only the leagues affected by the batch."""

    name = "standings"

    @cached_property
    def standings(self) -> KeyedTable:
        return self.keyed_table("standings", STANDING, "league_id")

    def update(self, clubs_df: DataFrame, latest_matches_df: DataFrame) -> None:
        self.standings.replace(clubs_df, standings(latest_matches_df))

    def read(self) -> DataFrame:
        return self.standings.read()


def stream_next_fixtures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BATCHES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream results, postponements and rescheduled dates, and update each player's next five matches."""
    return backfill(NextFixtures(spark, source, target, buckets), batches)


def stream_standings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BATCHES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream results and update league standings, retracting results that are later corrected."""
    return backfill(Standings(spark, source, target, buckets), batches)
