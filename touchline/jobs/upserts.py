"""Incremental jobs that upsert pulls as they arrive instead of running a full refresh."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from touchline.jobs.incremental import IncrementalJob
from touchline.operators.fixtures import newest_states, parse_fixtures, with_club_names
from touchline.operators.history import PRICE_PERIOD, build_price_periods
from touchline.operators.players import parse_players
from touchline.schemas import (
    CLEAN_PLAYER,
    FIXTURE,
    LONG,
    PLAYER_PULL,
    PULL_STAT_COLUMNS,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from touchline.sources.store import DEFAULT_BUCKETS, KeyedTable

CURRENT_PLAYER_SCHEMA = build_schema(
    build_schema(
        id=LONG,
        league_id=LONG,
        first_seen=TIMESTAMP_NTZ,
        fetched_at=TIMESTAMP_NTZ,
        team=LONG,
        element_type=LONG,
    ),
    select_fields(CLEAN_PLAYER, *PULL_STAT_COLUMNS),
)
CURRENT_FIXTURE_SCHEMA = build_schema(FIXTURE, fetched_at=TIMESTAMP_NTZ)
PRICE_SCHEMA = select_fields(PLAYER_PULL, "id", "league_id", "fetched_at", "now_cost")


class CurrentPlayers(IncrementalJob):
    """Maintain one row per player with the full latest pull and the first-seen timestamp."""

    name = "current_players"
    inputs = ("player_pulls",)

    @cached_property
    def players(self) -> KeyedTable:
        return self.keyed_table("players", CURRENT_PLAYER_SCHEMA, "id")

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            parse_players(df)
            .withColumn("first_seen", col("fetched_at"))
            .select(CURRENT_PLAYER_SCHEMA.names)
        )

    def apply(self, batch: DataFrame) -> None:
        self.players.merge(batch, self._newest)

    def read(self) -> DataFrame:
        return self.players.read()

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        pull_struct = struct(
            *(name for name in df.columns if name not in ("id", "first_seen"))
        )
        merged = df.groupBy("id").agg(
            F.min("first_seen").alias("first_seen"),
            max_by(pull_struct, "fetched_at").alias("newest"),
        )
        return merged.select("id", "first_seen", "newest.*")


class CurrentFixtures(IncrementalJob):
    """Maintain one row per match with the full latest pull, enriched with club names."""

    name = "current_fixtures"
    inputs = ("fixture_pulls",)

    @cached_property
    def fixtures(self) -> KeyedTable:
        return self.keyed_table("fixtures", CURRENT_FIXTURE_SCHEMA, "match_id")

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_fixtures(df)

    def apply(self, batch: DataFrame) -> None:
        self.fixtures.merge(
            with_club_names(newest_states(batch), self.tables.teams), newest_states
        )

    def read(self) -> DataFrame:
        return self.fixtures.read()


class PriceHistory(IncrementalJob):
    """Maintain each player's price history as SCD Type 2 validity periods.

    A late-arriving pull can split any period, so raw prices are also appended to a log, from which
    the periods of the players in each batch are rebuilt. Duplicates in the log do not affect the result.
    """

    name = "price_history"
    inputs = ("player_pulls",)

    @cached_property
    def prices(self) -> KeyedTable:
        return self.keyed_table("prices", PRICE_SCHEMA, "id")

    @cached_property
    def periods(self) -> KeyedTable:
        return self.keyed_table("periods", PRICE_PERIOD, "id")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(col("now_cost").isNotNull()).select(PRICE_SCHEMA.names)

    def apply(self, batch: DataFrame) -> None:
        self.prices.append(batch)
        self.periods.replace(batch, build_price_periods(self.prices.lookup(batch)))

    def read(self) -> DataFrame:
        return self.periods.read()


def player_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = 3,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert pulls into a table of each player's latest state. A late-arriving older row only affects ``first_seen``."""
    return CurrentPlayers(spark, source, target, buckets).load(batches)


def fixture_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = 3,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert fixture pulls into a table of each match's latest state, including postponements and score corrections."""
    return CurrentFixtures(spark, source, target, buckets).load(batches)


def price_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = 2,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain one row per player and price period, rebuilding periods affected by late-arriving pulls."""
    return PriceHistory(spark, source, target, buckets).load(batches)
