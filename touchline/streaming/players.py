"""Streaming jobs for player pulls."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    try_divide,
)

from touchline.functions.numbers import to_budget_units
from touchline.functions.times import week_start
from touchline.jobs.incremental import IncrementalJob
from touchline.operators.history import ALERT, build_change_alerts
from touchline.operators.players import is_available, with_position
from touchline.rules import REFRESH_HOURS
from touchline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    PLAYER_PULL,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from touchline.sources.store import DEFAULT_BUCKETS, KeyedTable, PartitionedTable
from touchline.streaming.runner import BATCHES, backfill

_PULL_KEY = ("id", "fetched_at")
ALERT_PULL = build_schema(
    select_fields(PLAYER_PULL, *_PULL_KEY, "league_id", "now_cost", "team"),
    available=BOOLEAN,
)
MARKET_PULL = build_schema(
    select_fields(
        PLAYER_PULL, *_PULL_KEY, "league_id", "element_type", "now_cost", "total_points"
    ),
    available=BOOLEAN,
    fetch_week=DATE,
)
MARKET_WINDOW = build_schema(
    league_id=LONG,
    position=STRING,
    window_start=TIMESTAMP_NTZ,
    observations=LONG,
    unavailable=LONG,
    mean_cost=DOUBLE,
    top_points=LONG,
)


class PlayerArchive(IncrementalJob):
    """Archive each raw player pull exactly once, partitioned by fetch date."""

    name = "pull_archive"
    inputs = ("player_pulls",)

    @cached_property
    def pulls(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder / "pulls",
            build_schema(PLAYER_PULL, fetch_date=DATE),
            "fetch_date",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("fetch_date", col("fetched_at").cast("date"))

    def apply(self, batch_df: DataFrame) -> None:
        self.pulls.append_new(batch_df, _PULL_KEY)

    def read(self) -> DataFrame:
        """Summarize the archive by league and day. A row is late if it arrived after the next fetch was due."""
        is_late = col("landed_at") > col("fetched_at") + timedelta(hours=REFRESH_HOURS)
        return (
            self.pulls.read()
            .groupBy("league_id", "fetch_date")
            .agg(
                count("*").alias("archived_rows"),
                count_distinct("fetched_at").alias("pulls"),
                count_distinct("id").alias("player_count"),
                count_if(is_late).alias("late_rows"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )


class PlayerAlerts(IncrementalJob):
    """Generate an alert for each price, availability or club change between a player's consecutive pulls.

    A late-arriving pull can fall between any two existing pulls and invalidate their alerts. The tracked
    fields are therefore logged, and each batch rebuilds its players' alerts from that log, ignoring duplicates.
    """

    name = "player_alerts"
    inputs = ("player_pulls",)

    @cached_property
    def pulls(self) -> KeyedTable:
        return self.keyed_table("pulls", ALERT_PULL, "id")

    @cached_property
    def alerts(self) -> KeyedTable:
        return self.keyed_table("alerts", ALERT, "id")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("available", is_available()).select(ALERT_PULL.names)

    def apply(self, batch_df: DataFrame) -> None:
        self.pulls.append(batch_df)
        self.alerts.replace(batch_df, build_change_alerts(self.pulls.lookup(batch_df)))

    def read(self) -> DataFrame:
        return self.alerts.read()


class MarketWindows(IncrementalJob):
    """Maintain seven-day sliding window aggregates by league and position, with a window starting each midnight.

    Pulls are deduplicated and partitioned by week. Each batch recomputes only the windows that start
    in one of its weeks or in the preceding week.
    """

    name = "market_windows"
    inputs = ("player_pulls",)

    @cached_property
    def pulls(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "pulls", MARKET_PULL, "fetch_week")

    @cached_property
    def windows(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder / "windows",
            build_schema(MARKET_WINDOW, start_week=DATE),
            "start_week",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        enriched_df = df.withColumns(
            {"available": is_available(), "fetch_week": week_start(col("fetched_at"))}
        )
        return enriched_df.select(MARKET_PULL.names)

    def apply(self, batch_df: DataFrame) -> None:
        batch_weeks = self.pulls.append_new(batch_df, _PULL_KEY)
        start_weeks = {
            week - timedelta(weeks=offset) for week in batch_weeks for offset in (0, 1)
        }
        input_weeks = {
            week + timedelta(weeks=offset) for week in start_weeks for offset in (0, 1)
        }
        windows_df = aggregate_sliding_windows(
            with_position(self.pulls.read(input_weeks), self.tables.element_types)
        )
        windows_df = windows_df.withColumn(
            "start_week", week_start(col("window_start"))
        )
        self.windows.replace(windows_df.where(col("start_week").isin(start_weeks)))

    def read(self) -> DataFrame:
        return self.windows.read().drop("start_week")


def aggregate_sliding_windows(pulls_df: DataFrame) -> DataFrame:
    """Aggregate distinct pulls into seven-day windows, pre-aggregating by day to avoid exploding every pull."""
    day = col("fetched_at").cast("date").alias("day")
    daily_df = (
        pulls_df.where(col("position").isNotNull())
        .groupBy("league_id", "position", day)
        .agg(
            count("*").alias("observations"),
            count_if(~col("available")).alias("unavailable"),
            F.sum("now_cost").alias("cost_sum"),
            count("now_cost").alias("cost_count"),
            F.max("total_points").alias("top_points"),
        )
    )
    window_starts = array(
        *(date_sub("day", offset).cast("timestamp_ntz") for offset in range(7))
    )
    return (
        daily_df.withColumn("window_start", explode(window_starts))
        .groupBy("league_id", "position", "window_start")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("unavailable").alias("unavailable"),
            to_budget_units(try_divide(F.sum("cost_sum"), F.sum("cost_count"))).alias(
                "mean_cost"
            ),
            F.max("top_points").alias("top_points"),
        )
    )


def stream_player_archive(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream player pulls into a deduplicated archive and report daily counts and late arrivals."""
    return backfill(PlayerArchive(spark, source, target), batches)


def stream_player_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BATCHES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream player pulls and maintain a table of alerts for price, availability and club changes."""
    return backfill(PlayerAlerts(spark, source, target, buckets), batches)


def stream_market_windows(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream player pulls and maintain sliding seven-day price, points and availability stats by league and position."""
    return backfill(MarketWindows(spark, source, target), batches)
