"""Approximate distinct player counts over any range of weeks, using mergeable weekly HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from touchline.functions.times import week_start
from touchline.operators.players import is_available
from touchline.plans.inputs import load_pulls_with_position
from touchline.schemas import BINARY, DATE, STRING, TIMESTAMP_NTZ, build_schema
from touchline.sources.store import FullRefreshTable, resolve_output_folder

WEEKLY_SUMMARY_SCHEMA = build_schema(
    week_start=DATE,
    position=STRING,
    last_fetched_at=TIMESTAMP_NTZ,
    seen=BINARY,
    flagged=BINARY,
)
# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_PRECISION = 14


class WeeklySummaries:
    """HyperLogLog sketches of all players and of unavailable players, per week and position."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.table = FullRefreshTable(
            resolve_output_folder(spark, target) / "weekly_player_summaries",
            WEEKLY_SUMMARY_SCHEMA,
        )

    def store(self, pulls: DataFrame) -> None:
        """Rebuild the summaries from pulls with a non-null ``position``. Duplicate rows do not affect the result."""
        valid_pulls = pulls.where(col("position").isNotNull()).withColumn(
            "week_start", week_start(col("fetched_at"))
        )
        summaries = valid_pulls.groupBy("week_start", "position").agg(
            F.max("fetched_at").alias("last_fetched_at"),
            hll_sketch_agg("id", _HLL_PRECISION).alias("seen"),
            hll_sketch_agg(when(~is_available(), col("id")), _HLL_PRECISION).alias(
                "flagged"
            ),
        )
        self.table.replace(summaries)

    def week_by_week(self) -> DataFrame:
        """Return distinct count estimates per week and position, with a cumulative count of flagged players."""
        cumulative_flagged = hll_union_agg("flagged").over(
            Window.partitionBy("position").orderBy("week_start")
        )
        return self.table.read().select(
            "week_start",
            "position",
            "last_fetched_at",
            hll_sketch_estimate("seen").alias("players_seen"),
            hll_sketch_estimate("flagged").alias("players_flagged"),
            hll_sketch_estimate(cumulative_flagged).alias("flagged_so_far"),
        )

    def between(self, first_week: date, last_week: date) -> DataFrame:
        """Estimate distinct counts per position across weeks starting from ``first_week`` to ``last_week``, inclusive."""
        summaries = self.table.read().where(
            col("week_start").between(first_week, last_week)
        )
        return summaries.groupBy("position").agg(
            hll_sketch_estimate(hll_union_agg("seen")).alias("players_seen"),
            hll_sketch_estimate(hll_union_agg("flagged")).alias("players_flagged"),
        )


def approx_flagged_players(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct players seen, flagged as unavailable, and flagged to date, per week and position."""
    summaries = WeeklySummaries(spark, target)
    summaries.store(load_pulls_with_position(spark, source))
    return summaries.week_by_week()
