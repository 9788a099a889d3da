"""Streaming jobs for feed documents."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, size, struct, when

from touchline.functions.times import week_start
from touchline.jobs.incremental import IncrementalJob
from touchline.operators.documents import (
    FIXTURE_FEED,
    SNAPSHOT_FEED,
    VERSION_COLUMNS,
    Feed,
    current_documents,
    newest_documents,
    get_valid_documents,
)
from touchline.operators.ordered import (
    previous_non_null,
    next_non_null,
    build_ordered_groups,
)
from touchline.operators.players import (
    is_available,
    extract_ranked_players,
    extract_players,
)
from touchline.operators.skew import collect_if_small, get_latest_rows
from touchline.operators.squads import select_snapshot_squads
from touchline.rules import SQUAD_METRICS
from touchline.schemas import (
    DATE,
    DOCUMENT,
    DOUBLE,
    LONG,
    RANKED_PLAYER,
    SQUAD_MEMBER,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from touchline.sources.store import DEFAULT_BUCKETS, KeyedTable, PartitionedTable
from touchline.streaming.runner import BATCHES, backfill

# Maximum gap between the fetch times of two responses from the same run.
SAME_RUN_TOLERANCE = timedelta(minutes=10)

_LOCAL_HEADERS = 200_000
_LINEAGE_FIELDS = select_fields(DOCUMENT, "doc_id", "fetched_at")
REFRESHED_SQUAD = build_schema(
    build_schema(league_id=LONG, metric=STRING, id=LONG),
    _LINEAGE_FIELDS,
    SQUAD_MEMBER[1:],
    value=DOUBLE,
)
DOCUMENT_HEADER = build_schema(
    select_fields(DOCUMENT, "doc_id", "league_id", "fetched_at", "landed_at"),
    feed=STRING,
    fetch_week=DATE,
)
FEED_PAIR = build_schema(
    fixture_doc_id=LONG,
    league_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    snapshot_doc_id=LONG,
    snapshot_fetched_at=TIMESTAMP_NTZ,
    ready_at=TIMESTAMP_NTZ,
)


class SnapshotRefresh(IncrementalJob):
    """Refresh a league's players and squads whenever a newer valid snapshot arrives for it."""

    name = "snapshot_refresh"
    inputs = ("snapshot_docs",)

    @cached_property
    def players(self) -> KeyedTable:
        """The player table, with the ``doc_id`` and ``fetched_at`` of each league's snapshot."""
        return self.keyed_table(
            "players", build_schema(RANKED_PLAYER, _LINEAGE_FIELDS), "league_id"
        )

    @cached_property
    def squads(self) -> KeyedTable:
        return self.keyed_table("squads", REFRESHED_SQUAD, "league_id")

    @cached_property
    def versions(self) -> KeyedTable:
        """The snapshot version used for each league's last completed refresh."""
        return self.keyed_table(
            "versions", select_fields(DOCUMENT, *VERSION_COLUMNS), "league_id"
        )

    def apply(self, batch_df: DataFrame) -> None:
        # Both raw and parsed documents are large, so derive keys and counts from their collected headers.
        if (
            headers_df := collect_if_small(
                batch_df.select(*VERSION_COLUMNS), _LOCAL_HEADERS
            )
        ) is None:
            return
        existing_versions_df = self.versions.lookup(headers_df)
        snapshots_df = current_documents(
            batch_df,
            SNAPSHOT_FEED,
            after=existing_versions_df,
            listed=headers_df,
            in_place=False,
        )
        players_per_snapshot = size(SNAPSHOT_FEED.records(col("content"))).alias(
            "players"
        )
        if (
            new_versions_df := collect_if_small(
                snapshots_df.select(*VERSION_COLUMNS, players_per_snapshot),
                _LOCAL_HEADERS,
            )
        ) is None:
            return
        (player_count,) = new_versions_df.agg(F.sum("players")).first()
        self.players.replace(
            new_versions_df, extract_ranked_players(snapshots_df, player_count)
        )
        available_df = extract_players(snapshots_df).where(is_available())
        self.squads.replace(
            new_versions_df,
            select_snapshot_squads(
                available_df, SQUAD_METRICS, _LINEAGE_FIELDS.names, player_count
            ),
        )
        # Commit the versions last so that a batch that fails earlier is reprocessed on retry.
        self.versions.merge(new_versions_df, newest_documents)

    def read(self) -> DataFrame:
        return self.squads.read()


class FeedPairs(IncrementalJob):
    """Join each valid fixture document to the snapshot from the same run, regardless of arrival order.

    Only document headers are stored. Each batch recomputes the pairs for the weeks it can affect.
    """

    name = "feed_pairs"
    inputs = ("fixture_docs", "snapshot_docs")

    @cached_property
    def headers(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "headers", DOCUMENT_HEADER, "fetch_week")

    @cached_property
    def pairs(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder / "pairs",
            build_schema(FEED_PAIR, fetch_week=DATE),
            "fetch_week",
        )

    def prepare(self, fixture_docs: DataFrame, snapshot_docs: DataFrame) -> DataFrame:
        return _select_valid_headers(fixture_docs, FIXTURE_FEED).unionByName(
            _select_valid_headers(snapshot_docs, SNAPSHOT_FEED)
        )

    def apply(self, batch_df: DataFrame) -> None:
        fetched_at = col("fetched_at")
        affected_week = explode(
            array(
                week_start(fetched_at - SAME_RUN_TOLERANCE),
                week_start(fetched_at + SAME_RUN_TOLERANCE),
            )
        )
        self.headers.append_new(batch_df, ["feed", "doc_id"])
        weeks = self.pairs.partitions_of(
            batch_df.select(affected_week.alias("fetch_week"))
        )
        snapshot_weeks = {
            week + timedelta(weeks=offset) for week in weeks for offset in (-1, 0, 1)
        }
        fixture_headers_df = self.headers.read(weeks).where(
            col("feed") == FIXTURE_FEED.name
        )
        snapshot_headers_df = self.headers.read(snapshot_weeks).where(
            col("feed") == SNAPSHOT_FEED.name
        )
        self.pairs.replace(
            join_nearest_snapshots(fixture_headers_df, snapshot_headers_df).withColumn(
                "fetch_week", week_start(fetched_at)
            )
        )

    def read(self) -> DataFrame:
        return self.pairs.read().drop("fetch_week")


def join_nearest_snapshots(
    fixture_headers_df: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join distinct fixture headers to the league's nearest snapshot in the same run, breaking ties by highest ID.

    Both inputs are unioned into one timeline, so only the previous and next snapshots need to be
    compared, regardless of how often the league is fetched.
    """
    fetched_at = col("fetched_at")
    candidates_df = get_latest_rows(snapshots, ["league_id", "fetched_at"], "doc_id")
    candidates_df = candidates_df.select(
        "league_id",
        "fetched_at",
        struct("doc_id", "fetched_at", "landed_at").alias("snapshot"),
    )
    timeline = build_ordered_groups(
        fixture_headers_df.unionByName(candidates_df, allowMissingColumns=True),
        ["league_id"],
        ["fetched_at", "doc_id"],
        sized_by=fixture_headers_df.unionByName(snapshots),
    )

    def score_proximity(snapshot: Column) -> Column:
        gap = F.abs(snapshot["fetched_at"] - fetched_at)
        return when(
            gap <= SAME_RUN_TOLERANCE,
            struct((-gap).alias("nearness"), snapshot.alias("snapshot")),
        )

    nearest_snapshot = greatest(
        score_proximity(col("before")), score_proximity(col("after"))
    )["snapshot"]
    timeline_df = timeline.add(
        before=previous_non_null("snapshot"), after=next_non_null("snapshot")
    ).rows
    return timeline_df.where(col("snapshot").isNull()).select(
        col("doc_id").alias("fixture_doc_id"),
        "league_id",
        "fetched_at",
        nearest_snapshot["doc_id"].alias("snapshot_doc_id"),
        nearest_snapshot["fetched_at"].alias("snapshot_fetched_at"),
        when(
            nearest_snapshot.isNotNull(),
            greatest("landed_at", nearest_snapshot["landed_at"]),
        ).alias("ready_at"),
    )


def snapshot_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BATCHES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream snapshots and refresh a league's players, then its squads, from each newer valid snapshot."""
    return backfill(SnapshotRefresh(spark, source, target, buckets), batches)


def stream_feed_pairs(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream both feeds and join each fixture document to the same run's snapshot, which provides its club names."""
    return backfill(FeedPairs(spark, source, target), batches)


def _select_valid_headers(documents_df: DataFrame, feed: Feed) -> DataFrame:
    derived_columns = {
        "feed": lit(feed.name),
        "fetch_week": week_start(col("fetched_at")),
    }
    return (
        get_valid_documents(documents_df, feed)
        .withColumns(derived_columns)
        .select(DOCUMENT_HEADER.names)
    )
