"""Batch jobs over the full document history that quarantine invalid documents and ingest valid ones."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, size, struct, when

from touchline.functions.text import kickoff
from touchline.operators.documents import (
    FIXTURE_FEED,
    SNAPSHOT_FEED,
    VALID,
    Feed,
    check_documents,
    get_valid_documents,
)
from touchline.schemas import DOCUMENT, STRING, build_schema
from touchline.session import materialize
from touchline.sources.files import Location
from touchline.sources.store import (
    PartitionedTable,
    FullRefreshTable,
    resolve_output_folder,
)
from touchline.sources.tables import FeedTables

QUARANTINE_SCHEMA = build_schema(build_schema(feed=STRING, status=STRING), DOCUMENT)


def validate_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the documents of both feeds and flag the latest valid one per feed and league.

    Invalid documents are deduplicated and written to ``quarantine`` with their status and body.
    """
    tables = FeedTables(spark, source)
    validated_df = _with_validation_status(
        tables.snapshot_docs, SNAPSHOT_FEED
    ).unionByName(_with_validation_status(tables.fixture_docs, FIXTURE_FEED))
    documents_df = materialize(
        validated_df.groupBy(validated_df.columns).agg(count("*").alias("copies"))
    )
    is_valid = col("status") == VALID
    FullRefreshTable(
        resolve_output_folder(spark, target) / "quarantine", QUARANTINE_SCHEMA
    ).replace(documents_df.where(~is_valid))

    latest_doc_id = F.max(struct("fetched_at", "doc_id"))["doc_id"].alias("doc_id")
    current_df = (
        documents_df.where(is_valid)
        .groupBy("feed", "league_id")
        .agg(latest_doc_id, lit(True).alias("is_current"))
    )
    report_df = documents_df.join(
        current_df, ["feed", "league_id", "doc_id"], "left"
    ).fillna({"is_current": False})
    return report_df.select(
        "feed",
        "doc_id",
        "league_id",
        "fetched_at",
        "copies",
        "status",
        "records",
        "is_current",
    )


def ingest_players(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load the players from every valid snapshot into ``player_archive``, unchanged and in source order.

    The archive is partitioned by fetch date. A run overwrites the partitions it finds documents
    for, or exactly ``dates`` if given, and leaves other partitions unchanged.
    """
    players_df = _explode_entries(
        FeedTables(spark, source).snapshot_docs, SNAPSHOT_FEED, dates
    )
    return _write_and_read_archive(
        players_df, resolve_output_folder(spark, target) / "player_archive", dates
    )


def ingest_fixtures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load the matches from every valid fixture document into ``match_archive``, in source order.

    Kickoff times are parsed as timestamps. Partitions are overwritten as in :func:`ingest_players`.
    """
    matches_df = _explode_entries(
        FeedTables(spark, source).fixture_docs, FIXTURE_FEED, dates
    )
    matches_df = matches_df.withColumn("kickoff_time", kickoff(col("kickoff_time")))
    return _write_and_read_archive(
        matches_df, resolve_output_folder(spark, target) / "match_archive", dates
    )


def _with_validation_status(documents_df: DataFrame, feed: Feed) -> DataFrame:
    is_valid = col("status") == VALID
    validation_columns = {
        "feed": lit(feed.name),
        "records": when(is_valid, size(feed.records(col("content")))).cast("long"),
        "body": when(~is_valid, col("body")),
    }
    return (
        check_documents(documents_df, feed)
        .withColumns(validation_columns)
        .drop("content")
    )


def _explode_entries(
    documents_df: DataFrame, feed: Feed, dates: Sequence[date] | None
) -> DataFrame:
    if dates is not None:
        documents_df = documents_df.where(
            col("fetched_at").cast("date").isin(list(dates))
        )
    metadata_columns = ["doc_id", "league_id", "fetched_at"]
    deduplicated_df = get_valid_documents(documents_df, feed).dropDuplicates(["doc_id"])
    entries_df = deduplicated_df.select(
        *metadata_columns,
        posexplode(feed.records(col("content"))).alias("ordinal", "entry")
    )
    return entries_df.select(*metadata_columns, "ordinal", "entry.*")


def _write_and_read_archive(
    df: DataFrame, location: Location, dates: Sequence[date] | None
) -> DataFrame:
    dated_df = df.withColumn("fetch_date", col("fetched_at").cast("date"))
    archive = PartitionedTable(location, dated_df.schema.toNullable(), "fetch_date")
    archive.replace(dated_df, dates or ())
    return archive.read(dates).drop("fetch_date")
