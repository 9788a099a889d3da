"""Test incremental jobs with out-of-order and replayed batches, interruptions and restarts."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.support.compare import assert_matches_sql, to_sorted_tuples
from tests.support.rows import (
    at,
    document,
    kickoff_at,
    match,
    player,
    with_pull_timestamps,
    finished_match,
    snapshot_body,
    team,
    write_source,
    write_table,
)
from touchline.jobs import jobs_sql
from touchline.jobs.upserts import CurrentFixtures, CurrentPlayers, PriceHistory
from touchline.schemas import RANKED_PLAYER
from touchline.sources.tables import FeedTables
from touchline.streaming import streams_sql
from touchline.streaming.documents import FeedPairs, SnapshotRefresh
from touchline.streaming.matches import NextFixtures, Standings, stream_standings
from touchline.streaming.players import (
    MarketWindows,
    PlayerAlerts,
    PlayerArchive,
    stream_player_archive,
)

EXPECTED_SQL = {
    CurrentPlayers: jobs_sql.PLAYER_UPSERT,
    CurrentFixtures: jobs_sql.FIXTURE_UPSERT,
    PriceHistory: jobs_sql.PRICE_HISTORY,
    SnapshotRefresh: streams_sql.SNAPSHOT_REFRESH,
    FeedPairs: streams_sql.STREAM_FEED_PAIRS,
    PlayerArchive: streams_sql.STREAM_PLAYER_ARCHIVE,
    PlayerAlerts: streams_sql.STREAM_PLAYER_ALERTS,
    MarketWindows: streams_sql.STREAM_MARKET_WINDOWS,
    NextFixtures: streams_sql.STREAM_NEXT_FIXTURES,
    Standings: streams_sql.STREAM_STANDINGS,
}


@pytest.mark.parametrize("job_class", EXPECTED_SQL)
def test_out_of_order_and_replayed_batches_give_the_same_result(
    spark, awkward, job_class
):
    job = job_class(spark, awkward)
    for bucket in (1, 0, 1):
        inputs = (job.tables.read(name) for name in job.inputs)
        job.apply(
            job.prepare(
                *(df.where(pmod(F.hash(*df.columns), 2) == bucket) for df in inputs)
            )
        )
    assert_matches_sql(job.read(), awkward, EXPECTED_SQL[job_class])
    if job_class is SnapshotRefresh:
        assert_matches_sql(
            job.players.read().select(RANKED_PLAYER.names),
            awkward,
            jobs_sql.PLAYER_TABLE,
        )


def test_multi_file_table_is_backfilled_without_a_staging_copy(
    spark, awkward, tmp_path
):
    source, target = tmp_path / "in", tmp_path / "out"
    FeedTables(spark, awkward).fixture_pulls.write.partitionBy("league_id").parquet(
        f"{source}/fixture_pulls.parquet"
    )
    assert_matches_sql(
        stream_standings(spark, str(source), str(target)),
        awkward,
        streams_sql.STREAM_STANDINGS,
    )
    assert not (target / "standings" / "backfill").exists()
    assert len(list(target.glob("standings/_checkpoints/*/commits/[0-9]"))) == 2


def test_single_file_is_backfilled_in_multiple_batches(spark, tmp_path):
    source = write_source(
        tmp_path / "in",
        player_pulls=[with_pull_timestamps(player(id), 0) for id in range(30)],
    )
    assert to_sorted_tuples(
        stream_player_archive(spark, source, str(tmp_path / "out"), batches=3),
        "archived_rows",
    ) == [(30,)]
    assert (
        len(list(tmp_path.glob("out/pull_archive/_checkpoints/*/commits/[0-9]"))) == 3
    )
