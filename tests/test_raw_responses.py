"""Test jobs and streams over directories of raw responses. All malformed bodies are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    at,
    document,
    match,
    player,
    snapshot_body,
    team,
    write_source,
)
from touchline.jobs.archives import validate_documents
from touchline.sources.files import Location
from touchline.sources.responses import land_responses, read_responses
from touchline.sources.tables import FeedTables
from touchline.streaming.documents import SnapshotRefresh, snapshot_refresh


def write_raw_response(landing_dir, doc_id, body, league_id=1):
    file = landing_dir / str(league_id) / f"{at(doc_id):%Y%m%dT%H%M%S}Z_{doc_id}.json"
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(body, encoding="utf-8")


def stop(*_):
    raise InterruptedError


def test_land_responses_round_trips_and_is_idempotent(spark, tmp_path):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 120)
    documents = [
        document(-1, "Zoë\r\n\n") | {"fetched_at": dst_gap_time},
        document(2, None, league_id=-7),
    ]
    table = FeedTables(
        spark, write_source(tmp_path, snapshot_docs=documents * 2)
    ).snapshot_docs
    landing_dir = tmp_path / "é x"
    land_responses(table, Location(spark, str(landing_dir)))
    mtimes = {file: file.stat().st_mtime_ns for file in landing_dir.iterdir()}
    land_responses(table, Location(spark, str(landing_dir)))
    assert {file: file.stat().st_mtime_ns for file in landing_dir.iterdir()} == mtimes
    assert sorted(file.read_bytes() for file in mtimes) == [b"", "Zoë\r\n\n".encode()]
    assert to_sorted_tuples(
        read_responses(spark, str(landing_dir)).drop("landed_at")
    ) == [
        (-1, 1, dst_gap_time, "Zoë\r\n\n"),
        (2, -7, at(0), ""),
    ]


def test_empty_files_are_reported_and_quarantined(spark, tmp_path):
    source = write_source(tmp_path / "in")
    write_raw_response(
        tmp_path / "in" / "snapshot_docs.json", 1, snapshot_body([player(1)])
    )
    write_raw_response(tmp_path / "in" / "snapshot_docs.json", 2, "")
    report = validate_documents(spark, source, str(tmp_path / "out"))
    assert to_sorted_tuples(report, "doc_id", "status") == [(1, "valid"), (2, "empty")]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "doc_id", "body"
    ) == [(2, "")]
