"""Test parsing each league's latest body without a shuffle. All bodies are synthetic, some deliberately malformed."""

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import physical_plan, to_sorted_tuples
from tests.support.rows import document, player, snapshot_body, write_table
from touchline.operators import documents
from touchline.operators.documents import SNAPSHOT_FEED, current_documents
from touchline.sources.tables import FeedTables

VALID_BODY = snapshot_body([player(1)])


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that writes rows to a document table with the given number of files and reads it back."""

    def write_documents(rows: list[dict], files: int) -> DataFrame:
        for part in range(files):
            write_table(
                tmp_path / "snapshot_docs.parquet" / f"{part}.parquet",
                "snapshot_docs",
                rows[part::files],
            )
        return FeedTables(spark, str(tmp_path)).snapshot_docs

    return write_documents


def make_document_history(league_id: int | None, *bodies: str | None) -> list[dict]:
    first_id = 100 * (league_id or 0)
    return [
        document(first_id + hour, body, fetched=hour, league_id=league_id)
        for hour, body in enumerate(bodies)
    ]


@pytest.mark.parametrize(
    "most", [100, 3], ids=["all headers broadcast", "only the newest broadcast"]
)
def test_bodies_are_not_shuffled_when_latest_documents_are_valid(
    stored, configure, monkeypatch, most
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans, materialize = [], documents.materialize
    monkeypatch.setattr(documents, "_BROADCAST_HEADERS", most)
    monkeypatch.setattr(
        documents,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    table = stored(
        [
            row
            for league in (1, 2, 3)
            for row in make_document_history(league, VALID_BODY, VALID_BODY, VALID_BODY)
        ],
        files=3,
    )
    assert to_sorted_tuples(current_documents(table, SNAPSHOT_FEED), "doc_id") == [
        (102,),
        (202,),
        (302,),
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0]


def test_fallback_runs_only_for_leagues_with_invalid_or_duplicate_latest_document(
    stored, monkeypatch
):
    fallback_inputs = []
    first_valid = documents._first_valid
    monkeypatch.setattr(
        documents,
        "_first_valid",
        lambda df, feed: fallback_inputs.append(df) or first_valid(df, feed),
    )
    table = stored(
        [
            *make_document_history(1, VALID_BODY, VALID_BODY),
            *make_document_history(2, VALID_BODY, "{"),
            *make_document_history(3, VALID_BODY) * 2,
        ],
        files=3,
    )
    assert to_sorted_tuples(current_documents(table, SNAPSHOT_FEED), "doc_id") == [
        (101,),
        (200,),
        (300,),
    ]
    assert to_sorted_tuples(fallback_inputs[0], "doc_id") == [(200,), (300,), (300,)]


@pytest.mark.parametrize(("files", "most"), [(1, 100), (3, 100), (3, 8), (3, 1)])
def test_handles_null_keys_duplicates_and_malformed_bodies(
    stored, monkeypatch, files, most
):
    monkeypatch.setattr(documents, "_BROADCAST_HEADERS", most)
    rows = [
        *make_document_history(None, VALID_BODY, VALID_BODY, None),
        *make_document_history(1, VALID_BODY, VALID_BODY) * 2,
        *make_document_history(2, VALID_BODY, "") * 2,
        *make_document_history(3, VALID_BODY, *["{"] * 6),
        *make_document_history(4, None),
        *make_document_history(5, VALID_BODY),
        document(599, VALID_BODY, league_id=5) | {"fetched_at": None},
        document(699, VALID_BODY, league_id=6) | {"fetched_at": None},
    ]
    current = current_documents(stored(rows, files), SNAPSHOT_FEED).select(
        "league_id", "doc_id"
    )
    assert current.orderBy("doc_id").collect() == [
        (None, 1),
        (1, 101),
        (2, 200),
        (3, 300),
        (5, 500),
        (6, 699),
    ]
