"""Test read counts and stored output for snapshot batches. All bodies are synthetic, some deliberately malformed."""

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.passes import with_read_counter
from tests.support.rows import document, player, snapshot_body
from touchline.schemas import DOCUMENT
from touchline.streaming import documents
from touchline.streaming.documents import SnapshotRefresh


def make_snapshot(doc_id: int, **header) -> dict:
    return document(doc_id, snapshot_body([player(doc_id)]), fetched=doc_id, **header)


def test_documents_are_not_rescanned_for_keys_and_counts(spark, tmp_path, monkeypatch):
    job = SnapshotRefresh(spark, str(tmp_path))
    original_fn = documents.current_documents
    job.apply(spark.createDataFrame([make_snapshot(1)], DOCUMENT))
    raw_reads = spark.sparkContext.accumulator(0)
    parsed_reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        documents,
        "current_documents",
        lambda *args, **kwargs: with_read_counter(
            original_fn(*args, **kwargs), parsed_reads
        ),
    )
    job.apply(
        with_read_counter(
            spark.createDataFrame([make_snapshot(2)], DOCUMENT), raw_reads
        )
    )
    assert (raw_reads.value, parsed_reads.value) == (2, 3)
    assert set(to_sorted_tuples(job.read(), "doc_id", "id")) == {(2, 2)}


@pytest.mark.parametrize("few", [100, 0], ids=["few headers", "too many headers"])
def test_handles_null_keys_duplicates_and_empty_batches(
    spark, tmp_path, monkeypatch, few
):
    monkeypatch.setattr(documents, "_LOCAL_HEADERS", few, raising=False)
    job = SnapshotRefresh(spark, str(tmp_path))
    undated_doc = make_snapshot(3, league_id=2) | {"fetched_at": None}
    first_batch = [make_snapshot(1, league_id=None), make_snapshot(2), undated_doc]
    second_batch = [
        make_snapshot(4, league_id=None),
        make_snapshot(4, league_id=None),
        document(5, None, fetched=5),
        make_snapshot(0),
    ]
    for batch in ([], first_batch, second_batch, second_batch):
        job.take(spark.createDataFrame(batch, DOCUMENT))
    for table in (job.players, job.squads, job.versions):
        assert set(table.read().select("league_id", "doc_id").collect()) == {
            (None, 4),
            (1, 2),
            (2, 3),
        }
    assert job.players.read().count() == job.versions.read().count() == 3
