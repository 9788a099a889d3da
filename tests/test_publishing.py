"""Test publishing to an in-process database."""

import json
import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.support.compare import to_sorted_tuples, values
from tests.support.rows import (
    at,
    document,
    kickoff_at,
    match,
    player,
    snapshot_body,
    team,
    write_source,
)
from touchline.sources.database import Database, TableNames


@pytest.fixture
def database(spark):
    with Database.of_session(spark) as temp_db:
        yield temp_db


def table_names(database):
    catalog_sql = "SELECT s.schemaname, t.tablename FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid"
    tables = to_sorted_tuples(
        database.query(f"{catalog_sql} WHERE t.tabletype = 'T'", ["schema", "name"])
    )
    return [f"{schema}.{name}".lower() for schema, name in tables]


def raise_interrupted(*_):
    raise InterruptedError


def test_infinities_and_blank_strings_round_trip(spark, database):
    rows = [
        (1, math.inf, ""),
        (2, -math.inf, " "),
        (3, math.nan, None),
        (4, None, "a"),
        (5, 5e-324, "A"),
    ]
    database.replace_table(
        "rates", spark.createDataFrame(rows, "id long, rate double, news string")
    )
    assert str(to_sorted_tuples(database.read_table("rates"))) == str(rows)


def test_table_is_reloaded_when_a_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save
    save_calls = []

    def save_twice_on_first_call(writer):
        save_calls.append(original_save(writer))
        if len(save_calls) == 1:
            original_save(writer.mode("append"))
            writer.mode("overwrite")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    database.replace_table("numbers", spark.range(3))
    assert values(database.read_table("numbers"), "id") == [0, 1, 2]


def test_failed_load_preserves_existing_table_and_leaves_no_staging_table(
    spark, database, monkeypatch
):
    database.replace_table("reports.numbers", spark.range(3))
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: raise_interrupted(original_save(writer))
    )
    with pytest.raises(InterruptedError):
        database.replace_table("reports.numbers", spark.range(10, 20))
    assert values(database.read_table("reports.numbers"), "id") == [0, 1, 2]
    assert table_names(database) == ["reports.numbers"]


def test_temporary_database_is_dropped_on_context_exit(spark):
    with Database.of_session(spark) as temp_db:
        temp_db.replace_table("numbers", spark.range(3))
    with pytest.raises((Py4JJavaError, PySparkException)):
        Database(
            spark, {"url": temp_db.options["url"].removesuffix(";create=true")}
        ).read_table("numbers")


@pytest.mark.parametrize("names", [{"typo": "c"}, {"a": "B"}, {"a": "c; DROP TABLE b"}])
def test_rejects_unknown_colliding_and_invalid_table_names(names):
    with pytest.raises(ValueError):
        TableNames(names=names).resolve(["a", "b"])
