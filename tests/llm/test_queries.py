import duckdb
import pytest

from tests.llm.corpora import sort_rows
from tests.support.compare import to_sorted_tuples
from touchline.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_bytes, queries_sql.REPEATED_BYTES),
        (queries.similar_embeddings, queries_sql.SIMILAR_EMBEDDINGS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = sort_rows(cursor.fetchall())
    report = query(spark, sample)
    assert report.columns == columns
    assert to_sorted_tuples(report) == expected
