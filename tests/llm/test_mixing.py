import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan, to_sorted_tuples
from touchline.llm.mixing import MixtureConfig, mix_sources, with_copy_counts
from touchline.llm.queries import source_mix
from touchline.operators.skew import MAX_GROUP_ROWS_SETTING


def create_source_documents_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_caps_source_at_three_epochs_and_redistributes_excess(spark):
    docs = create_source_documents_df(
        spark, [(1, "w " * 10, "B"), (2, "w " * 100, "a"), (3, "w " * 220, None)]
    )
    copy_counts = with_copy_counts(docs)
    assert to_sorted_tuples(copy_counts, "doc_id", "source_size", "target") == [
        (1, 10, 30.0),
        (2, 100, 200.0),
        (3, 220, 100.0),
    ]
    assert to_sorted_tuples(copy_counts.where("doc_id < 3"), "doc_id", "copies") == [
        (1, 3),
        (2, 2),
    ]


@pytest.mark.parametrize("max_group_rows", [200_000, 5])
def test_targets_match_iterative_redistribution_for_edge_cases_and_many_sources(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_SETTING: max_group_rows})
    rows = [
        (doc_id, text, ("😀", "￿", None)[i % 3])
        for i, (doc_id, text) in enumerate(edge_case_documents())
    ]
    rows += [(n, "w " * n**2, f"s{n}") for n in range(40)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    copy_counts = with_copy_counts(create_source_documents_df(spark, rows))
    actual = to_sorted_tuples(copy_counts, "source", "target", "copies")
    assert {source: target for source, target, _ in actual} == pytest.approx(
        expected_targets(sizes)
    )
    assert (
        len(actual) == len(rows)
        and ("s0", 0.0, 0) in actual
        and max(copies for *_, copies in actual) == 3
    )
    assert_extra_columns_preserved(copy_counts, "size", "copies")


def test_sampling_matches_target_rates_regardless_of_partitioning(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"),
        lit("two words").alias("text"),
        (col("id") % 3).cast("string").alias("source"),
    )
    sampled = to_sorted_tuples(mix_sources(docs).groupBy("source", "doc_id").count())
    for source, rate in {"0": 15 / 8, "1": 6 / 8, "2": 3 / 8}.items():
        copies = [count for name, _, count in sampled if name == source]
        assert sum(copies) / 10_000 == pytest.approx(rate, abs=0.02)
        assert max(copies) == math.ceil(rate)
    assert (
        to_sorted_tuples(
            mix_sources(docs.repartition(7)).groupBy("source", "doc_id").count()
        )
        == sampled
    )


def test_explicit_weights_exclude_unlisted_sources_and_preserve_row_values(spark):
    docs = create_source_documents_df(
        spark, [(1, "a b", "books"), (2, "c d", "web"), (3, "e f", None)]
    )
    mixed = mix_sources(docs, MixtureConfig({"books": 2, None: 1}))
    assert mixed.columns == docs.columns
    assert to_sorted_tuples(mixed, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (3, "e f"),
    ]
    assert_extra_columns_preserved(mixed)


def test_report_uses_no_python_udfs_and_roughly_preserves_word_count(spark, sample):
    report = source_mix(spark, sample)
    total_words, sampled_words = report.agg(F.sum("size"), F.sum("taken")).first()
    assert sampled_words == pytest.approx(total_words, rel=0.1)
    assert "Python" not in physical_plan(report) and "Arrow" not in physical_plan(
        report
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_source_documents_df(spark, [])).isEmpty()
