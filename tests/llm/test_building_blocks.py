import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpora import brute_force_component_ids
from tests.support.compare import to_sorted_tuples
from touchline.llm import spans
from touchline.llm.arrays import Words
from touchline.llm.columns import id_from_row_key, row_key
from touchline.llm.components import connected_components, local_connected_components
from touchline.llm.staging import scratch, stored


@given(
    st.lists(st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=30), min_size=2, max_size=6)
)
def test_words_split_on_ascii_whitespace_with_consistent_hashes_and_codes(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [text.encode().split() for text in texts[1:]]
    actual = [
        words.content[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in expected for word in text]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    for word_ids in (words.hashes(), words.codes()):
        assert (
            len(set(zip(actual, word_ids, strict=True)))
            == len(set(actual))
            == len(set(word_ids))
        )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(70, n) for n in range(50, 100)]
        + [(200, 200)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    expected = brute_force_component_ids(
        range(201), lambda left, right: (left, right) in edges or (right, left) in edges
    )
    components = connected_components(
        stored, spark.createDataFrame(edges, "ours long, theirs long")
    )
    assert to_sorted_tuples(components) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]
    assert local_connected_components(201, *np.array(edges).T).tolist() == expected


def test_merges_nested_adjacent_and_duplicate_spans(spark):
    df = spark.createDataFrame(
        [([(9, 12), (0, 5), (1, 2), (5, 7), (9, 12)],), ([],)],
        f"spans {spans.SPANS_TYPE}",
    )
    merged = spans.merge_spans(col("spans"))
    assert to_sorted_tuples(
        df.select(merged["start"], merged["end"], spans.total_span_length(merged))
    ) == [([], [], 0), ([0, 9], [7, 12], 10)]


def test_row_keys_sort_by_id_with_nulls_last(spark):
    ids = [-(2**63), -1, 0, 255, 2**62, None]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    keys = df.select(row_key("id", xxhash64("id")).alias("key"))
    assert [
        row_id
        for (row_id,) in keys.orderBy("key")
        .select(id_from_row_key(col("key")))
        .collect()
    ] == ids


def test_scratch_tables_are_deleted_and_stored_tables_persist(spark):
    with scratch(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        stored_df = stored(scratch_df)
        scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists() and stored_df.count() == 3
