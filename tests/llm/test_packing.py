import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df, edge_case_documents
from tests.support.compare import to_sorted_tuples
from touchline.llm.packing import (
    DEFAULT_COSTS,
    best_fit_decreasing,
    pack_documents,
    build_packed_sequences,
)
from touchline.llm.queries import packing_plan


def brute_force_best_fit(sizes, costs):
    bins, placements = [], []
    for i, size in enumerate(sizes):
        candidates = [
            (capacity - used, bin_id)
            for bin_id, (capacity, used) in enumerate(bins)
            if capacity - used >= size
        ]
        if not candidates:
            remaining = sum(sizes[i:])
            unit_costs = [
                (cost / min(capacity, remaining), capacity)
                for capacity, cost in costs.items()
                if capacity >= size
            ]
            bins.append([min(unit_costs)[1], 0])
        bin_id = min(candidates)[1] if candidates else len(bins) - 1
        placements.append((bin_id, bins[bin_id][1]))
        bins[bin_id][1] += size
    final_capacities = [
        min((cost, capacity) for capacity, cost in costs.items() if capacity >= used)[1]
        for _, used in bins
    ]
    return [(bin_id, final_capacities[bin_id], offset) for bin_id, offset in placements]


def test_best_fit_opens_cheapest_bin_fills_tightest_and_downsizes_last():
    costs = {4: 6, 8: 8, 16: 20}
    assert best_fit_decreasing([11, 6, 6, 5, 3, 2], costs) == (
        [0, 1, 2, 0, 3, 1],
        [16, 8, 8, 16, 4, 8],
        [0, 0, 0, 11, 0, 6],
    )


@given(
    st.lists(st.integers(1, 30), max_size=40),
    st.dictionaries(st.integers(1, 29), st.integers(1, 50), max_size=4),
)
def test_best_fit_matches_brute_force(sizes, costs):
    sizes = sorted(sizes, reverse=True)
    costs = costs | {30: 35}
    assert list(zip(*best_fit_decreasing(sizes, costs))) == brute_force_best_fit(
        sizes, costs
    )


def test_packs_every_token_once_for_edge_case_and_duplicate_rows(spark):
    rng = random.Random(0)
    rows = (
        [(n, "w " * rng.randrange(1, 3000)) for n in range(600)]
        + [(600, "same row")] * 700
        + edge_case_documents()
    )
    docs = create_documents_df(spark, rows)
    plan = pack_documents(docs, group_pieces=300).toArrow().to_pylist()
    packed_tokens = Counter()
    expected_tokens = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        expected_tokens[doc_id] += len((text or "").encode().split())
    for chunk in plan:
        packed_tokens[chunk["doc_id"]] += chunk["n_tokens"]
        sequences[chunk["sequence_id"], chunk["capacity"]].append(
            (chunk["offset"], chunk["n_tokens"])
        )
    assert packed_tokens == expected_tokens
    assert sequences.pop((None, None)) == [(None, 0)] * 4
    assert len({sequence_id for sequence_id, _ in sequences}) == len(sequences)
    for (_, capacity), chunks in sequences.items():
        offsets, sizes = zip(*sorted(chunks))
        assert list(offsets) == [0, *accumulate(sizes[:-1])]
        assert capacity == min(
            length for length in DEFAULT_COSTS if length >= sum(sizes)
        )
    assert sorted(chunk["copy"] for chunk in plan if chunk["doc_id"] == 600) == list(
        range(700)
    )
    repartitioned_plan = pack_documents(docs.repartition(5), group_pieces=300)
    assert set(to_sorted_tuples(repartitioned_plan)) == {
        tuple(chunk.values()) for chunk in plan
    }


def test_sequences_preserve_exact_text(spark):
    rows = [
        (1, " a b\nc  d e f g\t"),
        (2, "h"),
        (2, "h"),
        (3, None),
        (4, " " * 50),
        (None, "long-word-of-many-bytes"),
    ]
    sequences = build_packed_sequences(create_documents_df(spark, rows), {2: 3, 4: 4})
    assert to_sorted_tuples(
        sequences, "capacity", "n_tokens", "doc_ids", "offsets", "texts"
    ) == [
        (2, 2, [2, None], [0, 1], ["h", "long-word-of-many-bytes"]),
        (4, 4, [1], [0], [" a b\nc  d "]),
        (4, 4, [1, 2], [0, 3], ["e f g\t", "h"]),
    ]


def test_accepts_custom_token_count_column(spark):
    plan = pack_documents(
        create_documents_df(spark, [(7, "a"), (None, "b")]), {5: 1}, size=col("doc_id")
    )
    assert to_sorted_tuples(plan, "doc_id", "start", "n_tokens") == [
        (None, 0, 0),
        (7, 0, 5),
        (7, 5, 2),
    ]


def test_sample_padding_is_below_one_percent(spark, sample):
    sequences = (
        packing_plan(spark, sample)
        .groupBy("sequence_id", "capacity")
        .agg(F.sum("n_tokens").alias("used"))
    )
    assert sequences.agg(F.sum("used") / F.sum("capacity")).first()[0] > 0.99


def test_empty_input_returns_no_rows(spark):
    assert build_packed_sequences(create_documents_df(spark, [])).isEmpty()
