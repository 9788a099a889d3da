import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    brute_force_component_ids,
    edge_case_documents,
    generate_text,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm.edit_fingerprints import (
    SharedRandomWalks,
    _make_edit_distance_verifier,
    fingerprint_to_hex,
    fingerprint,
    fingerprint_similarity,
    mark_edited_copies,
    within_edit_distance,
)
from touchline.llm.queries import edited_copies, read_table
from touchline.llm.tiles import compare_in_tiles
from touchline.operators.skew import MAX_GROUP_ROWS_SETTING


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, seed):
    """Apply random single-character insertions, substitutions and deletions to simulate typos."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("#", 1), ("", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(deadline=None, max_examples=1000)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 9))
def test_bounded_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("ab \0😀", max_size=20), min_size=2, max_size=6), st.floats(0, 1.5)
)
def test_batched_edit_distance_verifier_matches_reference(texts, max_share):
    expected = [
        edit_distance(texts[0], other) <= max_share * max(len(texts[0]), len(other))
        for other in texts
    ]
    assert (
        _make_edit_distance_verifier(pa.array(texts), None, max_share)(
            0, np.arange(len(texts))
        ).tolist()
        == expected
    )


def test_vectorized_random_walks_match_stepwise_reference():
    walks = SharedRandomWalks(seed=3)
    sequences = [
        walks.symbols(text)
        for text in (
            generate_text(1, 30),
            "",
            "😀",
            generate_text(2, 2000),
            generate_text(1, 30),
        )
    ]
    for symbols, repeats_by_walk in zip(sequences, walks.stays(sequences), strict=True):
        for step, repeats in zip(walks.start_times.tolist(), repeats_by_walk):
            pos, expected = 0, []
            while pos < len(symbols):
                expected.append(symbols[pos])
                pos = pos + int(
                    walks.coins[(step + int(symbols[pos])) % len(walks.coins)]
                )
                step = step + 1
            assert np.repeat(symbols, repeats).tolist() == expected


def test_similarity_decreases_with_edit_distance_and_covers_full_text(spark):
    mutations = {
        "1 none": lambda text, seed: text,
        "2 one edit": lambda text, seed: apply_random_edits(text, 1, seed),
        "3 ten edits": lambda text, seed: apply_random_edits(text, 10, seed),
        "4 last half": lambda text, seed: text[: len(text) // 2]
        + generate_text(-seed, 400)[: len(text) // 2],
        "5 all": lambda text, seed: generate_text(-seed, 400),
    }
    rows = [
        (name, generate_text(n, 400), mutate(generate_text(n, 400), n))
        for name, mutate in mutations.items()
        for n in range(1, 40)
    ]
    pairs = spark.createDataFrame(rows, "change string, before string, after string")
    scored = pairs.withColumn(
        "near", fingerprint_similarity(fingerprint("before"), fingerprint("after"))
    )
    means = scored.groupBy("change").avg("near")
    identical, one_edit, ten_edits, half_replaced, unrelated = (
        mean for _, mean in to_sorted_tuples(means)
    )
    assert (
        identical == 1
        and one_edit > 0.9
        and one_edit > ten_edits > 0.65 > half_replaced > 0.45
        and unrelated < 0.1
    )


def test_edge_case_fingerprints_are_independent_of_batching(spark):
    rows = edge_case_documents()
    batched = dict(
        to_sorted_tuples(
            create_documents_df(spark, rows).select(
                "text", fingerprint_to_hex(fingerprint("text"))
            )
        )
    )
    for _, text in rows:
        assert (
            batched[text]
            == SharedRandomWalks(0)
            .fingerprints([text or ""])
            .astype(">i8")
            .tobytes()
            .hex()
        )
    assert batched[None] == batched[""] == "0" * 256


def test_groups_only_copies_within_edit_limit(spark):
    rows = [(10 * n, generate_text(n, 300)) for n in range(40)]
    rows += [
        (10 * n + 1, apply_random_edits(generate_text(n, 300), 1 + n % 12, n))
        for n in range(40)
    ]
    rows += [(10 * n + 2, generate_text(n, 300) + "#" * 45) for n in range(40)]
    rows += [(10 * n + 3, generate_text(n, 300) + "%" * 120) for n in range(40)]
    marked = mark_edited_copies(
        create_documents_df(spark, rows + edge_case_documents())
    )
    actual = to_sorted_tuples(marked, "doc_id", "component_id")
    duplicates = [
        (doc_id, component) for doc_id, component in actual if doc_id != component
    ]
    assert len(actual) == len(rows) + len(edge_case_documents())
    assert set(duplicates) == {
        (None, 1008),
        *((10 * n + copy, 10 * n) for n in range(40) for copy in (1, 2)),
    }
    assert_extra_columns_preserved(marked, "kept")


def test_edit_limit_scales_with_text_length_up_to_max_share(spark):
    # Synthetic edits: replace every 20th character, drop the first 5%, and append one character more than the limit.
    rows, expected = [], []
    for n, text in enumerate(
        [
            generate_text(0, 5),
            generate_text(1, 80),
            generate_text(2, 300),
            generate_text(3, 5000),
            "ab " * 900,
        ]
    ):
        max_edits = len(text) // 20
        substituted = "".join(
            "#" if pos % 20 == 19 else char for pos, char in enumerate(text)
        )
        rows += enumerate(
            [text, substituted, text[max_edits:], text + "%" * (len(text) // 19 + 1)],
            10 * n,
        )
        expected += enumerate([10 * n, 10 * n, 10 * n, 10 * n + 3], 10 * n)
    assert (
        to_sorted_tuples(
            mark_edited_copies(create_documents_df(spark, rows)),
            "doc_id",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "most_rows", [1_000, 1], ids=["ordinary buckets", "oversized buckets"]
)
def test_copies_colliding_in_multiple_bands_are_compared_in_one_bucket(
    spark, configure, monkeypatch, most_rows
):
    configure({MAX_GROUP_ROWS_SETTING: most_rows})
    member_counts = []

    def record_member_count(materialize, members, *args):
        member_counts.append(members.count())
        return compare_in_tiles(materialize, members, *args)

    monkeypatch.setattr("touchline.llm.banding.compare_in_tiles", record_member_count)
    # Synthetic texts, each paired with a copy that has one extra character.
    rows = [
        (2 * n + copy, generate_text(n, 300) + "#" * copy)
        for n in range(20)
        for copy in (0, 1)
    ]
    actual = to_sorted_tuples(
        mark_edited_copies(create_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(doc_id, doc_id - doc_id % 2) for doc_id, _ in rows]
    assert member_counts == [len(rows)]


def test_max_edits_caps_edit_distance(spark):
    text = generate_text(1, 300)
    marked = mark_edited_copies(
        create_documents_df(spark, [(1, text), (2, text[16:]), (3, text[:-17])]),
        max_edits=16,
    )
    assert to_sorted_tuples(marked, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_report_has_no_false_positives_and_at_least_90_percent_recall(spark, sample):
    ids, texts = zip(
        *to_sorted_tuples(
            read_table(spark, sample, "documents").fillna({"text": ""}),
            "doc_id",
            "text",
        )
    )
    trigrams = [
        Counter(text[pos : pos + 3] for pos in range(len(text) - 2)) for text in texts
    ]

    def is_near_duplicate(left, right):
        max_length = max(len(texts[left]), len(texts[right]))
        if max_length - min(len(texts[left]), len(texts[right])) > max_length // 20:
            return False
        # A single edit affects at most three trigrams.
        if (trigrams[left] - trigrams[right]).total() > 3 * (max_length // 20):
            return False
        return max_length > 0 and within_edit_distance(
            texts[left], texts[right], max_length // 20
        )

    expected = dict(zip(ids, brute_force_component_ids(ids, is_near_duplicate)))
    actual = to_sorted_tuples(edited_copies(spark, sample))
    assert [doc_id for doc_id, _, _ in actual] == list(ids)
    assert all(
        expected[doc_id] == expected[component] for doc_id, component, _ in actual
    )
    assert (
        sum(not kept for _, _, kept in actual)
        >= 0.9 * (len(ids) - len(set(expected.values())))
        > 0
    )


@pytest.mark.parametrize(
    "arguments", [{"bands": 0}, {"max_edits": -1}, {"max_share": -0.1}]
)
def test_rejects_limits_that_prevent_exact_matches(spark, arguments):
    with pytest.raises(ValueError, match="band"):
        mark_edited_copies(create_documents_df(spark, []), **arguments)


def test_empty_input_returns_no_rows(spark):
    assert mark_edited_copies(create_documents_df(spark, [])).isEmpty()
