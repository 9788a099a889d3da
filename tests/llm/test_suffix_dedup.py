from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    replace_random_words,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm import burrows_wheeler
from touchline.llm.suffix_dedup import remove_repeated_bytes

STRINGS = st.lists(
    st.text("abc", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        span_count = sum(bool(removed) for removed, _ in groupby(removed_mask))
        results.append(
            (doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), span_count)
        )
    return sort_rows(results)


def outcome(deduped_df):
    return to_sorted_tuples(
        deduped_df.select("doc_id", "kept_bytes", size("removed_spans"))
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 35))
def test_merged_bwt_shards_produce_suffix_and_lcp_arrays(shards, depth):
    transforms, strings = [], []
    for shard in shards:
        transform, order = burrows_wheeler.transform(
            np.frombuffer(b"\0".join(shard) + b"\0", np.uint8)
        )
        transforms.append(transform)
        strings += [shard[index] for index in order]
    text = b"\0".join(strings) + b"\0"
    bwt_shards = burrows_wheeler.BwtShards(transforms)
    interleave, lcp = bwt_shards.merge(depth)
    suffix_array = bwt_shards.positions(
        np.flatnonzero(np.frombuffer(text, np.uint8) == 0)
    )[interleave]
    prefixes = [text[start:].partition(b"\0")[0][:depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def test_bwt_matches_known_example():
    transform, _ = burrows_wheeler.transform(np.frombuffer(b"banana\0", np.uint8))
    assert transform.tobytes() == b"annb\0aa"


def test_edge_cases_and_threshold_length_strings_match_brute_force(spark):
    exact_text, short_text, split_text = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in "abc"
    )
    rows = [
        (1, f"<{exact_text[:400]}>"),
        (2, f"[{exact_text[:400]}]"),
        (3, f"<{short_text[:399]}>"),
        (4, f"[{short_text[:399]}]"),
        (5, split_text[:300]),
        (6, split_text[300:600]),
        (7, split_text[:600]),
        (8, "z" * 401),
        (9, "y" * 400),
        (
            10,
            f"{generate_text('twice', 100)} {generate_text('between', 30)} {generate_text('twice', 100)}",
        ),
        (11, replace_random_words(generate_text("long", 900), 9, seed=1)),
        *edge_case_documents(),
    ]
    deduped_df = remove_repeated_bytes(create_documents_df(spark, rows))
    actual = outcome(deduped_df)
    assert actual == brute_force_dedup(rows, 400)
    assert {(1, b"<>", 1), (8, b"", 1), (9, b"y" * 400, 0), (1007, b"", 1)} <= set(
        actual
    )
    assert_extra_columns_preserved(deduped_df, "removed_spans")


@pytest.mark.parametrize("length", [3, 90])
def test_skewed_anchors_do_not_change_results(spark, length):
    passage = generate_text("passage", 40)
    rows = [
        (
            n,
            f"{generate_text(n, n % 17)} {replace_random_words(passage, n % 3, n)} {generate_text(-n, n % 11)}",
        )
        for n in range(1, 70)
    ]
    rows += [(100 + n, "ha" * (40 + n)) for n in range(12)]
    assert outcome(
        remove_repeated_bytes(create_documents_df(spark, rows), length, crowd_limit=3)
    ) == brute_force_dedup(rows, length)


def test_split_multibyte_character_is_replaced_in_kept_text(spark):
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, [(1, "1abcdeé"), (2, "2abcdeè")]), 5
    )
    assert to_sorted_tuples(deduped_df, "kept_bytes", "kept_text") == [
        (b"1\xa9", "1�"),
        (b"2\xa8", "2�"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).isEmpty()
