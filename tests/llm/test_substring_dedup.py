import random

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    replace_random_words,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, length):
    tokenized_docs = [
        [word.decode() for word in (text or "").encode().split()] for _, text in rows
    ]
    doc_ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    ngrams_by_doc = [
        [tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)]
        for words in tokenized_docs
    ]
    first_occurrence, results = {}, []
    for rank, ngrams in zip(doc_ranks, ngrams_by_doc):
        for pos, ngram in enumerate(ngrams):
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, (rank, pos)), (rank, pos)
            )
    for (doc_id, _), rank, words, ngrams in zip(
        rows, doc_ranks, tokenized_docs, ngrams_by_doc
    ):
        removed_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if first_occurrence[ngram] < (rank, pos)
            for offset in range(length)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return sort_rows(results)


def test_edge_cases_and_threshold_length_passages_match_brute_force(spark):
    at_threshold = generate_text("exact", 20)
    below_threshold = generate_text("short", 19)
    rows = [
        (2, f"later {at_threshold.replace(' ', ' \n\t')} on"),
        (1, f"first {at_threshold} seen"),
        (3, f"a {below_threshold} b"),
        (4, f"c {below_threshold} d"),
        (5, at_threshold.upper()),
        (6, f"{generate_text('twice', 60)} between {generate_text('twice', 60)}"),
        (7, "la " * 21),
        (2000, replace_random_words(generate_text("long", 900), 25, seed=1)),
        *edge_case_documents(),
    ]
    deduped_df = remove_repeated_passages(create_documents_df(spark, rows))
    actual = to_sorted_tuples(deduped_df, "doc_id", "kept_words")
    assert actual == brute_force_dedup(rows, 20)
    assert (2, ["later", "on"]) in actual and (7, ["la"]) in actual
    assert to_sorted_tuples(deduped_df.where("doc_id = 6"), "removed_spans") == [
        ([{"start": 61, "end": 121}],)
    ]
    assert_extra_columns_preserved(deduped_df, "removed_spans")


@pytest.mark.parametrize(("length", "crowd_limit"), [(1, 4096), (12, 4096), (12, 3)])
def test_two_word_vocabulary_matches_brute_force_regardless_of_anchor_skew(
    spark, length, crowd_limit
):
    rng = random.Random(length)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("ab", k=rng.randrange(70))))
        for _ in range(60)
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), length, crowd_limit=crowd_limit
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "kept_words") == brute_force_dedup(
        rows, length
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
