from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm.factorisation import FactorisationMachine, SparseRows
from touchline.llm.quality import fit_quality_model
from touchline.llm.queries import quality_scores, read_table

SPARSE_ROWS = SparseRows(
    np.array([0, 2, 3, 5, 1]), np.array([0.5, 1.0, -2.0, 0.3, 1.0]), np.array([4, 1])
)
LABELS_SCHEMA = "doc_id long, quality int"


def test_sum_of_squares_formula_matches_pairwise_interactions():
    parameters = np.random.default_rng(0).normal(0, 0.5, size=(4, 6))
    terms = list(zip(SPARSE_ROWS.features[:4], SPARSE_ROWS.values))
    logit = sum(parameters[0, feature] * value for feature, value in terms)
    logit += sum(
        parameters[1:, i] @ parameters[1:, j] * x * y
        for (i, x), (j, y) in combinations(terms, 2)
    )
    assert FactorisationMachine(parameters).probabilities(SPARSE_ROWS)[
        0
    ] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.5, size=(4, 6))

    def log_loss(weights):
        positive_score, negative_score = FactorisationMachine(weights).probabilities(
            SPARSE_ROWS
        )
        return -(np.log(positive_score) + np.log(1 - negative_score)) / 2

    steps = 1e-6 * np.eye(24).reshape(-1, 4, 6)
    numerical_gradient = [
        (log_loss(parameters + step) - log_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert FactorisationMachine(parameters).gradient(
        SPARSE_ROWS, np.array([1, 0])
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_learns_word_metadata_interaction(spark):
    rows = [
        (
            n,
            ("apple", "pears")[n % 2],
            ("shop", "farm")[n // 2 % 2],
            int(n % 2 == n // 2 % 2),
        )
        for n in range(400)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, site string, quality int"
    )
    scored = fit_quality_model(docs, docs, metadata_columns=["site"]).classify(
        docs, threshold=0.5
    )
    assert scored.where("predicted <> quality").isEmpty()


def test_per_class_recall_on_held_out_documents(spark, sample):
    held_out = (
        quality_scores(spark, sample)
        .where("held_out")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    recall = dict(
        to_sorted_tuples(
            held_out.groupBy("quality").agg(
                avg((col("predicted") == col("quality")).cast("int"))
            )
        )
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.97


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    # The uppercase texts are synthetic low-quality examples.
    rows = [
        (
            n,
            (
                generate_text(n, 50)
                if n % 3
                else generate_text(n, 50).upper().replace(" ", "!! ")
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (1007, 1),
        (-5, 1),
    ]
    docs = create_documents_df(spark, rows + edge_case_documents())
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = fit_quality_model(docs, labels)
    scored = model.classify(docs)
    actual = to_sorted_tuples(scored, "text", "score")
    assert (
        model.examples == 62
        and fit_quality_model(docs, labels, max_examples=10).examples == 10
    )
    assert len(actual) == len(rows) + len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert (
        len(set(actual)) == len(dict(actual)) and dict(actual)[None] == dict(actual)[""]
    )
    assert all((dict(actual)[text] >= 0.7) == (n % 3 > 0) for n, text in rows)
    assert (
        to_sorted_tuples(
            fit_quality_model(docs.repartition(5), labels).classify(docs),
            "text",
            "score",
        )
        == actual
    )
    assert_extra_columns_preserved(scored, "score")


def test_untrained_model_scores_one_half_and_handles_empty_input(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert to_sorted_tuples(
        model.classify(create_documents_df(spark, [(1, "text")])), "score", "predicted"
    ) == [(0.5, 0)]
    assert model.classify(create_documents_df(spark, [])).isEmpty()
