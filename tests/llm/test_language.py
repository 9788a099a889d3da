import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_documents,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm.language import (
    fit_language_model,
    fit_support_vector_machine,
    identify_languages,
)
from touchline.llm.queries import languages, read_table

# Synthetic languages with real language codes. Languages in the same family share all but one syllable.
SYLLABLES = {
    "es": "la me ri to ña",
    "pt-BR": "la me ri to ção",
    "it": "la me ri to zzi",
    "de": "ver ung sch ein ß",
    "nl": "ver ung sch ein ij",
    "el": "κα λο μη τε ρι",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_sentence(language, seed):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(25)
    )


def test_svm_finds_maximum_margin():
    examples = [
        (np.array([0, 1]), np.array(point, np.float32))
        for point in [(2, 0), (5, 3), (0, 1), (-1, 4)]
    ]
    weights = fit_support_vector_machine(
        examples, np.array([1, 1, -1, -1]), 2, cost=100, epochs=200
    )
    assert weights == pytest.approx([0.8, -1], abs=1e-3)


def test_distinguishes_similar_languages_within_families(spark):
    rows = [
        (generate_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [rows[0]] * 120 + [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_per_language=30
    )
    assert model.families == (("de", "nl"), ("el",), ("es", "it", "pt-BR"))
    assert len(model.weights) == 3 + 1 + 3
    for language in SYLLABLES:
        assert {
            model.predict(generate_sentence(language, -seed))[0]
            for seed in range(1, 20)
        } == {language}

    predictions = identify_languages(
        create_documents_df(spark, [*edge_case_documents(), (1, "12 + 3 = 15 😀")]),
        model,
    )
    actual = to_sorted_tuples(predictions, "text", "lang_pred", "score")
    assert len(actual) == len(edge_case_documents()) + 1
    for text, language, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score < 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert_extra_columns_preserved(predictions, "score")


def test_accuracy_on_held_out_documents(spark, sample):
    held_out = (
        languages(spark, sample)
        .where("held_out")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        >= 0.97
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("hello", "en")], ("en", 1.0))]
)
def test_handles_zero_or_one_training_language_and_empty_input(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert to_sorted_tuples(
        identify_languages(create_documents_df(spark, [(1, "text")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
