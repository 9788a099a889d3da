"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams of the whole
text. Families are classified one-vs-rest. Languages within a family are classified one-vs-one, so
each SVM learns only what separates its pair, and the language with the most votes is chosen. Each
SVM is an independent binary problem with its own examples, so Spark trains them in parallel.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, isnotnull, when, xxhash64

from touchline.llm.arrays import to_list_array, split_batches
from touchline.llm.columns import sanitize_text, with_derived_columns
from touchline.llm.staging import scratch
from touchline.operators.skew import top_n_per_group, repartition_for_parallelism
from touchline.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_MAX_LANGUAGES = 1000
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages grouped by family, and one row of ``weights`` per :func:`_build_binary_problems` entry."""

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and confidence score for one text."""
        if text is None or not self.families:
            return UNDETERMINED, 0.0
        features, values = _ngram_features(text)
        family_idx, top_margins = 0, []
        if len(self.families) > 1:
            margins = self.weights[: len(self.families)].take(features, axis=1) @ values
            family_idx = int(margins.argmax())
            top_margins.append(margins[family_idx])
        languages, best_idx = self.families[family_idx], 0
        if len(languages) > 1:
            offset = len(self.families) + sum(
                len(family) * (len(family) - 1) // 2
                for family in self.families[:family_idx]
            )
            pos_idx, neg_idx = zip(*combinations(range(len(languages)), 2))
            pair_margins = np.zeros((len(languages), len(languages)))
            pair_margins[pos_idx, neg_idx] = (
                self.weights[offset : offset + len(pos_idx)].take(features, axis=1)
                @ values
            )
            pair_margins = pair_margins - pair_margins.T
            best_idx = np.lexsort(
                (-pair_margins.sum(axis=1), -(pair_margins > 0).sum(axis=1))
            )[0]
            top_margins.append(np.delete(pair_margins[best_idx], best_idx).min())
        return languages[best_idx], float(
            np.prod((1 + np.tanh(np.array(top_margins, float))) / 2)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 that increases with the decision margins.

    The prediction depends only on the text. Null texts and texts without letters get ``und`` with
    a score of 0, as do all texts if the model has no languages. Ties are broken by the larger sum
    of margins, then by language name.
    """

    @arrow_udf("struct<language:string,score:double>")
    def predict_languages(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*(model.predict(text.as_py()) for text in texts))
        return pa.StructArray.from_arrays(
            [pa.array(languages), pa.array(scores)], ["language", "score"]
        )

    def build_output_columns(prediction: Column) -> dict[str, Column]:
        return {"lang_pred": prediction["language"], "score": prediction["score"]}

    text = sanitize_text(text_column)
    return with_derived_columns(
        docs,
        predict_languages(when(text.rlike(_LETTER_PATTERN), text)),
        build_output_columns,
    )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    *,
    max_per_language: int = 1000,
    max_examples: int = 20_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and a text with at least one letter.

    The classifiers are trained on at most ``max_per_language`` texts per language and
    ``max_examples`` in total, sampled by hash. Texts are deduplicated so that duplicates cannot
    dominate the sample. Raises ``ValueError`` for over 1,000 languages, which indicates the wrong column.
    """
    df = docs.select(
        col(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    )
    df = df.where(
        isnotnull("language") & col("text").rlike(_LETTER_PATTERN)
    ).withColumn("lot", xxhash64("text"))
    with scratch(docs.sparkSession) as materialize:
        hashes_df = materialize(df.select("language", "lot").distinct())
        languages = sorted(
            name
            for (name,) in hashes_df.select("language")
            .distinct()
            .take(_MAX_LANGUAGES + 1)
        )
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"{language_column} has more than {_MAX_LANGUAGES} values")
        family_groups = _group_by_family(languages, families)
        problems = _build_binary_problems(family_groups)
        weights = np.zeros((len(problems), 1 << _FEATURE_BITS), np.float32)
        if len(languages) > 1:
            quota = min(max_per_language, max(1, max_examples // len(languages)))
            sample_keys_df = broadcast(
                top_n_per_group(hashes_df, ["language"], ["lot"], quota, "place").drop(
                    "place"
                )
            )
            sample_df = df.join(sample_keys_df, ["language", "lot"]).distinct()
            for problem_id, weight_bytes in _train_classifiers(
                sample_df, problems
            ).collect():
                weights[problem_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(family_groups, weights)


def fit_support_vector_machine(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    width: int,
    cost: float = 0.5,
    epochs: int = 6,
) -> np.ndarray:
    """Return the weights that minimise the hinge loss on (features, values) examples labelled 1 or -1.

    Uses dual coordinate descent (Hsieh et al., 2008); ``cost`` bounds each example's dual coefficient.
    """
    weights = np.zeros(width, np.float32)
    alphas = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            features, values = examples[i]
            violation = 1 - labels[i] * (weights.take(features) @ values)
            delta = (
                min(max(alphas[i] + violation / (values @ values), 0), cost) - alphas[i]
            )
            if delta:
                alphas[i] += delta
                weights[features] += np.float32(delta * labels[i]) * values
    return weights


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    """Group language tags such as ``pt`` or ``pt-BR`` by family, falling back to the primary subtag."""
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    groups = {}
    for language in languages:
        family = family_by_code.get(language) or family_by_code.get(
            language.partition("-")[0].lower()
        )
        groups.setdefault(family or (language,), []).append(language)
    return tuple(map(tuple, groups.values()))


def _build_binary_problems(families: Sequence[Sequence[str]]) -> list[dict[str, int]]:
    """Return a language-to-label mapping per problem: one-vs-rest for each family, then one-vs-one within each."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        {language: 1 if language in family else -1 for language in languages}
        for family in families
    ]
    return one_vs_rest + [
        {pos: 1, neg: -1} for family in families for pos, neg in combinations(family, 2)
    ]


def _train_classifiers(
    sample_df: DataFrame, problems: Sequence[Mapping[str, int]]
) -> DataFrame:
    """Train an SVM per binary problem, returning one row each with the problem index and serialised weights."""

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            texts = batch["text"].to_pylist()
            excerpts = [
                _sample_excerpt(text, text_hash)
                for text, text_hash in zip(texts, batch["lot"].to_pylist())
            ]
            for variant, variant_texts in enumerate((texts, excerpts)):
                features, values = zip(*map(_ngram_features, variant_texts))
                sizes = np.array(list(map(len, values)))
                feature_batch = batch.drop_columns(["text"]).append_column(
                    "variant", pa.array([variant] * len(batch))
                )
                feature_batch = feature_batch.append_column(
                    "features", to_list_array(np.concatenate(features), sizes)
                )
                yield feature_batch.append_column(
                    "values", to_list_array(np.concatenate(values), sizes)
                )

    def fit_classifier(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("lot", "language", "variant")]
        )
        sparse_rows = zip(group["features"], group["values"])
        examples = [
            (features.values.to_numpy(), values.values.to_numpy())
            for features, values in sparse_rows
        ]
        weights = fit_support_vector_machine(
            examples, group["side"].to_numpy(), 1 << _FEATURE_BITS
        )
        return pa.table(
            {"contest": group["contest"][:1], "weights": [weights.tobytes()]}
        )

    label_rows = [
        (problem_id, *entry)
        for problem_id, labels in enumerate(problems)
        for entry in labels.items()
    ]
    labels_df = sample_df.sparkSession.createDataFrame(
        pa.table(list(zip(*label_rows)), ["contest", "language", "side"])
    )
    schema = "language string, lot long, variant long, features array<short>, values array<float>"
    train_df = sample_df.mapInArrow(featurise_batches, schema).join(
        broadcast(labels_df), "language"
    )
    return (
        repartition_for_parallelism(train_df, ["contest"])
        .groupBy("contest")
        .applyInArrow(fit_classifier, "contest long, weights binary")
    )


def _sample_excerpt(text: str, text_hash: int) -> str:
    """Sample a few consecutive words by hash, to augment the training data with short texts."""
    words = text.split()
    start = text_hash % max(1, len(words))
    return " ".join(words[start : start + 1 + (text_hash >> 32) % 6])


def _ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed character n-grams and the square roots of their relative frequencies."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(ngram_hashes >> 32 - _FEATURE_BITS, minlength=len(counts))
    features = np.flatnonzero(counts > 0)
    frequencies = counts[features]
    return features.astype(np.int16), np.sqrt(
        frequencies / frequencies.sum(), dtype=np.float32
    )
