"""Score document quality with a factorisation machine over word, structure and metadata features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from touchline.llm.arrays import (
    Words,
    byte_view,
    run_start_mask,
    to_list_array,
    hash64,
    split_batches,
)
from touchline.llm.columns import sanitize_text, with_derived_columns
from touchline.llm.factorisation import FactorisationMachine, SparseRows
from touchline.session import register_module_by_value

register_module_by_value(__name__)

QUALITY_THRESHOLD = 0.7

# ASCII character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_NUM_WORD_STATISTICS = 6
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + _NUM_WORD_STATISTICS
_NUM_KNOTS = 9
_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10
_BYTES_PER_BATCH = 1 << 19

# Feature index layout: hashed words, the bias, each statistic and its knots, then each metadata column's buckets.
_BIAS_INDEX = _WORD_BUCKETS
_METADATA_OFFSET = _BIAS_INDEX + 1 + _NUM_STATISTICS * (1 + _NUM_KNOTS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the names of its input columns. About half a megabyte in size."""

    machine: FactorisationMachine
    examples: int
    text_column: str
    metadata_columns: tuple[str, ...]

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row of ``docs`` is high quality, given its full text and metadata.

        A null text is scored as an empty string, and null metadata is treated as its own category.
        A model fitted on no examples scores every row 0.5.
        """
        classifier = self.machine

        @arrow_udf("double")
        def quality_scores(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts, "metadata": metadata})
            chunks = split_batches([batch], "text", _BYTES_PER_BATCH)
            return pa.array(
                np.concatenate(
                    [
                        classifier.probabilities(_extract_features(chunk))
                        for chunk in chunks
                    ]
                )
            )

        return quality_scores(
            sanitize_text(self.text_column),
            _metadata_feature_indices(docs, self.metadata_columns),
        )

    def classify(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Add the :meth:`score`, and ``predicted``: 1 if the score is at least ``threshold``, else 0."""
        return with_derived_columns(
            docs,
            self.score(docs),
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata_columns: Sequence[str] = (),
    max_examples: int = 16_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the labelled documents, where 1 is high quality and 0 is low quality.

    At most ``max_examples`` documents are sampled by a hash of the id, and only their features are
    collected to the driver. Null ids and labels are ignored. Rows are deduplicated to one example
    per id, with the mean of its labels. Numeric metadata is bucketed by order of magnitude, and
    other metadata is treated as categorical.
    """
    valid_labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    ).dropna()
    inputs_df = docs.select(
        col(id_column).alias("id"),
        sanitize_text(text_column).alias("text"),
        _metadata_feature_indices(docs, metadata_columns).alias("metadata"),
    )
    labelled_df = (
        valid_labels_df.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(inputs_df.select("id").distinct(), "id")
    )
    sampled_labels_df = broadcast(
        labelled_df.orderBy(xxhash64("id"), "id").limit(max_examples)
    )

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            sparse_rows = _extract_features(batch)
            list_arrays = [
                to_list_array(array, sparse_rows.sizes)
                for array in (sparse_rows.features, sparse_rows.values)
            ]
            example = pa.StructArray.from_arrays(list_arrays, ["features", "values"])
            yield batch.select(["id", "label"]).append_column("example", example)

    schema = f"id {dict(inputs_df.dtypes)['id']}, label double, example struct<features:array<int>,values:array<float>>"
    features_df = inputs_df.join(sampled_labels_df, "id").mapInArrow(
        featurise_batches, schema
    )
    sample = (
        features_df.groupBy("id", "label")
        .agg(F.min("example").alias("example"))
        .toArrow()
    )
    order = pc.sort_indices(sample["id"]).to_numpy()
    examples = [
        (row["features"].values.to_numpy(), row["values"].values.to_numpy())
        for row in sample["example"]
    ]
    num_features = _METADATA_OFFSET + _METADATA_BUCKETS * len(metadata_columns)
    classifier = FactorisationMachine.fit(
        [examples[i] for i in order], sample["label"].to_numpy()[order], num_features
    )
    return QualityModel(classifier, len(examples), text_column, tuple(metadata_columns))


def _metadata_feature_indices(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with one hashed feature index per metadata column."""
    indices = []
    for i, field in enumerate(docs.select(*columns).schema):
        value = col(columns[i])
        if isinstance(field.dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        indices.append(
            _METADATA_OFFSET
            + i * _METADATA_BUCKETS
            + pmod(F.hash(value), lit(_METADATA_BUCKETS))
        )
    return F.array(*indices).cast("array<int>")


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse features. Words are L2-normalised; each statistic is used raw and interpolated between two knots."""
    num_docs = len(batch)
    words = Words.of(pc.ascii_lower(batch["text"]))
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    doc_indices = np.repeat(np.arange(num_docs), word_counts)
    rows, buckets, frequencies = _count_hashes_per_document(
        doc_indices, hashes % _WORD_BUCKETS
    )
    statistics = _compute_text_statistics(batch["text"], hashes, doc_indices)
    stat_idx = _BIAS_INDEX + 1 + (1 + _NUM_KNOTS) * np.arange(_NUM_STATISTICS)
    knot = np.minimum(statistics * (_NUM_KNOTS - 1), _NUM_KNOTS - 2).astype(np.int64)
    fraction = statistics * (_NUM_KNOTS - 1) - knot
    metadata = batch["metadata"].flatten().to_numpy().reshape(num_docs, -1)
    extra_indices = np.hstack(
        [
            np.tile([_BIAS_INDEX, *stat_idx], (num_docs, 1)),
            stat_idx + 1 + knot,
            stat_idx + 2 + knot,
            metadata,
        ]
    )
    extra_values = np.hstack(
        [
            np.ones((num_docs, 1)),
            statistics,
            1 - fraction,
            fraction,
            np.ones(metadata.shape),
        ]
    )
    sizes = np.bincount(rows, minlength=num_docs)
    insert_positions = np.repeat(np.cumsum(sizes), extra_indices.shape[1])
    return SparseRows(
        np.insert(buckets, insert_positions, extra_indices.ravel()).astype(np.int32),
        np.insert(
            np.sqrt(frequencies / word_counts[rows]),
            insert_positions,
            extra_values.ravel(),
        ).astype(np.float32),
        sizes + extra_indices.shape[1],
    )


def _compute_text_statistics(
    texts: pa.Array, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Compute character, repetition and length statistics for each text, scaled to [0, 1]."""
    data, offsets = byte_view(texts)
    class_masks = np.array(
        [np.isin(np.arange(256), list(chars)) for chars in _CHARACTER_CLASSES], float
    ).T
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_counts = np.diff(offsets)
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    rows, _, frequencies = _count_hashes_per_document(doc_indices, hashes)
    max_repeats = np.zeros(len(texts))
    np.maximum.at(max_repeats, rows, frequencies - 1.0)
    bigram_ends = np.flatnonzero(~run_start_mask(doc_indices))
    bigram_rows, _, bigram_counts = _count_hashes_per_document(
        doc_indices[bigram_ends], hash64(hashes[bigram_ends - 1]) + hashes[bigram_ends]
    )
    repeat_counts = [
        np.bincount(rows, frequencies - 1, len(texts)),
        np.bincount(bigram_rows, bigram_counts - 1, len(texts)),
        np.bincount(
            doc_indices[bigram_ends],
            hashes[bigram_ends] == hashes[bigram_ends - 1],
            len(texts),
        ),
        max_repeats,
    ]
    character_ratios = histograms @ class_masks / np.maximum(byte_counts, 1)[:, None]
    repeat_ratios = np.column_stack(repeat_counts) / np.maximum(word_counts, 1)[:, None]
    log_lengths = np.column_stack(
        [
            np.log1p(word_counts) / 12,
            np.log1p(byte_counts / np.maximum(word_counts, 1)) / 4,
        ]
    )
    return np.hstack(
        [np.sqrt(character_ratios), np.sqrt(repeat_ratios), np.minimum(log_lengths, 1)]
    )


def _count_hashes_per_document(
    doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document index, low 32 hash bits) pairs in ascending order, with their counts."""
    pairs, frequencies = np.unique(
        doc_indices << 32 | hashes.astype(np.uint32), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, frequencies
