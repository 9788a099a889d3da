"""Reports that run each operator, with its default parameters, on a full table in a source directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels.parquet`` (``doc_id``, ``quality``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
For operators that rewrite text, the report contains digests of the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from touchline.llm import spans
from touchline.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from touchline.llm.edit_fingerprints import mark_edited_copies
from touchline.llm.embedding_dedup import mark_similar_vectors
from touchline.llm.language import fit_language_model, identify_languages
from touchline.llm.minhash import mark_near_duplicates
from touchline.llm.mixing import with_copy_counts
from touchline.llm.packing import pack_documents
from touchline.llm.quality import fit_quality_model
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.suffix_dedup import remove_repeated_bytes

# Language and source describe provenance rather than quality, so they are excluded from the model's features.
QUALITY_METADATA_COLUMNS = ("n_chars",)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from a source directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document statistics after removing all 400-byte substrings that occur more than once."""
    cleaned_df = remove_repeated_bytes(read_table(spark, source, "documents"))
    num_removed = spans.total_span_length(col("removed_spans"))
    return cleaned_df.select(
        "doc_id",
        (length("kept_bytes") + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to a mixture whose source weights cycle through 5, 2 and 1."""
    copy_counts_df = with_copy_counts(read_table(spark, source, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def credential_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's credentials as ``kind:start:end``, with counts and a digest of the strong matches."""
    strong_kinds = [
        pattern.name for pattern in CREDENTIAL_PATTERNS if pattern.is_strong
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return find_credentials(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def edited_copies(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's cluster, allowing edits in up to 5% of the text, and whether it is kept."""
    return mark_edited_copies(read_table(spark, source, "documents")).select(
        "doc_id", "component_id", "kept"
    )


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Report each vector's match count at a cosine similarity of 0.95 or more, its cluster, and whether it is kept."""
    marked_df = mark_similar_vectors(read_table(spark, source, "embeddings"))
    return marked_df.select("vec_id", "n_links", "component_id", "kept")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's cluster at 75% Jaccard similarity of 5-word shingles, and whether it is kept."""
    marked_df = mark_near_duplicates(read_table(spark, source, "documents"))
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality score. Labels for a quarter of the ids are held out for evaluation."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(2, of=4)
    train_labels_df = read_table(spark, source, "labels").where(~is_held_out)
    model = fit_quality_model(
        docs, train_labels_df, metadata_columns=QUALITY_METADATA_COLUMNS
    )
    return model.classify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document statistics after deduplicating 20-word passages, keeping the first occurrence."""
    cleaned_df = remove_repeated_passages(read_table(spark, source, "documents"))
    num_removed = spans.total_span_length(col("removed_spans"))
    return cleaned_df.select(
        "doc_id",
        (size("kept_words") + num_removed).alias("n_words"),
        num_removed.alias("n_removed"),
        sha2(array_join("kept_words", " "), 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's predicted language. A third of the ids are held out for evaluation."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_language_model(docs.where(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packing_plan(spark: SparkSession, source: str) -> DataFrame:
    """Report the placement of each document chunk in training sequences of 512 to 8,192 words."""
    return pack_documents(read_table(spark, source, "documents")).drop("text_hash")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's id hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
