"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the source directory. Every stage
except the last preserves its input columns, regardless of their names. All stages handle nulls and
empty input; null text is treated as an empty string.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from touchline.llm.credentials import find_credentials, redact_findings
from touchline.llm.minhash import drop_near_duplicates
from touchline.llm.mixing import mix_sources
from touchline.llm.packing import build_packed_sequences
from touchline.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from touchline.llm.queries import QUALITY_METADATA_COLUMNS, read_table
from touchline.llm.staging import scratch, stored
from touchline.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the source's labelled documents. Keep all rows if there are none."""
    training_docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = fit_quality_model(
        training_docs, labels, metadata_columns=QUALITY_METADATA_COLUMNS
    )
    return (
        docs.where(model.score(docs) >= QUALITY_THRESHOLD) if model.examples else docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update ``n_chars``. Rows without findings are unchanged."""
    scanned = find_credentials(
        docs.select(struct("*").alias("row")), text_column="row.text"
    )
    redacted = scanned.withColumn(
        "clean", redact_findings(col("row.text"), col("findings"))
    )
    redacted_row = (
        col("row")
        .withField("text", col("clean"))
        .withField("n_chars", length("clean").cast("long"))
    )
    row = when(size("findings") > 0, redacted_row).otherwise(col("row"))
    return redacted.select(inline(array(row)))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample rows to source weights that cycle through 5, 2 and 1. Copies keep their ids."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ids and texts. Every copy of a non-blank document is packed."""
    return build_packed_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    run_pipeline(
        SparkSession.getActiveSession() or build_session(), args.source
    ).write.parquet(args.target)


if __name__ == "__main__":
    main()
