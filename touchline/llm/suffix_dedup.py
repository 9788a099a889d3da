"""Deduplication of long byte substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes that can start a repeat are partitioned into buckets by anchor, so two suffixes with a long
common prefix always share a bucket. The first stage sorts each shard of a bucket independently and
emits only its BWT. The second merges each bucket's BWTs and finds repeats from the longest common
prefix (LCP) of adjacent suffixes in the merged order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, make_valid_utf8, pmod

from touchline.llm import spans
from touchline.llm.anchors import (
    MATCHES_SCHEMA,
    RepeatSearchConfig,
    build_matches_table,
    with_repeated_spans,
)
from touchline.llm.arrays import byte_view, to_list_array, sizes_to_offsets
from touchline.llm.burrows_wheeler import TERMINATOR, BwtShards, transform
from touchline.llm.columns import sanitize_text
from touchline.operators.skew import repartition_for_parallelism
from touchline.session import register_module_by_value

register_module_by_value(__name__)

_SHARDS_PER_BUCKET = 8
# Target shard size, small enough to sort within the CPU cache.
_SHARD_BYTES = 80_000
_TRANSFORMS_SCHEMA = "bucket long, transform binary, strings array<struct<anchor:long,segment:long,copies:long,length:long>>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    crowd_limit: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross
    document boundaries. Adds ``removed_spans`` (the merged spans of removed bytes), ``kept_bytes`` (the
    remaining bytes) and ``kept_text`` (those bytes as text, with U+FFFD for partially removed characters).

    Each row is a separate document, so duplicate rows remove each other, and null or duplicate ids
    have no effect. Nothing is removed from null, empty or short texts. ``crowd_limit`` caps the number
    of distinct segments per anchor in one bucket; it does not affect the result.
    """

    def find_matches(segments: DataFrame, _ngram_size: int) -> DataFrame:
        full_span = array(spans.span(lit(0), length("body"))).alias("spans")
        duplicates_df = segments.where(col("copies") > 1).select(
            "anchor", "segment", full_span
        )
        return _find_repeated_intervals(
            _build_shard_transforms(segments), min_bytes
        ).unionByName(duplicates_df)

    def build_output_columns(removed_spans: Column) -> dict[str, Column]:
        deduped_text = spans.replace_spans(sanitize_text(text_column), removed_spans)
        return {
            "removed_spans": removed_spans,
            "kept_bytes": deduped_text.cast("binary"),
            "kept_text": make_valid_utf8(deduped_text),
        }

    config = RepeatSearchConfig(
        window=min_bytes,
        gram=1 << max(0, min_bytes.bit_length() - 2),
        by_words=False,
        keep_first=False,
        match=find_matches,
        bucket_segments=max(
            1, _SHARDS_PER_BUCKET * _SHARD_BYTES // (min_bytes * 4 // 3 + 1)
        ),
        crowd_limit=crowd_limit,
    )
    return with_repeated_spans(
        docs, config, id_column, text_column, build_output_columns
    )


def _build_shard_transforms(segments: DataFrame) -> DataFrame:
    """Return one row per shard with its BWT and the metadata of its strings, in terminator order.

    A segment with multiple copies is already known to be a full duplicate, so it is only needed for
    matching against single-copy segments with the same anchor.
    """

    def build_bwt(shard: pa.Table) -> pa.Table:
        body_bytes, offsets = byte_view(shard["body"])
        # Byte 255 never occurs in UTF-8, so adding one frees 0 for the terminator.
        bwt, order = transform(np.insert(body_bytes + 1, offsets[1:], TERMINATOR))
        metadata = shard.select(["anchor", "segment", "copies"]).append_column(
            "length", pa.array(np.diff(offsets))
        )
        metadata_list = to_list_array(
            metadata.take(order).to_struct_array().combine_chunks(), [len(order)]
        )
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "transform": [bwt.tobytes()],
                "strings": metadata_list,
            }
        )

    shard_id = pmod("segment", lit(_SHARDS_PER_BUCKET)).alias("shard")
    sharded_df = repartition_for_parallelism(
        segments.select("bucket", shard_id, "anchor", "segment", "copies", "body"),
        ["bucket"],
    )
    has_unique_segment = (
        F.min("copies").over(Window.partitionBy("bucket", "anchor")) == 1
    )
    candidates_df = sharded_df.withColumn("is_needed", has_unique_segment).where(
        "is_needed"
    )
    return candidates_df.groupBy("bucket", "shard").applyInArrow(
        build_bwt, _TRANSFORMS_SCHEMA
    )


def _find_repeated_intervals(transforms: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each bucket's BWTs and return the repeated intervals of each segment."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bwt_bytes, shard_offsets = byte_view(bucket["transform"])
        shards = BwtShards(np.split(bwt_bytes, shard_offsets[1:-1]))
        metadata = pa.Table.from_struct_array(
            bucket["strings"].combine_chunks().flatten()
        )
        lengths = metadata["length"].to_numpy()
        offsets = sizes_to_offsets(lengths + 1)
        interleave, lcp = shards.merge(min_bytes)
        matches_previous = lcp == min_bytes
        is_repeat_start = np.zeros(offsets[-1], bool)
        is_repeat_start[
            shards.positions(offsets[1:] - 1)[
                interleave[matches_previous | np.roll(matches_previous, -1)]
            ]
        ] = True
        is_repeat_start &= np.repeat(metadata["copies"].to_numpy() == 1, lengths + 1)
        return build_matches_table(
            metadata, offsets, np.flatnonzero(is_repeat_start), min_bytes
        )

    return (
        repartition_for_parallelism(transforms, ["bucket"])
        .groupBy("bucket")
        .applyInArrow(merge_bucket, MATCHES_SCHEMA)
    )
