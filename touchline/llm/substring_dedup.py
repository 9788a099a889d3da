"""Passage-level deduplication using seed-and-extend matching.

Documents are grouped by their winnowed anchors. Each occurrence of an anchor is a seed, which is
extended word by word in both directions. All seeds of an anchor are extended together as equivalence
classes, so the cost scales with the number of seeds rather than seed pairs. A match that reaches
the length threshold is a duplicate, and overlapping duplicates are merged into maximal spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, lit, regexp_extract_all, size, transform

from touchline.llm import spans
from touchline.llm.anchors import (
    MATCHES_SCHEMA,
    RepeatSearchConfig,
    build_matches_table,
    with_repeated_spans,
)
from touchline.llm.arrays import (
    Words,
    run_start_mask,
    expand_runs,
    encode_pairs,
    rolling_hashes,
)
from touchline.llm.columns import WORD_PATTERN, sanitize_text
from touchline.operators.skew import repartition_for_parallelism
from touchline.session import register_module_by_value

register_module_by_value(__name__)

_SEGMENTS_PER_BUCKET = 4096


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    *,
    crowd_limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by id and then by start position, and the first one is kept. Words are
    compared without normalization, and whitespace between them is ignored.
    Adds ``removed_spans`` (the merged spans of removed words) and ``kept_words`` (the remaining words).

    Null ids sort last. Occurrences with the same id and position do not remove each other, so
    duplicate rows each get the result a single row would. Nothing is removed from null, empty or short texts.
    ``crowd_limit`` caps the number of distinct segments per anchor in one task; it does not affect
    the result.
    """

    def find_matches(segments: DataFrame, ngram_size: int) -> DataFrame:
        bucketed_df = repartition_for_parallelism(
            segments.select("bucket", "anchor", "segment", "body", "origin.*"),
            ["bucket"],
        )
        return bucketed_df.groupBy("bucket").applyInArrow(
            lambda bucket: _extend_seeds(bucket, ngram_size, min_words), MATCHES_SCHEMA
        )

    def build_output_columns(removed_spans: Column) -> dict[str, Column]:
        def drop_removed_words(words: Column) -> Column:
            gaps = spans.find_gaps(removed_spans, size(words))
            return flatten(
                transform(
                    gaps,
                    lambda gap: F.slice(
                        words, gap["start"] + 1, gap["end"] - gap["start"]
                    ),
                )
            )

        all_words = regexp_extract_all(sanitize_text(text_column), lit(WORD_PATTERN), 0)
        return {
            "removed_spans": removed_spans,
            "kept_words": spans.bind_once(all_words, drop_removed_words),
        }

    config = RepeatSearchConfig(
        window=min_words,
        gram=max(1, min_words // 4),
        by_words=True,
        keep_first=True,
        match=find_matches,
        bucket_segments=_SEGMENTS_PER_BUCKET,
        crowd_limit=crowd_limit,
    )
    return with_repeated_spans(
        docs, config, id_column, text_column, build_output_columns
    )


def _extend_seeds(segments: pa.Table, ngram_size: int, window_size: int) -> pa.Table:
    """Extend the seeds and return the spans of each segment that match an earlier occurrence."""
    words = Words.of(segments["body"])
    segment_idx, word_idx, corpus_rank = _find_seeds(segments, words, ngram_size)
    codes = words.codes()
    seeds = words.offsets[segment_idx] + word_idx
    max_extension = window_size - ngram_size

    def refine_classes(classes: np.ndarray, offsets: range) -> list[np.ndarray]:
        """Return the seeds' equivalence classes, initially and after comparing the word at each successive offset."""
        classes_by_step = [classes]
        for offset in offsets:
            classes_by_step.append(
                encode_pairs(
                    classes_by_step[-1], codes.take(seeds + offset, mode="clip")
                )
            )
        return classes_by_step

    seed_classes = refine_classes(codes[seeds], range(1, ngram_size))[-1]
    left_classes = refine_classes(seed_classes, range(-1, -max_extension - 1, -1))
    right_classes = refine_classes(seed_classes, range(ngram_size, window_size))
    words_after = words.offsets[segment_idx + 1] - seeds - ngram_size
    is_repeat_start = np.zeros(len(codes), bool)
    for n_left in range(max_extension + 1):
        in_bounds_idx = np.flatnonzero(
            (word_idx >= n_left) & (words_after >= max_extension - n_left)
        )
        window_classes = encode_pairs(
            left_classes[n_left][in_bounds_idx],
            right_classes[max_extension - n_left][in_bounds_idx],
        )
        min_rank = np.full(len(in_bounds_idx), len(seeds))
        np.minimum.at(min_rank, window_classes, corpus_rank[in_bounds_idx])
        is_repeat_start[
            seeds[in_bounds_idx[corpus_rank[in_bounds_idx] > min_rank[window_classes]]]
            - n_left
        ] = True
    return build_matches_table(
        segments, words.offsets, np.flatnonzero(is_repeat_start), window_size
    )


def _find_seeds(
    segments: pa.Table, words: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, in-segment offset and corpus-order rank of each occurrence of a segment's anchor."""
    segment_idx, word_idx = expand_runs(np.diff(words.offsets) - ngram_size + 1)
    ngram_hashes = rolling_hashes(words.hashes(), ngram_size).view(np.int64)
    is_seed = (
        ngram_hashes[words.offsets[segment_idx] + word_idx]
        == segments["anchor"].to_numpy()[segment_idx]
    )
    segment_idx = segment_idx[is_seed]
    word_idx = word_idx[is_seed]
    doc_ids = segments["id"].to_numpy()[segment_idx]
    positions = segments["position"].to_numpy()[segment_idx] + word_idx
    order = np.lexsort((positions, doc_ids))
    return (
        segment_idx[order],
        word_idx[order],
        np.cumsum(run_start_mask(doc_ids[order]) | run_start_mask(positions[order])),
    )
