"""Find all occurrences of repeated windows by grouping on anchors selected by winnowing.

A *window* is a fixed number of consecutive units (bytes or words). Its *anchor* is the minimum hash
of the shorter n-grams it contains, so equal windows have equal anchors (Schleimer, Wilkerson and
Aiken, 2003). Consecutive windows with the same anchor form a *segment*. The search is exact:

1. Shuffle only the anchors first. A segment whose anchor occurs once cannot contain a repeat.
2. Extract the remaining segments from their texts and deduplicate them, keeping a count.
3. Hash-partition them by anchor into buckets of bounded size, and run a matcher on each bucket.
4. If an anchor has too many segments for one bucket, search them recursively as separate texts
   with longer n-grams. At the limit an n-gram is the whole window, so only equal windows share it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm import spans
from touchline.llm.arrays import (
    Words,
    byte_view,
    run_start_mask,
    expand_runs,
    to_list_array,
    split_batches,
    rolling_hashes,
)
from touchline.llm.columns import (
    DeriveColumns,
    id_sort_key,
    row_key,
    sanitize_text,
    with_lookup,
)
from touchline.llm.staging import Materializer, scratch, stored
from touchline.session import register_module_by_value

register_module_by_value(__name__)

MATCHES_SCHEMA = f"anchor long, segment long, spans {spans.SPANS_TYPE}"

_TEXT_KEYS = ["owner", "digest"]
_SEGMENT_KEYS = ["anchor", "segment"]
_SEGMENT_BOUNDS_SCHEMA = "owner long, digest long, anchor long, start int, units int, offset int, length int, sightings int"
_BYTES_PER_BATCH = 1 << 16
# Each recursion divides the difference between the window size and the n-gram size by this factor.
_NARROWING = 8
# Avoid broadcast joins: span lists take about 20x their stored size in memory, so size estimates are misleading.
_SORT_MERGE_HINT = "merge"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings that define a repeat and how to match the segments in a bucket.

    ``match`` takes distinct segments and the n-gram size. The segments have the columns ``bucket``,
    ``anchor``, ``segment`` (a hash of the body), ``body``, ``copies`` and ``origin`` (the id and
    position of the first occurrence). It returns :data:`MATCHES_SCHEMA` rows, with spans in units
    relative to the segment. With ``keep_first``, those spans apply to the first occurrence, and
    later occurrences are marked as repeated in full.
    """

    window: int
    gram: int
    by_words: bool
    keep_first: bool
    match: Callable[[DataFrame, int], DataFrame]
    bucket_segments: int
    crowd_limit: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a gram must have at least one unit and fit into the window"
            )


def with_repeated_spans(
    docs: DataFrame,
    config: RepeatSearchConfig,
    id_column: str,
    text_column: str,
    derive: DeriveColumns,
) -> DataFrame:
    """Add the columns that ``derive`` computes from each document's maximal repeated spans."""
    text = sanitize_text(text_column)
    doc_key = id_sort_key(id_column)
    texts = docs.select(
        doc_key.alias("owner"),
        xxhash64(text).alias("digest"),
        text.cast("binary").alias("body"),
        lit(1).cast("long").alias("copies"),
        _origin_struct(doc_key, lit(0)),
    )
    with scratch(docs.sparkSession) as materialize:
        repeats = _find_repeated_spans(materialize, texts, config, config.gram)
        repeats = stored(
            repeats.select(row_key("owner", col("digest")).alias("key"), "spans")
        )
    join_key = row_key(id_column, xxhash64(text))
    return with_lookup(
        docs,
        join_key,
        repeats.hint(_SORT_MERGE_HINT),
        lambda match: derive(spans.spans_or_empty(match["spans"])),
    )


def build_matches_table(
    segments: pa.Table, offsets: np.ndarray, starts: np.ndarray, window_size: int
) -> pa.Table:
    """Build a matcher's output from the sorted start positions of repeated windows in the concatenated segments."""
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = run_start_mask(row_indices) | (
        np.diff(starts, prepend=0) > window_size
    )
    local_starts = starts - offsets[row_indices]
    span_array = pa.StructArray.from_arrays(
        [
            local_starts[is_span_start],
            local_starts[np.roll(is_span_start, -1)] + window_size,
        ],
        ["start", "end"],
    )
    matched_rows, span_counts = np.unique(
        row_indices[is_span_start], return_counts=True
    )
    return (
        segments.select(_SEGMENT_KEYS)
        .take(matched_rows)
        .append_column("spans", to_list_array(span_array, span_counts))
    )


def _find_repeated_spans(
    materialize: Materializer,
    texts: DataFrame,
    config: RepeatSearchConfig,
    ngram_size: int,
) -> DataFrame:
    """Return ``owner``, ``digest`` and ``spans`` for each text that contains repeats."""
    segments = materialize(
        _find_shared_segments(materialize, texts, config, ngram_size)
    )
    distinct_segments = segments.groupBy(*_SEGMENT_KEYS, "body").agg(
        F.sum("copies").alias("copies"), F.min("origin").alias("origin")
    )
    distinct_segments = materialize(distinct_segments)
    matches = _matches(materialize, distinct_segments, config, ngram_size)
    repeated_spans = col("spans")
    if config.keep_first:
        matches = distinct_segments.select(
            *_SEGMENT_KEYS, col("origin").alias("earliest")
        ).join(matches, _SEGMENT_KEYS, "left")
        full_span = array(spans.span(lit(0), col("units")))
        repeated_spans = when(col("origin") > col("earliest"), full_span).otherwise(
            repeated_spans
        )
    segment_spans = segments.join(materialize(matches), _SEGMENT_KEYS).select(
        *_TEXT_KEYS, "start", explode(repeated_spans).alias("run")
    )
    absolute_span = spans.span(
        col("start") + col("run.start"), col("start") + col("run.end")
    )
    spans_by_text = segment_spans.groupBy(*_TEXT_KEYS).agg(
        collect_set(absolute_span).alias("spans")
    )
    return spans_by_text.withColumn("spans", spans.merge_spans(col("spans")))


def _find_shared_segments(
    materialize: Materializer,
    texts: DataFrame,
    config: RepeatSearchConfig,
    ngram_size: int,
) -> DataFrame:
    """Return every segment whose anchor occurs more than once."""
    window_size = config.window
    by_words = config.by_words

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, "body", _BYTES_PER_BATCH * (4 if by_words else 1)
        ):
            yield _compute_segment_bounds(batch, window_size, ngram_size, by_words)

    segment_bounds = materialize(
        texts.drop("origin").mapInArrow(compute_bounds, _SEGMENT_BOUNDS_SCHEMA)
    )
    anchor_counts = segment_bounds.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    shared_anchors = materialize(
        anchor_counts.where(col("sightings") > 1).select("anchor")
    )
    sorted_bounds = sort_array(
        collect_set(struct("start", "units", "offset", "length", "anchor"))
    )
    bounds_by_text = materialize(
        segment_bounds.join(shared_anchors, "anchor", "left_semi")
        .groupBy(*_TEXT_KEYS)
        .agg(sorted_bounds.alias("cuts"))
    )

    def extract_segments(body: Column) -> Column:
        return transform(
            "cuts",
            lambda bounds: bounds.withField(
                "body", body.substr(bounds["offset"] + 1, bounds["length"])
            ),
        )

    segments = texts.join(bounds_by_text.hint(_SORT_MERGE_HINT), _TEXT_KEYS).select(
        *_TEXT_KEYS,
        "copies",
        "origin",
        inline(spans.bind_once(col("body"), extract_segments)),
    )
    origin = _origin_struct(col("origin.id"), col("origin.position") + col("start"))
    return segments.select(
        *_TEXT_KEYS,
        "start",
        "units",
        "anchor",
        xxhash64("body").alias("segment"),
        "body",
        "copies",
        origin,
    )


def _matches(
    materialize: Materializer,
    distinct_segments: DataFrame,
    config: RepeatSearchConfig,
    ngram_size: int,
) -> DataFrame:
    """Find repeats in distinct segments, recursing with longer n-grams for skewed anchors."""
    num_buckets = max(1, math.ceil(distinct_segments.count() / config.bucket_segments))
    bucketed = distinct_segments.withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(num_buckets))
    )
    if ngram_size == config.window:
        return config.match(bucketed, ngram_size)
    skewed_anchors = materialize(
        distinct_segments.groupBy("anchor")
        .count()
        .where(col("count") > config.crowd_limit)
    )
    if not skewed_anchors.count():
        return config.match(bucketed, ngram_size)
    skewed_segments = materialize(
        distinct_segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).withColumnsRenamed(dict(zip(_SEGMENT_KEYS, _TEXT_KEYS)))
    )
    next_ngram_size = config.window - (config.window - ngram_size) // _NARROWING
    skewed_matches = _find_repeated_spans(
        materialize, skewed_segments, config, next_ngram_size
    ).toDF(*_SEGMENT_KEYS, "spans")
    return config.match(
        bucketed.join(skewed_anchors, "anchor", "left_anti"), ngram_size
    ).unionByName(skewed_matches)


def _origin_struct(doc_id: Column, position: Column) -> Column:
    return struct(doc_id.alias("id"), position.cast("long").alias("position")).alias(
        "origin"
    )


def _compute_segment_bounds(
    texts: pa.RecordBatch, window_size: int, ngram_size: int, by_words: bool
) -> pa.RecordBatch:
    """Compute the segment boundaries for a batch of texts, in both units and bytes."""
    content, byte_offsets = byte_view(texts["body"])
    words = Words.of(texts["body"]) if by_words else None
    units, offsets = (
        (words.hashes(), words.offsets)
        if words
        else (content.astype(np.uint64), byte_offsets)
    )
    anchors, starts, ends, anchor_recurs = _winnow(
        units, offsets, window_size, ngram_size
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    byte_starts, byte_ends = (
        (words.starts[starts], words.ends[ends - 1]) if words else (starts, ends)
    )
    int_columns = {
        "start": starts - offsets[row_indices],
        "units": ends - starts,
        "offset": byte_starts - byte_offsets[row_indices],
        "length": byte_ends - byte_starts,
        "sightings": 1
        + (anchor_recurs | (texts["copies"].to_numpy()[row_indices] > 1)),
    }
    key_columns = {name: texts[name].take(row_indices) for name in _TEXT_KEYS} | {
        "anchor": anchors.view(np.int64)
    }
    return pa.record_batch(
        key_columns
        | {name: values.astype(np.int32) for name, values in int_columns.items()}
    )


def _winnow(
    units: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, start and end, and whether the anchor recurs within it, as in periodic text."""
    ngram_hashes = min_hashes = rolling_hashes(units, ngram_size)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    anchor_changed = run_start_mask(min_hashes)
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(anchor_changed), offsets, offsets - window_size + 1]
        ).clip(0, len(min_hashes))
    )
    text_ends = offsets[np.searchsorted(offsets, boundaries[:-1], side="right")]
    within_text = boundaries[:-1] + window_size <= text_ends
    starts = boundaries[:-1][within_text]
    stops = boundaries[1:][within_text]
    # Periodic text can keep the same anchor indefinitely, so cap each segment at `window_size` windows.
    run_indices, chunk_indices = expand_runs(-(-(stops - starts) // window_size))
    starts = starts[run_indices] + chunk_indices * window_size
    last_starts = np.minimum(starts + window_size, stops[run_indices]) - 1
    recurrences = np.flatnonzero(
        (ngram_hashes[: len(min_hashes)] == min_hashes)[:-1] & ~anchor_changed[1:]
    )
    return (
        min_hashes[starts],
        starts,
        last_starts + window_size,
        np.searchsorted(recurrences, last_starts)
        > np.searchsorted(recurrences, starts),
    )
