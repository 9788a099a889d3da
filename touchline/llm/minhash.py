"""Near-duplicate detection by Jaccard similarity of word shingles, using MinHash LSH and odd sketches.

LSH banding of MinHash signatures generates candidate pairs. Each signature value also flips one bit
of a parity bitmap, the *odd sketch* (Mitzenmacher, Pagh and Pham, 2014). Values shared by two documents
cancel in the XOR of their sketches, so the Hamming distance estimates high similarities accurately from
few bytes. Candidates that pass this filter are verified against their full shingle sets.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from touchline.llm.arrays import (
    Words,
    to_list_array,
    matrix_to_list_array,
    hash64,
    sizes_to_offsets,
    encode_pairs,
    split_batches,
    rolling_hashes,
)
from touchline.llm.banding import (
    SimilarityConfig,
    cluster_near_duplicates,
    with_near_duplicate_groups,
)
from touchline.llm.columns import WORD_PATTERN, row_key, sanitize_text
from touchline.operators.skew import top_n_per_group
from touchline.session import register_module_by_value

register_module_by_value(__name__)

NUM_HASHES = 256
SKETCH_BITS = 1024

# Maximum acceptable probability that a pair exactly at the threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its sketch estimate is this many standard errors below the threshold.
_SAFETY_MARGIN = 6
_SHINGLES_PER_BATCH = 512
_BYTES_PER_BATCH = 1 << 19


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    *,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    ASCII letters are lower-cased. A text shorter than ``shingle_words`` forms a single shingle;
    a null or wordless text has no shingles and matches nothing. Adds ``n_shingles``, ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether that is the row's own id).

    There are no false positives. The false negative rate is at most about 1 in 100,000 at the
    threshold, and far lower above it. Each row is treated as a document: rows that share an id match
    only by text, duplicate rows get the same result, and ``component_id`` is null only if every id
    in the cluster is null. ``block_size`` limits the documents per task and does not affect the clusters.
    """
    config = _build_similarity_config(shingle_words, min_percent, block_size)
    return with_near_duplicate_groups(
        docs, config, id_column, sanitize_text(text_column)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    *,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by :func:`mark_near_duplicates`.

    The row with the lowest id is kept, with ties broken by the lowest hash. Rows without words match
    nothing, so they are deduplicated only by id and text.
    """
    text = sanitize_text(text_column)
    clusters_df = cluster_near_duplicates(
        docs,
        _build_similarity_config(shingle_words, min_percent, block_size),
        id_column,
        text,
    )
    keyed_df = docs.select(
        row_key(id_column, xxhash64(text)).alias("node"),
        text.rlike(WORD_PATTERN).alias("links"),
        struct("*").alias("row"),
    )
    deduplicated_df = top_n_per_group(
        keyed_df, ["node"], [xxhash64(col("row").cast("string"))], 1, "place"
    )
    clustered_df = deduplicated_df.join(
        clusters_df.select("node", "root"), "node", "left"
    )
    return clustered_df.where(~col("links") | (col("node") == col("root"))).select(
        "row.*"
    )


def minhash_signatures(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and MinHash signature. Each value is rehashed with its index."""
    words = Words.of(pc.ascii_lower(texts))
    shingle_sets = _shingle_sets(
        words.hashes(),
        words.offsets,
        width,
        lambda hashes: hash64(rolling_hashes(hashes, width)),
    )
    hash_indices = np.arange(NUM_HASHES, dtype=np.uint64)
    permutations = (hash64(hash_indices) | 1).astype(np.uint32)[:, None]
    min_hashes = np.full((len(shingle_sets), NUM_HASHES), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = permutations * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(row, permuted.min(axis=1), out=row)
    return np.array([len(shingles) for shingles in shingle_sets]), hash64(
        hash_indices << 32 | min_hashes
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build one parity bitmap per MinHash signature, packed into 64-bit words."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(len(signatures), -1)


def estimate_jaccard(hamming_distance: int) -> float:
    """Estimate the Jaccard similarity of two sets from the Hamming distance between their odd sketches."""
    if 2 * hamming_distance >= SKETCH_BITS:
        return 0.0
    return max(
        0.0,
        1
        + SKETCH_BITS
        / (4 * NUM_HASHES)
        * math.log(1 - 2 * hamming_distance / SKETCH_BITS),
    )


def _build_similarity_config(
    shingle_words: int, min_percent: int, block_size: int
) -> SimilarityConfig:
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and a shingle must have a word"
        )
    threshold = min_percent / 100

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            shingle_counts, signatures = minhash_signatures(
                batch["text"], shingle_words
            )
            bands = _band_keys(signatures, threshold)
            columns = {
                "n_shingles": shingle_counts,
                "bands": to_list_array(
                    bands[shingle_counts > 0].ravel(),
                    (shingle_counts > 0) * bands.shape[1],
                ),
                "bitmap": matrix_to_list_array(odd_sketches(signatures)),
            }
            yield pa.record_batch(
                {"key": batch["key"], "node": batch["node"]} | columns
            )

    schema = "key binary, node binary, n_shingles long, bands array<long>, bitmap array<long>"
    min_estimate = threshold - _SAFETY_MARGIN * math.sqrt(
        threshold * (1 - threshold) / NUM_HASHES
    )
    return SimilarityConfig(
        sketch=lambda texts: texts.mapInArrow(sketch_batches, schema),
        max_differing_bits=max(
            distance
            for distance in range(SKETCH_BITS)
            if estimate_jaccard(distance) >= min_estimate
        ),
        exact_test=partial(
            _make_jaccard_verifier, width=shingle_words, min_percent=min_percent
        ),
        block_size=block_size,
        reported=("n_shingles",),
    )


def _band_keys(signatures: np.ndarray, threshold: float) -> np.ndarray:
    """Compute one key per LSH band, using the largest band size that meets the false negative target."""
    band_sizes = range(1, NUM_HASHES + 1)
    band_size = max(
        (
            n
            for n in band_sizes
            if (1 - threshold**n) ** (NUM_HASHES // n) <= _FALSE_NEGATIVE_RATE
        ),
        default=1,
    )
    bands = signatures[:, : NUM_HASHES // band_size * band_size].reshape(
        len(signatures), -1, band_size
    )
    return bands.sum(axis=2).view(np.int64)


def _shingle_sets(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    encode: Callable[[np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Return each text's distinct shingles. ``encode`` maps each ``width``-word window to a value; short texts are zero-padded."""
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    shingles = encode(np.insert(words, np.repeat(offsets[1:], padding), 0))
    shingle_sets = []
    for start, end in pairwise(sizes_to_offsets(word_counts + padding).tolist()):
        ordered = np.sort(shingles[start : max(start, end - width + 1)])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _make_jaccard_verifier(
    texts: pa.Array, width: int, min_percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard check on full shingle sets, which are integer-encoded rather than hashed."""

    def encode_shingles(codes: np.ndarray) -> np.ndarray:
        encoded_width = 1
        while encoded_width < width:
            step = min(encoded_width, width - encoded_width)
            codes = encode_pairs(codes[:-step], codes[step:])
            encoded_width = encoded_width + step
        return codes

    words = Words.of(pc.ascii_lower(texts))
    shingle_sets = _shingle_sets(
        words.codes() + 1, words.offsets, width, encode_shingles
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    query_mask = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)

    def verify_candidates(query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query_mask[shingle_sets[query_idx]] = True
        matches = query_mask[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        query_mask[shingle_sets[query_idx]] = False
        intersection_sizes = np.add.reduceat(
            matches, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= min_percent * (
            sizes[query_idx] + sizes[candidates] - intersection_sizes
        )

    return verify_candidates
