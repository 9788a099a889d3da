"""Cluster near-duplicates using LSH banding for candidates, a bitmap prefilter and exact verification.

The clusters are the same as if every pair in every bucket were verified, without enumerating all pairs:

1. Deduplicate identical texts into one node, and buckets with identical members into one bucket.
2. Verify each node against the most similar of its buckets' representatives. This connects
   nearly all of a large near-duplicate cluster at linear cost.
3. In buckets that still contain multiple components, prefilter cross-component pairs by bitmap
   and verify those that pass. Both steps run in tiles, and members of a bucket's largest
   component are never compared with each other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import list_array_to_matrix, run_start_mask, split_batches
from touchline.llm.columns import (
    hamming_distance,
    id_from_row_key,
    row_key,
    text_digest,
    with_lookup,
)
from touchline.llm.components import connected_components, local_connected_components
from touchline.llm.staging import Materializer, scratch, stored
from touchline.llm.tiles import compare_in_tiles, find_pairs_in_tile
from touchline.operators.skew import (
    estimate_group_sizes,
    repartition_for_memory,
    join_lookup,
)
from touchline.session import register_module_by_value

register_module_by_value(__name__)

# Takes texts and returns a function that maps a row index and candidate indices to a near-duplicate mask.
PairVerifier = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_EDGES_SCHEMA = "node binary, other binary"
# A text occupies one extra slot in its block for every multiple of this many bytes.
_BYTES_PER_PLACE = 8192
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    ``sketch`` replaces a DataFrame's ``text`` column with ``bands`` (an array of bucket keys, empty
    for texts excluded from matching), ``bitmap`` (an array of longs) and the columns named in
    ``reported``. Pairs whose bitmap Hamming distance exceeds ``max_differing_bits`` are rejected.
    """

    sketch: Callable[[DataFrame], DataFrame]
    max_differing_bits: int
    exact_test: PairVerifier
    block_size: int
    reported: tuple[str, ...] = ()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text: Column
) -> DataFrame:
    """Return one row per distinct ``text``, with its digest as ``key`` and two :func:`row_key` columns.

    ``node`` identifies the first row with that text. ``root`` identifies the first row of its
    cluster, and is null for texts excluded from matching.
    """
    texts = docs.select(
        text_digest(text).alias("key"),
        row_key(id_column, xxhash64(text)).alias("node"),
        text.alias("text"),
    )
    with scratch(docs.sparkSession) as materialize:
        sketch_aggs = (
            first(name).alias(name) for name in ("bands", "bitmap", *config.reported)
        )
        nodes = (
            config.sketch(texts)
            .groupBy("key")
            .agg(F.min("node").alias("node"), *sketch_aggs)
        )
        nodes = materialize(nodes.withColumn("number", monotonically_increasing_id()))
        clustered = nodes.join(
            _find_components(materialize, nodes, texts.drop("key"), config),
            "node",
            "left",
        )
        root = when(size("bands") > 0, coalesce("component", "node"))
        return stored(
            clustered.select("key", "node", root.alias("root"), *config.reported)
        )


def with_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text: Column
) -> DataFrame:
    """Add ``component_id``, the minimum id in each row's near-duplicate cluster, and a ``kept`` flag for that id."""

    def derive_columns(cluster: Column) -> dict[str, Column]:
        component_id = coalesce(
            id_from_row_key(cluster["root"]), col(id_column).cast("long")
        )
        reported_columns = {name: cluster[name] for name in config.reported}
        return reported_columns | {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_column)),
        }

    return with_lookup(
        docs,
        text_digest(text),
        cluster_near_duplicates(docs, config, id_column, text),
        derive_columns,
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node bucket, with the bucket id as ``group`` and its size as ``count``.

    Near-duplicates share most of their bands, so buckets with identical members are merged and their
    sizes summed in ``count``. Band keys are shuffled once, carrying only the node's compact ``number``.
    """
    band_entries = nodes.select(
        "number", explode(array_distinct("bands")).alias("band")
    )
    sizes = estimate_group_sizes(band_entries, ["band"])
    regular, skewed = sizes.split(band_entries)
    # The bucket id is a hash of its members. A collision would only merge two buckets, so no pair is lost.
    bucket_aggs = {"group": bit_xor(xxhash64("number")), "count": count("*")}
    regular = repartition_for_memory(regular, ["band"], sizes.ordinary_rows)
    bucketed = regular.withColumns(
        {
            name: agg.over(Window.partitionBy("band"))
            for name, agg in bucket_aggs.items()
        }
    )
    if skewed is not None:
        bucket_stats = skewed.groupBy("band").agg(
            *(agg.alias(name) for name, agg in bucket_aggs.items())
        )
        bucketed = bucketed.unionByName(join_lookup(skewed, bucket_stats, ["band"]))
    merged = (
        bucketed.where(col("count") > 1)
        .groupBy("number", "group")
        .agg(F.sum("count").alias("count"))
    )
    return merged.join(nodes.select("number", "node"), "number").drop("number")


def _find_components(
    materialize: Materializer,
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    members = materialize(_find_candidate_buckets(nodes))
    # The text that others were copied from appears in the largest buckets, making it the best representative.
    node_weights = members.groupBy("node").agg(F.sum("count").alias("pull"))
    node_features = materialize(
        nodes.select("node", "bitmap").join(node_weights, "node")
    )
    num_slots = 1 + floor(octet_length("text") / _BYTES_PER_PLACE)
    candidates = materialize(
        texts.join(node_features, "node")
        .dropDuplicates(["node"])
        .withColumn("places", num_slots)
    )

    members = members.drop("count")
    components = connected_components(
        materialize, _link_to_representatives(materialize, members, candidates, config)
    )
    labelled = candidates.select("node", "bitmap", "places").join(
        components, "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    prefilter = partial(_prefilter_tile, max_bits=config.max_differing_bits)
    prefiltered = compare_in_tiles(
        materialize,
        members.join(labelled, "node"),
        config.block_size,
        prefilter,
        _EDGES_SCHEMA,
    )
    prefiltered = materialize(prefiltered.toDF("node", "group").distinct())
    if not prefiltered.count():
        return components
    prefiltered = prefiltered.join(labelled, "node").join(
        candidates.select("node", "text"), "node"
    )
    verify = partial(
        _verify_tile, max_bits=config.max_differing_bits, exact_test=config.exact_test
    )
    edges = materialize(
        compare_in_tiles(
            materialize, prefiltered, config.block_size, verify, _EDGES_SCHEMA
        )
    )
    return (
        connected_components(materialize, components.union(edges))
        if edges.count()
        else components
    )


def _link_to_representatives(
    materialize: Materializer,
    members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return at most one verified edge per node, linking it to its nearest bucket representative."""
    node_features = candidates.select("node", "bitmap", "pull")
    exact_test = config.exact_test
    representative = F.min(struct(-col("pull"), "node"))["node"]
    representatives = materialize(
        members.join(node_features, "node")
        .groupBy("group")
        .agg(representative.alias("other"))
    )
    candidate_pairs = (
        members.join(representatives, "group")
        .where(col("node") != col("other"))
        .select("node", "other")
        .distinct()
    )
    other_bitmaps = node_features.select(
        col("node").alias("other"), col("bitmap").alias("other_bitmap")
    )
    distance = hamming_distance(col("bitmap"), col("other_bitmap"))
    scored_pairs = (
        candidate_pairs.join(other_bitmaps, "other")
        .join(node_features, "node")
        .withColumn("distance", distance)
    )
    nearest = F.min(struct("distance", "other"))["other"].alias("other")
    nearest_pairs = materialize(
        scored_pairs.where(col("distance") <= config.max_differing_bits)
        .groupBy("node")
        .agg(nearest)
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            is_near_duplicate = exact_test(
                pa.concat_arrays([batch["text"], batch["other_text"]])
            )
            verified = [
                is_near_duplicate(row, np.array([len(batch) + row]))[0]
                for row in range(len(batch))
            ]
            yield batch.select(["node", "other"]).filter(np.array(verified))

    other_texts = candidates.select(
        col("node").alias("other"), col("text").alias("other_text")
    )
    return (
        nearest_pairs.join(other_texts, "other")
        .join(candidates.select("node", "text"), "node")
        .mapInArrow(verify_pairs, _EDGES_SCHEMA)
    )


def _find_candidate_pairs(
    tile: pa.Table, max_bits: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's sorted component labels, each row's label index, and cross-component pairs within ``max_bits``."""
    labels, label_indices = np.unique(tile["component"].to_numpy(), return_inverse=True)
    bitmaps = list_array_to_matrix(tile["bitmap"]).view(np.uint64)

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distance = np.zeros((len(left), len(right)), np.uint16)
        for left_bits, right_bits in zip(bitmaps[left].T, bitmaps[right].T):
            distance += np.bitwise_count(left_bits[:, None] ^ right_bits)
        return (distance <= max_bits) & (
            label_indices[left, None] != label_indices[right]
        )

    return (
        pa.array(labels, pa.binary()),
        label_indices,
        *find_pairs_in_tile(tile, is_candidate_pair),
    )


def _prefilter_tile(tile: pa.Table, max_bits: int) -> pa.Table:
    """Return the nodes in candidate pairs, with a label shared by both nodes of each pair.

    The label is the minimum component reachable through candidate pairs. It is usually the same in
    every bucket a pair shares, so the text is then fetched once rather than once per band.
    """
    labels, label_indices, left, right = _find_candidate_pairs(tile, max_bits)
    roots = local_connected_components(
        len(labels), label_indices[left], label_indices[right]
    )
    rows = np.union1d(left, right)
    return pa.table(
        {
            "node": tile["node"].take(rows),
            "other": labels.take(roots[label_indices[rows]]),
        }
    )


def _verify_tile(tile: pa.Table, max_bits: int, exact_test: PairVerifier) -> pa.Table:
    """Return edges connecting the components of a tile's near-duplicates, skipping already connected pairs."""
    labels, label_indices, left, right = _find_candidate_pairs(tile, max_bits)
    roots = np.arange(len(labels))
    run_starts = np.flatnonzero(run_start_mask(left))
    is_near_duplicate = exact_test(tile["text"].combine_chunks()) if len(left) else None
    for row, candidates in zip(left[run_starts], np.split(right, run_starts[1:])):
        candidates = candidates[
            roots[label_indices[candidates]] != roots[label_indices[row]]
        ]
        if len(candidates):
            linked_roots = roots[
                label_indices[
                    np.append(candidates[is_near_duplicate(row, candidates)], row)
                ]
            ]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    merged = np.flatnonzero(roots != np.arange(len(labels)))
    return pa.table({"node": labels.take(merged), "other": labels.take(roots[merged])})
