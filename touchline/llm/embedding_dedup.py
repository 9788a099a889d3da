"""Detect near-duplicate vectors by cosine similarity within spherical k-means cells.

Each vector is assigned to the cells of its nearest few centroids, so a similar pair split by one
cell boundary can still share another cell. If one level of centroids would leave the cells too
large, each cell is clustered again. Cells of any size are compared by tiled matrix multiplication.
A pair is counted only in the first leaf cell it shares: each vector lists its preceding leaf cells
in the ``rivals`` column, and two vectors with a common entry are compared in that cell instead.

Vectors within half the threshold angle of a centroid form its *ball*. By the triangle inequality
they all match each other, so large groups of near-duplicates are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from touchline.llm.arrays import (
    list_array_to_matrix,
    to_list_array,
    matrix_to_list_array,
    hash64,
)
from touchline.llm.columns import id_from_row_key, row_key, with_lookup
from touchline.llm.components import connected_components, local_connected_components
from touchline.llm.staging import Materializer, scratch, stored
from touchline.llm.tiles import compare_in_tiles, find_pairs_in_tile
from touchline.operators.skew import join_lookup
from touchline.session import register_module_by_value

register_module_by_value(__name__)

_MATMUL_BATCH_ROWS = 1024
_ASSIGNMENT_BATCH_ROWS = 8192
# Well above the rounding error of a single-precision cosine.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for assigning vectors to k-means cells.

    Each vector is assigned to ``probes`` cells per level, and leaf cells hold about ``cell_size``
    vectors. Each k-means model has at most ``max_centroids`` centroids and is fitted on a hash-based
    sample of about ``sample_per_centroid`` vectors per centroid, after which all vectors are assigned.
    ``block_size`` limits the tile dimensions and does not affect results.
    """

    probes: int = 5
    cell_size: int = 512
    max_centroids: int = 4096
    sample_per_centroid: int = 16
    iterations: int = 6
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 < 2 * self.probes <= self.max_centroids:
            raise ValueError(
                "max_centroids must be at least twice the number of probes"
            )

    def centroids_by_level(self, num_vectors: int) -> list[int]:
        """Return the number of centroids per level, using the fewest levels that reach the target cell size."""
        reduction_factor = max(2.0, num_vectors / self.cell_size)
        num_levels = math.ceil(
            math.log(reduction_factor, self.max_centroids / self.probes)
        )
        return [
            math.ceil(self.probes * reduction_factor ** (1 / num_levels))
        ] * num_levels


def mark_similar_vectors(
    df: DataFrame,
    min_cosine: float = 0.95,
    index: CellIndexConfig = CellIndexConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors and flag the one to keep in each group.

    Two vectors match if their double-precision cosine similarity is at least ``min_cosine``. Adds
    ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum id in the
    connected component) and ``kept`` (whether that is the row's id). There are no false positives,
    and identical vectors always match. Pairs that share no cell are missed.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, and
    neither do vectors of different dimensions. Every row counts regardless of its id, so duplicate
    rows match each other. ``component_id`` is null only if every id in the group is null.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vectors_df = df.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = vectors_df.where(is_finite & exists("vector", lambda x: x != 0))
    node_key = row_key(F.min("id"), xxhash64("vector")).alias("node")
    with scratch(df.sparkSession) as materialize:
        nodes_df = materialize(
            valid_df.groupBy("vector").agg(node_key, count("*").alias("copies"))
        )
        links_df = materialize(
            _find_similarity_links(materialize, nodes_df, index, min_cosine)
        )
        link_counts_df = nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        duplicates_df = link_counts_df.join(
            connected_components(materialize, links_df.select("node", "root")),
            "node",
            "left",
        ).select(
            col("vector").alias("key"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            id_from_row_key(coalesce("component", "node")).alias("least_id"),
        )
        duplicates_df = stored(duplicates_df.where(col("n_links") > 0))

    def derive_columns(entry: Column) -> dict[str, Column]:
        component_id = coalesce(entry["least_id"], col(id_column).cast("long"))
        link_count = coalesce(entry["n_links"], lit(0))
        return {
            "n_links": link_count,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_column)),
        }

    return with_lookup(df, col(vector_column), duplicates_df, derive_columns)


def _find_similarity_links(
    materialize: Materializer,
    nodes_df: DataFrame,
    index: CellIndexConfig,
    min_cosine: float,
) -> DataFrame:
    """Return rows of a ``node``, a reachable ``root`` and a partial ``links`` count, to be summed per node."""
    initial_columns = {"component": col("node"), "group": size("vector").cast("long")}
    members_df = nodes_df.withColumns(initial_columns).withColumn(
        "rivals", array().cast("array<long>")
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ball_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    for level, num_centroids in enumerate(index.centroids_by_level(nodes_df.count())):
        # Form balls only at the first level, the only one where each vector appears exactly once.
        split_df = _split_cells(
            materialize,
            members_df,
            num_centroids,
            index,
            min_cosine,
            math.inf if level else ball_cosine,
        )
        # Two vectors can share a cell but none of its subcells, so recompute `rivals` across all subcells.
        members_df = materialize(
            split_df.withColumn("rivals", collect_list("group").over(preceding_window))
            if level
            else split_df
        )
    ball_members_df = members_df.where(
        (col("component") != col("node")) & (size("rivals") == 0)
    )
    balls_df = ball_members_df.groupBy("component").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    link_count = (col("size") - col("copies")).alias("links")
    ball_links_df = join_lookup(ball_members_df, balls_df, ["component"]).select(
        "node", "root", link_count
    )
    tile_input_df = members_df.withColumn("places", lit(1))
    compare_tile = partial(_link_tile, min_cosine=min_cosine)
    return ball_links_df.union(
        compare_in_tiles(
            materialize,
            tile_input_df,
            index.block_size,
            compare_tile,
            "node binary, root binary, links long",
        )
    )


def _split_cells(
    materialize: Materializer,
    members_df: DataFrame,
    num_centroids: int,
    index: CellIndexConfig,
    min_cosine: float,
    ball_cosine: float,
) -> DataFrame:
    """Split each cell (``group``) into at most ``num_centroids`` subcells. Fitting and assignment run on executors."""
    cell_sizes_df = materialize(members_df.groupBy("group").count())
    sized_df = members_df.join(cell_sizes_df, "group")
    row_hash = xxhash64("node", "group")

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = _l2_normalize(sample.sort_by("lot")["vector"])
        centroids = _spherical_k_means(
            points, num_centroids, index.iterations, min_cosine
        )
        return pa.table(
            {
                "group": sample["group"][:1],
                "centroids": matrix_to_list_array(centroids.reshape(1, -1)),
            }
        )

    def assign_batch(batch: pa.Table, codebook: pa.Table) -> pa.Table:
        batch = batch.select(
            ["vector", "node", "copies", "component", "group", "rivals"]
        )
        if not len(batch):
            return batch
        return _assign_to_cells(
            batch,
            list_array_to_matrix(codebook["centroids"]),
            index.probes,
            ball_cosine,
        )

    sample_df = sized_df.where(
        pmod(row_hash, "count") < num_centroids * index.sample_per_centroid
    )
    grouped_samples = sample_df.select(
        "group", "vector", row_hash.alias("lot")
    ).groupBy("group")
    codebooks_df = materialize(
        grouped_samples.applyInArrow(
            fit_centroids, "group long, centroids array<float>"
        ).join(cell_sizes_df, "group")
    )
    num_batches = ceil(col("count") / _ASSIGNMENT_BATCH_ROWS)
    member_batches = sized_df.withColumn("part", pmod(row_hash, num_batches)).groupBy(
        "group", "part"
    )
    replicated_codebooks = codebooks_df.withColumn(
        "part", explode(sequence(lit(0), num_batches - 1))
    ).groupBy("group", "part")
    return member_batches.cogroup(replicated_codebooks).applyInArrow(
        assign_batch, members_df.schema.toNullable()
    )


def _rescale_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to doubles, scaled losslessly by a power of two to avoid overflow or underflow when squared."""
    matrix = list_array_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, in ascending index order."""
    nearest = np.empty((len(points), min(k, len(centroids))), np.int64)
    for start in range(0, len(points), _MATMUL_BATCH_ROWS):
        cosines = points[start : start + _MATMUL_BATCH_ROWS] @ centroids.T
        for centroid_indices in nearest[start : start + _MATMUL_BATCH_ROWS].T:
            centroid_indices[:] = cosines.argmax(axis=1)
            cosines[np.arange(len(cosines)), centroid_indices] = -np.inf
    return np.sort(nearest, axis=1)


def _spherical_k_means(
    points: np.ndarray, num_centroids: int, iterations: int, min_cosine: float
) -> np.ndarray:
    """Fit unit centroids to pre-shuffled points, deduplicating centroids whose cosine is at least ``min_cosine``.

    A large group of near-duplicates attracts many centroids, whose cell boundaries would otherwise
    separate matching pairs.
    """
    centroids = points[:num_centroids].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > _ROUNDING_TOLERANCE)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= min_cosine, -1).any(axis=1)
        ]
    return centroids


def _assign_to_cells(
    members: pa.Table, codebook: np.ndarray, probes: int, ball_cosine: float
) -> pa.Table:
    """Return one row per cell member and assigned subcell. Members of a ball get its id as their ``component``."""
    points = _l2_normalize(members["vector"])
    centroids = codebook.reshape(-1, points.shape[1])
    nearest = _nearest_centroids(points, centroids, probes)
    cell_ids = hash64(
        hash64(members["group"].to_numpy())[:, None] + nearest.astype(np.uint64)
    ).view(np.int64)
    cosines = np.column_stack(
        [
            (points * centroids[centroid_indices]).sum(axis=1)
            for centroid_indices in nearest.T
        ]
    )
    ball_ids = (
        pa.array(cell_ids[np.arange(len(cell_ids)), cosines.argmax(axis=1)])
        .view(pa.binary(8))
        .cast(pa.binary())
    )
    component_ids = pc.if_else(
        cosines.max(axis=1) >= ball_cosine, ball_ids, members["component"]
    )
    base_table = members.select(["vector", "node", "copies"]).append_column(
        "component", component_ids
    )
    probe_tables = []
    for probe in range(cell_ids.shape[1]):
        preceding_cells = to_list_array(
            cell_ids[:, :probe].ravel(), np.full(len(cell_ids), probe)
        )
        probe_table = base_table.append_column("group", pa.array(cell_ids[:, probe]))
        probe_tables.append(probe_table.append_column("rivals", preceding_cells))
    return pa.concat_tables(probe_tables)


def _link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched vector with its number of matching rows and its minimum reachable node within the tile."""
    tile = tile.sort_by("node")
    vectors = _rescale_vectors(tile["vector"])
    preceding_cells = tile["rivals"].combine_chunks()
    norms = np.linalg.norm(vectors, axis=1)
    component_ids = (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    cell_ids, cell_indices = np.unique(
        preceding_cells.flatten().to_numpy(), return_inverse=True
    )
    in_preceding_cell = np.zeros((len(tile), len(cell_ids)), np.float32)
    in_preceding_cell[
        preceding_cells.value_parent_indices().to_numpy(), cell_indices
    ] = 1

    def compute_match_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        is_match &= component_ids[left, None] != component_ids[right]
        matched_rows = np.flatnonzero(is_match.any(axis=1))
        is_match[matched_rows] &= (
            in_preceding_cell[left[matched_rows]] @ in_preceding_cell[right].T == 0
        )
        return is_match

    left_indices, right_indices = find_pairs_in_tile(tile, compute_match_mask)
    row_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(
        left_indices, row_counts[right_indices], len(tile)
    ) + np.bincount(right_indices, row_counts[left_indices], len(tile))
    roots = tile["node"].take(
        local_connected_components(len(tile), left_indices, right_indices)
    )
    return pa.table(
        {"node": tile["node"], "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
