import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_rows,
    brute_force_component_ids,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm.columns import id_from_row_key
from touchline.llm.embedding_dedup import CellIndexConfig, mark_similar_vectors
from touchline.llm.tiles import compare_in_tiles


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def similar_pair_mask(vectors):
    return (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_edge_case_vectors_have_expected_links_and_components(spark):
    expected = {
        (1, (1.0, 0.0)): (5, 1),
        (2, (1e300, 0.0)): (5, 1),
        (3, (0.951, math.sqrt(1 - 0.951**2))): (5, 1),
        (4, (0.949, -math.sqrt(1 - 0.949**2))): (0, 4),
        (5, (1.0, 0.0, 0.0)): (0, 5),
        (5, (1.0, -0.0)): (5, 1),
        (6, None): (0, 6),
        (7, (0.0, 0.0)): (0, 7),
        (8, (0.0, 0.0)): (0, 8),
        (9, (1.0, None)): (0, 9),
        (10, (math.nan, 0.0)): (0, 10),
        (11, (math.inf, 0.0)): (0, 11),
        (12, ()): (0, 12),
        (None, (3.0, 0.0)): (5, 1),
        (None, (-1.0, 0.0)): (0, None),
    }
    rows = [*expected, (1, (1.0, 0.0))]
    marked = mark_similar_vectors(create_embeddings_df(spark, rows))
    assert to_sorted_tuples(
        marked, "vec_id", "n_links", "component_id", "kept"
    ) == sort_rows(
        [(row[0], *expected[row], row[0] == expected[row][1]) for row in rows]
    )
    assert_extra_columns_preserved(marked, "kept")


@pytest.mark.parametrize("tight", [0, 250])
def test_skewed_cluster_matches_brute_force_with_small_tiles(spark, tight):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(500, 64)))
    cluster = [
        rotate_to_cosine(base_vectors[[7] * tight], 0.995, rng),
        rotate_to_cosine(base_vectors[[7] * (300 - tight)], 0.975, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *cluster,
                rotate_to_cosine(base_vectors[:60], 0.98, rng),
                base_vectors[:40],
            ]
        )
    )
    is_similar = similar_pair_mask(vectors)
    component_ids = brute_force_component_ids(
        range(len(vectors)), lambda left, right: is_similar[left, right]
    )
    index = CellIndexConfig(cell_size=64, block_size=50)
    marked = mark_similar_vectors(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), index=index
    )
    assert to_sorted_tuples(marked, "vec_id", "n_links", "component_id") == list(
        zip(range(900), is_similar.sum(axis=1), component_ids)
    )


def test_counts_links_in_dense_cluster_too_large_for_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = rotate_to_cosine(
        l2_normalize(rng.normal(size=(1, 8)))[[0] * 60_000], 0.999, rng
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    marked = mark_similar_vectors(df, index=CellIndexConfig(block_size=50))
    assert to_sorted_tuples(marked.groupBy("n_links", "component_id").count()) == [
        (59_999, 0, 60_000)
    ]


@pytest.mark.parametrize(("max_centroids", "levels"), [(4096, 1), (60, 2)])
def test_recall_of_pairs_just_above_the_threshold(spark, max_centroids, levels):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack([base_vectors, rotate_to_cosine(base_vectors, 0.9501, rng)])
    index = CellIndexConfig(cell_size=128, max_centroids=max_centroids)
    assert len(index.centroids_by_level(len(vectors))) == levels
    marked = mark_similar_vectors(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), index=index
    )
    actual = np.array(to_sorted_tuples(marked, "vec_id", "n_links"))[:, 1]
    expected = similar_pair_mask(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() / expected.sum() >= 0.99


def test_similar_pairs_sharing_a_second_level_cell_are_linked_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(600, 64)))
    # At this low similarity, a pair that shares a cell is often split across its subcells.
    vectors = np.vstack([base_vectors, rotate_to_cosine(base_vectors, 0.8001, rng)])
    index = CellIndexConfig(probes=2, cell_size=16, max_centroids=30)
    assert len(index.centroids_by_level(len(vectors))) == 2
    cells_by_id = {}

    def record_cells(materialize, members, *args):
        for vec_id, cell in members.select(
            id_from_row_key(members["node"]), "group"
        ).collect():
            cells_by_id.setdefault(vec_id, set()).add(cell)
        return compare_in_tiles(materialize, members, *args)

    monkeypatch.setattr("touchline.llm.embedding_dedup.compare_in_tiles", record_cells)
    marked = mark_similar_vectors(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), 0.8, index
    )
    shares_cell = [
        bool(cells_by_id[vec_id] & cells_by_id[vec_id + 600]) for vec_id in range(600)
    ] * 2
    expected = [
        (vec_id, 1, vec_id % 600) if shares_cell[vec_id] else (vec_id, 0, vec_id)
        for vec_id in range(1200)
    ]
    assert to_sorted_tuples(marked, "vec_id", "n_links", "component_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert mark_similar_vectors(create_embeddings_df(spark, [])).isEmpty()
