"""Exact k-nearest-neighbour search for low-dimensional points within groups of any size.

A group too large to search at once is partitioned into equal-count tiles, one axis at a
time (sort-tile-recursive packing; Leutenegger, Lopez and Edgington, ICDE 1997). Each point is
queried against its own tile first, then only against tiles whose bounding box is closer than
the k-th nearest neighbour found so far.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
)

from touchline.functions.numbers import sum_columns
from touchline.operators.ordered import group_sum, build_ordered_groups, count_before
from touchline.operators.skew import (
    top_n_per_group,
    join_lookup,
    repartition_for_parallelism,
)
from touchline.schemas import DOUBLE, INT, select_fields, build_schema
from touchline.session import materialize, register_module_by_value

TILE_SIZE = 2_048
_DISTANCE_BATCH_SIZE = 250_000

register_module_by_value(__name__)


def find_nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    count: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find up to ``count`` nearest neighbours of each point within its group, by Euclidean distance.

    Points must have an ``id`` and finite doubles in ``axes``. Returns ``keys``, ``id``, a 1-based
    ``neighbour_rank``, ``neighbour_id`` and ``distance``. Ties are broken arbitrarily.
    """
    points = points.select(*keys, "id", *axes)
    large_group_sizes = (
        points.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .where(col("_size") > tile_size)
    )
    if large_group_sizes.isEmpty():
        return _search_within_tiles(points, None, keys, axes, count)
    splits_per_axis = materialize(
        large_group_sizes.select(
            *keys, ceil((col("_size") / tile_size) ** (1 / len(axes))).alias("_parts")
        )
    )
    small_group_neighbours = _search_within_tiles(
        join_lookup(points, splits_per_axis, keys, "left_anti"), None, keys, axes, count
    )
    return small_group_neighbours.unionByName(
        _search_by_tiles(join_lookup(points, splits_per_axis, keys), keys, axes, count)
    )


def _search_by_tiles(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], count: int
) -> DataFrame:
    levels = [f"_{axis}_part" for axis in axes]
    for depth, level in enumerate(levels):
        axis_groups = build_ordered_groups(
            points, [*keys, *levels[:depth]], [*axes[depth:], *axes[:depth], "id"]
        )
        ranked = axis_groups.add(_before=count_before(), _all=group_sum(lit(1))).rows
        points = materialize(
            ranked.withColumn(level, expr("(_before * _parts) div _all")).drop(
                "_before", "_all"
            )
        )

    local_neighbours = materialize(
        _search_within_tiles(points, None, [*keys, *levels], axes, count).drop(*levels)
    )
    search_radii = local_neighbours.where(col("neighbour_rank") == count).select(
        *keys, "id", col("distance").alias("_reach")
    )
    queries = (
        join_lookup(points, search_radii, [*keys, "id"], "left")
        .withColumn("_home", array(*levels))
        .drop(*levels)
    )
    for depth, level in enumerate(levels):
        parent_keys = [*keys, *levels[:depth]]
        bounds = (array(F.min(axis), F.max(axis)).alias(axis) for axis in axes)
        boxes = points.groupBy(*parent_keys, level).agg(*bounds)
        # The collected list stays small, with one box per axis split: 79 for a billion points in three dimensions.
        child_boxes = boxes.groupBy(*parent_keys).agg(
            collect_list(struct(level, *axes)).alias("_boxes")
        )
        boxes_in_radius = F.filter(
            "_boxes",
            lambda box: col("_reach").isNull()
            | (_distance_to_box(box, axes) < col("_reach")),
        )
        queries = (
            join_lookup(queries, child_boxes, parent_keys)
            .withColumn(level, explode(boxes_in_radius[level]))
            .drop("_boxes")
        )
    cross_tile_neighbours = _search_within_tiles(
        points,
        queries.where(array(*levels) != col("_home")),
        [*keys, *levels],
        axes,
        count,
    )
    candidates = local_neighbours.unionByName(cross_tile_neighbours.drop(*levels))
    return top_n_per_group(
        candidates, [*keys, "id"], ["distance", "neighbour_id"], count, "neighbour_rank"
    )


def _distance_to_box(box: Column, axes: Sequence[str]) -> Column:
    deltas = [
        greatest(box[axis][0] - col(axis), col(axis) - box[axis][1], lit(0.0))
        for axis in axes
    ]
    return sqrt(sum_columns(delta * delta for delta in deltas))


def _search_within_tiles(
    points: DataFrame,
    queries: DataFrame | None,
    tile_keys: Sequence[str],
    axes: Sequence[str],
    count: int,
) -> DataFrame:
    """Find the nearest ``points`` to each query point within each tile. If ``queries`` is None, use ``points``."""
    schema = build_schema(
        select_fields(points.schema, *tile_keys, "id"),
        neighbour_rank=INT,
        neighbour_id=points.schema["id"].dataType,
        distance=DOUBLE,
    )
    tiles = repartition_for_parallelism(
        points.select(*tile_keys, "id", *axes), tile_keys
    ).groupBy(*tile_keys)
    if queries is None:
        return tiles.applyInArrow(
            lambda members: _find_nearest_in_tile(members, members, axes, count),
            schema.toNullable(),
        )
    # The queries derive from the points, so re-alias their columns to avoid ambiguous references.
    cogrouped = tiles.cogroup(
        queries.select(
            *(col(name).alias(name) for name in (*tile_keys, "id", *axes))
        ).groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(
        lambda members, tile_queries: _find_nearest_in_tile(
            members, tile_queries, axes, count
        ),
        schema.toNullable(),
    )


def _find_nearest_in_tile(
    members: pa.Table, seekers: pa.Table, axes: Sequence[str], count: int
) -> pa.Table:
    """Find the nearest tile ``members`` to each query point in ``seekers``, in batches to limit memory use."""
    members, count = members.sort_by("id"), min(count, len(members))
    query_arrays, member_arrays = (
        {name: table[name].to_numpy() for name in ("id", *axes)}
        for table in (seekers, members)
    )
    nearest_indices = np.empty((len(seekers), count), np.int64)
    nearest_sq_distances = np.empty((len(seekers), count))
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(members))
    for start in range(0, len(seekers), batch_size):
        batch = slice(start, start + batch_size)
        sq_distances = sum(
            np.subtract.outer(query_arrays[axis][batch], member_arrays[axis]) ** 2
            for axis in axes
        )
        # Exclude self-matches. NaN sorts last and is dropped below if the tile has too few other points.
        sq_distances[np.equal.outer(query_arrays["id"][batch], member_arrays["id"])] = (
            np.nan
        )
        top_k = np.argpartition(sq_distances, count - 1, axis=1)[:, :count]
        nearest_indices[batch] = np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(sq_distances, top_k, 1), axis=1), 1
        )
        nearest_sq_distances[batch] = np.take_along_axis(
            sq_distances, nearest_indices[batch], 1
        )
    query_indices, ranks = np.nonzero(~np.isnan(nearest_sq_distances))
    return (
        seekers.drop_columns(list(axes))
        .take(query_indices)
        .append_column("neighbour_rank", pa.array(ranks + 1, pa.int32()))
        .append_column(
            "neighbour_id", members["id"].take(nearest_indices[query_indices, ranks])
        )
        .append_column(
            "distance", pa.array(np.sqrt(nearest_sq_distances[query_indices, ranks]))
        )
    )
