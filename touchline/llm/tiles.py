"""Pairwise comparison within groups, using bounded-size tiles to avoid materializing a row per pair.

Each group is hash-partitioned into blocks by ``node``, and a *tile* consists of one or two blocks. A
task compares a tile's rows in memory and returns at most one output row per input row.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from touchline.llm.staging import Materializer
from touchline.operators.skew import repartition_for_parallelism
from touchline.session import register_module_by_value

register_module_by_value(__name__)

_TILE_KEYS = ["group", "low_block", "high_block"]


def compare_in_tiles(
    materialize: Materializer,
    df: DataFrame,
    block_size: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles covering every pair of rows with the same ``group`` and a different ``component``.

    ``places`` is a row's weight, and each block has a total weight of about ``block_size``. In a multi-block
    group, the largest component gets dedicated blocks that are never compared with each other. This keeps
    the cost linear rather than quadratic when one component holds most of the rows.
    """
    component_sizes_df = df.groupBy("group", "component").agg(
        F.sum("places").alias("places")
    )
    largest_component = F.max(struct("places", "component")).alias("top")
    group_sizes_df = component_sizes_df.groupBy("group").agg(
        F.sum("places").alias("all"), largest_component
    )
    isolated_size = when(col("all") > block_size, col("top.places")).otherwise(0)
    layouts_df = group_sizes_df.where(col("all") > col("top.places")).select(
        "group",
        when(isolated_size > 0, col("top.component")).alias("largest"),
        ceil(isolated_size / block_size).alias("largest_blocks"),
        ceil((col("all") - isolated_size) / block_size).alias("mixed_blocks"),
    )
    in_largest = col("component") == col("largest")
    n_mixed_blocks = col("mixed_blocks")
    node_hash = xxhash64("node")
    block_id = when(
        in_largest, n_mixed_blocks + pmod(node_hash, "largest_blocks")
    ).otherwise(pmod(node_hash, n_mixed_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest, n_mixed_blocks).otherwise(
            n_mixed_blocks + col("largest_blocks")
        )
        - 1,
    )
    replicated_df = (
        df.join(materialize(layouts_df), "group")
        .withColumn("block", block_id)
        .withColumn("met", explode(paired_blocks))
    )
    tiled_df = replicated_df.withColumns(
        {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
    )
    return (
        repartition_for_parallelism(tiled_df.drop("met"), _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda tile: compare(tile), schema)
    )


def find_pairs_in_tile(
    tile: pa.Table, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's distinct matching pairs, ordered by the first index.

    ``predicate`` takes the row indices of the left and right sides and returns a boolean matrix.
    """
    block_ids = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left_rows = np.flatnonzero(block_ids == low_block)
    right_rows = np.flatnonzero(block_ids == high_block)
    match_mask = predicate(left_rows, right_rows)
    left_idx, right_idx = np.nonzero(
        np.triu(match_mask, 1) if low_block == high_block else match_mask
    )
    return left_rows[left_idx], right_rows[right_idx]
