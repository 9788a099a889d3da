"""Connected components: distributed over an edge DataFrame, or in memory for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from touchline.llm.staging import Materializer
from touchline.operators.skew import join_lookup
from touchline.session import register_module_by_value

register_module_by_value(__name__)


def connected_components(
    materialize: Materializer, input_edges_df: DataFrame
) -> DataFrame:
    """Label each ``node`` with its minimum reachable node as ``component``. Those root nodes are omitted.

    ``input_edges_df`` has two columns of the same orderable type. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest, which takes few iterations even
    for long chains. No step collects a node's neighbours, so one component can safely hold most of the rows.
    """
    oriented_df = input_edges_df.select(
        greatest(*input_edges_df.columns).alias("node"),
        least(*input_edges_df.columns).alias("component"),
    )
    edges_df = materialize(
        oriented_df.where(col("node") != col("component")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node index for each node, given the edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("component", "node")).alias("is_greater", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_greater").alias("is_greater")
    )
    return not degrees_df.where((col("is_greater") == 1) & (col("degree") > 1)).count()


def _min_neighbours(edges_df: DataFrame, key_column: str) -> DataFrame:
    return (
        edges_df.groupBy("node")
        .agg(F.min("component").alias("least"))
        .toDF(key_column, "least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = join_lookup(
        edges_df, _min_neighbours(edges_df, "component"), ["component"], "left"
    )
    return joined_df.select("node", coalesce("least", "component").alias("component"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df, "node"), ["node"])
    source_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("component")
    ).distinct()
