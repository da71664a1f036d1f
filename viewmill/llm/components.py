"""Group near duplicates into connected components without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from viewmill.operators.graph import connected_components


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges `src`-`dst`. Runs within a single task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def with_component_id(df: DataFrame, key: str, star_edges: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest `key` reachable through `star_edges`, a table of (`node`, `hub`) edges."""
    edges = star_edges.select(
        explode(array("node", "hub")).alias("node"), "hub"
    ).distinct()
    components = connected_components(edges).select(col("node").alias(key), "component")
    joined = df.join(components, key, "left")
    return joined.withColumn("component_id", coalesce("component", key)).drop(
        "component"
    )
