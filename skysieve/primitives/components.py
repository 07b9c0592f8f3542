"""Connected components of a graph whose edges connect only equal or adjacent time steps."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.session import checkpoint


def connected_components_by_time(edges: DataFrame, fan_in: int = 64) -> DataFrame:
    """Map every ``node`` that has an edge to the minimum node ID of its ``component``.

    ``edges`` has the long columns a and b, and zero-based time steps step_a <= step_b. Spans of
    ``fan_in`` steps are labelled in parallel, then merged across their boundaries, ``fan_in``
    spans at a time. Each task processes the edges of at most ``fan_in`` steps or boundaries, and
    the number of iterations is logarithmic in the time range, regardless of the graph's diameter.
    """
    edges = checkpoint(edges)
    components = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = components.withColumn("component", F.col("node"))
    span_size = 1
    while not edges.isEmpty():
        span_size *= fan_in
        bucketed_edges = edges.withColumn("span", F.floor(F.col("step_a") / span_size))
        is_within_span = F.col("span") == F.floor(F.col("step_b") / span_size)
        node_mapping = Lookup(
            bucketed_edges.filter(is_within_span)
            .select("span", "a", "b")
            .groupBy("span")
            .applyInPandas(_label_components_in_pandas, "old long, new long")
        )
        components = _remap_nodes(components, "component", node_mapping, spread="node")
        boundary_edges = bucketed_edges.filter(~is_within_span).drop("span")
        edges = checkpoint(
            _remap_nodes(
                _remap_nodes(boundary_edges, "a", node_mapping), "b", node_mapping
            ).distinct()
        )
    return components


def _remap_nodes(
    df: DataFrame, column: str, node_mapping: Lookup, spread: str | None = None
) -> DataFrame:
    keyed = df.withColumn("old", F.col(column))
    joined = join_lookup(keyed, node_mapping, ["old"], "left", spread=spread)
    return joined.withColumn(column, F.coalesce("new", column)).drop("old", "new")


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node ID reachable from each.

    Uses union-find: each root is linked to its smallest adjacent root and paths are compressed,
    until no edge connects two trees.
    """
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _label_components_in_pandas(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, labels = label_components(edges["a"].to_numpy(), edges["b"].to_numpy())
    return pd.DataFrame({"old": nodes, "new": labels})
