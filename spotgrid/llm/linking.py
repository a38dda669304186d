"""Group near duplicates into clusters using the connected components of their similarity graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.operators.components import with_component
from spotgrid.operators.tuning import join_skewed

NO_LINKS = np.empty((2, 0), np.int64)


def build_spanning_stars(*edge_arrays: np.ndarray) -> np.ndarray:
    """Return edges from each node to the smallest node in its component, preserving connectivity.

    Each argument and the result have two rows, one per endpoint. This lets a task that has found
    all edges within a cluster of near duplicates emit at most one edge per member.
    """
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the minimum ``node`` and minimum ``first_id`` of each node's connected component.

    The new columns are named ``component`` and ``component_id``, respectively.
    """
    members = with_component(nodes, "node", edges, "component")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_skewed(members, component_ids, "component")
