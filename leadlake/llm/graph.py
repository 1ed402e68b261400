"""Spanning links of small blocks, and components named by their smallest id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.components import connected_components, join_counted


def spanning_links(rows: np.ndarray, cols: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links among `n` numbered items to at most one link for each item.

    Returns item numbers and, for each, the smallest number in its component;
    the smallest ones themselves are left out. Joining these links gives the
    same components as joining all of them.
    """
    label = np.arange(n)
    while len(rows):
        # Hang each component's smallest row under the smallest one it is linked with, then flatten.
        here, there = label[rows], label[cols]
        np.minimum.at(label, np.maximum(here, there), np.minimum(here, there))
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[rows] != label[cols]
        rows, cols = rows[apart], cols[apart]
    members = np.flatnonzero(label != np.arange(n))
    return members, label[members]


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Name the component of each node by the smallest id in it.

    `nodes` has `node` and `first_id`, the smallest id of the rows that the node
    stands for. Returns (`node`, `component_id`).
    """
    rooted = nodes.select("node", "first_id").join(connected_components(links), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n")).checkpoint()
    return join_counted(rooted, smallest, "root").select("node", "component_id")
