"""Group near-duplicates into connected components.

Each task merges its matching pairs with union-find and emits one edge per member rather than one
per pair, so a group of n near-duplicates produces n rows instead of n squared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.llm.skew import salted_left_join
from tagmill.operators.graph import connected_components
from tagmill.sinks.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets containing `left[i]` and `right[i]` and return each index's updated root."""
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        low, high = np.sort([roots[left], roots[right]], axis=0)
        roots = roots.copy()
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def min_member_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(node, least)`, mapping each node in `edges` to its component's minimum `member`.

    `nodes` has one `(node, member)` row per node, and `edges` has `(left, right)` rows.
    """
    labelled = nodes.select("node", "member").join(connected_components(edges), "node")
    labelled = materialize(labelled, "labelled-nodes")
    min_members = labelled.groupBy("label").agg(F.min("member").alias("least"))
    return salted_left_join(labelled, min_members, ["label"], "node").select(
        "node", "least"
    )
