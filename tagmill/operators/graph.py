"""Graph algorithms whose iteration count is logarithmic in the longest path length.

Each iteration is materialized to shared storage. Both sides of each join are therefore plain tables
of known size, which lets adaptive query execution split partitions skewed by high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, xxhash64

from tagmill.sinks.scratch import materialize, materialize_with_metric

_JUMPS_PER_PASS = 3


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the minimum-rank node in its component within each batch of edges."""
    for edges in batches:
        endpoints = np.concatenate([edges["left"], edges["right"]])
        ranks = np.concatenate([edges["left_rank"], edges["right_rank"]])
        nodes = pd.DataFrame({"node": endpoints, "rank": ranks}).drop_duplicates("node")
        nodes = nodes.sort_values("rank", ignore_index=True)
        left, right = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
        roots = np.arange(len(nodes))
        while (roots[left] != roots[right]).any():
            pairs = np.sort([roots[left], roots[right]], axis=0)
            np.minimum.at(roots, pairs[1], pairs[0])
            while (roots[roots] != roots).any():
                roots = roots[roots]
        root_nodes = nodes.iloc[roots].reset_index(drop=True)
        yield pd.DataFrame(
            {
                "node": nodes["node"],
                "label": root_nodes["node"],
                "rank": root_nodes["rank"],
            }
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping_df = labels.toDF(column, "_new")
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, coalesce("_new", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, label)` for each node in `(left, right)` edges, with one label per component.

    Each iteration relabels every node with the nearby node of minimum pseudo-random rank and drops
    the resulting self-loops, so the graph shrinks by a constant factor regardless of topology
    (randomized contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    node_type = edges.schema["left"].dataType.simpleString()
    label_history: list[DataFrame] = []
    while True:
        seed = lit(len(label_history))
        ranked_edges = edges.withColumns(
            {f"{side}_rank": xxhash64(seed, side) for side in ("left", "right")}
        )
        local_roots = ranked_edges.mapInPandas(
            _find_local_roots, f"node {node_type}, label {node_type}, rank long"
        )
        labels = local_roots.groupBy("node").agg(min_by("label", "rank").alias("label"))
        label_history.append(materialize(labels, "labels"))
        contracted_edges = _relabel(
            _relabel(edges, "left", label_history[-1]), "right", label_history[-1]
        )
        edges, edge_count = materialize_with_metric(
            contracted_edges.where("left != right").distinct(), "edges", count("*")
        )
        if not edge_count:
            break

    # A label with no edges in the next iteration is final. Later iterations can reuse it only
    # within the same component, so the mappings compose in reverse, from the smallest graph.
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = _relabel(previous_labels, "label", labels)
    return labels


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve `(node, parent)` rows to `(node, parent, root, steps)` using pointer jumping.

    Every parent must also appear as a node. `root` is the parentless node reached after `steps`
    hops. Both are null if the chain enters a cycle. Each iteration multiplies the distance that a
    pointer spans.
    """
    unresolved_metric = count_if(~col("arrived"))
    initial_pointers = edges.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS target",
        "IF(parent IS NULL, 0L, 1L) AS steps",
        "parent IS NULL AS arrived",
    )
    pointers, unresolved_count = materialize_with_metric(
        initial_pointers, "pointers", unresolved_metric
    )
    resolved_df = pointers.where("arrived")
    previous_count = None

    # The unresolved node nearest a root always resolves, so no progress means that all remaining
    # chains end in cycles.
    while unresolved_count and unresolved_count != previous_count:
        unresolved_df = pointers.where("NOT arrived")
        next_pointers = resolved_df.unionByName(unresolved_df).selectExpr(
            "node AS target", "struct(target, steps, arrived) AS next"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved_df = unresolved_df.join(next_pointers, "target").selectExpr(
                "node",
                "parent",
                "next.target",
                "steps + next.steps AS steps",
                "next.arrived",
            )
        previous_count = unresolved_count
        pointers, unresolved_count = materialize_with_metric(
            unresolved_df, "pointers", unresolved_metric
        )
        resolved_df = resolved_df.unionByName(pointers.where("arrived"))

    return resolved_df.unionByName(pointers.where("NOT arrived")).selectExpr(
        "node",
        "parent",
        "IF(arrived, target, NULL) AS root",
        "IF(arrived, steps, NULL) AS steps",
    )
