"""Connected components by iterative graph contraction.

Edges are partitioned evenly, regardless of node degree. Each task computes its local components;
nodes shared between tasks link those components to form the next, smaller graph. Representatives
are chosen in a new pseudo-random order on every iteration, so that even long
chains shrink by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.operators.joins import lookup_join
from weirhouse.operators.skew import salt
from weirhouse.session import register_module_by_value
from weirhouse.storage import materialize, release_materialized

register_module_by_value(__name__)


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return `node, component` labels for an undirected graph of `source, target` edges.

    Each component is identified by an arbitrary member node. Nodes with only self-loops
    are excluded.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while (num_tasks := math.ceil(edges.count() / edges_per_task)) > 1:
        # A node has at most one row per task, which bounds the window partition size.
        by_priority = Window.partitionBy("node").orderBy("priority", "root")
        component = F.first("root").over(by_priority).alias("component")
        local_components = _find_local_components(
            edges, num_tasks, seed=len(contractions)
        )
        contractions.append(
            materialize(local_components.select("node", "root", component))
        )
        release_materialized(edges)
        edges = materialize(
            _normalize_edges(contractions[-1].select("root", "component"))
        )
    local_components = _find_local_components(edges, 1, seed=len(contractions))
    labels = materialize(
        local_components.select("node", F.col("root").alias("component"))
    )
    release_materialized(edges)
    for local_components in reversed(contractions):
        members = local_components.select("node", "component").distinct()
        parent_labels = labels
        merged = lookup_join(
            members, parent_labels.toDF("component", "merged_into"), ["component"]
        )
        component = F.coalesce("merged_into", "component").alias("component")
        labels = materialize(merged.select("node", component))
        release_materialized(local_components, parent_labels)
    return labels


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add each row's `component`. An isolated node is its own component."""
    labelled = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    left, right = (F.col(name) for name in edges.columns)
    endpoints = F.least(left, right).alias("source"), F.greatest(left, right).alias(
        "target"
    )
    return edges.filter(left != right).select(*endpoints).distinct()


def _find_local_components(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()
    priorities = (
        F.xxhash64(F.lit(seed), name).alias(f"{name}_priority")
        for name in edges.columns
    )
    return (
        edges.select(
            "source",
            "target",
            *priorities,
            salt(num_tasks, "source", "target").alias("task"),
        )
        .groupBy("task")
        .applyInArrow(
            _label_nodes, f"node {node_type}, root {node_type}, priority bigint"
        )
    )


def _label_nodes(edges: pa.Table) -> pa.Table:
    """Label each node with the minimum-priority node of its task-local component."""
    endpoints = pa.concat_arrays(edges[0].chunks + edges[1].chunks).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = np.concatenate([edges[2].to_numpy(), edges[3].to_numpy()])
    by_priority = np.argsort(priority)
    rank = np.argsort(by_priority)
    roots = by_priority[
        _find_component_roots(*np.split(rank[codes], 2), len(nodes))[rank]
    ]
    return pa.table(
        [nodes, nodes.take(roots), priority[roots]], ["node", "root", "priority"]
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent
