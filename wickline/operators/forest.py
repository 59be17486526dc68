"""Maximum spanning forests of a product graph, using Boruvka's algorithm.

Each iteration selects every tree's best outgoing edge and merges along those edges, at least halving
the number of trees. Iterations are distributed until the remaining edges fit in a single task,
which completes the forest in memory.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.schemas import STRING, build_schema
from wickline.session import TASK_ROWS
from wickline.storage import materialize

_ENDPOINT_COLUMNS = ("product_a", "product_b")
_ENDPOINT_TREE_COLUMNS = ("tree_a", "tree_b")


def maximum_spanning_forest(edges: DataFrame, weight: str) -> DataFrame:
    """Return the forest's edges, with a `tree` label identifying each connected component.

    Each edge connects `product_a` and `product_b`; these columns also break ties in `weight`.
    """
    max_task_rows = TASK_ROWS.of(edges.sparkSession)
    live = materialize(
        edges.withColumns(
            dict(zip(_ENDPOINT_TREE_COLUMNS, map(F.col, _ENDPOINT_COLUMNS)))
        )
    )
    forest = live.withColumn("tree", F.col("tree_a")).limit(0)
    while edge_count := live.count():
        fits_in_task = edge_count <= max_task_rows
        selected = materialize(
            (_select_edges_in_memory if fits_in_task else _select_best_edge_per_tree)(
                live, weight
            )
        )
        label_mapping = selected.select(
            F.explode(F.array(*_ENDPOINT_TREE_COLUMNS)).alias("old"), "tree"
        ).distinct()
        forest = _relabel_trees(forest, "tree", label_mapping).unionByName(selected)
        if fits_in_task:
            break
        forest = materialize(forest)
        for tree_column in _ENDPOINT_TREE_COLUMNS:
            live = _relabel_trees(live, tree_column, label_mapping)
        crossing_edges = live.where(F.col("tree_a") != F.col("tree_b"))
        tree_pair = [
            F.least(*_ENDPOINT_TREE_COLUMNS),
            F.greatest(*_ENDPOINT_TREE_COLUMNS),
        ]
        live = materialize(
            crossing_edges.groupBy(*tree_pair)
            .agg(_best_edge(live, weight))
            .select("edge.*")
        )
    return forest.select(*edges.columns, "tree")


def forest_in_memory(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the spanning forest's edges and each node's tree label.

    The edges `a[i]`-`b[i]` must be sorted by priority, best first.
    """
    node_ids = np.arange(node_count)
    tree = node_ids
    is_selected = np.zeros(len(a), dtype=bool)
    live = np.arange(len(a))
    while len(live := live[tree[a[live]] != tree[b[live]]]):
        best_edge = np.full(node_count, len(a))
        for endpoints in (a, b):
            np.minimum.at(best_edge, tree[endpoints[live]], live)
        active_trees = np.flatnonzero(best_edge < len(a))
        selected = best_edge[active_trees]
        is_selected[selected] = True
        parent = node_ids.copy()
        parent[active_trees] = tree[a[selected]] + tree[b[selected]] - active_trees
        parent = np.where(
            parent[parent] == node_ids, np.minimum(parent, node_ids), parent
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        tree = parent[tree]
    return is_selected, tree


def _select_edges_in_memory(live: DataFrame, weight: str) -> DataFrame:
    """Select the remaining forest edges in one task. The caller must ensure that `live` fits."""

    def select_edges(edges: pd.DataFrame) -> pd.DataFrame:
        edges = edges.sort_values(
            [weight, *_ENDPOINT_COLUMNS], ascending=[False, True, True]
        )
        labels, endpoints = np.unique(
            edges[list(_ENDPOINT_TREE_COLUMNS)].to_numpy(), return_inverse=True
        )
        a, b = endpoints.reshape(-1, 2).T
        is_selected, tree = forest_in_memory(a, b, len(labels))
        return edges.assign(tree=labels[tree[a]])[is_selected]

    return live.groupBy().applyInPandas(
        select_edges, build_schema(live.schema, tree=STRING)
    )


def _select_best_edge_per_tree(live: DataFrame, weight: str) -> DataFrame:
    best_edges = materialize(
        live.withColumn("picker", F.explode(F.array(*_ENDPOINT_TREE_COLUMNS)))
        .groupBy("picker")
        .agg(_best_edge(live, weight))
        .select("picker", "edge.*")
    )
    parent = F.when(F.col("picker") == F.col("tree_a"), F.col("tree_b")).otherwise(
        F.col("tree_a")
    )
    roots = _find_roots(best_edges.select("picker", parent.alias("tree")))
    # A root's edge is selected from both endpoints, so drop the root's copy to deduplicate.
    return (
        best_edges.join(roots, "picker")
        .where(F.col("picker") != F.col("tree"))
        .drop("picker")
    )


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each `picker` to its root by pointer jumping, doubling the distance per iteration.

    Every chain ends in two trees that point to each other; the smaller label becomes the root.
    """
    node = F.col("picker")
    parent = F.col("tree")
    grandparent = F.col("beyond")
    while True:
        next_hops = pointers.select(node.alias("tree"), parent.alias("beyond"))
        new_parent = F.when(grandparent == node, F.least(node, parent)).otherwise(
            grandparent
        )
        pointers = materialize(
            pointers.join(next_hops, "tree").select(
                node, new_parent.alias("tree"), (grandparent != parent).alias("moved")
            )
        )
        if pointers.where("moved").isEmpty():
            return pointers.drop("moved")


def _best_edge(live: DataFrame, weight: str) -> Column:
    return F.min_by(
        F.struct(*live.columns), F.struct(-F.col(weight), *_ENDPOINT_COLUMNS)
    ).alias("edge")


def _relabel_trees(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    lookup = label_mapping.toDF(column, "merged")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
