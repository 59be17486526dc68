"""Connected components of a graph whose nodes are hash-like 64-bit integers."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import TASK_ROWS

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each node in `edges_df` (`EDGE_SCHEMA`) with its component's smallest node as `root`.

    Each task contracts a bounded range partition of the edges into star graphs. Stars that share a
    node across partitions form a smaller graph, which is solved recursively. No task needs all of a
    node's edges, and random node ordering shrinks the graph by a constant factor per round.
    """
    edges_df = store(edges_df)
    n_partitions = ceil(edges_df.count() / TASK_ROWS.of(edges_df.sparkSession))
    if n_partitions <= 1:
        return store(edges_df.coalesce(1).mapInArrow(_contract_to_stars, EDGE_SCHEMA))
    stars_df = store(
        edges_df.repartitionByRange(n_partitions, "root", "node").mapInArrow(
            _contract_to_stars, EDGE_SCHEMA
        )
    )
    parents_df = store(stars_df.groupBy("node").agg(F.min("root").alias("parent")))
    cross_edges_df = (
        stars_df.join(parents_df, "node")
        .filter("root != parent")
        .select("root", "parent")
    )
    roots_df = connected_components(
        cross_edges_df.distinct().toDF("node", "root"), store
    ).toDF("parent", "root")
    joined_df = parents_df.join(roots_df, "parent", "left")
    return store(joined_df.select("node", F.coalesce("root", "parent").alias("root")))


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its tree's smallest node."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_edges(np.arange(len(nodes)), left, right)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
