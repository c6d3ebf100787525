"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.functions import named
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.workspace import stage_with_metrics

EDGES_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row.

    Each edge points from a ``node`` to a smaller ``parent``. A parent may have any number of edges. Two steps
    alternate until every component is a star: local edge contraction within each task, then pointer jumping, which
    redirects each edge to its parent's smallest parent. Neither step adds edges, and each materializes its result in
    the shared folder.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges, metrics = stage_with_metrics(edges, count="count(*)")
    num_unresolved = metrics["count"]
    while num_unresolved:
        num_tasks = max(parallelism, math.ceil(metrics["count"] / edges_per_task))
        bucketed_df = edges.select(
            "node", "parent", *named(task=f"pmod(xxhash64(node), {num_tasks})")
        )
        stars_df, metrics = stage_with_metrics(
            bucketed_df.groupBy("task").applyInArrow(_contract_edges, EDGES_SCHEMA),
            count="count(*)",
        )
        parent_lookup = stars_df.groupBy("node").agg(
            *named(lowest="min(parent)", parents="count(*)")
        )
        parent_lookup = LookupTable(
            parent_lookup.withColumnRenamed("node", "parent"),
            ["parent"],
            forks="count_if(parents > 1)",
        )
        relinked_df = parent_lookup.join(stars_df).select(
            "node", "lowest", *named(parent="coalesce(lowest, parent)")
        )
        edges, relink_metrics = stage_with_metrics(relinked_df, count="count(lowest)")
        num_unresolved = parent_lookup.figures["forks"] + relink_metrics["count"]
    return edges.selectExpr("node", "parent AS root")


class DisjointSets:
    """Vectorized union-find over 64-bit integers. Each node is identified by its index in ``nodes``."""

    def __init__(self, *values: np.ndarray):
        self.nodes, indices = np.unique(np.concatenate(values), return_inverse=True)
        self.places = np.split(
            indices, np.cumsum([len(array) for array in values[:-1]])
        )
        self.roots = np.arange(len(self.nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets for each pair of indices, updating ``roots`` to the smallest index in each node's set."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> pa.Table:
        """Return an edge from each non-root node to its root, preserving connectivity with the fewest edges."""
        non_root_mask = self.roots != np.arange(len(self.nodes))
        return pa.table(
            {
                "node": self.nodes[non_root_mask],
                "parent": self.nodes[self.roots[non_root_mask]],
            }
        )


def _contract_edges(edges: pa.Table) -> pa.Table:
    disjoint_sets = DisjointSets(edges["node"].to_numpy(), edges["parent"].to_numpy())
    disjoint_sets.join(*disjoint_sets.places)
    return disjoint_sets.edges()
