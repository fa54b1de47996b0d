"""Compute link counts and connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import enable_skew_join
from tillcast.llm.tasks import Columns
from tillcast.llm.workspace import Workspace

LINK_COUNTS_SCHEMA = "node long, root long, links long"


class LinkAccumulator:
    """Union-find that reduces a task's links to a count and one spanning edge per node.

    A task therefore emits n rows for a dense cluster of n nodes instead of one row per pair. Each
    node represents ``copies`` identical rows, and links to it are weighted by that count.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links given as pairs of node indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def rows(self) -> Columns:
        has_links = self._links > 0
        roots = self._nodes[self._roots[has_links]]
        return {
            "node": self._nodes[has_links],
            "root": roots,
            "links": self._links[has_links],
        }


def label_duplicate_classes(
    classes: DataFrame, partial_counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``digest``, per-row ``n_links`` and ``leader`` of each class of exact duplicates.

    ``classes`` has ``digest``, ``node``, ``copies`` and ``first``, the minimum row key in the
    class. The leader is the minimum ``first`` in the class's connected component.
    """
    partial_counts = workspace.stage(partial_counts)
    link_counts = partial_counts.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(partial_counts.select("node", "root"), workspace)
    with_roots = (
        classes.select("digest", "node", "copies", "first")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    leaders = enable_skew_join(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return with_roots.join(leaders, "root").select(
        "digest", n_links.alias("n_links"), "leader"
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` of an edge list to its component's smallest node, the ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which take roughly
    log(component size) iterations. Each step is a partial aggregation and a join that Spark splits
    if skewed, so the neighbours of a high-degree node are never collected in one task.
    """
    edges = workspace.stage(
        edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
        .filter("high > low")
        .distinct()
    )
    while not _is_star_forest(edges):
        grandparents = _find_parents(edges).withColumnRenamed("high", "low")
        large_star_edges = edges.join(grandparents, "low", "left").select(
            "high", F.coalesce("parent", "low").alias("low")
        )
        child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star_edges = large_star_edges.join(
            _find_parents(large_star_edges), "high"
        ).select(child.alias("high"), F.col("parent").alias("low"))
        edges = workspace.stage(small_star_edges.distinct(), replacing=edges)
    return edges.toDF("node", "root")


def _find_parents(edges: DataFrame) -> DataFrame:
    return enable_skew_join(edges.groupBy("high").agg(F.min("low").alias("parent")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("child")
    )
    return degrees.filter("child and degree > 1").count() == 0
