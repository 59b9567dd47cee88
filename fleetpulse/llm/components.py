"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

EDGES = "a long, b long"


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0..n-1 by the edges a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def stars(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges from each node to the smallest one it reaches; nodes are sorted, a and b index them."""
    root = local_roots(len(nodes), a, b)
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], names=["a", "b"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
        yield stars(nodes, index[:len(a)], index[len(a):])


def _linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """One step of the star algorithm of Kiveris et al. (2014).

    Each node links its larger (or its other) neighbours to the least node it knows.
    """
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges, "edges")
    least = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    joined = edges.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge (a, b); component is its smallest node.

    Edges between a node and itself are ignored. Each batch of edges is first contracted to
    stars, so a group of many linked nodes costs one edge a node from then on.
    """
    edges = stored(edges.where("a != b").mapInArrow(_contract, EDGES).distinct(), "edges")
    while True:
        new = stored(_linked_to_least(_linked_to_least(edges, True), False), "stars")
        # Finished when every node links straight to a node that links no further.
        inner = new.select(F.col("b").alias("a")).distinct().join(new, "a", "left_semi")
        many = new.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and many.isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = new


cloudpickle.register_pickle_by_value(sys.modules[__name__])
