"""Connected components of a graph that is a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node, component.

    ``edges`` has the long columns a and b, in any direction, repeats and loops allowed.
    Only nodes of an edge between two different nodes appear. The two star operations
    (hang all larger neighbours, then all smaller ones, on the smallest neighbour) are
    repeated until nothing changes, which takes about log(longest chain) rounds. Each
    round is written to the shared checkpoint folder. No component is gathered anywhere.
    """
    current = materialize(_down(edges), "links")
    state = _state(current)
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _down(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = materialize(_down(small.select("e.*")), "links")
        before, state = state, _state(current)
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b")).distinct()


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller one, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def block_labels(linked: np.ndarray) -> np.ndarray:
    """The least index reachable from each index of a small symmetric boolean matrix."""
    n = len(linked)
    labels = np.full(n, -1)
    for i in np.flatnonzero(linked.any(axis=1)):
        if labels[i] < 0:
            front = np.array([i])
            labels[i] = i
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (labels < 0))
                labels[front] = i
    return np.where(labels < 0, np.arange(n), labels)
