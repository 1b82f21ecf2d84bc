"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees is fitted on a bounded sample. Each tree halves the
vectors by the direction between two of them until its leaves are small. A query goes down
all trees at once: one priority queue holds the branches not taken, nearest split first,
and yields leaves until enough are visited. All vectors of those leaves are compared
exactly. How many leaves are enough is measured, not guessed: for some queries the true
neighbours are found by brute force, and the visits cover the wanted share of them.

An extra coordinate gives all vectors the same length, so that near by angle means a large
inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.session import materialize

#: Vectors that the trees are fitted on, at most.
SAMPLE = 50_000
#: Queries whose true neighbours tell how many leaves to visit.
AUDITED = 200
TREES = 6
#: Leaves of a tree, whatever the table's size, so that a query sends equally many lists of results.
LEAVES = 32
#: Rows of a leaf, and queries, that one task compares.
BLOCK = 16_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def clean_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows whose embedding can be compared."""
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(usable(F.col("vector")))


@dataclass
class Tree:
    """Inner nodes with a direction, a threshold and two children; a negative child -1-k is leaf k."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), int)
        if not len(self.children):
            return node
        while (open_ := np.flatnonzero(node >= 0)).size:
            at = node[open_]
            right = np.einsum("ij,ij->i", vectors[open_], self.directions[at]) > self.thresholds[at]
            node[open_] = self.children[at, right.astype(int)]
        return -1 - node


def grow(sample: np.ndarray, size: int, random: np.random.Generator) -> Tree:
    """Split a sample until no leaf holds more than ``size`` of it, or all its rows are equal."""
    directions, thresholds, children, leaves = [], [], [], 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        for _ in range(5 if len(rows) > size else 0):
            a, b = sample[random.choice(rows, 2, replace=False)]
            side = sample[rows] @ (a - b)
            middle = np.median(side)
            if (side > middle).any():
                node = len(children)
                directions.append(a - b)
                thresholds.append(middle)
                children.append((0, 0))
                children[node] = split(rows[side <= middle]), split(rows[side > middle])
                return node
        leaves += 1
        return -leaves

    split(np.arange(len(sample)))
    return Tree(np.array(directions), np.array(thresholds), np.array(children, int).reshape(-1, 2))


def visits(trees: list[Tree], query: np.ndarray) -> Iterator[tuple[int, int]]:
    """(tree, leaf) in the order in which a query visits them: nearest untaken branch first."""
    sides = [(t.directions @ query - t.thresholds) if len(t.children) else None for t in trees]
    lengths = [np.linalg.norm(t.directions, axis=1) if len(t.children) else None for t in trees]
    queue = [(-np.inf, i, 0) for i in range(len(trees))]
    while queue:
        far, tree, node = heapq.heappop(queue)
        while node >= 0 and sides[tree] is not None:
            side = sides[tree][node]
            near, other = trees[tree].children[node, ::1 if side <= 0 else -1]
            heapq.heappush(queue, (max(far, abs(side) / lengths[tree][node]), tree, int(other)))
            node = int(near)
        yield tree, -1 - node if node < 0 else 0


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> pd.DataFrame:
    """Each query's best vectors of one block, ties to the smaller id."""
    out = []
    for at in range(0, len(queries), 500):
        scores = queries[at:at + 500] @ vectors.T
        scores[query_ids[at:at + 500, None] == ids[None]] = -np.inf
        n = min(most, len(ids))
        bound = -np.partition(-scores, n - 1, axis=1)[:, n - 1]
        for query, row, low in zip(query_ids[at:at + 500], scores, bound, strict=True):
            near = np.flatnonzero((row >= low) & (row > -np.inf))
            near = near[np.lexsort((ids[near], -row[near]))[:most]]
            out.append((query, ids[near], row[near]))
    return pd.DataFrame(out, columns=["query_id", "vec_ids", "scores"])


FOUND = "query_id long, vec_ids array<long>, scores array<double>"


def _ranked(found: DataFrame, most: int) -> DataFrame:
    rows = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("x"))
    rows = rows.select("query_id", F.col("x.vec_ids").alias("vec_id"), F.col("x.scores").alias("score"))
    rows = rows.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    ranked = rows.groupBy("query_id").agg(F.slice(best, 1, most).alias("best"))
    return ranked.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(float)


def nearest(table: DataFrame, is_query: Column, most: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``most`` nearest rows of each query row: query_id, rank (from 1), vec_id, score.

    ``table`` has vec_id and embedding. Nearest is the largest inner product, in double
    precision; ties go to the smaller vec_id; a query never finds its own id. Rows whose
    vector is null, zero, or has null or non-finite components neither ask nor answer.
    ``recall`` is the share of true neighbours that the number of visited leaves aims at.
    """
    rows = materialize(clean_vectors(table), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    queries = rows.where(is_query)
    if not count or not queries.take(1):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    by_hash = [F.xxhash64("vec_id"), "vec_id"]
    sample = _stack(rows.orderBy(*by_hash).limit(SAMPLE).toPandas()["vector"])

    def lengthened(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    random = np.random.default_rng(11)
    trees = [grow(lengthened(sample), max(8, len(sample) // LEAVES), random) for _ in range(TREES)]

    audited = queries.orderBy(*by_hash).limit(AUDITED).toPandas()
    asked, asked_ids = _stack(audited["vector"]), audited["vec_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in batches:
            yield _best(asked, asked_ids, _stack(block["vector"]), block["vec_id"].to_numpy(), most)

    true = _ranked(rows.mapInPandas(compare, FOUND), most).join(rows, "vec_id").select("query_id", "vector").toPandas()
    needed = []
    for query_id, group in true.groupby("query_id"):
        homes = np.stack([t.leaves(lengthened(_stack(group["vector"]))) for t in trees], axis=1)
        order = {visit: n for n, visit in enumerate(visits(trees, np.append(asked[asked_ids == query_id][0], 0.0)), 1)}
        needed += [min(order[tree, leaf] for tree, leaf in enumerate(home)) for home in homes.tolist()]
    enough = int(np.quantile(needed, recall, method="higher")) if needed else 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in batches:
            leaves = [t.leaves(lengthened(_stack(block["vector"]))) for t in trees]
            yield pd.concat([block.assign(tree=i, leaf=leaf) for i, leaf in enumerate(leaves)])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in batches:
            asked = [[(t, leaf) for (t, leaf), _ in zip(visits(trees, np.append(v, 0.0)), range(enough), strict=False)]
                     for v in block["vector"]]
            yield block.assign(visit=[[{"tree": t, "leaf": leaf} for t, leaf in a] for a in asked])

    placed = rows.mapInPandas(place, "vec_id long, vector array<double>, tree int, leaf int")
    asking = queries.mapInPandas(ask, "vec_id long, vector array<double>, visit array<struct<tree:int,leaf:int>>")
    asking = asking.select("vec_id", "vector", "visit.tree", "visit.leaf").select(
        "vec_id", "vector", F.explode(F.arrays_zip("tree", "leaf")).alias("v")).select("vec_id", "vector", "v.tree", "v.leaf")
    # Long leaves and long lists of queries are cut into blocks; each pair of blocks is compared in a task of its own.
    sides = []
    for side in (placed, asking):
        side = materialize(side, "leaves")
        blocks = side.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        sides.append((side, blocks))
    (placed, row_blocks), (asking, query_blocks) = sides
    both = row_blocks.withColumnRenamed("blocks", "row_blocks").join(
        query_blocks.withColumnRenamed("blocks", "query_blocks"), ["tree", "leaf"])
    both = materialize(both, "leaf-blocks")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        side = side.join(both, ["tree", "leaf"])
        side = side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).select(
            "tree", "leaf", "row_block", "query_block", "vec_id", "vector")

    def meet(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame(columns=["query_id", "vec_ids", "scores"])
        return _best(_stack(queries["vector"]), queries["vec_id"].to_numpy(), _stack(rows["vector"]), rows["vec_id"].to_numpy(), most)

    keys = ["tree", "leaf", "row_block", "query_block"]
    found = dealt(placed, "row_block", "query_block").groupBy(*keys).cogroup(
        dealt(asking, "query_block", "row_block").groupBy(*keys)).applyInPandas(meet, FOUND)
    return _ranked(found, most)
