"""The items that suit each user best, by inner product, without comparing all with all.

Items are cut into blocks by falling norm. A product cannot exceed the product of the
norms, so a user whose present best beats that bound for the next block needs no more of
them. The same bound ends the search within a block. Every block has a bounded size, and
what a user already has is taken out by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateline.session import materialize

#: Items that are sent to the tasks at once.
BLOCK = 50_000
#: Items of a block that every user is compared with.
FIRST = 1024
#: Users that a task serves.
TASK_USERS = 5000
#: Users whose products a task computes at once.
USERS = 256


def _norm(vector: str):
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _best_of_block(ids: np.ndarray, vectors: np.ndarray):
    """Task function: each user's ``need`` best items of a block sorted by falling norm; equal scores go to smaller ids.

    Users see the first items, then four times as many, until no later item can reach their last one."""
    norms = np.linalg.norm(vectors, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for offset in range(0, whole.num_rows, USERS):
                batch = whole.slice(offset, USERS)
                users, starts, needs = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
                wanted, needs = np.array(batch.column(2).to_pylist()), np.minimum(needs, len(ids))
                reach, open_, seen, found = np.linalg.norm(wanted, axis=1), np.arange(len(users)), FIRST, []
                while len(open_):
                    later = []
                    rest = norms[seen] * (1 + 1e-9) + 1e-12 if seen < len(ids) else -np.inf
                    ready = open_[needs[open_] <= seen]
                    for user, row in zip(ready, starts[ready, None] + wanted[ready] @ vectors[:seen].T, strict=True):
                        need = needs[user]
                        least = np.partition(row, -need)[-need]
                        if seen < len(ids) and least <= starts[user] + reach[user] * rest:
                            later.append(user)
                            continue
                        above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                        picked = np.concatenate([above, equal[np.argsort(ids[equal])][:need - len(above)]])
                        found.append((np.full(len(picked), users[user]), ids[picked], row[picked]))
                    open_ = np.concatenate([open_[needs[open_] > seen], np.array(later, dtype=int)])
                    seen *= 4
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["user", "item", "score"])

    return run


def best_items(users: DataFrame, items: DataFrame, taken: DataFrame, k: int) -> DataFrame:
    """The ``k`` items of greatest score for each user, without those taken: user, item, score and rank.

    ``users`` has user, start and vector, ``items`` has item and vector, and ``taken`` has
    distinct (user, item). A score is start plus the product of both vectors. Equal scores
    go to the smaller item. Fewer items come back when no more are left.
    """
    blocks = -(-items.count() // BLOCK)
    if not blocks:
        return users.select("user", F.lit(None).cast("long").alias("item"), F.lit(None).cast("double").alias("score"),
                            F.lit(None).cast("int").alias("rank")).limit(0)
    items = materialize(items.withColumn("norm", _norm("vector")).repartitionByRange(blocks, F.desc("norm"), "item").withColumn(
        "block", F.spark_partition_id()), "item-blocks")
    bounds = items.groupBy("block").agg(F.max("norm").alias("norm")).orderBy("block").collect()
    had = materialize(taken.join(items.select("item", "block"), "item").groupBy("user", "block").count(), "items-taken")
    # A user takes few bytes but much work, so the number of tasks follows from the users.
    best, waiting, tasks = None, users, max(1, -(-users.count() // TASK_USERS))
    for i, (block, _) in enumerate(bounds):
        own = items.where(F.col("block") == block).orderBy(F.desc("norm"), "item").select("item", "vector").toArrow()
        # Of a user's k + n best items, at most n are among the n taken ones of the block.
        asked = waiting.join(had.where(F.col("block") == block), "user", "left").select(
            "user", "start", "vector", (F.lit(k) + F.coalesce("count", F.lit(0))).alias("need")).repartition(tasks, "user")
        search = _best_of_block(own["item"].to_numpy(), np.array(own["vector"].to_pylist()))
        found = asked.mapInArrow(search, "user long, item long, score double").join(taken, ["user", "item"], "left_anti")
        found = found if best is None else found.unionByName(best.drop("rank"))
        rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
        best = materialize(found.withColumn("rank", rank).where(F.col("rank") <= k), "best-items")
        if i + 1 < len(bounds):
            full = best.where(F.col("rank") == k).select("user", F.col("score").alias("last"))
            reach = F.col("start") + _norm("vector") * F.lit(bounds[i + 1]["norm"]) * (1 + 1e-12)
            waiting = materialize(waiting.join(full, "user", "left").where(F.col("last").isNull() | (reach >= F.col("last"))).drop(
                "last"), "users-waiting")
            if waiting.isEmpty():
                break
    return best
