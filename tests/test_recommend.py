"""Similar movies, latent factors and recommendations against plain Python versions."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rateline.operators import factors, topk


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def plain_similarities(rows):
    """{(movie, other): (sim, n)} of (userId, movieId, rating) rows, both ways."""
    users = defaultdict(dict)
    for user, movie, rating in rows:
        users[user][movie] = rating
    sums = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for rated in users.values():
        mean = sum(rated.values()) / len(rated)
        for a, x in rated.items():
            for b, y in rated.items():
                if a != b:
                    s = sums[a, b]
                    s[0] += 1
                    s[1] += (x - mean) * (y - mean)
                    s[2] += (x - mean) ** 2
                    s[3] += (y - mean) ** 2
    return {pair: (xy / math.sqrt(xx * yy) * n / (n + 100), n) for pair, (n, xy, xx, yy) in sums.items() if n > 1 and xx and yy}


def nearest(sims, movie, among, most):
    found = [(-round(sims[movie, b][0], 9), -sims[movie, b][1], b) for b in among if (movie, b) in sims]
    return [b for s, _, b in sorted(found) if s < 0][:most]


def test_factors_find_a_planted_structure(spark):
    random_ = np.random.default_rng(3)
    users, movies = random_.normal(size=(60, 2)), random_.normal(size=(40, 2))
    rows = [(u, m, float(users[u] @ movies[m])) for u in range(60) for m in range(40) if (u * 7 + m * 3) % 4]
    frame = spark.createDataFrame(rows, "userId long, movieId long, left double")
    tables = factors.fit_factors(frame, rank=2, lam=0.01, passes=8)
    p, q = ({r[0]: np.array(r.factors) for r in t.collect()} for t in tables)
    unseen = [(u, m) for u in range(60) for m in range(40) if not (u * 7 + m * 3) % 4]
    assert max(abs(p[u] @ q[m] - users[u] @ movies[m]) for u, m in unseen) < 0.05
    # The last half-step solves each movie's least squares exactly.
    own = [(p[u], left) for u, m, left in rows if m == 5]
    x, y = np.array([r[0] for r in own]), np.array([r[1] for r in own])
    assert q[5] == pytest.approx(np.linalg.solve(x.T @ x + 0.01 * np.eye(2), x.T @ y))


@pytest.mark.parametrize("block", [50_000, 9])
def test_best_items_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    pick = random.Random(5)
    users = [(u, float(u % 3), [pick.choice([-1.0, 0.0, 0.5, 2.0]) for _ in range(3)]) for u in range(40)]
    items = [(i * 3, [pick.choice([-1.0, 0.0, 1.0]) * (1 + i % 5) for _ in range(3)]) for i in range(60)]
    taken = [(u, i * 3) for u in range(40) for i in range(60) if u == 0 or pick.random() < 0.2] + [(3, 1000)]
    taken = [pair for pair in taken if pair != (0, 9)]
    got = topk.best_items(spark.createDataFrame(users, "user long, start double, vector array<double>"),
                          spark.createDataFrame(items, "item long, vector array<double>"),
                          spark.createDataFrame(taken, "user long, item long"), 5)
    expected = set()
    for user, start, vector in users:
        left = sorted((-(start + np.dot(vector, v)), i) for i, v in items if (user, i) not in set(taken))[:5]
        expected |= {(user, i, -score, rank) for rank, (score, i) in enumerate(left, 1)}
    assert {tuple(r) for r in got.select("user", "item", "score", "rank").collect()} == expected


def test_the_search_in_a_block_stops_early_and_misses_nothing(monkeypatch):
    random_, seen, partition = np.random.default_rng(8), [], np.partition
    ids = random_.permutation(5000)
    vectors = np.round(random_.normal(size=(5000, 3)) * random_.choice([0.1, 1], p=[0.95, 0.05], size=(5000, 1)), 1)
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    ids, vectors = ids[order], vectors[order]
    wanted, needs = np.round(random_.normal(size=(300, 3)), 1), np.where(np.arange(300) % 100, 12, 2500)
    monkeypatch.setattr(np, "partition", lambda row, at: seen.append(len(row)) or partition(row, at))
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(np.ones(300)), pa.array(wanted.tolist()), pa.array(needs)],
                                       ["user", "start", "vector", "need"])
    found = defaultdict(dict)
    for rows in topk._best_of_block(ids, vectors)([batch]):
        for r in rows.to_pylist():
            found[r["user"]][r["item"]] = r["score"]
    for user in range(300):
        scores = 1 + np.array([[wanted[user] @ v] for v in vectors])[:, 0]
        best = np.lexsort((ids, -np.round(scores, 9)))[:needs[user]]
        assert len(found[user]) == needs[user]
        assert sorted(found[user].values()) == pytest.approx(sorted(scores[best]))
    assert sum(seen) < 300 * 5000 / 3


def test_users_of_one_small_partition_are_spread_over_tasks(spark, monkeypatch):
    def search(ids, vectors):
        def run(batches):
            from pyspark import TaskContext
            task = TaskContext.get().partitionId()
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"user": batch.column(0), "item": pa.array([task] * len(batch)),
                                                  "score": pa.array([1.0] * len(batch))})
        return run

    monkeypatch.setattr(topk, "_best_of_block", search)
    monkeypatch.setattr(topk, "TASK_USERS", 10, raising=False)
    users = spark.range(100).coalesce(1).selectExpr("id AS user", "0D AS start", "array(1D) AS vector")
    items = spark.range(3).selectExpr("id AS item", "array(1D) AS vector")
    got = topk.best_items(users, items, spark.createDataFrame([], "user long, item long"), 1)
    assert got.count() == 100 and got.select("item").distinct().count() > 5
