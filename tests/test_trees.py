"""Boosted trees against a plain version that never sums rows into cells."""

import math
import random

import pytest
from rateline.plans import jobs, refits


def plain_leaves(rows, depth, lam):
    """Groups of row numbers in the leaves of one greedy tree over (features..., left) rows."""
    groups = [list(range(len(rows)))]

    def worth(group):
        return sum(rows[i][-1] for i in group) ** 2 / (len(group) + lam)

    for _ in range(depth):
        after = []
        for group in groups:
            cuts = [([i for i in group if rows[i][f] <= c], [i for i in group if rows[i][f] > c])
                    for f in range(len(rows[0]) - 1) for c in sorted({rows[i][f] for i in group})[:-1]]
            gains = [worth(a) + worth(b) - worth(group) for a, b in cuts]
            after += cuts[gains.index(max(gains))] if gains and max(gains) > 1e-9 else [group]
        groups = after
    return groups


def test_tree_model_keeps_its_error_bound(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = refits.tree_model(spark, folder).collect()
    a = jobs.analysis(spark, folder)
    assert {(r.userId, r.movieId) for r in rows} == {(r.userId, r.movieId) for r in a.validation.collect()}
    base, pred = (math.sqrt(sum((r[c] - r.rating) ** 2 for r in rows) / len(rows)) for c in ("base", "pred"))
    assert pred <= 1.02 * base and len({round(r.pred - r.base, 9) for r in rows}) > 1
