"""Profile tables worked out in plain Python from the rows of each split."""

import datetime as dt
import math
from collections import Counter

import pytest

from rateline.plans import jobs


@pytest.fixture(scope="module")
def splits(spark, data_root):
    """The rows of every split of a small folder; dev is train and test together."""
    folder = f"{data_root}/sf0.001"
    a = jobs.analysis(spark, folder)
    rows = {name: a.split(name).collect() for name in ("train", "test", "validation")}
    return folder, rows | {"dev": rows["train"] + rows["test"]}


def test_shapes(spark, splits):
    folder, rows = splits
    got = {r.split: (r.n_rows, r.n_cols) for r in jobs.table_shape(spark, folder).collect()}
    assert got == {name: (len(own), len(own[0])) for name, own in rows.items()}
    assert sum(got[name][0] for name in ("train", "test", "validation")) == jobs.model_input(spark, folder).count()


def test_distinct_keys(spark, splits):
    folder, rows = splits
    got = {r.split: (r.n_movies, r.n_users) for r in jobs.count_distinct_keys(spark, folder).collect()}
    assert got == {name: (len({r.movieId for r in rows[name]}), len({r.userId for r in rows[name]})) for name in ("dev", "validation")}


def test_forty_bins(spark, splits):
    folder, rows = splits
    days = [r.date.replace(tzinfo=dt.timezone.utc).timestamp() for r in rows["dev"]]
    width = (max(days) - min(days)) / 39
    expected = Counter(math.floor(d / width + 0.5) for d in days)
    got = jobs.histogram_by_bins(spark, folder).collect()
    assert sorted(r[-1] for r in got if r[-1]) == sorted(expected.values()) and sum(r[-1] for r in got) == len(days)


def test_leaderboard(spark, splits):
    folder, rows = splits
    names, effects, scores = ["movieId", "userId", "genres", "date", "released"], [], []
    mu = sum(r.rating for r in rows["train"]) / len(rows["train"])

    def predict(r):
        return mu + sum(e.get(r[name], math.nan) for name, e in zip(names, effects))

    for name in [None, *names]:
        if name:
            sums = {}
            for r in rows["train"]:
                sums.setdefault(r[name], []).append(r.rating - predict(r))
            effects.append({key: sum(left) / len(left) for key, left in sums.items()})
        error = math.sqrt(sum((predict(r) - r.rating) ** 2 for r in rows["test"]) / len(rows["test"]))
        scores.append(None if math.isnan(error) else pytest.approx(error, abs=2e-6))
    board = sorted(jobs.rmse_leaderboard(spark, folder).collect())
    assert [r.rmse for r in board[:6]] == scores
    swept = [r for r in jobs.lambda_sweep(spark, folder).collect() if r.rmse is not None]
    assert board[6].rmse == (min(r.rmse for r in swept) if swept else None)
