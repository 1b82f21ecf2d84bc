"""Stratified sample and covered hold-out: exact sizes, repeatability, coverage."""

import hashlib
import math
from fractions import Fraction

from pyspark.sql import functions as F

from rateline.operators import sampling


def _rows(spark, ratings):
    data = [(u, m, r) for (u, m, r) in ratings]
    return spark.createDataFrame(data, "userId long, movieId long, rating double")


def _brute_sample(ratings, p, seed):
    """Plain per-stratum ranking by digest, computed in Python."""
    values = sorted(r for _, _, r in ratings)
    n = len(values)

    def q(x):
        pos = (n - 1) * x
        lo, hi = math.floor(pos), math.ceil(pos)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)
    breaks = sorted({q(x) for x in [0, 0.25, 0.5, 0.75, 1]})
    interior = breaks[1:-1]
    strata = {}
    for u, m, r in ratings:
        s = sum(1 for b in interior if b < r)
        digest = hashlib.md5(f"{seed}:{u}:{m}".encode()).hexdigest()
        strata.setdefault(s, []).append((digest, u, m))
    picked = set()
    for rows in strata.values():
        rows.sort()
        k = math.ceil(len(rows) * Fraction(str(p)))
        picked.update((u, m) for _, u, m in rows[:k])
    return picked


def test_sample_matches_brute_force_and_ignores_partitioning(spark):
    ratings = [(u, m, float(1 + (u * 7 + m * 3) % 9) / 2 + 0.5) for u in range(1, 60) for m in range(1, 25)]
    df = _rows(spark, ratings)
    want = _brute_sample(ratings, 0.1, 1)
    for parts in (1, 7):
        got = sampling.stratified_sample(df.repartition(parts), "rating", 0.1, 1).where("in_sample")
        assert {(r.userId, r.movieId) for r in got.collect()} == want


def test_refined_prefixes_select_the_same_rows(spark, monkeypatch):
    ratings = [(u, m, float(1 + (u + m) % 5)) for u in range(1, 80) for m in range(1, 40)]
    df = _rows(spark, ratings)
    want = _brute_sample(ratings, 0.3, 5)
    monkeypatch.setattr(sampling, "EXACT_LIMIT", 10)
    monkeypatch.setattr(sampling, "PREFIX_STEP", 1)
    got = sampling.stratified_sample(df, "rating", 0.3, 5).where("in_sample").collect()
    assert {(r.userId, r.movieId) for r in got} == want


def test_eleven_equal_ratings_sample_two(spark):
    df = _rows(spark, [(u, 1, 3.0) for u in range(11)])
    flagged = sampling.stratified_sample(df, "rating", 0.1, 1)
    assert flagged.where("in_sample").count() == 2
    assert {r.stratum for r in flagged.collect()} == {0}


def test_quota_is_exact_decimal():
    assert sampling.quota(100, 0.07) == 7
    assert sampling.quota(11, 0.1) == 2


def test_holdout_keys_are_covered_and_rows_conserved(spark):
    ratings = [(u, m, float(1 + (u * 5 + m) % 5)) for u in range(1, 40) for m in range(1, 15) if (u + m) % 3]
    ratings += [(1000, 1, 4.0)]  # a user with one row: if sampled it must return to training
    df = _rows(spark, ratings)
    labelled = sampling.covered_holdout(df, 0.2, 3, "validation", "dev")
    rows = labelled.collect()
    assert len(rows) == len(ratings)
    assert len({(r.userId, r.movieId) for r in rows}) == len(ratings)
    dev_users = {r.userId for r in rows if r.split == "dev"}
    dev_movies = {r.movieId for r in rows if r.split == "dev"}
    held = [r for r in rows if r.split == "validation"]
    assert held and all(r.userId in dev_users and r.movieId in dev_movies for r in held)
    assert all(r.split == "dev" for r in rows if r.userId == 1000)


def test_semi_join_tests_each_key_separately(spark):
    sampled = _rows(spark, [(1, 2, 3.0), (3, 4, 3.0)])
    rest = _rows(spark, [(1, 4, 3.0), (3, 2, 3.0)])
    kept = sampling.semi_join_known(sampled, rest)
    assert kept.count() == 2
    assert kept.where(F.col("userId") == 1).count() == 1
