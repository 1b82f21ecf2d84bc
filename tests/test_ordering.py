"""Exact order statistics against numpy on skewed and spread-out columns."""

import numpy as np

from rateline.operators import ordering


def test_quantiles_match_numpy(spark, monkeypatch):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 10**9, 3000), np.full(2000, 42), rng.normal(0, 1, 1000)])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "x double, g int")
    monkeypatch.setattr(ordering, "SORT_LIMIT", 5)
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = ordering.exact_quantiles(df, "x", qs)
    for q in qs:
        assert abs(got[(None, q)] - float(np.quantile(values, q))) <= 1e-6 * max(1, abs(got[(None, q)]))
    grouped = ordering.exact_quantiles(df, "x", [0.5], group="g", groups=[0, 1, 2, 3])
    for g in range(3):
        assert abs(grouped[(g, 0.5)] - float(np.quantile(values[g::3], 0.5))) < 1e-6 * max(1, abs(grouped[(g, 0.5)]))
    assert grouped[(3, 0.5)] is None


def test_interpolated_quartiles_of_four_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    got = ordering.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    assert [got[(None, q)] for q in [0.25, 0.5, 0.75]] == [1.75, 2.5, 3.25]
