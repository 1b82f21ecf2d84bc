"""Latent factors of users and movies, by alternating least squares.

Given the movies' factors, a user's factors solve a small linear system whose entries are
sums over the user's ratings; then the roles change. Each half-step is therefore one join
and one grouped aggregate, which the map side combines. No user's ratings are gathered,
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.session import materialize


def _half_step(rows: DataFrame, known: DataFrame, known_key: str, key: str, rank: int, lam: float) -> DataFrame:
    """The factors of every ``key`` that fit ``left`` best, given the factors of ``known_key``."""
    cells = [(i, j) for i in range(rank) for j in range(i + 1)]
    sums = rows.join(known, known_key).groupBy(key).agg(
        *(F.expr(f"sum(factors[{i}] * factors[{j}]) AS _{i}_{j}") for i, j in cells),
        *(F.expr(f"sum(factors[{i}] * left) AS _{i}") for i in range(rank)))
    below, beside = (np.array(side) for side in zip(*cells, strict=True))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = frame.iloc[:, 1:].to_numpy()
            matrix = np.zeros((len(found), rank, rank))
            matrix[:, below, beside] = matrix[:, beside, below] = found[:, :len(cells)]
            factors = np.linalg.solve(matrix + lam * np.eye(rank), found[:, len(cells):, None])[..., 0]
            yield pd.DataFrame({key: frame[key], "factors": list(factors)})

    return materialize(sums.mapInPandas(solve, f"{key} long, factors array<double>"), f"{key}-factors")


def fit_factors(rows: DataFrame, rank: int = 6, lam: float = 20.0, passes: int = 5, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Factors of the users and of the movies whose products come closest to ``left``.

    ``rows`` has userId, movieId and left, what a simpler model leaves of the ratings.
    ``lam`` holds the factors of rarely rated movies and of quiet users near zero. The first
    factors are drawn from hashes of the movie ids, so a rerun gives the same.
    """
    rows = materialize(rows.select("userId", "movieId", "left"), "factor-rows")
    start = F.array(*(F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "movieId"), F.lit(20001)) / 10000 - 1 for i in range(rank)))
    movies = rows.select("movieId").distinct().withColumn("factors", start)
    for _ in range(passes):
        users = _half_step(rows, movies, "movieId", "userId", rank, lam)
        movies = _half_step(rows, users, "userId", "movieId", rank, lam)
    return users, movies


def factor_product(rank: int, users: str = "user_factors", movies: str = "movie_factors") -> Column:
    """The inner product of two factor columns; 0 where one is missing."""
    return F.expr("coalesce(" + " + ".join(f"{users}[{i}] * {movies}[{i}]" for i in range(rank)) + ", 0.0D)")
