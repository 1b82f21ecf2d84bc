"""Joins and set operations of the analysis.

No join here forces a broadcast: the dimension and key tables grow with the data, so
adaptive execution picks broadcast or shuffle from their measured size at run time
and splits skewed partitions (hot users and movies) of shuffled joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.functions import columns as C

MODEL_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres", "date", "released"]


def join_movies(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join of current ratings to the movie table; orphans keep null title and genres."""
    return (current.select("userId", "movieId", "rating", "timestamp")
            .join(movies.select("movieId", "title", "genres"), "movieId", "left")
            .select("userId", "movieId", "rating", "timestamp", "title", "genres"))


def derive_features(rated: DataFrame) -> DataFrame:
    """Append the rating week (``date``) and the release year (``released``)."""
    return rated.withColumns({
        "date": C.round_to_week("timestamp"),
        "released": C.release_year("title"),
    })


def join_null_safe(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Equi-join on ``columns`` in which nulls match nulls; keeps ``left``'s key columns."""
    r = right.select(*[F.col(c).alias(f"_k_{c}") for c in columns],
                     *[c for c in right.columns if c not in columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in columns])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_k_{c}" for c in columns])


def keep_known(rows: DataFrame, reference: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose value of each key occurs in ``reference``; one separate test per key."""
    out = rows
    for key in keys:
        out = out.join(reference.select(key).distinct(), key, "left_semi")
    return out


def anti_join_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``rows`` with no equal row in ``kept`` over all shared columns, nulls equal."""
    shared = [c for c in rows.columns if c in kept.columns]
    return join_null_safe(rows, kept.select(*shared), shared, "left_anti")


def union_rows(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def head_rows(df: DataFrame, order: list[str], n: int = 6) -> DataFrame:
    """First ``n`` rows in key order, numbered from 1 by ``position``."""
    top = df.orderBy(*order).limit(n)
    from pyspark.sql import Window
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", *df.columns))
