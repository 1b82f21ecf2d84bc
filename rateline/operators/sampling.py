"""Exact, repeatable stratified sampling and the covered hold-out split.

Rows are stratified by the quartile breaks of the target and, within a stratum, the
``ceil(n_s * p)`` rows with the smallest MD5 of ``'seed:key1:key2'`` are sampled
(equal digests fall to the smaller key). The result depends only on the data, never on
partitioning or on the order rows arrive in.

No stratum is ranked in one task. For each stratum the sampled set is "every row up to
a threshold (digest, key)"; the threshold is found from counts of rows per (stratum,
digest prefix), refining the prefix inside the single bucket that holds the quota
boundary until that bucket is small, and only then ranking the rows of that bucket.
The flag is then a comparison with one literal per stratum.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.operators.ordering import quantiles_from_counts, value_counts
from rateline.operators.relational import keep_known
from rateline.session import materialize

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
PREFIX_STEP = 3
EXACT_LIMIT = 200_000


def stratum_column(target: str, breaks: list[float]) -> Column:
    """Number of interior breaks strictly below the target value."""
    interior = breaks[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + F.when(F.col(target) > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def digest_column(seed: int, key: list[str]) -> Column:
    """Lowercase hex MD5 of the UTF-8 text 'seed:key1:key2...'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))


def quota(n: int, p: float | str | Fraction) -> int:
    """ceil(n * p) with p taken as an exact decimal."""
    frac = p if isinstance(p, Fraction) else Fraction(str(p))
    return min(n, math.ceil(n * frac))


def _stratum_of(value: float, breaks: list[float]) -> int:
    return sum(1 for b in breaks[1:-1] if value > b)


def stratified_sample(df: DataFrame, target: str = "rating", p: float = 0.1, seed: int = 1,
                      key: list[str] = ("userId", "movieId")) -> DataFrame:
    """Add ``stratum`` and ``in_sample`` to every row of ``df``.

    ``target`` has few distinct values. ``df`` should be a stored table: it is scanned for
    the value counts and then for each round of digest counts, which read only the key and
    the target. Digests are computed again in each scan, which costs less than a copy of the table.
    """
    key = list(key)
    pairs = value_counts(df, target).get(None, [])
    breaks = sorted(set(quantiles_from_counts(pairs, QUARTILES).values())) if pairs else []
    sizes: dict = {}
    for v, n in pairs:
        st = _stratum_of(v, breaks)
        sizes[st] = sizes.get(st, 0) + n
    flagged = df.withColumn("stratum", stratum_column(target, breaks)).withColumn("_digest", digest_column(seed, key))
    quotas = {st: quota(n, p) for st, n in sizes.items()}
    thresholds = _thresholds(flagged, key, quotas, sizes)
    types = [flagged.schema["_digest"].dataType] + [flagged.schema[k].dataType for k in key]
    everything = [st for st, thr in thresholds.items() if thr == "all"]
    bound = None
    for st, thr in thresholds.items():
        if thr == "all":
            continue
        value = F.struct(*[F.lit(v).cast(t).alias(f"_{i}") for i, (v, t) in enumerate(zip(thr, types))])
        bound = (F.when(F.col("stratum") == F.lit(st), value) if bound is None
                 else bound.when(F.col("stratum") == F.lit(st), value))
    order = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(["_digest", *key])])
    in_sample = F.col("stratum").isin(everything) if everything else F.lit(False)
    if bound is not None:
        in_sample = in_sample | F.coalesce(order <= bound, F.lit(False))
    return flagged.withColumn("in_sample", in_sample).drop("_digest")


def _thresholds(flagged: DataFrame, key: list[str], quotas: dict, sizes: dict) -> dict:
    """Per stratum, the (digest, key...) of its last sampled row, or 'all'."""
    out: dict = {}
    # stratum -> (prefix length, prefix value or None, rows still needed, rows in bucket)
    open_strata: dict = {}
    for s, q in quotas.items():
        if q <= 0:
            continue
        if q >= sizes[s]:
            out[s] = "all"
        else:
            open_strata[s] = (0, None, q, sizes[s])
    while open_strata:
        if sum(v[3] for v in open_strata.values()) <= EXACT_LIMIT or any(
                v[0] >= 32 for v in open_strata.values()):
            out.update(_rank_boundary(flagged, key, open_strata))
            break
        member = _boundary_member(open_strata)
        length = min(32, max(v[0] for v in open_strata.values()) + PREFIX_STEP)
        counts = (flagged.where(member)
                  .groupBy("stratum", F.substring("_digest", 1, length).alias("_prefix"))
                  .count().collect())
        per: dict = {}
        for r in counts:
            per.setdefault(r["stratum"], []).append((r["_prefix"], r["count"]))
        nxt = {}
        for s, (_, _, need, _) in open_strata.items():
            cum = 0
            for prefix, n in sorted(per.get(s, [])):
                if cum + n >= need:
                    nxt[s] = (length, prefix, need - cum, n)
                    break
                cum += n
        open_strata = nxt
    return out


def _boundary_member(open_strata: dict) -> Column:
    cond = F.lit(False)
    for s, (length, prefix, _, _) in open_strata.items():
        c = F.col("stratum") == F.lit(s)
        if prefix is not None:
            c = c & (F.substring("_digest", 1, length) == F.lit(prefix))
        cond = cond | c
    return cond


def _rank_boundary(flagged: DataFrame, key: list[str], open_strata: dict) -> dict:
    """Exact ranking inside the (small) boundary buckets."""
    from pyspark.sql import Window

    member = _boundary_member(open_strata)
    need = F.lit(None).cast("bigint")
    for s, (_, _, n, _) in open_strata.items():
        need = F.when(F.col("stratum") == F.lit(s), F.lit(n)).otherwise(need)
    w = Window.partitionBy("stratum").orderBy("_digest", *key)
    rows = (flagged.where(member)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == need)
            .select("stratum", "_digest", *key).collect())
    return {r["stratum"]: tuple([r["_digest"], *[r[k] for k in key]]) for r in rows}


def covered_holdout(df: DataFrame, p: float, seed: int, held: str, kept: str,
                    target: str = "rating", key: list[str] = ("userId", "movieId"),
                    cover: list[str] = ("movieId", "userId")) -> DataFrame:
    """Label rows ``held`` or ``kept``: a sampled row is held out only when each of its
    ``cover`` keys occurs among the unsampled rows; all other rows are kept.

    The test runs once against the unsampled rows alone, so no row is lost and every
    held-out key also occurs among the kept rows. The sample's own columns, stratum and
    in_sample, stay.
    """
    flagged = stratified_sample(df, target, p, seed, key)
    # Keys without any unsampled row are few, so they are found in one pass and then joined by broadcast.
    groups = flagged.groupingSets([[F.col(c)] for c in cover], *cover).agg(
        F.bool_and("in_sample").alias("_alone"), *(F.grouping(c).alias(f"_without_{c}") for c in cover))
    alone = materialize(groups.where("_alone"), "sampled-keys")
    out, known = flagged, F.col("in_sample")
    for c in cover:
        own = alone.where((F.col(f"_without_{c}") == 0) & F.col(c).isNotNull())
        out = out.join(own.select(c, F.lit(True).alias(f"_alone_{c}")), c, "left")
        known = known & F.col(c).isNotNull() & F.col(f"_alone_{c}").isNull()
    return out.select(*flagged.columns, F.when(known, F.lit(held)).otherwise(F.lit(kept)).alias("split"))


def semi_join_known(sampled: DataFrame, rest: DataFrame, cover: list[str] = ("movieId", "userId")) -> DataFrame:
    """Sampled rows whose every cover key occurs among the rest (one test per key)."""
    return keep_known(sampled, rest, list(cover))
