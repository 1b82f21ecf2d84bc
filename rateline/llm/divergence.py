"""How the vocabularies of a corpus's sources differ, per language.

The text of a term is written once where it is found and does not travel with the counts:
these are shuffled by a digest of fixed width. Text is joined back to the terms that stay,
where the least and the greatest text of a digest tell whether two terms share it. Such
digests are split by text, so all counts are exact whatever the digests do.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateline.session import materialize

TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Distinct terms that a task counts before it passes the counts on.
COUNTED = 400_000
#: Terms, and sources, that meet in one task when sources are compared.
TERMS, SOURCES = 4096, 64
SCALE = 10**9
KEY = ["lang_no", "digest", "part"]


def number_groups(texts: DataFrame) -> DataFrame:
    """Every (lang, source) with the fixed-width numbers lang_no and group_no, which no two share."""
    groups = materialize(texts.select("lang", "source").distinct(), "source-groups")
    for salt in count():
        numbered = groups.withColumns({"lang_no": F.xxhash64(F.lit(salt), "lang"),
                                       "group_no": F.xxhash64(F.lit(salt), "lang", "source")})
        langs, lang_nos, rows, group_nos = numbered.agg(*(F.count_distinct(c) for c in ("lang", "lang_no")), F.count("*"),
                                                        F.count_distinct("group_no")).first()
        if langs == lang_nos and rows == group_nos:
            return numbered.withColumn("salt", F.lit(salt))


def count_terms(texts: DataFrame, digest_bits: int = 64) -> DataFrame:
    """lang_no, group_no, digest, term, n and docs: the terms that each task finds per group.

    ``n`` counts occurrences, ``docs`` the texts that hold the term.
    """
    schema = pa.schema([("lang_no", pa.int64()), ("group_no", pa.int64()), ("digest", pa.int64()),
                        ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang_no, group_no), (n, docs) in found.items():
                digests = np.fromiter((xxhash.xxh64_intdigest(t) for t in docs), np.uint64, len(docs))
                digests = (digests >> np.uint64(64 - digest_bits)).view(np.int64)
                columns = [[lang_no] * len(docs), [group_no] * len(docs), digests, pa.array(list(docs), pa.binary()).cast(pa.string()),
                           [n[t] for t in docs], list(docs.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            found.clear()

        for batch in batches:
            for lang_no, group_no, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = TERM.findall(text.lower())
                n, docs = found[lang_no, group_no]
                size -= len(docs)
                n.update(terms)
                docs.update(set(terms))
                size += len(docs)
                if size > COUNTED:
                    yield from counted()
                    size = 0
        yield from counted()

    return texts.select("lang_no", "group_no", F.col("text").cast("binary")).mapInArrow(
        run, "lang_no long, group_no long, digest long, term string, n long, docs long")


def keep_terms(found: DataFrame, fewest: int) -> tuple[DataFrame, DataFrame]:
    """The terms that at least ``fewest`` texts of their language hold, and their count per group.

    Both are keyed by lang_no, digest and part; part is 0 unless several terms of a language
    share the digest. The first also has term, the second group_no and n.
    """
    often = found.groupBy("lang_no", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= fewest)
    often = materialize(often.select("lang_no", "digest"), "frequent-digests")
    named = materialize(found.join(often, ["lang_no", "digest"], "left_semi").groupBy("lang_no", "digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")), "frequent-terms")
    alone = named.where("term = last").select("lang_no", "digest", F.lit(0).alias("part"), "term")
    sums = found.select("lang_no", "digest", "group_no", "n").join(alone.drop("term"), ["lang_no", "digest"])
    shared = named.where("term < last").select("lang_no", "digest")
    if not shared.isEmpty():
        apart = found.join(shared, ["lang_no", "digest"], "left_semi").groupBy("lang_no", "digest", "term").agg(
            F.sum("docs").alias("docs"))
        part = F.row_number().over(Window.partitionBy("lang_no", "digest").orderBy("term"))
        apart = materialize(apart.withColumn("part", part).where(F.col("docs") >= fewest).drop("docs"), "split-terms")
        sums = sums.unionByName(found.drop("docs").join(apart, ["lang_no", "digest", "term"]).select(*sums.columns))
        alone = alone.unionByName(apart)
    return alone, materialize(sums.groupBy(*KEY, "group_no").agg(F.sum("n").alias("n")), "term-counts")


def _share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + 5) / (total + 5 * terms)) in exact whole numbers; 0 if no term is kept."""
    return F.expr(f"if(terms = 0, 0, 1 + cast({n} + 5 AS decimal(20)) * {SCALE} div ({total} + 5 * terms))")


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Per couple of sources the sum of |p - q| over the rows' terms, less what the terms would add if both lacked them."""
    place, sources = pd.factorize(rows["place"])
    absent = np.zeros(len(sources), np.int64)
    absent[place] = rows["absent"]
    real = rows["digest"].notna().to_numpy()
    term = rows[real].groupby(["digest", "part"]).ngroup().to_numpy()
    shares = np.repeat(absent[:, None], term.max(initial=-1) + 1, axis=1)
    shares[place[real], term] = rows["p"][real]
    apart = [np.abs(shares - own).sum(axis=1) - len(own) * np.abs(absent - base) for own, base in zip(shares, absent, strict=True)]
    n = len(sources)
    out = pd.DataFrame({"lang_no": rows["lang_no"].iloc[0], "place": np.repeat(sources, n), "other": np.tile(sources, n),
                        "value": np.concatenate(apart)})
    across = out["place"] // SOURCES != out["other"] // SOURCES
    return out[(across == (rows["low"].iloc[0] != rows["high"].iloc[0])) & (out["place"] != out["other"])]


def compare_sources(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """lang_no, place, other, value: how far apart any two sources of a language are.

    Terms are cut into blocks and sources into tiles; a task compares two tiles over one
    block. Terms that neither source has are not visited, but added as a whole.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int")
    places = groups.select("lang_no", "group_no", "place", "absent", "total", "terms", blocks.alias("blocks"),
                           F.ceil(F.col("sources") / SOURCES).cast("int").alias("tiles"))
    block = F.pmod(F.xxhash64("digest", "part"), F.col("blocks")).cast("int")
    columns = ["lang_no", "place", "absent", "tiles", "block", "digest", "part", "p"]
    # Every source needs a row in every block, also where it has none of the terms.
    lacking = places.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "digest": F.lit(None).cast("long"),
                                  "part": F.lit(0), "p": F.col("absent")})
    rows = counts.join(places, ["lang_no", "group_no"]).withColumns({"block": block, "p": _share("n", "total")})
    rows = rows.select(*columns).unionByName(lacking.select(*columns))
    own = F.floor(F.col("place") / SOURCES).cast("int")
    rows = rows.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns(
        {"low": F.least("tile", own), "high": F.greatest("tile", own)}).drop("tile", "tiles")
    found = rows.groupBy("lang_no", "block", "low", "high").applyInPandas(
        _distances, "lang_no long, place int, other int, value long")
    summed = found.groupBy("lang_no", "place", "other").agg(F.sum("value").alias("value"))
    ends = [groups.select("lang_no", "terms", F.col("place").alias(name), F.col("absent").alias(f"{name}_absent"))
            for name in ("place", "other")]
    return summed.join(ends[0], ["lang_no", "place"]).join(ends[1].drop("terms"), ["lang_no", "other"]).select(
        "lang_no", "place", "other", F.expr("value + terms * abs(place_absent - other_absent)").alias("value"))


def audit_sources(docs: DataFrame, fewest: int = 30, most: int = 50, digest_bits: int = 64) -> DataFrame:
    """Compare every source with the others of its language, and name the terms it overuses.

    ``docs`` has text, lang and source, of which nulls count as empty. A language keeps the
    terms that at least ``fewest`` of its texts hold. Returns lang, source, part, item,
    value and rank. Part ``pair`` has the other sources, most different first; part
    ``term`` has at most ``most`` terms whose share in the source exceeds that in the
    language. Equal values go by item. Repeated rows count each time; a language with one
    source has no pairs.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    groups = number_groups(texts)
    salt = groups.select("salt").first()
    salt = F.lit(0 if salt is None else salt["salt"])
    found = materialize(count_terms(texts.select(
        F.xxhash64(salt, "lang").alias("lang_no"), F.xxhash64(salt, "lang", "source").alias("group_no"), "text"), digest_bits), "terms-found")
    terms, counts = keep_terms(found, fewest)

    of_lang = Window.partitionBy("lang_no")
    groups = groups.join(counts.groupBy("group_no").agg(F.sum("n").alias("total")), "group_no", "left").join(
        terms.groupBy("lang_no").agg(F.count("*").alias("terms")), "lang_no", "left").na.fill(0, ["total", "terms"])
    groups = materialize(groups.withColumns({
        "place": F.row_number().over(of_lang.orderBy("source")) - 1, "sources": F.count("*").over(of_lang),
        "lang_total": F.sum("total").over(of_lang), "absent": _share("0", "total")}), "source-sizes")

    names = groups.select("lang_no", "place", "lang", "source")
    pairs = compare_sources(groups, counts).join(names, ["lang_no", "place"]).join(
        names.select("lang_no", F.col("place").alias("other"), F.col("source").alias("item")), ["lang_no", "other"])

    in_lang = counts.groupBy(*KEY).agg(F.sum("n").alias("lang_n"))
    sizes = groups.select("group_no", "lang", "source", "total", "lang_total", "terms")
    over = counts.join(in_lang, KEY).join(sizes, "group_no").withColumn("value", _share("n", "total") - _share("lang_n", "lang_total"))
    by_value = Window.partitionBy("group_no").orderBy(F.desc("value"))
    over = over.where("value > 0").select(*KEY, "group_no", "lang", "source", "value", F.rank().over(by_value).alias("near"))
    over = over.where(F.col("near") <= most).join(terms.withColumnRenamed("term", "item"), KEY)

    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    over = over.withColumns({"part": F.lit("term"), "rank": ranked}).where(F.col("rank") <= most)
    return pairs.withColumns({"part": F.lit("pair"), "rank": ranked}).select(*columns).unionByName(over.select(*columns))
