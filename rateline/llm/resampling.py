"""Draw the documents that look most like a target collection, by importance resampling.

Words (or runs of words) are hashed into a fixed number of buckets. A bucket's gain is the
logarithm of how much more often the target uses it than the documents do. The gains fit an
array, and a document's weight is their mean over its features. Random noise from a hash of
the id turns the ranking by weight into a random draw in proportion to likeness, which any
rerun repeats.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import Memo, map_texts
from rateline.llm.radix import with_ranks
from rateline.session import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Distinct features that a task counts before it adds them to their buckets.
COUNTED = 300_000


def features(text: bytes, longest: int = 1) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` consecutive words."""
    words = WORD.findall(text.lower())
    runs = [b" ".join(run) for n in range(2, longest + 1) for run in zip(*(words[i:] for i in range(n)), strict=False)]
    return len(words), words + runs


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket, repeats counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros(buckets, np.int64), Counter()

        def add():
            places = [zlib.crc32(f) % buckets for f in seen]
            np.add.at(sums, places, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(features(text.as_py() or b"", longest)[1])
                if len(seen) > COUNTED:
                    add()
        if seen:
            add()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(sums[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousand times the log ratio of each bucket's smoothed shares in the target and the documents, floored."""
    buckets, all_docs, all_target = len(docs), int(docs.sum()), int(target.sum())
    return [math.floor(1000 * math.log(float((t + 1) * (all_docs + buckets)) / float((s + 1) * (all_target + buckets))))
            for s, t in zip(docs.tolist(), target.tolist(), strict=True)]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, fewest: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` of the documents that the draw takes; the others keep a null rank.

    ``docs`` has doc_id and text, ``target`` has text. Returns doc_id, n_features, weight,
    score and rank for every row. Documents with fewer than ``fewest`` words are scored but
    not drawn, nor do they count in the share. A null text has no words and weight 0, and a
    row without doc_id has neither score nor rank. Repeated rows take part one by one;
    equal scores go to the smaller doc_id.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def start():
        gain = Memo(lambda f: gains[zlib.crc32(f) % buckets])

        def work(texts: list[bytes]) -> list[list]:
            rows = []
            for text in texts:
                n_words, found = features(text, longest)
                rows.append((n_words, len(found), sum(map(gain.__getitem__, found)) // max(len(found), 1)))
            return list(zip(*rows, strict=True))

        return work

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialize(map_texts(docs, "n_words long, n_features long, weight long", start).withColumn(
        "score", F.col("weight") + noise), "resampling-scores")

    able = F.col("score").isNotNull() & (F.col("n_words") >= fewest)
    # Scores are whole numbers in a narrow range, so this has a bounded number of rows.
    counts = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).toArrow()
    n = counts["count"].to_numpy()
    take = int(n.sum()) * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not take:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut = int(counts["score"][int(np.searchsorted(n.cumsum(), take))].as_py())
    near = able & (F.col("score") >= cut)
    ranked = with_ranks(scored.where(near).select(*columns), [("score", True), ("doc_id", False)])
    rest = scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank"))).unionByName(rest)
