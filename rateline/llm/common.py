"""Helpers that the operators share: running work over texts, caches, hold-outs."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Memo(dict):
    """A worker's cache of a function of one string.

    It is emptied when it holds ``limit`` entries, and long keys are never kept, so its
    memory is bounded whatever the texts hold.
    """

    def __init__(self, make: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def kept_by_worker(key: tuple, make: Callable):
    """``make()``, or what an earlier task of this Python worker made for the same key.

    Tasks get their own copy of the library's code, so the value lives in a module of its
    own. Only the latest key's value is kept.
    """
    kept = vars(sys.modules.setdefault("rateline_worker_cache", types.ModuleType("rateline_worker_cache")))
    if kept.get("key") != key:
        kept.update(key=key, value=make())
    return kept["value"]


def map_texts(docs: DataFrame, schema: str, start: Callable[[], Callable], keep: str = "doc_id") -> DataFrame:
    """Run a function over every text, in Arrow batches.

    ``start()`` runs once per task, so that models are loaded once; it returns a function
    from a list of texts (UTF-8 bytes, null as empty) to a list of columns. The result has
    the column ``keep`` (as long) followed by ``schema``. Other columns of ``docs`` are
    never read.
    """
    head = docs.select(F.col(keep).cast("long").alias(keep), F.col("text").cast("string").alias("text"))
    frame_schema = f"{keep} long, {schema}"
    arrow = to_arrow(docs, frame_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
                columns = [pa.array(c, f.type) for c, f in zip(work(texts), list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return head.mapInArrow(run, frame_schema)


def to_arrow(df: DataFrame, schema: str) -> pa.Schema:
    """The Arrow schema of a DDL string."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text leaves remainder ``fold``; false for a null id."""
    crc = F.crc32(doc_id.cast("string").cast("binary"))
    return F.coalesce(crc % F.lit(folds) == F.lit(fold), F.lit(False))


def labelled_sample(labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """At most ``most`` labelled ids (doc_id, label), the first by hash, so any order of rows gives the same."""
    rows = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    return rows.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
