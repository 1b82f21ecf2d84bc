"""Language identification with bit-sliced Bloom filters.

One table of cells stands for a Bloom filter per language: bit l of every cell belongs to
language l. Looking an n-gram up in a few cells and intersecting them gives, at once, all
languages that contain it. A text's hits are counted per language, the hits expected from
false positives are taken off, and the language with the greatest share of hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import map_texts

UNKNOWN = "und"
#: Languages per slice of the filter, as many as a cell has bits.
SLICE = 64
PROBES = 3
#: Grams that a task gathers before it counts them.
GATHERED = 4_000_000

_LETTERS = np.full(256, 32, np.uint8)
for _c in range(128):
    if chr(_c).isalpha():
        _LETTERS[_c] = ord(chr(_c).lower())
_LETTERS[128:] = np.arange(128, 256)


def grams(text: bytes) -> np.ndarray:
    """All runs of four bytes of the text's letters, lower-cased, with one space for anything between words."""
    raw = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    raw = raw[np.append((raw[1:] != 32) | (raw[:-1] != 32), True)]
    if len(raw) < 3:
        return np.zeros(0, np.uint32)
    raw = np.append(raw, np.uint8(32)).astype(np.uint32)
    return raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24


def cells_of(found: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each gram, one row per probe."""
    x = found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return np.stack([((x + np.uint64(i) * step) % np.uint64(cells)).astype(np.int64) for i in range(PROBES)])


@dataclass
class LanguageFilter:
    """The learnt languages, most documents first, and per slice of 64 of them the cells' bits."""

    languages: list[str]
    slices: np.ndarray

    def __post_init__(self):
        filled = [np.unpackbits(s.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(axis=0) for s in self.slices]
        self.false_hits = np.concatenate([*filled, []])[:len(self.languages)] ** PROBES

    def shares(self, text: bytes) -> np.ndarray:
        """Per language the share of the text's grams that it contains, less the expected false hits."""
        found = grams(text)
        places = cells_of(found, self.slices.shape[1])
        used = -(-min(len(self.languages), SLICE) // 8)
        hits = [np.unpackbits(np.bitwise_and.reduce(s[places]).view(np.uint8).reshape(-1, 8)[:, :used], axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64) for s in self.slices]
        share = np.concatenate(hits)[:len(self.languages)] / max(len(found), 1)
        return np.clip((share - self.false_hits) / np.maximum(1 - self.false_hits, 1e-9), 0, 1)


def gram_counts(docs: DataFrame) -> DataFrame:
    """lang, gram and the number of texts of that language that hold it, summed over each task's texts."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[np.ndarray]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, lists in gathered.items():
                found, n = np.unique(np.concatenate(lists), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()),
                                                  pa.array(n, pa.int64())], schema=schema)
            gathered.clear()

        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for lang, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                found = np.unique(grams(text.as_py()))
                gathered.setdefault(lang, []).append(found)
                size += len(found)
                if size > GATHERED:
                    yield from counted()
                    size = 0
        yield from counted()

    texts = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "lang string, gram long, docs long")


def fit_languages(docs: DataFrame, usable: Column, least: float = 0.01, cells: int = 1 << 19) -> LanguageFilter:
    """Learn every language of the usable documents that have a text and a ``lang``.

    A language contains the grams that at least the share ``least`` of its documents hold,
    so foreign phrases and noise stay out however large the corpus is, and a language
    brings at most (grams of a text) / ``least`` of them. ``cells`` fixes the size of the
    filter, which is all that reaches the Spark driver and the tasks.
    """
    known = docs.where(usable).select("lang", "text").where("lang is not null and text is not null")
    sizes = known.groupBy(F.col("lang").cast("string").alias("lang")).count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    slices = np.zeros((-(-len(languages) // SLICE), cells), np.int64)
    if not languages:
        return LanguageFilter([], slices)
    numbers = docs.sparkSession.createDataFrame([(r["lang"], i, r["count"]) for i, r in enumerate(sizes)],
                                                "lang string, number int, size long")
    common = gram_counts(known).groupBy("lang", "gram").agg(F.sum("docs").alias("docs")).join(
        F.broadcast(numbers), "lang").where(F.col("docs") >= F.col("size") * least).select("number", "gram")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = cells_of(batch.column(1).to_numpy(zero_copy_only=False), cells).ravel()
            numbers = np.tile(batch.column(0).to_numpy(zero_copy_only=False), PROBES)
            bits = np.left_shift(np.uint64(1), (numbers % SLICE).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(numbers // SLICE, pa.int32()), pa.array(places, pa.int32()),
                                              pa.array(bits, pa.int64())], ["slice", "cell", "bits"])

    filled = common.mapInArrow(probe, "slice int, cell int, bits long").groupBy("slice", "cell").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    slices[filled["slice"].to_numpy(), filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return LanguageFilter(languages, slices)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1: the share of the text that speaks for the language).

    The whole text counts. A null text or one without any letter is ``und`` with score 0,
    and so is every text when no language was learnt. Equal shares go to the language with
    more learnt documents. Repeated rows each keep a row; a null doc_id stays null.
    """

    def start():
        def work(texts: list[bytes]) -> list[list]:
            names, scores = [], []
            for text in texts:
                share = model.shares(text) if model.languages and any(map(str.isalpha, text.decode())) else None
                best = None if share is None else int(share.argmax())
                names.append(UNKNOWN if best is None else model.languages[best])
                scores.append(0.0 if best is None else float(share[best]))
            return [names, scores]

        return work

    return map_texts(docs, "lang_pred string, score double", start)
