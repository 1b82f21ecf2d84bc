"""Remove passages that recur anywhere in a collection of documents.

A window is a fixed number of consecutive words. Every word is removed that lies in a
window whose words also start at another place, in the same document or another one.

1. Each window has an anchor: of the short word runs inside it, the one with the least
   hash. Equal windows have equal anchors, and neighbours mostly share theirs, so the few
   anchors that occur more than once confirm where passages can recur.
2. Windows with such an anchor are counted by hash. A window counted once carries its only
   place with it, so the exceptions are known without a join.
3. The recurring passages of each shard of documents are compiled into an Aho-Corasick
   automaton, and the shard's documents stream through it to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import to_arrow

ANCHOR_WORDS = 12
#: The broadcast bitmap of recurring anchors always has this many bits (16 MB). Where many more anchors
#: recur it sifts less, and more windows are counted; the result stays the same.
BITMAP_BITS = 27
SHARD = 200
BASE = 0x9E3779B97F4A7C15 - 2  # odd and 3 modulo 8, so that its powers have a long period


class Windows:
    """Hashes of a text's windows, from sums of powers over its characters."""

    def __init__(self, size: int):
        self.size, self.span = size, min(ANCHOR_WORDS, size)
        self.letters = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64, endpoint=False)
        self.up = self.down = np.ones(1, np.uint64)

    def runs(self, words: list[bytes], size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        text = np.frombuffer(b" ".join(words), np.uint8)
        if len(text) > len(self.up):
            steps = np.full(2 * len(text), BASE, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(BASE, -1, 2**64)
            self.down = np.multiply.accumulate(steps)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[text] * self.up[:len(text)])])
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        first, last = starts[:len(words) - size + 1], ends[size - 1:]
        hashes = (sums[last] - sums[first]) * self.down[first]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(32))

    def anchors(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the short runs, and for each window the index of its anchor among them."""
        least = runs = self.runs(words, self.span)
        places, left = np.arange(len(runs)), self.size - self.span
        step = 1
        while left:
            step = min(step, left)
            take = least[step:] < least[:-step]
            least = np.where(take, least[step:], least[:-step])
            places = np.where(take, places[step:], places[:-step])
            left -= step
            step *= 2
        return runs, places


def _bit(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def recurring_anchors(docs: DataFrame, size: int) -> np.ndarray:
    """The bitmap of the anchors that occur more than once in all documents."""
    schema = "anchor long, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                if len(words) >= size:
                    runs, places = windows.anchors(words)
                    found.append(runs[np.unique(places)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    bit = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, schema)
    bits = rows.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(bit.alias("bit"))
    parts = bits.groupBy(F.shiftright("bit", 5).cast("int").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(2 ** (BITMAP_BITS - 5), "<u4")
    bitmap[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _candidates(windows: Windows, words: list[bytes], bitmap: np.ndarray) -> np.ndarray:
    """Places of the windows whose anchor may recur."""
    runs, places = windows.anchors(words)
    bits = _bit(runs)
    return np.flatnonzero((bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)[places])


def lone_windows(texts: DataFrame, size: int, bitmap) -> DataFrame:
    """text_key and places of the windows that pass the bitmap and yet occur only once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
            column = batch.column(1).cast(pa.binary())
            for key, row, n in zip(distinct.tolist(), first.tolist(), copies.tolist(), strict=True):
                words = (column[row].as_py() or b"").split()
                if len(words) >= size:
                    places = _candidates(windows, words, bitmap.value)
                    if len(places):
                        hashes = windows.runs(words, size)[places].view(np.int64)
                        where = places << 1 | (n > 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(hashes), pa.array(np.full(len(places), key)), pa.array(where)],
                            ["window", "text_key", "place"])

    # The lowest bit of place says that the text itself is repeated.
    rows = texts.select("text_key", "text").mapInArrow(run, "window long, text_key long, place long")
    counted = rows.groupBy("window").agg(
        F.count("*").alias("n"), F.min("text_key").alias("text_key"), F.min("place").alias("place"))
    lone = counted.where("n = 1 and place % 2 = 0").select("text_key", F.shiftright("place", 1).cast("int").alias("place"))
    return lone.groupBy("text_key").agg(F.collect_list("place").alias("places"))


def _covered(shard: list[tuple[list[bytes], np.ndarray]], size: int) -> list[np.ndarray]:
    """For each document (words, places of recurring windows), which words recurring passages cover."""
    found = ahocorasick.Automaton()
    for words, places in shard:
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else ():
            for start in {*run[::size].tolist(), int(run[-1])}:
                phrase = b" %b " % b" ".join(words[start:start + size])
                found.add_word(phrase.decode("latin-1"), len(phrase))
    covered = [np.zeros(len(words), bool) for words, _ in shard]
    if len(found):
        found.make_automaton()
        for (words, _), marks in zip(shard, covered, strict=True):
            if len(words) >= size:
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                hits = [end for end, _ in found.iter((b" %b " % b" ".join(words)).decode("latin-1"))]
                last = np.searchsorted(ends, hits)
                change = np.bincount(last + 1 - size, minlength=len(words) + 1)
                change -= np.bincount(last + 1, minlength=len(words) + 1)
                marks[:] = np.cumsum(change)[:-1] > 0
    return covered


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a recurring window of ``size`` words.

    Returns a row per document: document (a struct of all its columns), n_words, n_removed
    and kept, the words left, joined by one space. Words are runs of characters other than
    ASCII white space. Windows are judged on the input. A null text has no words; repeated
    rows repeat each other's windows, whatever their ids.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(recurring_anchors(docs, size))
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    texts = docs.select(document, F.xxhash64(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text"))
    lone = lone_windows(texts, size, bitmap)
    joined = texts.join(lone, "text_key", "left").select("document", "text", "places")
    schema = f"document {joined.schema['document'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    arrow = to_arrow(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        for whole in batches:
            for at in range(0, whole.num_rows, SHARD):
                batch = whole.slice(at, SHARD)
                shard = []
                for text, lone in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2), strict=True):
                    words = (text or b"").split()
                    places = _candidates(windows, words, bitmap.value) if len(words) >= size else np.empty(0, int)
                    shard.append((words, np.setdiff1d(places, lone.values.to_numpy()) if lone.is_valid else places))
                covered = _covered(shard, size)
                kept = [b" ".join([w for w, gone in zip(words, marks.tolist(), strict=True) if not gone])
                        if marks.any() else b" ".join(words) for (words, _), marks in zip(shard, covered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(arrow.field(0).type), pa.array([len(w) for w, _ in shard], pa.int64()),
                     pa.array([int(m.sum()) for m in covered], pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    schema=arrow)

    return joined.mapInArrow(run, schema)
