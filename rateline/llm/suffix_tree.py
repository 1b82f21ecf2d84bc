"""Score texts with a probabilistic suffix tree, next to a plain word-count score.

The tree predicts a text letter by letter, its spaces and its end included. Its states are
contexts of up to ``DEPTH`` preceding bytes, which run across words. A context becomes a
state when it is seen often enough and its next-byte distribution diverges from that of its
own suffix. Each byte is predicted by the longest state that fits, smoothed with the shorter
ones, whether its word was seen or not.

The texts are dealt to chunks of bounded size and stored once, compressed. Every chunk sends
its distinct contexts to the subtrees they belong to, and its distinct words to buckets. There
all chunks' counts come first, then the chunks that ask, so a task holds distinct entries
only, however many chunks there are. The answers meet their chunk's texts again to score them.
Neither the tree nor the word counts are ever gathered in one place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.session import materialize

DEPTH = 5
#: Weight of the shorter context's prediction, in observations.
PRIOR = 4.0
#: Observations that a state needs, whatever the size of the corpus.
LEAST_COUNT = 10
#: Divergence from the suffix's distribution, in nats over all observations, that makes a state.
LEAST_DIVERGENCE = 10.0
#: Bytes of text in a chunk, not counting its last text.
CHUNK = 8_000_000
#: Subtrees, and buckets of words, grow with the number of chunks up to this number. Beyond it each holds more
#: distinct entries, which grow far more slowly than the texts.
MOST_PARTS = 4096
ASKED = "part int, asks boolean, chunk long, keys binary, counts binary"


def text_codes(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict, with the ``depth`` bytes before it, as one number; and where each text's numbers start.

    The lowest byte of a number is the one to predict. ``texts`` are lower-cased words with one
    space between them. A line feed, which no word holds, stands before and after each text.
    """
    lines = [b"\n" * depth + t + b"\n" for t in texts]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    text = np.frombuffer(b"".join(lines), np.uint8).astype(np.int64)
    codes = text.copy()
    for back in range(1, depth + 1):
        codes[back:] |= text[:-back] << 8 * back
    inside = np.ones(len(text), bool)
    first = np.cumsum(sizes) - sizes
    inside[(first[:, None] + np.arange(depth)).ravel()] = False
    return codes[inside], first - depth * np.arange(len(lines))


def short_predictions(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of each byte (column) after each byte (row), from counted pairs."""
    seen = np.bincount(pairs, counts, 1 << 16).reshape(256, 256)
    alone = (seen.sum(axis=0) + PRIOR / 256) / (seen.sum() + PRIOR)
    return (seen + PRIOR * alone) / (seen.sum(axis=1, keepdims=True) + PRIOR)


def predict(codes: np.ndarray, counts: np.ndarray, short: np.ndarray) -> np.ndarray:
    """The probability of each code's last byte, by the longest state that fits.

    ``codes`` are distinct and hold all those that share the last two bytes of a context.
    """
    share = short[codes >> 8 & 255, codes & 255]
    levels = [share]
    contexts, states = [], []
    for depth in range(2, DEPTH + 1):
        keys, key = np.unique(codes & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
        n = np.bincount(key, counts, len(keys))
        found, context = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(context, n, len(found))
        before = np.empty(len(keys))
        before[key] = share
        seen = np.flatnonzero(n)
        gain = np.bincount(context[seen], n[seen] * np.log(n[seen] / total[context[seen]] / before[seen]), len(found))
        share = ((n + PRIOR * before) / (total[context] + PRIOR))[key]
        levels.append(share)
        contexts.append(context[key])
        states.append((total >= LEAST_COUNT) & (gain > LEAST_DIVERGENCE))
    longer = np.zeros(len(codes), bool)
    fits = []
    for context, state in zip(contexts[::-1], states[::-1], strict=True):
        state[context[longer]] = True  # the suffixes of a state are states
        longer = state[context]
        fits.append(longer)
    best = levels[0]
    for level, fit in zip(levels[1:], fits[::-1], strict=True):
        best = np.where(fit, level, best)
    return best


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    codes, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)


def deal_chunks(docs: DataFrame, training: Column) -> DataFrame:
    """A row per chunk: the doc_ids of its texts, whether each is a training text, and the texts.

    The texts are lower-cased words with one space between them, a line each, compressed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, rows = TaskContext.get().partitionId() << 32, 0, []

        def packed() -> pa.RecordBatch:
            ids, learn, lines = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([ids], pa.list_(pa.int64())), pa.array([learn], pa.list_(pa.bool_())),
                 pa.array([zstandard.compress(b"\n".join(lines))], pa.binary())], ["chunk", "doc_ids", "learn", "texts"])

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = batch.column(1).cast(pa.binary()).to_pylist()
                for doc, text, learn in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
                    if size >= CHUNK:
                        yield packed()
                        chunk, size, rows = chunk + 1, 0, []
                    rows.append((doc, learn, b" ".join((text or b"").lower().split())))
                    size += len(rows[-1][2]) + 1
        if rows:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), training)
    return rows.mapInArrow(run, "chunk long, doc_ids array<long>, learn array<boolean>, texts binary")


def _lines(row: dict) -> list[bytes]:
    return zstandard.decompress(row["texts"]).split(b"\n")


def _slices(lines: list[bytes], most: int = 1_000_000) -> Iterator[list[bytes]]:
    """The lines in order, cut after about ``most`` bytes, so that their codes take bounded memory."""
    some, size = [], 0
    for line in lines:
        some.append(line)
        size += len(line) + 1
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def _by_use(row: dict) -> Iterator[tuple[bool, list[bytes]]]:
    """A chunk's training texts, then its other texts."""
    lines = _lines(row)
    for known in (True, False):
        yield known, [line for line, learn in zip(lines, row["learn"], strict=True) if learn == known]


def count_pairs(chunks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All couples of neighbouring bytes in the training texts, and how often they occur; at most 65536."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                _, lines = next(_by_use(batch.slice(i, 1).to_pylist()[0]))
                for some in _slices(lines):
                    total += np.bincount(text_codes(some, 1)[0], minlength=1 << 16)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    found = chunks.select("learn", "texts").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return found["pair"].to_numpy(), found["n"].to_numpy()


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _unpack_codes(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, "i8"))


def chunk_codes(row: dict, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The distinct codes of a chunk and their counts in its training texts, by subtree."""
    found = []
    for known, lines in _by_use(row):
        for some in _slices(lines):
            codes, n = np.unique(text_codes(some)[0], return_counts=True)
            found.append((codes, n * known))
    codes, counts = merge_counts(found)
    subtree = ((codes >> 8 & 65535) * 40503 & 65535) * parts >> 16
    order = np.argsort(subtree, kind="stable")
    edges = np.searchsorted(subtree[order], np.arange(parts + 1)).tolist()
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            yield part, _pack(np.diff(codes[order[a:b]], prepend=0)), _pack(counts[order[a:b]])


def chunk_words(row: dict, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The distinct words of a chunk and their counts in its training texts, by bucket."""
    counts = Counter()
    for known, lines in _by_use(row):
        if known:
            for line in lines:
                counts.update(line.split())
        else:
            counts.update(dict.fromkeys(chain.from_iterable(map(bytes.split, lines)), 0))
    buckets = {}
    for word in sorted(counts):
        buckets.setdefault(zlib.crc32(word) % parts, []).append(word)
    for part, words in buckets.items():
        yield part, zstandard.compress(b" ".join(words)), _pack(np.array([counts[w] for w in words]))


def ask(chunks: DataFrame, entries: Callable, parts: int) -> DataFrame:
    """Each chunk's entries twice, first to be counted, then to ask for answers; in this order within each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rows = []
                for part, keys, counts in entries(row, parts):
                    rows += [(part, False, row["chunk"], keys, counts), (part, True, row["chunk"], keys, None)]
                if rows:
                    kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["part", "asks", "chunk", "keys", "counts"])

    rows = chunks.select("chunk", "learn", "texts").mapInArrow(run, ASKED)
    return rows.repartition("part").sortWithinPartitions("part", "asks")


def tree_answers(asked: DataFrame, short: np.ndarray) -> DataFrame:
    """For each chunk and subtree, the log10 probabilities of its codes."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, table, chances = [], 0, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                _, asks, chunk, keys, counts = (c[i].as_py() for c in batch.columns)
                codes = _unpack_codes(keys)
                if not asks:
                    parts.append((codes, _unpack(counts, "i8")))
                    held += len(codes)
                    if held > 4_000_000 and held > 2 * len(parts[0][0]):
                        parts = [merge_counts(parts)]
                        held = len(parts[0][0])
                    continue
                if parts:
                    table, n = merge_counts(parts)
                    chances = np.log10(predict(table, n, short)).astype("f4")
                    parts, held = [], 0
                found = _pack(chances[np.searchsorted(table, codes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([keys], pa.binary()), pa.array([found], pa.binary())], ["chunk", "keys", "chances"])

    return asked.mapInArrow(grow, "chunk long, keys binary, chances binary")


def word_answers(asked: DataFrame) -> DataFrame:
    """For each chunk and bucket, the counts of its words in all training texts.

    The first answer of each bucket also says how many tokens and distinct words the
    training texts have there; the others say 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counting = {}, False
        for batch in batches:
            for i in range(batch.num_rows):
                _, asks, chunk, keys, counts = (c[i].as_py() for c in batch.columns)
                words = zstandard.decompress(keys).split(b" ")
                if not asks:
                    if not counting:
                        table, counting = {}, True
                    for word, n in zip(words, _unpack(counts, "i8").tolist(), strict=True):
                        table[word] = table.get(word, 0) + n
                    continue
                totals = (sum(table.values()), sum(map(bool, table.values()))) if counting else (0, 0)
                counting = False
                found = _pack(np.array([table[w] for w in words]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([keys], pa.binary()), pa.array([found], pa.binary()),
                     *(pa.array([t], pa.int64()) for t in totals)], ["chunk", "keys", "counts", "tokens", "distinct"])

    return asked.mapInArrow(count, "chunk long, keys binary, counts binary, tokens long, distinct long")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by the suffix tree and by word counts, learnt from the ``training`` rows.

    Tokens are the lower-cased (A-Z) words and one end per document. Returns doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one word
    counts, log10) and score (the tree's log10 probability of the text). A null text counts
    as empty: its only token is the end. Repeated rows each keep a row; without training
    rows every token is unknown. ``training`` must not be null.
    """
    chunks = materialize(deal_chunks(docs, training), "text-chunks")
    n_chunks, ends = chunks.agg(F.count("*"), F.sum(F.size(F.filter("learn", lambda known: known)))).first()
    parts, ends = min(32 + n_chunks // 4, MOST_PARTS), ends or 0
    words = materialize(word_answers(ask(chunks, chunk_words, parts)), "word-counts")
    tokens, distinct = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("distinct")).first())
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    codes = tree_answers(ask(chunks, chunk_codes, parts), short_predictions(*count_pairs(chunks)))
    answers = codes.withColumn("counts", F.lit(None).cast("binary")).unionByName(
        words.select("chunk", "keys", "counts"), allowMissingColumns=True)

    def score(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        tables, counts = [], {}
        for row in answers.to_pylist():
            if row["counts"] is None:
                tables.append((_unpack_codes(row["keys"]), _unpack(row["chances"], "f4")))
            else:
                counts.update(zip(zstandard.decompress(row["keys"]).split(b" "), _unpack(row["counts"], "i8").tolist(), strict=True))
        table, chances = (np.concatenate(c) for c in zip(*tables, strict=True))
        order = np.argsort(table)
        table, chances = table[order], chances[order].astype(float)
        row = chunk.to_pylist()[0]
        columns = []
        for some in _slices(_lines(row)):
            found = [[*map(counts.__getitem__, line.split()), ends] for line in some]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            seen = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
            first = np.cumsum(sizes) - sizes
            codes, starts = text_codes(some)
            columns.append((sizes, np.add.reduceat((seen > 0).astype(np.int64), first),
                            np.add.reduceat(np.log10((seen + 1) / (tokens + distinct + 1)), first),
                            np.add.reduceat(chances[np.searchsorted(table, codes)], starts)))
        n_tokens, n_known, base, tree = map(np.concatenate, zip(*columns, strict=True))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(len(n_tokens), tokens), "base_score": base, "score": tree})

    return chunks.select("chunk", "doc_ids", "texts").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
