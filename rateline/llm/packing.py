"""Pack tokenized documents, in order, into training sequences of bounded length.

The tokens of consecutive documents form one stream. Dynamic programming chooses where to
cut it: at document ends, sentence ends or, where a sentence is very long, inside it. It
minimises the padding plus a penalty for each cut that truncates a document. The best
earlier cut within reach is the head of a monotone queue, so each cut point costs
constant time.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rateline.llm.common import kept_by_worker, to_arrow

SENTENCE_CUT, INNER_CUT = 4, 12
#: Tokens that are packed together; only the last sequence of each such run is left short.
RUN_TOKENS = 2_000_000
#: In long sentences every so many tokens can be cut.
INNER_STEP = 32
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def choose_cuts(points: np.ndarray, penalties: np.ndarray, most: int) -> np.ndarray:
    """The cheapest cuts of a stream: a subset of ``points``, at most ``most`` tokens apart.

    ``points`` rises from 0 to the stream's end in steps of at most ``most``. A sequence
    costs its padding up to ``most`` plus the penalty of the point where it ends.
    """
    places, costs = points.tolist(), penalties.tolist()
    came = [0] * len(places)
    reach = deque([(0, 0, 0)])
    for i in range(1, len(places)):
        place = places[i]
        while reach[0][1] < place - most:
            reach.popleft()
        low, _, came[i] = reach[0]
        value = low + most - place + costs[i] + place
        while reach and reach[-1][0] >= value:
            reach.pop()
        reach.append((value, place, i))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return points[cuts[::-1]]


def merged(*places: np.ndarray) -> np.ndarray:
    """All distinct places in order."""
    rows = np.sort(np.concatenate(places))
    return rows[np.diff(rows, prepend=-1) > 0]


def cut_points(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where the stream may be cut, with the penalty of each.

    ``ends`` are the documents' ends, ``sentences`` those of their sentences.
    """
    known = merged(np.zeros(1, int), ends, sentences)
    gaps = np.diff(known)
    inner = [np.arange(known[i] + INNER_STEP, known[i + 1], INNER_STEP) for i in np.flatnonzero(gaps > INNER_STEP)]
    points = merged(known, *inner)
    penalties = np.full(len(points), INNER_CUT)
    penalties[np.searchsorted(points, sentences)] = SENTENCE_CUT
    penalties[np.searchsorted(points, ends)] = 0
    return points, penalties


class PairMerger:
    """Byte-pair encoding of many short words at once, each step merging one pair in every word."""

    def __init__(self, model: dict):
        vocab, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        letters = ByteLevel.alphabet()
        # The tokenizer writes printable bytes as themselves and the others, in order, as the letters from U+0100 on.
        shown = iter(range(256, 512))
        self.first = np.array([vocab[chr(b) if chr(b) in letters else chr(next(shown))] for b in range(256)])
        texts = {i: t for t, i in vocab.items()}
        self.last = np.array([vocab[texts[i] + model["end_of_word_suffix"]] for i in self.first.tolist()])
        self.many = len(vocab)
        pairs = np.array([vocab[a] * self.many + vocab[b] for a, b in merges])
        self.never = len(merges)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], -1), np.append(order, self.never)
        self.made = np.array([vocab[a + b] for a, b in merges])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among the merges; ``never`` for pairs that do not merge or touch the padding (-1)."""
        keys = left * self.many + right
        at = np.searchsorted(self.pairs[:-1], keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], self.never)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The little-endian 32-bit ids of each non-empty word."""
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        for at in range(0, len(order), 4000):  # words of about one length, so that little is padding
            rows = order[at:at + 4000]
            for row, ids in zip(rows.tolist(), self._merge([words[r] for r in rows], sizes[rows]), strict=True):
                out[row] = ids
        return out

    def _merge(self, words: list[bytes], sizes: np.ndarray) -> list[bytes]:
        width = int(sizes.max()) + 1  # the last column is padding: the neighbour of a word's first and last piece
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        column, row = np.arange(width), np.arange(len(words))
        ids = np.where(column < sizes[:, None], self.first[text], -1)
        ids[row, sizes - 1] = self.last[text[row, sizes - 1]]
        ranks = np.full(ids.shape, self.never, np.int32)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        after = np.arange(ids.size) + 1
        before = after - 2
        before[::width] += width
        ids, rank = ids.reshape(-1), ranks.reshape(-1)
        while len(row):
            at = row * width + ranks[row].argmin(axis=1)  # the leftmost of equal pairs
            more = rank[at] < self.never
            row, at = row[more], at[more]
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone] = self.made[rank[at]], -1
            after[at], before[right] = right, at
            rank[gone] = self.never
            rank[at] = self.rank(ids[at], ids[right])
            rank[left] = self.rank(ids[left], ids[at])
        kept = ids >= 0
        stream = ids[kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(kept.reshape(-1, width).sum(axis=1))
        return [stream[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class WordEncoder:
    """Token ids of texts, from a bounded cache of their parts.

    A text is split as the tokenizer splits it, so its ids are those of its parts in a row,
    and ``valley`` has one entry whatever stands around it. Words with characters beyond the
    Latin letters, very long parts and texts with special tokens go to the tokenizer itself.
    """

    #: Letters, numbers and spaces up to U+02FF.
    LETTERS = "a-z\\xaa\\xb5\\xba\\xdf-\\xf6\\xf8-\\u02c1\\u02c6-\\u02d1\\u02e0-\\u02e4\\u02ec\\u02ee"
    NUMBERS = "0-9\\xb2\\xb3\\xb9\\xbc-\\xbe"
    SPACES = "\\t-\\r \\x85\\xa0"
    #: How the tokenizer splits lower-cased text of these characters.
    PARTS = re.compile(f"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{NUMBERS}]|[^{LETTERS}{NUMBERS}{SPACES}]+")
    #: Characters that are not among them, or not once in lower case; and the words that hold any.
    OTHER = "\\u0130\\u023a\\u023e\\u0300-\\U0010ffff"
    OTHER_CHARACTER = re.compile(f"[{OTHER}]")
    OTHER_WORD = re.compile(f"[^{SPACES}{OTHER}]*+[{OTHER}][^{SPACES}]*+")

    def __init__(self, tokenizer: str, limit: int = 600_000, longest: int = 64):
        self.tokenizer, rules = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        self.specials = [a["content"] for a in rules["added_tokens"]]
        self.merger = PairMerger(rules["model"])
        self.limit, self.longest, self.known = limit, longest, {}
        texts = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(texts.values()) + 1, bool)
        self.ends_sentence[[i for t, i in texts.items() if t.removesuffix("</w>")[-1:] in {".", "!", "?"}]] = True

    def split(self, text: str, other: set[str]) -> list[str]:
        """The parts of a text, in order. Those that only the tokenizer can encode are added to ``other``."""
        if any(s in text for s in self.specials):
            other.add(text)
            return [text]
        parts, at = [], 0
        for word in self.OTHER_WORD.finditer(text) if self.OTHER_CHARACTER.search(text) else ():
            parts += [*self.PARTS.findall(text[at:word.start()].lower()), word.group()]
            other.add(word.group())
            at = word.end()
        rest = self.PARTS.findall(text[at:].lower())
        return parts + rest if parts else rest

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The little-endian 32-bit ids of each text."""
        other = set()
        texts = [self.split(t.decode(errors="replace"), other) for t in texts]
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = set().union(*texts)
        long = {p for p in new if len(p) > self.longest}
        other = new & (other | long)
        plain = list(new - other)
        self.known.update(zip(plain, self.merger.encode([p.encode() for p in plain]), strict=True))
        self.known.update((p, np.array(self.tokenizer.encode(p, add_special_tokens=False).ids, "<u4").tobytes()) for p in other)
        out = [b"".join(map(self.known.__getitem__, parts)) for parts in texts]
        for part in long:
            del self.known[part]
        return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, most: int = 2048) -> DataFrame:
    """Pack every whole text into sequences of at most ``most`` tokens, in the order of the rows.

    ``tokenizer`` is the JSON of a word tokenizer; ``end_id`` follows each document. Each
    piece of a document is a row: doc_id, start (its place in the document), length,
    ids_crc32 (of its little-endian 32-bit ids), doc_tokens, sequence_id, and offset (its
    place in the sequence). Sequences hold pieces of one task's rows and have no gaps. A
    null or empty text is the end id alone; repeated rows and null ids are packed like any.
    """
    schema = to_arrow(docs, PIECES)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(("encoded words", tokenizer), lambda: WordEncoder(tokenizer))
        sequence = TaskContext.get().partitionId() << 32
        names, streams, size = [], [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            for i in range(0, len(ids), 200):
                encoded = encoder.encode([t or b"" for t in texts[i:i + 200].to_pylist()])
                names += ids[i:i + 200]
                streams += [e + end for e in encoded]
                size += sum(map(len, encoded)) // 4
                if size >= RUN_TOKENS:
                    packed, sequence = _pack(names, streams, encoder.ends_sentence, most, sequence, schema)
                    names, streams, size = [], [], 0
                    yield packed
        if names:
            yield _pack(names, streams, encoder.ends_sentence, most, sequence, schema)[0]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, PIECES)


def _pack(names: list, streams: list[bytes], ends_sentence: np.ndarray, most: int, sequence: int,
          schema: pa.Schema) -> tuple[pa.RecordBatch, int]:
    """The pieces of some documents, and the next free sequence id."""
    sizes = np.array([len(s) // 4 for s in streams])
    ends = np.cumsum(sizes)
    stream = b"".join(streams)
    stops = np.flatnonzero(ends_sentence[np.frombuffer(stream, "<u4")]) + 1
    cuts = choose_cuts(*cut_points(ends, stops), most)
    edges = merged(cuts, ends)
    first, last = edges[:-1], edges[1:]
    doc = np.searchsorted(ends, first, side="right")
    row = np.searchsorted(cuts, first, side="right") - 1
    crc = [zlib.crc32(stream[4 * a:4 * b]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    columns = [[names[i] for i in doc], first - (ends - sizes)[doc], last - first, crc, sizes[doc],
               sequence + row, first - cuts[row]]
    arrays = [pa.array(c, pa.int64()) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, schema=schema), sequence + len(cuts) - 1
