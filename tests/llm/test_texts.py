"""Operators on texts, against brute force on small made-up rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rateline.llm import packing, passages, pieces, simhash, suffix_tree, token_counts
from rateline.llm.common import in_fold

SCHEMA = "doc_id long, text string, lang string, score string, n string, word string, places string"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(n))


# Made-up rows: nulls, empty and blank texts, repeated rows and ids, copies, near copies, shared passages.
SHARED = words(1, 60)
TEXTS = [None, "", " \t\n ", "one", "One  two", words(2, 300), words(2, 300), words(2, 299) + " Changed",
         words(3, 40) + " " + SHARED + " " + words(4, 30), SHARED + "\n" + words(5, 10), "same " * 90,
         "né <s> ▁▁ x y  \n\n<|endoftext|> 日本 '''s don't", "x" * 3000, words(6, 6000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5]), (None, "no id"), (None, None)]
    return spark.createDataFrame([(i, t, None, "s", "n", "w", "p") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def rows_of(docs):
    return [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]


def key(row):
    return tuple((x is not None, x) for x in row)


def same(df, expected):
    assert sorted(map(tuple, df.collect()), key=key) == sorted(expected, key=key)


def digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def test_piece_encoding_is_the_librarys(docs, none, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = []
    for i, text in rows_of(docs):
        ids = library.encode(text.decode())
        expected.append((i, len(ids), digest(",".join(map(str, ids)).encode()), digest(library.decode(ids).encode())))
    same(pieces.encoded_digests(docs, model), expected)
    assert pieces.encoded_digests(none, model).count() == 0


def test_piece_model_on_random_texts(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    pick = random.Random(3)
    for _ in range(1500):
        text = "".join(pick.choices("aeth rin▁\n.%é<>0x日,", k=pick.randint(0, 16)))
        ids = library.encode(text)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_piece_decoding_replaces_broken_bytes(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    for ids in ([], [3 + 0xE6], [3 + 0xE6, 3 + 0x97], [3 + 0xE6, 300, 3 + 0x97], [3 + 0xFF, 3 + 0x41]):
        assert own.decode(ids) == library.decode(ids)


def test_token_counts_are_the_librarys(docs, none, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counts = [(i, len(t), len(library.encode(t.decode()))) for i, t in rows_of(docs)]
    same(token_counts.token_counts(docs, model, limit=500), [(*c, c[2] > 500) for c in counts])
    assert token_counts.token_counts(none, model).count() == 0


def test_packing_places_every_id_once(docs, none):
    text = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(text)
    packed = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), text, most=256).collect()
    found = {}
    for row in packed:
        found.setdefault(row.doc_id, []).append(row)
    for i, text_ in enumerate(TEXTS):
        ids = [*library.encode(text_ or "", add_special_tokens=False).ids, 1]
        at = 0
        for row in sorted(found[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start:at], "<u4").tobytes())
        assert at == len(ids)
    lengths = Counter()
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= 256
    assert packing.pack_documents(none, text).count() == 0


def test_words_are_encoded_like_whole_texts():
    text = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(text)
    # Made-up lines: letters that composing or lower-casing splits, and special tokens in the wrong case.
    for line in ("from İstanbul to Ankara", "\u0958\u0932\u092e and \u0915\u093c", "cafe\u0301 ΣΑΣ ǅ", "a <|ENDOFTEXT|> b<|EndOfText|>",
                 "A <|endoftext|> B <|ENDOFTEXT|>"):
        ids = packing.WordEncoder(text).encode([line.encode(), b"plain words"])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(line, add_special_tokens=False).ids


def test_cuts_are_the_cheapest():
    pick = np.random.default_rng(4)
    for _ in range(50):
        points = np.concatenate([[0], np.cumsum(pick.integers(1, 6, 12))])
        penalties = pick.integers(0, 5, len(points))
        best = [0] + [math.inf] * 12
        for i in range(1, 13):
            best[i] = min(best[j] + 10 - (points[i] - points[j]) + penalties[i] for j in range(i) if points[i] - points[j] <= 10)
        cuts = packing.choose_cuts(points, penalties, 10)
        assert np.diff(cuts).max() <= 10 and cuts[0] == 0 and cuts[-1] == points[-1]
        cost = sum(10 - d for d in np.diff(cuts)) + penalties[np.searchsorted(points, cuts[1:])].sum()
        assert cost == best[-1]


def removed(texts: list[bytes], size: int) -> list[tuple[int, int, bytes]]:
    split = [t.split() for t in texts]
    windows = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - size + 1) if windows[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("size", [35, 5])
def test_repeated_passages_are_those_of_brute_force(docs, none, size):
    rows = rows_of(docs)
    expected = [(i, n, gone, kept.decode()) for (i, _), (n, gone, kept) in zip(rows, removed([t for _, t in rows], size), strict=True)]
    left = passages.remove_repeats(docs, size)
    same(left.select("document.doc_id", "n_words", "n_removed", "kept"), expected)
    assert passages.remove_repeats(none, size).count() == 0


def test_simhash_sets_are_those_of_brute_force(spark, none):
    texts = [words(i % 25, 40 + i % 3) for i in range(150)] + [None, "", "one", "one two", "One two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = []
    for text in texts:
        w = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    sets = list(range(len(texts)))
    for _ in texts:
        sets = [min(sets[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    same(simhash.near_duplicates(docs), [(i, f"{p:016x}", s) for i, (p, s) in enumerate(zip(prints, sets, strict=True))])
    assert simhash.near_duplicates(none).count() == 0


def test_links_of_a_long_list_cross_its_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    chain = [(1 << i) - 1 for i in range(40)]
    prints = spark.createDataFrame([(p, i) for i, p in enumerate(chain)], "fingerprint long, node long")
    sets = simhash.connected_components(simhash.near_links(prints, 1)).collect()
    assert {r.component for r in sets} == {0} and len(sets) == 40


def test_word_scores(docs, none):
    held_out = in_fold(F.col("doc_id"), 7, 2)
    rows = rows_of(docs)
    learnt, tokens = Counter(), []
    for i, text in rows:
        tokens.append([*text.lower().split(), None])
        if i is None or zlib.crc32(str(i).encode()) % 7 != 2:
            learnt.update(tokens[-1])
    total, distinct = sum(learnt.values()), len(learnt)
    expected = sorted(((i, len(t), sum(learnt[w] > 0 for w in t), total, sum(
        math.log10((learnt[w] + 1) / (total + distinct + 1)) for w in t)) for (i, _), t in zip(rows, tokens, strict=True)), key=key)
    found = sorted(map(tuple, suffix_tree.score_texts(docs, ~held_out).collect()), key=key)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected])
    assert all(-math.inf < r[5] < 0 for r in found)
    assert suffix_tree.score_texts(none, ~held_out).count() == 0
    assert suffix_tree.score_texts(docs, F.lit(False)).count() == len(rows)


def test_suffix_tree_predictions_add_up_to_one():
    codes, counts = np.unique(suffix_tree.text_codes([b"ab", b"abab ba", b"b"] * 50)[0], return_counts=True)
    every = np.unique((codes >> 8 << 8)[:, None] + np.arange(256))
    seen = np.zeros(len(every))
    seen[np.searchsorted(every, codes)] = counts
    pairs = np.bincount(codes & 65535, counts, 1 << 16)
    chances = suffix_tree.predict(every, seen, suffix_tree.short_predictions(np.arange(1 << 16), pairs))
    assert chances.reshape(-1, 256).sum(axis=1) == pytest.approx(1)
    assert (chances > 0).all()


def test_suffix_tree_reads_across_words_and_into_unseen_ones(spark):
    # Made-up texts: the first 300 are learnt, the last ones hold their words in another order, a new word and noise.
    asked = ["green valley sun", "valley sun green", "greener valley sun", "gxqzjwk valley sun"]
    rows = [(i, t, "x") for i, t in enumerate(["the green valley sun rose"] * 300 + asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn string")
    found = {r.doc_id - 300: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 300).collect()}
    assert found[0] > found[1] + 1
    assert found[0] > found[2] > found[3] + 3


def test_suffix_tree_keeps_its_states_when_the_corpus_grows():
    codes, counts = np.unique(suffix_tree.text_codes([b"green valley", b"grey volley"] * 50)[0], return_counts=True)
    chances = []
    for more in (100, 1_000_000_000):  # occurrences of another text
        other, n = np.unique(suffix_tree.text_codes([b"0000 1111"])[0], return_counts=True)
        every, sums = suffix_tree.merge_counts([(codes, counts), (other, n * more)])
        pairs = np.bincount(every & 65535, sums, 1 << 16)
        found = suffix_tree.predict(every, sums, suffix_tree.short_predictions(np.arange(1 << 16), pairs))
        chances.append(found[np.searchsorted(every, suffix_tree.text_codes([b"green valley"])[0][6:])])
    assert chances[1] == pytest.approx(chances[0], rel=0.1)
    assert chances[1].min() > 0.4


def plain_tree_scores(learnt: list[str], asked: list[str]) -> list[float]:
    """The suffix tree's scores, one letter and one context at a time."""
    prior, after = suffix_tree.PRIOR, {}
    lines = [b"\n" * suffix_tree.DEPTH + t.encode() + b"\n" for t in learnt]
    for line in lines:
        for i in range(suffix_tree.DEPTH, len(line)):
            for depth in range(suffix_tree.DEPTH + 1):
                after.setdefault(line[i - depth:i], Counter())[line[i]] += 1

    def chance(context: bytes, letter: int) -> float:
        shorter = chance(context[1:], letter) if context else 1 / 256
        seen = after.get(context, Counter())
        return (seen[letter] + prior * shorter) / (seen.total() + prior)

    def diverges(context: bytes) -> bool:
        seen = after[context]
        gain = sum(n * math.log(n / seen.total() / chance(context[1:], letter)) for letter, n in seen.items())
        return seen.total() >= suffix_tree.LEAST_COUNT and gain > suffix_tree.LEAST_DIVERGENCE

    states = {c[i:] for c in after if len(c) > 1 and diverges(c) for i in range(len(c))}
    scores = []
    for line in (b"\n" * suffix_tree.DEPTH + t.encode() + b"\n" for t in asked):
        score = 0.0
        for i in range(suffix_tree.DEPTH, len(line)):
            depth = max((d for d in range(2, suffix_tree.DEPTH + 1) if line[i - d:i] in states), default=1)
            score += math.log10(chance(line[i - depth:i], line[i]))
        scores.append(score)
    return scores


def test_tree_scores_are_those_of_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK", 300)  # many chunks
    pick = np.random.default_rng(3)
    words = ["sun", "valley", "green", "greener", "volley", "a", "rose", "7"]
    texts = [" ".join(pick.choice(words, pick.integers(0, 9))) for _ in range(200)] + ["", "unseen zebra", "valley"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 150).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_tree_scores(texts[:150], texts), rel=1e-5)
