"""Importance resampling, source comparison and language identification."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rateline.llm import divergence, language, radix, resampling
from rateline.llm.common import in_fold

SYLLABLES = {"xx": "the ing ou ter shan".split(), "yy": "ñé là oi qua eux".split(), "zz": "zu keit ä pfe sch".split()}


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts in three invented languages, from sources of very different sizes, with odd rows."""
    pick = random.Random(4)
    rows = []
    for i in range(400):
        lang = pick.choice(list(SYLLABLES))
        words = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 2))) for _ in range(pick.randint(1, 60))]
        rows.append((i, " ".join(words).capitalize() + ".", lang, "big" if i % 3 else f"s{pick.randint(0, 4)}"))
    rows += [(400, None, "xx", "big"), (401, "", None, None), (402, "12 34 --", "yy", "only"), (403, "Ünï THE the " * 3000, "xx", "s1"),
             (5, rows[5][1], rows[5][2], rows[5][3]), (-7, "the the 9", None, "big"), (None, "the ter " * 20, "xx", "s1")]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, rank int")


@pytest.mark.parametrize("digits, block", [(12, 20), (2, 3)])
def test_radix_ranks_are_those_of_a_sort(spark, monkeypatch, digits, block):
    monkeypatch.setattr(radix, "DIGIT_BITS", digits)
    monkeypatch.setattr(radix, "BLOCK_BITS", block)
    pick = random.Random(1)
    rows = [(pick.randint(-5, 5), pick.randint(0, 30)) for _ in range(60)]
    frame = spark.createDataFrame(rows, "score long, doc_id long").repartition(5)
    got = sorted(map(tuple, radix.with_ranks(frame, [("score", True), ("doc_id", False)]).select("rank", "score", "doc_id").collect()))
    assert got == [(i, *r) for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)]


def test_radix_ranks_of_far_apart_and_equal_keys(spark):
    far = spark.createDataFrame([(-2**63,), (0,), (2**63 - 1,), (-1,)], "k long")
    assert [r.k for r in radix.with_ranks(far, [("k", False)]).orderBy("rank").collect()] == [-2**63, -1, 0, 2**63 - 1]
    equal = spark.createDataFrame([(3,)] * 5, "k long").repartition(3)
    assert sorted(r["rank"] for r in radix.with_ranks(equal, [("k", True)]).collect()) == [1, 2, 3, 4, 5]
    assert radix.with_ranks(equal.limit(0), [("k", True)]).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_plain_version(spark, documents, longest):
    target = spark.createDataFrame([("The shan, the!",), (None,), ("ter ou",)], "text string")

    def found(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *found(r.text)) for r in documents.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in found(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    scored = []
    for doc_id, words, buckets in rows:
        weight, score = sum(gain[b] for b in buckets) // max(len(buckets), 1), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"9:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc_id, words, len(buckets), weight, score))
    able = sorted((-r[4], r[0]) for r in scored if r[1] >= 20 and r[0] is not None)
    expected = Counter((doc_id, n, weight, score) for doc_id, _, n, weight, score in scored)

    drawn = resampling.resample(documents, target, percent=25, buckets=50, longest=longest, seed=9).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in drawn) == expected
    taken = sorted((r["rank"], -r.score, r.doc_id) for r in drawn if r["rank"] is not None)
    assert taken == [(i, *r) for i, r in enumerate(able[:len(able) * 25 // 100], 1)]


def test_resampling_of_nothing(spark, documents):
    target = documents.select("text")
    assert resampling.resample(documents.limit(0), target).count() == 0
    assert resampling.resample(documents, target.limit(0), percent=0).where("rank is not null").count() == 0


def plain_audit(rows, fewest, most):
    terms = [(re.findall(r"[a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), r.lang or "", r.source or "")
             for r in rows]
    out = set()
    for lang in {t[1] for t in terms}:
        docs = Counter(w for words, own, _ in terms if own == lang for w in set(words))
        kept = [w for w in docs if docs[w] >= fewest]

        def shares(of_source):
            n = Counter(w for words, own, source in terms if own == lang and of_source in (None, source) for w in words)
            total = sum(n[w] for w in kept)
            return n, {w: 1 + 10**9 * (n[w] + 5) // (total + 5 * len(kept)) for w in kept}

        _, all_shares = shares(None)
        sources = {s: shares(s) for s in {t[2] for t in terms if t[1] == lang}}
        for source, (n, p) in sources.items():
            parts = {"pair": [(-sum(abs(p[w] - q[w]) for w in kept), other) for other, (_, q) in sources.items() if other != source],
                     "term": [(all_shares[w] - p[w], w) for w in kept if n[w] and p[w] > all_shares[w]]}
            for part, items in parts.items():
                items = sorted(items, key=lambda i: (i[0], i[1].encode()))[:most if part == "term" else None]
                out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("bits, terms, sources", [(64, 4096, 64), (3, 4, 2)])
def test_source_comparison_equals_a_plain_version(documents, monkeypatch, bits, terms, sources):
    """Also with digests so short that terms share them, and with many small tasks."""
    monkeypatch.setattr(divergence, "TERMS", terms)
    monkeypatch.setattr(divergence, "SOURCES", sources)
    got = divergence.audit_sources(documents, fewest=5, most=4, digest_bits=bits).collect()
    assert {tuple(r) for r in got} == plain_audit(documents.collect(), 5, 4)
    assert len(got) == len({tuple(r) for r in got})


def test_source_comparison_without_terms(documents):
    assert {r.value for r in divergence.audit_sources(documents, fewest=10**6).collect()} == {0}
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, documents):
    held_out = in_fold(documents["doc_id"], 4, 0)
    model = language.fit_languages(documents, ~held_out, cells=1 << 14)
    found = language.identify(documents, model).collect()
    assert len(found) == documents.count() and all(0 <= r.score <= 1 for r in found)
    known = documents.where(held_out).where("lang is not null and text is not null and doc_id < 400")
    truth = {r.doc_id: r.lang for r in known.collect()}
    assert sum(r.lang_pred == truth[r.doc_id] for r in found if r.doc_id in truth) >= 0.95 * len(truth)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {400, 401, 402}
    untaught = language.fit_languages(documents.limit(0), ~held_out)
    assert {(r.lang_pred, r.score) for r in language.identify(documents, untaught).collect()} == {("und", 0.0)}


def test_a_filter_holds_more_languages_than_a_cell_has_bits(spark):
    rows = [(i, f"{chr(97 + i % 26)}{chr(97 + i // 26)}qu " * 5, f"l{i:02}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, docs["doc_id"] >= 0)
    assert model.slices.shape[0] == 2
    assert all(r.lang_pred == f"l{r.doc_id:02}" for r in language.identify(docs, model).collect())


def test_short_texts_have_grams():
    assert len(language.grams(b"a")) == 1 and len(language.grams(b"--")) == 0 == len(language.grams(b""))
    assert language.grams(b"Ab,  cd").tolist() == language.grams(b" ab cd!").tolist()
