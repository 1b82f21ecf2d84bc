"""Vector search, vector de-duplication and the learnt filters."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateline.llm import neighbours, quality, toxicity, vector_dedup

ODD = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("inf")] * 8)]


@pytest.fixture(scope="module")
def vectors(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(300, 8))
    base[100:140] = base[100] + 0.05 * random_.normal(size=(40, 8))
    base[200:230] = base[200]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + ODD], "vec_id long, embedding array<double>, vector string, tree int")
    return base, table.repartition(3)


def test_neighbours_are_mostly_the_true_ones(vectors, spark):
    base, table = vectors
    found = neighbours.nearest(table, F.col("vec_id") % 5 == 0, most=10).collect()
    asked = range(0, 300, 5)
    assert len(found) == 10 * len(asked)
    hits = 0
    for i in asked:
        scores = base @ base[i]
        scores[i] = -np.inf
        own = sorted((r for r in found if r.query_id == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert [r.score for r in own] == pytest.approx([scores[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(300), -scores))[:10].tolist()))
    assert hits >= 0.9 * len(found)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).count() == 2


def test_vector_links_are_those_of_brute_force(vectors):
    base, table = vectors
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    sets = np.arange(300)
    for _ in range(300):
        sets = np.where(linked, sets, 300).min(axis=1)
    expected = [(i, int(linked[i].sum()) - 1, int(sets[i]), bool(sets[i] == i)) for i in range(300)]
    expected += [(i, 0, i, True) for i, _ in ODD]
    found = vector_dedup.near_duplicate_vectors(table, 0.9)
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_across_many_clusters_count_at_both_ends(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 60)
    random_ = np.random.default_rng(4)
    centre = random_.normal(size=(40, 6))
    base = np.repeat(centre, 30, axis=0) + 0.35 * random_.normal(size=(1200, 6))
    base[::50] = base[0]
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(table, 0.9).collect()}
    found = np.array([found[i] for i in range(1200)])
    assert (found <= expected).all() and found.sum() % 2 == 0
    assert found.sum() >= 0.999 * expected.sum()


def test_a_task_of_the_vector_search_is_bounded(vectors, spark, monkeypatch):
    base, table = vectors
    folded = vector_dedup.fold_copies(table.where("vec_id < 300").select("vec_id", F.col("embedding").alias("vector")))
    assert {(r.copy_of, r.copies) for r in folded.where("vec_id between 200 and 229").collect()} == {(200, 30)}
    assert folded.where("vec_id = copy_of").count() == 271
    monkeypatch.setattr(vector_dedup, "QUERIES", 50)
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(3)).cast("int").alias("block")
    dealt = folded.select("vec_id", "vector", "copies", F.array(F.lit(0)).alias("joined"), F.lit(0).alias("cluster"), blocks, F.lit(3).alias("blocks"), F.lit(True).alias("home"))
    known, asking = vector_dedup.pair_blocks(dealt)
    keys = ["cluster", "block", "query_block"]
    assert max(r["count"] for r in asking.groupBy(*keys).count().collect()) < 2 * 50
    met = known.select(*keys, "vec_id").join(asking.select(*keys, F.col("vec_id").alias("query")), keys)
    assert met.count() == met.select("vec_id", "query").distinct().count() == 300 * 300


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every fourth insults someone, every fifth is noise."""
    pick = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text = [pick.choice("the sun rose over a quiet green valley while birds sang of rain and old stones".split()) for _ in range(60)]
        if i % 4 == 0:
            text[10:12] = ["you", "blorkhead"]
        if i % 5 == 0:
            text = [w.upper() + "!!%%" for w in text]
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(i % 5 > 0), int(i % 4 == 0)))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "you blorkhead", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    return docs, spark.createDataFrame(labels + [(None, 1, 1), (1001, None, None)], "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held_out)
    untaught = toxicity.fit_toxicity(docs, labels.limit(0), F.lit(True))
    assert toxicity.score_toxicity(docs.limit(0), untaught).count() == 0


def test_grammar_weighs_the_clause():
    reader = toxicity.ClauseReader({"blork": 1.0})
    kinds = {text: toxicity.KINDS[int(reader.read(text)[:-1].argmax())] for text in (
        "what a blork", "you are a blork", "she is not a blork", "he said you blork", "I will hurt you", "hurt")}
    assert list(kinds.values()) == ["insult", "aimed insult", "negated insult", "reported insult", "aimed threat", "insult"]
    assert reader.read("hurt")[:-1].sum() == 0
    assert reader.read("you. Blork")[0] == 1
    reader = toxicity.ClauseReader({"blork": 1.0, "+strangl": 0.5})
    for text, kind, weight in (
        ("I will kill you", "aimed threat", 1), ("he will kill it", "threat", 1), ("ich werde dich töten", "aimed threat", 1),
        ("I don't think you are a blork", "negated insult", 1), ("I am going to strangle you", "aimed threat", 0.5),
        ("a blork like you", "aimed insult", 1), ("we won’t hurt you", "word", 0),
    ):
        expected = [weight * (k == kind) for k in toxicity.KINDS]
        assert reader.read(text)[:-1].tolist() == expected, text


def test_verbs_of_threats_are_learnt(spark):
    """Made-up threats with a made-up verb, which harmless texts use too, but never after an intent."""
    rows = [(i, f"stone {i} and i will flonk you" if i % 2 else f"we flonk the rain on day {i}", i % 2) for i in range(60)]
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    reader = toxicity.ClauseReader(stems)
    assert reader.read("they are going to flonk him")[toxicity.KINDS.index("aimed threat")] > 0
    assert reader.read("they flonk him")[:-1].sum() == 0


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id < 300"), F.lit(True))
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 5 > 0) for r in held_out) >= 0.95 * len(held_out)
    assert quality.fit_quality(docs, labels.limit(0), F.lit(True)) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}


def test_all_unlabelled_texts_enter_the_quality_risk(labelled):
    docs, _ = labelled
    texts = [(r.text or "").encode() for r in docs.collect()]
    rows = np.array([quality.measures(t) for t in texts])
    cuts = np.quantile(rows, np.arange(1, quality.BINS) / quality.BINS, axis=0).T
    model = quality.QualityModel(cuts, np.zeros(len(cuts) * quality.BINS + 1))
    frame = docs.sparkSession.createDataFrame([(i % 3, r.tolist()) for i, r in enumerate(rows)], "side int, measures array<double>")
    counted = quality.count_bins(frame.repartition(5), model)
    for side in range(3):
        expected = np.zeros((len(model.weights),) * 2)
        for places in model.bins(rows[side::3]):
            for place in places:
                expected[place, places] += 1
        assert (counted[side] == expected).all()


def test_quality_risk_falls_to_its_least_value():
    """One measure with two bins: half of the unlabelled texts are good, and only those lie in bin 1."""
    good = np.array([[0, 0, 0], [0, 8, 8], [0, 8, 8.0]])
    unlabelled = np.array([[5, 0, 5], [0, 5, 5], [5, 5, 10.0]])
    weights = quality.fit_positive_unlabelled(good, unlabelled, 0.5)
    assert weights[0] + weights[2] == pytest.approx(-1, abs=0.01)
    assert weights[1] + weights[2] == pytest.approx(1, abs=0.01)
