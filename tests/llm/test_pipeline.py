"""Each stage of the corpus pipeline on made-up documents with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline

WORDS = "the sun rose over a quiet green valley while birds sang of rain and old stones".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(seed, count=60):
    return random.Random(seed).choices(WORDS, k=count)


@pytest.fixture(scope="module")
def texts():
    """Every fourth text insults someone, every fifth is noise; then come odd rows and copies."""
    found = {}
    for i in range(300):
        words = prose(i)
        if i % 4 == 0:
            words[10:12] = ["you", "blorkhead"]
        found[i] = " ".join(w.upper() + "!!%%" if i % 5 == 0 else w for w in words)
    shared = prose(2001, 40)
    return found | {1000: None, 1001: "", 1002: found[1], 1003: " ".join(prose(2002) + ["left"] + shared),
                    1004: " ".join(shared + ["right"] + prose(2003))}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [*texts.items(), (2, texts[2]), (None, " ".join(prose(2004)))]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), "x") for i, t in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return Counter(r.doc_id for r in rows.select("doc_id").collect())


def test_toxic_documents_go(spark, docs, folder):
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left) == Counter({i: n for i, n in ids(docs).items() if i is None or i >= 300 or i % 4})


def test_poor_documents_go(spark, docs, folder):
    left = ids(corpus_pipeline.drop_poor(spark, docs, folder))
    assert left[None] == 1 and left[2] == 2
    assert {i for i in left if i is not None and i < 300} == {i for i in range(300) if i % 5}


def test_one_near_duplicate_stays(spark, docs, folder):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert ids(docs) - ids(left) == Counter({1001: 1, 1002: 1})


def test_repeated_passages_are_cut_out(spark, docs, texts, folder):
    left = corpus_pipeline.drop_repeated_passages(spark, docs, folder)
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect() if r.doc_id is not None}
    changed = {1: "", 2: "", 1002: "", 1003: " ".join(prose(2002) + ["left"]), 1004: " ".join(["right"] + prose(2003))}
    assert {i: r.text for i, r in found.items()} == texts | changed
    assert all(r.n_chars == len(r.text) for r in found.values() if r.text is not None)


def test_all_tokens_are_packed(spark, docs, folder):
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    sizes = Counter()
    for piece in pieces:
        sizes[piece.doc_id] += piece.length
        assert piece.offset + piece.length <= 2048
    assert sizes[1000] == sizes[1001] == 1
    assert set(sizes) == set(ids(docs))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_a_stage_without_documents(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
