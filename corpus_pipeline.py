"""Prepare a corpus for training: filter, de-duplicate and pack documents.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written as Parquet
and read again as the next stage's documents. All stages but the last keep the columns of
``documents``; the last returns packed pieces. ``folder`` holds the tables ``documents``
and ``labels``.

In every stage a null text counts as empty, other columns may be null or missing, repeated
rows each count, and no documents give no rows. Rows without an id are never rejected.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateline.llm import packing, passages, quality, simhash, toxicity
from rateline.llm.common import in_fold
from rateline.session import materialize


def _keep(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the toxicity grammar rejects. Empty texts match nothing and stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, ~in_fold(F.col("doc_id"), 5, 0))
    return _keep(docs, toxicity.score_toxicity(docs, model).where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects. Empty texts are judged like others."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(docs, labels, ~in_fold(F.col("doc_id"), 3, 1))
    return _keep(docs, quality.score_quality(docs, model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each set of near-duplicates.

    Texts without words are near-duplicates of each other. Rows that repeat the kept id stay.
    """
    return _keep(docs, simhash.near_duplicates(docs, shingle=3, most_bits=2).where("doc_id != component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut recurring passages out of the texts; texts without any stay as they are.

    A text that recurs as a whole becomes empty; its row stays.
    """
    left = passages.remove_repeats(docs, size=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.length(text)}
    return left.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 2048 tokens. An empty text is its end mark alone."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return packing.pack_documents(docs, tokenizer, most=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
