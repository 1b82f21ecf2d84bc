"""The operators applied to the whole tables of a data folder, with production settings.

Each function takes (spark, folder) and returns one row per document or vector, or per
piece or neighbour found. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateline.llm import (divergence, language, neighbours, packing, passages, pieces, quality, resampling, simhash,
                          suffix_tree, token_counts, toxicity, vector_dedup)
from rateline.llm.common import in_fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector id."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, most=20)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its set of near-duplicates, for dropping copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, most_bits=2)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates and the set that they link it to."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.9)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return pieces.encoded_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model").read_bytes())


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 4096."""
    model = _tokenizer("piece_bpe_32k.model").read_bytes()
    return token_counts.token_counts(_table(spark, folder, "documents"), model, limit=4096)


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the ids is held out from learning."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = suffix_tree.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json").read_text(), most=2048)


def good_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the ids is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many lie in recurring passages, and a digest of the rest."""
    left = passages.remove_repeats(_table(spark, folder, "documents"), size=35)
    return left.select("document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def texts_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts being likeliest."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and which terms each source overuses."""
    return divergence.audit_sources(_table(spark, folder, "documents"), fewest=30, most=50)


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    found = language.identify(docs, language.fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
