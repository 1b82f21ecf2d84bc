"""Near-duplicate documents by SimHash fingerprints.

Links come from a byte-position inverted index. Two 64-bit fingerprints that differ in at
most two bits share at least six of their eight bytes, position by position. Cut into
four pairs of bytes, they agree on at least two whole pairs, so every such couple meets in
one of six lists keyed by four positional bytes. There the shared bytes are tallied,
couples below six are left out, and the rest are verified by their differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import map_texts
from rateline.llm.components import block_labels, connected_components
from rateline.session import materialize

PAIRS = list(combinations(range(4), 2))
BLOCK = 1000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are lower-cased (A-Z) runs of bytes other than ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every document; a null text counts as empty."""
    return map_texts(docs, "fingerprint long", lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def near_links(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``most_bits`` differing bits.

    ``prints`` has the distinct columns fingerprint and node. Every link within a block is
    found, but only a star per linked set is returned, so the edges grow with the
    fingerprints and not with their couples. A list longer than ``BLOCK`` is cut into
    blocks, and each pair of blocks is a group of its own: no long list meets in one task.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("the index guarantees links of at most 2 differing bits")
    parts = [F.shiftright("fingerprint", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = F.array(*(F.lit(k * 2**32) + parts[i] * 2**16 + parts[j] for k, (i, j) in enumerate(PAIRS)))
    lists = prints.select("fingerprint", "node", F.explode(keys).alias("bytes"))
    sizes = lists.groupBy("bytes").count().where("count > 1").select(
        "bytes", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = lists.join(sizes, "bytes").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bytes", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "fingerprint", "node")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["fingerprint"].to_numpy().astype("<i8").view("<u8")
        nodes = group["node"].to_numpy()
        split = prints.view(np.uint8).reshape(-1, 8)
        shared = np.zeros((len(prints), len(prints)), np.uint8)
        for position in range(8):
            shared += split[:, None, position] == split[None, :, position]
        linked = shared >= 8 - most_bits
        a, b = np.nonzero(linked)
        linked[a, b] = np.bitwise_count(prints[a] ^ prints[b]) <= most_bits
        roots = block_labels(linked)
        hung = roots != np.arange(len(roots))
        return pd.DataFrame({"a": nodes[hung], "b": nodes[roots[hung]]})

    return dealt.groupBy("bytes", "low", "high").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and its set of near-duplicates.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable over links of at most ``most_bits`` differing bits. Equal fingerprints
    always link; documents without words share fingerprint 0. Repeated rows each keep a
    row; a row with a null doc_id joins its set without naming it.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    heads = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-heads")
    found = connected_components(near_links(heads.where("node is not null"), most_bits))
    sets = heads.join(found, "node", "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(sets, F.col("fingerprint") == F.col("f"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
