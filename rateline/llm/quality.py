"""Text quality by positive-unlabelled learning.

Good texts are known from labels; bad ones are not needed. The classifier minimises the
non-negative unbiased risk: the risk of calling the unlabelled web texts good, less the
part that the known good texts explain, never below zero. It needs only the share of good
texts among all, which is estimated from the labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import labelled_sample, map_texts
from rateline.session import materialize

#: At most so many labelled texts are learnt from. Unlabelled ones all count.
SAMPLE = 8000
#: Sides of texts without a label, and of those whose label is not learnt from; 0 and 1 are labels.
UNLABELLED, OTHER = -1, -2
BINS = 20
_KINDS = np.zeros((256, 6))
for _i, _test in enumerate((str.isupper, str.isdigit, str.isspace, str.isalpha)):
    _KINDS[[c for c in range(128) if _test(chr(c))], _i] = 1
_KINDS[128:, 4] = 1
_KINDS[list(b"|{}<>[]=#$%&*@^~_/\\"), 5] = 1


def measures(text: bytes) -> list[float]:
    """What the classifier sees of a text: shares of character kinds, repetition, and sizes."""
    size = max(len(text), 1)
    upper, digits, spaces, letters, other, signs = np.bincount(
        np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / size
    words = text.lower().split()
    count = max(len(words), 1)
    most = Counter(words).most_common(1)[0][1] if words else 0
    lines = [line for line in text.split(b"\n") if line]
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [upper, digits, spaces, 1 - letters - other - spaces - digits, other, signs, len(set(words)) / count ** 0.9,
            most / count, again / count, len(set(lines)) / max(len(lines), 1), size / count, np.log1p(count),
            np.log1p(count / max(len(lines), 1)), text.count(b"!") / count, len(set(words)) / count]


@dataclass
class QualityModel:
    """Cuts between the bins of each measure, and a weight for each bin; the last one is the start."""

    cuts: np.ndarray
    weights: np.ndarray

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """For each row the index of its bin in each measure, then that of the start."""
        place = np.stack([np.searchsorted(c, r, side="right") for c, r in zip(self.cuts, rows.T, strict=True)], axis=1)
        return np.concatenate([place + np.arange(len(self.cuts)) * BINS, np.full((len(rows), 1), len(self.cuts) * BINS)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-4 * self.weights[self.bins(rows)].sum(axis=1)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, share: float, steps: int = 4000,
                            decay: float = 1e-5) -> np.ndarray:
    """The weights with the least non-negative risk under squared loss, by gradient steps.

    ``good`` and ``unlabelled`` say how many texts share each couple of bins. Squared loss
    needs nothing else, so they can cover any number of texts. ``share`` is that of good
    texts among the unlabelled.
    """
    good, unlabelled = (x / x[-1, -1] for x in (good, unlabelled))
    rate = 0.15 / np.linalg.eigvalsh(unlabelled)[-1]
    weights, speed = np.zeros(len(good)), np.zeros(len(good))
    start = np.eye(len(good))[-1]
    for _ in range(steps):
        # Calling a text bad costs (1 + value)^2, calling it good (1 - value)^2.
        as_bad, as_good = weights + start, weights - start
        bad = unlabelled @ as_bad - share * (good @ as_bad)
        gradient = 2 * (bad + share * (good @ as_good) if as_bad @ bad >= 0 else -bad)
        speed = 0.9 * speed - rate * (gradient + decay * weights)
        weights = weights + speed
    return weights


def count_bins(rows: DataFrame, model: QualityModel) -> dict[int, np.ndarray]:
    """For each side of ``rows`` (side, measures), how many texts share each couple of bins.

    Tasks add up their texts, and Spark adds up the tasks: what arrives has a fixed size.
    """
    size = len(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sides = batch.column(0).to_numpy()
            places = model.bins(batch.column(1).flatten().to_numpy().reshape(len(sides), -1))
            held = np.zeros((len(sides), size))
            held[np.arange(len(sides))[:, None], places] = 1
            for side in np.unique(sides).tolist():
                sums[side] = sums.get(side, 0) + held[sides == side].T @ held[sides == side]
        for side, table in sums.items():
            cells = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), side, np.int32)), pa.array(cells, pa.int32()), pa.array(
                table.ravel()[cells].astype(np.int64))], ["side", "cell", "n"])

    counted: dict[int, np.ndarray] = {}
    for side, cell, n in rows.select("side", "measures").mapInArrow(run, "side int, cell int, n long").groupBy(
            "side", "cell").agg(F.sum("n")).collect():
        counted.setdefault(side, np.zeros(size * size))[cell] = n
    return {side: table.reshape(size, size) for side, table in counted.items()}


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> QualityModel | None:
    """Learn from at most ``SAMPLE`` labelled texts and from every unlabelled one; None without good texts.

    ``usable`` picks the rows of ``labels`` to learn from. Unlabelled are the texts whose
    id has no row in ``labels``; if all have one, the labelled texts stand in for them.
    """
    sample = labelled_sample(labels, "quality", usable, SAMPLE)
    ids = labels.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    known = ids.join(sample, "doc_id", "left").select("doc_id", F.coalesce("label", F.lit(OTHER)).alias("side"))
    rows = map_texts(docs, "measures array<double>", lambda: lambda texts: [[measures(t) for t in texts]])
    rows = rows.join(known, "doc_id", "left").select(F.coalesce("side", F.lit(UNLABELLED)).alias("side"), "measures")
    rows = materialize(rows.where(F.col("side") != OTHER), "text-measures")
    edges = (np.arange(1, BINS) / BINS).tolist()
    count = len(measures(b""))
    cuts = rows.agg(*(F.percentile_approx(F.col("measures")[i], edges) for i in range(count))).first()
    if cuts[0] is None:
        return None
    model = QualityModel(np.array(cuts), np.zeros(count * BINS + 1))
    sides = count_bins(rows, model)
    if 1 not in sides:
        return None
    good, labelled = sides[1], sides[1] + sides.get(0, 0)
    share = (good[-1, -1] + 1) / (labelled[-1, -1] + 2)
    model.weights = fit_positive_unlabelled(good, sides.get(UNLABELLED, labelled), share)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every whole text.

    A null text counts as empty; repeated rows each keep a row. Without a model every score is 0.5.
    """

    def start():
        def work(texts: list[bytes]) -> list[list]:
            rows = np.array([measures(t) for t in texts])
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            return [scores, (scores >= 0.5).astype(np.int32)]

        return work

    return map_texts(docs, "score double, predicted int", start)
