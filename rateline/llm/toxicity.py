"""Toxicity scores from a weighted finite-state grammar over clauses.

Each word of a clause becomes a symbol: an insulting word, a target, a threatening verb, a
declared intent, a negation or a reporting verb. Small transducers rewrite the insults and
threats by what stands before them: aimed at someone, negated, or only reported. They are
composed into one machine, which reads a clause once. A second, smaller one reads its
output backward for targets that follow. The weights of what they match are learnt, and so
are the words: beginnings that mark toxic texts anywhere are insults, and those that mark
them after a declared intent are threats.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import labelled_sample, map_texts

#: At most so many labelled texts are learnt from.
SAMPLE = 8000
#: At most so many word beginnings, those with the strongest evidence first, are considered as insults and threats.
CANDIDATES = 3000
SHORTEST, LONGEST = 3, 9
#: Words after an intent, or around a target, that belong to it.
REACH = 4
#: What precedes a word beginning that counts after an intent only.
THREAT = "+"
WORD = re.compile(r"[^\W\d_]+(?:['’]t\b)?")
CLAUSE = re.compile(r"[^.!?;:\n]+")

# Function words of English, German, French and Spanish that steer a clause.
WORDS = {
    "target": "you your he she they du ihr sie tu vous il elle usted tú él ella ustedes",
    "object": "him them dich euch toi te",
    "intent": "will gonna shall going werde werden vais allons voy vamos",
    "hurt": "kill hurt beat destroy burn shoot töten schlagen umbringen tuer frapper matar golpear",
    "negation": "not never nicht kein keine nie pas jamais no nunca jamás",
    "report": "said says wrote quoted called sagte schrieb dit écrit dijo escribió",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
KINDS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "aimed threat", "negated threat",
         "reported threat")
# Log-odds that each matched kind adds before anything is learnt, and the start.
PRIOR = np.array([3.0, 4.0, 1.0, 1.0, 2.0, 3.0, 0.0, 0.5, -3.0])

#: Log-odds at which a word beginning counts in full.
FULL_ODDS = 6.0

AIMED = {"insult": "aimed insult", "threat": "aimed threat"}

Machine = dict[tuple[object, str], tuple[object, str]]


def marker(trigger: str, reach: int, rewrite: dict[str, str]) -> Machine:
    """A transducer that rewrites symbols up to ``reach`` words after a trigger."""
    inputs = {"word", *WORDS, *KINDS}
    moves: Machine = {}
    for left in range(reach + 1):
        for symbol in inputs:
            after = reach if symbol == trigger else max(left - 1, 0)
            moves[left, symbol] = after, rewrite.get(symbol, symbol) if left else symbol
    return moves


def compose(first: Machine, second: Machine) -> Machine:
    """The transducer that gives the first one's output to the second; both start in state 0."""
    moves: Machine = {}
    inputs = {symbol for _, symbol in first}
    todo, seen = [(0, 0)], {(0, 0)}
    while todo:
        a, b = todo.pop()
        for symbol in inputs:
            next_a, middle = first[a, symbol]
            next_b, output = second[b, middle]
            state = next_a, next_b
            moves[0 if (a, b) == (0, 0) else (a, b), symbol] = 0 if state == (0, 0) else state, output
            if state not in seen:
                seen.add(state)
                todo.append(state)
    return moves


def grammar() -> Machine:
    """All rules that look back as one machine: threats, then targets, negation and reported speech.

    Who is named before a threat makes it ("he will hurt it"), unless the word can only be an object.
    """
    machine = marker("intent", REACH, {"hurt": "threat"})
    for rule in (
        marker("target", REACH, {"insult": "aimed insult"}),
        marker("object", REACH, AIMED),
        marker("negation", 5, {k: f"negated {k.split()[-1]}" for k in KINDS[:2] + KINDS[4:6]}),
        marker("report", 6, {k: f"reported {k.split()[-1]}" for k in KINDS[:2] + KINDS[4:6]}),
    ):
        machine = compose(machine, rule)
    return machine


def following_targets() -> Machine:
    """The rule for targets after an insult or threat, for reading a clause's output backward."""
    return compose(marker("target", REACH, AIMED), marker("object", REACH, AIMED))


class ClauseReader:
    """Counts the kinds of matches in a text's clauses."""

    def __init__(self, stems: dict[str, float]):
        self.stems, self.moves, self.back = stems, grammar(), following_targets()
        self.found = ahocorasick.Automaton()
        for word in {s.removeprefix(THREAT) for s in stems} | set(WORDS["hurt"].split()):
            self.found.add_word(word, len(word))
        self.found.make_automaton()

    def stem(self, word: str, before: str = "") -> float:
        """The weight of the strongest insulting beginning of a word; 0 if it has none. ``before`` may be THREAT."""
        return max(self.stems.get(before + word[:n], 0.0) for n in range(SHORTEST, LONGEST + 1))

    def symbol(self, word: str) -> tuple[str, float]:
        """What a word is to the grammar, and its weight."""
        if weight := self.stem(word):
            return "insult", weight
        if word in SYMBOLS:
            return SYMBOLS[word], 1.0
        if word[-2:-1] in ("'", "’"):
            return "negation", 1.0
        weight = self.stem(word, THREAT)
        return ("hurt", weight) if weight else ("word", 0.0)

    def read(self, text: str) -> np.ndarray:
        """Sums of matched weights by kind, then a 1 for the start."""
        sums = dict.fromkeys(KINDS, 0.0)
        text = text.lower()
        if next((True for end, size in self.found.iter(text) if not text[end - size:end - size + 1].isalpha()
                 or end < size), False):
            for clause in CLAUSE.findall(text):
                state: object = 0
                outputs = []
                for word in WORD.findall(clause):
                    symbol, weight = self.symbol(word)
                    state, output = self.moves[state, symbol]
                    outputs.append((output, weight))
                state = 0
                for output, weight in reversed(outputs):
                    state, output = self.back[state, output]
                    if output in sums:
                        sums[output] += weight
        return np.array([*(min(s, 5.0) for s in sums.values()), 1.0])


@dataclass
class ToxicityModel:
    stems: dict[str, float]
    weights: np.ndarray


def beginnings(text: str) -> set[str]:
    """All word beginnings of a text; those of words after an intent also with THREAT before them."""
    words = WORD.findall(text.lower())
    threats, left = set(), 0
    for word in words:
        if left:
            threats.add(word)
        left = REACH if SYMBOLS.get(word) == "intent" else max(left - 1, 0)
    return {before + word[:n] for before, some in (("", set(words)), (THREAT, threats)) for word in some
            if word not in SYMBOLS for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def learn_stems(texts: DataFrame, most: int = CANDIDATES) -> dict[str, float]:
    """Word beginnings that occur in toxic texts and hardly in others, with weights up to 1.

    ``texts`` has doc_id, text and label. Strong evidence is kept as it is. After that,
    beginnings are added one by one while they explain three more toxic texts each, which
    finds the words of languages with few examples. ``most`` beginnings are considered. One
    that explains as much after an intent alone is a threat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean: Counter = Counter()
            stems, ids = [], []
            for doc, text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = beginnings(text or "")
                if label:
                    stems += own
                    ids += [doc] * len(own)
                else:
                    clean.update(own)
            counts = [0] * len(stems) + list(clean.values())
            yield pa.RecordBatch.from_arrays([pa.array(stems + list(clean), pa.string()), pa.array(
                ids + [None] * len(clean), pa.int64()), pa.array(counts, pa.int64())], ["stem", "doc", "clean"])

    rows = texts.select("doc_id", "text", "label").mapInArrow(run, "stem string, doc long, clean long")
    found = rows.groupBy("stem").agg(F.collect_set("doc").alias("docs"), F.sum("clean").alias("clean"))
    found = found.where("size(docs) >= 3 and clean * 2 <= size(docs)").orderBy(
        F.expr("size(docs) - 2 * clean").desc(), F.length("stem").desc(), "stem").limit(most).collect()
    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    stems: dict[str, float] = {}
    explained: set[int] = set()

    def add(stem: str, docs: set[int], others: int) -> None:
        odds = np.log(len(docs) / toxic * clean / (others + 0.5))
        stems[stem] = float(np.clip(odds / FULL_ODDS, 0.1, 1.0))
        explained.update(docs)

    def bare(stem: str) -> str:
        return stem.removeprefix(THREAT)

    rest = []
    for stem, docs, others in ((r.stem, set(r.docs), r.clean) for r in found):
        if len(docs) < 12:
            rest.append((stem, docs, others))
        elif not any(bare(stem).startswith(bare(s)) or bare(s).startswith(bare(stem)) for s in stems):
            add(stem, docs, others)
    while rest:
        stem, docs, others = max(rest, key=lambda r: (len(r[1] - explained) - r[2], len(r[0])))
        if len(docs - explained) - others < 3:
            break
        add(stem, docs, others)
    return stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Learn from at most ``SAMPLE`` labelled texts; ``usable`` picks the rows of ``labels`` to learn from."""
    sample = F.broadcast(labelled_sample(labels, "toxic", usable, SAMPLE))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(sample, "doc_id")
    stems = learn_stems(texts)
    reader = ClauseReader(stems)
    schema = "label int, matches array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(stems)
        for batch in batches:
            rows = [reader.read(t or "").tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "matches"])

    rows = texts.select("label", "text").mapInArrow(run, schema).toArrow()
    if not rows.num_rows:
        return ToxicityModel(stems, PRIOR)
    x = np.array(rows["matches"].to_pylist())
    return ToxicityModel(stems, fit_logistic(x, rows["label"].to_numpy(), PRIOR))


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, trust: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``prior`` where the rows say little."""
    weights = prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - y) + trust * (weights - prior)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + trust * np.eye(len(prior))
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every whole text.

    A null or empty text matches nothing and gets the score of such texts; repeated rows
    each keep a row.
    """

    def start():
        reader = ClauseReader(model.stems)

        def work(texts: list[bytes]) -> list[list]:
            sums = np.array([reader.read(t.decode(errors="replace")) for t in texts])
            scores = 1 / (1 + np.exp(-np.clip(sums @ model.weights, -30, 30)))
            return [scores, (scores >= 0.5).astype(np.int32)]

        return work

    return map_texts(docs, "score double, predicted int", start)
