"""Token counts of whole texts, looked up word by word where the texts lie.

Merges never cross the parts of a text, so a text's count is the sum of its parts'
counts. Those come from two tiers: a broadcast table of the frequent parts, and behind it
a cache in each worker that encodes what the table misses. No word is ever shuffled.
"""

from __future__ import annotations

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.llm.common import Memo, kept_by_worker, map_texts
from rateline.llm.pieces import SPACE, parts


def frequent_counts(encoder: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Token counts of the frequent parts: the words that the vocabulary itself lists.

    A BPE vocabulary holds the words that were frequent where it was trained, so the
    table needs no pass over the texts and never outgrows the vocabulary.
    """
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    words = [p for p in pieces if parts(p.replace(SPACE, " ").removeprefix(" ")) == [p]]
    return {w: part_tokens(encoder, w) for w in words}


def part_tokens(encoder: sentencepiece.SentencePieceProcessor, part: str) -> int:
    """Tokens of one part; the line break put before it keeps the encoder's own leading space apart."""
    return len(encoder.encode("\n" + part, out_type=int)) - 2


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens than ``limit``) of every text.

    The counts are those of the SentencePiece library for the model file's content, without
    begin or end ids. A null text counts as empty; repeated rows each keep a row.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_counts(encoder))

    def counter() -> Memo:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        return Memo(lambda part: part_tokens(encoder, part))

    def start():
        table = frequent.value
        memo = kept_by_worker(("counted parts", model), counter)

        def work(texts: list[bytes]) -> list[list]:
            counts = []
            for text in texts:
                found = parts(text.decode(errors="replace"))
                known = list(map(table.get, found))
                missed = [p for p, n in zip(found, known, strict=True) if n is None]
                counts.append(sum(filter(None, known)) + sum(map(memo.__getitem__, missed)))
            return [[len(t) for t in texts], counts]

        return work

    counted = map_texts(docs, "n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
