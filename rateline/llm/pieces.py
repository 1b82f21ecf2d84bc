"""Exact encoding and decoding with a SentencePiece BPE model.

The encoder never simulates the merges of a whole text. An Aho-Corasick automaton gives
the pieces that match at each position. The longest one is taken whose neighbour accepts
it: two adjacent tokens are compatible when merging their joined characters again gives
the same two tokens. Where no piece fits, the encoder steps back to a shorter one, and a
bit field remembers the positions that can't be completed. A sequence of compatible
neighbours is exactly the one that merging the whole text gives.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from rateline.llm.common import Memo, kept_by_worker, map_texts

SPACE = "▁"
LETTER, STOP = "[A-Za-z\u00c0-\u024f]", '.,;:!?%$&*#|"'
# No piece holds a space mark after another character, a line break, or a stop after a letter: merges stay
# within these parts.
PARTS = re.compile(rf"{SPACE}*{LETTER}++(?=[{STOP}{SPACE}\n]|\Z)|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
CROSSING = re.compile(rf"\n|[^{SPACE}]{SPACE}|{LETTER}[{STOP}]")


class PieceModel:
    """Encoder and decoder for one model file's bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        mixed = any(map(CROSSING.search, self.ids))
        if (proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces
                or not norm.add_dummy_prefix or not proto.trainer_spec.byte_fallback or mixed):
            raise ValueError("only BPE models with byte fallback, plain text and a leading space are supported")
        self.scores = {p: proto.pieces[i].score for p, i in self.ids.items()}
        self.bytes = [0] * 256
        self.texts = [p.piece for p in proto.pieces]
        self.raw = {}
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[3:5], 16)] = i
                self.raw[i] = int(piece.piece[3:5], 16)
            elif piece.type == kinds.CONTROL:
                self.texts[i] = ""
        self.joint: dict[tuple[str, str], bool] = {}
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.found.add_word(piece, len(piece))
        self.found.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first, the leftmost of equals first."""
        parts = list(text)
        while len(parts) > 1:
            score, i = max((self.scores.get(a + b, float("-inf")), -k)
                           for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == float("-inf"):
                break
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their characters are merged again."""
        known = self.joint.get((left, right))
        if known is None:
            if len(self.joint) >= 500_000:
                self.joint.clear()
            known = self.joint[left, right] = self.merge(left + right) == [left, right]
        return known

    def split(self, part: str) -> list[str]:
        """Tokens of a part, as text; a character without a piece stands alone."""
        ends = [end + 1 for end, _ in self.found.iter_long(part)]
        longest = list(map(part.__getitem__, map(slice, [0, *ends], ends)))
        if ends and ends[-1] == len(part) and all(map(self.fits, longest, longest[1:])):
            if all(map(self.ids.__contains__, longest)):
                return longest
        return self._step_back(part)

    def _step_back(self, part: str) -> list[str]:
        size = len(part)
        lengths: list[list[int]] = [[1] for _ in range(size)]
        for end, length in self.found.iter(part):
            if length > 1:
                lengths[end - length + 1].append(length)
        tokens: list[str] = []
        tried = [lengths[0].copy()]
        failed = at = 0
        while at < size:
            if tried[-1]:
                length = tried[-1].pop()
                token = part[at:at + length]
                if not failed >> (at + length) & 1 and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    at += length
                    tried.append(lengths[at].copy() if at < size else [])
            else:
                failed |= 1 << at
                tried.pop()
                at -= len(tokens.pop())
        return tokens

    def encode_part(self, part: str) -> list[int]:
        tokens = self.split(part)
        ids = list(map(self.ids.get, tokens))
        if None not in ids:
            return ids
        ids = []
        for token in tokens:
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.bytes[b] for b in token.encode())
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin or end ids."""
        return [i for part in parts(text) for i in self.encode_part(part)]

    def join(self, ids: list[int]) -> str:
        """The text of ids, with the leading space; bytes that are no UTF-8 become U+FFFD each."""
        if self.raw.keys().isdisjoint(ids):
            return "".join(map(self.texts.__getitem__, ids)).replace(SPACE, " ")
        out: list[str] = []
        run = bytearray()
        for i in ids:
            if i in self.raw:
                run.append(self.raw[i])
            else:
                out += [_characters(run), self.texts[i]]
                run.clear()
        return "".join([*out, _characters(run)]).replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for."""
        return self.join(ids).removeprefix(" ")


def _characters(run: bytearray) -> str:
    out = []
    while run:
        try:
            out.append(run.decode())
            break
        except UnicodeDecodeError as error:
            out.append(run[:error.start].decode() + "�")
            run = run[error.start + 1:]
    return "".join(out)


def parts(text: str) -> list[str]:
    """The parts of a text that merges never cross."""
    return PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text, decode its ids, and return what identifies both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text). A null text counts as empty; repeated rows each
    keep a row. ``model`` is a model file's content.
    """

    def describer() -> Memo:
        pieces = PieceModel(model)

        def describe(part: str) -> tuple[int, str, str]:
            ids = pieces.encode_part(part)
            return len(ids), ",".join(map(str, ids)), pieces.join(ids)

        return Memo(describe)

    def start():
        memo = kept_by_worker(("encoded parts", model), describer)

        def work(texts: list[bytes]) -> list[list]:
            counts, ids, decoded = [], [], []
            for text in texts:
                found = list(map(memo.__getitem__, parts(text.decode(errors="replace"))))
                n, numbers, strings = zip(*found, strict=True) if found else ((), (), ())
                counts.append(sum(n))
                ids.append(hashlib.sha256(",".join(numbers).encode()).hexdigest())
                decoded.append(hashlib.sha256("".join(strings).removeprefix(" ").encode()).hexdigest())
            return [counts, ids, decoded]

        return work

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
