"""SentencePiece encoding and decoding with an automaton over the pieces.

An Aho-Corasick automaton reads a text once and reports, at every position, all pieces
that end there. Each of them offers a way to reach that position, and the best sum of
piece scores is kept, so the best segmentation is known when the text ends. Characters
that no piece covers are spelled out in bytes.

Spaces are written as ``▁`` and one is put in front of the text. Pieces hold either letters
and digits or other characters, after any ``▁``, so such stretches are encoded on their own
and remembered. Decoding gives back exactly the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from functools import cache
from math import inf, log

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from keyflow.llm.rows import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_STRETCHES = 600_000
LONGEST_CACHED = 48
RANK_SHIFT = 100  # flattens the most frequent pieces, which fall off more slowly
UNKNOWN_PENALTY = 10.0  # below the lowest piece score, for each character spelled in bytes
# Letters and digits, other characters, and spaces or line feeds on their own.
_STRETCH = re.compile(rf"{SPACE}*[^\W_]+|{SPACE}*(?:[^\w{SPACE}\n]|_)+|{SPACE}+|\n")


class Segments(dict):
    """Piece ids of the stretches met so far; forgets them all when full. Long stretches hardly
    repeat and aren't kept."""

    def __init__(self, pieces: Codec):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, stretch: str) -> bytes:
        ids = array("i", self.pieces.segment(stretch)[0]).tobytes()
        if len(stretch) <= LONGEST_CACHED:
            if len(self) >= CACHED_STRETCHES:
                self.clear()
            self[stretch] = ids
        return ids


def piece_scores(vocabulary: sentencepiece.SentencePieceProcessor) -> list[float]:
    """Scores whose sum tells how likely a segmentation is.

    A unigram model's file has them. A BPE model's file has the negative ranks in which pieces were
    merged instead, which don't add up to anything. Pieces merged early are the frequent ones,
    and the frequency of text units falls about as the inverse of their rank."""
    scores = [vocabulary.get_score(i) for i in range(vocabulary.get_piece_size())]
    if all(score.is_integer() for score in scores):
        return [-log(RANK_SHIFT - score) for score in scores]
    return scores


class Codec:
    """Encoder and decoder for the pieces and scores of a model file's content."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids, scores = range(vocabulary.get_piece_size()), piece_scores(vocabulary)
        self.byte_ids = {int(vocabulary.id_to_piece(i)[1:-1], 16): i for i in ids if vocabulary.is_byte(i)}
        self.spelled = [b""] * len(ids)
        for byte, i in self.byte_ids.items():
            self.spelled[i] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        lowest = 0.0
        for i in ids:
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                continue
            self.spelled[i] = piece.replace(SPACE, " ").encode()
            if _STRETCH.fullmatch(piece):  # all but a handful
                self.automaton.add_word(piece, (len(piece), scores[i], i))
            lowest = min(lowest, scores[i])
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY
        self.characters = {p for p in self.automaton if len(p) == 1}
        self.known = Segments(self)

    def segment(self, stretch: str) -> tuple[list[int], float]:
        """Best piece ids of a stretch and the sum of their scores.

        A character that is a piece itself never needs spelling: its piece scores higher."""
        best = [-inf] * len(stretch) + [0.0]  # by last position; the start is at -1
        last = [(0, 0.0, 0)] * len(stretch)
        spelled = deque() if self.characters.issuperset(stretch) else deque(
            i for i, character in enumerate(stretch) if character not in self.characters)
        for end, piece in self.automaton.iter(stretch):
            while spelled and spelled[0] <= end:
                i = spelled.popleft()
                best[i], last[i] = best[i - 1] + self.unknown, (1, self.unknown, 0)
            length, score, _ = piece
            total = best[end - length] + score
            if total > best[end]:
                best[end] = total
                last[end] = piece
        for i in spelled:
            best[i], last[i] = best[i - 1] + self.unknown, (1, self.unknown, 0)
        ids: list[int] = []
        at = len(stretch) - 1
        while at >= 0:
            length, _, i = last[at]
            if i:
                ids.append(i)
            else:
                ids += [self.byte_ids[b] for b in reversed(stretch[at].encode())]
            at -= length
        ids.reverse()
        return ids, best[len(stretch) - 1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        if SPACE in text:
            return self._encode_marked(text)
        stretches = _STRETCH.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)

    def _encode_marked(self, text: str) -> np.ndarray:
        """For texts that have ``▁`` themselves, which is spelled out to tell it from a space."""
        ids = []
        for n, part in enumerate(text.split(SPACE)):
            if n:
                ids.append(np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32))
            written = part.replace(" ", SPACE) if n else SPACE + part.replace(" ", SPACE)
            ids.append(np.frombuffer(b"".join(map(self.known.__getitem__, _STRETCH.findall(written))), np.int32))
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@cache
def codec(model: bytes) -> Codec:
    """One codec for each model and Python process."""
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with its text as piece ids: ``doc_id``, ``tokens``, ``n_tokens`` and ``exact``, whether
    decoding them gave back the text.

    A null text has null tokens, an empty one none. Every row keeps its own result."""
    model = read_model(model_path)  # half a megabyte, sent along with the tasks
    kind = StructType([StructField("tokens", ArrayType(IntegerType())), StructField("exact", BooleanType())])

    @arrow_udf(kind)
    def both_ways(texts: pa.Array) -> pa.Array:
        pieces = codec(model)
        ids, exact = [], []
        for text in texts.to_pylist():
            ids.append(None if text is None else pieces.encode(text))
            exact.append(None if text is None else pieces.decode(ids[-1]) == text)
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], names=["tokens", "exact"])

    return docs.select("doc_id", both_ways("text").alias("coded")).select(
        "doc_id", "coded.tokens", F.array_size("coded.tokens").alias("n_tokens"), "coded.exact")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded(read_table(spark, folder, "documents"))
