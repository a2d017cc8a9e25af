"""Toxicity classifier on character n-grams.

A word is the bag of its n-grams. Every n-gram has an embedding, which it shares with the
few others of its hash bucket; a text is the average of its embeddings, each as often as its
n-gram occurs, and a linear softmax turns the average into a probability. Embeddings and
softmax are fitted together. A misspelled or inflected insult shares most n-grams with the
known one and so scores alike, and a language with few examples needs no n-grams that are
rare everywhere else.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from keyflow.llm.labels import held_out, training_texts
from keyflow.llm.rows import read_table

TRAIN_PER_CLASS = 2000
NGRAMS = (4, 5)
BUCKETS = 1 << 14
DIMENSIONS = 8
BLANKS = 5.0    # neutral n-grams added to every average, so that a stray one weighs little
SILENCE = -2.0  # log-odds of a text without words, which insults nobody
CACHED_WORDS = 300_000
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def ngrams(word: bytes) -> list[bytes]:
    """N-grams of a word in UTF-8, with its start and end marked."""
    marked = b"<" + word + b">"
    return [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]


def plain_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_PLAIN).split()


def word_buckets(word: bytes) -> list[int]:
    """Bucket of each n-gram of a word."""
    return [zlib.crc32(g) % BUCKETS for g in ngrams(word)]


def fit(bags: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.05, seed: int = 5) -> np.ndarray:
    """Fits embeddings and softmax to averaged bags (one row per text) by gradient descent on
    the logistic loss, with classes of equal weight. The rate falls to 0, so that the last
    steps settle and don't overshoot.

    For two classes the softmax needs only the difference of its outputs, so what scoring
    needs is one number per bucket: what a text made of it alone adds to the log-odds. A
    bucket that no text uses adds nothing."""
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    random = np.random.default_rng(seed)
    values = [random.normal(0, 0.1, (bags.shape[1], DIMENSIONS)).astype(bags.dtype), random.normal(0, 1, DIMENSIONS).astype(bags.dtype)]
    pace = [np.zeros_like(v) for v in values]
    square = [0.0] * 2
    for step in range(1, steps + 1):
        embedding, output = values
        mean = bags @ embedding
        error = ((1 / (1 + np.exp(-np.clip(mean @ output + SILENCE, -30, 30))) - labels) * weight).astype(bags.dtype)
        slopes = [np.outer(error @ bags, output) + 1e-5 * embedding, mean.T @ error + 1e-5 * output]
        for i, slope in enumerate(slopes):
            pace[i] = 0.9 * pace[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * float((slope ** 2).mean())
            values[i] -= rate * (1 - (step - 1) / steps) * pace[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-9)
    embedding, output = values
    return np.where(bags.any(axis=0), embedding @ output, 0).astype(float)


class WordOdds(dict):
    """Sum of the log-odds of a word's n-grams, and their number. Forgets all words when full."""

    def __init__(self, odds: np.ndarray):
        super().__init__()
        self.odds = odds.tolist()

    def __missing__(self, word: bytes) -> tuple[float, int]:
        buckets = word_buckets(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = (sum(self.odds[b] for b in buckets), len(buckets))
        return value


def score(text: bytes | None, words: WordOdds) -> float:
    """Probability that a text is toxic."""
    known = [words[w] for w in plain_words(text)]
    average = sum(x for x, _ in known) / (BLANKS + sum(n for _, n in known))
    return float(1 / (1 + np.exp(-np.clip(SILENCE + average, -30, 30))))


@arrow_udf(BinaryType())
def bags_of(texts: pa.Array) -> pa.Array:
    """How often each text uses each bucket: the used buckets, then their counts, as 32-bit numbers."""
    bags = []
    for text in texts:
        counts = np.bincount([b for w in plain_words(text.as_py()) for b in word_buckets(w)], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        bags.append(np.concatenate((used, counts[used])).astype("<i4").tobytes())
    return pa.array(bags, pa.binary())


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> np.ndarray:
    """Log-odds of each bucket of n-grams, fitted on at most ``per_class`` toxic and as many
    other labelled documents that are not held out. All 0 without both classes."""
    texts = training_texts(docs, labels, "toxic", per_class)
    rows = texts.select("doc_id", "label", bags_of("text").alias("bag")).toPandas().sort_values(["doc_id", "label", "bag"])
    known = rows["label"].to_numpy(float)
    if not len(known) or known.min() == known.max():
        return np.zeros(BUCKETS)
    bags = np.zeros((len(rows), BUCKETS), np.float32)
    for row, bag in zip(bags, rows["bag"]):
        used, counts = np.frombuffer(bag, "<i4").reshape(2, -1)
        row[used] = counts / (BLANKS + counts.sum())
    return fit(bags, known)


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> DataFrame:
    """Probability that each document is toxic: ``doc_id``, ``held_out``, ``score`` and ``predicted``
    (1 from 0.5 on).

    Scores depend on the text alone. Null and empty texts are not toxic. Without labels of
    both classes no text is taken for toxic."""
    words = WordOdds(fit_toxicity(docs, labels, per_class))

    @arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([score(t.as_py(), words) for t in texts], pa.float64())

    rated = docs.select("doc_id", held_out().alias("held_out"), scored(F.col("text").cast("binary")).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
