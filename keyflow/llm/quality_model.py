"""Quality classifier fitted on preferences between documents.

A Bradley-Terry model gives every document a strength, a weighted sum of its features;
the difference of two strengths is the log-odds that the first is preferred. The weights
are fitted on pairs of a good and a poor document by logistic loss on the difference of
their features. Every labelled document is in such pairs, and their number grows with that of
the documents. A document is then judged by where its strength lies among those of the
training documents: the threshold is the quantile that splits them as their labels do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from keyflow.llm.labels import held_out
from keyflow.llm.rows import read_table, saved
from keyflow.llm.text_stats import FIELDS, text_stats
from keyflow.operators.tables import PLACE, numbered_rows

# Documents of the other class that each document of the larger class is compared with.
PARTNERS = 4
THRESHOLD = 0.3


def features(stats: np.ndarray) -> np.ndarray:
    """Shares that don't depend on a text's length, from rows of text counts. Square roots
    spread out small shares."""
    n = dict(zip(FIELDS, stats.T.astype(float)))
    words, lines, letters = (np.maximum(1, n[c]) for c in ("n_words", "n_lines", "n_letters"))
    shares = [n["n_symbols"] / words, n["n_exclaims"] / words, n["n_capitals"] / letters, n["n_repeat_words"] / words,
              n["n_dup_lines"] / lines]
    return np.column_stack([np.sqrt(np.minimum(1, s)) for s in shares] + [np.minimum(3, np.abs(n["word_chars"] / words - 5) / 5)])


@arrow_udf(ArrayType(DoubleType()))
def features_of(texts: pa.Array) -> pa.Array:
    """``features`` of a column of UTF-8 bytes."""
    stats = np.array([text_stats(t.as_py()) for t in texts], np.int64).reshape(-1, len(FIELDS))
    return pa.array(list(features(stats)), pa.list_(pa.float64()))


def preference_pairs(numbered: DataFrame, poor: int, count: int) -> DataFrame:
    """How far a good document is ahead of a poor one in each feature (``ahead``), for pairs that
    hold every document. The ``poor`` documents come first among the ``count`` numbered ones."""
    low, high = numbered.where(F.col(PLACE) < poor), numbered.where(F.col(PLACE) >= poor).withColumn(PLACE, F.col(PLACE) - poor)
    few, many, sign = (low, high, 1) if poor <= count - poor else (high, low, -1)
    size = min(poor, count - poor)
    partners = F.explode(F.array(*[(F.col(PLACE) + i) % size for i in range(min(PARTNERS, size))]))
    pairs = many.select(F.col("x").alias("many"), partners.alias(PLACE)).join(few.select(F.col("x").alias("few"), PLACE), PLACE)
    return pairs.select(F.zip_with("many", "few", lambda a, b: (a - b) * sign).alias("ahead"))


def fit_preferences(pairs: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Feature weights under which good documents beat poor ones, by Newton's method. Each task
    sums up slope and curvature of the loss over its pairs."""
    size = len(pairs.first()["ahead"])
    weights = np.zeros(size)
    for _ in range(25):
        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros((size + 1, size + 1))
            for batch in batches:
                if len(batch):
                    ahead = np.stack(batch["ahead"])
                    lost = 1 / (1 + np.exp(np.clip(ahead @ weights, -30, 30)))
                    total[:size, :size] += (ahead * (lost * (1 - lost))[:, None]).T @ ahead
                    total[size, :size] += ahead.T @ lost
                    total[size, size] += len(ahead)
            yield pd.DataFrame({"sums": [total.ravel()]})

        total = sum(np.array(r["sums"]) for r in pairs.mapInPandas(sums, "sums array<double>").collect()).reshape(size + 1, -1)
        number = total[size, size]
        step = np.linalg.solve(total[:size, :size] / number + penalty * np.eye(size), penalty * weights - total[size, :size] / number)
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return np.round(weights, 6)  # the order of sums may change the last digits


def fit_quality(measured: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Feature weights and threshold, from all labelled documents that are not held out, given the
    features ``x`` of documents. Without both classes every document is good."""
    usable = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out() & F.col("label").isin(0, 1))
    known = measured.join(usable, "doc_id").select("label", F.xxhash64("doc_id").alias("shuffled"), "doc_id", "x")
    numbered, count = numbered_rows(known, "label", "shuffled", "doc_id", "x")
    poor = numbered.where("label = 0").count()
    if poor in (0, count):
        return np.zeros(len(features(np.zeros((1, len(FIELDS))))[0])), -1.0
    weights = fit_preferences(saved(preference_pairs(numbered, poor, count), "preferences"))
    strength = sum(F.col("x")[i] * float(w) for i, w in enumerate(weights))
    ranked, _ = numbered_rows(numbered.select(strength.alias("strength"), "shuffled"), "strength", "shuffled")
    return weights, ranked.where(F.col(PLACE).between(poor - 1, poor)).agg(F.avg("strength")).first()[0]


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of each document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``
    (1 from 0.3 on, which is where the threshold strength comes to lie).

    Scores depend on the text alone. Null and empty texts score as texts without any flaw
    that the features measure. Each text is measured once, for fitting and scoring."""
    measured = saved(docs.select("doc_id", features_of(F.col("text").cast("binary")).alias("x")), "measured")
    weights, threshold = fit_quality(measured, labels)
    shift = np.log(THRESHOLD / (1 - THRESHOLD)) - threshold
    strength = sum(F.col("x")[i] * float(w) for i, w in enumerate(weights)) + float(shift)
    rated = measured.select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), strength))))).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
