"""Importance resampling towards a target text collection.

Every run of one or two words is a feature, hashed into a fixed number of buckets. The
share of each bucket in the target texts against its share in all documents tells how
much a feature speaks for the target. A document's weight is the mean of that over its
features, and adding Gumbel noise to the weights before taking the highest draws documents
with chances that follow their weights, without replacement.

Texts are handled a column at a time: Arrow lower-cases and splits them, and turns words
into dictionary indexes. A pair of neighbouring indexes is a two-word feature, so only
distinct pairs are ever hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.llm.rows import PLACE, locatable, located, read_table, saved, with_documents
from keyflow.operators.scans import running_sum

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Everything but digits, lower-case letters and characters beyond ASCII separates words.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXTS_PER_STEP = 1000


class Features(NamedTuple):
    """Buckets of all features of some texts, the text that each is from, and words per text."""

    bucket: np.ndarray
    text: np.ndarray
    words: np.ndarray


def _crc_buckets(words: list[bytes], before: list[int] | None = None) -> np.ndarray:
    crcs = map(zlib.crc32, words, before) if before else map(zlib.crc32, words)
    return np.fromiter(crcs, np.int64, len(words))


def text_features(texts: pa.Array) -> Features:
    """Features of a column of texts; a null text has none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), _GAP)
    flat, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(flat, "")
    coded, text = flat.filter(real).dictionary_encode(), text.filter(real).to_numpy().astype(np.int64)
    vocabulary = coded.dictionary.cast(pa.binary()).to_pylist()
    word = coded.indices.to_numpy().astype(np.int64)
    single = _crc_buckets(vocabulary)

    together = text[1:] == text[:-1]
    pairs = pa.array((word[:-1] * len(vocabulary) + word[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy().astype(np.int64), max(1, len(vocabulary)))
    opened = _crc_buckets([b" "] * len(vocabulary), single.tolist()).tolist()  # a word and the space behind it
    double = _crc_buckets([vocabulary[j] for j in second], [opened[i] for i in first])
    return Features(np.concatenate((single[word], double[pairs.indices.to_numpy()])) % BUCKETS,
                    np.concatenate((text, text[1:][together])), np.bincount(text, minlength=len(texts)))


def _steps(texts: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(texts), TEXTS_PER_STEP):
        yield texts.slice(start, TEXTS_PER_STEP)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows of a table with the one column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _steps(batch.column(0)):
                total += np.bincount(text_features(part).bucket, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # one row for each bucket at most
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds, in thousandths; one is added to every count."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
               seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every document: ``doc_id``, ``n_features``, ``weight``, ``score``,
    ``rank`` and the row's place.

    ``percent`` of the documents with at least ``least_words`` words are drawn and ranked from
    1 by falling score, equal ones by id (null last), then by a hash of the text; all others
    have a null rank. A null or empty text has no features and weight 0. Every row is a
    document of its own, repeated rows too. An empty table gives an empty result, and an
    empty target makes rare features count most."""
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))
    kind = StructType([StructField(f, LongType()) for f in ("n_words", "n_features", "weight")])

    @arrow_udf(kind)
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for part in _steps(texts):
            bucket, text, words = text_features(part)
            features = np.bincount(text, minlength=len(part))
            # sums of whole numbers, exact as doubles
            total = np.bincount(text, gains[bucket], minlength=len(part)).astype(np.int64)
            parts.append(np.stack((words, features, total // np.maximum(features, 1))))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], names=kind.names)

    rows = located(locatable(docs), doc_id="doc_id", text="text")
    weighed = rows.select("doc_id", *PLACE, F.xxhash64("text").alias("tie"), weigh("text").alias("w"))
    scored = saved(weighed.select("doc_id", *PLACE, "tie", "w.*").withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "importance")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("tie")]
    ranked = running_sum(scored.where(long_enough), [], order, F.lit(1), "rank")
    columns = ["doc_id", "n_features", "weight", "score", "rank", *PLACE]
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))).select(columns))


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and which are drawn."""
    return importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop(*PLACE)


def resampled_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents, with all their columns."""
    docs = locatable(docs)
    drawn = importance(docs, target, **options).where("rank IS NOT NULL").select(*PLACE)
    return with_documents(docs).join(drawn.hint("merge"), PLACE, "left_semi").select("doc.*")
