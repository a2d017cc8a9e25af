"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / size of the source`` times.
The expected copies are summed up along the source, one random offset is added, and a
document is emitted once for every whole number that the running sum crosses at it.
Documents are passed in order of size, so every stretch of similar sizes is taken at
the same rate and the words taken come out near the target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from keyflow.llm.rows import PLACE, locatable, located, read_table, saved, with_documents

WEIGHTS = (3.0, 1.0, 2.0)


@arrow_udf(LongType())
def word_count_of(texts: pa.Array) -> pa.Array:
    """Words between ASCII white space, for a column of UTF-8 bytes; 0 for null."""
    return pa.array(np.array([len((t.as_py() or b"").split()) for t in texts], np.int64))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share ``share``
    times the total size. A target stops at ``most`` times the source's size, and what is
    left over goes to the other sources by weight. The sources that stop are those with the
    least room per weight, so going through them in that order finds the final share."""
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    room = sources.withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(most))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = room.withColumn("rate", rate).withColumn("open", F.col("room") > F.col("rate") * F.col("weight"))
    # the first source that does not fill up sets the rate of all that follow
    final = F.min(F.when(F.col("open"), F.struct(F.col("room") / F.col("weight"), "source", "rate"))).over(everything)
    return full.withColumn("final", final["rate"]).select(
        "source", "source_size",
        F.when(F.col("open"), F.col("final") * F.col("weight")).otherwise(F.col("room")).alias("target"))


def sampled_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                   seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` and the row's place.

    A null source is a source of its own; null and empty texts have size 0. Rows that
    repeat count and are sampled separately. The result depends on the rows and the seed,
    not on how they are partitioned. An empty table gives an empty result.

    A source may hold most of the rows, so its running sum is cut up: rows are dealt out by
    ranges of (source, size), numbered within each range, and shifted by the rows of the
    source in earlier ranges."""
    rows = located(locatable(docs), doc_id="doc_id", source="source", text="text").select(
        "doc_id", "source", *PLACE, F.xxhash64("text").alias("tie"), word_count_of(F.col("text").cast("binary")).alias("size"))
    order = ["size", "doc_id", "tie", *PLACE]
    ranged = saved(rows.repartitionByRange(F.col("source"), *order).withColumn("part", F.spark_partition_id()), "sizes")

    parts = ranged.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .withColumnRenamed("source", "of").withColumnRenamed("part", "in_part")
              .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source", "n", "words"))

    numbered = ranged.withColumn("n", F.row_number().over(Window.partitionBy("source", "part").orderBy(*order)))
    placed = numbered.join(starts, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(1 << 20)
    crossed = F.floor(expected * (F.col("start") + F.col("n")) + offset) \
        - F.floor(expected * (F.col("start") + F.col("n") - 1) + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", crossed.alias("copies"), *PLACE)


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    plan = sampled_copies(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    docs = locatable(docs)
    taken = sampled_copies(docs, **options).where(F.col("copies") > 0).select("copies", *PLACE)
    return (with_documents(docs).join(taken.hint("merge"), PLACE)
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))
