"""The word-count job over a text log, its token view, its update history and
its heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import space_tokens
from keyflow.operators.scans import running_sum
from keyflow.operators.outputs import publish_once
from keyflow.session import run_folder
from keyflow.sources.logs import distinct_records, read_named_log

TEXT_LOG = "text_lines"


def line_tokens_of(lines: DataFrame) -> DataFrame:
    """One row per token of each distinct record: partition, offset, position,
    token (and timestamp). Null lines give no rows."""
    records = distinct_records(lines.where(F.col("value").isNotNull())
                               .select("topic", "partition", "offset", "timestamp", "value"))
    return records.select("partition", "offset", "timestamp",
                          F.posexplode(space_tokens(F.col("value"))).alias("position", "token"))


def word_counts(lines: DataFrame) -> DataFrame:
    """(word, count) over every token of every distinct record."""
    return (line_tokens_of(lines).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word of the text log and publish the counts as a table
    keyed by word; the result is the table as published."""
    counts = word_counts(read_named_log(spark, folder, TEXT_LOG))
    return publish_once("word-count", counts=(counts, ["word"])).read("counts")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every distinct line with its position."""
    toks = line_tokens_of(read_named_log(spark, folder, TEXT_LOG))
    return toks.select("partition", "offset", F.col("position").cast("int"), "token")


def word_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """The running count of each word after every occurrence, in record order
    (timestamp, partition, offset) and token position within a record."""
    toks = line_tokens_of(read_named_log(spark, folder, TEXT_LOG))
    hist = running_sum(toks, ["token"],
                       [F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("position")],
                       F.lit(1).cast("bigint"), "running_count", many_keys=True)
    return hist.select("partition", "offset", F.col("position").cast("int"),
                       F.col("token").alias("word"), "running_count")


def heavy_hitter_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact (partial aggregation per partition, one shuffle of
    (word, partial count) pairs), so the count error is zero, within any error
    bound; the top ``k`` is taken per partition and merged, never sorting the
    whole vocabulary."""
    counts = word_counts(read_named_log(spark, folder, TEXT_LOG))
    return (counts.orderBy(F.col("count").desc(), F.col("word"))
            .limit(k).select("word", F.col("count").alias("est_count")))


# --- reference SQL (DuckDB dialect) ---------------------------------------------
# Independent statements of the word-count results, used by the tests. DuckDB's
# lower() does not apply the Unicode final-sigma rule nor map dotted capital I to
# i + combining dot, so both are spelled out to match Unicode lower-casing.

_TOKENS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value
           FROM text_lines WHERE value IS NOT NULL),
l AS (SELECT "partition", "offset", "timestamp",
             regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))),
                            '(\pL)σ([^\pL]|$)', '\1ς\2', 'g') AS s FROM r),
t AS (SELECT "partition", "offset", "timestamp",
             CASE WHEN s = '' THEN ['']
                  WHEN rtrim(s, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(s, ' '), ' ') END AS toks FROM l),
k AS (SELECT "partition", "offset", "timestamp",
             unnest(toks) AS token, unnest(range(len(toks))) AS position FROM t)
"""

WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT token AS word, count(*) AS count FROM k GROUP BY token
"""

LINE_TOKENS_SQL = _TOKENS_SQL + """
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, token FROM k
"""

WORD_COUNT_HISTORY_SQL = _TOKENS_SQL + """
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, token AS word,
       row_number() OVER (PARTITION BY token
                          ORDER BY "timestamp", "partition", "offset", position) AS running_count
FROM k
"""
