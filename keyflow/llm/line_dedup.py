"""Removal of lines that were seen before, with levelled runs of line hashes.

Documents pass in batches, in order of their id. The lines known so far lie in runs:
tables of line hashes, bucketed and sorted by hash, so a batch is merged against them
without moving them. What a batch brings that no run holds becomes a run of its own. Two
runs of one level are merged, bucket by bucket, into one of the next, so there are never
many. A line stays in the document that brought it first and goes everywhere else.

The runs can be kept for later deliveries, whose lines are then checked against all before.

Lines are compared with ASCII white space stripped at both ends and A-Z lower-cased, by
a pair of 64-bit hashes. Lines of fewer than 10 code points always stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import PLACE, ascii_lower, locatable, located, read_table, saved, with_documents
from keyflow.session import run_folder

MIN_LENGTH = 10
BATCHES = 4
HASH = ["h1", "h2"]


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def line_hashes(docs: DataFrame) -> DataFrame:
    """Hashes of all lines long enough to be compared, with their position and document.
    Documents without an id count as one document that comes last."""
    docs = locatable(docs)
    lines = located(docs, doc_id="doc_id", text="text").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), *PLACE, F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
    return (lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= MIN_LENGTH)
            .select("doc", *PLACE, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))


class LineRuns:
    """Runs of line hashes by level, in ``folder``, to begin with those kept ``after`` an earlier
    delivery. Leave the ``with`` block to drop their table names; the files stay."""

    def __init__(self, spark: SparkSession, folder: str, after: str | None = None):
        self.spark, self.folder = spark, folder
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[str]] = {}
        self.paths: dict[str, str] = {}
        for run in spark.read.parquet(f"{after}/runs").orderBy("number").collect() if after else []:
            self.buckets = run["buckets"]
            name = self._named(run["level"], run["path"])
            spark.sql(f"CREATE TABLE {name} (h1 BIGINT, h2 BIGINT, doc BIGINT) USING parquet CLUSTERED BY (h1, h2) "
                      f"SORTED BY (h1, h2) INTO {self.buckets} BUCKETS LOCATION '{run['path']}'")

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        for name in self.paths:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _named(self, level: int, path: str | None = None) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.paths[name] = path or f"{self.folder}/{name}"
        self.levels.setdefault(level, []).append(name)
        return name

    def _write(self, lines: DataFrame, level: int) -> DataFrame:
        name = self._named(level)
        (lines.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", self.paths[name]).saveAsTable(name))
        return self.spark.table(name)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash no run holds."""
        for run in sum(self.levels.values(), []):
            lines = lines.join(self.spark.table(run), HASH, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> DataFrame:
        """Stores ``lines``, all of them unseen, as a run; returns the stored rows."""
        return self._write(lines.repartition(self.buckets, *HASH), 0)

    def compact(self) -> None:
        """Merges runs until each level has one at most. Equal buckets of two runs meet in one
        task, in order, so nothing is shuffled."""
        level = 0
        while level <= max(self.levels, default=-1):
            while len(self.levels.get(level, [])) > 1:
                one, two = (self.spark.table(self.levels[level].pop(0)) for _ in range(2))
                merged = one.withColumnRenamed("doc", "one").join(two.withColumnRenamed("doc", "two"), HASH, "full_outer")
                self._write(merged.select(*HASH, F.coalesce("one", "two").alias("doc")), level + 1)
            level += 1

    def keep(self) -> None:
        """Writes the list of runs, which makes the folder ready for the next delivery."""
        runs = [F.struct(F.lit(level).alias("level"), F.lit(self.paths[name]).alias("path"), F.lit(self.buckets).alias("buckets"))
                for level, names in self.levels.items() for name in names]
        listed = self.spark.range(1).select(F.posexplode(F.array(*runs)).alias("number", "run")).select("number", "run.*")
        listed.write.parquet(f"{self.folder}/runs")


def repeated_lines(docs: DataFrame, batches: int = BATCHES, keep: str | None = None, after: str | None = None) -> DataFrame:
    """Positions of the lines to drop (``dropped``), for every row that has any.

    ``keep`` is a new folder for the lines seen up to now. The next delivery passes it as
    ``after``, and loses all lines that are in there. Earlier folders must stay. A delivery that
    failed is run again with another new folder."""
    lines = saved(line_hashes(docs), "lines")
    bounds = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    edges = sorted(set(bounds))
    dropped = None
    with LineRuns(docs.sparkSession, keep or run_folder(docs.sparkSession, "line-runs"), after) as runs:
        for low, high in zip([None, *edges], [*edges, None]):
            batch = lines
            if low is not None:
                batch = batch.where(F.col("doc") > low)
            if high is not None:
                batch = batch.where(F.col("doc") <= high)
            runs.compact()
            first = runs.add(runs.unseen(batch.groupBy(*HASH).agg(F.min("doc").alias("doc"))))
            again = saved(batch.join(first, [*HASH, "doc"], "left_anti").groupBy(*PLACE)
                          .agg(F.collect_list("pos").alias("dropped")), "dropped-lines")
            dropped = again if dropped is None else dropped.unionByName(again)
        if keep:
            runs.keep()
    return dropped


def _kept_text(text: str, dropped: str) -> Column:
    lines = text_lines(F.col(text))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return (F.when(F.col(dropped).isNull(), F.coalesce(text, F.lit("")))
            .otherwise(F.array_join(F.transform(kept, lambda i: lines[i]), "\n")))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the lines it had and lost, and the digest of what is left.

    A null or empty text is one empty line. Rows that share an id are one document, which
    keeps its own repeated lines."""
    docs = read_table(spark, folder, "documents")
    rows = located(docs, doc_id="doc_id", text="text").join(repeated_lines(docs).hint("merge"), PLACE, "left")
    return rows.select("doc_id", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
                       F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                       F.sha2(_kept_text("text", "dropped"), 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The documents with their repeated lines removed and all their columns. ``options`` are
    those of ``repeated_lines``."""
    docs = locatable(docs)
    rows = with_documents(docs).join(repeated_lines(docs, **options).hint("merge"), PLACE, "left").withColumn("text", F.col("doc.text"))
    return rows.select(F.col("doc").withField("text", _kept_text("text", "dropped")).alias("doc")).select("doc.*")


LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
marked AS (
  SELECT *, length(key) >= 10 AND min(doc_id) OVER (PARTITION BY key) < doc_id AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
