"""Finding rows again: where each row of a table lies, and tables written on the way.

Decisions about documents are taken on narrow rows and then brought back to the
documents. ``doc_id`` cannot carry them (it may repeat or be null), so a row is
named by its place: the file it lies in (as a 64-bit hash of the path) and its
position there. That name stays the same when a task is run again elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import run_folder

PLACE = ["file", "row"]


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: later steps reread the files instead of repeating the work,
    also after executors are lost."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Successive:
    """Tables of a repeated step, each written to the shared work folder in place of the one
    before it, which is deleted once its successor is there."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.written = spark, run_folder(spark, name), 0

    def next(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back; may be made from the table returned before."""
        self.written += 1
        df.write.parquet(f"{self.folder}/{self.written}")
        if self.written > 1:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.written - 1}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.written}")


def _place(docs: DataFrame) -> list[Column]:
    meta = docs.metadataColumn("_metadata")
    return [F.xxhash64(meta["file_path"]).alias("file"), meta["row_index"].alias("row")]


def locatable(docs: DataFrame) -> DataFrame:
    """``docs`` with a lasting place for each row: itself if it is a plain scan of Parquet
    files, else a copy written to the shared work folder.

    Places in two copies differ, and rows made from one row of a file (by an explode or a
    join) share its place. So whoever matches places makes the table locatable once and
    takes all of them from the result."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.simpleString(1).endswith(" parquet"):
        return docs
    return saved(docs, "documents")


def located(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """The named columns of a ``locatable`` table with the place (``file``, ``row``) of each row."""
    chosen = [(docs[c] if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return docs.select(*chosen, *_place(docs))


def with_documents(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one struct ``doc`` beside the place of each row,
    so that columns of any name can be carried through a join."""
    return located(docs, doc=F.struct(*[docs[f"`{c}`"] for c in docs.columns]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
