"""Sinks: bad records set aside, and one input written to several outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.session import run_folder


def with_rejects_aside(records: DataFrame, name: str, new_folder: bool = True) -> DataFrame:
    """``records`` as written once, with the ``bad`` ones in a folder of their own
    (``bad=true``), where they keep their raw payload for later repair.

    ``name`` says what the new work folder is for; with ``new_folder=False`` it is the
    folder itself. Steps that only want good records read only those."""
    out = run_folder(records.sparkSession, name) if new_folder else name
    records.write.mode("overwrite").partitionBy("bad").parquet(out)
    return records.sparkSession.read.schema(records.schema).parquet(out)


def fan_out(df: DataFrame, writers) -> None:
    """Write one input to several outputs while computing it once: the input is
    persisted for the duration of the writes (lost blocks are recomputed from
    lineage), then released."""
    df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()
