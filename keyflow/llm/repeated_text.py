"""Removal of passages that occur more than once, by a depth-limited radix sort.

Every byte position starts a suffix, and only its first ``window`` bytes matter: suffixes
that are equal so far are exactly the repeated windows. They are sorted from the most
significant digit on, and a suffix that is alone with its digits leaves the sort.

The first digit is the window's anchor, a short substring that equal windows share (see
``windows``). Neighbouring windows mostly have the same one, so they are sorted as runs
and not one by one. Runs alone with their anchor are unique. Runs that are equal as a whole are
repeated as a whole. Only for runs that share an anchor but differ, where copied passages
begin, end or were edited, are single windows sorted by their further digits; of equal
runs one takes part for all. Runs that share an anchor with few others are sorted in memory,
many anchors to a task; the windows of the others are spread over all tasks by their digits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import PLACE, locatable, located, read_table, saved
from keyflow.llm.windows import Hashes, anchored_runs, mixed

WINDOW = 400
ANCHOR = 100
DIGIT = 80
RUNS_PER_TASK = 4000
RUNS_PER_STEP = 256  # whose windows are written out together


def _list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)]), kind))


def window_runs(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Runs of windows with one anchor: place, ``first`` and ``last`` window, ``start`` of the
    anchor, and the hashes of the ``anchor`` and of the ``whole`` run."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, row, parts = batch.column("file").to_numpy(), batch.column("row").to_numpy(), []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                if len(text) < window:
                    continue
                hashes, first, last, start = anchored_runs(text, window, anchor)
                whole = mixed(hashes.of(first, last + window) + (start - first).astype(np.uint64))
                parts.append((np.full(len(first), file[i]), np.full(len(first), row[i]), first, last, start,
                              hashes.of(start, start + anchor).view(np.int64), whole.view(np.int64)))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["file", "row", "first", "last", "start", "anchor", "whole"])

    docs = locatable(docs)
    texts = located(docs, text=docs["text"].cast("binary"))
    return texts.mapInArrow(cut, "file long, row long, first int, last int, start int, anchor long, whole long")


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs elsewhere too, with ``equal`` (the whole run does) and
    ``shown`` (its windows must be sorted one by one with those of other runs)."""
    # written first, so that a crowded anchor's runs can be spread over several tasks of the join; so are
    # the kinds of runs below
    anchors = saved(runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
                    .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("varied")), "shared-anchors")
    shared = saved(runs.join(anchors, "anchor"), "shared-runs")
    varied = shared.where("varied")
    kinds = saved(varied.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*PLACE, "first")).alias("one")),
                  "run-kinds")
    here = F.col("one") == F.struct(*PLACE, "first")
    columns = [*PLACE, "first", "last", "start", "anchor"]
    return shared.where("NOT varied").select(*columns, F.lit(True).alias("equal"), F.lit(False).alias("shown")).unionByName(
        varied.join(kinds, ["anchor", "whole"]).select(*columns, (F.col("n") > 1).alias("equal"), here.alias("shown")))


def _windows(texts: list[bytes], starts: np.ndarray, anchors: np.ndarray, window: int) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of runs given as their bytes, anchor position and anchor hash: the hashes of
    the joined bytes, and per window its run, its position in the run and in the joined bytes,
    and the hash of its anchor and the distance to it."""
    sizes = np.array([len(t) for t in texts])
    begin = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    counts = sizes - window + 1
    run = np.repeat(np.arange(len(texts)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    group = mixed(anchors[run] + (starts[run] - inner).astype(np.uint64))
    return Hashes(b"".join(texts)), run, inner, begin[run] + inner, group


def _digit(hashes: Hashes, at: np.ndarray, depth: int, window: int, digit: int) -> np.ndarray:
    low = at + min(depth * digit, window - digit)
    return hashes.of(low, low + digit)


def repeated_windows(texts: list[bytes], starts: np.ndarray, anchors: np.ndarray, window: int, digit: int = DIGIT) -> list[np.ndarray]:
    """For runs given as their bytes, anchor position and anchor hash: which of their windows
    another run has too.

    Windows start out grouped by anchor and its distance. Each pass splits the groups by the
    next digit, and windows left alone drop out."""
    hashes, run, _, at, group = _windows(texts, starts, anchors, window)
    left = np.arange(len(at))
    for depth in range(-1, math.ceil(window / digit)):
        if depth >= 0:
            group = mixed(group + _digit(hashes, at[left], depth, window, digit))
        order = np.argsort(group, kind="stable")
        same = group[order][1:] == group[order][:-1]
        twin = np.zeros(len(left), bool)
        twin[order[1:]] |= same
        twin[order[:-1]] |= same
        left, group = left[twin], group[twin]
    found = np.zeros(len(at), bool)
    found[left] = True
    return np.split(found, np.searchsorted(run, np.arange(1, len(texts))))


def spread_repeated_windows(runs: DataFrame, window: int, digit: int = DIGIT) -> DataFrame:
    """The same for any number of runs with one anchor: place, begin ``b`` and end ``e`` of the
    repeated windows of ``single`` runs.

    Each window is a row, and each pass counts the rows by the digits so far."""
    digits = math.ceil(window / digit)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in range(0, len(batch), RUNS_PER_STEP):
                part = batch.slice(step, RUNS_PER_STEP)
                file, row, first, start, anchor, single = (part.column(c).to_numpy(zero_copy_only=False) for c in (
                    "file", "row", "first", "start", "anchor", "single"))
                hashes, run, inner, at, group = _windows(part.column("bytes").to_pylist(), start, anchor.view(np.uint64), window)
                further = [_digit(hashes, at, depth, window, digit).view(np.int64) for depth in range(digits)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file[run]), pa.array(row[run]), pa.array((first[run] + inner).astype(np.int32)), pa.array(single[run]),
                     pa.array(group.view(np.int64)), *map(pa.array, further)],
                    names=["file", "row", "b", "single", "group", *(f"digit{d}" for d in range(digits))])

    left = runs.mapInArrow(cut, "file long, row long, b int, single boolean, group long, "
                           + ", ".join(f"digit{d} long" for d in range(digits)))
    for depth in range(digits):
        left = left.withColumn("group", F.xxhash64("group", f"digit{depth}")).drop(f"digit{depth}")
        shared = saved(left.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group"), "shared-digits")
        left = saved(left.join(shared, "group", "left_semi"), "windows-left")
    return left.where("single").select(*PLACE, "b", (F.col("b") + window).alias("e"))


def spans(first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte ranges covered by ranges of windows."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate(last[order] + window)
    new = np.concatenate(([True], begin[1:] > end[:-1]))
    return begin[new], end[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(end) - 1]))]


def unique_text(text: bytes, begin: np.ndarray, end: np.ndarray) -> bytes:
    """``text`` without the given ranges."""
    return b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))


def _ranges(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0]))))
    return edges[::2], edges[1::2] - 1


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """The repeated byte ranges of every document: ``doc_id``, ``text`` (bytes), place, and the
    lists ``begin`` and ``end``.

    A byte is repeated if a string of ``window`` bytes around it also starts anywhere else, in
    the same document or another. A null text counts as empty; every row is a document of its
    own. An empty table gives an empty result."""
    docs = locatable(docs)
    runs = shared_runs(saved(window_runs(docs, window, anchor), "window-runs"))
    per_text = runs.groupBy(*PLACE).agg(F.collect_list(F.struct("first", "last", "start", "anchor", "equal", "shown")).alias("runs"))
    texts = located(docs, doc_id="doc_id", text=F.coalesce(docs["text"].cast("binary"), F.lit(b"")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Covered ranges of the equal runs, and the bytes of the runs to be sorted."""
        for batch in batches:
            begins, ends, shown = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                chosen = []
                if runs.is_valid:
                    first, last, start, key, equal, show = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(6))
                    begin, end = spans(first[equal], last[equal], window)
                    body = text.as_py() if show.any() else b""
                    chosen = [{"first": int(first[i]), "start": int(start[i] - first[i]), "anchor": int(key[i]),
                               "single": not equal[i], "bytes": body[first[i]:last[i] + window]} for i in np.flatnonzero(show)]
                else:
                    begin = end = np.zeros(0, np.int64)
                begins.append(begin)
                ends.append(end)
                shown.append(chosen)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), batch.column("file"), batch.column("row"),
                 _list_column(begins, pa.int32()), _list_column(ends, pa.int32()), pa.array(shown, _SHOWN)],
                names=["doc_id", "text", "file", "row", "begin", "end", "shown"])

    settled = saved(texts.join(per_text.hint("merge"), PLACE, "left").select("doc_id", "text", *PLACE, "runs").mapInArrow(
        settle, "doc_id long, text binary, file long, row long, begin array<int>, end array<int>, "
                "shown array<struct<first: int, start: int, anchor: long, single: boolean, bytes: binary>>"), "settled-texts")

    def sort(group: pa.Table) -> pa.Table:
        column = {c: group.column(c).to_numpy() for c in ("file", "row", "first", "start", "anchor", "single")}
        found = repeated_windows(group.column("bytes").to_pylist(), column["start"], column["anchor"].view(np.uint64), window)
        rows = []
        for i in np.flatnonzero(column["single"]):
            first, last = _ranges(found[i])
            rows += [(column["file"][i], column["row"][i], column["first"][i] + a, column["first"][i] + b + window)
                     for a, b in zip(first, last)]
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(
            [("file", pa.int64()), ("row", pa.int64()), ("b", pa.int32()), ("e", pa.int32())])})

    shown = settled.select(*PLACE, F.inline("shown"))
    sizes = saved(shown.groupBy("anchor").agg(F.count("*").alias("n")), "anchor-sizes")
    crowded = sizes.where(F.col("n") > RUNS_PER_TASK).select("anchor")
    tasks = 1 + sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // RUNS_PER_TASK
    some_crowded = not crowded.isEmpty()
    few = shown.join(crowded, "anchor", "left_anti").select(shown.columns) if some_crowded else shown
    sorted_out = (few.groupBy(F.pmod("anchor", F.lit(tasks)).alias("task"))
                  .applyInArrow(sort, "file long, row long, b int, e int"))
    if some_crowded:
        many = shown.join(crowded, "anchor", "left_semi")
        sorted_out = sorted_out.unionByName(spread_repeated_windows(many, window))
    more = sorted_out.groupBy(*PLACE).agg(F.collect_list("b").alias("b"), F.collect_list("e").alias("e"))
    nothing = F.array().cast("array<int>")
    return settled.drop("shown").join(more.hint("merge"), PLACE, "left").select(
        "doc_id", "text", *PLACE, F.concat("begin", F.coalesce("b", nothing)).alias("begin"),
        F.concat("end", F.coalesce("e", nothing)).alias("end"))


_SHOWN = pa.list_(pa.struct([("first", pa.int32()), ("start", pa.int32()), ("anchor", pa.int64()), ("single", pa.bool_()),
                             ("bytes", pa.binary())]))


def without_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Every document with its repeated passages cut out: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and the bytes that are ``kept``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begin, end in zip(*(batch.column(c) for c in ("text", "begin", "end"))):
                text = text.as_py()
                begin, end = spans(begin.values.to_numpy(), end.values.to_numpy(), 0)
                kept = unique_text(text, begin, end)
                rows.append((len(text), len(text) - len(kept), len(begin), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return repeated_spans(docs, window, anchor).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated text, and the digest of the rest."""
    return without_repeats(read_table(spark, folder, "documents")).drop("kept")
