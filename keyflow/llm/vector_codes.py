"""Compression of vectors into short codes, one entry number for each part of a vector.

Vectors are cut into equal parts, and each part position has a codebook fitted by k-means:
every part goes to its nearest entry, and entries move to the mean of their parts.

Most parts keep their entry from round to round, which bounds show without comparing them
with all entries. When a part is compared with all of them, the distance to the second
nearest one is kept with the number of the round. Later, no other entry can be nearer than
that distance less the way that entries have moved since that round. As all earlier
codebooks are kept, this is the straight way between then and now (the norm of the summed
moves), which is shorter than the sum of the single moves. Only parts whose own entry isn't
nearer than this bound are compared with all entries again.

Vectors are held as whole numbers, so that equal distances are recognised and sums don't
depend on their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import Successive, read_table, saved

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK_BYTES = 4 << 20
MOST_LABELS_SENT = 100_000
# Keeps rounded square roots on the safe side.
SLACK = 1e-6


def whole_numbers(components: np.ndarray, parts: int) -> np.ndarray:
    """Scaled and floored components, by vector and part. Exact as doubles."""
    return np.floor(components.astype(np.float64) * SCALE).reshape(len(components), parts, -1)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(1)


class Assignment:
    """Entries of the parts of some vectors, with a bound for each part: how far the second
    nearest entry was in round ``stamp``."""

    def __init__(self, count: int, parts: int):
        self.code = np.zeros((count, parts), np.uint8)
        self.bound = np.full((count, parts), -1.0, np.float32)
        self.stamp = np.zeros((count, parts), np.uint8)

    def update(self, vectors: np.ndarray, history: np.ndarray) -> int:
        """Assigns all parts to the last codebooks of ``history`` (by round, part and entry).
        Returns how many had to be compared with all entries."""
        now, compared = len(history) - 1, 0
        for part in range(vectors.shape[1]):
            points, entries = vectors[:, part], history[now, part]
            code, bound, stamp = self.code[:, part], self.bound[:, part], self.stamp[:, part]
            own = np.sqrt(((points - entries[code]) ** 2).sum(1))
            moves = np.sqrt(((entries - history[:, part]) ** 2).sum(2))  # by round and entry
            others = np.where(np.eye(len(entries), dtype=bool), 0.0, moves[:, None, :]).max(2)
            open_ = np.flatnonzero(bound - others[stamp, code] <= own * (1 + SLACK) + SLACK)
            distances = squared_distances(points[open_], entries)
            nearest = distances.argmin(1)  # the first of equals
            distances[np.arange(len(open_)), nearest] = np.inf
            code[open_], stamp[open_] = nearest, now
            bound[open_] = np.sqrt(distances.min(1)) * (1 - SLACK)
            compared += len(open_)
        return compared

    def sums(self, vectors: np.ndarray, entries: int) -> np.ndarray:
        """Sum of the parts of each entry, with their number behind it, by part and entry."""
        ones = np.ones((len(vectors), 1))
        return np.stack([(self.code[:, part] == np.arange(entries)[:, None]).astype(np.float64)
                         @ np.concatenate((vectors[:, part], ones), axis=1) for part in range(vectors.shape[1])])


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(kept: DataFrame, parts: int, first: np.ndarray) -> DataFrame:
    """The vectors in blocks of a few megabytes, assigned to the ``first`` codebooks."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, BLOCK_BYTES // (4 * first.shape[1] * first.shape[3]))
            for start in range(0, len(batch), step):
                rows = batch.slice(start, step)
                flat = rows.column("embedding").flatten().to_numpy().astype(np.float32).reshape(len(rows), -1)
                assignment = Assignment(len(rows), parts)
                yield _block([_one_list(rows.column(c)) for c in ("vec_id", "label")], flat, assignment, first)

    return kept.mapInArrow(gather, _block_schema(kept))


def _block_schema(kept: DataFrame) -> str:
    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    return (f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, "
            "vectors binary, code binary, bound binary, stamp binary, sums binary")


def _block(names: list[pa.Array], flat: np.ndarray, assignment: Assignment, history: np.ndarray) -> pa.RecordBatch:
    vectors = whole_numbers(flat, history.shape[1])
    assignment.update(vectors, history)
    parts = [flat, assignment.code, assignment.bound, assignment.stamp, assignment.sums(vectors, history.shape[2])]
    return pa.RecordBatch.from_arrays([*names, *[pa.array([a.tobytes()]) for a in parts]],
                                      names=["vec_id", "label", "vectors", "code", "bound", "stamp", "sums"])


def _opened(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[list[pa.Array], np.ndarray, Assignment]]:
    """Names (ids and labels), vectors and assignment of each block."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            flat, code, bound, stamp = (np.frombuffer(row.column(c)[0].as_py(), kind) for c, kind in (
                ("vectors", np.float32), ("code", np.uint8), ("bound", np.float32), ("stamp", np.uint8)))
            assignment = Assignment(0, parts)
            assignment.code, assignment.bound, assignment.stamp = (a.reshape(-1, parts).copy() for a in (code, bound, stamp))
            yield [row.column("vec_id"), row.column("label")], flat.reshape(len(assignment.code), -1), assignment


def moved_entries(blocks: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of every entry's parts, rounded down; entries without parts stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(s.as_py()) for batch in batches for s in batch.column(0)), np.zeros(1))
        if len(total) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "total"])

    sums = np.zeros((*before.shape[:2], before.shape[2] + 1))
    for at, total in blocks.select("sums").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total")).collect():
        sums.flat[at] = total  # as many rows as the codebooks have components
    count = sums[..., -1:]
    return np.where(count > 0, np.floor(sums[..., :-1] / np.maximum(count, 1)), before)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of vectors that are there and finite throughout."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is not less
    return vectors.select("vec_id", "label", "embedding").where(finite)


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (by part, entry and component).

    The codes have ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the
    squared distance to the decoded vector. Codebooks start as the vectors with the least ids
    (null last, equal ids by their components), so fewer vectors make smaller ones. Null
    vectors and those with null or infinite components or NaN have no code. Repeated rows are
    coded alike. All vectors must have one length that ``parts`` divides. Without vectors, the
    codes and codebooks are empty."""
    spark, kept = vectors.sparkSession, usable_vectors(vectors)
    seeds = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not seeds:
        empty = kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return empty, np.zeros((parts, 0, 0))
    first = whole_numbers(np.array([s["embedding"] for s in seeds], np.float32), parts).transpose(1, 0, 2)
    history = first[None]
    tables = Successive(spark, "vector-blocks")
    blocks = tables.next(_blocks(kept, parts, history))

    for _ in range(rounds - 1):
        history = np.concatenate((history, moved_entries(blocks, history[-1])[None]))

        def advance(batches: Iterator[pa.RecordBatch], known: np.ndarray = history) -> Iterator[pa.RecordBatch]:
            for names, flat, assignment in _opened(batches, parts):
                yield _block(names, flat, assignment, known)

        blocks = tables.next(blocks.mapInArrow(advance, _block_schema(kept)))
    history = np.concatenate((history, moved_entries(blocks, history[-1])[None]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, flat, assignment in _opened(batches, parts):
            numbers = whole_numbers(flat, parts)
            assignment.update(numbers, history)
            error = ((numbers - history[-1][np.arange(parts), assignment.code]) ** 2).sum((1, 2))
            yield pa.RecordBatch.from_arrays(
                [*[n.flatten() for n in names], pa.array([c.tobytes() for c in assignment.code]), pa.array(error.astype(np.int64))],
                names=["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "embedding")
    return saved(blocks.mapInArrow(finish, f"{kinds}, code binary, error long"), "vector-codes"), history[-1]


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return codebooks[np.arange(len(code)), np.frombuffer(code, np.uint8)].ravel() / SCALE


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, and the error summed up over its label."""
    codes, codebooks = compressed(read_table(spark, folder, "embeddings"))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if errors.count() <= MOST_LABELS_SENT:
        errors = F.broadcast(errors)
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
