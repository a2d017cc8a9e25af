"""Near-duplicates by SimHash, searched with a vantage-point tree.

Fingerprints are points in Hamming space. A tree node holds a vantage point and a
radius: fingerprints nearer than the radius belong to one branch, the others to the
second. By the triangle inequality, a fingerprint whose distance to the vantage point
differs from the radius by more than the search distance can have neighbours in its own
branch only; the others are also sent across as visitors. Each leaf is a shard, in which
all its own fingerprints are searched for near ones among each other and the visitors. So
every pair within the search distance meets in a shard and is found there. In a shard only
fingerprints that agree in some group of bits are compared, unless most of them do.

The tree is fitted on a sample of the fingerprints; every fingerprint is then searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from keyflow.llm.components import connected_components
from keyflow.llm.rows import PLACE, locatable, located, read_table, saved, with_documents
from keyflow.llm.windows import mixed

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SHARD_SIZE = 4096
TREE_SAMPLE = 65_536
# Fingerprints of a block, on average: a task compares at most two blocks.
BLOCK_SIZE = 32_768
# Comparing a pair that was looked up costs about as much as so many pairs compared in a row.
PAIR_COST = 16

# Bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, unsigned.

    A-Z are lower-cased, words lie between ASCII white space. Every run of ``shingle_words``
    words counts as often as it occurs; a shorter text is one run. A bit is set when more
    than half the runs have it in their XXH64 hash. A text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = [joined[a:b] for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), "<u8", len(runs))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(runs), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, place and ``print`` (the SimHash as a signed number) of every row."""
    @arrow_udf(LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return located(locatable(docs), doc_id="doc_id", text="text").select(
        "doc_id", *PLACE, hashed(F.col("text").cast("binary")).alias("print"))


class Node(NamedTuple):
    point: np.uint64
    radius: int
    near: Node | int      # a number is a shard
    far: Node | int


def fit_tree(sample: np.ndarray, depth: int, shard: int = 1) -> Node | int:
    """Vantage-point tree of ``depth`` levels whose branches split the sample in halves."""
    if depth == 0 or len(sample) < 2:
        return shard
    point = sample[0]
    distance = np.bitwise_count(sample ^ point).astype(int)
    radius = max(1, int(np.median(distance)))
    return Node(point, radius, fit_tree(sample[distance < radius], depth - 1, 2 * shard),
                fit_tree(sample[distance >= radius], depth - 1, 2 * shard + 1))


def shards(tree: Node | int, own: np.ndarray, visitors: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard, its own fingerprints and its visitors. Of two branches only the near one sends
    visitors across: a pair needs to meet once."""
    if not len(own) and not len(visitors):
        return
    if not isinstance(tree, Node):
        yield tree, own, visitors
        return
    d_own = np.bitwise_count(own ^ tree.point).astype(int)
    d_visitors = np.bitwise_count(visitors ^ tree.point).astype(int)
    near = d_own < tree.radius
    yield from shards(tree.near, own[near], visitors[d_visitors - bits < tree.radius], bits)
    crossing = own[near & (d_own + bits >= tree.radius)]
    yield from shards(tree.far, own[~near], np.concatenate((visitors[d_visitors + bits >= tree.radius], crossing)), bits)


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(above := parent[parent], parent):
        parent = above
    return parent


def _alike(own: np.ndarray, others: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which fingerprints agree in a group of bits, for each of ``bits + 1`` groups: an order of
    ``others``, and for each own one where those like it begin there and how many they are.
    Fingerprints that differ in at most ``bits`` bits agree in one group at least."""
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    found = []
    for low, high in zip(edges, edges[1:]):
        mask = np.uint64((1 << high) - (1 << low))
        order = np.argsort(others & mask)
        values = others[order] & mask
        start = np.searchsorted(values, own & mask)
        found.append((order, start, np.searchsorted(values, own & mask, side="right") - start))
    return found


def near_pairs(own: np.ndarray, others: np.ndarray, bits: int, within: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``own`` and ``others`` of all pairs within ``bits`` bits, in batches; a pair can
    come twice. With ``within``, ``others`` begins with the own ones, and a pair of two own ones
    needs to come in one direction only."""
    alike = _alike(own, others, bits)
    if PAIR_COST * sum(int(count.sum()) for _, _, count in alike) > len(own) * len(others):
        step = max(1, (1 << 20) // max(1, len(others)))
        for first in range(0, len(own), step):
            skipped = first if within else 0
            a, b = np.nonzero(np.bitwise_count(own[first:first + step, None] ^ others[None, skipped:]) <= bits)
            yield a + first, b + skipped
        return
    for order, start, count in alike:
        ends = np.cumsum(count)
        cuts = np.searchsorted(ends, np.arange(1 << 17, count.sum(), 1 << 17))
        for some in np.split(np.arange(len(own)), cuts):
            a = np.repeat(some, count[some])
            b = order[np.arange(len(a)) + np.repeat(start[some] - (np.cumsum(count[some]) - count[some]), count[some])]
            near = np.bitwise_count(own[a] ^ others[b]) <= bits
            yield a[near], b[near]


def shard_links(own: np.ndarray, others: np.ndarray, bits: int, within: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints which are connected by steps of at most ``bits`` bits
    from ``own`` ones to ``others`` and, if ``within``, to each other: one for each fingerprint
    that is connected to another, not one per pair."""
    points = np.concatenate((own, others))
    parent = np.arange(len(points))
    first = 0 if within else len(own)
    for a, b in near_pairs(own, points[first:], bits, within):
        b = b + first
        while len(a):
            one, two = parent[a], parent[b]
            apart = one != two
            a, b, one, two = a[apart], b[apart], one[apart], two[apart]
            np.minimum.at(parent, np.maximum(one, two), np.minimum(one, two))
            parent = _roots(parent)
    joined = parent != np.arange(len(points))
    return points[joined], points[parent[joined]]


def _in_blocks(points: np.ndarray, blocks: int) -> list[np.ndarray]:
    """Fingerprints dealt out by their value, so that every task deals them alike."""
    block = mixed(points) % np.uint64(blocks)
    return [points[block == i] for i in range(blocks)]


def block_pairs(own: np.ndarray, visitors: np.ndarray, blocks: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a shard's fingerprints into ``blocks``. Yields the numbers of each two blocks with the
    own fingerprints of one and what they are compared with from the other. Own ones of two
    blocks need to meet once."""
    owns, visits = _in_blocks(own, blocks), _in_blocks(visitors, blocks)
    for i, j in product(range(blocks), repeat=2):
        others = np.concatenate((owns[j], visits[j])) if i < j else visits[j]
        if len(owns[i]) or len(others):
            yield i, j, owns[i], others


def _packed(names: list[str], rows: list[tuple[tuple[int, ...], np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A batch with the named numbers of each row, its own fingerprints and the others."""
    numbers = [pa.array([row[0][k] for row in rows], pa.int64()) for k in range(len(names))]
    sets = [pa.array([row[k].tobytes() for row in rows], pa.binary()) for k in (1, 2)]
    return pa.RecordBatch.from_arrays([*numbers, *sets], names=[*names, "own", "others"])


def near_links(prints: DataFrame, bits: int = MAX_BITS, shard_size: int = SHARD_SIZE, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that connect exactly
    those which steps of at most ``bits`` differing bits connect."""
    count = prints.count()
    depth = min(max(0, math.ceil(math.log2(max(1, count) / shard_size))), int(math.log2(TREE_SAMPLE)) - 4)
    sample = prints.orderBy(F.xxhash64("print")).limit(min(TREE_SAMPLE, 64 << depth)).toPandas()["print"]
    tree = fit_tree(sample.to_numpy(np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            yield _packed(["shard"], [((shard,), *sets) for shard, *sets in shards(tree, own, own[:0], bits)])

    dealt = saved(prints.select("print").mapInArrow(deal, "shard long, own binary, others binary"), "shards")
    sizes = dealt.groupBy("shard").agg(F.sum(F.octet_length("own") + F.octet_length("others")).alias("bytes"))
    # one number for each of at most 4096 shards
    blocks = {shard: -(-size // (8 * block_size)) for shard, size in sizes.where(F.col("bytes") > 8 * block_size).collect()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own, others in zip(*(batch.column(c).to_pylist() for c in ("shard", "own", "others"))):
                pairs = block_pairs(*(np.frombuffer(x, np.uint64) for x in (own, others)), blocks.get(shard, 1))
                yield _packed(["shard", "i", "j"], [((shard, i, j), *sets) for i, j, *sets in pairs])

    def link(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        own, others = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint64) for c in ("own", "others"))
        a, b = shard_links(own, others, bits, within=key[1].as_py() == key[2].as_py())
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (dealt.mapInArrow(cut, "shard long, i long, j long, own binary, others binary")
            .groupBy("shard", "i", "j").applyInArrow(link, "a long, b long"))


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates of every document: ``doc_id``, ``print``, ``first`` (the row
    with the smallest id in the group; a null id comes last) and the row's place.

    Texts without words, null ones included, share fingerprint 0 and are one group. Equal
    fingerprints, however many, are searched once. An empty table gives an empty result."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *PLACE)).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, bits))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("print", "root"), "print").join(groups, "root").select("doc_id", "print", "first", *PLACE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates for every document."""
    groups = near_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    docs = locatable(docs)
    first = (F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))
    kept = near_groups(docs, **options).where(first).select(*PLACE)
    return with_documents(docs).join(kept.hint("merge"), PLACE, "left_semi").select("doc.*")
