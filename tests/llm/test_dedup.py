"""De-duplication operators against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from comparing import data_dir, diff, duck_rows, spark_rows
from llm.conftest import POEM, TEXTS
from keyflow.llm import exact_dedup, line_dedup, mixing, repeated_text, simhash
from keyflow.llm.rows import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copies_and_lines_match_sql(spark, scale):
    for query, sql in ((exact_dedup.document_copies, exact_dedup.DOCUMENT_COPIES_SQL),
                       (line_dedup.line_report, line_dedup.LINE_REPORT_SQL)):
        assert diff(spark_rows(query(spark, data_dir(scale))), duck_rows(data_dir(scale), sql)) == ""


def test_one_copy_stays_also_when_digests_clash(spark, folder):
    bodies = {re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in TEXTS}
    docs = read_table(spark, folder, "documents")
    assert exact_dedup.without_copies(docs).count() == len(bodies)
    groups = exact_dedup.copy_groups(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1)).collect()
    assert len(groups) == len(TEXTS) and len({r["best"] for r in groups}) == len(bodies)


def test_lines_of_a_document_without_id_go_last(spark, folder):
    rows = {r["doc_id"]: r["n_dropped"] for r in line_dedup.line_report(spark, folder).collect()}
    assert rows[None] == 1 and rows[10] == 0 and rows[11] == 1


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_later_deliveries_bring_new_documents_only(spark, table, tmp_path, digest):
    deliveries = [TEXTS[:9], [(i, f"{t} new") for i, t in TEXTS[7:]] + TEXTS]
    seen = set()
    for number, rows in enumerate(deliveries):
        path = str(tmp_path / f"delivery + {number}")
        read_table(spark, table(rows), "documents").write.parquet(path)
        docs = spark.read.parquet(path)
        options = {"digest": digest, "store": str(tmp_path / "store"), "delivery": number}
        bodies = {re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows}
        for _ in range(number + 1):  # running a delivery again changes nothing
            kept = [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in exact_dedup.without_copies(docs, **options).collect()]
            assert sorted(kept) == sorted(bodies - seen)
        seen |= bodies


def test_later_deliveries_lose_lines_seen_before(spark, table, tmp_path):
    deliveries = [[(n, f"line number {n % 5} of {d}\nshort\n LINE number {n * d % 7} of 0") for n in range(9)] for d in range(4)]
    seen, after = set(), None
    for number, rows in enumerate(deliveries):
        keep = str(tmp_path / str(number))
        docs = read_table(spark, table(rows), "documents")
        got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs, keep=keep, after=after).collect()}
        for doc_id, text in rows:
            keys = [(line.strip().lower(), line) for line in text.split("\n")]
            assert got[doc_id] == "\n".join(line for key, line in keys if len(key) < 10 or key not in seen)
            seen |= {key for key, _ in keys}
        after = keep
    assert spark.read.parquet(f"{after}/runs").count() <= 5
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_runs_are_merged_bucket_by_bucket(spark, tmp_path):
    with line_dedup.LineRuns(spark, str(tmp_path)) as runs:
        for part in range(2):
            runs.add(spark.range(part, 1000, 2).select(F.col("id").alias("h1"), F.col("id").alias("h2"), F.col("id").alias("doc")))
        runs.compact()
        merged = spark.table(runs.levels[1][0])
        assert merged.count() == 1000 and merged.agg(F.sum("doc")).first()[0] == 499_500
        assert len(merged.inputFiles()) <= runs.buckets  # one sorted file for each bucket


def brute_repeats(texts, window):
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()


def test_repeated_passages_match_brute_force(spark, table):
    random = np.random.default_rng(1)
    base = bytes(random.integers(97, 101, 3000).tolist()).decode()
    texts = [base, base[500:1300] + "X" + base[1301:2000], "y" * 900, "ab" * 500, base[100:499], base[100:500], None, "é" * 300]
    docs = read_table(spark, table(list(enumerate(texts))), "documents")
    got = {r["doc_id"]: tuple(r)[1:5] for r in repeated_text.without_repeats(docs).collect()}
    assert got == dict(enumerate(brute_repeats([(t or "").encode() for t in texts], 400)))


def test_passage_in_many_surroundings_is_not_sorted_in_one_call(spark, table, monkeypatch):
    random = np.random.default_rng(4)
    around = [bytes(random.integers(97, 123, 700).tolist()).decode() for _ in range(60)]
    passage = bytes(random.integers(97, 123, 450).tolist()).decode()
    texts = [a[:350] + passage[:450 - n % 3 * 80] + a[350:] for n, a in enumerate(around)] + [around[0][:350] + passage[:200] + around[1]]
    whole = repeated_text.repeated_windows

    def limited(texts, *rest):
        assert len(texts) <= 40
        return whole(texts, *rest)

    monkeypatch.setattr(repeated_text, "RUNS_PER_TASK", 20)
    monkeypatch.setattr(repeated_text, "repeated_windows", limited)
    docs = read_table(spark, table(list(enumerate(texts))), "documents")
    got = {r["doc_id"]: tuple(r)[1:5] for r in repeated_text.without_repeats(docs).collect()}
    assert got == dict(enumerate(brute_repeats([t.encode() for t in texts], 400)))


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_slow_version(spark, folder):
    rows = spark_rows(simhash.near_duplicates(spark, folder))[1]
    assert Counter((r[0], int(r[1], 16)) for r in rows) == Counter((i, slow_simhash(t)) for i, t in TEXTS)
    assert {r[0]: r[2] for r in rows}[6] == 4  # texts without words are one group


@pytest.mark.parametrize("block_size", [simhash.BLOCK_SIZE, 25])
def test_tree_search_links_what_brute_force_links(spark, monkeypatch, block_size):
    compare = simhash.shard_links

    def limited(own, others, *rest, **options):
        assert len(own) + len(others) <= 4 * block_size
        return compare(own, others, *rest, **options)

    monkeypatch.setattr(simhash, "shard_links", limited)
    random = np.random.default_rng(2)
    points = random.integers(0, 1 << 63, 400, dtype=np.uint64)
    for _ in range(3):  # chains of neighbours around every point
        points = np.unique(np.concatenate((points, points ^ (np.uint64(1) << random.integers(0, 64, len(points), dtype=np.uint64)))))
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "print long")
    links = simhash.near_links(frame, bits=4, shard_size=64, block_size=block_size).collect()

    def groups(pairs):
        parent = {int(p): int(p) for p in points.view(np.int64)}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        found = defaultdict(set)
        for p in parent:
            found[root(p)].add(p)
        return sorted(map(sorted, found.values()))
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    signed = points.view(np.int64)
    assert groups((r["a"], r["b"]) for r in links) == groups((int(signed[a]), int(signed[b])) for a, b in near if a < b)


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("bits", [0, 4, 12])
def test_near_pairs_are_those_of_brute_force(crowded, bits):
    random = np.random.default_rng(3)
    points = random.integers(0, 1 << (10 if crowded else 63), 600, dtype=np.uint64)
    points = np.unique(np.concatenate((points, points ^ (np.uint64(5) << random.integers(0, 60, 600, dtype=np.uint64)))))
    random.shuffle(points)
    own, visitors = points[:300], points[300:]
    for others, within in ((visitors, False), (points, True)):
        found = {pair for a, b in simhash.near_pairs(own, others, bits, within) for pair in zip(own[a].tolist(), others[b].tolist())}
        near = np.argwhere(np.bitwise_count(own[:, None] ^ others) <= bits)
        assert {frozenset(p) for p in found} == {frozenset((int(own[a]), int(others[b]))) for a, b in near}
    for empty in ((own[:0], visitors), (own, own[:0]), (own[:0], own[:0])):
        assert not sum(len(a) for a, _ in simhash.near_pairs(*empty, bits))


def test_few_fingerprints_of_a_shard_are_compared():
    points = np.random.default_rng(4).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    compared = sum(int(count.sum()) for _, _, count in simhash._alike(points, points, 4))
    assert compared < len(points) ** 2 / 500


def test_empty_tables(spark, empty):
    for query in (exact_dedup.document_copies, line_dedup.line_report, repeated_text.repeat_report, simhash.near_duplicates):
        assert query(spark, empty).count() == 0


@pytest.mark.parametrize("made", ["created", "union", "exploded"])
def test_tables_that_are_no_plain_files(spark, table, made):
    random = np.random.default_rng(6)
    one, two, three = (" ".join(map(str, random.integers(1000, 9999, 90))) for _ in range(3))
    rows = [(1, one, "en"), (2, one, "en"), (3, two, "en"), (4, three, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    if made == "union":
        stored = read_table(spark, table([r[:2] for r in rows]), "documents").select("doc_id", "text", F.lit("en").alias("source"))
        docs = stored.where("doc_id < 3").unionByName(stored.where("doc_id > 2"))
    if made == "exploded":
        values = [F.struct(F.lit(i).cast("long").alias("doc_id"), F.lit(t).alias("text"), F.lit(s).alias("source")) for i, t, s in rows]
        docs = read_table(spark, table([(0, "")]), "documents").select(F.explode(F.array(*values)).alias("made")).select("made.*")
    assert exact_dedup.without_copies(docs).count() == 3
    assert simhash.without_near_duplicates(docs).count() == 3
    assert mixing.mixed_documents(docs).count() == 6
    assert [r["doc_id"] for r in line_dedup.without_repeated_lines(docs).where("text = ''").collect()] == [2]
    assert repeated_text.without_repeats(docs).agg(F.sum("n_removed")).first()[0] == 2 * len(one)


def test_choices_among_equal_ids_are_the_same_in_every_run(spark):
    rows = [(n % 4 or None, " " * (n % 3) + "same text" + " " * (2 - n % 3)) for n in range(24)]
    rows += [(n % 4 or None, f"{POEM} {n} {n * n}") for n in range(60)] + [(-2**63, "least id"), (5, "least id")]
    table = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    for choose in (exact_dedup.without_copies, mixing.mixed_documents):
        one, two = (sorted(map(repr, choose(docs).collect())) for docs in (table, table.repartition(5)))
        assert one == two
    kept = exact_dedup.without_copies(table).where("text = 'least id'").collect()
    assert [r["doc_id"] for r in kept] == [-2**63]
