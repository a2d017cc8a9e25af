"""Outputs that change in whole batches, and the jobs that depend on it. All payloads are made
up for the tests."""

import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators.index import create_index, current_documents, upsert_batches, upsert_documents
from keyflow.operators.outputs import GRACE, MERGED_PARTS, Publisher, published
from keyflow.plans.ledger import bank_balance_outputs
from keyflow.plans.messages import count_new_messages
from keyflow.plans.posts import index_posts
from keyflow.streaming import jobs
from records import at, log

WORDS = "word string, count long, deleted boolean"


def contents(spark, folder, name="words"):
    return sorted(map(tuple, published(spark, folder).read(name).collect()))


def test_tables_match_a_dictionary_over_many_batches(spark, tmp_path):
    rnd, folder, model = random.Random(2), str(tmp_path / "out"), {}
    publisher = Publisher(spark, folder)
    early = None
    for batch in range(70):
        rows = [(word, rnd.randrange(100), rnd.random() < 0.3) for word in rnd.sample("abcdefgh", rnd.randrange(4))]
        assert publisher.publish(batch, tables={"words": (spark.createDataFrame(rows, WORDS).coalesce(1), ["word"])})
        for word, count, deleted in rows:
            model.pop(word, None) if deleted else model.update({word: count})
        if batch == 60:
            early, then = published(spark, folder).read("words"), sorted(model.items())
        if batch % 13 == 0 or batch == 69:
            assert contents(spark, folder) == sorted(model.items())
    assert sorted(map(tuple, early.collect())) == then  # a reader keeps what it has opened
    # 64 batches are one part by now; others stay for a while for their readers
    assert [n for _, n in published(spark, folder).outputs["words"]["parts"]] == [64] + [1] * 6
    assert len(glob.glob(f"{folder}/words/*")) < GRACE + 2 * MERGED_PARTS
    assert len(glob.glob(f"{folder}/_commits/[0-9]*")) <= GRACE + 1


def test_redelivered_batch_changes_nothing(spark, tmp_path):
    folder, publisher = str(tmp_path), Publisher(spark, str(tmp_path))
    assert published(spark, folder) is None
    table = {"words": (spark.createDataFrame([("a", 1, False)], WORDS), ["word"])}
    lines = {"lines": spark.range(2)}
    assert publisher.publish(0, lines, table) and publisher.publish(1, lines)
    assert not Publisher(spark, folder).publish(1, {"lines": spark.range(5)}, table)
    assert contents(spark, folder) == [("a", 1)] and contents(spark, folder, "lines") == [(0,), (0,), (1,), (1,)]
    with pytest.raises(ValueError):
        Publisher(spark, folder, "another job").publish(2, lines)


def ledger_rows(start, end):
    return [(None, json.dumps({"creditor": "ab"[n % 2], "amount": n, "isoTime": f"t{n}"}), 0, n, n) for n in range(start, end)]


def test_crash_between_two_outputs_shows_neither(spark, tmp_path, monkeypatch):
    landing, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))

    def run():
        jobs.start_bank_balance(jobs.read_log_stream(spark, landing), out, state, available_now=True).awaitTermination()

    log(spark, ledger_rows(0, 4)).write.parquet(landing)
    run()
    before = sorted(map(tuple, bank_balance_outputs(spark, out).collect()))
    assert before == [("a", 2, "t2"), ("b", 4, "t3")]

    write = Publisher._write

    def fail_at_second(self, rows, name, part):
        if name == "last_times":
            raise OSError("made-up failure")
        write(self, rows, name, part)

    log(spark, ledger_rows(4, 6)).write.mode("append").parquet(landing)
    monkeypatch.setattr(Publisher, "_write", fail_at_second)
    with pytest.raises(Exception, match="made-up failure"):
        run()
    assert os.path.exists(f"{out}/balances/1")
    assert sorted(map(tuple, bank_balance_outputs(spark, out).collect())) == before
    monkeypatch.undo()
    run()
    assert sorted(map(tuple, bank_balance_outputs(spark, out).collect())) == [("a", 6, "t4"), ("b", 9, "t5")]


def test_index_upsert_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "index")
    existing = spark.createDataFrame([("t_0_1", "old", at(0)), ("t_0_2", "keep", at(0))],
                                     "doc_id string, source string, indexed_at timestamp")
    create_index(existing, path)
    index = Publisher(spark, path)
    batch = spark.createDataFrame([("t_0_1", "new"), ("t_0_7", "same"), ("t_0_8", "same"), ("t_0_7", "same")],
                                  "doc_id string, source string")
    upsert_documents(index, batch, 1)
    first = {r.doc_id: (r.source, r.indexed_at) for r in current_documents(spark, path).collect()}
    for version in (1, 2):
        upsert_documents(index, batch, version)
        assert first == {r.doc_id: (r.source, r.indexed_at) for r in current_documents(spark, path).collect()}
    assert {k: v[0] for k, v in first.items()} == {"t_0_1": "new", "t_0_2": "keep", "t_0_7": "same", "t_0_8": "same"}
    assert first["t_0_1"][1] == at(0)
    assert published(spark, path).updates("documents").where("_batch = 2").count() == 0


def test_many_upserts_leave_few_files(spark, tmp_path):
    path = str(tmp_path / "index")
    create_index(spark.createDataFrame([], "doc_id string, source string, indexed_at timestamp"), path)
    index = Publisher(spark, path)
    for version in range(1, 64):
        upsert_documents(index, spark.createDataFrame([(f"t_0_{version}", "x"), (f"t_0_{version // 2}", "y")], "doc_id string, source string").coalesce(1), version)
    documents = current_documents(spark, path)
    assert {r.doc_id: r.source for r in documents.collect()} == {f"t_0_{n}": "y" if n < 32 else "x" for n in range(64)}
    assert len(documents.inputFiles()) <= 8


def test_indexing_continues_from_saved_positions(spark, tmp_path):
    def post(text, followers):
        return json.dumps({"text": text, "user": {"followers_count": followers}})

    feed = [(None, post("Soccer tonight", 20000), 0, 5, 1), (None, post("soccer", 10000), 0, 6, 2),
            (None, post("nothing", 20000), 0, 7, 3), (None, post("#USA!", 10001), 1, 99, 4)]
    index = str(tmp_path / "index")
    create_index(spark.createDataFrame([("t_0_5", "old", at(0))], "doc_id string, source string, indexed_at timestamp"), index)
    index_posts(log(spark, feed), index)
    want = {"t_0_5": feed[0][1], "t_1_99": feed[3][1]}
    assert {r.doc_id: r.source for r in current_documents(spark, index).collect()} == want

    # a second run reads only what has landed since, also in a new partition
    later = [(None, post("bitcoin", 50000), 0, 8, 5), (None, post("politics", 50000), 2, 0, 6)]
    changed = [(None, post("soccer again", 20000), 0, 5, 1)]
    for _ in range(2):
        index_posts(log(spark, changed + feed[1:] + later), index)
        seen = published(spark, index)
        assert seen.batch == 2 and sorted(seen.notes["positions"]) == [["t", 0, 9], ["t", 1, 100], ["t", 2, 1]]
    want |= {"t_0_8": later[0][1], "t_2_0": later[1][1]}
    assert {r.doc_id: r.source for r in current_documents(spark, index).collect()} == want


def test_message_count_continues_from_the_last_run(spark, tmp_path):
    folder, table = str(tmp_path / "count"), str(tmp_path / "log")

    def run(rows):
        log(spark, rows).write.mode("append").parquet(table)
        return count_new_messages(spark.read.parquet(table), folder).first()["message_count"]

    first = [(None, "v", 0, 3, 3), (None, None, 0, 4, 4), (None, "", 1, 0, 5), (None, "v", 0, 3, 3)]
    assert run([]) == 0
    assert run(first) == 2
    batch = published(spark, folder).batch
    assert run([]) == 2 and published(spark, folder).batch == batch
    assert run([first[0], (None, None, 1, 1, 6), (None, "v", 2, 9, 1), (None, "v", 0, 5, 7)]) == 4
    assert published(spark, folder).notes["last_read"] and run([]) == 4
    # another log in the same place is counted on its own
    other = log(spark, [(None, "v", 0, 5, 70)])
    assert count_new_messages(other, folder).first()["message_count"] == 1


def test_unread_records_are_found_by_the_scan(spark, tmp_path):
    from keyflow.sources.logs import unread_records
    log(spark, [(None, "v", n % 3, n, n) for n in range(30)]).write.parquet(str(tmp_path / "log"))
    unread = unread_records(spark.read.parquet(str(tmp_path / "log")), [["t", 0, 20], ["t", 1, 99]])
    assert sorted(r.offset for r in unread.collect()) == [n for n in range(30) if n % 3 == 2 or (n % 3 == 0 and n >= 20)]
    plan = unread.select(F.col("offset"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,20)" in plan.split("PushedFilters")[1]


def test_small_upserts_written_together(spark, tmp_path, monkeypatch):
    index, old = Publisher(spark, str(tmp_path)), [("a", "1"), ("b", "1")]
    create_index(spark.createDataFrame(old, "doc_id string, source string").withColumn("indexed_at", F.timestamp_seconds(F.lit(0))), index.folder)
    batches = [[("a", "1"), ("c", "1")], [("a", "2")], [("c", "1"), ("b", "2")], [("a", "1")]]
    publish, wanted = Publisher.publish, [dict(old)]
    for batch in batches:
        wanted.append(wanted[-1] | dict(batch))

    def current():
        return {r.doc_id: r.source for r in current_documents(spark, index.folder).collect()}

    def fail_at_third(self, version, *args, **options):
        if version == 3:
            raise OSError("made-up failure")
        result = publish(self, version, *args, **options)
        assert current() == wanted[version]
        return result

    def run(first):
        rows = [(i, s, n) for n, batch in enumerate(batches[first - 1:]) for i, s in batch]
        upsert_batches(index, spark.createDataFrame(rows, "doc_id string, source string, _batch long"), first, [{}] * (5 - first))

    with monkeypatch.context() as patched:
        patched.setattr(Publisher, "publish", fail_at_third)
        with pytest.raises(OSError):
            run(1)
    assert current() == wanted[2]
    run(3)
    assert current() == wanted[4]
    assert current_documents(spark, index.folder).where("doc_id = 'a'").first().indexed_at.year == 1970
