"""Following a log in small batches."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from keyflow.operators.outputs import Publisher, published
from keyflow.sources.following import end_positions, follow_log
from keyflow.sources.logs import read_log
from records import log


def test_follower_goes_on_after_its_last_batch(spark, tmp_path, monkeypatch):
    path, out = str(tmp_path / "log"), str(tmp_path / "out")

    def land(offsets, partition=0):
        log(spark, [("k", f"v{o}", partition, o, 1000 - o) for o in offsets]).write.mode("append").parquet(path)

    def run():
        follow_log(spark, path, out, [["t", 0, 5]], size=10, batches=2)
        return published(spark, out).read("records", with_batch=True).collect()

    land([*range(0, 48), 3, 7, 46])
    land(range(4), partition=1)  # has no position, so it is read from its first record
    publish, calls = Publisher.publish, []

    def fail_at_third(self, *args, **options):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("made-up failure")
        return publish(self, *args, **options)

    monkeypatch.setattr(Publisher, "publish", fail_at_third)
    with pytest.raises(OSError):
        run()
    assert published(spark, out).read("records").count() == 20
    run()
    land([*range(40, 60)])
    rows = run()
    assert Counter((r.partition, r.offset) for r in rows) == Counter([*((0, o) for o in range(5, 60)), *((1, o) for o in range(4))])
    assert max(Counter(r["_batch"] for r in rows).values()) == 10
    ordered = [r["_batch"] for r in sorted(rows, key=lambda r: r.offset) if r.partition == 0]
    assert ordered == sorted(ordered)


def test_only_new_records(spark, tmp_path):
    path, out = str(tmp_path / "log"), str(tmp_path / "out")
    log(spark, [(None, "old", 0, 9, 1)]).write.parquet(path)
    start = end_positions(read_log(spark, path))
    log(spark, [(None, "new", 0, 10, 0), (None, "new", 1, 0, 0)]).write.mode("append").parquet(path)
    follow_log(spark, path, out, start)
    assert [r.value for r in published(spark, out).read("records").collect()] == ["new", "new"]


def test_many_batches_are_written_together(spark, tmp_path, monkeypatch):
    path, out = str(tmp_path / "log"), str(tmp_path / "out")
    log(spark, [("k", f"v{o}", o % 3, o, 1000 - o) for o in range(300)]).write.parquet(path)
    publish, parquet, calls, writes = Publisher.publish, DataFrameWriter.parquet, [], []

    def fail_at_fortieth(self, *args, **options):
        calls.append(args)
        if len(calls) == 40:
            raise OSError("made-up failure")
        return publish(self, *args, **options)

    monkeypatch.setattr(Publisher, "publish", fail_at_fortieth)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **options: writes.append(args) or parquet(*args, **options))
    with pytest.raises(OSError):
        follow_log(spark, path, out, size=3)
    assert published(spark, out).read("records").count() == 39 * 3  # what was written but not committed doesn't show
    follow_log(spark, path, out, size=3)
    rows = published(spark, out).read("records", with_batch=True).collect()
    assert sorted(r.offset for r in rows) == list(range(300))
    assert Counter(r["_batch"] for r in rows) == dict.fromkeys(range(100), 3)
    assert len(writes) < 10
