import os
import random
import tempfile
import time

import pandas as pd

from keyflow.operators.outputs import Publisher, published
from keyflow.plans.colors import color_counts
from keyflow.plans.purchases import enrich_as_of
from keyflow.streaming import jobs
from keyflow.streaming.state import OFFSETS_PER_BITMAP, as_of_lookup, last_votes, regroup_deltas
from records import at, log


class MemoryState:
    """Stands in for a GroupState in direct calls of the state functions."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def _votes(rows):
    return pd.DataFrame(rows, columns=["value", "partition", "offset", "timestamp"])


def test_regroup_deltas_across_batches_and_replays():
    st = MemoryState()

    def moves(batch):
        out = list(regroup_deltas(("a",), [batch], st))
        return dict(zip(out[0]["color"], out[0]["delta"])) if out else {}

    # blue then red (given out of order): blue gains and loses the user, red gains it
    assert moves(_votes([("red", 0, 2, at(2)), ("blue", 0, 1, at(1))])) == {"blue": 0, "red": 1}
    # a replayed copy of an applied vote changes nothing
    assert moves(_votes([("blue", 0, 1, at(1))])) == {}
    # a repeat of the same colour touches it with a net move of 0 (later offset, older time)
    assert moves(_votes([("red", 0, 3, at(0))])) == {"red": 0}
    assert st.get[:3] == ("red", 0, 3)


def test_regrouping_one_user_takes_little_longer_than_its_output():
    typed = _votes([("red", 0, 2, at(2)), ("blue", 0, 1, at(1))])
    text = typed.astype(str)

    def fastest(work):
        times = []
        for _ in range(200):
            start = time.perf_counter()
            work()
            times.append(time.perf_counter() - start)
        return min(times)

    output = fastest(lambda: pd.DataFrame({"color": ["blue", "red"], "delta": [0, 1]}))
    for votes in (typed, text):
        state = MemoryState()
        assert list(regroup_deltas(("a",), [votes], state))[0].set_index("color")["delta"].to_dict() == {"blue": 0, "red": 1}
        assert state.get[:3] == ("red", 0, 2)
        assert fastest(lambda: list(regroup_deltas(("a",), [votes], MemoryState()))) < 8 * output


def test_regroup_deltas_match_per_vote_moves():
    rnd = random.Random(5)
    st = MemoryState()
    color, totals = None, {}
    for batch_no in range(6):
        votes = [(rnd.choice(["red", "green", "blue"]), 0, batch_no * 100 + i, at(i)) for i in range(40)]
        for c, *_ in votes:
            if color is not None:
                totals[color] = totals.get(color, 0) - 1
            totals[c] = totals.get(c, 0) + 1
            color = c
        for out in regroup_deltas(("a",), [_votes(votes[20:]), _votes(votes[:20])], st):
            for c, d in zip(out["color"], out["delta"]):
                totals[c] = totals.get(c, 0) - d
    assert all(v == 0 for v in totals.values())


COLUMNS = ["side", "value", "partition", "offset", "time"]


def _lookups(batches):
    """Enriched purchases of one user, by batch; times are in hours."""
    st, hour = MemoryState(), 3600 * 10**6
    for batch in batches:
        frame = pd.DataFrame([(*row[:4], int(row[4] * hour)) for row in batch], columns=COLUMNS)
        found = list(as_of_lookup(("a", 0), [frame.iloc[::-1]], st))
        yield sorted(pd.concat(found)["value"]) if found else []


def test_purchase_gets_the_city_of_its_own_time():
    assert list(_lookups([
        [(1, "p0", 0, 0, 0), (0, "Rome", 0, 0, 1), (1, "p1", 0, 1, 2), (0, None, 0, 1, 3), (1, "p2", 0, 2, 4),
         (0, "Oslo", 0, 2, 5), (1, "p3", 0, 3, 5), (1, None, 0, 4, 6)],
        [(1, "p5", 0, 5, 9)],
        [(1, "late", 0, 6, 2.5), (0, "Bern", 0, 3, 20)],
        [(0, "Rome", 0, 0, 1), (1, "q", 0, 7, 4), (1, "r", 0, 8, 19), (1, "s", 0, 9, 21)],
        [(0, "Lima", 0, 4, 300), (1, "t", 0, 10, 299)],   # cities of more than a week before are let go
        [(1, "u", 0, 11, 2), (1, "v", 0, 12, 200)],
    ])) == [["p0 -> null", "p1 -> Rome", "p2 -> null", "p3 -> Oslo"], ["p5 -> Oslo"], ["late -> Rome"],
            ["q -> null", "r -> Oslo", "s -> Bern"], ["t -> Bern"], ["u -> null", "v -> Bern"]]


def test_users_looked_up_together_get_the_same_as_alone():
    rnd, together, alone = random.Random(3), MemoryState(), {}
    day = 24 * 3600 * 10**6
    for batch in range(8):
        rows = pd.DataFrame([(f"u{min(rnd.randrange(9), rnd.randrange(9))}", rnd.randint(0, 1), rnd.choice(["A", "B", "", None]), rnd.randint(0, 1),
                              batch * 80 + i, (batch * 3 + rnd.randint(-9, 3)) * day) for i in range(80)], columns=["user", *COLUMNS])
        rows = pd.concat([rows, rows[:9]])  # some copies
        got = pd.concat(as_of_lookup((0, 0), [rows[:50], rows[50:]], together))
        want = [found for user, own in rows.groupby("user")
                for found in as_of_lookup((user, 0), [own.drop(columns="user")], alone.setdefault(user, MemoryState()))]
        assert sorted(map(repr, got.values.tolist())) == sorted(map(repr, pd.concat(want).values.tolist()))
    assert len(together.get[0]) == sum(len(state.get[0]) for state in alone.values() if state.exists)


def test_purchases_of_many_users_take_few_lookups(spark, tmp_path):
    landing, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    profiles = log(spark, [(f"u{i % 300}", f"c{i}", 0, i, i) for i in range(600)], "profiles")
    purchases = log(spark, [(f"u{i % 400}", f"p{i}", 0, i, i) for i in range(800)], "purchases")
    profiles.unionByName(purchases).write.parquet(landing)
    jobs.start_purchase_enrichment(jobs.read_log_stream(spark, landing), out, state, "profiles", available_now=True,
                                   shares=2, user_groups=5).awaitTermination()
    assert jobs.read_job_state(spark, state).count() == 2 * 5
    columns = ["user", "purchase_partition", "purchase_offset", "value", "matched"]
    got, want = (sorted(map(tuple, rows.select(columns).collect())) for rows in (
        published(spark, out).read("left"), enrich_as_of(purchases, profiles)))
    assert got == want and len(got) == 800


def test_dropped_votes_do_not_change_moves():
    rnd = random.Random(9)
    full, reduced = MemoryState(), MemoryState()
    for number in range(12):
        votes = pd.DataFrame([("a", rnd.choice(["red", "green", "blue"]), rnd.choice([0, 0, 1]) if number > 5 else 0,
                               number * 50 + rnd.randint(0, 60), at(number * 50 + rnd.randint(-90, 90))) for _ in range(40)],
                             columns=["key", "value", "partition", "offset", "timestamp"])
        votes = votes.drop_duplicates(["partition", "offset"])
        few = list(last_votes([votes[:20], votes[20:]]))
        assert sum(map(len, few)) <= 2 * 9
        moves = []
        for state, frames in ((full, [votes]), (reduced, few)):
            out = list(regroup_deltas(("a",), frames, state))
            moves.append(dict(zip(out[0]["color"], out[0]["delta"])) if out else {})
        assert {c: d for c, d in moves[0].items() if d} == {c: d for c, d in moves[1].items() if d}
        assert full.get == reduced.get


def _land(spark, folder, rows, topic="t"):
    log(spark, rows, topic).coalesce(1).write.mode("append").parquet(folder)


def test_seen_offsets_are_kept_as_bitmaps(spark, tmp_path):
    landing, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))

    def run():
        records = jobs.read_log_stream(spark, landing)
        jobs.start_message_count(records, out, state, available_now=True).awaitTermination()
        return jobs.current_statistic(spark, out, ["message_count"]).first()[0]

    columns = ["CAST(NULL AS STRING) AS key", "'v' AS value", "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp"]
    spark.range(100_000).selectExpr(*columns).write.parquet(landing)
    assert run() == 100_000
    assert jobs.read_job_state(spark, state, 1).count() == -(-100_000 // OFFSETS_PER_BITMAP)
    spark.range(90_000, 100_010).selectExpr(*columns).write.mode("append").parquet(landing)  # copies and ten new ones
    assert run() == 100_010


def test_copies_are_dropped_without_changing_values(spark, tmp_path):
    landing, out = str(tmp_path / "in"), []
    rows = [(None, None, 0, 7, 0.000001), ("k", "é", 0, 4095, 1), ("k", "é", 0, 4095, 1), (None, "x", 0, 4096, 2), ("k", "", 1, 7, 3)]
    _land(spark, landing, rows)
    typed = jobs.read_log_stream(spark, landing).selectExpr("*", "offset + 9007199254740993 AS big", "key IS NULL AS empty", "1.50BD AS exact")
    jobs.drop_copies(typed).writeStream.foreachBatch(lambda b, i: out.extend(b.collect())).option(
        "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    want = spark.read.parquet(landing).selectExpr("*", "offset + 9007199254740993 AS big", "key IS NULL AS empty", "1.50BD AS exact").distinct().collect()
    assert sorted(map(repr, out)) == sorted(map(repr, want))


def test_color_count_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="keyflow-stream-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    os.makedirs(landing)
    batches = [
        [("a", "blue", 0, 0, 0), ("b", "green", 0, 1, 1), ("a", "red", 0, 2, 2)],
        [("b", "yellow", 0, 3, 3), ("b", None, 0, 4, 4), ("c", "Red", 0, 5, 5), ("a", "red", 0, 2, 2)],
        [("a", "red", 0, 6, 6), (None, "blue", 0, 7, 7), ("d", "blue", 0, 8, 8)],
    ]
    clock = time.time() - 100
    for run in (batches[:2], batches[2:]):
        for rows in run:
            before = set(os.listdir(landing))
            log(spark, rows).coalesce(1).write.mode("append").parquet(landing)
            clock += 1
            for f in set(os.listdir(landing)) - before:
                if f.endswith(".parquet"):
                    os.utime(os.path.join(landing, f), (clock, clock))
        q = jobs.start_color_counts(jobs.read_log_stream(spark, landing, max_files_per_trigger=1),
                                    out, ckpt, available_now=True)
        q.awaitTermination()
    got = {r.color: r.users for r in published(spark, out).read("counts").collect()}
    assert got == {"blue": 1, "green": 1, "red": 1}
    # the per-user state of the job: each user's current colour
    per_user = [op for op in (0, 1) if "key" in jobs.read_job_state(spark, ckpt, op).schema["key"].dataType.names]
    state = jobs.read_job_state(spark, ckpt, per_user[0])
    users = {r.key.key: r.value.groupState.color for r in state.collect()}
    assert users == {"a": "red", "b": "green", "d": "blue"}


def test_color_job_moves_to_more_state_partitions(spark, tmp_path):
    early, late, saved, out, old, new = (str(tmp_path / n) for n in ("early", "late", "saved", "out", "old", "new"))
    rnd, rows = random.Random(4), []
    for offset in range(300):
        rows.append((f"u{rnd.randrange(40)}", rnd.choice(["red", "blue"] if offset else ["green"]), 0, offset, offset))
    rows.append((rows[0][0], "red", 0, 300, 300))  # nobody is left with green
    _land(spark, early, rows[:150])
    _land(spark, late, rows[140:])  # some votes are read twice
    jobs.start_color_counts(jobs.read_log_stream(spark, early), out, old, available_now=True, state_partitions=4).awaitTermination()

    jobs.save_current_votes(spark, old, saved, "t")
    Publisher(spark, out, old).hand_over(new)
    both = jobs.read_log_stream(spark, saved).unionByName(jobs.read_log_stream(spark, late))
    for _ in range(2):
        jobs.start_color_counts(both, out, new, available_now=True, state_partitions=16).awaitTermination()
    got = {tuple(r) for r in published(spark, out).read("counts").collect()}
    assert got == {tuple(r) for r in color_counts(log(spark, rows)).collect()}
    assert ("green", 0) in got
    assert jobs.read_job_state(spark, new, 1).select("partition_id").distinct().count() > 4
