from pyspark.sql import functions as F

from keyflow.operators.scans import last_before_in_key_order, running_sum
from keyflow.plans.colors import color_counts, current_votes
from records import log

# A vote sequence with retraction, an invalid vote, a null vote, a case
# mismatch, a repeat and a null user.
VOTES = [("a", "blue", 0, 0, 0), ("b", "green", 0, 1, 1), ("a", "red", 0, 2, 2),
         ("b", "yellow", 0, 3, 3), ("b", None, 0, 4, 4), ("c", "Red", 0, 5, 5),
         ("a", "red", 0, 6, 6), (None, "blue", 0, 7, 7), ("a", "red", 0, 6, 6)]


def test_color_counts_keep_emptied_colours(spark):
    got = {r.color: r.users for r in color_counts(log(spark, VOTES)).collect()}
    assert got == {"blue": 0, "green": 1, "red": 1}


def test_current_vote_uses_offset_order_within_a_partition(spark):
    # the later offset wins even though its timestamp is older (a late producer)
    votes = log(spark, [("a", "blue", 1, 10, 50), ("a", "red", 1, 11, 5)])
    assert [(r.user, r.color) for r in current_votes(votes).collect()] == [("a", "red")]


def test_current_vote_across_partitions_uses_arrival_order(spark):
    votes = log(spark, [("a", "blue", 0, 10, 50), ("a", "red", 1, 11, 5)])
    assert [(r.user, r.color) for r in current_votes(votes).collect()] == [("a", "blue")]


def _history(spark, votes, n_chunks):
    df = log(spark, votes).where(F.col("key").isNotNull() & F.col("value").isin("green", "red", "blue"))
    df = df.dropDuplicates(["topic", "partition", "offset"])
    prev = last_before_in_key_order(df, ["key"], F.struct(F.col("value").alias("color")), "prev",
                                    inclusive=False, chunks=n_chunks)
    steps = prev.select("partition", "offset", "timestamp", F.inline(F.when(
        F.col("prev").isNull(), F.array(F.struct(F.lit(1).alias("step"), F.col("value").alias("color"),
                                                 F.lit(1).alias("delta"))))
        .otherwise(F.array(F.struct(F.lit(0).alias("step"), F.col("prev.color").alias("color"),
                                    F.lit(-1).alias("delta")),
                           F.struct(F.lit(1).alias("step"), F.col("value").alias("color"),
                                    F.lit(1).alias("delta"))))))
    hist = running_sum(steps, ["color"], [F.col("timestamp"), F.col("partition"), F.col("offset"),
                                          F.col("step")], F.col("delta"), "users", chunks=n_chunks)
    return sorted((r.offset, r.step, r.color, r.users) for r in hist.collect())


def test_history_with_retraction(spark):
    want = [(0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
            (6, 0, "red", 0), (6, 1, "red", 1)]
    assert _history(spark, VOTES, n_chunks=1) == want
    assert _history(spark, VOTES, n_chunks=3) == want
