"""The jobs as Structured Streaming queries.

Every job reads a log as a stream, keeps its keyed state in Spark's state store
(checkpointed under ``checkpoint``), and publishes each micro-batch under ``out`` in one
commit over all its outputs (``keyflow.operators.outputs``). Readers see whole batches only,
and a batch that is run again after a failure counts once.

State is kept over all history and never expires, as in the jobs these
reproduce; no watermark drops late records. Use the RocksDB state store
provider for large key sets (``spark.sql.streaming.stateStore.providerClass``).
Each ``start_*`` function returns the running ``StreamingQuery``; pass
``available_now=True`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.functions.payloads import decode_transactions, decode_transfers
from keyflow.functions.text import space_tokens
from keyflow.operators.index import upsert_batches
from keyflow.operators.outputs import BATCH, Publisher, published
from keyflow.plans.colors import ALLOWED_COLORS, keep_valid
from keyflow.plans.ledger import creditor_tables
from keyflow.plans.posts import important, qualifying_posts, term_mentions, tracked, with_followers
from keyflow.sources.following import BATCHES_PER_WRITE, RECORDS_PER_BATCH, in_batches
from keyflow.sources.logs import COORDINATES, RECORD_SCHEMA, arrival_seq, bucket_of, report_columns
from keyflow.streaming import state as st


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A log folder as a stream of records (fixed record schema). Files are
    taken in modification order; ``max_files_per_trigger`` bounds a batch. A file counts
    however old its date is."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_log_stream(spark: SparkSession, servers: str, topics: str,
                          starting_offsets: str = "earliest",
                          max_offsets_per_trigger: int | None = None,
                          **options: str) -> DataFrame:
    """A Kafka topic as a stream of records with decoded key and value.

    Needs the Kafka connector on the classpath; not exercised by the tests.
    ``starting_offsets="latest"`` follows new records only."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp")


# Publishes the updates of one batch, by output name; the first column of each is its key.
# Another function than ``publish_tables`` can send them elsewhere; a batch that comes again
# must replace itself or do no harm.
Publish = Callable[[Publisher, int, dict[str, DataFrame]], None]


def publish_tables(out: Publisher, batch: int, updates: dict[str, DataFrame]) -> None:
    """Publishes updates as tables, all in one commit."""
    out.publish(batch, tables={name: (rows, rows.columns[:1]) for name, rows in updates.items()})


# Pause between micro-batches of the running jobs (pacing intake), unless a
# job is started with available_now=True to process what is there and stop.
TRIGGER_INTERVAL = "1 second"


def _as_text(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    return (F.unix_micros(column) if isinstance(field.dataType, T.TimestampType) else column).cast("string")


def _from_text(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return column
    if isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(column.cast("bigint")).alias(field.name)
    return column.cast(field.dataType).alias(field.name)


def drop_copies(records: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep each record once across the whole stream.

    Captured logs can hold copies of a record (equal coordinates), however late. The job
    remembers the offsets it has seen as one bitmap for each 4096 offsets of a partition, so
    its state has a bit for each record, not a row. A stream read directly from a broker has
    no copies; pass ``enabled=False`` there to skip that state.

    Columns pass the state function as text, which keeps every value as it is."""
    if not enabled:
        return records
    others = [f for f in records.schema if f.name not in COORDINATES]
    block = F.floor(F.col("offset") / st.OFFSETS_PER_BITMAP).alias("block")
    first = (records.select(*COORDINATES, block, *[_as_text(f).alias(f.name) for f in others])
             .groupBy("topic", "partition", "block")
             .applyInPandasWithState(st.first_records, T.StructType([
                 *[records.schema[c] for c in COORDINATES], *[T.StructField(f.name, T.StringType()) for f in others]]),
                 st.BITMAP_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    kept = {f.name: _from_text(f) for f in others}
    return first.select(*[kept.get(c, F.col(c)) for c in records.columns])


def _start(df: DataFrame, out: str, checkpoint: str, name: str, write: Callable[[Publisher, DataFrame, int], None],
           output_mode: str = "update", available_now: bool = False,
           trigger_interval: str = TRIGGER_INTERVAL,
           state_partitions: int | None = None, owner: str | None = None) -> StreamingQuery:
    """Start a query that publishes each batch under ``out`` through ``write``.

    ``state_partitions`` sets the number of state store partitions (shuffle
    partitions of the stateful steps). It is recorded in the checkpoint at the
    first run and kept by later runs; by default the session's
    ``spark.sql.shuffle.partitions`` applies."""
    publisher = Publisher(df.sparkSession, out, checkpoint if owner is None else owner)
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(lambda batch, number: write(publisher, batch, number)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger_interval)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        # the query takes a copy of the session configuration when it starts
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


# --- word count -----------------------------------------------------------------------

def start_word_count(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                     state_partitions: int | None = None, copies: bool = True,
                     publish: Publish = publish_tables) -> StreamingQuery:
    """Running word count; publishes (word, count) for every word touched by a
    batch as ``counts``."""
    tokens = (drop_copies(records.where(F.col("value").isNotNull()), copies)
              .select(F.explode(space_tokens(F.col("value"))).alias("word")))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, out, checkpoint, "word_count",
                  lambda o, b, i: publish(o, i, {"counts": b}), available_now=available_now,
                  state_partitions=state_partitions)


# --- favourite colours ------------------------------------------------------------------

def start_color_counts(records: DataFrame, out: str, checkpoint: str,
                       allowed: list[str] = ALLOWED_COLORS, available_now: bool = False,
                       state_partitions: int | None = None, publish: Publish = publish_tables) -> StreamingQuery:
    """Users per current colour with retraction, published as ``counts``: per user, the state
    holds the current colour and emits -1/+1 moves; a second stateful step sums moves
    per colour. Emptied colours are published with 0.

    Only a user's last votes for each colour matter. All others are dropped before votes are
    gathered by user, so a user with very many votes is no burden to one task."""
    valid = records.where(F.col("key").isNotNull() & F.col("value").isin(allowed))
    votes = valid.select("key", "value", "partition", "offset", "timestamp")
    # as text, since the few votes of each user reach the state function much faster so
    moves = (votes.mapInPandas(st.last_votes, votes.schema)
             .select(*[F.col(c).cast("string").alias(c) for c in votes.columns])
             .groupBy("key")
             .applyInPandasWithState(st.regroup_deltas, st.DELTA_SCHEMA, st.VOTE_STATE_SCHEMA,
                                     "append", GroupStateTimeout.NoTimeout))
    counts = moves.groupBy("color").agg(F.sum("delta").alias("users"))
    return _start(counts, out, checkpoint, "color_counts",
                  lambda o, b, i: publish(o, i, {"counts": b}), available_now=available_now,
                  state_partitions=state_partitions)


def save_current_votes(spark: SparkSession, checkpoint: str, path: str, topic: str) -> None:
    """Writes the current vote of every user, as the colour job stopped at ``checkpoint`` holds
    them, as a log at ``path``.

    A new colour job that reads this log beside the later records goes on from there. It has a
    checkpoint of its own, so it can have another number of state partitions. For it to go on with the
    old outputs as well, hand them over (``Publisher.hand_over``)."""
    states = (read_job_state(spark, checkpoint, operator) for operator in (0, 1))
    users = next(state for state in states if "key" in state.schema["key"].dataType.names)
    vote = "value.groupState"
    users.select("key.key", F.col(f"{vote}.color").alias("value"), F.lit(topic).alias("topic"), f"{vote}.partition",
                 f"{vote}.offset", F.col(f"{vote}.ts").alias("timestamp")).write.parquet(path)


def start_keyed_votes(records: DataFrame, out: str, checkpoint: str, buckets: int = 8,
                      available_now: bool = False, state_partitions: int | None = None,
                      copies: bool = True) -> StreamingQuery:
    """Valid votes appended to the log ``votes`` of ``buckets`` partitions, each once. All votes
    of a user carry the same ``partition``, and lie in order within a batch."""
    votes = drop_copies(keep_valid(records), copies).select(
        "key", "value", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp",
        bucket_of(F.col("key"), buckets).alias("partition"))
    order = ["partition", "key", "source_partition", "source_offset"]
    return _start(votes, out, checkpoint, "keyed_votes",
                  lambda o, b, i: o.publish(i, logs={"votes": b.repartitionByRange(*order).sortWithinPartitions(*order)}),
                  output_mode="append", available_now=available_now, state_partitions=state_partitions)


# --- bank balance -------------------------------------------------------------------------

def start_bank_balance(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                       state_partitions: int | None = None, copies: bool = True,
                       publish: Publish = publish_tables) -> StreamingQuery:
    """Balance and last time per creditor from one parse and one aggregate;
    each batch publishes both tables (``balances``, ``last_times`` with a
    delete when the last transaction has no time) in one commit."""
    parsed = (decode_transactions(records.select("topic", "partition", "offset", "timestamp", "value"))
              .drop("value"))
    parsed = drop_copies(parsed, copies)
    good = parsed.where(~F.col("bad") & F.col("creditor").isNotNull())
    state = (good.groupBy("creditor")
             .agg(F.sum("amount").alias("balance"),
                  F.max_by(F.struct(F.col("iso_time")), arrival_seq()).alias("_last"))
             .select("creditor", "balance", F.col("_last.iso_time").alias("last_time")))

    def write(outputs: Publisher, batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            publish(outputs, number, creditor_tables(batch))
        finally:
            batch.unpersist()

    return _start(state, out, checkpoint, "bank_balance", write, available_now=available_now,
                  state_partitions=state_partitions)


def start_transaction_rejects(records: DataFrame, out: str, checkpoint: str,
                              available_now: bool = False, state_partitions: int | None = None,
                              copies: bool = True) -> StreamingQuery:
    """Side job of the ledger stream: records that cannot be read as
    transactions, appended once each with their raw payload to the log ``rejects``."""
    bad = (decode_transactions(records.select("topic", "partition", "offset", "timestamp", "value"))
           .where(F.col("bad")))
    bad = (drop_copies(bad, copies)
           .select("partition", "offset", "timestamp", "value"))
    return _start(bad, out, checkpoint, "transaction_rejects", lambda o, b, i: o.publish(i, logs={"rejects": b}),
                  output_mode="append", available_now=available_now,
                  state_partitions=state_partitions)


# --- purchase enrichment --------------------------------------------------------------------

PURCHASE = ["purchase_partition", "purchase_offset"]


def _not_yet_in(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose purchase isn't in the published log. Only the files of the log with
    offsets in the batch's range are read."""
    low, high = batch.agg(F.min("purchase_offset"), F.max("purchase_offset")).first()
    near = log.where(F.col("purchase_offset").between(low, high)).select(*PURCHASE)
    return batch.join(near, PURCHASE, "left_anti").select(batch.columns)


def start_purchase_enrichment(records: DataFrame, out: str, checkpoint: str, profile_topic: str,
                              available_now: bool = False, state_partitions: int | None = None,
                              copies: bool = True, shares: int = 4, user_groups: int = 1024) -> StreamingQuery:
    """Enrich purchases against the profile table as of their arrival.

    ``records`` is one interleaved stream of both logs; rows of
    ``profile_topic`` are profile updates, the rest purchases. Per user the
    state holds the cities of recent days, so a purchase that arrives late gets the city of its
    own time. The purchases of a user are dealt out over ``shares`` tasks, each of which knows the
    user's cities. Users are looked up and stored in ``user_groups`` groups; a batch reads and writes the
    groups it touches, so many millions of users want more of them. Both numbers must stay the same
    for a checkpoint. Each batch appends its enriched purchases to the log ``left`` and the matched ones
    to ``inner``. A copy of a purchase is found in ``left``; one of a profile update does no harm."""
    keyed = records.where(F.col("key").isNotNull()).select(
        F.col("key").alias("user"), bucket_of(F.col("key"), user_groups).alias("user_group"),
        F.when(F.col("topic") == profile_topic, 0).otherwise(1).alias("side"),
        "value", "partition", "offset", F.unix_micros("timestamp").alias("time"))
    every = F.sequence(F.lit(0), F.lit(shares - 1))
    share = F.when(F.col("side") == 0, every).otherwise(F.array(F.pmod("offset", F.lit(shares)).cast("int")))
    enriched = (keyed.withColumn("share", F.explode(share)).groupBy("user_group", "share")
                .applyInPandasWithState(st.as_of_lookup, st.ENRICHED_SCHEMA, st.LOOKUP_STATE_SCHEMA,
                                        "append", GroupStateTimeout.NoTimeout))

    def write(outputs: Publisher, batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            new = batch.dropDuplicates(PURCHASE) if copies else batch
            before = published(batch.sparkSession, out)
            if copies and before and not batch.isEmpty():
                new = _not_yet_in(before.read("left"), new)
            new = new.repartitionByRange(*PURCHASE).sortWithinPartitions(*PURCHASE).persist()
            try:
                outputs.publish(number, logs={"left": new, "inner": new.where("matched")})
            finally:
                new.unpersist()
        finally:
            batch.unpersist()

    return _start(enriched, out, checkpoint, "purchase_enrichment", write, output_mode="append",
                  available_now=available_now, state_partitions=state_partitions)


# --- users ------------------------------------------------------------------------------------

def _latest(value: str, mine: Column) -> list[Column]:
    """What it takes to tell a user's latest value among their records of one log."""
    item, place = F.struct(F.col("value")), F.struct("partition", "offset")
    return [F.min(F.when(mine, F.col("partition"))).alias(f"{value}_low"), F.max(F.when(mine, F.col("partition"))).alias(f"{value}_high"),
            F.max_by(item, F.when(mine, place)).alias(f"{value}_placed"), F.max_by(item, F.when(mine, arrival_seq())).alias(f"{value}_arrived")]


def _latest_of(value: str) -> Column:
    """The value last in offset order in one partition, else the last to arrive."""
    return F.when(F.col(f"{value}_low") == F.col(f"{value}_high"), F.col(f"{value}_placed.value")).otherwise(
        F.col(f"{value}_arrived.value")).alias(value)


def start_user_overview(records: DataFrame, out: str, checkpoint: str, profile_topic: str = "profile-updates",
                        vote_topic: str = "color-votes", allowed: list[str] = ALLOWED_COLORS, available_now: bool = False,
                        state_partitions: int | None = None, copies: bool = True) -> StreamingQuery:
    """One row per user in the table ``users``: current city, current colour and number of purchases.

    ``records`` is one stream of the profile, vote and purchase logs, interleaved in any way. A user
    with none of the three leaves the table."""
    profile, vote = F.col("topic") == profile_topic, F.col("topic") == vote_topic
    bought = ~profile & ~vote
    counting = F.when(vote, F.col("value").isin(allowed)).when(profile, True).otherwise(F.col("value").isNotNull())
    relevant = drop_copies(records.where(F.col("key").isNotNull() & counting), copies)
    users = relevant.groupBy(F.col("key").alias("user")).agg(
        *_latest("city", profile), *_latest("color", vote), F.count_if(bought).alias("purchases"))
    overview = users.select("user", _latest_of("city"), _latest_of("color"), "purchases")
    gone = F.col("city").isNull() & F.col("color").isNull() & (F.col("purchases") == 0)
    return _start(overview.withColumn("deleted", gone), out, checkpoint, "user_overview",
                  lambda o, b, i: publish_tables(o, i, {"users": b}), available_now=available_now, state_partitions=state_partitions)


# --- posts ----------------------------------------------------------------------------------

def start_important_posts(records: DataFrame, out: str, checkpoint: str,
                          available_now: bool = False, state_partitions: int | None = None,
                          copies: bool = True) -> StreamingQuery:
    """Follower filter: kept records are appended to ``important`` unchanged,
    bad records to ``rejects``; each record once across restarts."""
    # filter first: copies decode alike, and the de-duplication state then
    # holds only the coordinates of kept and rejected records
    scored = with_followers(records)
    scored = (scored.where(important(scored) | F.col("bad"))
              .select("topic", "partition", "offset", "timestamp", "value", "bad"))
    scored = drop_copies(scored, copies)

    def write(outputs: Publisher, batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            outputs.publish(number, logs={
                "important": batch.where(~F.col("bad")).select("partition", "offset", "value"),
                "rejects": batch.where("bad").select("partition", "offset", "timestamp", "value")})
        finally:
            batch.unpersist()

    return _start(scored, out, checkpoint, "important_posts", write, output_mode="append",
                  available_now=available_now, state_partitions=state_partitions)


def start_term_trend(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                     state_partitions: int | None = None, copies: bool = True) -> StreamingQuery:
    """Posts per tracked term and hour, in the table ``trend``. A late post counts in its own hour."""
    posts = with_followers(records).where(tracked(F.col("text"))).select(*COORDINATES, "timestamp", "text")
    counts = term_mentions(drop_copies(posts, copies)).groupBy("term", "hour").agg(F.count("*").alias("posts"))
    return _start(counts, out, checkpoint, "term_trend", lambda o, b, i: o.publish(i, tables={"trend": (b, ["term", "hour"])}),
                  available_now=available_now, state_partitions=state_partitions)


def index_batch_writer(first_version: int, size: int = RECORDS_PER_BATCH) -> Callable[[Publisher, DataFrame, int], None]:
    """What the indexing job does with the records that a trigger delivers: it cuts them into
    batches of at most ``size`` records and upserts the qualifying posts of each as one version of
    the index. ``first_version`` tells this job from earlier ones with the same index.

    The stream commits its position only after this returns. If it fails, the same records are
    delivered again and give the same batches, and those that are in the index change nothing."""
    def write(index: Publisher, records: DataFrame, number: int) -> None:
        before = published(records.sparkSession, index.folder)
        job, trigger, done, count = before.notes.get("delivered", [None, -1, 0, 0])
        if job != first_version or trigger < number:
            done = 0
        elif trigger > number or done == count:
            return
        numbered, count = in_batches(records, size)
        for start in range(done, count, BATCHES_PER_WRITE):
            end = min(start + BATCHES_PER_WRITE, count)
            some = numbered.where(F.col(BATCH).between(start, end - 1)).withColumn(BATCH, F.col(BATCH) - start)
            docs = qualifying_posts(some).select("doc_id", F.col("value").alias("source"), BATCH)
            upsert_batches(index, docs, before.batch + 1 + start - done,
                           [{"delivered": [first_version, number, i + 1, count]} for i in range(start, end)])
    return write


def start_post_indexing(records: DataFrame, index_path: str, checkpoint: str, first_version: int,
                        write: Callable[[Publisher, DataFrame, int], None] | None = None,
                        available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Feed-to-index job: small batches, upserted idempotently (``index_batch_writer``).
    ``first_version`` is the index's next version when the job is first started."""
    return _start(records, index_path, checkpoint, "post_indexing", write or index_batch_writer(first_version),
                  output_mode="append", available_now=available_now, state_partitions=state_partitions, owner="")


# --- statistics -------------------------------------------------------------------------------

def start_message_count(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                        state_partitions: int | None = None, copies: bool = True) -> StreamingQuery:
    """Running count of delivered messages, published after each batch."""
    delivered = drop_copies(records.where(F.col("value").isNotNull()), copies)
    counts = delivered.agg(F.count(F.lit(1)).alias("message_count"))
    return _start(counts, out, checkpoint, "message_count", lambda o, b, i: o.publish(i, tables={"statistic": (b, [])}),
                  output_mode="complete", available_now=available_now, state_partitions=state_partitions)


def start_delivery_report(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                          state_partitions: int | None = None, copies: bool = True) -> StreamingQuery:
    """Where and when records landed, per topic and partition; publishes the partitions
    that a batch touches. Late records count like any others."""
    places = drop_copies(records.select(*COORDINATES, "timestamp"), copies)
    report = places.groupBy("topic", "partition").agg(*report_columns())
    return _start(report, out, checkpoint, "delivery_report",
                  lambda o, b, i: o.publish(i, tables={"report": (b, ["topic", "partition"])}),
                  available_now=available_now, state_partitions=state_partitions)


TRANSFER_FIELDS = ["from_account", "to_account", "amount", "partition", "offset"]


def start_last_transfer(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Running last good transfer by arrival order, published after each batch."""
    parsed = decode_transfers(records.where(F.col("value").isNotNull())
                              .select("partition", "offset", "timestamp", "value"))
    good = parsed.where(~F.col("bad"))
    item = F.struct(*[F.col(f) for f in TRANSFER_FIELDS])
    last = good.agg(F.max_by(item, arrival_seq()).alias("_last")).select(
        *[F.col("_last").getField(f).alias(f) for f in TRANSFER_FIELDS])
    return _start(last, out, checkpoint, "last_transfer", lambda o, b, i: o.publish(i, tables={"statistic": (b, [])}),
                  output_mode="complete", available_now=available_now, state_partitions=state_partitions)


def current_statistic(spark: SparkSession, out: str, columns: list[str], start: int | None = None) -> DataFrame:
    """The current row of a one-row statistic, also while its job runs; one row of ``start``
    values when nothing was published, as 0 for a count."""
    seen = published(spark, out)
    return seen.read("statistic") if seen else spark.range(1).select(*[F.lit(start).alias(c) for c in columns])


def read_job_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """The keyed state a job holds, read from its checkpoint (for inspection
    while the job is stopped or between runs): one row per key with its
    stored value. ``operator_id`` picks the stateful step (0 = the first)."""
    return (spark.read.format("statestore").option("operatorId", operator_id)
            .load(checkpoint))
