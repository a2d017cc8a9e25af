"""Social posts: the follower filter, keyword tracking, and the feed-to-index job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.payloads import decode_posts
from keyflow.functions.text import WORD_SEPARATOR, mentions_any, record_id, word_set
from keyflow.operators.index import create_index, current_documents, upsert_documents
from keyflow.operators.outputs import Publisher, published
from keyflow.operators.sinks import fan_out
from keyflow.plans.consumers import consumer_positions
from keyflow.session import lasting_folder, run_folder
from keyflow.sources.logs import distinct_records, reached_positions, read_named_log, table_path, unread_records

POST_LOG = "social_posts"
INDEX_TABLE = "post_index"
INDEX_GROUP = "post-indexer"
# The tracked keywords.
TRACKED_TERMS = ["bitcoin", "usa", "politics", "sport", "soccer"]
# A post is important when its author has strictly more followers than this.
FOLLOWER_THRESHOLD = 10000


def with_followers(posts: DataFrame) -> DataFrame:
    """Adds ``followers`` (BIGINT, 0 when the path is missing; null for bad
    records), ``bad`` and ``text`` from one parse of each payload."""
    return decode_posts(posts)


def important(posts: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> Column:
    """Good records whose follower count is strictly above ``threshold``."""
    return ~F.col("bad") & (F.col("followers") > F.lit(threshold))


def tracked(text: Column, terms: list[str] = TRACKED_TERMS) -> Column:
    """True when the post's text mentions a term as a whole word."""
    return F.coalesce(mentions_any(text, terms), F.lit(False))


def scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every post record (copies included) with its decoded followers, bad
    flag and text. Copies decode alike, so callers filter first and remove
    copies afterwards, shuffling only the records they keep."""
    return with_followers(read_named_log(spark, folder, POST_LOG))


def qualifying_posts(posts: DataFrame, terms: list[str] = TRACKED_TERMS,
                     threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Posts that pass both the keyword rule and the follower rule, with
    their document id."""
    scored = posts if "bad" in posts.columns else with_followers(posts)
    return (scored.where(important(scored, threshold) & tracked(F.col("text"), terms))
            .withColumn("doc_id", record_id(F.col("topic"), F.col("partition"), F.col("offset"))))


# --- registered queries ---------------------------------------------------------

def important_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose author has more than 10000 followers, payload unchanged;
    the kept records go to an output log and bad records to a rejects log."""
    scored = scored_posts(spark, folder)
    kept = distinct_records(scored.where(important(scored) | F.col("bad"))
                            .select("topic", "partition", "offset", "timestamp", "value", "bad"))
    out = run_folder(spark, "important-posts")
    fan_out(kept, [
        lambda d: d.where(~F.col("bad")).select("partition", "offset", "value")
        .write.mode("overwrite").parquet(f"{out}/important"),
        lambda d: d.where("bad").select("partition", "offset", "timestamp", "value")
        .write.mode("overwrite").parquet(f"{out}/rejects"),
    ])
    return spark.read.parquet(f"{out}/important")


def post_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of posts the follower filter cannot read (no payload, not a
    JSON object, a user that is not an object, an unreadable follower count),
    with their raw payload."""
    scored = scored_posts(spark, folder).where("bad")
    return distinct_records(scored.select("topic", "partition", "offset", "timestamp", "value")) \
        .select("partition", "offset", "timestamp", "value")


def tracked_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose text mentions a tracked term as a whole word, unchanged."""
    posts = scored_posts(spark, folder).where(tracked(F.col("text")))
    return distinct_records(posts.select("topic", "partition", "offset", "value")) \
        .select("partition", "offset", "value")


def post_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's author follower count (0 when the path is missing), with a
    bad flag."""
    scored = scored_posts(spark, folder).select("topic", "partition", "offset", "followers", "bad")
    return distinct_records(scored).select("partition", "offset", "followers", "bad")


def record_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The idempotent document id of every post record."""
    posts = distinct_records(read_named_log(spark, folder, POST_LOG).select("topic", "partition", "offset"))
    return posts.select(record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
                        "partition", "offset")


def tracked_term_counts(spark: SparkSession, folder: str,
                        terms: list[str] = TRACKED_TERMS) -> DataFrame:
    """Qualifying posts per tracked term (a post counts once per term it has);
    terms without posts have 0."""
    posts = distinct_records(qualifying_posts(scored_posts(spark, folder), terms)
                             .select("topic", "partition", "offset", "text"))
    wanted = F.array(*[F.lit(t) for t in terms])
    hits = (posts.select(F.explode(F.array_intersect(word_set(F.col("text")), wanted))
                         .alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("posts")))
    every = spark.createDataFrame([(t,) for t in terms], "term string")
    return every.join(hits, "term", "left").select(
        "term", F.coalesce(F.col("posts"), F.lit(0).cast("bigint")).alias("posts"))


def index_posts(log: DataFrame, index_path: str) -> None:
    """One run of the indexing job: upserts the qualifying posts that were not read yet, and
    commits how far it read together with them.

    A failed run changes nothing, and the next one reads the same records again. A run over an
    unchanged log reads no record."""
    before = published(log.sparkSession, index_path)
    start = before.notes.get("positions", [])
    posts = unread_records(log, start)
    reached = reached_positions(posts, start)
    if reached != start:
        upsert_documents(Publisher(log.sparkSession, index_path),
                         qualifying_posts(posts).select("doc_id", F.col("value").alias("source")),
                         before.batch + 1, {"positions": reached})


def post_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """The feed-to-index job: start from the existing index, upsert the tracked,
    important posts under their log coordinates, and return the index."""
    index = run_folder(spark, "post-index")
    create_index(spark.read.parquet(table_path(folder, INDEX_TABLE)), index)
    index_posts(read_named_log(spark, folder, POST_LOG), index)
    return current_documents(spark, index)


def resumed_post_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """The feed-to-index job as a repeated run. The first one takes over the existing index and
    continues from where the consumer group has committed: earlier posts stay unread. Each later one
    reads what has landed since. Returns the index after the run."""
    index = lasting_folder(spark, "post-index", table_path(folder, POST_LOG))
    if not published(spark, index):
        committed = consumer_positions(spark, folder).where(F.col("group_id") == INDEX_GROUP)
        positions = [list(r) for r in committed.select("topic", "partition", "committed_offset").collect()]
        create_index(spark.read.parquet(table_path(folder, INDEX_TABLE)), index, {"positions": positions})
    index_posts(read_named_log(spark, folder, POST_LOG), index)
    return current_documents(spark, index)


def reconciled_index(posts: DataFrame, documents: DataFrame) -> DataFrame:
    """What is wrong with the index, for each document and each post that should be one:
    ``doc_id``, ``status``, ``indexed_at``.

    ``missing``: the post qualifies but was never indexed; ``expired``: the log no longer has the
    record; ``unqualified``: the record doesn't belong into the index; ``changed``: the document
    differs from the post; ``current``: all is well. Payloads of posts that don't qualify stay where they are."""
    fits = F.coalesce(important(posts) & tracked(F.col("text")), F.lit(False))
    records = distinct_records(posts.select("topic", "partition", "offset", fits.alias("fits"), F.when(fits, F.col("value")).alias("value")))
    logged = records.select(record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"), "fits", "value")
    both = documents.select("doc_id", "source", "indexed_at").join(logged, "doc_id", "full")
    status = (F.when(F.col("source").isNull(), "missing").when(F.col("fits").isNull(), "expired")
              .when(~F.col("fits"), "unqualified").when(F.col("source") != F.col("value"), "changed").otherwise("current"))
    return both.where("source IS NOT NULL OR fits").select("doc_id", status.alias("status"), "indexed_at")


def index_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The document index checked against the whole post log."""
    return reconciled_index(scored_posts(spark, folder), spark.read.parquet(table_path(folder, INDEX_TABLE)))


def term_mentions(posts: DataFrame, terms: list[str] = TRACKED_TERMS) -> DataFrame:
    """``term`` and ``hour`` (UTC) for each tracked term that a post mentions."""
    found = F.array_intersect(word_set(F.col("text")), F.array(*map(F.lit, terms)))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return posts.select(F.explode(found).alias("term"), hour.alias("hour"))


def search_index(documents: DataFrame, terms: list[str] = TRACKED_TERMS, top: int = 10) -> DataFrame:
    """The ``top`` documents for each term by BM25 relevance (k1 = 1.2, b = 0.75): ``term``,
    ``rank``, ``doc_id``, ``score``. Equal scores rank by doc_id.

    Documents without a text, or without a word in it, are not searched and do not count."""
    spark = documents.sparkSession
    tokens = F.filter(F.split(F.lower("text"), WORD_SEPARATOR, -1), lambda word: word != "")
    words = with_followers(documents.select("doc_id", F.col("source").alias("value"))).select("doc_id", tokens.alias("words"))
    found = F.transform(F.array(*map(F.lit, terms)), lambda term: F.struct(
        term.alias("term"), F.size(F.filter("words", lambda word: word == term)).alias("found")))
    counted = words.select("doc_id", F.size("words").alias("length"), found.alias("hits")).where("length > 0")
    folder = run_folder(spark, "term-frequencies")
    counted.write.parquet(folder)  # numbers only; the texts are parsed once
    counted = spark.read.parquet(folder)

    n, mean = counted.agg(F.count("*"), F.avg("length")).first()
    hits = counted.select("doc_id", "length", F.inline("hits")).where("found > 0")
    rarity = hits.groupBy("term").agg(F.count("*").alias("holding")).select(
        "term", F.log1p((F.lit(n) - F.col("holding") + 0.5) / (F.col("holding") + 0.5)).alias("rarity"))
    found = F.col("found")
    score = F.col("rarity") * 2.2 * found / (found + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean or 1.0)))
    scored = hits.join(F.broadcast(rarity), "term").select("term", "doc_id", score.alias("score"))  # a row per term
    best = Window.partitionBy("term").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "term", "rank", "doc_id", "score")


def indexed_post_search(spark: SparkSession, folder: str) -> DataFrame:
    """The most relevant indexed posts for each tracked term."""
    return search_index(spark.read.parquet(table_path(folder, INDEX_TABLE)))


# --- reference SQL (DuckDB dialect) ---------------------------------------------

_FOLLOWERS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM social_posts),
j AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS rt FROM r),
f AS (SELECT *,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.user') END AS ut,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.user.followers_count') END AS ft,
        CASE WHEN rt = 'OBJECT' THEN json_extract_string(value, '$.user.followers_count') END AS ftext,
        CASE WHEN rt = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
             THEN json_extract_string(value, '$.text') END AS txt
      FROM j),
n AS (SELECT *,
        CASE WHEN ft IS NULL THEN 0
             WHEN ft IN ('BIGINT', 'UBIGINT') THEN try_cast(ftext AS BIGINT)
             WHEN ft = 'DOUBLE' THEN try_cast(trunc(try_cast(ftext AS DOUBLE)) AS BIGINT)
             WHEN ft = 'VARCHAR' THEN try_cast(trunc(try_cast(ftext AS DECIMAL(38, 9))) AS BIGINT)
        END AS fc
      FROM f),
s AS (SELECT *, NOT coalesce(rt = 'OBJECT' AND (ut IS NULL OR ut = 'OBJECT') AND fc IS NOT NULL, false)
                AS bad,
        list_has_any(regexp_split_to_array(lower(replace(txt, 'İ', 'i' || chr(775))), '[^\pL\pN_]+'),
                     ['bitcoin', 'usa', 'politics', 'sport', 'soccer']) AS is_tracked
      FROM n)
"""

IMPORTANT_POSTS_SQL = _FOLLOWERS_SQL + """
SELECT "partition", "offset", value FROM s WHERE NOT bad AND fc > 10000
"""

POST_REJECTS_SQL = _FOLLOWERS_SQL + """
SELECT "partition", "offset", "timestamp", value FROM s WHERE bad
"""

POST_FOLLOWER_COUNTS_SQL = _FOLLOWERS_SQL + """
SELECT "partition", "offset", CASE WHEN NOT bad THEN fc END AS followers, bad FROM s
"""

TRACKED_POSTS_SQL = _FOLLOWERS_SQL + """
SELECT "partition", "offset", value FROM s WHERE coalesce(is_tracked, false)
"""

RECORD_DOCUMENT_IDS_SQL = """
SELECT topic || '_' || "partition" || '_' || "offset" AS doc_id, "partition", "offset"
FROM (SELECT DISTINCT topic, "partition", "offset" FROM social_posts)
"""

TRACKED_TERM_COUNTS_SQL = _FOLLOWERS_SQL + r""",
q AS (SELECT list_distinct(regexp_split_to_array(lower(replace(txt, 'İ', 'i' || chr(775))),
                                                 '[^\pL\pN_]+')) AS toks
      FROM s WHERE NOT bad AND fc > 10000 AND coalesce(is_tracked, false)),
t AS (SELECT unnest(['bitcoin', 'usa', 'politics', 'sport', 'soccer']) AS term)
SELECT t.term, CAST(count(q.toks) AS BIGINT) AS posts
FROM t LEFT JOIN q ON list_contains(q.toks, t.term) GROUP BY t.term
"""

INDEX_RECONCILIATION_SQL = _FOLLOWERS_SQL + """,
l AS (SELECT topic || '_' || "partition" || '_' || "offset" AS doc_id, value,
             NOT bad AND fc > 10000 AND coalesce(is_tracked, false) AS fits FROM s)
SELECT coalesce(i.doc_id, l.doc_id) AS doc_id,
       CASE WHEN i.doc_id IS NULL THEN 'missing' WHEN l.doc_id IS NULL THEN 'expired' WHEN NOT fits THEN 'unqualified'
            WHEN i.source <> l.value THEN 'changed' ELSE 'current' END AS status, i.indexed_at
FROM post_index i FULL JOIN l ON i.doc_id = l.doc_id WHERE i.doc_id IS NOT NULL OR fits
"""

# Posts with a tracked term per term and UTC hour of the record.
TERM_TREND_SQL = _FOLLOWERS_SQL + r""",
q AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
             list_distinct(regexp_split_to_array(lower(replace(txt, 'İ', 'i' || chr(775))), '[^\pL\pN_]+')) AS toks
      FROM s WHERE coalesce(is_tracked, false)),
t AS (SELECT unnest(['bitcoin', 'usa', 'politics', 'sport', 'soccer']) AS term)
SELECT t.term, q.hour, count(*) AS posts FROM t JOIN q ON list_contains(q.toks, t.term) GROUP BY ALL
"""

INDEXED_POST_SEARCH_SQL = r"""
WITH j AS (SELECT doc_id, CASE WHEN json_valid(source) AND json_type(source, '$.text') = 'VARCHAR'
                               THEN json_extract_string(source, '$.text') END AS txt FROM post_index),
w AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(replace(txt, 'İ', 'i' || chr(775))), '[^\pL\pN_]+'),
                                 lambda x: x <> '') AS words FROM j),
d AS (SELECT doc_id, words, len(words) AS l, count(*) OVER () AS n, avg(len(words)) OVER () AS a
      FROM w WHERE len(words) > 0),
h AS (SELECT term, doc_id, l, n, a, len(list_filter(words, lambda x: x = term)) AS f
      FROM d, (SELECT unnest(['bitcoin', 'usa', 'politics', 'sport', 'soccer']) AS term)),
s AS (SELECT term, doc_id, ln(1 + (n - holding + 0.5) / (holding + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a)) AS score
      FROM (SELECT *, count(*) OVER (PARTITION BY term) AS holding FROM h WHERE f > 0))
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY round(score, 12) DESC, doc_id) AS INT) AS rank, doc_id, score
FROM s QUALIFY rank <= 10
"""
