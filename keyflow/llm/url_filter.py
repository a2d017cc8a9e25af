"""URL filter: rules indexed by their rarest literal token.

A rule is a regular expression over ``host + path`` and the literal tokens
(runs of ASCII letters and digits) that every address it matches must contain.
Each rule is filed under the one of its tokens that the fewest addresses have.
An address looks up its own tokens in that index and runs only the regular
expressions found there, so the cost of an address does not grow with the number
of rules. Of several matching rules the one with the highest rank wins.

Rules are a table, made by ``site_rules`` and ``host_word_rules`` from lists of any length:

* ``name``, ``action`` ("block" or "allow")
* ``pattern``: Java regular expression, searched in host + path
* ``tokens``: literal tokens of every match; a rule without any runs on all addresses
* ``rank``, and ``reported``, whether results name the rule
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import ascii_lower, read_table

SITES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Host names of link farms and shops that fill pages with advertising.
SPAM_HOSTS = ["spam farm", "cheap pills", "link farm", "free casino", "casino", "payday loans",
              "adult", "xxx", "porn", "warez", "torrent", "replica watches", "seo links", "free bets",
              "ads track"]


def _quoted(text: Column) -> Column:
    """``text`` as a regular expression that matches it literally."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[^A-Za-z0-9]+"), lambda word: word != "")


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules for hosts with all their subdomains and a path prefix, from a table with the columns
    ``action`` and ``site``, such as ``example.net/en/``. Longer rules rank higher, and above
    every rule on host words. Rows without a site are skipped."""
    site = F.col("site")
    # the path may go on within the last word, which is then no whole token
    whole = F.regexp_replace(site, "[A-Za-z0-9]+$", "")
    return sites.where("site IS NOT NULL").select(
        site.alias("name"), "action", F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(site)).alias("pattern"),
        _words(whole).alias("tokens"), (F.char_length(site) + 1000).alias("rank"), F.lit(True).alias("reported"))


def host_word_rules(phrases: DataFrame) -> DataFrame:
    """Block rules for hosts that have the words of a phrase, joined by dashes, in one of their
    labels; from a table with the column ``words``."""
    joined = _quoted(F.replace("words", F.lit(" "), F.lit("-")))
    return phrases.where("words IS NOT NULL").select(
        F.col("words").alias("name"), F.lit("block").alias("action"),
        F.concat(F.lit("^(?:[^/]*[^a-z0-9/])?"), joined, F.lit("(?![a-z0-9])")).alias("pattern"),
        _words(F.col("words")).alias("tokens"), F.char_length("words").alias("rank"), F.lit(False).alias("reported"))


def default_rules(spark: SparkSession) -> DataFrame:
    """The site and host-word rules listed in this module."""
    one = spark.range(1)
    sites = F.array(*[F.struct(F.lit(action).alias("action"), F.lit(site).alias("site")) for action, site in SITES])
    phrases = F.array(*map(F.lit, SPAM_HOSTS))
    return site_rules(one.select(F.inline(sites))).unionByName(host_word_rules(one.select(F.explode(phrases).alias("words"))))


def url_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of each page.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. A null url, or one
    without ``://``, has an empty host and path."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
            .select("page_id", ascii_lower(F.regexp_extract("rest", "^[^/?#]*", 0)).alias("host"),
                    F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path")))


def _address_tokens(address: Column) -> Column:
    # the empty token finds rules without any literal
    return F.array_distinct(F.concat(_words(address), F.array(F.lit(""))))


def rule_index(rules: DataFrame, seen: DataFrame) -> DataFrame:
    """The rules with the ``token`` that each is filed under, by how many of the addresses
    ``seen`` (``address``, ``token``) have it. A token that no address has comes first: its
    rule can't match any."""
    filed = rules.select("name", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    common = seen.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = (filed.join(common, "token", "left").groupBy("name")
              .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))
    return rules.drop("tokens").join(rarest, "name")


def judge_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Verdict of the best matching rule for every page: ``page_id``, ``host``, ``path``,
    ``rule`` and ``verdict``. Without ``rules``, those of ``default_rules`` apply.

    Pages that no rule matches are allowed, with a null ``rule``; block rules by
    host words also leave ``rule`` null. If a rule is there with both actions, it blocks. Every
    row of ``pages`` gives one row, repeated and null urls included."""
    parts = url_parts(pages).withColumn("address", F.concat("host", "path"))
    seen = parts.select("address").distinct().select("address", F.explode(_address_tokens(F.col("address"))).alias("token"))
    index = rule_index(default_rules(pages.sparkSession) if rules is None else rules, seen)

    best = (seen.join(index, "token").where(F.expr("address rlike pattern"))
            .groupBy("address").agg(F.max_by(F.struct("name", "action", "reported"), F.struct("rank", "name", "action")).alias("hit")))
    return parts.join(best, "address", "left").select(
        "page_id", "host", "path", F.when(F.col("hit.reported"), F.col("hit.name")).alias("rule"),
        F.coalesce("hit.action", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every url of the ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"))
