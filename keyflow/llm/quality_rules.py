"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and
one bit per failed rule; which failures reject a document is decided afterwards by a
policy, a named and versioned set of rules. Trying another policy, or asking what a
rule contributes, reads the narrow ledger and never measures a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import PLACE, locatable, located, read_table, saved, with_documents
from keyflow.llm.text_stats import FIELDS, text_stats_of

# Condition under which each rule fails. A rule's bit is its position here: add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "n_symbols > 0.2 * n_words",
    "many_capitals": "n_capitals > 0.5 * n_letters",
    "many_exclamations": "n_exclaims > 0.2 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

POLICIES: dict[str, list[str]] = {
    "base-1": ["few_words", "repeated_words"],
    "strict-1": list(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def fails(failures: str, policy: str) -> Column:
    """Whether the failure bits hold a rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) != 0


def _failure_bits() -> Column:
    return sum((F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values())),
               F.lit(0)).cast("long")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One stored row per document: ``doc_id``, the measurements, ``failures`` and the row's place.

    A null or empty text measures 0 everywhere and so fails ``few_words``. Repeated rows
    and null ids keep their own rows; other columns of ``docs`` are ignored."""
    counted = located(locatable(docs), doc_id="doc_id", text="text").select(
        "doc_id", *PLACE, text_stats_of(F.col("text").cast("binary")).alias("stats"))
    return saved(counted.select("doc_id", *PLACE, "stats.*").withColumn("failures", _failure_bits()), "quality-ledger")


def only_reason(policy: str) -> Column:
    """The rule without which a policy would keep the document; null if there is no such rule."""
    left = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    return F.coalesce(*[F.when(left == 1 << list(RULES).index(rule), F.lit(rule)) for rule in POLICIES[policy]])


def rule_effects(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that ``failed`` it, and documents
    it rejects ``alone``, which would stay without it.

    Documents are first counted per combination of failures, so the rules are compared
    on a table that does not grow with the corpus."""
    mask = F.lit(policy_mask(policy))
    seen = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    return (seen.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("alone")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict for every document, and the rule that alone rejects it."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", *FIELDS[:5], fails("failures", "base-1").alias("base_failed"),
                         (~fails("failures", "strict-1")).alias("kept"), "failures", only_reason("strict-1").alias("only_reason"))


def keep_good_documents(docs: DataFrame, policy: str = "strict-1", ledger: DataFrame | None = None) -> DataFrame:
    """The documents that pass a policy, with all their columns.

    With the ``ledger`` of the same Parquet files, texts are looked up there. A single policy is
    applied faster without one, while the texts are read."""
    if ledger is not None:
        kept = ledger.where(~fails("failures", policy)).select(*PLACE)
        return with_documents(docs).join(kept.hint("merge"), PLACE, "left_semi").select("doc.*")
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")
    counted = docs.select(whole, text_stats_of(docs["text"].cast("binary")).alias("stats"))
    judged = counted.select("doc", "stats.*").select("doc", _failure_bits().alias("failures"))
    return judged.where(~fails("failures", policy)).select("doc.*")
