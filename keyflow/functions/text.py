"""Text columns: tokenising lines, matching tracked terms, joining values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Lower-case a line and split it on the single space character.

    Leading and interior empty tokens stay, trailing empty tokens are dropped,
    the empty string gives one empty token and a line of only spaces gives none.
    Tabs, newlines and punctuation stay inside tokens. Null gives null."""
    low = F.lower(text)
    stripped = F.regexp_replace(low, r" +\z", "")
    return (F.when(low.isNull(), F.lit(None))
            .when(low == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


# Runs of Unicode letters, digits and underscore make a word; anything else splits.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"


def word_set(text: Column) -> Column:
    """Distinct lower-cased words of a text: maximal runs of letters, digits and
    underscore."""
    return F.array_distinct(F.filter(F.split(F.lower(text), WORD_SEPARATOR, -1),
                                     lambda w: w != ""))


def mentions_any(text: Column, terms: list[str]) -> Column:
    """True when a whole word of the text equals one of ``terms`` (ignoring case)."""
    return F.arrays_overlap(word_set(text), F.array(*[F.lit(t.lower()) for t in terms]))


def joined_text(left: Column, right: Column, sep: str = " -> ") -> Column:
    """``left + sep + right`` where a null right side prints as ``null``."""
    return F.concat(left, F.lit(sep), F.coalesce(right, F.lit("null")))


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Document id of a record: ``topic_partition_offset``, integers in decimal."""
    return F.concat_ws("_", topic, partition.cast("string"), offset.cast("string"))
