"""Job results as records for output topics: a text key and a value in wire form.

``publish_records`` publishes the updates of a streaming job as such records. To send them to
a broker, write a function like it that passes ``topic_records`` on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.numbers import to_wire32, to_wire64, utf8_bytes, wrap_int32
from keyflow.operators.outputs import Publisher, published

# Topic, key column and wire form of each result, by the column that holds it.
TOPICS = {
    "count": ("word-count-output", "word", to_wire64),
    "users": ("fav-color-output", "color", to_wire64),
    "balance": ("bank-balance-amount-output", "creditor", lambda balance: to_wire32(wrap_int32(balance))),
    "last_time": ("bank-balance-time-output", "creditor", utf8_bytes),
}


def topic_records(updates: DataFrame) -> DataFrame:
    """``topic``, ``key`` and ``value`` (bytes) of keyed updates. A deleted key has a null value."""
    result = next(c for c in updates.columns if c in TOPICS)
    topic, key, wire = TOPICS[result]
    return updates.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), wire(F.col(result)).alias("value"))


def publish_records(out: Publisher, batch: int, updates: dict[str, DataFrame]) -> None:
    """The ``publish`` argument of the streaming jobs that writes topic records."""
    out.publish(batch, tables={name: (topic_records(rows), ["topic", "key"]) for name, rows in updates.items()})


def topic_contents(spark: SparkSession, out: str) -> list[DataFrame]:
    """The last value of every key in each output of topic records, without deleted keys."""
    seen = published(spark, out)
    return [seen.read(name).where("value IS NOT NULL") for name in seen.outputs]
