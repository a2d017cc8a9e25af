"""Token counts of whole texts, by looking up the lengths of their pre-tokens.

The tokenizer drops white space, so no token reaches over it: the pre-tokens between white
space can be counted on their own and added up. Their lengths are looked up in two tiers. A
compact table of frequent pre-tokens goes to every task. The others are encoded where they
occur, once for each worker process, which remembers them. No pre-token is ever shuffled.

The frequent pre-tokens are taken from a bounded number of documents. They save work and
never change a count, since every length is the one that the tokenizer gives.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from keyflow.llm.rows import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 16_000  # of each
FREQUENT = 50_000
REMEMBERED = 500_000
LONGEST_REMEMBERED = 48  # bytes


class Lengths(dict):
    """Tokens of each pre-token: the frequent ones to begin with, then those met so far.

    Forgets the latter when full. Long pre-tokens hardly repeat and aren't kept."""

    def __init__(self, tokenizer: str, frequent: bytes, lengths: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = dict(zip(frequent.split(), lengths))
        self.update(self.frequent)

    def __missing__(self, pre_token: bytes) -> int:
        length = len(self.tokenizer.encode(pre_token.decode(), add_special_tokens=False))
        if len(pre_token) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = length
        return length

    def of_text(self, text: bytes) -> int:
        return sum(map(self.__getitem__, text.split()))


@cache
def lengths(tokenizer: str, frequent: bytes, counts: bytes) -> Lengths:
    """One table for each tokenizer and Python process."""
    return Lengths(tokenizer, frequent, counts)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, by default that in the folder named by ``TOKENIZER_DIR``.

    The tokenizer has to drop white space."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    if len(tokenizer.encode(" \n a \t", add_special_tokens=False)) != len(tokenizer.encode("a", add_special_tokens=False)):
        raise ValueError("pre-tokens can only be counted apart if the tokenizer drops white space")
    return content


def frequent_pre_tokens(docs: DataFrame, tokenizer: str, documents: int = SAMPLE_DOCUMENTS, most: int = FREQUENT) -> tuple[bytes, bytes]:
    """At most ``most`` pre-tokens that are frequent in ``documents`` documents, joined by
    spaces, and the number of tokens of each as one byte."""
    text = F.col("text").cast("binary")
    # reads no more files than it takes to find the documents, some 30 MB at most
    some = docs.select(text.alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES).limit(documents).collect()
    found = Counter(p for row in some for p in bytes(row["text"]).split() if len(p) <= LONGEST_REMEMBERED)
    known = Lengths(tokenizer, b"", b"")
    top = [p for p, n in found.most_common(most) if n > 1]
    return b" ".join(top), bytes(known[p] for p in top)  # so short a pre-token has few tokens


def token_counts(docs: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``, whether it has more than ``limit``
    tokens, in place of its other columns but ``doc_id``.

    Special strings inside a text count as one token, as the tokenizer treats them. A null or
    empty text has no bytes and no tokens. Every row keeps its own result."""
    tokenizer = read_tokenizer(tokenizer_path)  # a few megabytes, sent along with the tasks
    frequent, counts = frequent_pre_tokens(docs, tokenizer)

    @arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        known = lengths(tokenizer, frequent, counts)
        return pa.array(np.fromiter((known.of_text(t.as_py() or b"") for t in texts), np.int64, len(texts)))

    text = F.col("text").cast("binary")
    return docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                       count(text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts(read_table(spark, folder, "documents"))
