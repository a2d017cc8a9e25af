"""Counts over whole texts, for the quality rules and the quality classifier."""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = b"#*$%&|<>"
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
          "n_exclaims"]
_SPACE = b" \t\n\v\f\r"
_CAPITALS = ascii_uppercase.encode()
_LETTERS = _CAPITALS + _CAPITALS.lower()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    numbers = defaultdict(count().__next__)
    n = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = n[:-1] * len(numbers) + n[1:]
    if len(numbers) >= 1 << 21:  # three numbers no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + n[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(found) + shift] |= found
    return int(covered.sum())


def text_stats(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS`` for one UTF-8 text; all 0 for null.

    Words are separated by ASCII white space, lines by line feeds. A repeated line is
    one with a word that equals an earlier line. Letters and capitals are ASCII."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    solid = text.translate(None, _SPACE)
    # UTF-8 continuation bytes are -128 to -65 as signed numbers
    chars = int(np.count_nonzero(np.frombuffer(solid, np.int8) >= -64))
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(text) - len(text.translate(None, _LETTERS)),
            len(text) - len(text.translate(None, _CAPITALS)), text.count(b"!"))


STATS_TYPE = StructType([StructField(f, LongType()) for f in FIELDS])


@arrow_udf(STATS_TYPE)
def text_stats_of(texts: pa.Array) -> pa.Array:
    """``text_stats`` of a column of UTF-8 bytes."""
    counts = np.array([text_stats(t.as_py()) for t in texts], np.int64).reshape(-1, len(FIELDS))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T], names=FIELDS)
