"""Small document tables, with all texts made up for the tests."""

import os
import sys

import pytest

sys.path[:0] = [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))),
                os.path.dirname(os.path.dirname(os.path.abspath(__file__)))]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string, row int, doc string, copies int"
POEM = "the quick brown fox jumps over the lazy dog while seven wizards juggle boxing gloves "
LONG = " ".join(f"word{i * 7919 % 1000} of{i % 13}" for i in range(3000))
TEXTS = [(1, POEM * 3 + "first end"), (2, POEM * 3 + "second end"), (3, (POEM * 3 + "first end").replace(" ", "\n")),
         (4, None), (5, ""), (6, " \t\n"), (7, "short"), (8, LONG), (9, LONG + " tail"), (9, LONG + " tail"),
         (None, "nobody owns this line\nshort"), (10, "nobody owns this line\n\nNobody owns this line \nélan vital ▁ 日本"),
         (11, "Nobody OWNS this line"), (12, "a a a a a a a a a a a a a a a")]


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Writes (id, text) rows as a documents table whose extra columns have names that joins might use."""
    def write(rows):
        path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
        spark.createDataFrame([(i, t, "en", ["b", "a", None][n % 3], 0, "x", n, "y", 5) for n, (i, t) in enumerate(rows)],
                              SCHEMA).coalesce(2).write.parquet(path)
        return os.path.dirname(path)
    return write


@pytest.fixture(scope="session")
def folder(table):
    return table(TEXTS)


@pytest.fixture(scope="session")
def empty(table):
    return table([])
