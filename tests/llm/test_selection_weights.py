"""Importance resampling, vector codes and token counts against plain versions.

All texts and vectors are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyflow.llm import importance, token_counts, vector_codes
from keyflow.llm.rows import read_table
from llm.conftest import LONG, POEM, TEXTS

ODD = [(20, "Straße ÉCOLE école\x00tab\tx9 — 日本 語"), (21, "A-a a_a A.a"), (22, "x " * 30), (23, "the lazy dog " * 12), (23, "the lazy dog " * 12)]
TARGET = [(1, "The lazy dog, the quick fox."), (2, None), (3, "école 日本")]


def brute_importance(docs, target):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for _, text in target for b in features(text)[1])
    s_all, t_all = corpus.total(), wanted.total()
    rows = []
    for doc_id, text in docs:
        n, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def test_importance_matches_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr(importance, "TEXTS_PER_STEP", 3)
    rows = TEXTS + ODD + [(100 + i, POEM * (i % 3 + 1) + f"number {i}") for i in range(40)]
    docs, target = (read_table(spark, table(r), "documents") for r in (rows, TARGET))
    got = [tuple(r)[:5] for r in importance.importance(docs, target).collect()]
    assert sorted(got, key=repr) == brute_importance(rows, TARGET)
    drawn = importance.resampled_documents(docs, target)
    assert drawn.columns == docs.columns
    assert Counter(r["doc_id"] for r in drawn.collect()) == Counter(r[0] for r in got if r[4])


def test_importance_of_empty_tables(spark, empty, folder):
    nothing, docs = (read_table(spark, f, "documents") for f in (empty, folder))
    assert importance.importance(nothing, docs).count() == 0
    assert importance.importance(docs, nothing).count() == len(TEXTS)


def brute_codes(vectors, parts=8, entries=16, rounds=6):
    kept = sorted((v for v in vectors if v[2] is not None and all(x is not None and math.isfinite(x) for x in v[2])),
                  key=lambda v: (v[0] is None, v[0] or 0, v[2]))
    whole = [[math.floor(4096 * float(np.float32(x))) for x in v[2]] for v in kept]
    width = len(whole[0]) // parts
    cut = [[tuple(w[p * width:(p + 1) * width]) for p in range(parts)] for w in whole]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(c[p], books[p])[1], []).append(c[p])
            for i, members in groups.items():
                books[p][i] = tuple(sum(column) // len(members) for column in zip(*members))
    rows = []
    for (vec_id, label, _), c in zip(kept, cut):
        found = [nearest(c[p], books[p]) for p in range(parts)]
        rows.append((vec_id, label, bytes(i for _, i in found), sum(d for d, _ in found)))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(rows, key=repr), digest


@pytest.mark.parametrize("count", [400, 7])
def test_codes_match_brute_force(spark, count, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_BYTES", 4000)
    random = np.random.default_rng(3)
    centres = random.normal(0, 0.3, (9, 16))
    vectors = [(i * 37 % 1000, [None, 1, 2][i % 3], (centres[i % 9] + random.normal(0, 0.05, 16)).astype(np.float32).tolist())
               for i in range(count)]
    # ties, repeated rows and ids, and vectors that cannot be coded
    vectors += [(None, 1, [0.0] * 16), (5000, 1, [0.25, -0.25] * 8), (5000, 1, [0.25, -0.25] * 8), (5001, 1, None),
                (5002, 1, [None] + [0.1] * 15), (5003, 1, [float("nan")] + [0.1] * 15), (5004, 1, [float("-inf")] + [0.1] * 15)]
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, label int, embedding array<float>, code string").repartition(3)
    codes, codebooks = vector_codes.compressed(table)
    got = sorted(((r["vec_id"], r["label"], bytes(r["code"]), r["error"]) for r in codes.collect()), key=repr)
    assert (got, vector_codes.codebook_digest(codebooks)) == brute_codes(vectors)
    by_id = {v[0]: v[2] for v in vectors if v[0] is not None}
    for vec_id, _, code, error in got:
        if vec_id is not None and vec_id < 1000:  # a component is off by less than one when floored
            assert np.sum((vector_codes.decoded(code, codebooks) - by_id[vec_id]) ** 2) * 4096**2 <= (error**0.5 + 4) ** 2


def test_bounds_spare_most_comparisons():
    random = np.random.default_rng(5)
    vectors = np.floor(random.normal(0, 1000, (16, 1, 8))[random.integers(0, 16, 3000)] + random.normal(0, 30, (3000, 1, 8)))
    first = vectors[:16].transpose(1, 0, 2)
    assignment, history = vector_codes.Assignment(3000, 1), first[None]
    compared = [assignment.update(vectors, history)]
    for _ in range(5):
        sums = assignment.sums(vectors, 16)
        history = np.concatenate((history, np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), history[-1])[None]))
        compared.append(assignment.update(vectors, history))
        assert np.array_equal(assignment.code[:, 0], vector_codes.squared_distances(vectors[:, 0], history[-1, 0]).argmin(1))
    assert compared[0] == 3000 and sum(compared[-3:]) < 3000


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, 1, None)], "vec_id long, label int, embedding array<float>")
    codes, codebooks = vector_codes.compressed(table)
    assert codes.count() == 0 and codebooks.size == 0


SPECIAL = ["<|endoftext|>", "a<|endoftext|>b <|startoftext|>", "<|endoftext|", "It's we'll 'S 'tis don't", "a b c\x85d\x1ce",
           "\x0b\x0c \r\n", "é ́x İstanbul ΣΑΣ ǅ", "١٢٣ ½ x²", "𐐀𐐨 👩‍👩‍👧 !!!???", "x" * 5000, "0" * 300]


def test_token_counts_are_those_of_the_library(spark, table, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    random = np.random.default_rng(8)
    pieces = [*SPECIAL[:9], " ", "\n", "a", "É", "'", "9", "<|", "|>", "the"]
    rows = TEXTS + [(i, "".join(random.choice(pieces, 30))) for i in range(200, 300)] + list(enumerate(SPECIAL, 300))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    got = Counter(tuple(r) for r in token_counts.document_tokens(spark, table(rows)).collect())
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in rows]
    assert got == Counter((*w, w[2] > 2048) for w in want)
    assert any(w[2] > 2048 for w in want) and len(LONG) > 0


def test_token_counts_of_an_empty_table(spark, empty):
    assert token_counts.document_tokens(spark, empty).count() == 0


def test_tokenizer_must_drop_white_space():
    with pytest.raises(ValueError):
        token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
