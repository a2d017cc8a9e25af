"""Filters, classifiers, mixing, tokens and the stages that use them."""

import re
import time
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from comparing import data_dir
from keyflow.llm import mixing, quality_model, quality_rules, toxicity, url_filter
from keyflow.llm.rows import read_table
from keyflow.llm.sentencepiece_codec import Codec, encoded_documents, piece_scores, read_model
from keyflow.llm.text_stats import text_stats
from llm.conftest import TEXTS


def slow_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_stats_match_slow_version():
    for text in [t for _, t in TEXTS] + ["a b c a b c", "x\nx\n\n\nx", "# | é\x0b<"]:
        assert text_stats(None if text is None else text.encode())[:5] == slow_stats(text), text


def test_rules_and_their_effects(spark, folder):
    ledger = quality_rules.rule_ledger(read_table(spark, folder, "documents"))
    rows = ledger.collect()
    effects = {r["rule"]: r for r in quality_rules.rule_effects(ledger, "strict-1").collect()}
    for bit, rule in enumerate(quality_rules.RULES):
        assert effects[rule]["failed"] == sum(r["failures"] >> bit & 1 for r in rows)
        assert effects[rule]["alone"] == sum(r["failures"] == 1 << bit for r in rows)
    docs = read_table(spark, folder, "documents")
    for kept in (quality_rules.keep_good_documents(docs), quality_rules.keep_good_documents(docs, ledger=ledger)):
        assert kept.columns == docs.columns and kept.count() == sum(r["failures"] == 0 for r in rows) > 0
    texts = Counter((i, *slow_stats(t)) for i, t in TEXTS)
    verdicts = quality_rules.document_quality(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in verdicts) == texts
    for r in verdicts:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert r["kept"] == (r["failures"] == 0) and not (r["kept"] and r["base_failed"])
        assert (r["only_reason"] is not None) == (r["failures"].bit_count() == 1)


@pytest.mark.parametrize("url, expected", [
    ("http://a.b.net/en/1", ("net/", "block")), ("https://www.Example.NET/en/2?x", ("example.net/en/", "allow")),
    ("http://myexample.net/en/", ("net/", "block")), ("http://example.com/de/#a", ("example.com/de/", "block")),
    ("http://example.com/en/", (None, "allow")), ("x://a.org/fr/", ("org/fr/", "allow")), ("http://net", (None, "allow")),
    ("http://www.cheap-pills.example.com/", (None, "block")), (None, (None, "allow")), ("no address", (None, "allow"))])
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(1, url), (2, "http://other.net/")], "page_id long, url string")
    row = url_filter.judge_urls(pages).where("page_id = 1").first()
    assert (row["rule"], row["verdict"]) == expected


def test_many_url_rules_match_brute_force(spark):
    def site(n):  # made-up sites
        return f"shop{n % 70_001}.example{n % 7}.{['com', 'org', 'net'][n % 3]}/" + ["", "en/", "a.b", r"x\E("][n % 4]
    rules = spark.range(100_000).select(F.udf(site)("id").alias("site"), F.when(F.col("id") % 5 == 0, "allow").otherwise("block").alias("action"))
    urls = [f"https://{['', 'www.', 'not'][n % 3]}{site(n * 37)}{n % 2 * 'en/1'}?q" for n in range(3000)]
    pages = spark.createDataFrame(list(enumerate([*urls, None, "https://"])), "page_id long, url string")
    known = {}
    for n in range(100_000):
        known[site(n)] = max(known.get(site(n), ""), "allow" if n % 5 == 0 else "block")

    def judged(url):
        host, slash, path = (url or "").removeprefix("https://").split("?")[0].partition("/")
        labels = host.split(".")
        fits = [rule for i in range(len(labels)) for end in range(len(path) + 1)
                if (rule := ".".join(labels[i:]) + slash + path[:end]) in known]
        best = max(fits, key=lambda rule: (len(rule), rule), default=None)
        return best, known.get(best, "allow")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.site_rules(rules)).collect()}
    assert got == dict(enumerate(map(judged, [*urls, None, "https://"]))) and len({v for _, v in got.values()}) == 2


def test_mix_meets_targets(spark):
    plan = mixing.mixed_sizes(spark, data_dir("sf0.01")).collect()
    sources = {r["source"]: (r["source_size"], r["target"]) for r in plan}
    total = sum(s for s, _ in sources.values())
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(sorted(sources))}
    open_shares = {round(t / weights[s], 3) for s, (size, t) in sources.items() if t < 2 * size}
    assert len(open_shares) == 1  # what is not full shares by weight
    for source, (size, target) in sources.items():
        rows = [r for r in plan if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows) - target) <= max(r["size"] for r in rows)
    assert all(r["taken"] <= 2 * r["size"] for r in plan)


@pytest.mark.parametrize("query, label, least", [(quality_model.scored_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, query, label, least):
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    tested = query(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    assert tested.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_toxic_texts_are_found_in_every_language(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    scores = toxicity.toxicity_scores(docs, labels).where("held_out")
    toxic = scores.join(labels.where("toxic = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = {r["lang"]: r["found"] for r in toxic.groupBy("lang").agg(F.avg("predicted").alias("found")).collect()}
    assert len(found) == 4 and min(found.values()) >= 0.8, found


def test_encoding_is_exact_and_best():
    from sentencepiece import sentencepiece_model_pb2
    codec, model = Codec(read_model()), sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(read_model())
    model.trainer_spec.model_type = 1  # the same pieces with the scores used, searched by the library
    for piece, score in zip(model.pieces, piece_scores(sentencepiece.SentencePieceProcessor(model_proto=read_model()))):
        piece.score = score
    unigram = model.SerializeToString()
    library, same = sentencepiece.SentencePieceProcessor(model_proto=unigram), Codec(unigram)

    def total(ids):
        return sum(library.get_score(i) for i in ids if not library.is_byte(i))
    for text in [t for _, t in TEXTS if t] + ["  two  spaces \n", "▁", "\x00￿🙂"]:
        ids = codec.encode(text)
        assert codec.decode(ids) == text
        if "▁" not in text:
            # the library adds scores in single precision, which can cost it the best one
            for found in (ids, same.encode(text)):
                assert total(found.tolist()) >= total(library.encode(text)) - 1e-3


def test_texts_take_as_many_pieces_as_the_library_gives(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    rows = encoded_documents(spark, data_dir("sf0.01")).where("n_tokens > 0")
    texts = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    pairs = [(r["n_tokens"], len(library.encode(r["text"]))) for r in rows.join(texts, "doc_id").collect()]
    assert sum(ours for ours, _ in pairs) == pytest.approx(sum(theirs for _, theirs in pairs), rel=0.01)


def test_long_stretches_take_time_in_proportion():
    codec = Codec(read_model())
    for text in ("ab\ua000" * 400_000, "x" * 1_200_000):  # the first has characters that no piece covers
        start = time.process_time()
        assert codec.decode(codec.encode(text)) == text
        assert time.process_time() - start < 30
    assert max(map(len, codec.known), default=0) <= 48


def test_documents_encode_exactly(spark, folder, empty):
    rows = encoded_documents(spark, folder).collect()
    assert len(rows) == len(TEXTS) and all(r["exact"] or r["tokens"] is None for r in rows)
    assert encoded_documents(spark, empty).count() == 0


def test_pipeline_stages_keep_columns(spark, folder, empty):
    import corpus_pipeline
    for place in (folder, empty):
        docs = read_table(spark, place, "documents")
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            path = f"{place}/{stage.__name__}"
            stage(spark, docs, place).write.parquet(path)
            docs = spark.read.parquet(path)
            assert docs.columns == columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, place).where("NOT exact").count() == 0
