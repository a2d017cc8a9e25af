from pyspark.sql import functions as F

from keyflow.functions.text import joined_text, mentions_any, record_id, space_tokens

# Cases of lower-casing and splitting on single spaces.
TOKEN_CASES = [
    ("Red red RED", ["red", "red", "red"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\nb c,", ["a\nb", "c,"]),
    ("a \n", ["a", "\n"]),
    ("Straße İstanbul ΣΟΦΙΑΣ", ["straße", "i̇stanbul", "σοφιας"]),
    ("tab\there", ["tab\there"]),
]


def test_space_tokens(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES] + [(None,)], "s string")
    got = [r[0] for r in df.select(space_tokens(F.col("s"))).collect()]
    assert got[:-1] == [want for _, want in TOKEN_CASES]
    assert got[-1] is None


def test_space_tokens_match_python_split(spark):
    texts = ["x  y z ", "  lead", "trail   ", "mid  dle", "ÀB cD", " ", "a"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(space_tokens(F.col("s"))).collect()]
    for text, tokens in zip(texts, got):
        want = text.lower().split(" ")
        if text != "":
            while want and want[-1] == "":
                want.pop()
        assert tokens == want


def test_mentions_any_whole_words(spark):
    terms = ["bitcoin", "usa", "politics", "sport", "soccer"]
    cases = [("Buy #Bitcoin now", True), ("soccer's best", True), ("bitcoins", False),
             ("sports fans", False), ("usability", False), ("U.S.A.", False),
             ("USA!", True), ("politics_x", False), ("x POLITICS", True), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(mentions_any(F.col("t"), terms)).collect()]
    assert got == [want for _, want in cases]


def test_joined_text_and_record_id(spark):
    df = spark.createDataFrame([("1234", "Warsaw", "t", 0, 7), ("1234", None, "t", 0, 8)],
                               "p string, c string, topic string, part int, off long")
    rows = df.select(joined_text(F.col("p"), F.col("c")),
                     record_id(F.col("topic"), F.col("part"), F.col("off"))).collect()
    assert [tuple(r) for r in rows] == [("1234 -> Warsaw", "t_0_7"), ("1234 -> null", "t_0_8")]


def test_space_tokens_random_lines(spark):
    import random
    rnd = random.Random(11)
    alphabet = [" ", " ", " ", "\t", "\n", "a", "B", "ß", "İ", "Σ", "ς", "é", "🙂", ",", "x"]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(space_tokens(F.col("s"))).collect()]
    for text, tokens in zip(lines, got):
        want = text.lower().split(" ")
        if text != "":
            while want and want[-1] == "":
                want.pop()
        assert tokens == want, repr(text)
