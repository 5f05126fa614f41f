"""Hand-derived cases for entity decoding and each token class."""

import pytest
from pyspark.sql import functions as F
from cohort_text.functions.text import tokenize, tokenize_text

TOKEN_CASES = [
    ("RT @Ann_B: Hello, World!", ["rt", "@ann_b", ":", "hello", ",", "world", "!"]),
    ("See https://t.co/AbC1 NOW", ["see", "https://t.co/AbC1", "now"]),
    ("http://a.io/x#Top", ["http://a.io/x", "#top"]),
    ("https:/…", ["https", ":/", "…"]),
    ("Nice :D (-:", ["nice", ":d", "(-:"]),
    ("call 555-123-4567", ["call", "555-123-4567"]),
    ("a <B>x</B>", ["a", "<b>", "x", "</b>"]),
    ("#Go #a", ["#go", "#", "a"]),
    ("don't re-run", ["don't", "re-run"]),
    ("café élan abc123", ["caf", "é", "élan", "abc", "123"]),
    ("3.14 1,000,000", ["3.14", "1,000", ",", "000"]),
    ("8:30 10:30", ["8:", "30", "10:30"]),
    ("wait . . . ok...", ["wait", ". . .", "ok", "..."]),
    ("Q &amp; A", ["q", "&", "amp", ";", "a"]),
    ("Q &amp; A &gt; B", ["q", "and", "a", ">", "b"]),
    ("x &amp; &bogus;", ["x", "and", "&", "bogus", ";"]),
    ("&#72;i &#x48;", ["hi", "&", "#x48", ";"]),
    ("&#38;lt;3", ["<", "3"]),
    ("x&#65279;y", ["x", "\ufeff", "y"]),
    ("", []),
    ("  \t\n ", []),
    ("RT @Ann_B: Hi :D", ["rt", "@ann_b", ":", "hi", ":d"]),
    ("+1 (555) 123-4567 ok", ["+1 (555) 123-4567", "ok"]),
    ("Go HTTPS://Ex.COM/A?b=C!", ["go", "HTTPS://Ex.COM/A?b=C!"]),
    ("<a href=http://X.io>", ["<a href=http://X.io>"]),
    ("İstanbul KELVIN", ["i̇stanbul", "kelvin"]),
    ("ΟΔΟΣ ΣΑΣ", ["οδος", "σας"]),
    ("ｆｕｌｌ ＡＢＣ １２３", ["ｆｕｌｌ", "ａｂｃ", "１２３"]),
    ("emoji 😀😀 end", ["emoji", "😀", "😀", "end"]),
    ("&#128512; &#55357; &#1114112;", ["😀", "&", "#55357", ";", "&", "#1114112", ";"]),
]


def test_spark_tokens_match_hand_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r.i: list(r.tokens) for r in df.select("i", tokenize_text(F.col("t")).alias("tokens")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i][0]


def test_preserve_case(spark):
    df = spark.createDataFrame([("Nice :D",)], "t string")
    assert df.select(tokenize_text(F.col("t"), preserve_case=True)).first()[0] == ["Nice", ":D"]


def test_long_url_and_dot_runs_are_single_tokens(spark):
    url = "http://x.io/" + "a" * 40000
    dots = "." * 40000
    spaced = ". " * 20000 + "."
    df = spark.createDataFrame([(url,), (dots,), (spaced,)], "t string")
    got = [list(r[0]) for r in df.select(tokenize(F.col("t"), preserve_case=True)).collect()]
    assert got == [[url], [dots], [spaced]]
