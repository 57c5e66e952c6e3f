"""The three tokenizers and file-name handling on hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchlens.functions.text import base_name, letter_tokens, normalized_terms, utf8_length, \
    whitespace_tokens


def test_tokenizers(spark):
    # A made-up line mixing tabs, a form feed, a no-break space, digits, accents and emoji.
    text = ("  Hello,\tWORLD!\fna\u00efve 42x caf\u00e9\u00a0bar \U0001F600 "
            "\u03a9\u03bc\u03ad\u03b3\u03b1  ")
    df = spark.createDataFrame([(text,)], "text string")
    r = df.select(whitespace_tokens("text").alias("ws"), normalized_terms("text").alias("nt"),
                  letter_tokens("text").alias("lt"), utf8_length("text").alias("n")).first()
    assert r.ws == ["Hello,", "WORLD!", "na\u00efve", "42x", "caf\u00e9\u00a0bar", "\U0001F600",
                    "\u03a9\u03bc\u03ad\u03b3\u03b1"]
    assert r.nt == ["hello", "world", "na", "ve", "x", "caf", "bar"]
    assert r.lt == ["Hello", "WORLD", "na", "ve", "x", "caf", "bar"]
    assert r.n == len(text.encode("utf-8"))


def test_empty_and_blank_lines(spark):
    df = spark.createDataFrame([("",), (" \t ",)], "text string")
    rows = df.select(F.size(whitespace_tokens("text")).alias("n")).collect()
    assert [r.n for r in rows] == [0, 0]


def test_base_name_keeps_case_and_spaces(spark):
    df = spark.createDataFrame([("/corpus/h/d/a b.txt",), ("/corpus/h/d/Notes.txt",),
                                ("/corpus/h/d/100%.txt",)], "path string")
    assert [r[0] for r in df.select(base_name("path")).collect()] == ["a b.txt", "Notes.txt",
                                                                     "100%.txt"]
