"""Corpus summaries: distinct counts, heavy hitters and line-length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import normalized_terms, whitespace_tokens
from batchlens.operators import cooccurrence as co
from batchlens.operators import sketches as sk
from batchlens.operators import text_index as ti
from batchlens.sources.lines import read_lines, stopwords
from batchlens.sources.tables import STOPWORD_LINES, TEXT_LINES, table

LENGTH_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """One row: estimated distinct whitespace tokens and distinct normalized terms.

    Re-delivered copies repeat tokens that are already counted, so no de-duplication (and no
    shuffle of any kind) is needed: each task folds its tokens into two HyperLogLog sketches.
    """
    raw = table(spark, root, TEXT_LINES).select("text")
    words = raw.select(F.explode(whitespace_tokens("text")).alias("w"))
    terms = raw.select(F.explode(normalized_terms("text")).alias("t"))
    a = sk.approx_distinct(words, {"distinct_words": "w"})
    b = sk.approx_distinct(terms, {"distinct_terms": "t"})
    return a.select("distinct_words", b.select("distinct_terms").scalar().alias("distinct_terms"))


def approx_top_words(spark: SparkSession, root: str, share: float = 0.0045) -> DataFrame:
    """Tokens holding at least ``share`` of all token occurrences: ``word, est_count``."""
    lines = read_lines(table(spark, root, TEXT_LINES))
    return sk.frequent_items(lines.select(F.explode(whitespace_tokens("text")).alias("word")), "word", share)


def approx_pair_counts(spark: SparkSession, root: str, share: float = 0.00175,
                       window: int = 2) -> DataFrame:
    """Co-occurring pairs holding at least ``share`` of all pair counts: ``word_a, word_b,
    est_count``."""
    raw = table(spark, root, TEXT_LINES).select("line_id", "path", "byte_offset", "text")
    # Letter tokens hold no spaces, so a pair can be one string.
    pairs = co.window_pairs(raw, window).select(
        F.concat_ws(" ", F.least("word", "neighbor"), F.greatest("word", "neighbor")).alias("pair"))
    words = F.split("pair", " ")
    return sk.frequent_items(pairs, "pair", share).select(
        words[0].alias("word_a"), words[1].alias("word_b"), "est_count")


def approx_line_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """``q, length``: approximate quantiles of line length in UTF-8 bytes.

    Only ``line_id`` and the length cross the de-duplicating shuffle, not the text.
    """
    raw = table(spark, root, TEXT_LINES)
    lengths = (raw.select("line_id", F.octet_length("text").cast("long").alias("length"))
               .dropDuplicates(["line_id"]))
    return sk.quantiles(lengths, "length", LENGTH_QUANTILES)


def approx_document_frequency(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Terms found in at least ``share`` of the documents: ``term, est_docs``."""
    lines = read_lines(table(spark, root, TEXT_LINES))
    tf = ti.term_frequency(lines, stopwords(table(spark, root, STOPWORD_LINES)))
    docs = ti.document_frequency(tf)
    total_docs = lines.select("doc").distinct().agg(F.count("*"))
    return (sk.heavy_hitters(docs, "docs", share, total_docs)
            .select("term", F.col("docs").alias("est_docs")))
