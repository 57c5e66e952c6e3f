"""Token streams, word counts and inverted indexes over a lines DataFrame.

Input everywhere is a *lines* DataFrame (``line_id, path, doc, offset, text``, each line once,
see :mod:`batchlens.sources.lines`). Aggregations are grouped on their natural keys and rely on
Spark's partial (map-side) aggregation, so a very frequent word or a document holding a large
share of the corpus is pre-counted in every task before the shuffle.

Posting-list outputs (``frequency_index``, ``location_index_lists``) hold a term's whole list in
one row, as their layout demands; the flat forms (``term_frequency``, ``location_index``) are the
ones to use when a single term may occur in a large part of a very large corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.joins import bounded_broadcast
from batchlens.session import ensure_checkpoint_dir
from batchlens.functions.text import NORMALIZED_TERM, normalized_terms as norm_expr, \
    whitespace_tokens as ws_expr

BLOCK_BYTES = 1 << 24  # offsets of a document that one task gathers


def whitespace_tokens(lines: DataFrame) -> DataFrame:
    """One row per whitespace token: ``line_id, doc, pos, word`` (pos 0-based in the line)."""
    return lines.select("line_id", "doc", F.posexplode(ws_expr("text")).alias("pos", "word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token: ``word, count``."""
    return (lines.select(F.explode(ws_expr("text")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def normalized_terms(lines: DataFrame, pattern: str = NORMALIZED_TERM) -> DataFrame:
    """One row per normalized term: ``line_id, doc, pos, term`` (pos 0-based in the line)."""
    return lines.select("line_id", "doc",
                        F.posexplode(norm_expr("text", pattern)).alias("pos", "term"))


def remove_stopwords(terms: DataFrame, stop: DataFrame, col: str = "term") -> DataFrame:
    """Drop rows whose ``col`` equals a stop word exactly; other duplicates stay.

    The stop list is broadcast only after its size is checked; a larger list stays a shuffle
    anti-join.
    """
    stop = stop.select(F.col("term").alias(col)).distinct()
    return terms.join(bounded_broadcast(stop), col, "left_anti").select(*terms.columns)


def term_frequency(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Count of each non-stop term in each document: ``term, doc, tf``."""
    terms = remove_stopwords(normalized_terms(lines).select("doc", "term"), stop)
    return terms.groupBy("term", "doc").agg(F.count("*").alias("tf"))


def term_totals(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Corpus count of each non-stop term with the greatest document containing it.

    ``term, last_doc, total`` in one aggregation over the term occurrences.
    """
    terms = remove_stopwords(normalized_terms(lines).select("doc", "term"), stop)
    return terms.groupBy("term").agg(F.max("doc").alias("last_doc"), F.count("*").alias("total"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, docs, total`` from term frequencies: documents containing a term, and its count."""
    return tf.groupBy("term").agg(F.count("*").alias("docs"), F.sum("tf").alias("total"))


def tfidf(tf: DataFrame, corpus_docs: int) -> DataFrame:
    """``term, doc, tf, docs, tfidf`` with ``tfidf = tf * ln(corpus_docs / docs)``.

    ``docs`` is the number of documents containing the term. It is an aggregate of ``tf`` (one row
    per term, partially aggregated) joined back on the term; a term found in very many documents
    meets a single row there, which adaptive execution can split or broadcast.
    """
    docs = tf.groupBy("term").agg(F.count("*").alias("docs"))
    weight = F.col("tf") * F.log(F.lit(float(corpus_docs)) / F.col("docs"))
    return tf.join(docs, "term").select("term", "doc", "tf", "docs", weight.alias("tfidf"))


def frequency_index(tf: DataFrame) -> DataFrame:
    """``term, postings, total``: each term's ``(doc, tf)`` list sorted by doc, with its total."""
    return (tf.groupBy("term")
            .agg(F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"),
                 F.sum("tf").alias("total")))


def top_terms(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms with the largest total (ties by term): ``rank, term, total``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its best ``k``), so
    only ``k`` rows per task reach the final merge; ranking ``k`` rows needs no shuffle.
    """
    best = totals.select("term", "total").orderBy(F.desc("total"), "term").limit(k)
    w = Window.orderBy(F.desc("total"), "term")
    return best.select(F.row_number().over(w).alias("rank"), "term", "total")


def top_terms_with_postings(tf: DataFrame, k: int = 100) -> DataFrame:
    """``rank, term, postings, total`` for the ``k`` most frequent terms.

    Totals are computed first; postings are then built only for the chosen ``k`` terms, joined
    through a broadcast of those ``k`` rows. The term frequencies are read twice, so they are
    built once and checkpointed to the session's shared folder.
    """
    ensure_checkpoint_dir(tf.sparkSession)
    tf = tf.select("term", "doc", "tf").checkpoint(eager=True)
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"))
    best = top_terms(totals, k)
    chosen = tf.join(F.broadcast(best.select("term")), "term")
    return (frequency_index(chosen).join(F.broadcast(best.select("rank", "term")), "term")
            .select(F.col("rank").cast("int").alias("rank"), "term", "postings", "total"))


def location_index(lines: DataFrame) -> DataFrame:
    """Flat location index: ``word, doc, offset, n`` (n = occurrences at that line offset)."""
    return (lines.select("doc", "offset", F.explode(ws_expr("text")).alias("word"))
            .groupBy("word", "doc", "offset").agg(F.count("*").alias("n")))


def location_index_lists(delivered: DataFrame) -> DataFrame:
    """``word, locations``: one ``(doc, offset)`` entry per occurrence, sorted by doc and offset.

    ``delivered`` may hold copies of lines. The text is shuffled once, by document and block of offsets, where
    copies are dropped and a word's places in the block become one row. Only these rows are shuffled
    by word: a document's name once, and a small number for each occurrence.
    """
    block = F.floor(F.col("offset") / F.lit(BLOCK_BYTES)).cast("long")
    lines = delivered.select("line_id", "path", "doc", "offset", "text", block.alias("block")) \
        .repartition("doc", "block").distinct()
    place = (F.col("offset") - F.col("block") * F.lit(BLOCK_BYTES)).cast("int")
    in_block = (lines.select("doc", "block", place.alias("place"), F.explode(ws_expr("text")).alias("word"))
                .groupBy("word", "doc", "block").agg(F.sort_array(F.collect_list("place")).alias("places")))
    grouped = (in_block.groupBy("word")
               .agg(F.sort_array(F.collect_list(F.struct("doc", "block", "places"))).alias("blocks")))
    expanded = F.flatten(F.transform("blocks", lambda b: F.transform(b["places"], lambda place: F.struct(
        b["doc"].alias("doc"), (b["block"] * F.lit(BLOCK_BYTES) + place).alias("offset")))))
    return grouped.select("word", expanded.alias("locations"))


def term_search_and(tf: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Documents containing every query term: ``doc, score`` (score = sum of their tf).

    ``query_terms`` is a small DataFrame of distinct ``term`` rows; it is broadcast after a size
    check, and the number of terms is a scalar subquery, so nothing is collected.
    """
    q = query_terms.select("term").distinct()
    needed = q.agg(F.count("*")).scalar()
    hits = tf.join(bounded_broadcast(q), "term")
    per_doc = hits.groupBy("doc").agg(F.count("*").alias("matched"), F.sum("tf").alias("score"))
    return (per_doc.filter(F.col("matched") == needed)
            .select("doc", F.col("score").cast("long").alias("score")))


def file_statistics(raw_lines: DataFrame) -> DataFrame:
    """Per file: ``path, doc, lines, bytes, tokens, last_offset, first_loaded_at``.

    Per-line measures are computed before copies are removed, so the de-duplicating shuffle
    carries a few numbers per line instead of its text.
    """
    measured = raw_lines.select(
        "line_id", "path", F.col("byte_offset").alias("offset"),
        F.octet_length("text").cast("long").alias("nbytes"),
        F.size(ws_expr("text")).cast("long").alias("ntokens"), "loaded_at")
    once = measured.dropDuplicates(["line_id"])
    return (once.groupBy("path")
            .agg(F.count("*").alias("lines"), F.sum("nbytes").alias("bytes"),
                 F.sum("ntokens").alias("tokens"), F.max("offset").alias("last_offset"),
                 F.min("loaded_at").alias("first_loaded_at"))
            .select("path", F.substring_index("path", "/", -1).alias("doc"), "lines", "bytes",
                    "tokens", "last_offset", "first_loaded_at"))


def grep_lines(lines: DataFrame, needle: str) -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring (no pattern syntax)."""
    return lines.filter(F.col("text").contains(F.lit(needle)))
