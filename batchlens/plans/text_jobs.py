"""Corpus jobs: read the delivered lines of a table folder, index them, optionally write text.

Each job takes ``(spark, root)`` -- the folder holding ``text_lines.parquet`` and
``stopword_lines.parquet`` -- plus its own parameters, and returns its result DataFrame. Jobs
with a text layout write it to the folder ``output``, which must not exist yet, or else to a new
folder below the shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions import formats
from batchlens.functions.text import NORMALIZED_TERM
from batchlens.operators import text_index as ti
from batchlens.operators.search import phrase_search, query_terms, ranked_search
from batchlens.operators.similarity import document_similarity as similar_documents
from batchlens.session import ensure_checkpoint_dir, fresh_dir
from batchlens.sources.lines import delivered_lines, read_documents as documents_of, read_lines as lines_of, \
    read_text_files, stopwords
from batchlens.sources.sinks import read_written_lines, write_chunks as chunk_sink, write_result
from batchlens.sources.tables import STOPWORD_LINES, TEXT_LINES, table

DEFAULT_NEEDLE = "https://docs.example.invalid/"
DEFAULT_CHUNK_LINES = 1000


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return lines_of(table(spark, root, TEXT_LINES))


def _stop(spark: SparkSession, root: str) -> DataFrame:
    return stopwords(table(spark, root, STOPWORD_LINES))


def _tf(spark: SparkSession, root: str) -> DataFrame:
    return ti.term_frequency(_lines(spark, root), _stop(spark, root))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus line once: ``line_id, path, doc, offset, text``."""
    return _lines(spark, root)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus file as one row: ``path, doc, text, lines``."""
    return documents_of(table(spark, root, TEXT_LINES))


def file_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-file line, byte and token counts with first load time, for corpus monitoring."""
    return ti.file_statistics(table(spark, root, TEXT_LINES))


def whitespace_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every whitespace token occurrence: ``line_id, doc, pos, word``."""
    return ti.whitespace_tokens(_lines(spark, root))


def normalized_terms(spark: SparkSession, root: str, pattern: str = NORMALIZED_TERM) -> DataFrame:
    """Every lowercased ASCII-letter term occurrence: ``line_id, doc, pos, term``."""
    return ti.normalized_terms(_lines(spark, root), pattern)


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Normalized term occurrences without stop words: ``line_id, doc, pos, term``."""
    return ti.remove_stopwords(ti.normalized_terms(_lines(spark, root)), _stop(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count of each non-stop term per document: ``term, doc, tf``."""
    return _tf(spark, root)


def term_totals(spark: SparkSession, root: str) -> DataFrame:
    """Corpus count of each non-stop term with its last document: ``term, last_doc, total``."""
    return ti.term_totals(_lines(spark, root), _stop(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents containing each non-stop term, and its total: ``term, docs, total``."""
    return ti.document_frequency(_tf(spark, root))


def tfidf_scores(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each non-stop term in each document: ``term, doc, tf, docs, tfidf``.

    ``tfidf = tf * ln(N / docs)`` with ``N`` the number of documents of the corpus (base names
    with at least one line) and ``docs`` the documents containing the term. The term
    frequencies are read twice (per-term counts, then the weights), so they are built once and
    checkpointed; ``N`` is the one number brought to the driver.
    """
    ensure_checkpoint_dir(spark)
    tf = _tf(spark, root).checkpoint(eager=True)
    corpus_docs = _lines(spark, root).select("doc").distinct().count()
    return ti.tfidf(tf, corpus_docs)


def frequency_index(spark: SparkSession, root: str) -> DataFrame:
    """Per-term postings ``(doc, tf)`` sorted by doc, with the total: ``term, postings, total``."""
    return ti.frequency_index(_tf(spark, root))


def frequency_index_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The frequency index, written as ``term<TAB><doc,tf>;...;<total,n>.`` lines."""
    result = ti.frequency_index(_tf(spark, root))
    return write_result(result, formats.postings_line("term", "postings", "total"), output)


def inverted_index_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Corpus count per non-stop term labelled with its last document; ``term#doc<TAB>total``."""
    result = ti.term_totals(_lines(spark, root), _stop(spark, root))
    return write_result(result, formats.term_doc_total("term", "last_doc", "total"), output)


def top_terms_with_postings(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-stop terms with postings: ``rank, term, postings, total``."""
    return ti.top_terms_with_postings(_tf(spark, root), k)


def default_query_terms(tf: DataFrame, positions=(10, 20)) -> DataFrame:
    """Terms at the given 1-based positions of the totals ranking (total desc, term asc)."""
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"))
    best = ti.top_terms(totals, max(positions))
    return best.filter(F.col("rank").isin(list(positions))).select("term")


def term_search_and(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Documents containing every query term, scored by their summed counts: ``doc, score``.

    Without ``terms`` the query is the terms ranked 10th and 20th by corpus count; the term
    frequencies then serve both the query and the search, so they are built once and
    checkpointed.
    """
    tf = _tf(spark, root)
    if terms is not None:
        query = spark.createDataFrame([(t.lower(),) for t in terms], "term string")
    else:
        ensure_checkpoint_dir(spark)
        tf = tf.checkpoint(eager=True)
        query = default_query_terms(tf)
    return ti.term_search_and(tf, query)


def _batch(spark: SparkSession, queries: dict[int, str] | DataFrame) -> DataFrame:
    return queries if isinstance(queries, DataFrame) else spark.createDataFrame(
        list(queries.items()), "query int, text string")


def ranked_search_job(spark: SparkSession, root: str, queries: dict[int, str] | DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant documents for each of a batch of queries: ``query, position, doc, score``.

    ``queries`` gives each query's number and text, as a table for large batches. A document needs only
    one of a query's terms.
    """
    ensure_checkpoint_dir(spark)
    return ranked_search(_tf(spark, root).checkpoint(), query_terms(_batch(spark, queries), _stop(spark, root)), k)


def phrase_search_job(spark: SparkSession, root: str, phrases: dict[int, str] | DataFrame) -> DataFrame:
    """Every place where a phrase of the batch occurs word for word: ``query, line_id, pos, path, offset``."""
    return phrase_search(table(spark, root, TEXT_LINES), _batch(spark, phrases))


def text_folder_load_job(spark: SparkSession, root: str, paths: list[str] = ()) -> DataFrame:
    """Lines of the text files below ``root``: ``line_id, path, doc, offset, text``.

    ``paths`` limits them to these files and folders below ``root``. The column ``path`` starts there.
    """
    root = root.rstrip("/")
    return read_text_files(spark, [f"{root}/{p.strip('/')}" for p in paths] or root, below=root)


def document_similarity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each document's ``k`` most similar documents by shared term counts:
    ``doc, position, other_doc, dot``."""
    return similar_documents(_tf(spark, root), k)


def location_index(spark: SparkSession, root: str) -> DataFrame:
    """Flat location index: ``word, doc, offset, n``."""
    return ti.location_index(_lines(spark, root))


def location_index_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per word, every ``(doc, offset)`` occurrence sorted; ``word<TAB>doc#offset;...`` lines."""
    result = ti.location_index_lists(delivered_lines(table(spark, root, TEXT_LINES)))
    return write_result(result, formats.locations("word", "locations"), output)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each whitespace token: ``word, count``."""
    return ti.word_count(_lines(spark, root))


def word_count_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Word counts, written as ``word<TAB>count`` lines."""
    result = ti.word_count(_lines(spark, root))
    return write_result(result, formats.key_value("word", "count"), output)


def grep_lines(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Lines containing a literal substring: ``line_id, path, offset, text``.

    The substring filter runs before the de-duplicating shuffle, so only matching lines move.
    """
    raw = table(spark, root, TEXT_LINES).filter(F.col("text").contains(F.lit(needle)))
    return lines_of(raw).select("line_id", "path", "offset", "text")


def grep_export_job(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE,
                    lines_per_file: int = DEFAULT_CHUNK_LINES,
                    output: str | None = None) -> DataFrame:
    """Matching lines exported into files of at most ``lines_per_file`` lines each."""
    result = grep_lines(spark, root, needle).select("line_id", "path", "text")
    return write_result(result, "text", output, lines_per_file)


def write_chunks(spark: SparkSession, root: str, lines_per_file: int = DEFAULT_CHUNK_LINES,
                 output: str | None = None, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Write the matching lines into files of at most N lines; ``file, text`` read back.

    Without ``output`` a fresh folder below the session's shared folder is used.
    """
    target = output or fresh_dir(spark, "chunks")
    chunk_sink(grep_lines(spark, root, needle).select("text"), "text", target, lines_per_file)
    return read_written_lines(spark, target)
