"""Search for batches of queries: ranked by relevance, or word for word.

Queries are a DataFrame ``query`` (a number) and ``text``. They are joined with the corpus as a
table, so a batch of any size is answered in one pass; it is broadcast only if a check finds it small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.joins import bounded_broadcast
from batchlens.functions.text import normalized_terms
from batchlens.operators.cooccurrence import lines_with_following
from batchlens.operators.text_index import remove_stopwords
from batchlens.session import ensure_checkpoint_dir
from batchlens.working_tables import WorkingTables

SATURATION = 1.2   # how soon further occurrences of a term stop to count
LENGTH_SHARE = 0.75  # how much of a document's length is held against it
KNOWN_PHRASES = 10_000  # most phrases whose terms are sent to each task


def query_terms(queries: DataFrame, stop: DataFrame) -> DataFrame:
    """``query, term``: each query's distinct terms, made as those of documents."""
    terms = queries.select("query", F.explode(normalized_terms("text")).alias("term"))
    return remove_stopwords(terms, stop).distinct()


def ranked_search(tf: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant documents of each query: ``query, position, doc, score``.

    ``tf`` has ``term, doc, tf`` and ``terms`` has ``query, term``. A document needs one term of the
    query, not all. Its score sums, over the query's terms in it, a weight that falls with the number
    of documents holding the term, times an occurrence count that saturates and is set against the
    document's length (Okapi BM25). Scores are rounded to 6 decimals; equal ones rank by name.

    Document lengths are one aggregation of ``tf``. Apart from that only occurrences of query terms
    are read on, and each task keeps its ``k`` best documents of a query before they are shuffled.
    The terms and their weights, one row per query and term, are read several times; each is computed
    once and checkpointed, as queries may come from a costly plan.
    """
    ensure_checkpoint_dir(tf.sparkSession)
    terms = terms.checkpoint()
    lengths = tf.groupBy("doc").agg(F.sum("tf").alias("length"))
    corpus = lengths.agg(F.count("*").alias("n_docs"), F.avg("length").alias("mean_length"))
    asked = bounded_broadcast(terms.select("term").distinct())
    postings = tf.join(asked, "term", "left_semi")
    spread = postings.groupBy("term").agg(F.count("*").alias("docs"))
    rarity = F.log(1 + (F.col("n_docs") - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    weights = terms.join(spread, "term").join(F.broadcast(corpus)).select(
        "query", "term", "mean_length", rarity.alias("rarity")).checkpoint()
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    gain = F.col("rarity") * (SATURATION + 1) * F.col("tf") / (F.col("tf") + norm)
    scores = (postings.join(lengths, "doc").join(bounded_broadcast(weights), "term")
              .groupBy("query", "doc").agg(F.round(F.sum(gain), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (scores.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
            .select("query", "position", "doc", "score"))


def _runs(lengths: list[int], terms_at: dict[int, list[list[str]]] | None):
    """Runs of so many terms in each line: ``line_id, path, offset, pos, length, phrase``.

    ``terms_at`` has, for each length, the terms that a run may have at each of its places.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = batch.column("reach")
            terms, counts = reach.flatten().dictionary_encode(), reach.value_lengths().to_numpy()
            codes, line = terms.indices.to_numpy(), np.repeat(np.arange(len(counts)), counts)
            ends = np.cumsum(counts)
            pos = np.arange(len(codes)) - (ends - counts)[line]
            own = pos < batch.column("ntok").to_numpy()[line]
            for length in lengths:
                at = np.flatnonzero(own & (pos + length <= counts[line]))
                for place, known in enumerate(terms_at[length] if terms_at else ()):
                    fits = pc.is_in(terms.dictionary, pa.array(known, pa.string())).to_numpy(zero_copy_only=False)
                    at = at[fits[codes[at + place]]]
                phrase = pc.binary_join_element_wise(
                    *(terms.dictionary.take(pa.array(codes[at + place])) for place in range(length)), " ")
                rows = batch.select(["line_id", "path", "offset"]).take(pa.array(line[at]))
                yield pa.record_batch([*rows.columns, pa.array(pos[at], pa.int32()), pa.array(np.full(len(at), length, np.int32)),
                                       phrase], names=["line_id", "path", "offset", "pos", "length", "phrase"])
    return run


def phrase_search(raw: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every place where a phrase occurs word for word: ``query, line_id, pos, path, offset``.

    ``raw`` is a table of delivered lines. A phrase's terms must follow each other in one file with no
    term between them; line ends, digits and punctuation don't matter. The place is that of the
    first term: its line, and its number among the line's terms, from 0.

    Every line knows the terms after it as far as the longest phrase reaches, so runs of terms are
    compared where they are read. Up to ``KNOWN_PHRASES`` phrases, a run is only made where each of its terms
    stands at that place of some phrase; of more phrases, all runs are joined with them.
    """
    wanted = phrases.select("query", normalized_terms("text").alias("terms")).filter(F.size("terms") > 0)
    wanted = WorkingTables(raw.sparkSession, "phrases").save("wanted", wanted.select(
        "query", F.size("terms").alias("length"), F.array_join("terms", " ").alias("phrase")))
    lengths = sorted(r[0] for r in wanted.select("length").distinct().collect())
    terms_at = None
    if wanted.count() <= KNOWN_PHRASES:
        known = wanted.select("length", F.posexplode(F.split("phrase", " ")).alias("place", "term")).groupBy(
            "length", "place").agg(F.collect_set("term").alias("terms")).orderBy("length", "place").collect()
        terms_at = {length: [r.terms for r in known if r.length == length] for length in lengths}
    lines = lines_with_following(raw, max(lengths, default=1) - 1, normalized_terms)
    found = lines.select("line_id", "path", "offset", "ntok", F.concat("tokens", "follow").alias("reach")).mapInArrow(
        _runs(lengths, terms_at), "line_id long, path string, offset long, pos int, length int, phrase string")
    return found.join(bounded_broadcast(wanted), ["length", "phrase"]).select("query", "line_id", "pos", "path", "offset")
