"""Co-occurrence jobs over the corpus files of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.functions import formats
from batchlens.operators import cooccurrence as co
from batchlens.sources.sinks import write_result
from batchlens.sources.tables import TEXT_LINES, table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, TEXT_LINES).select("line_id", "path", "byte_offset", "text")


def letter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """ASCII-letter tokens numbered across each file: ``path, pos, word``."""
    return co.letter_tokens(_raw(spark, root))


def window_pairs(spark: SparkSession, root: str, window: int = 2) -> DataFrame:
    """Each letter token with its followers inside the window: ``path, pos, word, neighbor,
    distance``."""
    return co.window_pairs(_raw(spark, root), window)


def cooccurrence_job(spark: SparkSession, root: str, window: int = 2,
                     output: str | None = None) -> DataFrame:
    """Unordered pair counts within the window; ``count<TAB>word_a,word_b`` lines."""
    result = co.cooccurrence(_raw(spark, root), window)
    return write_result(result, formats.pair_count("count", "word_a", "word_b"), output)


def cooccurrence_full_tail(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Pair counts where every token gets all its following pairs (no end-of-file bound)."""
    return co.cooccurrence(_raw(spark, root), window, full_tail=True)


def cooccurrence_top_neighbors(spark: SparkSession, root: str, k: int = 5,
                               window: int = 2) -> DataFrame:
    """Each word's ``k`` most frequent co-occurring words: ``word, position, neighbor, count``."""
    return co.top_neighbors(co.cooccurrence(_raw(spark, root), window), k)


def cooccurrence_relative_frequency(spark: SparkSession, root: str,
                                    window: int = 2) -> DataFrame:
    """Share of each follower among a word's followers: ``word, neighbor, count, share``."""
    return co.relative_frequency(co.window_pairs(_raw(spark, root), window))
