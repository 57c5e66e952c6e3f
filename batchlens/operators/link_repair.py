"""Suggest existing pages for links that lead nowhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.working_tables import WorkingTables


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def _pieces(name: Column, lengths: Column, edits: int, shift: int) -> Column:
    """(length, piece, part): for each of ``lengths``, where a name of that length has its pieces.

    ``shift`` is how far apart the same part may stand in two names.
    """
    def parts(length: Column, piece: Column) -> Column:
        start = _piece_start(length, piece, edits + 1)
        size = _piece_start(length, piece + 1, edits + 1) - start
        starts = F.filter(F.sequence(start - shift, start + shift),
                          lambda at: (at >= 0) & (at + size <= F.length(name)))
        return F.transform(starts, lambda at: F.struct(
            length.alias("length"), piece.alias("piece"), F.substr(name, at + 1, size).alias("part")))
    return F.array_distinct(F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(
        F.sequence(F.lit(0), F.lit(edits)), lambda piece: parts(length, piece))))))


def near_names(names: DataFrame, titles: DataFrame, edits: int) -> DataFrame:
    """``name, title, distance`` for all pairs at most ``edits`` characters apart.

    A title is cut into ``edits + 1`` pieces. So many edits leave one piece whole, and move it by at most
    ``edits`` places. Names and titles therefore meet by length and piece, and only those pairs are
    compared; none is missed, and the number of pieces doesn't depend on how long names are.

    A name has far more pieces than its size in a file suggests, so neither side may be broadcast.
    """
    length = F.length("title")
    by_piece = titles.select("title", F.inline(_pieces(F.col("title"), F.array(length), edits, 0)))
    lengths = F.sequence(F.greatest(F.lit(0), F.length("name") - edits), F.length("name") + edits)
    wanted = names.select("name", F.inline(_pieces(F.col("name"), lengths, edits, edits)))
    return (wanted.join(by_piece.hint("merge"), ["length", "piece", "part"])
            .select("name", "title", F.levenshtein("name", "title", edits).alias("distance"))
            .filter("distance >= 0"))


def suggest_titles(links: DataFrame, titles: DataFrame, greatest_distance: int = 2) -> DataFrame:
    """``target, in_links, suggestion, distance`` for every target of ``links`` (dst) that is no title.

    The suggestion is the title with the fewest characters to insert, delete or replace; the smallest
    of equals. It is NULL if no title lies within ``greatest_distance``.
    """
    tables = WorkingTables(links.sparkSession, "link-repair")
    titles = tables.save("titles", titles.select("title").distinct())
    broken = tables.save("broken", links.groupBy(F.col("dst").alias("target")).agg(F.count("*").alias("in_links"))
                         .join(titles.withColumnRenamed("title", "target"), "target", "left_anti"))
    best = near_names(broken.select(F.col("target").alias("name")), titles, greatest_distance).groupBy(
        F.col("name").alias("target")).agg(F.min(F.struct("distance", "title")).alias("best"))
    return broken.join(best, "target", "left").select(
        "target", "in_links", F.col("best.title").alias("suggestion"), F.col("best.distance").alias("distance"))
