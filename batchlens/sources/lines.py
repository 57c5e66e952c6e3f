"""Corpus lines: delivered line tables, raw text files, documents and the stop list.

A *lines* DataFrame has the columns ``line_id, path, doc, offset, text``: one row per line of a
file, ``doc`` the file's base name and ``offset`` the byte offset at which the line starts.

Delivered line tables may hold re-delivered copies of a line (same ``line_id``, identical row).
:func:`read_lines` drops them with one shuffle keyed on ``line_id``. (Jobs that need a file's
lines in order drop copies inside their own ordering shuffle instead; see
:mod:`batchlens.operators.cooccurrence`.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.text import STOPWORD_TOKEN, base_name, extract_all, utf8_length
from batchlens.session import absolute_path


def delivered_lines(raw: DataFrame) -> DataFrame:
    """Rename a delivered-lines table to the lines layout (copies not yet removed)."""
    return raw.select(
        "line_id", "path", base_name("path").alias("doc"),
        F.col("byte_offset").alias("offset"), "text",
        *([F.col("loaded_at")] if "loaded_at" in raw.columns else []),
    )


def read_lines(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Each delivered line once: ``line_id, path, doc, offset, text`` (+ ``loaded_at``).

    Copies share their ``line_id`` and are identical rows, so removing whole-row duplicates is
    exact; as a plain ``distinct`` it runs as a hash aggregation (partial before the shuffle)
    instead of sorting the text by ``line_id``.
    """
    lines = delivered_lines(raw)
    if not keep_loaded_at and "loaded_at" in lines.columns:
        lines = lines.drop("loaded_at")
    return lines.distinct()


def read_documents(raw: DataFrame) -> DataFrame:
    """One row per file: ``path, doc, text, lines``; lines joined by LF in offset order.

    Files are never merged, even when base names repeat. Copies of a line are identical rows, so
    collecting each file's lines as a set removes them inside the same (partially aggregated)
    shuffle that gathers the file: the text crosses the network once. A document is one row, so
    a single file must fit in a task's memory; everything else is spread by path.
    """
    lines = delivered_lines(raw)
    parts = F.array_sort(F.collect_set(F.struct("offset", "line_id", "text")))
    return (lines.groupBy("path")
            .agg(F.first("doc").alias("doc"), parts.alias("parts"))
            .select("path", "doc",
                    F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"),
                    F.size("parts").cast("long").alias("lines")))


def stopwords(stop_lines: DataFrame) -> DataFrame:
    """The stop list as distinct ``term`` rows: every whitespace-separated word, as written."""
    return (stop_lines.select(F.explode(extract_all("text", STOPWORD_TOKEN)).alias("term"))
            .distinct())


def read_text_files(spark: SparkSession, paths: str | list[str], with_offsets: bool = True,
                    below: str | None = None) -> DataFrame:
    """Lines of plain UTF-8 text files: ``line_id, path, doc, offset, text`` (offset in bytes).

    ``paths`` are files, or folders that are read with all below them. Ids ascend within a file. With
    ``below``, paths start after that folder.

    Reads with ``lineSep="\\n"`` so a CR of a CRLF file stays in the value and counts in the
    byte length; the offset is a two-level running sum of line lengths, first within each file
    split (in scan order) and then over the splits of a file. Both levels read the same shuffle, so
    that files are read once. A trailing CR is stripped last.
    In folders, files whose names start with ``_`` or ``.`` are skipped, as Spark's own markers have such
    names; to list one is an error.
    """
    hidden = [p for p in ([paths] if isinstance(paths, str) else paths)
              if p.rstrip("/").rsplit("/", 1)[-1].startswith(("_", "."))]
    if hidden:
        raise ValueError(f"names that start with _ or . can't be read: {hidden}")
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    # file_path is a URI; decode percent-escapes so names with spaces read as written.
    decoded = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    if below is None:
        path = F.regexp_replace(decoded, r"^file:(//)?", "")
    else:
        path = F.substring(F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""),
                           F.lit(len(absolute_path(spark, below)) + 1), F.lit(2 ** 31 - 1))
    lines = df.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value"),
    )
    doc, text = base_name("path").alias("doc"), F.regexp_replace("value", r"\r\z", "").alias("text")
    if not with_offsets:
        return lines.select("line_id", "path", doc, text)
    length = utf8_length("value") + F.lit(1)
    in_split = Window.partitionBy("path", "split_start").orderBy("line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ended = lines.repartition("path", "split_start").withColumn("end", F.sum(length).over(in_split))
    splits = ended.groupBy("path", "split_start").agg(F.max("end").alias("split_bytes"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("path", "split_start",
                           F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0)).alias("base"))
    return (ended.join(splits, ["path", "split_start"])
            .select("line_id", "path", doc, (F.col("base") + F.col("end") - length).cast("long").alias("offset"), text))
