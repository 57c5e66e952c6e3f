"""Structured Streaming jobs over delivered corpus lines.

Each job reads a folder (or file) of delivered-line Parquet files as a stream. Re-delivered
copies are dropped by a keyed de-duplication on ``line_id`` held in the checkpointed state
store, so a restart neither loses nor double-counts a line; results go to fault-tolerant sinks
(a Parquet file sink, or an idempotent change log for aggregations). The ``run_*`` helpers drive
a stream to the end of its current input (``availableNow``), which is how a scheduled job uses
these queries; the same query with a processing-time trigger runs continuously.

Event time: hourly windows count every line with a non-NULL ``loaded_at`` however late it
arrives, so no watermark drops data; the window state is one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import whitespace_tokens
from batchlens.session import fresh_dir, is_file
from batchlens.streaming.changelog import changelog_writer, latest
from batchlens.sources.tables import TEXT_LINES

DEFAULT_NEEDLE = "https://docs.example.invalid/"


def line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from the Parquet files at ``source``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if is_file(spark, source):
        # A single file: stream its folder, restricted to that file name.
        folder, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder or "/"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source)


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``word, count`` over a line stream, each ``line_id`` counted once."""
    once = lines.select("line_id", "text").dropDuplicates(["line_id"])
    return (once.select(F.explode(whitespace_tokens("text")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def grep_stream(lines: DataFrame, needle: str) -> DataFrame:
    """Matching lines of a stream, each ``line_id`` once: ``line_id, path, offset, text``."""
    hits = lines.filter(F.col("text").contains(F.lit(needle)))
    return (hits.select("line_id", "path", F.col("byte_offset").alias("offset"), "text")
            .dropDuplicates(["line_id"]))


def hourly_token_stream(lines: DataFrame) -> DataFrame:
    """Per UTC hour of ``loaded_at``: ``window_start, window_end, lines, tokens``."""
    dated = lines.filter(F.col("loaded_at").isNotNull()).select(
        "line_id", "loaded_at", F.size(whitespace_tokens("text")).cast("long").alias("ntok"))
    once = dated.dropDuplicates(["line_id"])
    return (once.groupBy(F.window("loaded_at", "1 hour"))
            .agg(F.count("*").alias("lines"), F.sum("ntok").alias("tokens"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "lines", "tokens"))


def _run_update(query: DataFrame, checkpoint: str, log: str) -> None:
    q = (query.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(changelog_writer(log))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_word_count(spark: SparkSession, source: str, workdir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Drive the word-count stream over the input present now; return the current counts."""
    _run_update(word_count_stream(line_stream(spark, source, files_per_trigger)),
                f"{workdir}/checkpoint", f"{workdir}/counts")
    return latest(spark, f"{workdir}/counts", ["word"], "word string, count long")


def run_grep(spark: SparkSession, source: str, workdir: str, needle: str = DEFAULT_NEEDLE,
             files_per_trigger: int | None = None) -> DataFrame:
    """Drive the grep stream into a Parquet file sink (exactly-once); return the sink's rows."""
    query = grep_stream(line_stream(spark, source, files_per_trigger), needle)
    q = (query.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{workdir}/checkpoint")
         .option("path", f"{workdir}/matches")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(query.schema).parquet(f"{workdir}/matches")


def run_hourly_tokens(spark: SparkSession, source: str, workdir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Drive the hourly stream; return ``window_start, window_end, lines, tokens``."""
    _run_update(hourly_token_stream(line_stream(spark, source, files_per_trigger)),
                f"{workdir}/checkpoint", f"{workdir}/hours")
    return latest(spark, f"{workdir}/hours", ["window_start"],
                  "window_start timestamp, window_end timestamp, lines long, tokens long").select(
        "window_start", "window_end", "lines", "tokens")


def _source(root: str) -> str:
    return f"{root.rstrip('/')}/{TEXT_LINES}.parquet"


def streaming_word_count(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Running whitespace-token counts over the corpus lines read as a stream."""
    return run_word_count(spark, _source(root), workdir or fresh_dir(spark, "stream-words"))


def streaming_grep(spark: SparkSession, root: str, needle: str = DEFAULT_NEEDLE,
                   workdir: str | None = None) -> DataFrame:
    """Corpus lines containing a literal substring, appended exactly once to a Parquet table."""
    return run_grep(spark, _source(root), workdir or fresh_dir(spark, "stream-grep"), needle)


def streaming_hourly_token_counts(spark: SparkSession, root: str,
                                  workdir: str | None = None) -> DataFrame:
    """Lines and whitespace tokens per UTC hour of load time, over a stream of corpus lines."""
    return run_hourly_tokens(spark, _source(root), workdir or fresh_dir(spark, "stream-hours"))


__all__ = ["line_stream", "word_count_stream", "grep_stream", "hourly_token_stream",
           "run_word_count", "run_grep", "run_hourly_tokens", "streaming_word_count",
           "streaming_grep", "streaming_hourly_token_counts"]
