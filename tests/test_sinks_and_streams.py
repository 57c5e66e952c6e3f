"""Text sinks keep every row and honour file caps; streams agree with the batch jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from batchlens.plans import graph_jobs, relation_jobs, text_jobs
from batchlens.plans.cli import jobs, main
from batchlens.sources.sinks import read_written_lines, write_chunks, write_result
from batchlens.streaming import corpus_streams, incremental


def same_rows(a, b) -> bool:
    """Whether two DataFrames hold the same multiset of rows."""
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_write_chunks_caps_files_and_keeps_every_line(spark, scratch):
    # Made-up lines with repeats and an empty line.
    texts = [f"line {k % 37}" for k in range(250)] + [""]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    write_chunks(df, "text", scratch, 40)
    back = read_written_lines(spark, scratch).collect()
    assert Counter(r.text for r in back) == Counter(texts)
    assert max(Counter(r.file for r in back).values()) <= 40


def test_write_chunks_job(spark, small_tables, scratch):
    got = text_jobs.write_chunks(spark, small_tables, lines_per_file=3, output=scratch)
    want = text_jobs.grep_lines(spark, small_tables).select("text")
    assert Counter(r.text for r in got.collect()) == Counter(r.text for r in want.collect())
    assert max(Counter(r.file for r in got.collect()).values(), default=0) <= 3


def test_relation_records_round_trip(spark, odd_tables, scratch):
    rows = relation_jobs.write_records(spark, odd_tables, output=scratch)
    written = Counter(r.text for r in read_written_lines(spark, scratch).collect())
    assert written == Counter(r[0] for r in rows.select(rows.columns[-1]).collect())


def test_graph_written_and_parsed_back(spark, small_tables, scratch):
    state = graph_jobs.graph_build_job(spark, small_tables, output=scratch)
    back = graph_jobs.read_state_folder(spark, f"{scratch}/Data0")
    key = ["page", F.col("rank").cast("double").alias("rank"), F.array_join("links", ",")]
    assert same_rows(back.select(*key), state.select(*key))


def test_streaming_word_count_equals_batch(spark, odd_tables, scratch):
    stream = corpus_streams.streaming_word_count(spark, odd_tables, workdir=scratch)
    batch = text_jobs.word_count(spark, odd_tables)
    assert same_rows(stream, batch)


def test_streaming_grep_equals_batch(spark, odd_tables, scratch):
    stream = corpus_streams.streaming_grep(spark, odd_tables, workdir=scratch)
    batch = text_jobs.grep_lines(spark, odd_tables)
    assert sorted(stream.collect()) == sorted(batch.collect())


def test_streaming_restart_adds_nothing(spark, odd_tables, scratch):
    first = corpus_streams.streaming_word_count(spark, odd_tables, workdir=scratch).collect()
    again = corpus_streams.streaming_word_count(spark, odd_tables, workdir=scratch).collect()
    assert sorted(first) == sorted(again)


def test_incremental_index_equals_batch_and_survives_rerun(spark, odd_tables, scratch):
    merged = incremental.incremental_index_merge(spark, odd_tables, batches=3, location=scratch)
    batch = text_jobs.term_frequency(spark, odd_tables)
    assert same_rows(merged, batch)
    rerun = incremental.incremental_index_merge(spark, odd_tables, batches=3, location=scratch)
    assert same_rows(rerun, batch)


def test_command_line_runs_a_job(spark, small_tables, scratch, capsys):
    assert main(["--list"], spark=spark) == 0
    assert "word_count_job" in capsys.readouterr().out
    assert main(["word_count_job", "--tables", small_tables, "--output", scratch],
                spark=spark) == 0
    lines = read_written_lines(spark, scratch)
    words = dict(r.text.split("\t") for r in lines.collect())
    exact = {r.word: str(r["count"]) for r in text_jobs.word_count(spark, small_tables).collect()}
    assert words == exact
    assert "selection_job" in jobs()


def test_incremental_index_redoes_broken_off_batches_and_merges_parts(spark, scratch):
    # Made-up lines; the third batch delivers a line of the first one again, and one is empty of terms.
    def batch(*rows):
        return spark.createDataFrame([(i, f"/corpus/{doc}", 0, text, None) for i, doc, text in rows],
                                     "line_id long, path string, byte_offset long, text string, loaded_at timestamp")

    index = incremental.IncrementalTermIndex(spark, scratch, spark.createDataFrame([("the",)], "term string"))
    assert index.current().collect() == []
    batches = [batch((1, "a", "the red apple"), (2, "b", "red red")), batch((3, "a", "...")), batch(),
               batch((4, "a", "apple plum"), (1, "a", "the red apple"), (4, "a", "apple plum"))]
    # An attempt that wrote its part but broke off before the commit.
    index._write(spark.createDataFrame([("red", "a", 9)], incremental.INDEX_SCHEMA), spark.range(1, 2).toDF("line_id"))
    for number, lines in enumerate(batches):
        assert index.apply(number, lines)
        assert not index.apply(number, lines)
    assert sorted(map(tuple, index.current().collect())) == [
        ("apple", "a", 2), ("plum", "a", 1), ("red", "a", 1), ("red", "b", 2)]
    assert len(index.parts()) < len(batches)


def test_results_are_kept_as_a_table_in_order(spark, scratch):
    numbers = spark.range(0, 5000, 1, 7).select((F.col("id") * 37 % 5000).alias("n"))
    kept = write_result(numbers, F.col("n").cast("string"), scratch, order=[F.desc("n")])
    assert kept.inputFiles()  # a Parquet table, not a checkpoint of rows
    assert [r.n for r in kept.collect()] == list(range(4999, -1, -1))
    parts = sorted(spark.read.text(scratch).inputFiles())
    assert [int(r.value) for part in parts for r in spark.read.text(part).collect()] == list(range(4999, -1, -1))
