"""Streams over folders, ranking runs that were broken off, and command-line values."""

from __future__ import annotations

from batchlens.plans import cli, graph_jobs, text_jobs
from batchlens.session import fresh_dir
from batchlens.streaming import corpus_streams


def test_streams_read_folders_like_files(spark, small_tables):
    root = fresh_dir(spark, "tables")
    lines = spark.read.parquet(f"{small_tables}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{root}/text_lines.parquet")
    got = corpus_streams.run_word_count(spark, f"{root}/text_lines.parquet", fresh_dir(spark, "work"), 1)
    expected = text_jobs.word_count(spark, small_tables)
    assert expected.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_broken_run_goes_on_and_keeps_all_pages(spark):
    # Made-up pages, one with a tab in its name, which no state line can hold.
    page = '&lttitle&gt{}&lt/title&gt&lttext xml:space="preserve"&gt[[B]] and more&lt/text&gt'
    root, output = fresh_dir(spark, "tables"), fresh_dir(spark, "rank")
    spark.createDataFrame([(1, "d", page.format("A\tA")), (2, "d", page.format("C"))],
                          "line_id long, dump_file string, line string").write.parquet(f"{root}/wiki_dump_lines.parquet")
    for half_done in ("Data0", "Data2", "FinalRank"):
        spark.createDataFrame([("half a li",)], "value string").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"{output}/{half_done}")
    expected = graph_jobs.pagerank_driver_job(spark, root, steps=3).collect()
    assert graph_jobs.pagerank_driver_job(spark, root, output, 3).collect() == expected
    assert graph_jobs.pagerank_driver_job(spark, root, output, 3).collect() == expected
    assert spark.read.text(f"{output}/FinalRank").count() == len(expected)


def test_graph_without_links_converges(spark):
    from batchlens.operators.pagerank import pagerank_until_converged
    state = spark.createDataFrame([("a", 1.0, [])], "page string, rank double, links array<string>")
    assert pagerank_until_converged(state, max_steps=5).count() <= 1


def test_command_line_values(spark, small_tables):
    one = cli.run_job(spark, "term_search_and", small_tables, None, {"terms": "the"})
    assert one.count() == text_jobs.term_search_and(spark, small_tables, ["the"]).count()
    output = fresh_dir(spark, "cli")
    assert cli.run_job(spark, "word_count", small_tables, output).count() == spark.read.parquet(output).count() > 0
