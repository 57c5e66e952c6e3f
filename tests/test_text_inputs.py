"""Jobs over small made-up text files, with the lines they must write."""

from __future__ import annotations

from pathlib import Path

import pytest

from batchlens.plans import cooccurrence_jobs, graph_jobs, matrix_jobs, relation_jobs, text_jobs
from batchlens.sources.sinks import read_written_lines

PAGE = '&lttitle&gt{}&lt/title&gt&lttext xml:space="preserve"&gt{}&lt/text&gt'
FILES = {
    "person_lines/a b/left.csv": "1,ann,20,50.5\r\n2,bob,30,70\r\n2,bob,30,70.0\r\n3,cy,20,61.0\r\n4,di,41,55.0\r\n4,di,41,55.0\r\n",
    "person_lines/right.csv": "1,ann,20,50.5\n4,di,41,55.0\n5,ed,20,80.0\n6,flo,20,Infinity\n7,gus\n",
    "text_lines/doc1": "one fish\ntwo fish\n",
    "text_lines/doc2": "red Fish, blue fish fish\n",
    "stopword_lines/stop": "one Red\n",
    "wiki_dump_lines/dump.xml": "\n".join([PAGE.format("A", "[[B]] [[B#top]] [[C|see]]"), PAGE.format("B", "[[A]]"),
                                          PAGE.format("B", "[[A]]"), "no page"]),
    "left_matrix_lines/M_2_2/part": "1,1\t2\n1,2\t3\n2,1\t1\n2,2\t5\n2,2\t6\n9,9\t1\nx\n",
    "right_matrix_lines/N_2_1/part": "1,1\t10\n2,1\t1\n",
    "rank_snapshot_lines/Data4/part": "A\t1.0\tB\nB\t0.0\tA\nC\tInfinity\n",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("text")
    for name, content in FILES.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(folder)


JOBS = [
    (relation_jobs.selection_job, {"column": "age", "value": "20"}, ["1,ann,20,50.5", "1,ann,20,50.5", "3,cy,20,61.0", "5,ed,20,80.0"]),
    (relation_jobs.projection_job, {"column": "age"}, "20 20 20 20 30 30 41 41 41".split()),
    (relation_jobs.distinct_projection_job, {"column": "age"}, ["20", "30", "41"]),
    (relation_jobs.intersection_job, {}, ["1,ann,20,50.5", "2,bob,30,70.0"]),
    (relation_jobs.difference_job, {}, ["2,bob,30,70.0", "3,cy,20,61.0"]),
    (relation_jobs.natural_join_job, {}, ["ann,20,50.5,1,ann,20,50.5"] + 2 * ["di,41,55.0,4,di,41,55.0"]),
    (text_jobs.word_count_job, {}, ["Fish,\t1", "blue\t1", "fish\t4", "one\t1", "red\t1", "two\t1"]),
    (text_jobs.grep_export_job, {"needle": "Fish"}, ["red Fish, blue fish fish"]),
    (text_jobs.location_index_job, {}, ["Fish,\tdoc2#0", "blue\tdoc2#0", "fish\tdoc1#0;doc1#9;doc2#0;doc2#0",
                                        "one\tdoc1#0", "red\tdoc2#0", "two\tdoc1#9"]),
    (text_jobs.inverted_index_job, {}, ["blue#doc2\t1", "fish#doc2\t5", "red#doc2\t1", "two#doc1\t1"]),
    (text_jobs.frequency_index_job, {}, ["blue\t<doc2,1>;<total,1>.", "fish\t<doc1,2>;<doc2,3>;<total,5>.",
                                         "red\t<doc2,1>;<total,1>.", "two\t<doc1,1>;<total,1>."]),
    (matrix_jobs.matrix_multiply_job, {}, ["1,1\t23", "2,1\t10"]),
    (graph_jobs.pagerank_iteration_job, {}, ["A\t0.15000000000000002\tB", "B\t1.0\tA"]),  # 1 - 0.85 as a double
    (graph_jobs.rank_viewer_job, {}, ["0.0\tB", "1.0\tA"]),
]


@pytest.mark.parametrize("job, options, expected", JOBS, ids=[job.__name__ for job, _, _ in JOBS])
def test_written_lines(spark, root, scratch, job, options, expected):
    result = job(spark, root, output=scratch, **options)
    written = [row.text for row in read_written_lines(spark, scratch).collect()]
    assert sorted(written) == expected
    assert result.count() == len(expected)


def test_graph_job_writes_first_state(spark, root, scratch):
    graph_jobs.graph_build_job(spark, root, scratch)
    assert sorted(row.text for row in read_written_lines(spark, f"{scratch}/Data0").collect()) == [
        "A\t1.0\tB,B,C", "B\t1.0\tA"]
    assert [tuple(row) for row in graph_jobs.dangling_targets(spark, root).collect()] == [("C", 1)]
    assert [tuple(row) for row in graph_jobs.duplicate_titles(spark, root).collect()] == [("B", 2, 1)]


def test_cooccurrence_counts(spark, root, scratch):
    result = cooccurrence_jobs.cooccurrence_job(spark, root, output=scratch)
    assert read_written_lines(spark, scratch).count() == result.count() > 0


def test_rejected_lines_are_written(spark, root, scratch):
    relation_jobs.read_relation(spark, root, scratch)
    rejects = spark.read.parquet(scratch).select("line", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("6,flo,20,Infinity", "bad_number"), ("7,gus", "short_row")]


def test_offsets_count_carriage_returns(spark, root):
    from batchlens.sources.lines import read_text_files
    lines = read_text_files(spark, f"{root}/person_lines/a b").orderBy("offset").collect()
    assert [(row.doc, row.offset, row.text) for row in lines[:2]] == [
        ("left.csv", 0, "1,ann,20,50.5"), ("left.csv", 15, "2,bob,30,70")]
    assert lines[0].path.endswith("/a b/left.csv")


def test_text_folder(spark, tmp_path):
    files = {"corpus/a b/100%.txt": "one\r\n\r\n \ttwo \x0c\n", "corpus/a+b/100%.txt": "\nx\ry\n", "corpus/r\u00e9sum\u00e9.txt": "\u00e9\nz\n",
             "other/it.txt": "no\n"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content, newline="")
    found = text_jobs.text_folder_load_job(spark, f"{tmp_path}/", ["corpus"])
    assert found.columns == ["line_id", "path", "doc", "offset", "text"]
    rows = found.collect()
    assert len({r.line_id for r in rows}) == len(rows)
    assert sorted((r.path, r.doc, r.offset, r.text) for r in rows) == [
        ("/corpus/a b/100%.txt", "100%.txt", 0, "one"), ("/corpus/a b/100%.txt", "100%.txt", 5, ""),
        ("/corpus/a b/100%.txt", "100%.txt", 7, " \ttwo \x0c"), ("/corpus/a+b/100%.txt", "100%.txt", 0, ""),
        ("/corpus/a+b/100%.txt", "100%.txt", 1, "x\ry"), ("/corpus/r\u00e9sum\u00e9.txt", "r\u00e9sum\u00e9.txt", 0, "\u00e9"),
        ("/corpus/r\u00e9sum\u00e9.txt", "r\u00e9sum\u00e9.txt", 3, "z")]
    assert text_jobs.text_folder_load_job(spark, str(tmp_path)).count() == 8
    with pytest.raises(ValueError, match="_x"):
        text_jobs.text_folder_load_job(spark, str(tmp_path), ["_x"])


def test_offsets_in_split_files_read_once(spark, tmp_path):
    # Made up for the test: lines of many lengths, empty ones, CR LF and no final line end, over many splits.
    files = {"a+b %.txt": "".join("é" * (k % 7) + "x" * (k * k % 90) + ("\r\n" if k % 5 == 0 else "\n") for k in range(400)),
             "sub/a+b %.txt": "one\n\nlast", "empty.txt": ""}
    expected = []
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
        offset = 0
        for line in content.encode().splitlines(keepends=True):
            expected.append((f"/{name}", offset, line.decode().rstrip("\r\n")))
            offset += len(line)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = text_jobs.text_folder_load_job(spark, str(tmp_path))
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.path, r.offset, r.text) for r in rows) == sorted(expected)
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan text") == 1
