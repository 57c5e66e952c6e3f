"""Job arguments from the command line, and what a run reports."""

from __future__ import annotations

import pytest

from batchlens.plans.cli import main, run_job


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    for name, text in {"person_lines/left.csv": "1,ann,20,50.5,\r\r\n2,bob,30,70\nbad\n", "text_lines/a": "red apples\n",
                       "text_lines/b": "plum\n", "stopword_lines/stop": "the\n"}.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text, newline="")
    return str(folder)


def test_lists_and_numbered_texts(spark, tables):
    found = run_job(spark, "project_distinct", tables, params={"columns": "name"})
    assert found.columns == ["name"] and {r.name for r in found.collect()} == {"ann", "bob"}
    found = run_job(spark, "ranked_search_job", tables, params={"queries": "1:red apples,7:plum", "k": "1"})
    assert {(r.query, r.doc) for r in found.collect()} == {(1, "a"), (7, "b")}


def test_counts_and_folders_are_told(spark, tables, tmp_path, caplog):
    assert main(["read_relation", "--tables", tables, f"quarantine={tmp_path}/rejects"], spark=spark) == 0
    assert f"2 lines accepted, 1 rejected and written to {tmp_path}/rejects" in caplog.text
