"""The index of every word's places."""

from __future__ import annotations

from batchlens.operators import text_index
from batchlens.sources.lines import delivered_lines


def test_places_in_order_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(text_index, "BLOCK_BYTES", 8)
    # Made-up lines: two files of one name, a copied line, a word twice in a line.
    rows = [(1, "/a/x", 20, "b a"), (2, "/a/x", 0, "a a"), (3, "/b/x", 3, "a"), (4, "/b/w", 9, "a"), (1, "/a/x", 20, "b a")]
    raw = spark.createDataFrame(rows, "line_id long, path string, byte_offset long, text string")
    lists = text_index.location_index_lists(delivered_lines(raw))
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the text once, the places once
    assert {r.word: [tuple(place) for place in r.locations] for r in lists.collect()} == {
        "a": [("w", 9), ("x", 0), ("x", 0), ("x", 3), ("x", 20)], "b": [("x", 20)]}
