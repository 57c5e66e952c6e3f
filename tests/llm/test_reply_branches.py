"""Ranked branches of reply trees against a plain walk down each tree."""

from __future__ import annotations

from collections import defaultdict

from batchlens.llm.chat_format import reply_paths
from batchlens.llm.reply_branches import ranked_branches, reply_branches
from batchlens.working_tables import WorkingTables

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score long"


def plain(rows: list[tuple]) -> dict:
    replies = defaultdict(list)
    for conv, message, parent, role, text, score in rows:
        replies[conv, parent].append(((score is None, -(score or 0), message), message, (role, text)))
    found = {}
    for conv in {r[0] for r in rows}:
        waiting, position = [(m, []) for m in sorted(replies[conv, None], reverse=True)], 0
        while waiting:
            (_, message, said), before = waiting.pop()
            path, more = [*before, said], sorted(replies[conv, message], reverse=True)
            waiting += [(m, path) for m in more]
            if not more:
                position += 1
                found[conv, position] = (message, path)
    return found


def by_operator(table) -> dict:
    rows = table.collect()
    found = {(r.conv_id, r.position): (r.leaf_id, [tuple(m) for m in r.messages]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_odd_trees(spark):
    rows = [  # made up: ties, unscored and deleted messages, a late parent, a missing one, a ring, two openings
        (1, 5, None, "user", "hi", 0), (1, 2, 5, "assistant", None, 3), (1, 3, 5, "assistant", "", 3), (1, 4, 5, "user", "x\ny", None),
        (1, 6, 5, "assistant", "bad", -9), (1, 7, 3, "user", "ok", 1), (1, 8, 99, "user", "lost", 9), (1, 9, 8, "user", "lost", 9),
        (1, 10, 11, "user", "ring", 1), (1, 11, 10, "user", "ring", 1), (1, 12, 10, "user", "to ring", 1), (1, 13, None, "system", "b", 4),
        (2, 20, 5, "user", "parent in another conversation", 1), (3, 30, None, "user", "alone", None)]
    rows += [(4, i, i - 1 if i > 100 else None, "user", str(i), 1) for i in range(100, 400)]
    table = spark.createDataFrame(rows, MESSAGES)
    found = ranked_branches(table)
    assert found.columns == ["conv_id", "position", "leaf_id", "messages"]
    assert by_operator(found) == plain(rows)
    assert ranked_branches(table.limit(0)).count() == 0


def test_whole_table(spark, small_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/reply_messages.parquet").select(
        *[c.split()[0] for c in MESSAGES.split(", ")]).collect()]
    assert by_operator(reply_branches(spark, small_tables)) == plain(rows)


def test_rings_end_with_the_longest_chain(spark):
    """Made-up messages: a chain of four, two that reply to each other, one reply to those, many single ones."""
    replies = [(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 6), *((n, None) for n in range(8, 300))]
    messages = spark.createDataFrame([(0, n, parent) for n, parent in replies], "tree int, node long, parent long")
    tables = WorkingTables(spark, "rings")
    paths = {(r.leaf, r.node) for r in reply_paths(messages, tables).collect()}
    assert paths == {(4, n) for n in range(1, 5)} | {(n, n) for n in range(8, 300)}
    assert len([name for name in tables.saved if name.startswith("jumps")]) <= 4
