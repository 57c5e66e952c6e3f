"""Reply trees as conversations. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from batchlens.llm import chat_format as c

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, tree int, up int"


def branches(spark, rows, **options):
    out = c.format_trees(spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA), **options)
    return out.select("*", c.read_turns("formatted").alias("read"),
                      c.read_learned("formatted", "learn_spans").alias("learned")).collect()


def test_every_branch_by_score(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 1.0), (1, 3, 1, "assistant", "bad", -1.0),
            (1, 4, 2, "user", "thanks", 0.0), (1, 5, 2, None, None, None), (None, 1, 9, "user", "orphan", 0.0),
            (1, None, 1, "user", "no id", 5.0), (1, 3, 1, "assistant", "bad", -1.0),
            (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (3, 3, 2, "user", "reply to it", 0.0)]
    got = {(r.tree_id, r.rank): [(t.role, t.text) for t in r.read] for r in branches(spark, rows)}
    start = [("user", "q"), ("assistant", "good")]
    assert got == {(1, 1): [*start, ("user", "thanks")], (1, 2): [*start, ("", "")],
                   (1, 3): [("user", "q"), ("assistant", "bad")], (None, 1): [("user", "orphan")]}
    assert len(branches(spark, rows, branches=1)) == 2
    assert branches(spark, []) == []


def test_control_strings_come_back(spark):
    texts = ["<|end|>\n<|start|>", "<\\|", "<\\\\|end|>", "x<", "|>", "\\", "é🙂<", "", "</s>[INST] ok [/INST]",
             "$1 \\$ <", "<<|", "long <| " * 20000]
    rows = [(0, i, i - 1, "assistant" if i % 2 else "<|user|>", t, 0.0) for i, t in enumerate(texts)]
    row, = branches(spark, rows)
    assert [t.text for t in row.read] == texts
    assert [t.role for t in row.read[:2]] == ["<|user|>", "assistant"]
    assert row.learned == "".join(texts[1::2])
    assert row.formatted.count("<|") == 3 * len(texts)


def test_whole_table(spark, odd_tables):
    table = spark.read.parquet(f"{odd_tables}/conversations.parquet")
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append(r)
    expected = {}
    for conv, rows in turns.items():
        rows.sort(key=lambda r: [(x is not None, x) for x in (r.turn, r.role, r.text)])
        said = "".join(f"{r.role or ''}\n{r.text or ''}\n" for r in rows)
        learned = "".join(r.text or "" for r in rows if r.role == "assistant")
        expected[conv] = (len(rows), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                          hashlib.sha256(learned.encode()).hexdigest())
    assert {r.conv_id: tuple(r)[1:5] for r in c.conversation_digests(table).collect()} == expected
