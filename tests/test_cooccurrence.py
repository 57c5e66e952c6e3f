"""Letter-token numbering and window pairs against a plain-Python count over the same lines."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.operators import cooccurrence as co

SCHEMA = "line_id long, path string, byte_offset long, text string"


def _rows():
    # Made-up files: a normal file, one re-delivered line, empty and letter-free lines, CRLF,
    # digits and accents splitting tokens, a one-token file and a file with no letters at all.
    a = ["The cat sat", "", "on the mat.", "12 -- 34", "Über naïve cat-dog", "x\r", "end"]
    rows, off = [], 0
    for k, t in enumerate(a):
        rows.append((100 + k, "/corpus/h/d/a.txt", off, t))
        off += len(t.encode()) + 1
    rows.append((103, "/corpus/h/d/a.txt", rows[3][2], a[3]))
    rows.append((200, "/corpus/h/e/a.txt", 0, "solo"))
    rows.append((300, "/corpus/h/e/b.txt", 0, "123 456"))
    rows.append((301, "/corpus/h/e/b.txt", 8, "!!"))
    return rows


def _brute_tokens(rows):
    files = {}
    seen = set()
    for line_id, path, off, text in rows:
        if line_id in seen:
            continue
        seen.add(line_id)
        files.setdefault(path, []).append((off, line_id, text))
    out = {}
    for path, lines in files.items():
        toks = []
        for _, _, text in sorted(lines):
            toks.extend(re.findall(r"[A-Za-z]+", text))
        out[path] = toks
    return out


def _brute_pairs(rows, window, full_tail=False):
    w = min(window, 20)
    pairs = Counter()
    for path, toks in _brute_tokens(rows).items():
        n = len(toks)
        if w <= 1:
            continue
        for i in range(n):
            if not full_tail and i > max(0, n - w + 1):
                continue
            for j in range(i + 1, min(n, i + w)):
                pairs[(path, i, toks[i], toks[j], j - i)] += 1
    return pairs


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def test_letter_tokens_numbered_across_lines(raw):
    got = {(r.path, r.pos, r.word) for r in co.letter_tokens(raw).collect()}
    want = {(p, i, t) for p, toks in _brute_tokens(_rows()).items() for i, t in enumerate(toks)}
    assert got == want


@pytest.mark.parametrize("window", [2, 4])
def test_numbering_with_tiny_blocks(raw, window):
    # Blocks of 8 bytes put nearly every line in its own block: positions, file totals and the
    # tokens following each line must still come out as one ordered pass over the file would.
    lines = co.numbered_lines(raw, window, block_bytes=8)
    files = _brute_tokens(_rows())
    got = {}
    for r in lines.select("path", "start", "tokens", "file_total", "follow").collect():
        toks = files[r.path]
        for k, t in enumerate(r.tokens):
            got[(r.path, r.start + k)] = t
        assert r.file_total == len(toks)
        after = r.start + len(r.tokens)
        assert list(r.follow) == toks[after:after + window - 1]
    want = {(p, i): t for p, toks in files.items() for i, t in enumerate(toks)}
    assert got == want


@pytest.mark.parametrize("window", [2, 3, 6])
def test_window_pairs_with_tiny_blocks(raw, window, monkeypatch):
    numbered = co.numbered_lines
    monkeypatch.setattr(co, "numbered_lines", lambda r, w=2: numbered(r, w, block_bytes=8))
    got = Counter(tuple(r) for r in co.window_pairs(raw, window)
                  .select("path", "pos", "word", "neighbor", "distance").collect())
    assert got == _brute_pairs(_rows(), window)


@pytest.mark.parametrize("window,full_tail", [(2, False), (3, False), (5, True), (25, False),
                                              (1, False)])
def test_window_pairs(raw, window, full_tail):
    got = Counter(tuple(r) for r in co.window_pairs(raw, window, full_tail)
                  .select("path", "pos", "word", "neighbor", "distance").collect())
    assert got == _brute_pairs(_rows(), window, full_tail)


def test_unordered_counts(raw):
    want = Counter()
    for (_, _, a, b, _), c in _brute_pairs(_rows(), 2).items():
        want[(min(a, b), max(a, b))] += c
    got = {(r.word_a, r.word_b): r["count"] for r in co.cooccurrence(raw, 2).collect()}
    assert got == dict(want)


def test_top_neighbors_and_shares(raw):
    counts = co.cooccurrence(raw, 3)
    top = co.top_neighbors(counts, 2).collect()
    assert all(1 <= r.position <= 2 for r in top)
    shares = co.relative_frequency(co.window_pairs(raw, 3))
    per_word = shares.groupBy("word").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in per_word)


def test_counted_pairs_are_no_rows_of_their_own(raw):
    plan = co.cooccurrence(raw, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_words_are_shuffled_as_plain_strings(raw):
    execution = co.cooccurrence(raw, 3)._jdf.queryExecution()
    nodes, shuffled = [execution.sparkPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffled.append(node.schema().simpleString())
    assert shuffled and not any("array" in columns for columns in shuffled)
    assert "hashpartitioning(pair" in execution.executedPlan().toString()


def test_lines_without_text_or_path_or_offset(spark):
    # Made up for the test: copies, an empty text and missing values.
    rows = [(1, "/a", 0, "x y"), (2, "/a", 4, None), (2, "/a", 4, None), (3, "/a", 5, ""), (4, "/a", 6, "z x"),
            (4, "/a", 6, "z x"), (5, None, 0, "p q"), (6, "/b", None, "m"), (7, "/b", 0, "n")]
    got = sorted(map(tuple, co.cooccurrence(spark.createDataFrame(rows, SCHEMA), 2, full_tail=True).collect()))
    assert got == [("m", "n", 1), ("x", "y", 1), ("x", "z", 1), ("y", "z", 1)]
    lines = co.numbered_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("path", "start")
    assert [(r.line_id, r.start, r.tokens, r.ntok) for r in lines.collect()] == [
        (1, 0, ["x", "y"], 2), (4, 2, ["z", "x"], 2), (6, 0, ["m"], 1), (7, 1, ["n"], 1)]
