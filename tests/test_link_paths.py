"""Link distances, islands and suggested titles against plain-Python versions."""

from __future__ import annotations

import random
from collections import Counter, deque

from batchlens.operators.link_paths import link_distances, link_islands, most_linked_page
from batchlens.operators.link_repair import near_names, suggest_titles
from batchlens.plans import graph_jobs


def graph(spark, links: dict):
    return spark.createDataFrame(list(links.items()), "page string, links array<string>")


def plain_distances(links: dict, start: str) -> dict:
    found, waiting = {start: 0}, deque([start])
    while waiting:
        page = waiting.popleft()
        for target in links.get(page, []):
            if target not in found:
                found[target] = found[page] + 1
                waiting.append(target)
    return {n: found.get(n) for n in {*links, *(t for targets in links.values() for t in targets)}}


def plain_islands(links: dict) -> dict:
    both = {n: set() for n in plain_distances(links, "")if n}
    for page, targets in links.items():
        for target in targets:
            both[page].add(target)
            both[target].add(page)
    islands = {}
    for name in sorted(both):
        if name not in islands:
            island = {n for n, d in plain_distances(both, name).items() if d is not None}
            islands |= {n: (name, len(island)) for n in island}
    return islands


LINKS = {"a": ["b", "b", "a", "Gone"], "b": ["c"], "c": ["a"], "C": ["a"], "alone": [], "x y": ["x_y"],
         "t0": ["t1"], "t1": ["t2"], "t2": ["t3"], "t3": ["t4"], "t4": ["t5"], "t5": ["c"]}


def test_distances(spark):
    state = graph(spark, LINKS)
    assert most_linked_page(state) == "a"
    for start in (None, "t0", "Gone"):
        found = link_distances(state, start)
        assert found.columns == ["page", "distance"]
        rows = {r.page: r.distance for r in found.collect()}
        assert rows == plain_distances(LINKS, start or "a") and len(rows) == found.count()


def test_without_links(spark):
    state = graph(spark, {"a": [], "b": []})
    assert most_linked_page(state) is None
    assert {tuple(r) for r in link_distances(state).collect()} == {("a", None), ("b", None)}
    assert {tuple(r) for r in link_islands(state).collect()} == {("a", "a", 1), ("b", "b", 1)}


def test_islands(spark):
    rows = link_islands(graph(spark, LINKS)).collect()
    assert {r.page: (r.island, r["size"]) for r in rows} == plain_islands(LINKS) and len(rows) == len(plain_islands(LINKS))


def test_on_tables(spark, small_tables):
    links = {r.page: r.links for r in graph_jobs.graph_build_job(spark, small_tables).collect()}
    linked = Counter(t for targets in links.values() for t in targets)
    start = min((p for p in links if links[p]), key=lambda p: (-linked[p], p.encode()))
    found = graph_jobs.link_distance_job(spark, small_tables)
    assert {r.page: r.distance for r in found.collect()} == plain_distances(links, start)
    islands = graph_jobs.link_islands_job(spark, small_tables)
    assert {r.page: (r.island, r["size"]) for r in islands.collect()} == plain_islands(links)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = i - 1, i
        for j, y in enumerate(b, 1):
            row[j - 1], left = left[1], (row[j], min(row[j] + 1, left[1] + 1, left[0] + (x != y)))
        row[-1] = left[1]
    return row[-1]


def test_suggested_titles(spark):
    rng = random.Random(5)
    titles = ["", "a", "É", "ab", "Main_Page", "main_page", "Zebra", "𝄞_clef", "x" * 300]
    titles += ["".join(rng.choices("ab_é", k=rng.randint(3, 12))) for _ in range(150)]
    names = ["b", "abc", "Maim_Pagee", "zebra", "Zbra", "clef", "x" * 150 + "y" + "x" * 149, "far_from_all_titles"]
    names += ["".join(rng.choices("ab_é", k=rng.randint(1, 14))) for _ in range(150)]
    links = spark.createDataFrame([(n,) for n in [*names, *titles[:20], "b"]], "dst string")
    table = spark.createDataFrame([(t,) for t in titles * 2], "title string")
    for greatest in (0, 1, 2, 3):
        found = {r.target: (r.in_links, r.suggestion, r.distance) for r in suggest_titles(links, table, greatest).collect()}
        expected = {}
        for name in {*names} - {*titles}:
            distance, title = min((edits(name, t), t) for t in titles)
            near = (title, distance) if distance <= greatest else (None, None)
            expected[name] = ([*names, "b"].count(name), *near)
        assert found == expected


def test_pieces_of_names_are_not_broadcast(spark):
    # Both tables look tiny, but each name has dozens of pieces.
    names = spark.range(40).selectExpr("concat('Page_', id) AS name")
    titles = spark.range(40, 50).selectExpr("concat('Page_', id) AS title")
    near = near_names(names, titles, 2)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert near.distinct().count() == 400  # two digits apart at most
