"""Connected components, against a search from node to node."""

from __future__ import annotations

import random

import pytest

from batchlens.operators.components import components
from batchlens.working_tables import WorkingTables


def by_search(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        waiting = [start] if start not in root else []
        while waiting:
            node = waiting.pop()
            if node not in root:
                root[node] = start
                waiting += near[node]
    return sorted(root.items())


random.seed(3)
GRAPHS = {
    "empty": [],
    "loops only": [(4, 4)],
    "stars": [(n, n % 3) for n in range(3, 40)] * 2,
    "path": [(n, n + 1) for n in range(30)],
    "two roots": [(9, 1), (9, 2), (8, 2)],
    "random": [(random.randrange(90), random.randrange(90)) for _ in range(70)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    edges = spark.createDataFrame(GRAPHS[name], "a long, b long")
    found = components(edges, WorkingTables(spark, "components"), "groups")
    assert sorted((r.node, r.root) for r in found.collect()) == by_search(GRAPHS[name])
