"""Rank propagation against a plain-Python step, plus state round trips and resumption."""

from __future__ import annotations

import pytest

from batchlens.operators import pagerank as pr
from batchlens.plans import graph_jobs

STATE = "page string, rank double, links array<string>"

# A small made-up graph: repeated links, a self-link, a link to a page without a line (d),
# a page without links (e) and a page nobody links to (f).
GRAPH = [("a", 1.0, ["b", "c", "b"]), ("b", 1.0, ["c"]), ("c", 1.0, ["a", "c", "d"]),
         ("e", 1.0, []), ("f", 1.0, ["a"])]


def python_step(state: dict, d: float = 0.85) -> dict:
    incoming = {}
    for page, (rank, links) in state.items():
        for t in links:
            incoming[t] = incoming.get(t, 0.0) + rank / len(links)
    pages = {p for p, (_, links) in state.items() if links} | set(incoming)
    return {p: ((1 - d) + d * incoming.get(p, 0.0), state.get(p, (0, []))[1]) for p in pages}


def _as_dict(rows):
    return {r.page: (r.rank, list(r.links)) for r in rows}


@pytest.fixture(scope="module")
def state(spark):
    return spark.createDataFrame(GRAPH, STATE)


def test_one_step(state):
    want = python_step({p: (r, l) for p, r, l in GRAPH})
    got = _as_dict(pr.pagerank_step(state).collect())
    assert set(got) == set(want)
    for p in want:
        assert got[p][0] == pytest.approx(want[p][0], rel=1e-12)
        assert got[p][1] == want[p][1]


def test_ten_steps_match_repeated_single_steps(state):
    want = {p: (r, l) for p, r, l in GRAPH}
    for _ in range(10):
        want = python_step(want)
    got = {r.page: r.rank for r in pr.pagerank(state, 10).collect()}
    assert set(got) == set(want)
    for p in want:
        assert got[p] == pytest.approx(want[p][0], rel=1e-12)


def test_until_converged_is_a_fixed_point(state):
    got = pr.pagerank_until_converged(state).collect()
    steps = got[0].steps
    assert all(r.steps == steps for r in got) and steps >= 1
    ranks = {r.page: (r.rank, []) for r in got}
    links = {p: l for p, _, l in GRAPH}
    after = python_step({p: (r, links.get(p, [])) for p, (r, _) in ranks.items()})
    for p, (r, _) in after.items():
        assert ranks[p][0] == pytest.approx(r, rel=1e-6)


def test_rank_listing_order(state):
    rows = pr.rank_listing(pr.pagerank(state, 3)).collect()
    keys = [(-r.rank, r.page) for r in rows]
    assert keys == sorted(keys)


def test_written_state_reads_back(spark, state, scratch):
    graph_jobs._write_state(state, scratch)
    back = _as_dict(graph_jobs.read_state_folder(spark, scratch).collect())
    assert back == {p: (r, l) for p, r, l in GRAPH}


def test_run_steps_resumes_from_latest_complete_state(spark, state, scratch):
    first = _as_dict(graph_jobs.run_steps(spark, state, scratch, 1, 3).collect())
    # A second call finds Data1..Data3 complete and recomputes nothing.
    again = _as_dict(graph_jobs.run_steps(spark, state, scratch, 1, 3).collect())
    assert again == first
    more = _as_dict(graph_jobs.run_steps(spark, state, scratch, 1, 5).collect())
    want = {p: (r, l) for p, r, l in GRAPH}
    for _ in range(5):
        want = python_step(want)
    assert {p: v[0] for p, v in more.items()} == pytest.approx({p: v[0] for p, v in want.items()})


def test_normalized_ranks(spark):
    links = {page: targets for page, _, targets in GRAPH if targets}
    names = sorted({*links, *(t for targets in links.values() for t in targets)})
    ranks = dict.fromkeys(names, 1 / len(names))
    for _ in range(7):
        lost = sum(rank for page, rank in ranks.items() if page not in links)
        ranks = {v: 0.15 / len(names) + 0.85 * (lost / len(names) + sum(
            ranks[u] * targets.count(v) / len(targets) for u, targets in links.items())) for v in names}
    found = {r.page: r.rank for r in pr.pagerank_normalized(spark.createDataFrame(GRAPH, STATE), 7).collect()}
    assert found == pytest.approx(ranks) and sum(found.values()) == pytest.approx(1)
    without = spark.createDataFrame([("a", 1.0, [])], STATE)
    assert pr.pagerank_normalized(without, 2).count() == 0


@pytest.mark.parametrize("rank", [pr.pagerank_until_converged, pr.pagerank_normalized])
def test_steps_move_numbers_and_no_names(state, monkeypatch, rank):
    save, steps = pr.WorkingTables.save, []
    monkeypatch.setattr(pr.WorkingTables, "save", lambda self, name, df: (
        steps.append(df.dtypes) if name[-1].isdigit() else None, save(self, name, df))[1])
    rank(state).count()
    assert steps and all(types == [("id", "bigint"), ("received", "double")] for types in steps)


def test_convergence_ends_with_the_first_step_that_changes_nothing(state):
    ranks, steps, change = {p: (r, l) for p, r, l in GRAPH}, 0, 1.0
    while steps < 2 or change > 1e-3:
        after = python_step(ranks)
        change = max(abs(r - ranks.get(p, (0.0,))[0]) for p, (r, _) in after.items())
        ranks, steps = after, steps + 1
    assert {r.steps for r in pr.pagerank_until_converged(state, 1e-3).collect()} == {steps}
