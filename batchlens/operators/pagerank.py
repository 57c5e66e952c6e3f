"""Rank propagation over a link graph, without normalization.

One step, with damping ``d`` (0.85): the vertices are the pages that have links plus every link
target, and ``rank'(v) = (1 - d) + d * sum over link occurrences u->v of rank(u) / |links(u)|``.
A page's own links carry over (empty for a page that is only a target). Rank held by pages
without out-links is lost, repeated links count repeatedly, and a page with neither links nor
in-links vanishes.

Iterating (:class:`LinkGraph`): the links never change, so pages get numbers once, and each page's links
are kept as numbers where a step needs them. A step then shuffles only what pages receive: a number
and a part of a rank for each link. Ranks follow from that; page names are joined to the last ones only.
Every few steps are saved in the session's shared folder, so a lost executor recomputes at most those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.working_tables import WorkingTables

DAMPING = 0.85
SAVE_EVERY = 8


def pagerank_step(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One step over a ``page, rank, links`` state; returns the next ``page, rank, links``.

    One pass: every page with links emits its own row (carrying its links, no rank) and one
    contribution row per link occurrence; a single aggregation by page sums the contributions
    and keeps the links, so the state is read once and partial aggregation absorbs pages with
    very many in-links.
    """
    linked = state.filter(F.size("links") > 0)
    share = F.col("rank") / F.size("links")
    own = F.array(F.struct(F.col("page").alias("page"), F.lit(0.0).alias("c"),
                           F.col("links").alias("links")))
    sent = F.transform("links", lambda t: F.struct(
        t.alias("page"), share.alias("c"), F.lit(None).cast("array<string>").alias("links")))
    rows = linked.select(F.explode(F.concat(own, sent)).alias("r")).select("r.*")
    return (rows.groupBy("page")
            .agg(F.sum("c").alias("incoming"), F.first("links", ignorenulls=True).alias("links"))
            .select("page",
                    (F.lit(1.0 - damping) + F.lit(damping) * F.col("incoming")).alias("rank"),
                    F.coalesce("links", F.array().cast("array<string>")).alias("links")))


class LinkGraph:
    """The links of a ``page, rank, links`` state between numbered pages.

    Pages with links have positive numbers, mere targets negative ones. ``links`` has a page's ``id``, its rank
    in the state as ``start`` and the numbers that it links to, repeated links repeatedly. It is kept
    partitioned by ``id``, so that steps don't shuffle it.
    """

    def __init__(self, state: DataFrame, tables: WorkingTables):
        linked = tables.save("linked", state.filter(F.size("links") > 0).select("page", "rank", "links"))
        names = linked.select("page", F.lit(1).alias("sign")).union(
            linked.select(F.explode("links"), F.lit(-1))).groupBy("page").agg(F.max("sign").alias("sign"))
        self.pages = tables.save("pages", names.select(
            "page", ((F.monotonically_increasing_id() + 1) * F.col("sign")).alias("id")))
        targets = self.pages.select(F.col("page").alias("target"), F.col("id").alias("to"))
        parts = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        numbered = linked.join(self.pages, "page").select("id", "rank", F.explode("links").alias("target")) \
            .join(targets, "target").groupBy("id").agg(F.first("rank").alias("start"), F.collect_list("to").alias("links"))
        self.links = tables.save("links", numbered).repartition(parts, "id").persist()
        self.links.count()  # Spark relies on the partitions of kept rows only once they are there

    def step(self, received: DataFrame | None, rank: Column, targets: bool = True) -> DataFrame:
        """What pages receive in one step: ``id, received``; without ``targets`` only pages with links.

        ``rank`` is a page's rank before the step, by what it ``received`` in the one before.
        """
        pages = self.links if received is None else self.links.join(received, "id", "left")
        sent = pages.select((rank / F.size("links")).alias("part"), F.explode("links").alias("id"))
        return (sent if targets else sent.filter("id > 0")).groupBy("id").agg(F.sum("part").alias("received"))

    def ranks(self, received: DataFrame, rank: Column) -> DataFrame:
        """``page, rank`` of all pages after a step."""
        return self.pages.join(received, "id", "left").select("page", rank.alias("rank"))

    def release(self) -> None:
        self.links.unpersist()


def _rank(damping: float) -> Column:
    return F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("received", F.lit(0.0))


def pagerank(state: DataFrame, steps: int = 10, damping: float = DAMPING) -> DataFrame:
    """``page, rank`` after exactly ``steps`` steps from the given state."""
    if steps < 1:
        raise ValueError("at least one step is required")
    tables = WorkingTables(state.sparkSession, "ranks")
    graph, rank = LinkGraph(state, tables), _rank(damping)
    received = graph.step(None, F.col("start"), targets=steps == 1)
    for step in range(2, steps + 1):
        if step % SAVE_EVERY == 0:
            received = tables.save(f"received-{step}", received)
        received = graph.step(received, rank, targets=step == steps)
    ranks = tables.save("ranks", graph.ranks(received, rank))
    graph.release()
    return ranks


def pagerank_normalized(state: DataFrame, steps: int = 10, damping: float = DAMPING) -> DataFrame:
    """``page, rank`` after exactly ``steps`` steps, with ranks that sum to 1 in every step.

    Every vertex starts at 1/N. The rank of vertices without links is shared out evenly among all
    vertices instead of being lost. Its total belongs to the ranks before a step, so what pages receive
    is saved in each step, and the total is summed from it.
    """
    tables = WorkingTables(state.sparkSession, "ranks")
    graph = LinkGraph(state, tables)
    vertices, ends = graph.pages.agg(F.count("*"), F.count_if(F.col("id") < 0)).first()
    received, rank, lost = None, F.lit(1.0 / max(vertices, 1)), ends / max(vertices, 1)
    for step in range(1, steps + 1):
        received = tables.save(f"received-{step}", graph.step(received, rank))
        tables.drop(f"received-{step - 1}")
        rank = F.lit((1 - damping) / max(vertices, 1)) + F.lit(damping) * (
            F.coalesce("received", F.lit(0.0)) + F.lit(lost / max(vertices, 1)))
        lost = received.filter("id < 0").agg(F.coalesce(F.sum(rank), F.lit(0.0))).first()[0]
    ranks = tables.save("ranks", graph.ranks(received, rank) if steps else graph.pages.select("page", rank.alias("rank")))
    graph.release()
    return ranks


ROUNDING = 2.0 ** -50  # a few units in the last place: large ranks can't settle closer than that


def pagerank_until_converged(state: DataFrame, tolerance: float = 1e-10,
                             damping: float = DAMPING, check_every: int = SAVE_EVERY,
                             max_steps: int = 10_000) -> DataFrame:
    """``page, rank, steps``: iterate until no rank changes by more than ``tolerance`` in a step.

    Every ``check_every`` steps (at least two) the last two are saved and compared. Only these need the
    ranks of pages without links, as no other rank depends on them. Once they agree, the steps since the
    check before are repeated one by one, to end with the first that changes no rank. The largest change is
    the only value brought to the driver.
    """
    tables = WorkingTables(state.sparkSession, "ranks")
    graph, rank = LinkGraph(state, tables), _rank(damping)
    received, before, steps, every = None, F.col("start"), 0, max(check_every, 2)
    while True:
        checked = received, before, steps
        for left in range(every, 0, -1):
            previous = received
            received, before, steps = graph.step(received, before, targets=left <= 2), rank, steps + 1
            if left <= 2:
                received = tables.save(f"received-{every}-{steps}", received)
        if previous is None:
            continue
        now, change = F.abs(rank), F.abs(F.col("received") - F.col("earlier")) * damping
        change = received.join(previous.withColumnRenamed("received", "earlier"), "id").agg(
            F.max(change - now * ROUNDING)).first()[0]
        if change is None or change <= tolerance:  # None: the graph has no links and no ranks
            if every == 1 or change is None:
                break
            (received, before, steps), every = checked, 1
            continue
        if steps >= max_steps:
            raise RuntimeError(f"ranks did not converge within {max_steps} steps")
        tables.drop(f"received-{every}-{steps - 1}", f"received-{every}-{steps - every}")
    ranks = tables.save("ranks", graph.ranks(received, rank).withColumn("steps", F.lit(steps).cast("int")))
    graph.release()
    return ranks


def rank_listing(ranks: DataFrame) -> DataFrame:
    """``rank (float), page`` ordered by rank descending, then page; rank narrowed first."""
    return (ranks.select(F.col("rank").cast("float").alias("rank"), "page")
            .orderBy(F.desc("rank"), F.asc("page")))


def top_pages(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``position, page, rank`` for the ``k`` highest ranks (ties by page), a distributed top-k."""
    best = ranks.select("page", "rank").orderBy(F.desc("rank"), F.asc("page")).limit(k)
    w = Window.orderBy(F.desc("rank"), F.asc("page"))
    return best.select(F.row_number().over(w).cast("int").alias("position"), "page", "rank")
