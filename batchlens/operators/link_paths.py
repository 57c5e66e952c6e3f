"""How pages are joined by links: distances from a start page, and islands.

Both take a link-graph state (``page, links``, see :mod:`batchlens.operators.wiki`). Names compare
exactly. Repeated links and links from a page to itself change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.joins import bounded_broadcast
from batchlens.operators.components import components
from batchlens.operators.wiki import edges_of
from batchlens.working_tables import WorkingTables


def _names_and_links(state: DataFrame, tables: WorkingTables) -> tuple[DataFrame, DataFrame]:
    """All pages and link targets (``page``), and the distinct links between different ones."""
    state = tables.save("state", state.select("page", "links"))
    names = tables.save("names", state.select("page").union(
        state.select(F.explode("links").alias("page"))).distinct())
    links = tables.save("links", edges_of(state).filter("src != dst").distinct())
    return names, links


def most_linked_page(state: DataFrame) -> str | None:
    """Of the pages with links, that with the most links to it; the smallest name of equals."""
    linked = state.filter(F.size("links") > 0)
    named = F.concat(F.array(F.struct(F.col("page"), F.lit(0).alias("link"))),
                     F.transform("links", lambda name: F.struct(name.alias("page"), F.lit(1).alias("link"))))
    found = (linked.select(F.inline(named)).groupBy("page")
             .agg(F.sum("link").alias("in_links"), F.min("link").alias("least")).filter("least = 0")
             .orderBy(F.desc("in_links"), "page").select("page").first())
    return found and found[0]


def link_distances(state: DataFrame, start: str | None = None) -> DataFrame:
    """``page, distance``: the fewest links to follow from ``start`` to every page and link target.

    NULL where no chain of links leads. Without ``start`` the most linked page is taken.

    Breadth-first search: each step follows the links of the pages found last and keeps the pages
    that no earlier step has found. Every step is written as a partition ``distance=n`` of one table,
    which is both the set of found pages and the result, so plans stay the same size however long
    the chains are, and a lost executor costs at most one step.
    """
    spark = state.sparkSession
    tables = WorkingTables(spark, "distances")
    names, links = _names_and_links(state, tables)
    if start is None:
        start = most_linked_page(spark.read.parquet(f"{tables.folder}/state"))
    reached, distance = f"{tables.folder}/reached", 0
    now = names.filter(F.col("page") == F.lit(start))
    while True:
        now.write.parquet(f"{reached}/distance={distance}")
        found = spark.read.schema("page string, distance int").parquet(reached)
        last = found.filter(F.col("distance") == distance)
        if last.isEmpty():
            return names.join(found, "page", "left").select("page", "distance")
        now = (links.join(bounded_broadcast(last.select(F.col("page").alias("src"))), "src", "left_semi")
               .select(F.col("dst").alias("page")).distinct().join(found.select("page"), "page", "left_anti"))
        distance += 1


def link_islands(state: DataFrame) -> DataFrame:
    """``page, island, size``: pages and link targets that links join, whatever their direction.

    ``island`` is the smallest name on it and ``size`` the number of names.
    """
    tables = WorkingTables(state.sparkSession, "islands")
    names, links = _names_and_links(state, tables)
    joined = components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")), tables, "islands")
    placed = tables.save("placed", names.join(joined.withColumnRenamed("node", "page"), "page", "left")
                         .select("page", F.coalesce("root", "page").alias("island")))
    sizes = placed.groupBy("island").agg(F.count("*").alias("size"))
    return placed.join(sizes, "island").select("page", "island", "size")
