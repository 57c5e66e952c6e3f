"""Wiki dump to link graph: pages, links, the initial rank state and graph reports.

A *state* DataFrame has ``page, rank, links`` with ``links`` the ordered out-links of a page
(repeats and self-links kept). Reports over the state work on the exploded edge list and are
aggregations with partial aggregation, so portal pages that very many pages link to are
pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.links import link_targets, page_body, page_title


def _pages(dump: DataFrame) -> DataFrame:
    pages = dump.select("line_id", page_title(F.col("line")).alias("page"),
                        page_body(F.col("line")).alias("body"), F.sha2("line", 256).alias("version"))
    return pages.filter(F.col("page").isNotNull() & (F.col("page") != "")
                        & F.col("body").isNotNull())


def extract_pages(dump: DataFrame) -> DataFrame:
    """``line_id, page, body`` for dump lines that are complete pages with a non-empty title."""
    return _pages(dump).drop("version")


def extract_links(pages: DataFrame, normalized: bool = False) -> DataFrame:
    """``line_id, src, pos, dst``: one row per accepted link occurrence, pos from 1 per line.

    ``normalized=True`` also turns whitespace in the source title into ``_`` and ends targets at
    the earliest delimiter, so multi-word pages receive their in-links.
    """
    src = F.regexp_replace("page", r"\s", "_") if normalized else F.col("page")
    return (pages.select("line_id", src.alias("src"),
                         F.posexplode(link_targets("body", normalized)).alias("p0", "dst"))
            .select("line_id", "src", (F.col("p0") + 1).cast("int").alias("pos"), "dst"))


def duplicate_titles(dump: DataFrame) -> DataFrame:
    """``page, lines, versions`` for titles found on two or more dump lines.

    Versions are told apart by SHA-256, so that no text is shuffled.
    """
    per_version = _pages(dump).groupBy("page", "version").agg(F.count("*").alias("n"))
    return (per_version.groupBy("page")
            .agg(F.sum("n").alias("lines"), F.count("*").alias("versions"))
            .filter(F.col("lines") >= 2)
            .select("page", F.col("lines").cast("long").alias("lines"),
                    F.col("versions").cast("long").alias("versions")))


def build_graph(dump: DataFrame) -> DataFrame:
    """The initial state: one row per distinct title, ``page, rank (1.0), links``.

    Verbatim repeated lines count once (the earliest ``line_id`` stands for them); the links of
    a title's other lines are concatenated in ``line_id`` order, each line's links in text order.
    Titles without accepted links get an empty array. Only titles, links and a SHA-256 of each
    line are shuffled.
    """
    per_line = (_pages(dump).select("page", "version", "line_id", link_targets("body").alias("links"))
                .groupBy("page", "version").agg(F.min("line_id").alias("line_id"), F.first("links").alias("links")))
    return (per_line.groupBy("page")
            .agg(F.sort_array(F.collect_list(F.struct("line_id", "links"))).alias("parts"))
            .select("page", F.lit(1.0).alias("rank"),
                    F.flatten(F.transform("parts", lambda p: p["links"])).alias("links")))


def edges_of(state: DataFrame) -> DataFrame:
    """``src, dst`` for every link occurrence of a state."""
    return state.select(F.col("page").alias("src"), F.explode("links").alias("dst"))


def edge_weights(state: DataFrame) -> DataFrame:
    """``src, dst, weight, out_degree``: repeated links collapsed into a count."""
    exploded = state.select(F.col("page").alias("src"),
                            F.size("links").cast("long").alias("out_degree"),
                            F.explode("links").alias("dst"))
    return (exploded.groupBy("src", "dst", "out_degree").agg(F.count("*").alias("weight"))
            .select("src", "dst", "weight", "out_degree"))


def inlink_counts(state: DataFrame) -> DataFrame:
    """``page, in_links, sources`` for every link target."""
    per_pair = edges_of(state).groupBy("dst", "src").agg(F.count("*").alias("n"))
    return (per_pair.groupBy("dst")
            .agg(F.sum("n").alias("in_links"), F.count("*").alias("sources"))
            .select(F.col("dst").alias("page"), F.col("in_links").cast("long").alias("in_links"),
                    F.col("sources").cast("long").alias("sources")))


def dangling_targets(state: DataFrame) -> DataFrame:
    """``target, in_links`` for link targets that are not a page of the state (exact match)."""
    page = F.array(F.struct(F.col("page").alias("name"), F.lit(0).alias("link")))
    targets = F.transform("links", lambda link: F.struct(link.alias("name"), F.lit(1).alias("link")))
    return (state.select(F.inline(F.concat(page, targets))).groupBy("name")
            .agg(F.sum("link").alias("in_links"), F.min("link").alias("least")).filter("least = 1")
            .select(F.col("name").alias("target"), "in_links"))
