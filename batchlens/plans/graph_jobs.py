"""Wiki link-graph and ranking jobs over ``wiki_dump_lines`` and ``rank_snapshot_lines``.

State folders follow the layout ``<output>/Data0`` .. ``Data10`` and ``<output>/FinalRank``,
each written as ``page<TAB>rank[<TAB>a,b]`` lines through Spark's commit protocol. A state folder
counts as complete only when its ``_SUCCESS`` marker exists, so a restarted run resumes from the
latest complete state and never continues from a partial one. Each written state is read back
as the next step's input, which also cuts the lineage of the iteration.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions import formats
from batchlens.operators import pagerank as pr
from batchlens.operators import wiki
from batchlens.operators.link_paths import link_distances, link_islands
from batchlens.operators.link_repair import suggest_titles
from batchlens.session import fresh_dir, list_dirs, path_exists, rename
from batchlens.sources.graph_state import read_graph as parse_state, state_rejects
from batchlens.sources.sinks import write_lines, write_rejects, write_result
from batchlens.sources.tables import RANK_SNAPSHOT_LINES, WIKI_DUMP_LINES, table
from batchlens.working_tables import WorkingTables

STEPS = 10

log = logging.getLogger(__name__)


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, WIKI_DUMP_LINES).select("line_id", "line")


def _graph(spark: SparkSession, root: str) -> DataFrame:
    return wiki.build_graph(_dump(spark, root))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Complete pages of the dump: ``line_id, page, body``."""
    return wiki.extract_pages(_dump(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Accepted link occurrences: ``line_id, src, pos, dst``."""
    return wiki.extract_links(wiki.extract_pages(_dump(spark, root)))


def extract_links_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Link occurrences with titles and targets normalized alike."""
    return wiki.extract_links(wiki.extract_pages(_dump(spark, root)), normalized=True)


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles on two or more dump lines: ``page, lines, versions``."""
    return wiki.duplicate_titles(_dump(spark, root))


def state_layout(state: DataFrame, always_links_field: bool = False):
    """The text line of each state row."""
    return formats.state_line("page", "rank", "links", always_links_field)


def _writable(state: DataFrame) -> DataFrame:
    """State rows whose page can be written as one line (no TAB, CR or LF in the name)."""
    return state.filter(~F.col("page").rlike("[\t\r\n]"))


def graph_build_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The initial state ``page, rank, links``, written to ``<output>/Data0``."""
    state = WorkingTables(spark, "graph-state").save("state", _graph(spark, root))
    _write_state(state, f"{output or fresh_dir(spark, 'graph')}/Data0", always_links_field=True)
    return state


def write_graph(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``page, line``: the initial state rendered as lines the state reader parses back."""
    state = _writable(_graph(spark, root))
    result = state.select("page", state_layout(state, always_links_field=True).alias("line"))
    write_lines(result, "line", output or fresh_dir(spark, "graph"))
    return result


def edge_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weighted edge list: ``src, dst, weight, out_degree``."""
    return wiki.edge_weights(_graph(spark, root))


def inlink_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incoming link occurrences and distinct linking pages: ``page, in_links, sources``."""
    return wiki.inlink_counts(_graph(spark, root))


def dangling_targets(spark: SparkSession, root: str) -> DataFrame:
    """Link targets that are no page: ``target, in_links``."""
    return wiki.dangling_targets(_graph(spark, root))


def pagerank_step(spark: SparkSession, root: str) -> DataFrame:
    """One propagation step from the initial state: ``page, rank, links``."""
    return pr.pagerank_step(_graph(spark, root))


def pagerank_ten_steps(spark: SparkSession, root: str, steps: int = STEPS) -> DataFrame:
    """Ranks after exactly ``steps`` steps from rank 1.0: ``page, rank``."""
    return pr.pagerank(_graph(spark, root), steps)


def pagerank_normalized(spark: SparkSession, root: str, steps: int = STEPS,
                        damping: float = pr.DAMPING) -> DataFrame:
    """Ranks that sum to 1, with the rank of pages without links shared out: ``page, rank``."""
    return pr.pagerank_normalized(_graph(spark, root), steps, damping)


def link_distance_job(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Fewest links to follow from a start page to every page and link target: ``page, distance``.

    NULL where none lead there. The default start is the most linked page that has links itself.
    """
    return link_distances(_graph(spark, root), start)


def link_islands_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of pages that links join in either direction: ``page, island, size``."""
    return link_islands(_graph(spark, root))


def broken_link_repair_job(spark: SparkSession, root: str, greatest_distance: int = 2) -> DataFrame:
    """The closest title for every link target without a page: ``target, in_links, suggestion, distance``."""
    pages = wiki.extract_pages(_dump(spark, root))
    return suggest_titles(wiki.extract_links(pages, normalized=True), pages.select(
        F.regexp_replace("page", r"\s", "_").alias("title")), greatest_distance)


def pagerank_until_converged(spark: SparkSession, root: str,
                             tolerance: float = 1e-10) -> DataFrame:
    """Ranks once no rank changes by more than ``tolerance``: ``page, rank, steps``."""
    return pr.pagerank_until_converged(_graph(spark, root), tolerance)


def top_ranked_pages(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` best pages after ten steps: ``position, page, rank``."""
    return pr.top_pages(pr.pagerank(_graph(spark, root), STEPS), k)


def read_graph(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The saved state, one row per page: ``page, rank, links``; rejects are written too."""
    lines = table(spark, root, RANK_SNAPSHOT_LINES)
    write_rejects(lines, state_rejects(lines), quarantine)
    return parse_state(lines)


def read_state_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A state folder written by these jobs, parsed as the state reader does."""
    raw = (spark.read.option("lineSep", "\n").text(folder)
           .select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
    return parse_state(raw)


def _write_state(state: DataFrame, folder: str, always_links_field: bool = False) -> None:
    unwritable = state.filter(F.col("page").rlike("[\t\r\n]")).count()
    if unwritable:
        log.warning("%d pages have a tab or line break in their name and no line in %s", unwritable, folder)
    write_lines(_writable(state), state_layout(state, always_links_field), folder)


def _publish(spark: SparkSession, write, folder: str) -> None:
    """Let ``write`` fill a new folder, which gets its name once it is complete.

    What an interrupted run left under that name is moved aside and never read.
    """
    attempt = f"{folder}-attempt-{uuid.uuid4().hex[:8]}"
    write(attempt)
    if path_exists(spark, folder):
        rename(spark, folder, f"{folder}-incomplete-{uuid.uuid4().hex[:8]}")
    rename(spark, attempt, folder)


def _keep_state(spark: SparkSession, state: DataFrame, output: str, step: int) -> DataFrame:
    """Write a step's state as ``Data<step>`` lines, and as a table from which the run goes on.

    The table also has the pages whose names can't be written as one line.
    """
    table_folder = f"{output}/_states/{step}"
    if not _complete(spark, table_folder):
        _publish(spark, state.write.parquet, table_folder)
    kept = spark.read.schema(state.schema).parquet(table_folder)
    _publish(spark, lambda folder: _write_state(kept, folder, step == 0), f"{output}/Data{step}")
    return kept


def _kept_state(spark: SparkSession, output: str, step: int) -> DataFrame:
    table_folder = f"{output}/_states/{step}"
    if _complete(spark, table_folder):
        return spark.read.parquet(table_folder)
    return read_state_folder(spark, f"{output}/Data{step}")


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def run_steps(spark: SparkSession, state: DataFrame, output: str, first: int, last: int,
              damping: float = pr.DAMPING) -> DataFrame:
    """Write states ``Data<first>`` .. ``Data<last>`` below ``output``, resuming if possible.

    Step ``k`` reads ``Data<k-1>`` (or ``state`` for the first step of a fresh run). Complete
    state folders are never recomputed; an incomplete one (no ``_SUCCESS``) is replaced, and never
    read.
    """
    done = [int(n[4:]) for n in list_dirs(spark, output)
            if n.startswith("Data") and n[4:].isdigit() and _complete(spark, f"{output}/{n}")]
    done = [k for k in done if first - 1 <= k <= last]
    current = state
    start = first
    if done:
        latest = max(done)
        current = _kept_state(spark, output, latest)
        start = latest + 1
    for k in range(start, last + 1):
        current = _keep_state(spark, pr.pagerank_step(current, damping), output, k)
    return current


def pagerank_iteration_job(spark: SparkSession, root: str,
                           output: str | None = None) -> DataFrame:
    """One step over the saved state: ``page, rank, links``; written as state lines."""
    result = WorkingTables(spark, "graph-state").save("state", pr.pagerank_step(read_graph(spark, root)))
    _write_state(result, output or fresh_dir(spark, "ranks"))
    return result


def rank_viewer_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """All pages of the saved state by descending rank as floats: ``rank, page`` in order."""
    ranks = read_graph(spark, root).select(F.col("rank").cast("float").alias("rank"), "page")
    return write_result(ranks, formats.key_value("rank", "page"), output, order=(F.desc("rank"), F.asc("page")))


def pagerank_driver_job(spark: SparkSession, root: str, output: str | None = None,
                        steps: int = STEPS) -> DataFrame:
    """Dump to graph, ``steps`` steps, sorted listing: ``rank (float), page`` in order.

    Writes ``Data0`` .. ``Data<steps>`` and ``FinalRank`` below ``output`` (or else a new folder) and
    resumes from the latest complete state on restart.
    """
    output = output or fresh_dir(spark, "ranking")
    graph = _graph(spark, root)
    start = _kept_state(spark, output, 0) if _complete(spark, f"{output}/Data0") \
        else _keep_state(spark, graph, output, 0)
    final = run_steps(spark, start, output, 1, steps)
    listing = pr.rank_listing(final)
    if not _complete(spark, f"{output}/FinalRank"):
        _publish(spark, lambda folder: write_lines(listing, formats.key_value("rank", "page"), folder),
                 f"{output}/FinalRank")
    return listing


def pagerank_resume_job(spark: SparkSession, root: str, output: str | None = None,
                        saved_step: int = 4, steps: int = STEPS) -> DataFrame:
    """Finish a ranking run from the saved state of step ``saved_step``: ``page, rank, links``.

    Writes ``Data<saved_step+1>`` .. ``Data<steps>`` and ``FinalRank`` below ``output`` (or else a new
    folder); a restart continues from the latest complete state.
    """
    output = output or fresh_dir(spark, "ranking")
    saved = read_graph(spark, root)
    final = run_steps(spark, saved, output, saved_step + 1, steps)
    if not _complete(spark, f"{output}/FinalRank"):
        _publish(spark, lambda folder: write_lines(
            pr.rank_listing(final), formats.key_value("rank", "page"), folder), f"{output}/FinalRank")
    return final
