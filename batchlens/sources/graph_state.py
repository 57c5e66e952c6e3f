"""Saved rank states: one page per line, ``page<TAB>rank[<TAB>a,b,c]``.

Field 1 is the page (non-empty), field 2 a finite decimal or exponent number, field 3 the
optional comma-separated out-links (trailing empty entries dropped; missing or empty means no
links). Lines with fewer than two TAB-separated fields, an empty page or a rank that is not a
finite number are rejected with a reason. When a page has several accepted lines, the one with
the largest ``line_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A finite decimal or exponent number, optionally signed (NaN and Infinity are not accepted).
RANK_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def classify_state_lines(lines: DataFrame) -> DataFrame:
    """``line_id, line, page, rank, links, reason`` for every state line (reason NULL = ok)."""
    f = F.split(F.col("line"), "\t", -1)
    n = F.size(f)
    page = f[0]
    rank_text = F.trim(F.get(f, 1))
    rank = F.when(rank_text.rlike(RANK_PATTERN), rank_text.try_cast("double"))
    third = F.regexp_replace(F.coalesce(F.get(f, 2), F.lit("")), r",+\z", "")
    links = F.when(third == "", F.array().cast("array<string>")).otherwise(F.split(third, ",", -1))
    finite = rank.isNotNull() & ~F.isnan(rank) & (F.abs(rank) < F.lit(float("inf")))
    reason = (F.when(n < 2, F.lit("too_few_fields"))
              .when(page == "", F.lit("empty_page"))
              .when(~finite, F.lit("bad_rank")))
    return lines.select("line_id", "line", page.alias("page"), rank.alias("rank"),
                        links.alias("links"), reason.alias("reason"))


def read_graph(lines: DataFrame) -> DataFrame:
    """One row per page: ``page, rank, links``; the accepted line with the largest line_id wins."""
    ok = classify_state_lines(lines).filter(F.col("reason").isNull())
    return (ok.groupBy("page")
            .agg(F.max_by(F.struct("rank", "links"), "line_id").alias("s"))
            .select("page", F.col("s.rank").alias("rank"), F.col("s.links").alias("links")))


def state_rejects(lines: DataFrame) -> DataFrame:
    """Rejected state lines: ``line_id, line, reason``."""
    return (classify_state_lines(lines).filter(F.col("reason").isNotNull())
            .select("line_id", "line", "reason"))
