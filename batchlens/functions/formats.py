"""Text layouts of job outputs, as column expressions.

Every renderer builds one string column. Fields are joined with ``concat`` rather than
``concat_ws``: ``concat_ws`` skips NULLs and would silently shift columns, while a NULL here
fails the write through :func:`no_nulls`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c) -> Column:
    """A value as text; doubles render in shortest round-trip form (70 -> 70.0, NaN -> NaN)."""
    return _c(c).cast("string")


def no_nulls(line: Column, what: str = "record") -> Column:
    """The line, or a task failure if it is NULL (a NULL field would otherwise vanish)."""
    return F.when(line.isNull(), F.raise_error(F.lit(f"NULL field in {what}"))).otherwise(line)


def comma_record(*cols) -> Column:
    """``a,b,c`` for a relation row."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(text(c))
    return F.concat(*parts)


def key_value(key, value) -> Column:
    """``key<TAB>value``."""
    return F.concat(text(key), F.lit(TAB), text(value))


def pair_count(count, a, b) -> Column:
    """``count<TAB>a,b`` (co-occurrence layout, count first)."""
    return F.concat(text(count), F.lit(TAB), _c(a), F.lit(","), _c(b))


def locations(word, locs) -> Column:
    """``word<TAB>doc#offset;doc#offset``."""
    entries = F.transform(_c(locs), lambda x: F.concat(x["doc"], F.lit("#"), text(x["offset"])))
    return F.concat(_c(word), F.lit(TAB), F.array_join(entries, ";"))


def term_doc_total(term, doc, total) -> Column:
    """``term#doc<TAB>total``."""
    return F.concat(_c(term), F.lit("#"), _c(doc), F.lit(TAB), text(total))


def postings_line(term, postings, total) -> Column:
    """``term<TAB><doc,tf>;<doc,tf>;<total,n>.``"""
    entries = F.transform(_c(postings),
                          lambda p: F.concat(F.lit("<"), p["doc"], F.lit(","), text(p["tf"]),
                                             F.lit(">")))
    tail = F.concat(F.lit("<total,"), text(total), F.lit(">."))
    return F.concat(_c(term), F.lit(TAB), F.array_join(F.concat(entries, F.array(tail)), ";"))


def state_line(page, rank, links, always_links_field: bool = False) -> Column:
    """``page<TAB>rank<TAB>a,b``; without links the last field is empty or left out."""
    joined = F.array_join(_c(links), ",")
    head = F.concat(_c(page), F.lit(TAB), text(rank))
    if always_links_field:
        return F.concat(head, F.lit(TAB), joined)
    return F.when(F.size(_c(links)) > 0, F.concat(head, F.lit(TAB), joined)).otherwise(head)


def matrix_cell(i, j, value) -> Column:
    """``i,j<TAB>value``."""
    return F.concat(text(i), F.lit(","), text(j), F.lit(TAB), text(value))
