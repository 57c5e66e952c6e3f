"""URL filter: allow and block entries for hosts and paths, of which the longest match decides.

The entries form a trie over host labels from the last to the first, then over path segments. It is
broadcast, and each URL walks down it once, however many entries there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.working import ship_package
from batchlens.sources.tables import table

MOST_BYTES = 256 << 20  # of all entries; beyond that they don't fit each worker
VERDICT = "host string, path string, rule string, verdict string"
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]


class UrlTrie:
    """Entries like ``example.org/en/1``: a host with all its subdomains, and how the path starts.

    The longest entry that fits wins. Of equally long ones the one for the longer host does, and a
    host and path that are both allowed and blocked are blocked.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"neither allow nor block: {verdict}")
            host, slash, path = rule.partition("/")
            host, node = lower_ascii(host), self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *whole, begun = path.split("/") if slash else [None]
            if slash:
                node = node.setdefault("/", {})  # no label holds a slash
            for segment in whole:
                node = node.setdefault(segment, {})
            found = node.setdefault("//", {})  # entries by the start of the next segment
            if found.get(begun, ("", ""))[1] != "block":
                found[begun] = (host + slash + path, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding entry and its verdict, or None."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            for found in self._on_path(node, path):
                if best is None or len(found[0]) >= len(best[0]):
                    best = found
        return best

    @staticmethod
    def _on_path(node: dict, path: str) -> Iterable[tuple[str, str]]:
        if None in node.get("//", ()):
            yield node["//"][None]
        node = node.get("/")
        if node is None or not path.startswith("/"):
            return
        for segment in path[1:].split("/"):
            begun = node.get("//")
            if begun:
                yield from (begun[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in begun)
            node = node.get(segment)
            if node is None:
                return


def lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else "".join(c.lower() if c < "\x80" else c for c in text)


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return lower_ascii(host), slash + path


def url_verdict(spark: SparkSession, url: str, rules: Iterable[tuple[str, str]], default: str = "allow") -> Column:
    """Struct of ``host``, ``path``, deciding ``rule`` and ``verdict`` for the column ``url``.

    ``rules`` are (allow or block, entry) pairs. Without a fitting entry, which includes null and
    malformed URLs, ``rule`` is null and the verdict is ``default``.
    """
    rules = list(rules)
    if sum(len(r) for _, r in rules) > MOST_BYTES:
        raise ValueError("too many entries to send to every worker")
    ship_package(spark)
    shared = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf(VERDICT)
    def judge(urls: pd.Series) -> pd.DataFrame:
        trie, out = shared.value, []
        for text in urls:
            host, path = split_url(text)
            out.append((host, path, *(trie.match(host, path) or (None, default))))
        return pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])

    return judge(url)


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the entries in ``RULES`` allow and block."""
    pages = table(spark, tables_dir, "pages").select("page_id", url_verdict(spark, "url", RULES).alias("found"))
    return pages.select("page_id", "found.*")
