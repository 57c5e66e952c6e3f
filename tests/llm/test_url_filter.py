"""URL verdicts, against trying every entry."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from batchlens.llm import url_filter as u


def by_entries(url, rules, default):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for verdict, rule in rules:
        h, slash, p = rule.partition("/")
        if ("." + host).endswith("." + h) and path.startswith(slash + p):
            fits.append((len(rule), len(h), verdict == "block", rule, verdict))
    return (host, path, *(max(fits)[3:] if fits else (None, default)))


def test_made_up_urls(spark):
    random.seed(4)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "a.com", "é.com", ""]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12/x", "//", "/x/"]
    rules = [(random.choice(["allow", "block"]), random.choice(hosts[:-1]) + random.choice(paths)) for _ in range(25)]
    urls = [f"{s}{h}{p}{e}" for s in ("http://", "x://y://", "") for h in [*hosts, "A.ORG", "a.org:80", "É.com"]
            for p in paths for e in ("", "?q=/en/1", "#://a.org/", "/en//1?#")]
    urls += [None, "", "://", "no url", "http://a.org/" + "en/" * 20000]
    table = spark.createDataFrame([(x, 1) for x in urls], "url string, host int")
    for some in (rules, u.RULES, []):
        got = table.select("url", u.url_verdict(spark, "url", some, "block").alias("v")).select("url", "v.*").collect()
        assert [tuple(r)[1:] for r in got] == [by_entries(x, some, "block") for x in urls]


def test_every_page(spark, odd_tables):
    got = u.url_report(spark, odd_tables).join(
        spark.read.parquet(f"{odd_tables}/pages.parquet").select("page_id", "url").distinct(), "page_id")
    rows = got.filter(F.col("page_id").isNotNull()).collect()
    assert len({r.verdict for r in rows}) == 2
    assert sum((r.host, r.path, r.rule, r.verdict) != by_entries(r.url, u.RULES, "allow") for r in rows) == 0
