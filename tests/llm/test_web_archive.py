"""Web archives: exact round trips through the index, and standard records."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from batchlens.llm import web_archive
from batchlens.llm.web_archive import find_captures, read_captures, url_key, write_archive

PAGES = "page_id long, url string, html string"
ROWS = [  # made up for the tests
    (1, "https://www.example.com/a?b=1#c", "<p>one</p>"), (2, "http://WWW.example.com/a?b=1#c", "<p>one</p>"),
    (3, "https://example.com", ""), (4, None, None), (5, "no url", "été\r\n\r\nx"), (6, "https://example.com/ b\r\nc", "x" * 3_000_000),
    (None, "https://example.org/", "<p>one</p>"), (None, None, "only here"), (None, None, "only here"), (7, "://", "é"),
    (8, "https://example.com/twice", "same"), (8, "https://example.com/twice", "same"), (-9, "https://example.com!/", "same")]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(rows: list) -> Counter:
    newest = {}
    for page, _, html in rows:
        if page is not None:
            newest[html or ""] = max(page, newest.get(html or "", page))
    found = Counter()
    for page, url, html in rows:
        newer = newest.get(html or "")
        revisit = newer is not None and newer != page
        found[page, len((html or "").encode()), digest(html), "revisit" if revisit else "response", newer if revisit else None] += 1
    return found


def read(spark, folder: str, urls, **options):
    return read_captures(spark, folder, find_captures(spark, folder, urls), **options)


@pytest.mark.parametrize("common_share", [1, 1000])
def test_round_trip(spark, scratch, monkeypatch, common_share):
    monkeypatch.setattr(web_archive, "COMMON_SHARE", common_share)
    pages = spark.createDataFrame(ROWS, PAGES).selectExpr("*", "1 AS same_as", "2 AS key", "3 AS digest").repartition(3)
    write_archive(pages, scratch)
    found = read(spark, scratch, pages, payloads=False).drop("url").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert Counter(map(tuple, found)) == expected(ROWS)
    one = read(spark, scratch, spark.createDataFrame([("https://www.EXAMPLE.com/a?b=1#c",), ("https://example.com/none",)], "url string"))
    assert {(r.page_id, r.url) for r in one.collect()} == {(1, ROWS[0][1]), (2, ROWS[1][1])}
    texts = {r.page_id: bytes(r.payload).decode() for r in read(spark, scratch, pages).filter("record_type = 'response'").collect()}
    assert texts[5] == ROWS[4][2] and texts[6] == ROWS[5][2] and texts[4] == ""


@pytest.fixture
def small_partitions(spark):
    """Keep Spark from joining small partitions, so that there are several index files."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_common_url_over_many_blocks_and_files(spark, scratch, small_partitions):
    rows = [(i, f"https://h{i % 7}.example.com/" if i % 3 else "https://hot.example.com/", f"p{i % 500}") for i in range(20_000)]
    pages = spark.createDataFrame(rows, PAGES)
    write_archive(pages, scratch)
    assert spark.read.parquet(f"{scratch}/files").filter("first_key <= 'com,example,hot)/' AND last_key >= 'com,example,hot)/'").count() > 1
    found = read(spark, scratch, pages, payloads=False)
    assert Counter(map(tuple, found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())) == expected(rows)
    hot = read(spark, scratch, spark.createDataFrame([("https://hot.example.com/",)], "url string"), payloads=False)
    assert {r.page_id for r in hot.collect()} == {i for i, url, _ in rows if "hot" in url}


def test_records_are_standard(spark, scratch):
    write_archive(spark.createDataFrame(ROWS[:2], PAGES).coalesce(1), scratch)
    files = list(Path(scratch.removeprefix("file:"), "archives").iterdir())
    text = gzip.decompress(files[0].read_bytes()).decode()
    assert text.count("WARC/1.1\r\n") == 2 and "WARC-Type: revisit\r\n" in text and "WARC-Refers-To: <urn:page:2>\r\n" in text
    assert text.endswith("Content-Length: 10\r\n\r\n<p>one</p>\r\n\r\n")


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], PAGES)
    write_archive(pages, scratch)
    assert read(spark, scratch, spark.createDataFrame(ROWS, PAGES)).count() == 0


def test_keys(spark):
    urls = spark.createDataFrame([("https://www.Example.com/A b",), (None,), ("x",), ("//",), ("a://b?c",)], "url string")
    assert [r[0] for r in urls.select(url_key(F.col("url"))).collect()] == ["com,example,www)/A%20b", "", ")x", ")//", "b)?c"]
