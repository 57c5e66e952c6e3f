"""WARC archives with a two-level index of their captures.

A folder holds three kinds of files. ``archives`` has WARC 1.1 files with each record compressed by
itself. ``index`` has the captures' keys in order, in compressed blocks, and at the end of each file a
sparse directory with the first key of every block. ``files`` is a Parquet table with the first and last
key of each index file. A capture's key is its URL with the host's labels reversed, so that a site's
captures lie together.

To find a URL takes a binary search for the index file, one for the block, and one inside it; then only
the records found are read, neighbours in one piece. Every task writes files under a name of its own, and
only the tables name the files that count, so whatever a lost task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.joins import bounded_broadcast
from batchlens.llm.working import ship_package
from batchlens.session import fresh_dir
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

ARCHIVE_BYTES = 1 << 30  # of one archive file, about
BLOCK_CAPTURES = 3000
READ_BYTES = 4 << 20     # of neighbouring records read at once
COMMON_SHARE = 1000      # payloads in more than one of so many captures count as very common
PLACES = "archive string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def url_key(url: Column) -> Column:
    """The URL for sorting: ``com,example,www)/path`` for ``https://www.example.com/path``.

    Empty for null. Blanks and control characters are percent-encoded. Other texts than URLs stay as
    they are, after a ``)``.
    """
    host = F.lower(F.regexp_extract(url, r"(?s)^[^/?#]*?://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^[^/?#]*?://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    for code in [*range(33), 127]:
        key = F.replace(key, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return F.coalesce(key, F.lit(""))


def _record(fields: dict, http: bytes, payload: bytes) -> bytes:
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    block = http + payload
    return gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _name(page_id: int | None) -> str:
    return f"<urn:{uuid.uuid4().urn[4:]}>" if page_id is None else f"<urn:page:{page_id}>"


def _write_archives(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        out, name, offset = None, None, 0
        for batch in batches:
            places = []
            for page_id, url, payload, same in zip(*(batch.column(c) for c in ("page_id", "url", "html", "same_as"))):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/archives/{name}", compression=None)
                page_id, url, same = page_id.as_py(), url.as_py(), same.as_py()
                payload = (payload.as_py() or "").encode()
                revisit = same is not None and same != page_id
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record = _record({
                    "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
                    "WARC-Target-URI": url and "".join(f"%{ord(c):02X}" if c < " " else c for c in url),
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Refers-To": _name(same) if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "Content-Type": "application/http;msgtype=response"},
                    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload),
                    b"" if revisit else payload)
                out.write(record)
                places.append((name, offset, len(record)))
                offset += len(record)
            if places:
                yield pa.record_batch([batch.column("key"), *map(pa.array, zip(*places))],
                                      ["key", "archive", "offset", "length"])
        if out is not None:
            out.close()
    return run


def _write_index(folder: str) -> Callable:
    """Blocks of lines ``key place``, and after them the directory: each block's first key and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, offset, directory, waiting, out, last = f"{uuid.uuid4().hex}.gz", 0, [], [], None, None

        def write(text: str) -> tuple[int, int]:
            nonlocal offset
            data = gzip.compress(text.encode(), 6, mtime=0)
            out.write(data)
            offset += len(data)
            return offset - len(data), len(data)

        def close_block() -> None:
            place = write("\n".join(f"{key} {json.dumps(at)}" for key, *at in waiting))
            directory.append((waiting[0][0], *place))

        for batch in batches:
            for capture in zip(*(batch.column(c).to_pylist() for c in ("key", "archive", "offset", "length"))):
                if out is None:
                    out = store.open_output_stream(f"{root}/index/{name}", compression=None)
                waiting.append(capture)
                last = capture[0]
                if len(waiting) == BLOCK_CAPTURES:
                    close_block()
                    waiting = []
        if waiting:
            close_block()
        if out is not None:
            at, length = write(json.dumps(directory))
            out.close()
            yield pa.record_batch([[name], [directory[0][0]], [last], [at], [length]],
                                  ["file", "first_key", "last_key", "directory_at", "directory_length"])
    return run


def _same_payloads(captures: DataFrame, tables: WorkingTables) -> DataFrame:
    """``captures`` with ``same_as``: of the captures with an equal payload, the largest page id.

    Null where no other capture has the payload. Payloads that very many captures share are few, and
    joined as a broadcast; the others can't fill a task.
    """
    digest = F.unhex(F.sha1(F.coalesce("html", F.lit(""))))
    repeated = tables.save("repeated", captures.groupBy(digest.alias("digest")).agg(
        F.max("page_id").alias("same_as"), F.count("*").alias("n")).filter("n > 1"))
    common = F.col("n") * COMMON_SHARE > captures.count()
    captures = captures.withColumn("digest", digest).join(F.broadcast(
        repeated.filter(common).select("digest", F.col("same_as").alias("common"))), "digest", "left")
    # A payload that is found already gets a key of its own, so that its captures spread over all tasks.
    captures = captures.withColumn("digest", F.when(F.col("common").isNotNull(), F.concat(
        F.col("digest"), F.coalesce("page_id", F.lit(0)).cast("string").cast("binary"))).otherwise(F.col("digest")))
    return captures.join(bounded_broadcast(repeated.filter(~common).select("digest", "same_as"), 500_000), "digest", "left") \
        .withColumn("same_as", F.coalesce("common", "same_as"))


def write_archive(captures: DataFrame, folder: str) -> None:
    """Write ``captures`` (page_id, url, html) and their index to a new ``folder``.

    The payload is ``html`` in UTF-8, or nothing where it is null. Of the captures with equal payloads the
    one with the largest page id is a response, and the others are records that revisit it. Captures
    without page id can't be referred to; among themselves they all stay responses. So do rows that share
    both page id and payload. A null URL is left out of the record and found as null.
    """
    spark = captures.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "archive")
    store, root = _open(folder)
    for part in ("archives", "index"):
        store.create_dir(f"{root}/{part}", recursive=True)
    captures = captures.select(F.col("page_id").cast("long"), "url", "html")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    places = tables.save("places", _same_payloads(captures, tables).select(
        url_key(F.col("url")).alias("key"), "page_id", "url", "html", "same_as").mapInArrow(
        _write_archives(folder, date), f"key string, {PLACES}"))
    order = ["key", "archive", "offset"]
    places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_write_index(folder), (
        "file string, first_key string, last_key string, directory_at long, directory_length long")) \
        .write.parquet(f"{folder}/files")
    tables.drop("places", "repeated")


def _route(files: Broadcast):
    """For each key the index files that may have it: one, or several in a row for a very common key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = ([f[at].encode() for f in files.value] for at in (1, 2))
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = [(at, key) for key in keys
                     for at in range(bisect_left(last, key.encode()), bisect_right(first, key.encode()))]
            if found:
                yield pa.record_batch([*map(pa.array, zip(*found))], ["file", "key"])
    return run


def _look_up(folder: str, files: Broadcast) -> Callable:
    def places(source: pa.NativeFile, info: tuple, keys: list[bytes]) -> Iterator[tuple]:
        def read(at: int, length: int) -> bytes:
            return gzip.decompress(source.read_at(length, at))
        directory = json.loads(read(*info[3:]))
        starts = [key.encode() for key, *_ in directory]
        now, lines = None, []
        for key in keys:
            for block in range(max(bisect_left(starts, key) - 1, 0), bisect_right(starts, key)):
                if block != now:
                    now, lines = block, read(*directory[block][1:]).split(b"\n")
                for line in lines[bisect_left(lines, key + b" "):bisect_left(lines, key + b"!")]:
                    yield tuple(json.loads(line[len(key) + 1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        rows = ((f, k) for b in batches for f, k in zip(b.column("file").to_pylist(), b.column("key").to_pylist()))
        for file, group in groupby(rows, lambda row: row[0]):
            info = files.value[file]
            with store.open_input_file(f"{root}/index/{info[0]}") as source:
                yield from _batches(places(source, info, [key.encode() for _, key in group]), ["archive", "offset", "length"])
    return run


def _batches(rows: Iterator[tuple], names: list[str], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.record_batch([*map(pa.array, zip(*waiting))], names)
            waiting = []
    if waiting:
        yield pa.record_batch([*map(pa.array, zip(*waiting))], names)


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Where the captures of ``urls`` (url) lie: ``archive, offset, length``.

    Each URL is searched once, null as well; one without captures finds nothing. URLs that differ only in
    scheme or in the case of the host count as the same.
    """
    ship_package(spark)
    files = [tuple(r) for r in spark.read.parquet(f"{folder}/files").orderBy("first_key", "last_key").collect()]
    shared = spark.sparkContext.broadcast(files)  # one row for each index file
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    return keys.mapInArrow(_route(shared), "file long, key string").repartitionByRange("file", "key") \
        .sortWithinPartitions("file", "key").mapInArrow(_look_up(folder, shared), PLACES)


def _parse(record: bytes) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        name = fields.get(name, "").strip("<>")
        return int(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), length,
            digest, payload if response else None)


def _read_records(folder: str, payloads: bool) -> Callable:
    names = [field.split()[0] for field in RECORDS.split(", ")] + ["payload"] * payloads

    def records(store: fs.FileSystem, path: str, places: list[tuple[int, int]]) -> Iterator[tuple]:
        with store.open_input_file(path) as source:
            start, data = 0, b""
            for at, (offset, length) in enumerate(places):
                if offset + length > start + len(data):
                    end = offset + length
                    for further, more in places[at + 1:]:  # neighbours come with the same read
                        if further != end or end + more - offset > READ_BYTES:
                            break
                        end += more
                    start, data = offset, source.read_at(end - offset, offset)
                yield _parse(data[offset - start:offset - start + length])[:len(names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        schema = pa.schema([(n, pa.int64() if n in ("page_id", "refers_to", "payload_bytes") else
                             pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")))
            for archive, group in groupby(rows, lambda row: row[0]):
                found = records(store, f"{root}/archives/{archive}", [row[1:] for row in group])
                for part in iter(lambda: _some(found), []):
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
    return run


def _some(rows: Iterator[tuple], n_bytes: int = 16 << 20) -> list[tuple]:
    """The next rows, up to about ``n_bytes`` of payload."""
    part = []
    for row in rows:
        part.append(row)
        n_bytes -= row[4] + 200
        if n_bytes < 0:
            break
    return part


def read_captures(spark: SparkSession, folder: str, places: DataFrame, payloads: bool = True) -> DataFrame:
    """The records at ``places``, each checked against its digest.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` and ``payload``, which is null for
    records that revisit another: it is in the response that they refer to.
    """
    ship_package(spark)
    order = ["archive", "offset"]
    return places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _read_records(folder, payloads), RECORDS + ", payload binary" * payloads)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, then find each one's URL in the index and read its records back."""
    folder, pages = fresh_dir(spark, "web-archive"), table(spark, tables_dir, "pages")
    write_archive(pages, folder)
    return read_captures(spark, folder, find_captures(spark, folder, pages), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
