"""Write crawled pages as web archives and index them by URL and time.

``write_archives`` turns pages into WARC 1.1 records. A payload that several
pages share is written once; the other pages get short revisit records that
point to it. ``read_captures`` parses archives back, and ``capture_history``
merges their entries into one sequence ordered by URL key and capture time.

The merge is external. Every archive gives a run of entries in local order, and
the runs are stored. They are then cut at common key bounds, and each range is
merged from all its runs by a tree of losers. Bounds include time and page, so
a URL with a large share of all captures spreads over several ranges.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored

ARCHIVE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 1000
RANGE_ENTRIES = 100_000
READ_BYTES = 1 << 16

CRLF = "\r\n"
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = "url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, archive string, offset bigint"
ENTRY_TYPE = pa.schema(
    [(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (field.split() for field in ENTRY.split(", "))]
)


def _header(name: str, value: Column) -> Column:
    """A header line; line breaks in the value are percent-encoded, and null gives no line."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured_at: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files into the new ``folder``.

    ``captured_at`` is the crawl's time, such as ``2024-05-01T00:00:00Z``, or the name of a
    string column that has each page's own. Null html is an empty payload. Of pages
    with equal payloads of at least 1000 bytes the one with the largest id is
    written in full and the others as revisits. Files hold about
    ``archive_bytes`` of records each. An empty table writes no record.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    time = F.col(captured_at) if captured_at in pages.columns else F.lit(captured_at)
    rows = pages.select("page_id", "url", html.alias("html"), time.alias("time"), F.sha1(html.cast("binary")).alias("digest"))
    marks = stored(rows.select("page_id", "digest", F.octet_length("html").cast("bigint").alias("size")), "payloads")
    n, size = marks.agg(F.count(F.lit(1)), F.sum("size")).first()

    large = marks.where(F.col("size") >= MIN_REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    http = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
    is_revisit = F.col("refers_to").isNotNull()
    body = F.when(is_revisit, F.lit(http)).otherwise(F.concat(F.lit(http), F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("page_id"))),
        _header("WARC-Date", F.coalesce("time", F.lit("1970-01-01T00:00:00Z"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Payload-Length", F.octet_length("html").cast("string")),
        F.when(is_revisit, F.concat(_header("WARC-Refers-To", _urn(F.col("refers_to"))), F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        _header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(CRLF),
        body,
    )
    per_file = max(1, archive_bytes * n // max(size or 0, 1)) if n else 1
    writer = rows.join(revisits, ["page_id", "digest"], "left").select(record.alias("record")).write
    # The line separator is the blank line pair that closes every record.
    writer.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


class _Archive:
    """Reads a gzipped archive piece by piece."""

    def __init__(self, packed: bytes) -> None:
        self.packed, self.at, self.unpack = packed, 0, zlib.decompressobj(31)
        self.buffer, self.offset = bytearray(), 0

    def _fill(self) -> bool:
        if self.unpack.eof:  # archives may hold one gzip member per record
            self.at -= len(self.unpack.unused_data)
            self.unpack = zlib.decompressobj(31)
        if self.at >= len(self.packed):
            return False
        piece = self.packed[self.at : self.at + READ_BYTES]
        self.at += len(piece)
        self.buffer += self.unpack.decompress(piece)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to ``mark``, which is skipped; None at the end."""
        seen = 0
        while (found := self.buffer.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.buffer)
            if not self._fill():
                return None
        return self.take(found + len(mark))[:-len(mark)]

    def take(self, size: int) -> bytes:
        while len(self.buffer) < size and self._fill():
            pass
        if len(self.buffer) < size:
            raise ValueError(f"the archive ends inside a record at {self.offset}")
        taken = bytes(self.buffer[:size])
        del self.buffer[:size]
        self.offset += size
        return taken


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then path and query (``com,example)/a?b``).

    Scheme, user, port, fragment and the case of the host don't count. Null and
    what is no URL sort as they are.
    """
    try:
        parts = urlsplit(url or "")
        host = parts.hostname
    except ValueError:
        return url
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def archive_entries(name: str, packed: bytes) -> Iterator[tuple]:
    """One index entry for each record of an archive; payloads are measured and hashed anew."""
    archive = _Archive(packed)
    while True:
        start = archive.offset
        head = archive.until(END)
        if head is None:
            return
        fields = dict(line.split(": ", 1) for line in head.decode().split(CRLF)[1:])
        block = archive.take(int(fields["Content-Length"]))
        archive.take(len(END))
        kind = fields["WARC-Type"]
        if kind == "response":
            payload = memoryview(block)[block.index(END) + len(END) :]
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            size, digest = int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        refers_to = _page(fields.get("WARC-Refers-To"))
        yield url_key(fields.get("WARC-Target-URI")), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), size, digest, kind, refers_to, name, start


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*entries, strict=True)) or [()] * len(ENTRY_TYPE)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ENTRY_TYPE, strict=True)], schema=ENTRY_TYPE)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in ``folder``; those of one archive come in order, as a run."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                yield _batch(sorted(archive_entries(path.as_py().rpartition("/")[2], content.as_py()), key=_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(entries, ENTRY)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Every inner node keeps the run that lost there and passes the winner up, so
    an entry costs one comparison per level on the path of its own run.
    """
    k = len(runs)
    places = [0] * k
    heads = [(_order(run[0]), i) if run else None for i, run in enumerate(runs)]

    def wins(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    losers = [-1] * k
    winner = -1
    for leaf in range(k):  # the first runs wait in the nodes until a rival comes up
        node, winner = (leaf + k) // 2, leaf
        while node:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    while winner >= 0 and heads[winner] is not None:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        heads[winner] = (_order(run[places[winner]]), winner) if places[winner] < len(run) else None
        node = (winner + k) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(runs: DataFrame, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Merge index runs (see ``read_captures``) into one history.

    The rows come in the global order of URL key, capture time and page: all
    captures of a URL one after the other, the oldest first.
    """
    runs = stored(runs, "capture-runs")
    ranges = runs.count() // range_entries + 1

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                parts.setdefault(entry[7], []).append(entry)
        out = []
        for entry in merge_runs(list(parts.values())):
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    order = ["url_key", "captured_at", "page_id"]
    cut = runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order, "offset")
    return cut.mapInArrow(merged, ENTRY)
