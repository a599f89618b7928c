"""Web archives in the WARC format: write pages, read them back, and order all captures by URL and time.

Each record is a gzip member of its own, so that its place in the archive is enough
to read it. Of equal payloads one is stored and the others refer to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicktier.session import work_area

ARCHIVE_BYTES = 8 << 20
READ_BYTES = 1 << 14
LEAST_SHARED = 1000
UNDATED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLAIN_URL = "%!#$&'()*+,/:;=?@[]~"
# An empty gzip member ends each file.
END_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000").decode("latin-1")
# Captures that one task merges.
RANGE_ROWS = 200_000
CAPTURES = pa.schema([
    ("url_key", pa.string()), ("taken", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()),
    ("length", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64())])


def with_originals(pages: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """The pages with size and SHA-1 of their payloads, and the page each refers to.

    Of equal payloads of at least ``least_bytes``, the page with the largest id is
    stored. Only payloads that occur twice are looked up, from a table small
    enough for Spark to broadcast unless very many repeat.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", "html", *(["taken"] if "taken" in pages.columns else []),
                         F.length(body).cast("long").alias("payload_bytes"), F.sha1(body).alias("payload_digest"))
    same = ["payload_digest", "payload_bytes"]
    path = work_area(pages.sparkSession, "repeated-payloads")
    sized.where(F.col("payload_bytes") >= least_bytes).groupBy(*same).agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages").write.parquet(path, mode="overwrite")
    return sized.join(pages.sparkSession.read.parquet(path), same, "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("original")


def record(page: dict) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit that names the page with the same payload."""
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    if not revisit:
        block += (page["html"] or "").encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {page_urn(page['page_id'])}",
            f"WARC-Date: {page.get('taken') or UNDATED}", f"WARC-Target-URI: {quote(page['url'] or 'about:blank', safe=PLAIN_URL)}",
            f"WARC-Payload-Digest: sha1:{page['payload_digest']}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {page_urn(page['refers_to'])}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def page_urn(page_id: int | None) -> str:
    """Record id of a page."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per page of (page_id, url, html) into archives of about ARCHIVE_BYTES under ``path``.

    An optional column ``taken`` holds capture times like 2024-03-01T12:00:00Z. A
    null html is an empty payload, and a null url becomes about:blank. Spark's text
    writer puts each archive into a file of its own, so any storage it knows will do.
    """
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for page in batch.slice(start, 256).to_pylist():
                    held.append(record(page))
                    size += len(held[-1])
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], names=["archive"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], names=["archive"])

    with_originals(pages).mapInArrow(run, "archive binary").select(F.col("archive").cast("string")).write.options(
        maxRecordsPerFile=1, encoding="ISO-8859-1", lineSep=END_MEMBER).text(path)


def members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that holds something."""
    at = 0
    while at < len(archive):
        first, parts, member = at, [], zlib.decompressobj(31)
        while not member.eof:
            piece = archive[at:at + READ_BYTES]
            if not piece:
                raise ValueError(f"the record at {first} is cut short")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        if content := b"".join(parts):
            yield first, at - first, content


def url_key(url: str) -> str:
    """The host's names from the last to the first, then the path and query; a URL that cannot be parsed stays as it is."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname
    except ValueError:
        return url
    if not host:
        return url
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def capture(content: bytes) -> tuple:
    """URL key, time, page, payload size and digest, type and reference of a record; a payload must have its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page, refers_to = (int(n) if (n := fields.get(name, "")[len("<urn:page:"):-1]) else None
                       for name in ("WARC-Record-ID", "WARC-Refers-To"))
    size = int(http.rpartition(b"Content-Length: ")[2])
    return url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page, size, digest, kind, refers_to


def order_of(url: str, taken: str, page_id: int | None, archive: str, offset: int) -> tuple:
    """Sorts captures by URL key, time and page, pages without an id first."""
    return url, taken, page_id is not None, page_id or 0, archive, offset


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; the captures of an archive are a sorted run."""
    def run(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for offset, length, text in members(memoryview(content.as_buffer())):
                    url, taken, page, *rest = capture(text)
                    rows.append((url, taken, page, archive, offset, length, *rest))
                rows.sort(key=lambda row: order_of(*row[:5]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CAPTURES.types)], schema=CAPTURES)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, from_arrow_schema(CAPTURES))


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next entry takes one match per level."""

    def __init__(self, runs: list[list]):
        self.entries = [iter(run) for run in runs]
        # A run that has ended loses every match.
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else 0

    def _next(self, run: int) -> tuple:
        entry = next(self.entries[run], None)
        return (1,) if entry is None else (0, entry)

    def _play(self, node: int) -> int:
        if node >= len(self.heads):
            return node - len(self.heads)
        winner, loser = self._play(2 * node), self._play(2 * node + 1)
        if self.heads[loser] < self.heads[winner]:
            winner, loser = loser, winner
        self.losers[node] = loser
        return winner

    def __iter__(self) -> Iterator:
        while self.heads and self.heads[self.winner][0] == 0:
            yield self.heads[self.winner][1]
            self.heads[self.winner] = self._next(self.winner)
            node = (self.winner + len(self.heads)) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[self.winner]:
                    self.winner, self.losers[node] = self.losers[node], self.winner
                node //= 2


def merged_histories(captures: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page across the partitions of the result.

    Spark deals the key space into ranges of about RANGE_ROWS captures; a URL with a
    long history spans several. A task merges the parts of all archives' runs
    that fall into its range.
    """
    def run(batches):
        table, runs = pa.Table.from_batches(batches, CAPTURES), {}
        keys = zip(*(table.column(c).to_pylist() for c in ("url_key", "taken", "page_id", "archive", "offset")))
        for place, key in enumerate(keys):
            runs.setdefault(key[3], []).append((order_of(*key), place))
        for entries in runs.values():
            # The shuffle need not keep the order of a run; sorting one in order takes a single pass.
            entries.sort()
        places = pa.array([place for _, place in LoserTree(list(runs.values()))], pa.int64())
        yield from table.take(places).to_batches(10_000)

    ranges = -(-captures.count() // RANGE_ROWS) or 1
    return captures.repartitionByRange(ranges, "url_key", "taken", "page_id", "archive", "offset").mapInArrow(run, from_arrow_schema(CAPTURES))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and list every capture in the order of its URL's history."""
    archives, index = work_area(spark, "archives"), work_area(spark, "captures")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{archives}/warc")
    read_archives(spark, f"{archives}/warc").write.mode("overwrite").parquet(index)
    return merged_histories(spark.read.parquet(index)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "taken", "archive", "offset", "length")
