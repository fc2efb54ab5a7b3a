"""Write web pages as WARC files and read them back.

Pages are sorted and cut into ranges of page ids by exact counts, and each range is written on its own, so equal input gives equal files however
many tasks there are.  Files are closed at a compressed size.  A payload that an earlier page already has is stored once; the later
pages become revisit records that name the first page.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.llm import storage

FILE_BYTES = 1 << 30
PART_BYTES = 32 << 20  # html in one range
_CELLS = 4096
LEAST_SHARED_BYTES = 100
DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member with a response record, or with a revisit record without the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id, digest), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page": refers_to}
    fields |= {"WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Page": "" if page_id is None else page_id, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def _write(folder: str, file_bytes: int, date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        page, firsts = None, {}
        for batch in batches:
            for part, page_id, url, html, digest, first in zip(*(batch.column(k) for k in ("part", "page_id", "url", "html", "digest", "first")), strict=True):
                if page_id.as_py() != page:
                    page, firsts = page_id.as_py(), {}
                if first.is_valid:
                    firsts[digest.as_py()] = first.as_py()
                else:
                    yield part.as_py(), record(page, url.as_py(), (html.as_py() or "").encode(), firsts.get(digest.as_py()), date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, names, counts, sizes = records(batches), [], [], []
        part, following = next(source, (None, None))
        own, number = part, 0
        while following is not None:
            own, number = part, number + 1 if part == own and names else 0
            names.append(f"pages-{own:06d}-{number:04d}.warc.gz")
            count = size = 0
            with storage.new_file(folder, names[-1]) as out:
                while part == own and (not count or size + len(following) <= file_bytes):
                    out.write(following)
                    count, size = count + 1, size + len(following)
                    part, following = next(source, (None, None))
            counts.append(count)
            sizes.append(size)
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "records": pa.array(counts, pa.int64()), "bytes": pa.array(sizes, pa.int64())})
    return run


def range_starts(ids: DataFrame, rows: int) -> list[int]:
    """First ids of ranges of ``ids(page_id)`` that hold about ``rows`` rows each, from exact counts.

    A histogram of the whole range is refined where a cell holds too many rows, so outliers and gaps do no harm."""
    low, high = ids.agg(F.min("page_id"), F.max("page_id")).first()
    starts, open_ranges = [], [] if low is None else [(low, high)]
    held = rows  # rows since the last start
    while open_ranges:
        low, high = open_ranges.pop()
        width = -(-(high - low + 1) // _CELLS)
        cell = F.call_function("div", F.col("page_id").cast("decimal(38,0)") - low, F.lit(width).cast("decimal(38,0)")).cast("int")
        counts = ids.where(F.col("page_id").between(low, high)).groupBy(cell.alias("cell")).count().collect()
        later = []
        for number, count in sorted(map(tuple, counts)):
            start = low + number * width
            if later or (count > rows and width > 1):
                later.append((start, min(start + width - 1, high), count))
            else:
                if held + count > rows:
                    starts.append(start)
                    held = 0
                held += count
        # What follows a crowded cell waits until that cell is cut, so that starts come in order.
        if later:
            if len(later) > 1:
                open_ranges.append((later[1][0], high))
            open_ranges.append(later[0][:2])
    return starts


def write(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE) -> None:
    """Write a record for every row of ``pages(page_id, url, html)`` into a new ``folder``.

    Of equal payloads of at least 100 bytes, the page with the smallest id holds the payload and later pages
    revisit it.  Null html is an empty payload.  Rows with a null page_id, and repeated rows of the first page, hold
    their own payload.
    """
    workspace.ensure_context_checkpoint_dir(pages.sparkSession)
    storage.create(folder)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("digest"))
    large = pages.where((F.octet_length(html) >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    # The first page's id travels as a small row that sorts just before the page, so html is shuffled once.
    revisits = (large.join(firsts.checkpoint(), "digest").where("page_id > first").distinct()
                .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "first"))
    rows = pages.withColumn("first", F.lit(None).cast("long")).unionByName(revisits)
    count, size = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    starts = np.array(range_starts(pages.select("page_id"), max(count * PART_BYTES // max(size or 0, PART_BYTES), 1)), np.int64)

    @F.arrow_udf("int")
    def part(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right"), pa.int32())

    ordered = rows.withColumn("part", part("page_id")).repartition("part").sortWithinPartitions("part", "page_id", F.col("first").desc_nulls_last(), "url", "digest")
    files = ordered.mapInArrow(_write(folder, file_bytes, date), "name string, records long, bytes long").checkpoint()
    storage.commit(folder, files)


def read_records(file, block: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a stream of gzip members."""
    left = b""
    while left or (left := file.read(block)):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            data = left or file.read(block)
            if not data:
                raise EOFError("the archive ends inside a record")
            parts.append(unpack.decompress(data))
            left = unpack.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def read(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` and, if wanted, ``url, html`` of every record.

    Payloads are checked against their digests; a revisit record tells its payload's size and digest only.
    """
    extra = ["url", "html"] if with_html else []
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *extra]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()][:len(names)]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = storage.locate(folder)
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                rows, size = [], 0
                for fields, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    new = fields["WARC-Type"] == "response"
                    if new and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"a payload in {name} does not match its digest")
                    rows.append((int(fields["Page"]) if fields["Page"] else None, int(re.search(rb"Content-Length: (\d+)", http)[1]), digest,
                                 fields["WARC-Type"], None if new else int(fields["Refers-To-Page"]),
                                 fields["WARC-Target-URI"], payload.decode() if new else None)[:len(names)])
                    size += len(payload) * with_html + 200
                    if size > 4 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = [(f["name"],) for f in storage.manifest(folder)["files"]]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + (", url string, html string" if with_html else "")
    return spark.createDataFrame(files, "name string").repartition(max(1, len(files))).mapInArrow(run, schema)
