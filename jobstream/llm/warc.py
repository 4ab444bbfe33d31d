"""WARC archives: written one gzip member a record, read back as a stream.

A page whose payload equals an earlier one's is stored as a revisit record,
which has no content of its own and names the record it repeats.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import joined, saved
from jobstream.session import new_work_dir

LEAST_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
RECORDS = "record_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, intact boolean"


def record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def members(stream) -> Iterator[tuple[bytes, bool]]:
    """The content of each gzip member of a stream, and whether it was whole."""
    inflate, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(CHUNK)):
        try:
            parts.append(inflate.decompress(data))
        except zlib.error:
            yield b"".join(parts), False
            return
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts), True
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        yield b"".join(parts), False


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, given as a path or a URI."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/(?!/)", "file:///", folder))


def _page(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def parse(content: bytes, whole: bool) -> tuple:
    """The fields of one record, framed by its content length and checked by its digests."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    size = int(fields.get("Content-Length", 0))
    block = rest[:size]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    revisit = fields.get("WARC-Type") == "revisit"
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    intact = whole and rest[size:] == b"\r\n\r\n" and fields.get("WARC-Block-Digest") == f"sha256:{sha256(block).hexdigest()}"
    intact = intact and (revisit or sha256(payload).hexdigest() == digest)
    return _page(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), fields.get("WARC-Type"), _page(fields.get("WARC-Refers-To")), None if revisit else payload, int(length[1]) if length else len(payload), digest, intact


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page below ``folder``; returns ``path, records``.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; other columns are
    not read. A null html is an empty payload, a null url is left out. Of the
    pages with equal payloads of at least 100 bytes, the one with the smallest
    page_id is stored whole and the others refer to it; pages without an id are
    always stored whole. Repeated rows give repeated records.

    Each task writes one archive under a new name. The names returned are
    those of the tasks that succeeded; files of lost attempts are not among
    them. ``folder`` must be one that pyarrow can open from every executor.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copies = saved(rows.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("page_id").alias("n")).where("n > 1").drop("n"), "copies")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, place = _open(folder)
        name, count, out = f"{place}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, url, payload, digest, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "first")), strict=True):
                out = out or target.open_output_stream(name, compression=None)
                out.write(record(page, url, payload, digest, first if first != page and page is not None else None, date))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["path", "records"])

    return saved(joined(rows, copies, "digest", "left").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of the archives listed in ``path``, one after the other.

    Returns ``record_id, url, record_type, refers_to, payload, payload_bytes,
    payload_digest, intact``. Revisits have no payload; their size and digest
    are those of the full one. A record that is cut short or does not match its
    digests is not ``intact``; nothing is read behind a damaged gzip member.
    """
    schema = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = _open(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows, held = [], 0
            with source.open_input_stream(path, compression=None) as stream:
                for content, whole in members(stream):
                    rows.append(parse(content, whole))
                    held += len(content)
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared work folder and read them back."""
    folder = new_work_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
