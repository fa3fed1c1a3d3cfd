"""Writing web pages as WARC archives and reading archives as a table of record chunks.

A payload of any size is written and read in pieces of ``CHUNK`` bytes. The
reader gives one row per record and chunk number, each with the digest of the
payload up to its end, so no task ever holds a whole record of an archive.
Pages that repeat an earlier payload are stored as revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, new_work_dir
from eventide.sources.tables import table_path

CHUNK = 1 << 20
FILE_BYTES = 64 << 20  # payload bytes after which a task begins another archive
REVISIT_FROM = 1000  # bytes; smaller payloads are stored again each time

_CHUNKS = "record_id string, page_id long, uri string, record_type string, refers_to long, chunk int, last boolean, payload_bytes long, payload_digest string, data binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, or of a plain path on a mounted shared folder."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``size`` and ``refers_to``: the largest page id with an equal payload, if that is another.

    Only ids and digests are compared; a payload of thousands of pages costs a
    partial maximum in each task. Pages with small payloads or a null id refer to none.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.withColumns({"digest": F.sha1(payload), "size": F.octet_length(payload).cast("long")})
    thin = digested.where(f"size >= {REVISIT_FROM}").select("page_id", "digest", "size")
    newest = thin.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = thin.join(newest, ["digest", "size"]).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return digested.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) rows as gzipped WARC files under ``folder``; return the files' paths.

    A null payload is empty and a null address is left blank. Each attempt of
    a task writes files of its own; only those of the attempts that count are
    in the result, which is stored, so a lost executor leaves no doubles.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, paths, written = None, [], 0
        for batch in batches:
            for page, url, html, digest, size, refers in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "size", "refers_to"))):
                if out is None or written > FILE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    system, path = _open(paths[-1])
                    system.create_dir(path.rpartition("/")[0])
                    out, written = system.open_output_stream(path, compression=None), 0
                _write_record(out, page.as_py(), url.as_py(), html, digest.as_py(), size.as_py(), refers.as_py())
                written += size.as_py()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return materialize(with_revisits(pages).select("page_id", "url", "html", "digest", "size", "refers_to").mapInArrow(write, "path string"))


def _write_record(out, page: int | None, url: str | None, html: pa.Scalar, digest: str, size: int, refers: int | None) -> None:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    kind, length = ("response", len(http) + size) if refers is None else ("revisit", len(http))
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Page-ID: {'' if page is None else page}",
        f"Payload-Length: {size}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {length}",
    ]
    if refers is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Refers-To-Page: {refers}"]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as record:
        record.write(("\r\n".join(head) + "\r\n\r\n").encode() + http)
        if refers is None and size:
            payload = html.as_buffer()
            for start in range(0, size, CHUNK):
                record.write(payload.slice(start, min(CHUNK, size - start)))
        record.write(b"\r\n\r\n")


def _header(stream) -> dict[str, str]:
    """Fields of the next header block; empty at the end of the archive."""
    fields: dict[str, str] = {}
    for line in iter(stream.readline, b""):
        line = line.rstrip(b"\r\n")
        if line:
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        elif fields:
            break
    return fields


def _records(stream, payloads: bool) -> Iterator[tuple]:
    """Chunk rows of all records of one archive."""
    while head := _header(stream):
        left, digest, size, chunk = int(head["Content-Length"]), hashlib.sha1(), 0, 0
        while left:  # the HTTP header belongs to the record but not to its payload
            line = stream.readline()
            left -= len(line)
            if not line.strip():
                break
        number = {k: int(head[k]) if head.get(k) else None for k in ("Page-ID", "Refers-To-Page", "Payload-Length")}
        row = (head["WARC-Record-ID"].strip("<>"), number["Page-ID"], head["WARC-Target-URI"], head["WARC-Type"], number["Refers-To-Page"])
        if head["WARC-Type"] == "revisit":
            yield *row, 0, True, number["Payload-Length"], head["WARC-Payload-Digest"].removeprefix("sha1:"), None
            continue
        while True:
            data = stream.read(min(CHUNK, left))
            if left and not data:
                raise EOFError(f"record {row[0]} is cut off")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield *row, chunk, not left, size, digest.hexdigest(), data if payloads else None
            chunk += 1
            if not left:
                break
        if digest.hexdigest() != head["WARC-Payload-Digest"].removeprefix("sha1:"):
            raise ValueError(f"record {row[0]} does not match its digest")


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record and chunk of the archives in ``paths``.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) run up to the
    end of the chunk; the row marked ``last`` has those of the whole payload. An
    empty payload is one empty chunk. A revisit is one row without data that
    carries the size and digest of the payload it refers to. Without
    ``payloads`` the data column stays null.
    """
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in _CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, local = _open(path)
                with system.open_input_stream(local, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in _records(stream, payloads):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if len(rows) == 5000 or held > 8 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return paths.mapInArrow(read, _CHUNKS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as archives, and list the records read back from them."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url", "html")
    records = read_archives(write_archives(pages, new_work_dir(spark, "archives")), payloads=False)
    return records.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
