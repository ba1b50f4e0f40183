"""WARC archives of web pages, compressed record by record with a shared Zstandard dictionary.

An archive file begins with a skippable frame that holds the dictionary, so that
it can be read on its own; every record is a frame of its own, so that one can
be read without the others. The dictionary is built from archived pages. Each
task writes its pages to new files and reports them; files that a lost or
repeated task leaves behind are in no report and are never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.text_arrays import text_slices
from tickwise.session import work_folder

DICTIONARY_BYTES = 112_640
#: The dictionary is built from at most this many pages of up to so many bytes each.
SAMPLE_PAGES = 2000
SAMPLE_PAGE_BYTES = 32_768
#: Smaller payloads are archived in full each time.
REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20

#: The frame type that Zstandard archives of this kind use for their dictionary.
_DICTIONARY_FRAME = 0x184D2A5D
_RECORD_ID = "<urn:page:%s>"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _block(name: str, fields: list[tuple[str, object]]) -> bytes:
    """A first line and header fields; line breaks in values become blanks."""
    lines = [name, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """A response record, or a revisit without the payload if ``first`` names another page."""
    http = _block("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    body = http + (payload if first is None else b"")
    head = _block("WARC/1.1", [
        ("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", _RECORD_ID % page_id),
        ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", url or "about:blank"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", first and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Refers-To", None if first is None else _RECORD_ID % first),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))])
    return head + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's header fields, those of its HTTP message, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    if rest[len(body):] != b"\r\n\r\n":
        raise ValueError("a record doesn't end where its length says")
    http, _, payload = body.partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def build_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary from a bounded sample of pages; empty if they are too few or too small for one."""
    # Ids are drawn first: only the chosen pages are brought to the driver.
    drawn = (pages.filter(F.octet_length("html").between(1, SAMPLE_PAGE_BYTES)).select(F.col("page_id").alias("_drawn"))
             .distinct().orderBy(F.xxhash64("_drawn"), "_drawn").limit(SAMPLE_PAGES))
    sample = (pages.join(F.broadcast(drawn), F.col("page_id") == F.col("_drawn"), "left_semi")
              .select("page_id", "html").limit(SAMPLE_PAGES).toArrow().to_pylist())
    records = [warc_record(r["page_id"], None, (r["html"] or "").encode(), "", None) for r in sample]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 10), records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _write(batches: Iterable[pa.RecordBatch], folder: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    storage, place = _storage(folder)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True)
    file, name, size, count = None, "", 0, 0

    def report() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], names=["file", "records"])

    try:
        for part in text_slices(batches, "html"):
            for row in part.to_pylist():
                if file is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    file = storage.open_output_stream(f"{place}/{name}")
                    file.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    size = len(dictionary)
                record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["first"])
                packed = compressor.compress(record)
                file.write(packed)
                size, count = size + len(packed), count + 1
                if size >= FILE_BYTES:
                    file.close()
                    file = None
                    yield report()
        if file is not None:
            file.close()
            file = None
            yield report()
    finally:
        if file is not None:
            file.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` under the new folder ``folder``; returns ``file, records``.

    Of the pages with one payload of at least ``REVISIT_BYTES``, that with the largest page_id is stored and the
    others refer to it. A null html is an empty payload, a null url is ``about:blank``. Rows that repeat a page are
    records of their own; a page without an id is always stored in full.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    firsts = (pages.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("_last"), F.count(F.lit(1)).alias("_copies"))
              .filter("_copies > 1").select("digest", "_last"))
    # Only the pages' ids and digests are moved to find what repeats, not the pages.
    repeats = (pages.select("page_id", "digest").join(firsts, "digest").filter("page_id < _last")
               .select("page_id", "digest", F.col("_last").alias("first")).distinct())
    storage, place = _storage(folder)
    storage.create_dir(place, recursive=True)
    dictionary = build_dictionary(pages)
    report = f"{folder}/report"
    (pages.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "first")
     .mapInArrow(lambda batches: _write(batches, folder, dictionary), "file string, records long").write.parquet(report))
    return spark.read.schema("file string, records long").parquet(report)


def _frames(file: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    kind, length = struct.unpack("<II", file.read(8))
    if kind != _DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary = file.read(length)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = b""
    while rest or (rest := file.read(1 << 20)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]

    def page(name: str | None) -> int | None:
        number = name and name[len("<urn:page:"):-1]
        return int(number) if number and number != "None" else None

    for batch in batches:
        for path in batch.column("file").to_pylist():
            storage, place = _storage(path)
            rows: list[tuple] = []
            size = 0
            with storage.open_input_stream(place) as file:
                for record in _frames(file):
                    fields, http, payload = parse_record(record)
                    digest, full = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
                    if full and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {path}")
                    rows.append((page(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, fields["WARC-Type"],
                                 page(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"],
                                 payload.decode() if full else None))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(report: DataFrame) -> DataFrame:
    """Every record of the reported files, each file read by one task.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, html``; html is null for revisits.
    """
    files = report.select("file").repartition(report.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return files.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, url string, html string")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for one set of archives on the cluster's shared storage."""
    return work_folder(spark, "archives")
