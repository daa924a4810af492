"""Web archives (WARC) with a shared compression dictionary.

An archive is a Zstandard file. Its first frame is skippable and holds the
dictionary, and each record is a frame of its own, so a reader can start at any
record. A page whose payload another page already has is a revisit record,
which names the first page instead of repeating the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.sources.storage import run_folder

#: The skippable frame that holds the dictionary, and one that ends an archive.
DICTIONARY_MAGIC = 0x184D2A5D
END_MAGIC = 0x184D2A50
DICTIONARY_BYTES = 1 << 16
#: The dictionary is built from so many records, each cut to so many characters.
SAMPLE_RECORDS = 2000
SAMPLE_CHARS = 1 << 14
#: An archive is closed at this compressed size.
ARCHIVE_BYTES = 8 << 20
#: Payloads below this size are always stored.
MIN_REVISIT_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2000-01-01T00:00:00Z"

PAGES = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, captured: str = CAPTURED) -> bytes:
    """A WARC record of a page; with ``first_id``, a revisit of that page."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first_id is None else http
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": captured,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if first_id is not None:
        fields |= {"WARC-Refers-To": name(first_id), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a fixed choice of archived records; empty if there are too few to learn from."""
    sample = (pages.select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html"))
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).collect())
    records = [record(r.page_id, r.url, (r.html or "").encode(), None) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in the new folder ``folder``.

    The page with the smallest id among those with equal payloads is stored as
    a response, the others revisit it. A null html is an empty payload. Rows
    without an id are always stored.
    """
    dictionary = build_dictionary(pages)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = (hashed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
              .where("first_id < last_id").select("digest", "first_id"))
    placed = hashed.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=data).compress
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        # The line end that Spark's text writer adds to a row is the content of this last frame.
        end = struct.pack("<II", END_MAGIC, 1)
        frames, size = [lead], 0
        for batch in batches:
            for values in zip(*batch.columns):
                frames.append(compress(record(*(v.as_py() for v in values))))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join([*frames, end])])], names=["archive"])
                    frames, size = [lead], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join([*frames, end])])], names=["archive"])
    archives = placed.mapInArrow(run, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of an archive as rows of ``PAGES``; a revisit has no payload of its own."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive has no leading dictionary frame")
    data = zstandard.ZstdCompressionDict(content[8:8 + size]) if size else None
    source = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=data).stream_reader(
        io.BytesIO(content[8 + size:]), read_across_frames=True), 1 << 20)
    while source.readline():
        fields = {}
        while (line := source.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
            fields[key] = value
        http, _, payload = source.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        source.read(4)
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        page, first = (re.fullmatch(r"<urn:page:(-?\d*)>", fields.get(k, "<urn:page:>"))[1]
                       for k in ("WARC-Record-ID", "WARC-Refers-To"))
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of page {page} does not match its digest")
        yield (int(page) if page else None, fields.get("WARC-Target-URI"), length, digest, kind,
               int(first) if first else None, payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in PAGES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, PAGES)


def warc_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and return what the archives hold of each."""
    folder = run_folder(spark, "warc")
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).drop("payload", "url")
