"""Web archives in seekable Zstandard bundles.

Every page becomes one WARC record.  Of pages with equal content the one with the largest id is
stored as a response; the others become revisits, which name it and carry no content.  Each task
appends its records to a bundle as independent frames of about a megabyte, ends it with the standard
seek table in a skippable frame, and returns where each record lies: bundle, frame, offset in the
frame and length.  One record is read by decompressing one frame.

A bundle has a new name in every attempt and counts only once the index names it, so lost or repeated
tasks leave no wrong records.  Null content is stored as empty.  Rows that repeat an id are records of
their own.  Addresses may be null, and line breaks in them are escaped.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import saved
from cartwheel.session import work_dir
from cartwheel.tables import read_table

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
#: Content that one reading task takes.
TASK_BYTES = 1 << 27
INDEX = "page_id long, bundle string, frame int, record_offset long, record_length long"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"
#: Of the seekable format: the skippable frame's and the seek table's magic numbers.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def to_record(page_id: int, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``payload`` is None for revisits, whose HTTP head still states the size."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + (payload or b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode())]
    if url is not None:
        head.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + block + b"\r\n\r\n"


def from_records(frame: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, or of a part that begins and ends with a record; content that does not match its digest is an error."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in frame[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        start = frame.index(b"\r\n\r\n", body) + 4
        size = int(re.search(rb"Content-Length: (\d+)", frame[body:start])[1])
        revisit, digest = head["WARC-Type"] == "revisit", head["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None if revisit else frame[start:end]
        number = lambda name: int(re.search(r"(-?\d+)>$", head[name])[1])
        if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        yield number("WARC-Record-ID"), head["WARC-Type"], number("WARC-Refers-To") if revisit else None, head.get("WARC-Target-URI"), digest, size, payload
        at = end + 4


class Bundle:
    """An archive under construction."""

    def __init__(self, folder: str):
        store, path = _store(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.part, self.part_bytes, self.bytes, self.index = [], 0, 0, []

    def add(self, page_id: int, record: bytes) -> None:
        self.index.append((page_id, self.name, len(self.sizes), self.part_bytes, len(record)))
        self.part.append(record)
        self.part_bytes += len(record)
        if self.part_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.part:
            packed = zstandard.compress(b"".join(self.part), 3)
            self.out.write(packed)
            self.sizes.append((len(packed), self.part_bytes))
            self.bytes += len(packed)
            self.part, self.part_bytes = [], 0

    def close(self) -> pd.DataFrame:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return pd.DataFrame(self.index, columns=["page_id", "bundle", "frame", "record_offset", "record_length"])


def seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the end of the file."""
    file.seek(file.size() - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(file.size() - 9 - 8 * frames)
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * frames)):
        out.append((at, packed))
        at += packed
    return out


def write_bundles(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` under ``folder`` and return the record index.
    Content of fewer than ``least`` bytes is always stored in full."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    equal = (rows.where(F.octet_length("html") >= least).groupBy("sha1")
             .agg(F.max("page_id").alias("latest"), F.min("page_id").alias("first")).where("latest != first").drop("first"))
    marked = rows.join(equal, "sha1", "left").select(
        "page_id", "url", "sha1", F.octet_length("html").alias("length"), F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"),
        F.when(F.col("latest").isNull() | (F.col("latest") == F.col("page_id")), F.encode("html", "utf-8")).alias("payload"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                bundle = bundle or Bundle(folder)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                bundle.add(row.page_id, to_record(row.page_id, row.url, row.payload, row.length, row.sha1, refers_to, date))
                if bundle.bytes >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    # ids stay strings on the way, as pandas would turn a column with gaps into floats
    return saved(marked.withColumn("refers_to", F.col("refers_to").cast("string")).mapInPandas(write, INDEX), "warc-index")


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each cut out of its frame by offset and length: pass the whole
    index, or the rows of some pages to read these only."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        for batch in batches:
            for name, rows in batch.groupby("bundle"):
                with store.open_input_file(f"{path}/{name}") as file:
                    places = seek_table(file)
                    for frame, wanted in rows.groupby("frame"):
                        file.seek(places[frame][0])
                        plain = zstandard.decompress(file.read(places[frame][1]))
                        records = [r for at, size in zip(wanted["record_offset"], wanted["record_length"]) for r in from_records(plain[at:at + size])]
                        found = pd.DataFrame(records, columns=[c.split()[0] for c in RECORD.split(", ")])
                        yield found.assign(refers_to=pd.array([r[2] for r in records], "Int64"))

    # an index row is tiny and its record is not, so tasks are dealt by content
    tasks = (index.agg(F.sum("record_length")).first()[0] or 0) // TASK_BYTES + index.sparkSession.sparkContext.defaultParallelism
    places = index.select("bundle", "frame", "record_offset", "record_length")
    return places.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "record_offset").mapInPandas(read, RECORD)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the bundles back and list their records."""
    out = work_dir(spark, "warc")
    index = write_bundles(read_table(spark, folder, "pages"), out)
    return read_bundles(index, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
