"""Web pages in seekable Zstandard bundles of WARC records.

Each task writes its pages to bundles of its own. Records are gathered into
frames of about a megabyte that decompress on their own, and a bundle ends
with a seek table of its frames, in a frame that other readers skip. The index
maps a record to its bundle, its frame and its place in the frame, so one
record costs one seek and one small frame.

Pages with the same payload are stored once: the page with the largest id
carries it and the others refer to that page. A task that is repeated writes
new files; only the index of its finished attempt is kept.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm.shared import stored
from labflow.session import job_dir
from labflow.sources.tables import table_path

# Payloads below this size are stored again instead of referred to.
MIN_SHARED_BYTES = 1_000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# Marks of the seekable format: a frame to skip, and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, place int, length int"


def full_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host that Spark reads it from, so that all tasks mean the same place."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def _open(path: str, write: bool = False):
    system, name = fs.FileSystem.from_uri(path)
    if write:
        system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None) if write else system.open_input_file(name)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and plain size of each frame, their number and the mark."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_places(bundle) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, read from the end of an open bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", bundle.read(9))
    if mark != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    bundle.seek(size - 9 - 8 * count)
    places, at = [], 0
    for compressed, _ in struct.iter_unpack("<II", bundle.read(8 * count)):
        places.append((at, compressed))
        at += compressed
    return places


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or only its header if another page has the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": re.sub(r"\s", "", url or "") or "urn:unknown",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's fields, the length of its full payload, and the payload as far as the record has it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        rows: list[tuple] = []
        frame, path, out, frames, written = [], "", None, [], 0

        def end_frame():
            nonlocal frame, written
            plain = b"".join(frame)
            packed = compress(plain)
            out.write(packed)
            frames.append((len(packed), len(plain)))
            written += len(packed)
            frame = []

        def end_bundle():
            nonlocal out
            if frame:
                end_frame()
            out.write(seek_table(frames))
            out.close()
            out = None

        filled = 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path, frames, written, filled = f"{folder}/{uuid.uuid4().hex}.warc.zst", [], 0, 0
                    out = _open(path, write=True)
                data = record(page["page_id"], page["url"], page["payload"], page["refers_to"], date)
                rows.append((page["page_id"], path, len(frames), filled, len(data)))
                frame.append(data)
                filled += len(data)
                if filled >= FRAME_BYTES:
                    end_frame()
                    filled = 0
                if written >= BUNDLE_BYTES:
                    end_bundle()
            # Rows of an open bundle are given out early; they count only if the whole task ends well.
            yield _index_rows(rows)
            rows = []
        if out is not None:
            end_bundle()
    return write


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["page_id", "bundle", "frame", "place", "length"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the records that the index names; of a run of rows in one frame, the frame is read once."""
    expand = zstandard.ZstdDecompressor().decompress
    path, bundle, places, at, plain = None, None, [], None, b""
    number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["bundle"] != path:
                if bundle:
                    bundle.close()
                path, at = row["bundle"], None
                bundle = _open(path)
                places = frame_places(bundle)
            if row["frame"] != at:
                at = row["frame"]
                bundle.seek(places[at][0])
                plain = expand(bundle.read(places[at][1]))
            fields, size, payload = parsed(plain[row["place"] : row["place"] + row["length"]])
            response = fields["WARC-Type"] == "response"
            digest = hashlib.sha1(payload).digest() if response else base64.b32decode(fields["WARC-Payload-Digest"][5:])
            out.append((
                number(fields["WARC-Record-ID"]), size, digest.hex(), fields["WARC-Type"],
                number(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"], payload if response else None,
            ))
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 7, types)], names)


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages (page_id, url, html)`` to bundles in ``folder`` and returns their index.

    ``folder`` must be reachable from every executor. A null html is an empty
    payload, a null url is recorded as unknown. Rows that share an id are
    written one by one. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    keyed = pages.withColumn("digest", F.when(F.length("payload") >= MIN_SHARED_BYTES, F.sha1("payload")))
    shared = keyed.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-payloads")
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")
    records = keyed.join(shared, "digest", "left").select("page_id", "url", "payload", refers_to)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_writer(full_uri(pages.sparkSession, folder), date), INDEX), "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records that rows of an index name, with the payload of responses; any subset of an index will do."""
    return index.mapInArrow(
        _read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages, reads them back and tells how each is stored."""
    index = write_archive(spark.read.parquet(table_path(sf_dir, "pages")), job_dir(spark, "archive"))
    return read_archive(index).drop("payload", "url")
