"""Web archives (WARC) with a two-level capture index.

Records are gzip members in large archive files, so one can be read without the rest. The index lists every
capture under its reversed-host key (``com,example,www)/path``), which puts the pages of a host side by side.
The sorted list is cut into compressed blocks; a sparse directory names each block's first capture. A lookup
searches the list of index files, then one directory, then one block, each by bisection, and only then reads
the record's byte range.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.llm.storage import new_folder, stored

ENTRY_SCHEMA = "surt string, capture_id long, archive string, offset long, length long"
RECORD_SCHEMA = ("capture_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")
#: An archive file is closed beyond this size; an index block holds so many captures.
ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 2000
#: What the index holds for captures without an id; it sorts before all ids.
NO_ID = -(1 << 63)


def surt(url: Column) -> Column:
    """Sort key of a URL: scheme dropped, host lower-cased and reversed. A null URL has an empty key."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")


def _record(record_id: uuid.UUID, date: str, capture_id: int | None, url: str | None, html: bytes | None, size: int, digest: str,
            refers_to: int | None, first_url: str | None) -> bytes:
    """One gzipped record. A revisit repeats the HTTP head and leaves the payload out.

    Ids of captures have header fields of their own, because a record's id must be unique and captures may repeat.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (html or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id.urn}>", f"WARC-Date: {date}", f"WARC-Target-URI: {_uri(url)}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if capture_id is not None:
        head.append(f"Capture-ID: {capture_id}")
    if refers_to is not None:
        head += [f"Capture-Refers-To: {refers_to}", f"WARC-Refers-To-Target-URI: {_uri(first_url)}", f"WARC-Refers-To-Date: {date}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    text = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(text + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Writes a task's records. Files have names of their own for each attempt, and only what a finished
    task returns gets into the index, so an attempt that is lost leaves nothing that is read."""
    files, root = pa.fs.FileSystem.from_uri(folder)
    name = out = None
    try:
        for batch in batches:
            entries = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key, capture_id, *record = row
                if out is None:
                    file_id = uuid.uuid4()
                    name = f"{file_id.hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                at = out.tell()
                out.write(_record(uuid.uuid5(file_id, str(at)), date, capture_id, *record))
                entries.append((key, NO_ID if capture_id is None else capture_id, name, at, out.tell() - at))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            if entries:
                yield pa.record_batch([pa.array(c) for c in zip(*entries, strict=True)],
                                      names=["surt", "capture_id", "archive", "offset", "length"])
    finally:
        if out is not None:
            out.close()


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Writes a sorted range of captures as blocks, and their directory; returns the range's first capture."""
    files, root = pa.fs.FileSystem.from_uri(folder)
    name, directory, held = uuid.uuid4().hex, [], []

    def flush(out, rows: list) -> None:
        block = gzip.compress(json.dumps(rows).encode(), 6)
        directory.append((rows[0][0], rows[0][1], out.tell(), len(block)))
        out.write(block)

    with files.open_output_stream(f"{root}/{name}.blocks", compression=None) as out:
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(held) >= BLOCK_CAPTURES:
                flush(out, held[:BLOCK_CAPTURES])
                held = held[BLOCK_CAPTURES:]
        if held:
            flush(out, held)
    if directory:
        with files.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
            out.write(gzip.compress(json.dumps(directory).encode()))
        yield pa.record_batch([pa.array([directory[0][0]]), pa.array([directory[0][1]], pa.int64()), pa.array([name])],
                              names=["surt", "capture_id", "name"])


@dataclass(frozen=True)
class Archive:
    """A folder of archive and index files, and the first capture of each index file, sorted."""

    folder: str
    ranges: tuple[tuple[str, int, str], ...]


def write_archive(captures: DataFrame, smallest_shared: int = 100, captured_at: dt.datetime | None = None) -> Archive:
    """Archive ``captures`` (capture_id long, url, html) in a new folder of the cluster's shared folder.

    Of captures with equal payloads of at least ``smallest_shared`` bytes, the one with the smallest
    capture_id is written as a response and the others as revisits of it; shorter payloads are always
    written. A null html is an empty payload, a null url an empty one. A capture without an id is archived too, but no
    other refers to it. A capture given twice is archived twice. Records bear the time ``captured_at`` (UTC; default: now).
    """
    spark = captures.sparkSession
    folder = new_folder(spark, "archive")
    root = pa.fs.FileSystem.from_uri(folder)
    root[0].create_dir(root[1])
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    full = captures.select(
        F.col("capture_id").cast("long").alias("capture_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    hashed = full.select("*", F.length("html").cast("long").alias("size"), F.sha2("html", 256).alias("digest"))
    first = (hashed.where(F.col("size") >= smallest_shared).groupBy("digest")
             .agg(F.min("capture_id").alias("first_id"), F.min_by("url", "capture_id").alias("first_url"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    again = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("capture_id"))
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = hashed.join(first, "digest", "left").select(
        surt(F.col("url")).alias("surt"), "capture_id", "url", F.when(again, None).otherwise(F.col("html")).alias("html"),
        "size", "digest", F.when(again, F.col("first_id")).alias("refers_to"), "first_url")
    entries = stored(records.mapInArrow(lambda b: _write(b, folder, date), ENTRY_SCHEMA), "captures")
    ranges = (entries.repartitionByRange("surt", "capture_id").sortWithinPartitions("surt", "capture_id")
              .mapInArrow(lambda b: _write_index(b, folder), "surt string, capture_id long, name string"))
    return Archive(folder, tuple(sorted(map(tuple, ranges.collect()))))


def _find(batches: Iterator[pa.RecordBatch], archive: Archive) -> Iterator[pa.RecordBatch]:
    files, root = pa.fs.FileSystem.from_uri(archive.folder)
    starts = [r[:2] for r in archive.ranges]
    held: dict[str, tuple] = {}

    def directory(at: int) -> list:
        name = archive.ranges[at][2]
        if held.get("directory", (None,))[0] != name:
            with files.open_input_file(f"{root}/{name}.directory") as file:
                held["directory"] = name, [(x[0], x[1], *x[2:]) for x in json.loads(gzip.decompress(file.read()))]
        return held["directory"][1]

    def block(at: int, number: int) -> list:
        name, (_, _, offset, length) = archive.ranges[at][2], directory(at)[number]
        if held.get("block", (None,))[0] != (name, number):
            with files.open_input_file(f"{root}/{name}.blocks") as file:
                held["block"] = (name, number), [tuple(x) for x in json.loads(gzip.decompress(file.read_at(length, offset)))]
        return held["block"][1]

    def find(key: str, capture_id: int | None) -> Iterator[tuple]:
        low = (key, NO_ID if capture_id is None else capture_id)
        # Equal captures may begin in the range or block before the first that starts with one.
        at = max(0, bisect_left(starts, low) - 1)
        number = max(0, bisect_left(directory(at), low, key=lambda x: x[:2]) - 1)
        while True:
            rows = block(at, number)
            for row in rows[bisect_left(rows, low, key=lambda x: x[:2]):]:
                if row[0] != key or capture_id is not None and row[1] != capture_id:
                    return
                yield row
            number += 1
            if number == len(directory(at)):
                at, number = at + 1, 0
                if at == len(starts):
                    return

    for batch in batches:
        rows = [row for key, capture_id in zip(*(c.to_pylist() for c in batch.columns), strict=True) if starts
                for row in find(key, capture_id)]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)],
                                  names=["surt", "capture_id", "archive", "offset", "length"])


def find_captures(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Look up captures by ``wanted`` (url, capture_id); a null capture_id asks for all captures of the url.

    Returns where each record lies: surt, capture_id, archive, offset, length. A record is returned once, however many wanted
    rows ask for it. Those are sorted like the index, so that a task reads each block that it needs just once.
    """
    keys = wanted.select(surt(F.col("url")).alias("surt"), F.col("capture_id").cast("long").alias("capture_id")).distinct()
    return (keys.repartitionByRange("surt", "capture_id").sortWithinPartitions("surt", "capture_id")
            .mapInArrow(lambda b: _find(b, archive), ENTRY_SCHEMA).distinct()
            .withColumn("capture_id", F.nullif("capture_id", F.lit(NO_ID))))


def _parse(record: bytes, keep_payload: bool) -> tuple:
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    capture_id, refers_to = (int(fields[f]) if f in fields else None for f in ("Capture-ID", "Capture-Refers-To"))
    if refers_to is None and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (capture_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, size, digest,
            payload if keep_payload and refers_to is None else None)


def _read(batches: Iterator[pa.RecordBatch], folder: str, keep_payload: bool) -> Iterator[pa.RecordBatch]:
    files, root = pa.fs.FileSystem.from_uri(folder)
    schema = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    name = file = None
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                if archive != name:
                    name, file = archive, files.open_input_file(f"{root}/{archive}")
                rows.append(_parse(file.read_at(length, offset), keep_payload))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def read_records(archive: Archive, found: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read the records that :func:`find_captures` found, by byte range, and check their payloads' digests.

    Returns capture_id, url, record_type (response or revisit), refers_to, payload_bytes and payload_digest of the
    full payload, and payload: null for revisits, whose payload is that of refers_to, or if not asked for.
    """
    stretch = (F.col("offset") / (64 << 20)).cast("long")
    return (found.repartition("archive", stretch).sortWithinPartitions("archive", "offset")
            .select("archive", "offset", "length").mapInArrow(lambda b: _read(b, archive.folder, keep_payload), RECORD_SCHEMA))
