"""Exact deduplication by an exchange of compressed fingerprints.

Hashing the texts is cheap; moving them is not. So every task sends only its sorted 64-bit fingerprints,
Golomb-coded, to the owners of their hash ranges. An owner sees all fingerprints of its range and answers
each sender with a bitmap of those that occur more than once. Only the texts behind set bits (suspects) are
then shuffled and compared byte by byte, so equal fingerprints of different texts do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.llm.storage import stored

SEGMENT_SCHEMA = "segment string, owner int, code binary, repeats binary, ids binary"
#: Fingerprints that a task holds before it sends them, and that an owner gets on average.
SEGMENT_ROWS = 4_000_000
OWNER_ROWS = 4_000_000


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct numbers below 2**width as Golomb-Rice coded gaps.

    A gap is cut into a quotient, written in unary, and a remainder of k bits. All quotients come first and
    all remainders after them, which lets NumPy decode them at once. Head: count, k, bytes of quotients.
    """
    values = values.astype(np.uint64)
    gaps = np.diff(values, prepend=np.uint64(0))
    k = max(0, min(width, int(width - np.log2(max(len(values), 1)) - 0.5)))
    quotients = (gaps >> np.uint64(k)).astype(np.int64) if k < 64 else np.zeros(len(gaps), np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = np.empty((len(values), k), np.uint8)
    for bit in range(k):
        rest[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    head = np.packbits(unary).tobytes()
    return np.array([len(values), k, len(head)], np.int64).tobytes() + head + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    n, k, size = np.frombuffer(code, np.int64, 3)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, size, 24)))[:n]
    gaps = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1)
    gaps = gaps << np.uint64(k) if k < 64 else np.zeros(n, np.uint64)
    rest = np.unpackbits(np.frombuffer(code, np.uint8, -1, 24 + size), count=n * k).reshape(n, k)
    for bit in range(k):
        gaps |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _segments(batches: Iterator[pa.RecordBatch], owner_bits: int) -> Iterator[pa.RecordBatch]:
    """Sends a task's fingerprints, one segment for each owner; the ids behind them stay in the segment."""
    def send(ids: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((ids, prints))
        ids, prints = ids[order], prints[order]
        distinct, repeats = np.unique(prints, return_counts=True)
        width = 64 - owner_bits
        owners = (distinct >> np.uint64(width)).astype(np.int64) if owner_bits else np.zeros(len(distinct), np.int64)
        last = np.cumsum(repeats)
        for owner in np.unique(owners):
            a, b = np.searchsorted(owners, [owner, owner + 1])
            own = distinct[a:b] & np.uint64((1 << width) - 1)
            yield pa.RecordBatch.from_pylist([{
                "segment": uuid.uuid4().hex, "owner": int(owner), "code": golomb_encode(own, width),
                "repeats": repeats[a:b].astype(np.int32).tobytes(),
                "ids": ids[last[a] - repeats[a]:last[b - 1]].tobytes()}], schema=schema)

    schema = pa.schema([("segment", pa.string()), ("owner", pa.int32()), ("code", pa.binary()),
                        ("repeats", pa.binary()), ("ids", pa.binary())])
    held, rows = [], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
        rows += len(batch)
        if rows >= SEGMENT_ROWS:
            yield from send(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held, rows = [], 0
    if rows:
        yield from send(*(np.concatenate(x) for x in zip(*held, strict=True)))


def _answers(segments: pa.Table) -> pa.Table:
    """An owner's work: for each segment of its range, a bit for each fingerprint that others sent too."""
    codes = [golomb_decode(c) for c in segments.column("code").to_pylist()]
    everything = np.sort(np.concatenate(codes))
    twice = np.unique(everything[1:][everything[1:] == everything[:-1]])
    bitmaps = [np.packbits(np.isin(c, twice, assume_unique=True)).tobytes() for c in codes]
    return pa.table({"segment": segments.column("segment"), "bitmap": pa.array(bitmaps, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back at the sender: the ids behind set bits, and those that met within the segment."""
    for batch in batches:
        for bitmap, repeats, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            counts = np.frombuffer(repeats, np.int32)
            flags = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(counts)).astype(bool) | (counts > 1)
            yield pa.record_batch([pa.array(np.frombuffer(ids, np.int64)[np.repeat(flags, counts)])],
                                  names=["doc_id"])


def find_suspects(documents: DataFrame) -> DataFrame:
    """Ids (doc_id, distinct) of the documents whose text's fingerprint occurs more than once."""
    rows = documents.count()
    owner_bits = max(4, int(np.ceil(np.log2(max(rows, 1) / OWNER_ROWS))) if rows else 0)
    prints = documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("print"))
    segments = stored(prints.mapInArrow(lambda b: _segments(b, owner_bits), SEGMENT_SCHEMA), "segments")
    answers = (segments.select("segment", "owner", "code").groupBy("owner")
               .applyInArrow(_answers, "segment string, bitmap binary"))
    return (segments.join(answers, "segment").select("bitmap", "repeats", "ids")
            .mapInArrow(_suspects, "doc_id long").distinct())


def find_copies(documents: DataFrame) -> DataFrame:
    """The documents with an id whose text occurs more than once: doc_id, text_id (a hash), keep_id, group_size.

    One row per input row. An id that several texts share is found by id and text_id.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    suspects = stored(find_suspects(texts), "suspects")
    compared = stored(texts.join(suspects, "doc_id", "left_semi"), "suspect-texts")
    groups = (compared.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return compared.join(groups, "text").select("doc_id", F.xxhash64("text").alias("text_id"), "keep_id", "group_size")


def _text_id() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def duplicate_report(documents: DataFrame) -> DataFrame:
    """What exact deduplication decides about every row of ``documents`` (doc_id, text).

    Returns doc_id, keep_id (the largest doc_id with the same text, which stays), group_size, kept, and
    text_sha256 (lower-case hex of the UTF-8 text). Texts are compared byte by byte; null counts as empty.
    A row without doc_id can't be named as a copy: it stays, with a null keep_id and a group of one. Rows
    that repeat both id and text count each in group_size.
    """
    copies = find_copies(documents).distinct()
    every = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text_id().alias("text_id"),
                             F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("text_sha256"))
    joined = every.join(copies, ["doc_id", "text_id"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
    return joined.select("doc_id", "keep_id", "group_size",
                         F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text, the one with the largest doc_id; all columns stay.

    Of rows that repeat both id and text any one stays. Rows without doc_id can't be named as copies and all stay.
    """
    copies = stored(find_copies(documents).groupBy("doc_id", "text_id", "keep_id").agg(F.count("*").alias("rows")), "copies")
    row = F.struct(*documents.columns).alias("row")
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text_id().alias("text_id"), row)
    keys = ["doc_id", "text_id"]
    # Only rows that stay but were given several times have to meet their repetitions.
    apart = named.join(copies.where("doc_id <> keep_id OR rows > 1").select(keys), keys, "left_anti")
    once = named.join(copies.where("doc_id = keep_id AND rows > 1").select(keys), keys, "left_semi").dropDuplicates(keys)
    return apart.unionByName(once).select("row.*")
