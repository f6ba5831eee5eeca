"""SimHash fingerprints of documents, how alike two of them are, and which lie near a given one.

Every distinct pair of neighbouring words is hashed to 128 bits. It votes for its set bits and against the
others, with a weight that grows slowly with how often it occurs; the sign of the sum is the fingerprint's
bit. Two texts that share most of their weight therefore agree in most bits, and unrelated texts in half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.llm.storage import utf8

BITS = 128


def fingerprint(text: bytes) -> bytes:
    """16 bytes; equal for equal texts, and all zero for a text without words."""
    words = text.lower().split()
    if not words:
        return bytes(BITS // 8)
    terms = Counter(map(b" ".join, zip(words, words[1:], strict=False))) if len(words) > 1 else {words[0]: 1}
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), np.uint8).reshape(-1, BITS // 8)
    weights = 1 + np.log(np.fromiter(terms.values(), np.float64, len(terms)))
    votes = np.zeros(BITS)
    for at in range(0, len(terms), 10_000):
        votes += weights[at:at + 10_000] @ np.unpackbits(hashes[at:at + 10_000], axis=1).astype(np.float64)
    return np.packbits(votes > weights.sum() / 2).tobytes()


def _fingerprints(batches: Iterator[pa.RecordBatch], texts: list[int], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array(map(fingerprint, utf8(c)), pa.binary()) if i in texts else c
                               for i, c in enumerate(batch.columns)], names=names)


def add_fingerprints(table: DataFrame, *text_columns: str) -> DataFrame:
    """``table`` with each of the text columns replaced by its fingerprint (16 bytes, binary).

    Null and empty texts have the fingerprint zero. Other columns stay as they are.
    """
    names, at = table.columns, [table.columns.index(c) for c in text_columns]
    kinds = ", ".join(f"`{f.name}` {'binary' if i in at else f.dataType.simpleString()}"
                      for i, f in enumerate(table.schema))
    return table.mapInArrow(lambda batches: _fingerprints(batches, at, names), kinds)


def _halves(print_: Column) -> list[Column]:
    digits = F.hex(print_)
    return [F.conv(F.substring(digits, at, 16), 16, -10).cast("long") for at in (1, 17)]


def bit_distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b), strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0 for unrelated ones: the estimated cosine of the weighted terms."""
    return F.greatest(F.lit(0.0), F.cos(bit_distance(a, b) * F.lit(np.pi / BITS)))


def _near_prints(prints: DataFrame, queries: DataFrame, radius: int, blocks: int | None) -> DataFrame:
    """(q, p): each fingerprint of ``queries`` with every different one of ``prints`` within ``radius`` bits, itself included.

    The bits are dealt to ``blocks`` blocks (radius + 1 by default). Fingerprints within the radius agree on
    at least ``blocks`` - ``radius`` of them, so each choice of so many blocks, brought to the front, is a
    table in which near ones share their first bits.
    """
    blocks = blocks or radius + 1
    edges = np.linspace(0, BITS, blocks + 1).astype(int)

    def tables(own: DataFrame, name: str) -> DataFrame:
        bits = F.concat(*(F.lpad(F.conv(F.substring(F.hex("fingerprint"), at, 8), 16, 2), 32, "0") for at in range(1, 33, 8)))
        part = [F.substring(F.col("bits"), int(a) + 1, int(b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        keys = [F.xxhash64(F.lit(i), *choice) for i, choice in enumerate(combinations(part, blocks - radius))]
        return (own.select("fingerprint").distinct().withColumn("bits", bits)
                .select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("block")))

    return (tables(queries, "q").join(tables(prints, "p"), "block")
            .where(bit_distance(F.col("q"), F.col("p")) <= radius).select("q", "p").distinct())


def find_near(prints: DataFrame, queries: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """All rows of ``prints`` within ``radius`` bits of each row of ``queries``; both (doc_id, fingerprint).

    Returns query_id, doc_id and distance, each pair once; equal fingerprints are searched once and joined to their rows
    at the end. More ``blocks`` than radius + 1 make more tables with fewer candidates each.
    """
    return (_near_prints(prints, queries, radius, blocks)
            .join(queries.select(F.col("fingerprint").alias("q"), F.col("doc_id").alias("query_id")), "q")
            .join(prints.select(F.col("fingerprint").alias("p"), "doc_id"), "p")
            .select("query_id", "doc_id", bit_distance(F.col("q"), F.col("p")).alias("distance")))


def count_near(prints: DataFrame, queries: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """How many rows of ``prints`` lie within ``radius`` bits of each different fingerprint of ``queries``.

    Both tables have a column fingerprint. Returns fingerprint and n_near. Rows with equal fingerprints are counted before the
    search, so large groups of copies make no pairs.
    """
    sizes = prints.groupBy(F.col("fingerprint").alias("p")).agg(F.count("*").alias("n"))
    return (_near_prints(sizes.select(F.col("p").alias("fingerprint")), queries, radius, blocks).join(sizes, "p")
            .groupBy(F.col("q").alias("fingerprint")).agg(F.sum("n").alias("n_near")))
