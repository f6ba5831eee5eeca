"""Near-duplicate documents by SimHash, found through the bit counts of fingerprint segments.

A 64-bit fingerprint is cut into 32 segments of two bits, and each segment is replaced by how many of its
bits are set. Two fingerprints that differ in d bits have count vectors at a Manhattan distance of at most
d, so the vectors can be searched instead. The vector's segments are dealt to ``blocks`` groups; if the
distance is at most d, at least ``blocks`` - d groups agree entirely. Every choice of so many groups is a
grid, and vectors meet in a grid cell. There the Manhattan distance rules out most pairs before the
fingerprints themselves are compared, so no link is lost and none is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from saleshouse.llm.components import connected_components
from saleshouse.llm.storage import stored, utf8

LOW_BITS = np.uint64(0x5555555555555555)
#: In cells of up to so many fingerprints all are compared at once; larger ones are explored from link to link.
SMALL_CELL = 32
#: Rows of the grids that one task sorts and compares in memory, 16 bytes each.
TASK_ROWS = 4_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """The majority vote of the hashes of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 100_000):
        some = hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8)
        votes += np.add.reduce(np.unpackbits(some, axis=1, bitorder="little"), axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(text, shingle_words) for text in utf8(batch.column(1))]
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(prints, pa.int64())], names=["doc_id", "text_id", "print"])


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The two-bit segments' bit counts, each written in unary, so that the Manhattan distance of two
    vectors is the number of bits in which they differ."""
    high, low = (prints >> np.uint64(1)) & LOW_BITS, prints & LOW_BITS
    return (high | low) | ((high & low) << np.uint64(1))


def _cells(batches: Iterator[pa.RecordBatch], distance: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with the grid cells that it lies in."""
    own = [sum(3 << (2 * segment) for segment in range(block, 32, blocks)) for block in range(blocks)]
    grids = [np.uint64(sum(choice)) for choice in combinations(own, blocks - distance)]
    for batch in batches:
        prints = batch.column(0).to_numpy()
        counts = segment_counts(prints.view(np.uint64))
        for at in range(0, len(prints), 10_000):
            some = counts[at:at + 10_000]
            cells = np.concatenate([(some & grid) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
                                    for i, grid in enumerate(grids)])
            cells ^= cells >> np.uint64(29)
            yield pa.record_batch([pa.array(cells.view(np.int64)), pa.array(np.tile(prints[at:at + 10_000], len(grids)))],
                                  names=["cell", "print"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same numbers as the pairs (a, b): every number to the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(one):
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        np.minimum.at(root, high, low)
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        apart = root[one] != root[two]
        one, two = one[apart], two[apart]
    under = root != np.arange(len(nodes))
    return nodes[under], nodes[root[under]]


def _explore(prints: np.ndarray, counts: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that connect a large cell's near fingerprints, each found once, without comparing all pairs
    inside a dense group: what a fingerprint has reached is not compared with it again."""
    rest, a, b = np.arange(len(prints)), [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            seed = queue.pop()
            near = np.bitwise_count(counts[rest] ^ counts[seed]) <= distance
            near[near] = np.bitwise_count(prints[rest[near]] ^ prints[seed]) <= distance
            found, rest = rest[near], rest[~near]
            queue.extend(found)
            a.append(prints[found])
            b.append(np.full(len(found), prints[seed]))
    return a, b


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of a task's cells, thinned to those that keep them connected."""
    held = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches if len(b)]
    if not held:
        return
    cells, prints = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(cells, kind="stable")
    cells, prints = cells[order], prints[order]
    counts = segment_counts(prints)
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    sizes = np.diff(starts, append=len(cells))
    # What follows each fingerprint in its cell; 0 in large cells, which are explored one by one below.
    after = np.repeat(starts + sizes, sizes) - np.arange(len(cells)) - 1
    after[np.repeat(sizes > SMALL_CELL, sizes)] = 0
    a, b = [], []
    at = np.flatnonzero(after)
    for step in range(1, SMALL_CELL):
        at = at[after[at] >= step]
        near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        a.append(prints[near])
        b.append(prints[near + step])
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        own = slice(start, start + size)
        more = _explore(prints[own], counts[own], distance)
        a += more[0]
        b += more[1]
    one, two = forest(np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64))
    yield pa.record_batch([pa.array(one), pa.array(two)], names=["a", "b"])


def fitting_blocks(prints: int, distance: int) -> int:
    """The fewest blocks, from distance + 3 on, whose cells hold at most half of ``SMALL_CELL`` unrelated fingerprints.

    A segment's bit count is worth 1.5 bits: it is 0 or 2 in a quarter of all cases each, and else 1. More blocks than
    twice the distance and 3 would make more grids than they save comparisons.
    """
    for blocks in range(distance + 3, min(2 * distance + 3, 32)):
        if 2 * prints <= SMALL_CELL * 2 ** (1.5 * 32 * (blocks - distance) / blocks):
            return blocks
    return min(2 * distance + 3, 32)


def _grouped(documents: DataFrame, shingle_words: int, distance: int, blocks: int | None) -> DataFrame:
    """doc_id, text_id (a hash of the text), print and component_id of every document."""
    if blocks is not None and blocks <= distance:
        raise ValueError("blocks must exceed the distance, or no grid is sure to hold both ends of a link")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("text_id"))
    prints = stored(texts.mapInArrow(lambda b: _fingerprints(b, shingle_words), "doc_id long, text_id long, print long"), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    count = distinct.count()
    blocks = blocks or fitting_blocks(count, distance)
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * comb(blocks, distance) // TASK_ROWS)
    links = (distinct.select("print").mapInArrow(lambda b: _cells(b, distance, blocks), "cell long, print long")
             .repartition(tasks, "cell").mapInArrow(lambda b: _links(b, distance), "a long, b long"))
    roots = connected_components(links)
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
                    .select("print", "first_id", F.coalesce("root", "print").alias("root")), "simhash-roots")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return prints.join(named, "print")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int | None = None) -> DataFrame:
    """Group the documents (doc_id, text) whose SimHash fingerprints are linked by small bit distances.

    Texts are lower-cased (A-Z) and split at ASCII white space; shingles of ``shingle_words`` words, or the
    whole text if it has fewer, vote on the bits. Fingerprints link at up to ``distance`` differing bits.
    Returns one row per document row: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links lead to. Null and empty texts have fingerprint zero and link like any other. More
    ``blocks`` make more, finer grids; by default their number follows that of the different fingerprints. The result
    is the same with any number above ``distance``.
    """
    return _grouped(documents, shingle_words, distance, blocks).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int | None = None) -> DataFrame:
    """``documents`` with one row for each group of near duplicates: its smallest doc_id. All columns stay.

    A row goes by its id and text, so another text with the same id isn't lost. Rows without doc_id stay.
    """
    groups = stored(_grouped(documents, shingle_words, distance, blocks), "near-duplicates")
    dropped = groups.where("doc_id <> component_id").select("doc_id", "text_id").distinct()
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_id"),
                             F.struct(*documents.columns).alias("row"))
    return named.join(dropped, ["doc_id", "text_id"], "left_anti").select("row.*")
