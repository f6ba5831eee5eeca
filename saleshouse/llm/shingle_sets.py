"""Near-duplicate documents by the overlap of their word shingles, found through SuperMinHash signatures.

A signature has a slot for each of ``SLOTS`` rankings of all shingles and keeps the lowest rank that the document's
shingles reach there. One shingle's ranks in the different slots are a permutation of 0, 1, 2, ..., not independent
draws. So they spread evenly, which makes signatures vary less than plain MinHash, and once every slot
is taken, later and thus higher ranks can be skipped.

Documents that agree in all slots of a band meet as candidates. Links are confirmed on the whole sets, and components
of links become groups. Bands may be large, so no pair is built whose ends are already connected, and two bounds
that can't rule out a link go first: the sizes of the sets, and the parity of their shingles in 512 cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from saleshouse.llm.components import connected_components
from saleshouse.llm.storage import stored, utf8
from saleshouse.operators.joins import join_dimension

#: Bands and slots per band. Sets that share 80 % of their union miss each other in all bands once in two million times.
BANDS, BAND_SLOTS = 48, 6
#: A prime of at least BANDS * BAND_SLOTS, so that every step width visits all slots.
SLOTS = 293
FREE = np.uint64(2 ** 64 - 1)
#: Words of the parity sketch.
SKETCH = 8
#: Shingles that are ranked at once.
CHUNK = 400_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; with fewer words the whole sequence is the only one."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    size = min(shingle_words, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + each[at:at + len(hashes)]
    hashes = np.sort(mix(hashes))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def signatures(shingles: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """The SuperMinHash signature of each document; ``owner`` tells whose each shingle is.

    Each shingle walks through the slots with a start and a step width of its own, and what it leaves at step n ranks
    between n and n + 1. So only slots that earlier steps left free can change, and a document without free
    slots is done.
    """
    held = np.full(documents * SLOTS, FREE)
    start, width = mix(shingles + np.uint64(1)), mix(shingles + np.uint64(2))
    slot = ((start >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
    width = 1 + ((width >> np.uint64(32)) * np.uint64(SLOTS - 1) >> np.uint64(32)).astype(np.int64)
    base = owner * SLOTS
    live = np.unique(owner)
    for step in range(SLOTS):
        at = base + slot
        free = np.flatnonzero(held[at] == FREE)
        draw = mix(shingles[free] + np.uint64(step + 3)) >> np.uint64(16)
        np.minimum.at(held, at[free], draw | np.uint64(step << 48))
        unfinished = (held.reshape(documents, SLOTS)[live] == FREE).any(axis=1)
        if not unfinished.all():
            live = live[unfinished]
            if not len(live):
                break
            going = np.zeros(documents, bool)
            going[live] = True
            going = going[owner]
            shingles, owner, base, slot, width = (x[going] for x in (shingles, owner, base, slot, width))
        slot += width
        slot[slot >= SLOTS] -= SLOTS
    return held.reshape(documents, SLOTS)


def band_keys(held: np.ndarray) -> np.ndarray:
    """One number per document and band that is equal if all slots of the band are."""
    # Slots of a band lie BANDS apart: neighbours are more alike in small sets.
    slots = held[:, :BANDS * BAND_SLOTS].reshape(len(held), BAND_SLOTS, BANDS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(held), 1))
    for at in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, at])
    return keys


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """512 bits, each set if an odd number of shingles falls on it. Two sets differ in at least as many
    shingles as their sketches in bits."""
    counts = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


SKETCH_COLUMNS = [f"s{i}" for i in range(SKETCH)]
PRINT_SCHEMA = "doc_id long, text_id long, node long, size int, keys array<long>, " + ", ".join(f"{c} long" for c in SKETCH_COLUMNS)


def _prints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """What is known of each document without its text; node, a hash of the shingle set, is null without words."""
    def emit(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        held = signatures(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
        nodes = [xxhash.xxh64_intdigest(s.tobytes()) - 2 ** 63 if len(s) else None for s in sets]
        keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(held).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        sketches = np.array([parity_sketch(s) for s in sets]).reshape(len(sets), SKETCH)
        return pa.record_batch([rows.column(0), rows.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), keys,
                                *(pa.array(sketches[:, i]) for i in range(SKETCH))],
                               names=["doc_id", "text_id", "node", "size", "keys", *SKETCH_COLUMNS])

    for batch in batches:
        start, held, sets = 0, 0, []
        for row, text in enumerate(utf8(batch.column(2))):
            sets.append(shingle_hashes(text, shingle_words))
            held += max(len(sets[-1]), SLOTS)
            if held >= CHUNK or row + 1 == len(batch):
                yield emit(batch.slice(start, len(sets)), sets)
                start, held, sets = row + 1, 0, []


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(utf8(batch.column(1))):
            yield pa.record_batch([batch.column(0).slice(row, 1), pa.array([shingle_hashes(text, shingle_words).view(np.int64)], pa.list_(pa.int64()))],
                                  names=["node", "shingles"])


def _may_link(percent: int) -> Column:
    """False only for rows with two sets (a and b) that can't share ``percent`` % of their union."""
    size = lambda side: F.col(f"{side}.size").cast("long")
    differ = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH_COLUMNS), F.lit(0))
    return ((100 * F.least(size("a"), size("b")) >= percent * F.greatest(size("a"), size("b")))
            & (differ * (100 + percent) <= (100 - percent) * (size("a") + size("b"))))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least ``percent`` % of their union."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = join_dimension(pairs, side("a"), "a", broadcast_bytes=8 << 20).join(side("b"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return both.where(100 * common.cast("long") >= percent * union.cast("long")).select("a", "b")


def _linked_nodes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """(node, root) of the sets connected by links between members of the same band, the roots left out.

    ``members`` holds key, node, size and the sketch. Each round takes some members of every band that isn't connected
    yet as centres and compares them with the members of other components; then they have met everyone and leave.
    The first round takes one centre, which settles most bands; later ones take 16 times as many as the last.
    """
    roots, centres = None, 1
    while True:
        rows = members.withColumn("root", F.col("node")) if roots is None else (
            join_dimension(members, roots, "node", "left", broadcast_bytes=8 << 20).withColumn("root", F.coalesce("root", "node")))
        bands = (rows.groupBy("key").agg(F.min("node").alias("least"), F.count("*").alias("held"), F.min("root").alias("low"),
                                         F.max("root").alias("high")).where("low < high").select("key", "least", "held"))
        chance = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
        rows = stored(rows.join(bands, "key")
                      .withColumn("centre", (F.col("node") == F.col("least")) | (chance * F.col("held") < centres - 1)), "open-bands")
        if rows.isEmpty():
            return roots
        a, b = rows.where("centre").alias("a"), rows.alias("b")
        pairs = (a.join(b, F.col("a.key") == F.col("b.key"))
                 .where((F.col("a.root") != F.col("b.root")) & (~F.col("b.centre") | (F.col("a.node") < F.col("b.node"))) & _may_link(percent))
                 .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
        links = _confirmed(stored(pairs, "candidate-pairs"), sets, percent)
        roots = connected_components(links if roots is None else links.union(roots.select("node", "root")))
        members = rows.where("not centre").select("key", "node", "size", *SKETCH_COLUMNS)
        centres *= 16


def shingle_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) whose sets of word shingles share at least ``percent`` % of their union.

    Texts are lower-cased (A-Z) and split at ASCII white space. A text with fewer than ``shingle_words`` words has
    one shingle, all its words; one without words has none and is linked with nothing. Returns one row per document
    row: doc_id, n_shingles (different ones), component_id (the smallest doc_id that links lead to) and kept (doc_id
    is component_id). A row without doc_id takes part; it is kept if its group has no ids at all.

    Shingles and sets are told apart by 64-bit hashes. Sets above the limit are missed if they agree in no band,
    at worst once in two million links, and then only if no other link connects them.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_id"),
                             F.col("text").cast("string").alias("text"))
    prints = stored(texts.mapInArrow(lambda b: _prints(b, shingle_words), PRINT_SCHEMA), "shingle-prints")
    nodes = prints.where("node is not null").dropDuplicates(["node"])
    # Most bands hold one set. So bands are dealt out once, as two numbers a row, and sketches come to the crowded ones only.
    crowded = (nodes.select(F.explode("keys").alias("key"), "node").withColumn("held", F.count("*").over(Window.partitionBy("key")))
               .where("held > 1").select("key", "node"))
    members = stored(join_dimension(stored(crowded, "crowded-keys"), nodes.select("node", "size", *SKETCH_COLUMNS), "node", broadcast_bytes=8 << 20)
                     .select("key", "node", "size", *SKETCH_COLUMNS), "crowded-bands")
    # One document row stands for each set; its id and text hash find its text again, however many copies there are.
    wanted = (prints.join(members.select("node").distinct(), "node", "left_semi")
              .groupBy("node").agg(F.min(F.struct("doc_id", "text_id")).alias("row")).select("node", "row.*"))
    t, w = texts.alias("t"), wanted.alias("w")
    found = (t.join(w, F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_id") == F.col("w.text_id")))
             .select("w.node", "t.text"))
    sets = stored(found.mapInArrow(lambda b: _sets(b, shingle_words), "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    roots = _linked_nodes(members, sets, percent)
    slim = prints.select("doc_id", "node", "size")
    least = slim.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    if roots is not None:
        rooted = stored(least.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root")), "shingle-roots")
        groups = rooted.groupBy("root").agg(F.min("first_id").alias("first_id"))
        least = join_dimension(rooted.select("node", "root"), groups, "root", broadcast_bytes=8 << 20).select("node", "first_id")
    named = join_dimension(slim, stored(least, "shingle-groups"), "node", "left", broadcast_bytes=8 << 20)
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return named.select("doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
