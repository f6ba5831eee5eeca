"""Packed token ids as binary matrices, filled by best-fit decreasing.

Documents longer than a row are split; then pieces are placed from the longest to the shortest, each in the row
that it leaves the least room in. A segment tree over the possible amounts of room finds that row in a few
steps. Each batch of rows becomes two NumPy files: ``<shard>.ids.npy``, the matrix of ids, and
``<shard>.resets.npy``, the cumulative lengths of all segments of the matrix read row by row. These are also the places
where positions start again at 0, so that documents in one row don't see each other; the padding at the end of
a row is a segment of its own.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from saleshouse.llm.packing import load_tokenizer

PLACED_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, shard string, row long, offset long, "
                 "ids_crc32 long")
#: Ids that a task gathers before it packs them.
SHARD_IDS = 4_000_000


class RoomTree:
    """Which amounts of room, 0 to ``capacity``, some row has left; finds the least that is enough."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.size
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room that is at least ``least``."""
        node = least + self.size
        while not self.any[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return room, row


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and offset of each piece, and the number of rows. No piece may be longer than ``capacity``."""
    rows, offsets, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    tree = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found, count = (capacity, count), count + 1
        rows[i], offsets[i] = found[1], capacity - found[0]
        if found[0] > lengths[i]:
            tree.add(found[0] - lengths[i], found[1])
    return rows, offsets, count


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str, end_id: int, capacity: int,
           kind: type) -> Iterator[pa.RecordBatch]:
    encode, (files, root) = load_tokenizer(path), pa.fs.FileSystem.from_uri(folder)

    def save(name: str, array: np.ndarray) -> None:
        held = io.BytesIO()
        np.save(held, array)
        with files.open_output_stream(f"{root}/{name}.npy", compression=None) as out:
            out.write(held.getbuffer())

    def shard(pieces: list[tuple]) -> pa.RecordBatch:
        name = uuid.uuid4().hex
        lengths = [len(p[2]) for p in pieces]
        rows, offsets, count = best_fit_decreasing(lengths, capacity)
        matrix = np.full(count * capacity, end_id, kind)
        starts = rows * capacity + offsets
        for at, (_, _, ids, _) in zip(starts, pieces, strict=True):
            matrix[at:at + len(ids)] = ids
        save(f"{name}.ids", matrix.reshape(count, capacity))
        save(f"{name}.resets", np.unique(np.concatenate([starts, starts + lengths, [count * capacity]])))
        return pa.record_batch({
            "doc_id": pa.array([p[0] for p in pieces], pa.int64()), "start": pa.array([p[1] for p in pieces], pa.int64()),
            "length": pa.array(lengths, pa.int64()), "doc_tokens": pa.array([p[3] for p in pieces], pa.int64()),
            "shard": pa.array([name] * len(pieces)), "row": pa.array(rows), "offset": pa.array(offsets),
            "ids_crc32": pa.array([zlib.crc32(p[2].tobytes()) for p in pieces], pa.int64())})

    pieces, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
            pieces += [(doc_id, at, ids[at:at + capacity], len(ids)) for at in range(0, len(ids), capacity)]
            held += len(ids)
            if held >= SHARD_IDS:
                yield shard(pieces)
                pieces, held = [], 0
    if pieces:
        yield shard(pieces)


def write_matrices(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Write the token ids of all documents (doc_id, text), each ended by ``end_id``, as matrices in ``folder``.

    Returns where each piece lies: doc_id, start (ids of the document before it), length, doc_tokens, shard, row and
    offset in the matrix, and the CRC-32 of its ids as unsigned 32-bit little-endian numbers. The files are written
    when the result is computed: store it and read the stored rows. Shards that it doesn't name come from
    attempts that were lost and don't count. Ids take 16 bits in all files if the whole vocabulary fits, else 32. Rows are padded with ``end_id``. A null or empty text is just its end id.
    """
    files, root = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    largest = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
    kind = np.uint16 if largest < 1 << 16 else np.uint32
    return texts.mapInArrow(lambda b: _write(b, folder, tokenizer_file, end_id, capacity, kind), PLACED_SCHEMA)
