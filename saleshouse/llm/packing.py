"""Packing tokenised documents into sequences of a fixed length by the harmonic method.

A piece whose length lies between capacity / (k + 1) and capacity / k belongs to class k, and a sequence of
class k takes exactly k such pieces. No task has to look for room or know of another's sequences. A piece
that would leave much of its place empty is cut first: the part that fills a place of the next class goes
there, and the rest looks for its own class.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

PACKED_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: How a byte-level BPE splits text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, for a byte-level BPE whose ids follow the order of its merges.

    The file is one of the tokenizers library. tiktoken does the merging, since it gives the same ids several
    times as fast. It can't split texts with a million blanks in a row; those are left to the library itself.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut(length: int, capacity: int, waste: float = 0.02) -> list[int]:
    """Lengths of the pieces of a document: whole sequences first, then pieces that nearly fill their places."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        place = capacity // k
        if place - rest <= waste * place or rest < capacity // 32:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= capacity // (k + 1)
    return pieces


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = load_tokenizer(path)
    sequence = TaskContext.get().partitionId() << 40
    waiting: dict[int, list[tuple]] = {}
    full: list[tuple] = []

    def close(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc_id, start, ids, total in pieces:
            full.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
            offset += len(ids)
        sequence += 1

    def rows() -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*full, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)]
        full.clear()
        return pa.record_batch(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
            start = 0
            for length in cut(len(ids), capacity):
                k = capacity // length
                own = waiting.setdefault(k, [])
                own.append((doc_id, start, ids[start:start + length], len(ids)))
                start += length
                if len(own) == k:
                    close(waiting.pop(k))
            if len(full) >= 5000:
                yield rows()
    # Sequences that are not full when the task ends: their pieces, longest first, one after another.
    room, last = capacity, []
    for doc_id, start, ids, total in (p for k in sorted(waiting) for p in waiting[k]):
        while len(ids):
            last.append((doc_id, start, ids[:room], total))
            start, ids, room = start + len(last[-1][2]), ids[room:], room - len(last[-1][2])
            if not room:
                close(last)
                room, last = capacity, []
    if last:
        close(last)
    if full:
        yield rows()


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack the token ids of all documents (doc_id, text), each ended by ``end_id``, into sequences.

    Returns one row per piece: doc_id, start (ids of the document before the piece), length, doc_tokens,
    sequence_id, offset in the sequence, and ids (unsigned 32-bit little-endian numbers). Every id is in one
    piece; a sequence holds at most ``capacity`` ids without gaps. A null or empty text is just its end id. Each
    task fills sequences of its own, and only its last one can be far from full.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda b: _pack(b, tokenizer_file, end_id, capacity), PACKED_SCHEMA)
