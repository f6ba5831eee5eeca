"""SentencePiece encoding that keeps track of where each piece lies in the original text.

A model first normalises text: its compiled character map replaces the longest prefix it knows at each
place, blanks become U+2581, and often one is put in front. Pieces are cut from the normalised text, so their
places in the original are lost. Here normalisation also records, for every byte it writes, the byte of the
original that it came from, and that projects the ends of all pieces back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

ENCODED_SCHEMA = "doc_id long, ids array<int>, bounds array<int>, decoded string"
BLANK = "▁".encode()
#: Texts that are encoded at once; bounds what a task holds.
CHUNK = 200


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, and their replacements.

    The layout is the library's: a 32-bit length, the trie's 32-bit units, then zero-terminated strings. In a
    unit, the low byte and the top bit are the label, bit 8 tells that a key ends here, and the rest is the
    offset to the children, shifted by 8 more bits if bit 9 is set.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, np.uint32, size // 4, 4).tolist() if size else []
        self.strings = blob[4 + size:]
        self.first = np.array([bool(self.units) and self._step(self._root(), b) is not None for b in range(256)])

    def _children(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _root(self) -> int:
        return self._children(0)

    def _step(self, children: int, byte: int) -> int | None:
        at = children ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest key at ``start`` and what replaces it."""
        found, children = None, self._root()
        for at in range(start, len(text)):
            node = self._step(children, text[at])
            if node is None:
                break
            children = self._children(node)
            if self.units[node] & 0x100:
                found = at + 1 - start, self.units[children] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.strings[found[1]:self.strings.index(b"\0", found[1])]


class Normalizer:
    """Normalises texts as a model does, with the source of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.tidy, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text after the character map, and for each byte the start of what it replaces."""
        flat = np.frombuffer(text, np.uint8)
        parts, sources, done = [], [], 0
        for at in np.flatnonzero(self.map.first[flat]) if self.map.units else ():
            if at < done or not (found := self.map.longest(text, int(at))):
                continue
            parts += [flat[done:at], np.frombuffer(found[1], np.uint8)]
            sources += [np.arange(done, at), np.full(len(found[1]), at)]
            done = int(at) + found[0]
        return np.concatenate([*parts, flat[done:]]), np.concatenate([*sources, np.arange(done, len(flat))]).astype(np.int64)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them and their end the place in ``text`` it stands for."""
        flat, source = self._replaced(text)
        end = len(text)
        if self.tidy:
            blank = flat == 0x20
            keep = ~blank | np.concatenate([[False], ~blank[:-1]])
            if len(keep) and blank[-1]:
                tail = np.flatnonzero(~blank)[-1] + 1 if (~blank).any() else 0
                end = int(source[tail]) if tail < len(source) else end
                keep[tail:] = False
            flat, source = flat[keep], source[keep]
        if not len(flat):
            return b"", np.array([end])
        if self.prefix:
            flat, source = np.concatenate([[0x20], flat]).astype(np.uint8), np.concatenate([source[:1], source])
        if self.escape:
            source = np.repeat(source, np.where(flat == 0x20, len(BLANK), 1))
            return flat.tobytes().replace(b" ", BLANK), np.append(source, end)
        return flat.tobytes(), np.append(source, end)


class Encoder:
    """A model with its normaliser; encodes many texts at once."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            proto.ParseFromString(file.read())
        self.normalize = Normalizer(proto.normalizer_spec)
        self.unknown = self.model.unk_id()
        self.sizes = np.array([1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).encode())
                               for i in range(self.model.vocab_size())])

    def bounds(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Byte offsets in ``text`` between its pieces, from the first piece's start to the last one's end."""
        normal, source = self.normalize(text.encode())
        sizes = self.sizes[ids]
        if self.unknown in ids:
            sizes = np.array([1 if self.model.is_byte(int(i)) else len(piece.encode())
                              for i, piece in zip(ids, self.model.encode(text, out_type=str), strict=True)])
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        if ends[-1] != len(normal):
            raise ValueError(f"the pieces have {ends[-1]} bytes, the normalised text has {len(normal)}")
        return source[ends]


def _encode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model_file)
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            some = batch.slice(at, CHUNK)
            texts = [t or "" for t in some.column(1).to_pylist()]
            encoded = encoder.model.encode(texts, num_threads=1)
            ids = [np.array(i, np.int32) for i in encoded]
            bounds = [encoder.bounds(t, i) for t, i in zip(texts, ids, strict=True)]
            lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32),
                                              np.concatenate(own).astype(np.int32)) for own in (ids, bounds)]
            yield pa.record_batch([some.column(0), *lists, pa.array(encoder.model.decode(encoded), pa.string())],
                                  names=["doc_id", "ids", "bounds", "decoded"])


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every text of ``documents`` (doc_id, text) with a SentencePiece model.

    Returns one row per document row: doc_id; ids, exactly the library's, without begin or end ids; bounds,
    the UTF-8 byte offsets in the original text between which the pieces lie (piece i from bounds[i] to
    bounds[i + 1]; one that only stands for an added blank is empty); and decoded, the text of the ids. Null and
    empty texts have no ids, one bound and an empty decoded text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda b: _encode(b, model_file), ENCODED_SCHEMA)
