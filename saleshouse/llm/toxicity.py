"""Toxicity scores from class-conditional Kneser-Ney models.

Two character models, one learned from toxic and one from ordinary labelled texts, give each word a
log-likelihood. At each context both fall back on the same model of all labelled texts, and that one on
continuation counts taken from all different words of the corpus. So a class differs from the other only where
its own counts are many enough, and a rare or unseen word costs both about the same.
The difference of the two log-likelihoods says how toxic a word looks. What the words of a text have above a
small margin is added up and divided by the square root of their number, as chance differences grow with it:
one insult counts, and so do several words that are only suspicious together. A logistic curve fitted on
labelled texts that the models did not count turns that into a score from 0 to 1.

Characters are folded to 64 codes: letters without case, one code for digits, 36 for the bytes of letters
outside ASCII, and one for everything that separates words. The words are gathered in a shuffle that grows with
the corpus; the tables counted from them have a fixed size, which bounds what reaches the driver and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleshouse.llm.storage import utf8

DISCOUNT = 0.75
#: Characters' worth of evidence that a class needs after a context to count as much as all texts do there.
STRENGTH = 160
#: Log-likelihood ratio up to which a word is taken for an ordinary one.
MARGIN = 2.0
#: Characters of context in the class models, and rows of each context table as a power of two.
CONTEXTS = (3, 5)
ROW_BITS = 15
SLOTS = 64 << ROW_BITS
#: Memory for the different words that a task gathers before it sends them.
HELD_BYTES = 64 << 20
COUNTS_SCHEMA = "part int, slot int, value long"


def _character_codes() -> np.ndarray:
    codes = np.zeros(256, np.uint8)
    for letter in range(26):
        codes[ord("a") + letter] = codes[ord("A") + letter] = 1 + letter
    codes[ord("0"):ord("9") + 1] = 27
    codes[128:] = 28 + np.arange(128) % 36
    return codes


CODES = _character_codes()


def fold(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, runs of separators as one, and where each text's last separator is."""
    flat = CODES[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    keep = np.ones(len(flat), bool)
    keep[1:] = (flat[1:] != 0) | (flat[:-1] != 0)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return flat[keep], (np.cumsum(keep) - 1)[ends]


def _context(codes: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` codes before each position as one number; nothing before the word's start counts."""
    out = np.zeros(len(codes), np.uint32)
    inside = np.ones(len(codes), bool)
    for back in range(1, length + 1):
        before = np.zeros(len(codes), np.uint32)
        before[back:] = codes[:-back]
        before *= inside
        out = out * np.uint32(64 if back <= 4 else 2654435761) + before
        inside = before != 0
    return out


def _slots(codes: np.ndarray, length: int) -> np.ndarray:
    rows = (_context(codes, length) * np.uint32(2654435761)) >> np.uint32(32 - ROW_BITS)
    return rows.astype(np.int64) * 64 + codes


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """Smaller batches: the arrays made for each are several times its size."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of a task's texts, as folded codes; some come out more than once."""
    held, size = set(), 0
    for batch in _slices(batches):
        codes, _ = fold(utf8(batch.column(0)))
        more = set(codes.tobytes().split(b"\0")) - held
        held |= more
        size += sum(map(len, more)) + 50 * len(more)
        if size > HELD_BYTES:
            yield pa.record_batch([pa.array(held, pa.binary())], names=["word"])
            held, size = set(), 0
    yield pa.record_batch([pa.array(held, pa.binary())], names=["word"])


def _table(part: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    full = np.flatnonzero(table)
    for at in range(0, len(full), 100_000):
        some = full[at:at + 100_000]
        yield pa.record_batch([pa.array(np.full(len(some), part, np.int32)), pa.array(some.astype(np.int32)),
                               pa.array(table[some].astype(np.int64))], names=["part", "slot", "value"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part 0: in how many different words a character follows two others."""
    table = np.zeros(64 ** 3, np.int64)
    for batch in _slices(batches, 10_000):
        codes = np.frombuffer(b"\0" + b"\0".join(batch.column(0).to_pylist()) + b"\0", np.uint8)
        table += np.bincount(_context(codes, 2) * np.uint32(64) + codes, minlength=64 ** 3)
    yield from _table(0, table)


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part 1 + 2 * order + class: how often a class has a character after a context."""
    counts: dict[int, np.ndarray] = {}
    for batch in _slices(batches):
        texts, label = utf8(batch.column(0)), batch.column(1).to_numpy()
        for toxic in np.unique(label):
            codes, _ = fold([texts[i] for i in np.flatnonzero(label == toxic)])
            for order, length in enumerate(CONTEXTS):
                table = counts.setdefault(1 + 2 * order + int(toxic), np.zeros(SLOTS, np.int32))
                np.add.at(table, _slots(codes, length), 1)
    for part, table in counts.items():
        yield from _table(part, table)


def _shared_level(counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of a character after two others, from how many different words have them."""
    before = counts.astype(np.float64).reshape(-1, 64)
    total, kinds = before.sum(1, keepdims=True), (before > 0).sum(1, keepdims=True)
    lowest = (before.sum(0) + 1) / (before.sum() + 64)
    mixed = (np.maximum(before - DISCOUNT, 0) + DISCOUNT * kinds * lowest) / np.maximum(total, 1)
    return np.where(total > 0, mixed, lowest).astype(np.float32).ravel()


def _level(counts: np.ndarray, strength: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Discounted probabilities after each context, and the share left to the model to fall back on, which
    counts as ``strength`` characters seen there."""
    table = counts.astype(np.float32).reshape(-1, 64)
    total, kinds = table.sum(1), (table > 0).sum(1)
    seen = np.maximum(total + strength, 1)
    share = np.maximum(table - DISCOUNT, 0) / seen[:, None]
    left = np.where(total > 0, (strength + DISCOUNT * kinds) / seen, 1)
    return share.astype(np.float32).ravel(), left.astype(np.float32)


def text_evidence(texts: list[bytes], model) -> np.ndarray:
    """For each text, its words' log-likelihood ratios above the margin, added up, by the root of their number."""
    shared, levels = model
    codes, ends = fold(texts)
    p = shared[(_context(codes, 2) * np.uint32(64) + codes).astype(np.int64)]
    # How much likelier each class makes a character than all texts do; a longer context starts from that.
    ratios = [np.ones_like(p), np.ones_like(p)]
    for length, ((share, left), *classes) in zip(CONTEXTS, levels, strict=True):
        slot = _slots(codes, length)
        p = share[slot] + left[slot >> 6] * p
        ratios = [own[slot] / p + rest[slot >> 6] * ratio for (own, rest), ratio in zip(classes, ratios, strict=True)]
    breaks = np.flatnonzero(codes == 0)
    if len(breaks) < 2:
        return np.zeros(len(texts))
    # reduceat runs each word up to the next word's first character: its closing separator is included.
    words = np.add.reduceat(np.log(ratios[1] / ratios[0]).astype(np.float64), breaks[:-1] + 1)
    owner = np.searchsorted(ends, breaks[1:])
    above = np.bincount(owner, np.maximum(words - MARGIN, 0), len(texts))
    return above / np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))


def _logistic(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(toxic | x), with targets drawn in a little so that they stay finite."""
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    target = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(toxic == 1, 0.5 / max(n1, 1), 0.5 / max(n0, 1)) * len(x)
    design = np.stack([x, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (p - target)) + 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1.0, 2 / (np.abs(step).max() + 1e-9))
    return float(beta[0]), float(beta[1])


def _values(batches: Iterator[pa.RecordBatch], model, curve) -> Iterator[pa.RecordBatch]:
    """The evidence in each text of the last column, or its score if there is a curve."""
    for batch in _slices(batches):
        x = text_evidence(utf8(batch.columns[-1]), model.value)
        if curve:
            x = 1 / (1 + np.exp(-np.clip(curve[0] * x + curve[1], -500, 500)))
        yield pa.record_batch([*batch.columns[:-1], pa.array(x)], names=[*batch.schema.names[:-1], "score"])


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",),
                   sample_rows: int = 50_000) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text) by what ``labels`` (doc_id, toxic) marks as toxic.

    Returns one row per document row: the columns to ``keep``, and score, a double from 0 to 1. The classes are
    learned from at most ``sample_rows`` labelled documents, chosen by a hash of their ids; three quarters of
    them are counted, the rest fits the curve. The shared backoff counts come from all documents. Null and
    empty texts hold no word and score as a text of neutral words. Rows without a label value are no examples;
    if either class has no example, nothing can be told and every score is 0.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string").alias("scored text")
    columns = [F.col(f"`{c}`") for c in keep if c != "score"]
    table = documents.select(*columns, text)
    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema[:-1]), "score double"])
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    nothing = documents.select(*columns, F.lit(0.0).alias("score"))

    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).toPandas())
    counted = chosen[chosen.index % 4 != 0].sort_values("doc_id")
    if counted.toxic.nunique() < 2:
        return nothing

    words = texts.select("scored text").mapInArrow(_words, "word binary").distinct()
    examples = texts.join(F.broadcast(spark.createDataFrame(counted[["doc_id", "toxic"]])), "doc_id").select("scored text", "toxic")
    found = (words.mapInArrow(_count_words, COUNTS_SCHEMA).union(examples.mapInArrow(_count_examples, COUNTS_SCHEMA))
             .groupBy("part", "slot").agg(F.sum("value").alias("value"))).toArrow()
    part, slot, value = (found.column(i).to_numpy() for i in range(3))
    tables = [np.zeros(64 ** 3 if p == 0 else SLOTS, np.int64) for p in range(1 + 2 * len(CONTEXTS))]
    for p, counts in enumerate(tables):
        counts[slot[part == p]] = value[part == p]
    pairs = [tables[1 + 2 * order:3 + 2 * order] for order in range(len(CONTEXTS))]
    model = spark.sparkContext.broadcast((_shared_level(tables[0]), [
        [_level(clean + toxic), _level(clean, STRENGTH), _level(toxic, STRENGTH)] for clean, toxic in pairs]))

    fitted = chosen[chosen.index % 4 == 0]
    fitted = fitted if fitted.toxic.nunique() == 2 else chosen
    seen = (texts.join(F.broadcast(spark.createDataFrame(fitted[["doc_id"]])), "doc_id", "left_semi")
            .mapInArrow(lambda b: _values(b, model, None), "doc_id long, score double").toPandas().merge(fitted, on="doc_id"))
    if seen.toxic.nunique() < 2:
        return nothing
    curve = _logistic(seen.score.to_numpy(), seen.toxic.to_numpy())
    return table.mapInArrow(lambda b: _values(b, model, curve), kinds)
