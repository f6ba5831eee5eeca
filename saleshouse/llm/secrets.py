"""Finding secrets in texts: known forms, and strings that are too random to be words.

Known forms are assignments to names like ``password``, access keys and long hexadecimal numbers. Every other
long run of key characters is put through a battery of randomness tests for the encoding that it seems to
have. A secret must pass as random: its characters evenly spread (chi-squared), without odd runs above and
below their mean, and without correlation between neighbours. It must also be unlike ordinary words, whose
letters are uneven; how sure that can be depends on the length. Of all candidates of about the same length,
as many are reported as keeps the expected share of false ones below a limit (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?=[PpSsTtAa])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: What may be a value after a name or path: all after a candidate's last inner ``=``, and all after its last ``/``.
VALUES = (r"=([^=]{20,}+=*+)$", r"/([^=/]{20,}+=*+)$")
#: Encodings by pattern: size of the alphabet, and the chance that two characters of an ordinary string agree.
ENCODINGS = ((r"^[0-9]+$", 10, 0.2), (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.16), (r"^([a-z]+|[A-Z]+)$", 26, 0.065),
             (r"^[A-Z2-7]+=*$", 32, 0.065), (r"^([a-z0-9]+|[A-Z0-9]+)$", 36, 0.065),
             (r"^[1-9A-HJ-NP-Za-km-z]+$", 58, 0.065), (r"^[A-Za-z0-9]+$", 62, 0.065), ("", 64, 0.065))
ORDER = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_="
#: Matches whose places are worked out together.
CHUNK = 200
#: Deviations from randomness that still pass, and the finest evidence that is told apart (quarters of a power of ten).
PASSING, FINEST = 3.3, 80


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, also where functions inside ``use`` refer to it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunk_numbers(items: Column) -> Column:
    """0, 1, ... for the chunks of an array that isn't empty."""
    return F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int"))


def _found(text: Column, pattern: str) -> Column:
    """All matches as array<struct<start, stop, value>>, in code points; the text between them gives the places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    kind = "array<struct<start:int,stop:int,value:string>>"

    def step(state: Column, x: Column) -> Column:
        start = state.at + x.gap
        stop = start + F.length(x.value)
        return F.struct(stop.alias("at"), F.concat(state.out, F.array(F.struct(
            start.alias("start"), stop.alias("stop"), x.value.alias("value")))).alias("out"))

    def chunk(steps: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(steps, 1, i * CHUNK), F.lit(0), lambda at, x: at + x.gap + F.length(x.value))
        start = F.struct(before.alias("at"), F.array().cast(kind).alias("out"))
        return F.aggregate(F.slice(steps, i * CHUNK + 1, F.lit(CHUNK)), start, step, lambda s: s.out)

    # Each step copies the list so far, so a long one is made in chunks.
    chunks = lambda steps: F.transform(_chunk_numbers(steps), lambda i: chunk(steps, i))
    found = F.flatten(_bound(steps, chunks))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kind))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(x.start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x.stop.alias("stop")))


def _with_values(found: Column) -> Column:
    """Candidates, each followed by those of its ends that may be a value of their own."""
    def end(x: Column, pattern: str) -> Column:
        return _bound(F.regexp_extract(x.value, pattern, 1), lambda value: F.when(value != "", F.struct(
            (x.stop - F.length(value)).alias("start"), x.stop.alias("stop"), value.alias("value"))))

    return F.flatten(F.transform(found, lambda x: F.filter(F.array(x, *(end(x, p) for p in VALUES)), lambda e: e.isNotNull())))


def _widest(found: Column) -> Column:
    """Of a candidate and its ends, which all stop at the same place, the first that is left."""
    return _bound(found, lambda found: F.filter(found, lambda x, i: F.coalesce(F.get(found, i - 1).stop != x.stop, F.lit(True))))


def _apart(found: Column, spans: Column) -> Column:
    """The matches that no span overlaps. Each chunk is compared with the spans in its own stretch of text only."""
    def chunk(part: Column, spans: Column) -> Column:
        near = F.filter(spans, lambda s: (s.stop > F.get(part, F.lit(0)).start) & (s.start < F.element_at(part, -1).stop))
        return _bound(near, lambda near: F.filter(part, lambda x: ~F.exists(near, lambda s: (s.start < x.stop) & (x.start < s.stop))))

    chunks = lambda both: F.transform(_chunk_numbers(both.found), lambda i: _bound(
        F.slice(both.found, i * CHUNK + 1, F.lit(CHUNK)), lambda part: chunk(part, both.spans)))
    return _bound(F.struct(found.alias("found"), spans.alias("spans")),
                  lambda both: F.when(F.size(both.found) > 0, F.flatten(chunks(both))).otherwise(both.found))


def tail_evidence(x: Column) -> Column:
    """-log10 of the chance that a normal variable exceeds ``x`` >= 0, at most 6 % off in the chance.

    The chance is taken as 2 f(x) / (x + sqrt(x * x + 8 / pi)), f being the density.
    """
    return x * x / (2 * math.log(10)) + F.log10((x + F.sqrt(x * x + 8 / math.pi)) * math.sqrt(math.pi / 2))


def _strongest(found: Column) -> Column:
    """Of a candidate and its ends, which all stop at the same place, the first with the most evidence."""
    def beaten(x: Column, i: Column, by: int) -> Column:
        other = F.get(found, i + by)
        return F.coalesce((other.stop == x.stop) & ((other.evidence > x.evidence) | ((other.evidence == x.evidence) & F.lit(by < 0))), F.lit(False))

    return F.filter(found, lambda x, i: ~(beaten(x, i, -2) | beaten(x, i, -1) | beaten(x, i, 1) | beaten(x, i, 2)))


def _evidence(found: Column) -> Column:
    """For each candidate: its span, length class, and evidence of not being an ordinary string, 0 if it
    fails a test of randomness. Evidence e stands for a chance of 10 ** (-e / 4)."""
    def measure(x: Column) -> Column:
        pick = lambda i: F.coalesce(*[F.when(x.value.rlike(e[0]), F.lit(float(e[i]))) for e in ENCODINGS])
        return F.struct(
            x.start.alias("start"), x.stop.alias("stop"), F.xxhash64(x.value).alias("string"), F.length(x.value).cast("double").alias("n"),
            pick(1).alias("letters"), pick(2).alias("agree"),
            F.transform(F.filter(F.split(x.value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ORDER), c).cast("double")).alias("codes"),
            F.aggregate(F.array_distinct(F.split(x.value, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(
                F.pow(F.length(x.value) - F.length(F.replace(x.value, c, F.lit(""))), F.lit(2.0)))).alias("squares"))

    def average(x: Column) -> Column:
        return x.withField("mean", F.aggregate(x.codes, F.lit(0.0), lambda s, c: s + c) / x.n)

    def centre(x: Column) -> Column:  # a step of its own, or the mean would be taken anew for every character
        return x.withField("codes", F.transform(x.codes, lambda c: c - x.mean))

    def sums(x: Column) -> Column:
        pairs = F.zip_with(F.slice(x.codes, 1, F.size(x.codes) - 1), F.slice(x.codes, 2, F.size(x.codes)),
                           lambda a, b: F.struct((a * b).alias("product"), F.when((a > 0) != (b > 0), 1.0).otherwise(0.0).alias("turn")))
        total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda s, c: s + of(c))
        return F.struct(
            x.start.alias("start"), x.stop.alias("stop"), x.string.alias("string"), x.n.alias("n"), x.letters.alias("letters"),
            (x.squares * x.letters / x.n - x.n).alias("chi"), (x.letters * x.agree - 1).alias("uneven"),
            total(x.codes, lambda c: c * c).alias("variance"), total(pairs, lambda c: c.product).alias("together"),
            (total(pairs, lambda c: c.turn) + 1).alias("runs"),
            total(x.codes, lambda c: F.when(c > 0, 1.0).otherwise(0.0)).alias("above"))

    def judge(x: Column) -> Column:
        expected = 2 * x.above * (x.n - x.above) / x.n + 1
        random = ((F.abs(x.runs - expected) <= PASSING * F.sqrt((expected - 1) * (expected - 2) / (x.n - 1)))
                  & (F.abs(x.together) * F.sqrt(x.n) <= PASSING * x.variance) & (x.variance > 0)
                  & (x.chi - (x.letters - 1) <= PASSING * F.sqrt(2 * (x.letters - 1))))
        ordinary = (x.letters - 1) + (x.n - 1) * x.uneven
        z = (x.chi - ordinary) / F.sqrt(2 * (x.letters - 1) + 4 * (x.n - 1) * x.uneven)
        return F.struct(x.start.alias("start"), x.stop.alias("stop"), x.string.alias("string"), F.floor(F.log2(x.n)).cast("int").alias("size"),
                        F.when(random & (z < 0), F.least(F.floor(4 * tail_evidence(-z)), F.lit(FINEST))).otherwise(0).cast("int").alias("evidence"))

    for step in (measure, average, centre, sums, judge):
        found = F.transform(found, step)
    return found


def _thresholds(candidates: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class, the least evidence at which the expected false share is small enough.

    A string counts once, however often it occurs: copies are no further evidence.
    """
    counts = candidates.distinct().groupBy("size", "evidence").count().collect()
    out = {}
    for size in {r["size"] for r in counts}:
        own = {r["evidence"]: r["count"] for r in counts if r["size"] == size}
        total = sum(own.values())
        for least in range(1, FINEST + 1):
            found = sum(n for e, n in own.items() if e >= least)
            if found and total * 10 ** (-least / 4) <= false_share * found:
                out[size] = least
                break
    return out


def find_secrets(documents: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Add ``spans`` to ``documents`` (text and any other columns): where its secrets lie.

    spans is an array of structs start, rank, stop in code points, stop exclusive, sorted; rank is the kind's
    place in KINDS. Assigned values count from 8 characters, access keys from 16, hexadecimal numbers from 32.
    Random strings are reported where no other kind is, and only strings there count for how sure that must be. A null or empty text has an empty array. A column
    named spans is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = F.filter(_found(text, ASSIGN), lambda x: F.length(F.regexp_extract(x.value, ASSIGN, 2)) >= 8)
    known = F.concat(_spans(assigned, "assign"), _spans(_found(text, ACCESS), "access"), _spans(_found(text, HEX), "hex"))
    evidence = _evidence(_apart(_with_values(_found(text, CANDIDATE)), known))
    strongest = F.explode(_bound(evidence, _strongest)).alias("c")
    least = _thresholds(documents.select(strongest).select("c.size", "c.evidence", "c.string"), false_share)
    others = F.array().cast("array<struct<start:int,rank:int,stop:int>>")
    if least:
        enough = lambda x: F.coalesce(*[F.when(x["size"] == size, x.evidence >= e) for size, e in least.items()], F.lit(False))
        others = _spans(_widest(F.filter(evidence, enough)), "random")
    return documents.withColumn("spans", F.sort_array(F.concat(known, others)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.rank), s.start, s.stop)), ",")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in text replaced by ``mask``. Spans that overlap get one mask each."""
    text = F.col("text")

    def chunk(i: Column) -> Column:
        done = lambda n: F.coalesce(F.array_max(F.transform(F.slice("spans", 1, n), lambda s: s.stop)), F.lit(0))
        return _bound(F.struct(done(i * CHUNK).alias("start"), done((i + 1) * CHUNK).alias("stop")), lambda part: _bound(
            F.struct(part.start.alias("start"), F.substring(text, part.start + 1, part.stop - part.start).alias("text")),
            lambda part: F.aggregate(F.slice("spans", i * CHUNK + 1, F.lit(CHUNK)), F.struct(part.start.alias("at"), F.lit("").alias("out")),
                                     lambda state, s: step(part, state, s), lambda state: state.out)))

    def step(part: Column, state: Column, s: Column) -> Column:
        gap = F.substring(part.text, state.at - part.start + 1, F.greatest(s.start - state.at, F.lit(0)))
        return F.struct(F.greatest(s.stop, state.at).alias("at"), F.concat(state.out, gap, F.lit(mask)).alias("out"))

    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s.stop)) + 1, F.length(text))
    masked = F.concat(F.array_join(F.transform(_chunk_numbers(F.col("spans")), chunk), ""), rest)
    # The other columns travel apart, so that one of them may be named spans.
    found = find_secrets(documents.select("text", F.struct(*documents.columns).alias("row")))
    body = F.when(F.size("spans") > 0, masked).otherwise(text)
    return found.select(*[body.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
