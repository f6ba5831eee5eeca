"""Groups by shared shingles against comparing all pairs; the texts are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from saleshouse.llm import shingle_sets

WORDS = "the quick brown fox jumps over a lazy dog while seven pale moons rise above cold still water".split()


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split(" ") if (text or "").strip() else []
        words = [w for w in words if w]
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    n = len(rows)
    group = list(range(n))
    links = [(i, j) for i in range(n) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in range(n):
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != group[j]
            group[i] = group[j] = low
        if not changed:
            break
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return [(i, len(s), least.get(g), least.get(g) in (i, None)) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def edited(rng, words, edits):
    words = list(words)
    for at in rng.integers(0, len(words), edits):
        words[at] = f"new{rng.integers(0, 10 ** 6)}"
    return " ".join(words)


def made_up_documents():
    """Chains of edits, so that groups hang together by links of all strengths, and odd rows."""
    rng = np.random.default_rng(5)
    texts = []
    for family in range(6):
        texts.append(" ".join(f"{w}{rng.integers(0, 40)}" for w in rng.choice(WORDS, 20 + 30 * family)))
        for _ in range(25):
            texts.append(edited(rng, texts[-int(rng.integers(1, min(len(texts), 25) + 1))].split(" "), int(rng.integers(0, 9))))
    texts += [None, "", " \t\n", "One", "one", "ONE  two", "a " * 3000, " ".join(map(str, range(20_000)))]
    rows = [(i * 3 % 500, t) for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, texts[0]), (None, "nobody else says this"), (rows[1][0], "a repeated id with another text")]


@pytest.mark.parametrize("size,percent", [(2, 80), (5, 80)])
def test_equals_all_pairs(spark, size, percent):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int").repartition(5)
    got = shingle_sets.shingle_groups(docs, size, percent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(rows, size, percent), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert shingle_sets.shingle_groups(docs.limit(0)).count() == 0
    assert sorted(map(tuple, shingle_sets.shingle_groups(docs).collect())) == [(1, 1, 1, True), (2, 0, 2, True)]


@pytest.mark.parametrize("common,own", [(4, 1), (40, 5), (400, 50)])
def test_signatures_estimate_overlap(common, own):
    """Slots agree as often as sets overlap, with less variance than independent ranks; bands miss nothing."""
    rng = np.random.default_rng(2)
    trials = 600
    union = rng.integers(0, 2 ** 63, (trials, common + own)).astype(np.uint64)
    held = [shingle_sets.signatures(s.ravel(), np.repeat(np.arange(trials), s.shape[1]), trials) for s in (union[:, :common], union)]
    alike = (held[0] == held[1]).mean(axis=1)
    overlap = common / (common + own)
    assert abs(alike.mean() - overlap) < 0.005
    assert alike.var() < 1.1 * overlap * (1 - overlap) / shingle_sets.SLOTS
    assert (shingle_sets.band_keys(held[0]) == shingle_sets.band_keys(held[1])).any(axis=1).all()
