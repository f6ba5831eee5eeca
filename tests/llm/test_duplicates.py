"""Exact and near duplicates against brute force, on small texts made up here."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from saleshouse.llm import exact_dedup, fingerprints, near_dedup

WORDS = "the quick brown fox jumps over a lazy dog while seven pale moons rise above cold still water".split()


def text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark):
    rows = [(i, text(i % 7), "x") for i in range(20)] + [(20, None, None), (21, "", "y"), (22, text(3) + " end", "z")]
    rows += [(23, text(99, 20_000), "long"), (23, text(99, 20_000), "long")]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string")


@given(st.sets(st.integers(0, 2 ** 60 - 1), max_size=200))
@settings(max_examples=50, deadline=None)
def test_golomb_round_trip(values):
    array = np.array(sorted(values), np.uint64)
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(array, 60)) == array).all()


def test_exact_report_and_drop(spark):
    docs = documents(spark)
    own = {(r.doc_id, r.text or "") for r in docs.collect()}
    report = {r.doc_id: r for r in exact_dedup.duplicate_report(docs).collect()}
    assert len(report) == 24
    for doc_id, body in own:
        same = [i for i, t in own if t == body]
        assert report[doc_id].keep_id == max(same) and report[doc_id].kept == (doc_id == max(same))
    assert report[0].group_size == 3 and report[23].group_size == 2
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({max(i for i, t in own if t == body) for _, body in own})


def test_exact_empty_table(spark):
    empty = documents(spark).limit(0)
    assert exact_dedup.duplicate_report(empty).count() == 0 and exact_dedup.drop_copies(empty).count() == 0


def components(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= distance) for i in range(len(prints))]
    return root


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    rows = sorted(near_dedup.near_duplicates(docs, 4, 4).collect())
    prints = [int(r.fingerprint, 16) for r in rows]
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in components(prints, 4)]
    assert rows[20].fingerprint == rows[21].fingerprint == "0" * 16
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    assert near_dedup.drop_near_duplicates(docs).select("doc_id").distinct().count() == len({r.component_id for r in rows})


@given(st.integers(0, 2 ** 32), st.integers(40, 300))
@settings(max_examples=20, deadline=None)
def test_cells_hold_every_link(seed, size):
    """Chains of fingerprints a few bits apart, some in large cells: linked as by comparing all pairs."""
    import pyarrow as pa
    rng = np.random.default_rng(seed)
    prints = [int(rng.integers(0, 2 ** 63))]
    while len(prints) < size:
        flips = sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False))
        prints.append(prints[rng.integers(0, len(prints))] ^ flips)
    prints = sorted(set(prints))
    batch = pa.record_batch([pa.array(prints, pa.int64())], names=["print"])
    links = list(near_dedup._links(near_dedup._cells(iter([batch]), 4, 7), 4))
    root = {p: p for p in prints} | {a: b for x in links for a, b in zip(*(c.to_pylist() for c in x.columns))}
    assert [root[p] for p in prints] == [prints[i] for i in components(prints, 4)]


def test_fingerprints_and_search(spark):
    docs = documents(spark)
    prints = fingerprints.add_fingerprints(docs.select("doc_id", "text"), "text").withColumnRenamed("text", "fingerprint")
    rows = prints.collect()
    as_int = [(r.doc_id, int.from_bytes(r.fingerprint)) for r in rows]
    want = {(a, b, (x ^ y).bit_count()) for a, x in as_int for b, y in as_int if (x ^ y).bit_count() <= 30}
    for blocks in (None, 32):
        assert {tuple(r) for r in fingerprints.find_near(prints, prints, 30, blocks).collect()} == want
        counts = {bytes(r.fingerprint): r.n_near for r in fingerprints.count_near(prints, prints.where("doc_id < 9"), 30, blocks).collect()}
        assert counts == {bytes(r.fingerprint): sum((int.from_bytes(r.fingerprint) ^ y).bit_count() <= 30 for _, y in as_int) for r in rows if r.doc_id < 9}
    assert fingerprints.fingerprint(b"") == fingerprints.fingerprint(b" \n") == bytes(16)


@pytest.mark.parametrize("repeated", [False, True])
def test_copies_go_by_id_and_text(spark, repeated):
    """Ids that several texts share, and rows without id, which a repeated row elsewhere must not change."""
    rows = [(1, text(1)), (1, text(2)), (2, text(1)), (None, text(3)), (None, text(3)), (5, text(4))] + [(5, text(4))] * repeated
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, row string")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, text(2)), (2, text(1)), (None, text(3)), (None, text(3)), (5, text(4))], key=str)
    report = {(r.doc_id, r.text_sha256[:4]): r.kept for r in exact_dedup.duplicate_report(docs).collect()}
    assert sorted(report.values()) == [False, True, True, True, True]
    near = near_dedup.drop_near_duplicates(docs)
    assert {(r.doc_id, r.text) for r in near.collect()} == {(1, text(1)), (1, text(2)), (None, text(3)), (5, text(4))}


def test_number_of_grids_follows_the_fingerprints(spark):
    assert [near_dedup.fitting_blocks(n, 4) for n in (0, 10 ** 7, 10 ** 8, 10 ** 9)] == [7, 7, 8, 9]
    docs = documents(spark)
    same = [sorted(map(tuple, near_dedup.near_duplicates(docs, 4, 4, blocks).collect())) for blocks in (None, 5, 9)]
    assert same[0] == same[1] == same[2]
