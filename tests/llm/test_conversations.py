"""Repaired conversations against a plain search over all edits; the chat turns are made up here."""

from __future__ import annotations

import heapq
import re

from hypothesis import given, settings, strategies as st

from saleshouse.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def search(messages):
    """Cost and audit of the cheapest edits, by trying edits in order of cost, then alphabetically."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(messages) and LEGAL.fullmatch(roles):
            return cost, audit
        if not re.fullmatch(r"s?(ua)*u?", roles) or (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        options = [("I", 5, at, "u"), ("I", 5, at, "a")]
        if at < len(messages):
            initial, fault = messages[at]
            options.append(("D", 2, at + 1, ""))
            if fault in (0, 3):
                more = 5 * (fault == 3)
                options += [("K", more, at + 1, "sua-"[initial]), ("R", 1 + more, at + 1, "u"), ("R", 1 + more, at + 1, "a")]
        for letter, more, to, role in options:
            heapq.heappush(queue, (cost + more, audit + letter, to, roles + role))


MESSAGES = st.lists(st.tuples(st.integers(0, 3), st.sampled_from([0, 0, 0, 1, 2, 3])), max_size=12)


@given(MESSAGES)
@settings(max_examples=400, deadline=None)
def test_cheapest_edits(messages):
    cost, audit = search(messages)
    assert "".join(conversations.cheapest_edits(tuple(messages))) == audit


def plain_repair(rows):
    """What the library should find in one conversation's (turn, role, text), taken in the given order."""
    seen, messages, faults = set(), [], []
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = 1 if not body else 2 if (role, text) in seen else 3 * (body[-1] not in ".!?")
        seen.add((role, text))
        faults.append(fault)
        messages.append(("sua".find((role or "-")[0]) % 4, fault))
    cost, audit = search(messages)
    initials = [(r or "-")[0] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    lines, expected, at = [], "user", 0
    for letter in audit:
        if letter != "D":
            role = rows[at][1] if letter == "K" else expected
            lines.append((role, "" if letter == "I" else rows[at][2]))
            expected = "assistant" if role[0] == "u" else "user"
        at += letter != "I"
    return gaps, *(faults.count(i) for i in (1, 2, 3)), illegal, cost, audit, lines


def made_up_turns():
    import random
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Tell me more. ", "It is so"]
    talks = {i: [(t * rng.choice([1, 1, 2]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice(texts) and
                  f"{rng.randint(0, 9)} {rng.choice(texts)}") for t in range(rng.choice([0, 1, 5, 40]))] for i in range(60)}
    talks[60] = [(t, ("user", "assistant")[t % 2], f"{t % 70} said.") for t in range(400)]
    return {i: sorted(dict.fromkeys((t, r, x) for t, r, x in rows), key=lambda r: r[0]) for i, rows in talks.items()}


def test_tasks_share_conversations(spark, monkeypatch):
    """Blocks of eight messages, so that most conversations lie in several."""
    monkeypatch.setattr(conversations, "BLOCK_BITS", 3)
    talks = {i: [row for n, row in enumerate(rows) if not n or row[0] != rows[n - 1][0]] for i, rows in made_up_turns().items()}
    rows = [(i, *row, "x") for i, talk in talks.items() for row in talk] + [(None, 1, "user", "Nobody's.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, message string").repartition(3)
    edits = conversations.find_edits(turns)
    report = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(edits).collect()}
    repaired = {}
    for r in conversations.repaired_messages(turns, edits).orderBy("conv_id", "position", "step").collect():
        repaired.setdefault(r.conv_id, []).append(r)
    assert set(report) == set(repaired) == {i for i, talk in talks.items() if talk}
    for i in report:
        *counts, audit, lines = plain_repair(talks[i])
        assert report[i] == tuple(counts)
        assert "".join(r.edit for r in repaired[i]) == audit
        assert [(r.role, r.text) for r in repaired[i] if r.edit != "D"] == lines


def test_repeated_rows_null_turns_and_empty_table(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = conversations.find_edits(turns)
    assert "".join(r.edit for r in edits.orderBy("position", "step").collect()) == "KDKD"
    assert tuple(conversations.repair_report(edits).first()) == (1, 0, 0, 2, 0, 2, 4)
    assert conversations.find_edits(turns.limit(0)).count() == 0
