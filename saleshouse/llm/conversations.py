"""Repair of conversations by the cheapest edits that bring their roles into order.

A repaired conversation is empty, or has a user message and an answer in turns, after a system message or not. Which of
these comes next depends on one of four states, so the cheapest edits are a path through four states per message.
Hirschberg's method finds it without keeping the costs of all messages: costs forward from the start and backward from
the end meet in the middle, the best crossing there is taken, and each half is solved the same way.

The same costs let tasks share a conversation. Messages lie in blocks; a block that holds only a part of a conversation
tells what each way through that part costs, the states at the borders follow from these sums, and then every
block finds its own edits. So no task has to hold a whole conversation, however long it is.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.llm.storage import stored

#: Messages per block, as a power of two.
BLOCK_BITS = 16
BLANKS = " \t\n\x0b\x0c\r"
#: What may be wrong with a message; only the first that fits counts.
FAULTS = ("none", "blank", "duplicate", "truncated")
NONE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: States: nothing yet, after the system message, after a user message, after an answer.
START, SYSTEM, USER, ANSWER = range(4)
STATES = range(4)
#: Where a message goes from each state if its role may be chosen, and where one with the initial s, u, a or another goes.
CHOSEN = (USER, USER, ANSWER, USER)
GIVEN = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ANSWER: USER}, {USER: ANSWER}, {})
ROLE_OF = {USER: "user", ANSWER: "assistant"}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: Insertions that end a conversation from each state.
ENDING = ("", "II", "I", "")
FAR = 1 << 40
#: For every state: the cost of the cheapest way there and the alphabetic place of its edits among the states'.
Front = tuple[tuple[int, int], ...]


@lru_cache(None)
def ways(initial: int, fault: int, state: int) -> dict[int, tuple[int, str]]:
    """From ``state`` over one message: for each state after it, the cheapest edits and their cost.

    Edits are K (keep), R (give another role), D (delete), and I before them for an inserted message.
    """
    found: dict[int, tuple[int, str]] = {}

    def add(after: int, cost: int, edits: str) -> None:
        found[after] = min(found.get(after, (FAR, "")), (cost, edits))

    for before, cost, inserted in ((state, 0, ""), (CHOSEN[state], INSERT_COST, "I")):
        add(before, cost + DELETE_COST, inserted + "D")
        if fault in (NONE, TRUNCATED):
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            add(CHOSEN[before], cost + REROLE_COST, inserted + "R")
            if before in GIVEN[initial]:
                add(GIVEN[initial][before], cost, inserted + "K")
    return found


@lru_cache(100_000)
def _forward(front: Front, initial: int, fault: int) -> tuple[int, Front]:
    """``front`` after one more message, with its least cost taken out.

    All edits of a front cover as many messages, and none but the last letter of a message's edits is K, R or D. So
    none is the beginning of another, and the first difference decides their order.
    """
    best = {}
    for state, (cost, place) in enumerate(front):
        if cost < FAR:
            for after, (more, edits) in ways(initial, fault, state).items():
                best[after] = min(best.get(after, (FAR, 0, "")), (cost + more, place, edits))
    order = sorted(best, key=lambda s: best[s][1:])
    least = min(cost for cost, _, _ in best.values())
    return least, tuple((best[s][0] - least, order.index(s)) if s in best else (FAR, 0) for s in STATES)


@lru_cache(100_000)
def _backward(costs: tuple[int, ...], initial: int, fault: int) -> tuple[int, ...]:
    """The least cost from each state over a message to states with the given costs, their least taken out."""
    before = [min([more + costs[after] for after, (more, _) in ways(initial, fault, s).items()]) for s in STATES]
    return tuple(min(cost - min(before), FAR) for cost in before)


def front_from(state: int) -> Front:
    return tuple((0 if s == state else FAR, 0) for s in STATES)


def crossing(front: Front, costs: tuple[int, ...]) -> int:
    """Of the states where ``front`` meets ``costs`` most cheaply, the one whose edits come first alphabetically."""
    return min(STATES, key=lambda s: (front[s][0] + costs[s], front[s][1]))


def ending_costs(end: int | None) -> tuple[int, ...]:
    """What is left to pay in each state; ``end`` is the state to reach, or None at a conversation's end."""
    return tuple(INSERT_COST * len(ENDING[s]) if end is None else FAR * (s != end) for s in STATES)


def cheapest_edits(messages: tuple[tuple[int, int], ...], start: int = START, end: int | None = None) -> list[str]:
    """The edits of each message (initial, fault) on the cheapest way from ``start`` to ``end``; the alphabetically
    least if several cost the same."""
    if not messages:
        return []
    edits, open_parts = [], [(0, len(messages), start, end)]
    while open_parts:
        low, high, start, end = open_parts.pop()
        if high - low == 1:
            found = ways(*messages[low], start)
            rest = ending_costs(end)
            after = min(found, key=lambda s: (found[s][0] + rest[s], found[s][1]))
            edits.append(found[after][1] + (ENDING[after] if end is None else ""))
            continue
        middle = (low + high) // 2
        front, costs = front_from(start), ending_costs(end)
        for message in messages[low:middle]:
            front = _forward(front, *message)[1]
        for message in reversed(messages[middle:high]):
            costs = _backward(costs, *message)
        state = crossing(front, costs)
        open_parts += [(middle, high, state, end), (low, middle, start, state)]
    return edits


_short_edits = lru_cache(100_000)(cheapest_edits)


def _parts(block: pa.Table) -> list[tuple[int, pa.Table, tuple[tuple[int, int], ...]]]:
    """The conversations, or parts of them, in a block: id, rows in order, and (initial, fault) of each."""
    block = block.sort_by("position")
    ids = block.column("conv_id").to_pylist()
    messages = list(zip(block.column("initial").to_pylist(), block.column("fault").to_pylist(), strict=True))
    starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
    return [(ids[a], block.slice(a, b - a), tuple(messages[a:b])) for a, b in zip(starts, starts[1:])]


def _border_parts(block: pa.Table) -> pa.Table:
    """For the first and last conversation of a block: cost and alphabetic place of the way between any two states."""
    parts = _parts(block)
    rows = []
    for conv_id, _, messages in parts[:1] + parts[1:][-1:]:
        costs = []
        for start in STATES:
            front, total = front_from(start), 0
            for message in messages:
                more, front = _forward(front, *message)
                total += more
            costs += [x for cost, place in front for x in (min(cost + total, FAR), place)]
        rows.append({"conv_id": conv_id, "block": block.column("block")[0].as_py(), "costs": costs,
                     "first": messages[0][0], "last": messages[-1][0]})
    return pa.Table.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.int64())),
                                                 ("first", pa.int32()), ("last", pa.int32())]))


BORDER_SCHEMA = "conv_id long, block long, start int, end int, before int"


def _border_states(parts: pa.Table) -> pa.Table:
    """The states at the borders of one conversation's parts; ``before`` is the initial of the message before each."""
    rows = parts.sort_by("block").to_pylist()
    rest = [ending_costs(None)]
    for row in reversed(rows[1:]):
        rest.append(tuple(min(row["costs"][8 * s + 2 * e] + rest[-1][e] for e in STATES) for s in STATES))
    state, before, found = START, None, []
    for row, costs in zip(rows, reversed(rest), strict=True):
        way = row["costs"][8 * state:8 * state + 8]
        end = crossing(tuple(zip(way[::2], way[1::2], strict=True)), costs)
        found.append({"conv_id": row["conv_id"], "block": row["block"], "start": state, "end": end, "before": before})
        state, before = end, row["last"]
    found[-1]["end"] = None
    return pa.Table.from_pylist(found, pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("start", pa.int32()),
                                                  ("end", pa.int32()), ("before", pa.int32())]))


EDIT_SCHEMA = ("conv_id long, turn long, position long, step int, edit string, new_role string, cost long, fault int, "
               "misplaced boolean, message binary")


def _edited(block: pa.Table, borders: pa.Table) -> pa.Table:
    """One row per edit. The first row of a message also says what was wrong with it."""
    known = {row["conv_id"]: row for row in borders.to_pylist()}
    take, steps, letters, roles, costs, faults, misplaced = [], [], [], [], [], [], []
    at = 0
    for conv_id, _, messages in _parts(block):
        border = known.get(conv_id, {"start": START, "end": None, "before": None})
        solve = _short_edits if len(messages) <= 32 else cheapest_edits
        state, before = border["start"], border["before"]
        for (initial, fault), edits in zip(messages, solve(messages, border["start"], border["end"]), strict=True):
            for step, letter in enumerate(edits):
                chosen = letter in "IR"
                if chosen:
                    state = CHOSEN[state]
                elif letter == "K":
                    state = GIVEN[initial][state]
                take.append(at)
                steps.append(step)
                letters.append(letter)
                roles.append(ROLE_OF[state] if chosen else None)
                costs.append({"I": INSERT_COST, "D": DELETE_COST, "R": REROLE_COST, "K": 0}[letter]
                             + TRUNCATED_COST * (fault == TRUNCATED and letter in "KR"))
                faults.append(NONE if step else fault)
                misplaced.append(not step and before is not None and (before, initial) not in ((0, 1), (1, 2), (2, 1)))
            before = initial
            at += 1
    rows = block.sort_by("position").take(pa.array(take, pa.int64()))
    return pa.table({"conv_id": rows.column("conv_id"), "turn": rows.column("turn"), "position": rows.column("position"),
                     "step": pa.array(steps, pa.int32()), "edit": pa.array(letters, pa.string()), "new_role": pa.array(roles, pa.string()),
                     "cost": pa.array(costs, pa.int64()), "fault": pa.array(faults, pa.int32()), "misplaced": pa.array(misplaced, pa.bool_()),
                     "message": rows.column("message")})


def _message(role: Column, text: Column) -> Column:
    """A digest that tells apart all pairs of role and text."""
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))


def _cleaned(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                                     role.alias("role"), text.alias("text"), _message(role, text).alias("message"))


def find_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair the conversations in ``turns`` (conv_id, turn, role, text).

    Messages are taken by turn, null first, then by role and a digest. A message is blank without a visible character,
    else a duplicate if its conversation had the same role and text before, else truncated if its last visible
    character isn't one of ``.!?``. Only the initials s, u and a of roles count. Blank messages and duplicates must be
    deleted, which costs 2; another role costs 1, an inserted empty message 5, and a truncated message that stays 5.

    Returns one row per edit, stored: conv_id, turn, position and step (their order), edit (K, R, D or I), new_role, cost,
    fault (of ``FAULTS``), misplaced (the role can't follow the one before) and message, which :func:`repaired_messages`
    uses. An insertion has the turn and position of the message that it goes before, or after at the end. Null roles and
    texts count as empty. Rows without conv_id belong to no conversation and are left out.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    initial = F.coalesce(*[F.when(F.col("role").startswith(letter), i) for i, letter in enumerate("sua")], F.lit(3))
    order = ["conv_id", "turn", "role", "message"]
    slim = _cleaned(turns).select(*order, initial.alias("initial"), F.when(last == "", BLANK).when(last.isin(*".!?"), NONE)
                                  .otherwise(TRUNCATED).alias("fault"))
    ordered = stored(slim.repartitionByRange(*order).sortWithinPartitions(*order).drop("role")
                     .withColumn("position", F.monotonically_increasing_id()), "messages")
    # A join on the position, not on the message: one that is repeated a million times is no hot key.
    firsts = ordered.groupBy("conv_id", "message").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    messages = stored(ordered.join(firsts, "position", "left").withColumn("fault", fault).drop("first")
                      .withColumn("block", F.shiftright("position", BLOCK_BITS)), "message-faults")
    parts = stored(messages.select("conv_id", "block", "position", "initial", "fault").groupBy("block").applyInArrow(
        _border_parts, "conv_id long, block long, costs array<long>, first int, last int"), "border-parts")
    split = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")
    borders = parts.join(split, "conv_id").groupBy("conv_id").applyInArrow(_border_states, BORDER_SCHEMA)
    return stored(messages.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(_edited, EDIT_SCHEMA), "edits")


def repaired_messages(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``edits`` with the messages they leave: role and text, both null where a message was deleted."""
    texts = _cleaned(turns).select("conv_id", "message", "role", "text").dropDuplicates(["conv_id", "message"])
    stay = edits.where("edit in ('K', 'R')").join(texts, ["conv_id", "message"])
    others = edits.where("edit in ('D', 'I')").withColumns({
        "role": F.lit(None).cast("string"), "text": F.when(F.col("edit") == "I", "")})
    return (stay.unionByName(others).withColumn("role", F.coalesce("new_role", "role"))
            .select("conv_id", "turn", "position", "step", "edit", "role", "text"))


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation: gaps (turns missing between the first and the last), messages by fault, misplaced ones (illegal), and
    what its edits cost."""
    count = lambda condition: F.coalesce(F.count_if(condition), F.lit(0))
    # Two steps, so that a very long conversation is one row per turn before its turns meet.
    turns = edits.groupBy("conv_id", "turn").agg(
        *[count(F.col("fault") == i).alias(name) for i, name in enumerate(FAULTS) if i], count(F.col("misplaced")).alias("illegal"),
        F.sum("cost").alias("cost"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0).cast("long"))
    return turns.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in (*FAULTS[1:], "illegal", "cost")])
