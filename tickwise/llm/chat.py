"""Chat formatting with the cheapest repair of a conversation's roles.

A legal conversation may open with a system message; then user and assistant
take turns. Logged conversations break this: a role repeats, is missing or is wrong.
Each turn may open a message under its own role or another one, join the message
before it, or have an empty message put in front of it, and dynamic programming
over the automaton of legal turns finds the choices that cost the least.

Conversations are cut into stretches of turns. What a stretch costs from each
state to each other one is a small table, so the stretches of one conversation
are solved in parallel, their tables are chained, and each stretch is then
rendered by itself. No task needs a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root

START, SYSTEM, USER, ASSISTANT = "", "system", "user", "assistant"
STATES = (START, SYSTEM, USER, ASSISTANT)
#: Which messages may follow which.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 2, 3
STRETCH = 1024
END = "end"


@lru_cache(maxsize=None)
def _moves(role: str) -> tuple[tuple[int, int, int, str, str], ...]:
    """(from, to, cost, action, inserted role) for a turn of ``role``; ``END`` stands behind the last turn."""
    found = []
    for a, state in enumerate(STATES):
        if role == END:
            # A system message alone is no conversation.
            found.append((a, STATES.index(USER), INSERT, "insert", USER) if state == SYSTEM else (a, a, 0, "keep", ""))
            continue
        for b, to in enumerate(STATES[1:], 1):
            other = 0 if to == role else RELABEL if role in STATES[1:] else 1  # any label suits an unknown role
            if to == state:
                found.append((a, b, MERGE + other, "merge", ""))
            if to in LEGAL[state]:
                found.append((a, b, other, "relabel" if other else "keep", ""))
            for between in LEGAL[state]:
                if to in LEGAL[between]:
                    found.append((a, b, INSERT + other, "insert", between))
    return tuple(found)


@lru_cache(maxsize=100_000)
def repair(roles: tuple[str, ...], enter: int) -> tuple[tuple[int | None, tuple], ...]:
    """For each state at the end: the least cost from state ``enter`` and the moves that reach it."""
    best: list = [None] * len(STATES)
    best[enter] = (0, None)
    for role in roles:
        new: list = [None] * len(STATES)
        for move in _moves(role):
            if best[move[0]] is not None:
                cost = best[move[0]][0] + move[2]
                if new[move[1]] is None or cost < new[move[1]][0]:
                    new[move[1]] = (cost, (move, best[move[0]][1]))
        best = new
    found = []
    for end in best:
        moves, last = [], end and end[1]
        while last:
            moves.append(last[0])
            last = last[1]
        found.append((end and end[0], tuple(reversed(moves))))
    return tuple(found)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The turns of each stretch; they arrive sorted by ``conv_id, stretch``."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["conv_id"], row["stretch"]) != (held[0]["conv_id"], held[0]["stretch"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each stretch costs from every state (row) to every other."""
    ids, numbers, costs = [], [], []
    for turns in _stretches(batches):
        roles = tuple(t["role"] for t in turns)
        ids.append(turns[0]["conv_id"])
        numbers.append(turns[0]["stretch"])
        costs.append([cost for enter in range(len(STATES)) for cost, _ in repair(roles, enter)])
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()),
                                          pa.array(costs, pa.list_(pa.int64()))], names=["conv_id", "stretch", "costs"])


def _chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which each stretch of a conversation begins and ends; rows are sorted by conversation."""
    size = len(STATES)

    def solved(rows: list[tuple[int, int, list]]) -> Iterator[tuple]:
        cost, back = {0: 0}, []
        for _, _, table in rows:
            new: dict[int, tuple[int, int]] = {}
            for a, so_far in cost.items():
                for b in range(size):
                    if (step := table[a * size + b]) is not None and (b not in new or so_far + step < new[b][0]):
                        new[b] = (so_far + step, a)
            back.append({b: a for b, (_, a) in new.items()})
            cost = {b: c for b, (c, _) in new.items()}
        closing = {move[0]: move[2] for move in _moves(END)}
        leave = min(cost, key=lambda b: (cost[b] + closing[b], b))
        last = True
        for (conv_id, stretch, _), steps in zip(reversed(rows), reversed(back)):
            yield conv_id, stretch, steps[leave], leave, last
            leave, last = steps[leave], False

    held: list[tuple] = []
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[0] != held[0][0]:
                found.extend(solved(held))
                held = []
            held.append(row)
        if found:
            yield _states(found)
    if held:
        yield _states(list(solved(held)))


def _states(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "stretch": pa.int64(), "enter": pa.int32(), "leave": pa.int32(), "last": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def _opened(role: str) -> str:
    return f"<|{role}|>\n"


def _rendered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "turn", "place", "role", "action", "inserted", "rendered"]
    kinds = [*[pa.int64()] * 3, *[pa.string()] * 4]
    close = "<|end|>\n"
    rows: list[tuple] = []
    size = 0
    for turns in _stretches(batches):
        _, moves = repair(tuple(t["role"] for t in turns), turns[0]["enter"])[turns[0]["leave"]]
        for k, (turn, (before, state, _, action, inserted)) in enumerate(zip(turns, moves)):
            text = turn["text"].replace("<|", "< |")
            if action == "merge":
                shown = "\n\n" + text
            else:
                shown = close * (before != 0) + (_opened(inserted) + close if inserted else "") + _opened(STATES[state]) + text
            if turn["last"] and k == len(turns) - 1:
                (_, _, _, _, behind), = (m for m in _moves(END) if m[0] == state)
                shown += close + (_opened(behind) + close if behind else "")
            rows.append((turn["conv_id"], turn["turn"], k, STATES[state], action, inserted or None, shown))
            size += len(shown)
        if size > 1 << 21:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render ``turns(conv_id, turn, role, text)``: a row per turn.

    ``conv_id, turn, place, role`` (repaired), ``action`` (keep, relabel, merge or insert), ``inserted`` (the role of an
    empty message in front) and ``rendered``. The rendered parts of a conversation, in the order of turn and place, make
    up its text.
    Equal rows are one turn; turns with one number follow each other by role and text. Null roles are unknown ones, null
    texts are empty, and rows without conv_id or turn belong to conversation or turn -1.
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.lower(F.trim("role")), F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    turns = turns.withColumn("role", F.when(F.col("role").isin(*STATES[1:]), F.col("role")).otherwise("unknown"))
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    key, order = ["conv_id", "stretch"], ["conv_id", "stretch", "turn", "role"]
    tables = (turns.select(*order).repartition(*key).sortWithinPartitions(*order)
              .mapInArrow(_tables, "conv_id long, stretch long, costs array<long>"))
    states = (tables.repartition("conv_id").sortWithinPartitions(*key)
              .mapInArrow(_chained, "conv_id long, stretch long, enter int, leave int, last boolean"))
    return (turns.join(states, key).repartition(*key).sortWithinPartitions(*order, "text")
            .select(*order, "text", "enter", "leave", "last")
            .mapInArrow(_rendered, "conv_id long, turn long, place long, role string, action string, inserted string, "
                                     "rendered string"))
