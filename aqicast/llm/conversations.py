"""Repair of the turn structure of chat conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Blank and repeated turns must go; turns cut off in mid-sentence may stay at a price. The cheapest edits are
found by Hirschberg's divide and conquer: costs from the start and costs to the end, for each of the four states
a conversation can be in, meet at its middle, and both halves are solved from the state where their sum is least.
Memory is linear in the number of turns, and no table of back pointers is kept.

The same meeting of costs splits a conversation over tasks. Turns are range-partitioned in order; each partition
reports a cost table for the conversations that it shares with its neighbours, two at most, and the states at the
borders follow from these tables alone. A conversation that holds most turns of a table is solved by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqicast.session import checkpoint_dir

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_COMPLETE = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_END = "end"
_VISIBLE = r"[^\x20\x09-\x0D]"

# One turn or stretch of turns: for each state before it, the states it can lead to, each with the least cost and
# with what orders equally cheap edits.
Step = Sequence[Sequence[tuple[int, int, object]]]


@dataclass(frozen=True)
class EditCosts:
    """Costs of the edits; keeping a turn is free. ``unfinished`` is added for each truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    unfinished: int = 5


@lru_cache(maxsize=1024)
def turn_step(code: str, costs: EditCosts) -> Step:
    """Edits of one turn. ``code`` is its role's initial, then its fault's, if any; or the end of a conversation.

    Letters: K keep, R change the role, D delete, I insert a turn before it. Cheapest first, then least letters.
    """
    initial, fault = code[:1], code[1:]
    extra = costs.unfinished if fault == "t" else 0
    table = []
    for entry in range(4):
        best: dict[int, tuple[int, str]] = {}

        def offer(state: int, cost: int, letters: str, best=best) -> None:
            best[state] = min(best.get(state, (cost, letters)), (cost, letters))

        state, inserted = entry, ""
        for _ in range(3):  # two inserted turns reach every state that insertion can reach
            spent = costs.insert * len(inserted)
            if code == _END:
                if state in _COMPLETE:
                    offer(0, spent, inserted)
            else:
                offer(state, spent + costs.delete, inserted + "D")
                if fault not in ("b", "d"):
                    if (state, initial) in _NEXT:
                        offer(_NEXT[state, initial], spent + extra, inserted + "K")
                    for role in _ROLES:
                        if (state, role) in _NEXT:
                            offer(_NEXT[state, role], spent + costs.rerole + extra, inserted + "R")
            state, inserted = _NEXT[state, "a" if state == 2 else "u"], inserted + "I"
        table.append([(state, cost, letters) for state, (cost, letters) in best.items()])
    return table


def costs_from(steps: Sequence[Step], low: int, high: int, start: int) -> dict[int, tuple[int, int]]:
    """States after steps low to high - 1: least cost from ``start``, and rank of the cheapest edits' letters.

    Ranks suffice to compare letters later: those of two states always differ before either ends.
    """
    front = {start: (0, 0)}
    for i in range(low, high):
        best: dict[int, tuple] = {}
        for entry, (cost, rank) in front.items():
            for state, more, letters in steps[i][entry]:
                offer = (cost + more, rank, letters)
                if state not in best or offer < best[state]:
                    best[state] = offer
        order = sorted(best, key=lambda state: best[state][1:])
        front = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return front


def costs_to(steps: Sequence[Step], low: int, high: int, end: int) -> dict[int, int]:
    """States before steps low to high - 1: least cost to reach ``end``."""
    back = {end: 0}
    for i in range(high - 1, low - 1, -1):
        ahead, back = back, {}
        for entry in range(4):
            found = [cost + ahead[state] for state, cost, _ in steps[i][entry] if state in ahead]
            if found:
                back[entry] = min(found)
    return back


def crossings(steps: Sequence[Step], start: int, end: int, low: int = 0, high: int | None = None) -> Iterator[int]:
    """State after each step but the last, on the cheapest way from start to end that has the least letters."""
    high = len(steps) if high is None else high
    if high - low < 2:
        return
    middle = (low + high) // 2
    front, back = costs_from(steps, low, middle, start), costs_to(steps, middle, high, end)
    state = min(front.keys() & back.keys(), key=lambda s: (front[s][0] + back[s], front[s][1]))
    yield from crossings(steps, start, state, low, middle)
    yield state
    yield from crossings(steps, state, end, middle, high)


def edit_letters(codes: Sequence[str], costs: EditCosts, start: int, end: int) -> list[tuple[int, str]]:
    """State before each turn and the letters of its edits; ``end`` is the state after the last one."""
    steps = [turn_step(code, costs) for code in codes]
    states = [start, *crossings(steps, start, end), end]
    return [
        (before, next(letters for state, _, letters in step[before] if state == after))
        for step, before, after in zip(steps, states, states[1:], strict=False)
    ]


@lru_cache(maxsize=10_000)
def _short_edits(codes: tuple[str, ...], costs: EditCosts, start: int, end: int) -> list[tuple[int, str]]:
    return edit_letters(codes, costs, start, end)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns without nulls, with ``saying`` (hash of conversation, role and text) and the fault seen in the turn alone."""
    filled = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    return filled.select(
        "*",
        F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text")))).alias("saying"),
        F.when(~F.col("text").rlike(_VISIBLE), "b").when(~last.isin(".", "!", "?"), "t").otherwise("").alias("fault"),
    )


_KEY = ["conv_id", "turn", "role", "saying"]


def _in_order(marked: DataFrame) -> DataFrame:
    """Turns without texts in the order of their conversation, with turns said before marked, in a checkpoint.

    Only sayings that occur more than once are joined back, so one repeated very often costs a row a task.
    """
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = marked.where("fault != 'b'").groupBy("saying").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("times"))
    said = marked.drop("text").join(repeated.where("times > 1").drop("times"), "saying", "left")
    again = (F.col("fault") != "b") & F.col("first").isNotNull() & (F.col("first") < when)
    checkpoint_dir(marked.sparkSession)
    return (
        said.select(*_KEY, F.when(again, "d").otherwise(F.col("fault")).alias("fault"))
        .repartitionByRange(*_KEY)
        .sortWithinPartitions(*_KEY)
        .checkpoint()
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict], list[str]]]:
    """Conversation by conversation: id, turns and codes. Copies of a turn lie side by side; all but one repeat it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
        turns, codes, before = [], [], None
        for row in group:
            same = before == (row["turn"], row["saying"])
            before = (row["turn"], row["saying"])
            if same and row["fault"] != "b":
                row["fault"] = "d"
            turns.append(row)
            codes.append(row["role"][:1] + row["fault"] if row["role"] else " " + row["fault"])
        yield conv_id, turns, codes


def _outer_tables(costs: EditCosts):
    """Cost tables of the first and the last conversation of each partition, from every state."""

    def table(codes: list[str]) -> list[list[list[int]]]:
        steps = [turn_step(code, costs) for code in codes]
        return [[[s, *value] for s, value in costs_from(steps, 0, len(steps), entry).items()] for entry in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, outer = TaskContext.get().partitionId(), []
        for conv_id, _, codes in _conversations(batches):
            outer = [*outer[:1], (conv_id, codes)]
        if outer:
            columns = [[part] * len(outer), [conv_id for conv_id, _ in outer], [table(codes) for _, codes in outer]]
            types = (pa.int32(), pa.int64(), pa.list_(pa.list_(pa.list_(pa.int32()))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "conv_id", "step"])

    return run


def _border_states(ordered: DataFrame, costs: EditCosts) -> tuple[dict[int, int], dict[int, int]]:
    """Partitions that begin inside a conversation with the state there, and those that end inside one.

    At most two small rows per partition reach the driver, however many turns there are.
    """
    tables = ordered.mapInArrow(_outer_tables(costs), "part int, conv_id long, step array<array<array<int>>>")
    begins, ends = {}, {}
    for _, group in groupby(sorted(tables.collect(), key=lambda row: row.part), key=lambda row: row.conv_id):
        parts = list(group)
        steps = [[[tuple(way) for way in ways] for ways in row.step] for row in parts] + [turn_step(_END, costs)]
        for row, following, state in zip(parts, parts[1:], crossings(steps, 0, 0), strict=False):
            ends[row.part] = begins[following.part] = state
    return begins, ends


_EDITS = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()), ("fault", pa.string())]
    + [("edit", pa.string()), ("role", pa.string()), ("saying", pa.binary())]
)


def _edits(costs: EditCosts, begins: dict[int, int], ends: dict[int, int]):
    """One row per turn and per inserted turn, in order, with its edit."""

    def edited(conv_id: int | None, turns: list[dict], codes: list[str], start: int, end: int | None) -> Iterator[tuple]:
        if end is None:
            turns, codes, end = [*turns, None], [*codes, _END], 0
        solve = _short_edits if len(codes) <= 32 else edit_letters
        for row, (state, letters) in zip(turns, solve(tuple(codes), costs, start, end), strict=True):
            for letter in letters:
                role = "a" if state == 2 else "u"
                if letter == "I":
                    yield conv_id, None, None, "", "I", _ROLES[role], None
                elif letter == "D":
                    yield conv_id, row["turn"], row["role"], row["fault"], "D", None, None
                else:
                    kept = row["role"] if letter == "K" else _ROLES[role]
                    yield conv_id, row["turn"], row["role"], row["fault"], letter, kept, row["saying"]
                    role = kept[:1]
                if letter != "D":
                    state = _NEXT[state, role]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def rows() -> Iterator[tuple]:
            found, start = _conversations(batches), begins.get(part, 0)
            current = next(found, None)
            while current:
                following = next(found, None)
                yield from edited(*current, start, None if following else ends.get(part))
                current, start = following, 0

        place, block = part << 40, []
        for conv_id, *values in rows():
            block.append((conv_id, place, *values))
            place += 1
            if len(block) == 10_000:
                yield _batch(block, _EDITS)
                block = []
        if block:
            yield _batch(block, _EDITS)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def repair_turns(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Every turn of a conversations table (conv_id, turn, role, text), and every inserted one, with its edit.

    Returns conv_id, place (orders a conversation's rows), turn, given_role, fault (``b`` blank, ``d`` said before
    with the same role, ``t`` truncated, or empty), edit (K, R, D or I), role and text after the repair (null for
    deleted turns, an empty text for inserted ones). Turns are ordered by ``turn``, nulls first, then by role.
    A null role or text counts as one space; turns without conv_id form one conversation. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken.
    """
    marked = _marked(turns)
    ordered = _in_order(marked)
    edits = ordered.mapInArrow(
        _edits(costs, *_border_states(ordered, costs)),
        "conv_id long, place long, turn long, given_role string, fault string, edit string, role string, saying binary",
    )
    texts = marked.groupBy("saying").agg(F.first("text").alias("text"))
    # Turns without a text get a hash of their own, so that they spread over the tasks of the join.
    own = F.unhex(F.md5(F.col("place").cast("string")))
    joined = edits.withColumn("saying", F.coalesce("saying", own)).join(texts, "saying", "left")
    return joined.withColumn("text", F.when(F.col("edit") == "I", "").otherwise(F.col("text"))).select(
        "conv_id", "place", "turn", "given_role", "fault", "edit", "role", "text"
    )


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)
_LEGAL = {"su", "ua", "au"}


def _summaries(costs: EditCosts):
    """One row per conversation, from its turns in order; texts are hashed as they stream past."""
    price = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}

    def summary(conv_id: int | None, rows: Iterator[dict]) -> tuple:
        counts, audit, repaired = dict.fromkeys(_COUNTS, 0), [], hashlib.sha256()
        first = last = before = None
        distinct, started = 0, False
        for row in rows:
            edit = row["edit"]
            if edit is None:  # names a conversation that may have no turns
                continue
            audit.append(edit)
            counts["cost"] += price[edit] + (costs.unfinished if row["fault"] == "t" and edit != "D" else 0)
            if edit != "D":
                repaired.update(f"{chr(10) if started else ''}{row['role']}:{row['text']}".encode())
                started = True
            if edit == "I":
                continue
            for name in ("blank", "duplicate", "truncated"):
                counts[name] += row["fault"] == name[0]
            initial = row["given_role"][:1]
            counts["illegal"] += before is not None and before + initial not in _LEGAL
            before = initial
            if row["turn"] is not None:
                distinct += row["turn"] != last
                last = row["turn"]
                first = last if first is None else first
        counts["gaps"] = last - first + 1 - distinct if distinct else 0
        return conv_id, *counts.values(), "".join(audit), repaired.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, block = (row for batch in batches for row in batch.to_pylist()), []
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            block.append(summary(conv_id, group))
            if len(block) == 1000:
                yield _batch(block, _REPORT)
                block = []
        if block:
            yield _batch(block, _REPORT)

    return run


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, costs: EditCosts = EditCosts()) -> DataFrame:
    """Per conversation: missing turn numbers, faults, illegal neighbours, cost and letters of the edits, hash of the result.

    ``conversations`` (conv_id) names conversations to report even if ``turns`` has none of them. The hash is the
    SHA-256 of the lines ``role:text``. It needs a conversation's texts in order, so they stream through one task,
    which keeps only the edits' letters.
    """
    repaired = repair_turns(turns, costs)
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).distinct()
        repaired = named.unionByName(repaired, allowMissingColumns=True)
    return (
        repaired.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_summaries(costs), "conv_id long, " + ", ".join(f"{n} long" for n in _COUNTS) + ", audit string, repaired_sha256 string")
    )
