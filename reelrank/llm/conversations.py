"""Repairing the order of speakers in conversations at the least cost.

A sound conversation is empty, or an optional system message followed by one or
more exchanges of a user and an assistant message.  Rows are kept (K), given to
the other speaker (R, cost 1) or deleted (D, cost 2), and empty messages are
inserted (I, cost 5).  Blank rows and repeats of an earlier row must go; a row
whose text breaks off costs 5 unless it is deleted.  Of the cheapest ways, the
one whose letters come first in ASCII order is taken.

``plan_repairs`` sorts a few bytes of every row by conversation, last turn first,
and walks through them once.  Only the costs of the four states of a
conversation are carried from batch to batch; the best step of every row is kept
in two bytes, on disk for giant conversations.  ``apply_repairs`` sends the texts
across the network once and applies each plan as they stream by.

Defined results: rows of one turn are ordered by role and text; a missing turn
comes first; a missing role is nobody's and a missing text is blank; rows without
a conversation's id form one conversation; a conversation may end up empty; an
empty table gives no rows.  Roles are told apart by their first letter.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: States of a conversation: nothing yet, after a system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
#: The state after a message of the speaker whose turn it is.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: A row's speaker by the first letter of its role; 0 for anyone else.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
FAULTS = ("sound", "blank", "duplicate", "truncated")
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: The edits in ASCII order, and what they cost.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = (2, 5, 0, 1)
TRUNCATED_COST = 5
NEVER = 1 << 40

#: Bytes of steps that a conversation keeps in memory before they go to disk.
STEPS_IN_MEMORY = 1 << 20
BLOCK = 1 << 16

PLAN_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
PLAN_TYPES = [pa.int64()] * 7 + [pa.string()]
ROW_SCHEMA = "conv_id long, position long, turn long, role string, text string, edit string"
ROW_TYPES = [pa.int64()] * 3 + [pa.string()] * 3


def kept_state(state: int, speaker: int) -> int | None:
    """The state after keeping a row of ``speaker``, or None where it can't stand."""
    if speaker == SYSTEM:
        return SYSTEM if state == START else None
    return speaker if speaker and NEXT[state] == speaker else None


def with_inserts(costs: list[int]) -> tuple[list[int], list[bool]]:
    """Costs to the end where messages may be inserted first, and the states where an insert is as cheap as any other step."""
    best = list(costs)
    for _ in range(3):
        best = [min(c, COSTS[INSERT] + best[NEXT[q]]) for q, c in enumerate(best)]
    return best, [COSTS[INSERT] + best[NEXT[q]] == c for q, c in enumerate(best)]


#: Costs after the last row: a conversation may end before it starts or after an assistant.
LAST_COSTS = tuple(with_inserts([0, NEVER, NEVER, 0])[0])


@cache
def step(speaker: int, fault: int, later: tuple[int, ...]) -> tuple[tuple[int, ...], int, int]:
    """(costs, base, choices) before a row, given the ``later`` costs behind it.

    Costs are given less their minimum, ``base``, so few different ones occur.
    ``choices`` holds the edit of each state in two bits.
    """
    options = []
    for state in range(4):
        ways = {DELETE: COSTS[DELETE] + later[state]}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            ways[REROLE] = COSTS[REROLE] + extra + later[NEXT[state]]
            kept = kept_state(state, speaker)
            if kept is not None:
                ways[KEEP] = extra + later[kept]
        options.append(ways)
    costs, inserts = with_inserts([min(ways.values()) for ways in options])
    choices = 0
    for state, ways in enumerate(options):
        cheapest = [edit for edit, cost in ways.items() if cost == costs[state]] + [INSERT] * inserts[state]
        choices |= min(cheapest) << 2 * state
    base = min(costs)
    return tuple(c - base for c in costs), base, choices


class Plan:
    """The cheapest repair of one conversation, whose rows are added from the last to the first."""

    def __init__(self):
        self.costs, self.base = LAST_COSTS, 0
        self.steps = tempfile.SpooledTemporaryFile(max_size=STEPS_IN_MEMORY)
        self.faults = [0] * len(FAULTS)
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.following = None

    def add(self, turn: int | None, speaker: int, fault: int) -> None:
        self.costs, base, choices = step(speaker, fault, self.costs)
        self.base += base
        self.steps.write(bytes((choices, speaker)))
        self.faults[fault] += 1
        self.illegal += self.following is not None and (speaker, self.following) not in LEGAL
        self.following = speaker
        if turn is not None and turn != self.first_turn:
            self.last_turn = turn if self.last_turn is None else self.last_turn
            self.first_turn = turn
            self.turns += 1

    def _from_the_first(self) -> Iterator[tuple[int, int]]:
        at = self.steps.tell()
        while at:
            size = min(BLOCK, at)
            at -= size
            self.steps.seek(at)
            block = self.steps.read(size)
            yield from zip(block[-2::-2], block[::-2], strict=True)

    def audit(self) -> str:
        """The letters of all edits, in order."""
        state, edits = START, bytearray()
        for choices, speaker in self._from_the_first():
            while (edit := choices >> 2 * state & 3) == INSERT:
                edits.append(INSERT)
                state = NEXT[state]
            edits.append(edit)
            if edit != DELETE:
                state = kept_state(state, speaker) if edit == KEEP else NEXT[state]
        while state not in (START, ASSISTANT):
            edits.append(INSERT)
            state = NEXT[state]
        return edits.translate(EDITS.encode().ljust(256)).decode()

    def row(self, conv_id: int | None) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        result = (conv_id, min(gaps, (1 << 63) - 1), *self.faults[BLANK:], self.illegal, self.base + self.costs[START], self.audit())
        self.steps.close()
        return result


def _batch(rows: list[tuple], schema: str, types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                                      [field.split()[0] for field in schema.split(", ")])


def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A plan for each conversation of rows (conv_id, turn, speaker, fault), which come by conversation, last one first."""
    plan, current = None, None
    for batch in batches:
        done = []
        for conv_id, turn, speaker, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if plan is None or conv_id != current:
                if plan:
                    done.append(plan.row(current))
                plan, current = Plan(), conv_id
            plan.add(turn, speaker, fault)
        yield _batch(done, PLAN_SCHEMA, PLAN_TYPES)
    if plan:
        yield _batch([plan.row(current)], PLAN_SCHEMA, PLAN_TYPES)


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired rows of (conv_id, audit, turn, role, text); a conversation's first row brings its audit alone."""
    current, edits, state, positions = None, iter(()), START, count()

    def inserted_until_row(rows: list[tuple]) -> str | None:
        nonlocal state
        for edit in edits:
            if edit != EDITS[INSERT]:
                return edit
            state = NEXT[state]
            rows.append((current, next(positions), None, SPEAKERS[state], "", edit))

    for batch in batches:
        rows = []
        for conv_id, audit, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                inserted_until_row(rows)
                current, edits, state, positions = conv_id, iter(audit), START, count()
                continue
            edit = inserted_until_row(rows)
            if edit == EDITS[DELETE]:
                continue
            if edit == EDITS[KEEP]:
                state = kept_state(state, INITIALS.get((role or "")[:1], 0))
            else:
                state = NEXT[state]
                role = SPEAKERS[state]
            rows.append((conv_id, next(positions), turn, role, text, edit))
        yield _batch(rows, ROW_SCHEMA, ROW_TYPES)
    rows = []
    inserted_until_row(rows)
    yield _batch(rows, ROW_SCHEMA, ROW_TYPES)


def _row_order() -> list[Column]:
    """Rows of a turn by role and text; a digest stands for texts that begin alike."""
    return [F.col("turn"), F.col("role"), F.left("text", F.lit(64)), F.md5("text")]


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text): its faults, and the cheapest repair.

    ``gaps`` counts the turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count rows by their first fault, ``illegal``
    the neighbours who can't follow one another; ``audit`` has a letter per edit.
    """
    speaker = F.lit(0)
    for initial, number in INITIALS.items():
        speaker = F.when(F.left("role", F.lit(1)) == initial, number).otherwise(speaker)
    text = F.coalesce("text", F.lit(""))
    small = rows.select(
        "conv_id", "turn", "role", speaker.alias("speaker"), F.left("text", F.lit(64)).alias("begin"), F.md5("text").alias("digest"),
        text.rlike(r"[^\x20\x09-\x0D]").alias("visible"), text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("complete"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (
        F.when(~F.col("visible"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("complete"), TRUNCATED).otherwise(SOUND)
    )
    backwards = [F.col(c).desc() for c in ("turn", "role", "begin", "digest", "copy")]
    return (
        small.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
        .sortWithinPartitions("conv_id", *backwards)
        .select("conv_id", "turn", "speaker", fault.alias("fault")).mapInArrow(plan_batches, PLAN_SCHEMA)
    )


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, turn, role, text, edit), by conversation and in order.

    ``plans`` comes from ``plan_repairs`` over the same rows.  Inserted rows have
    no turn and an empty text.
    """
    planned = plans.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))])
    together = planned.unionByName(rows.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text"))
    return (
        together.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_row_order())
        .select("conv_id", "audit", "turn", "role", "text").mapInArrow(repair_batches, ROW_SCHEMA)
    )
