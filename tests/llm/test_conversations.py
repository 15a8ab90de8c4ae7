"""Repair of conversations against a search of all edits.  The chat turns are made up for the tests."""

from __future__ import annotations

from functools import cache

import numpy as np

from reelrank.llm import conversations
from reelrank.session import materialize

SCHEMA = "conv_id long, turn long, role string, text string, speaker string, audit string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """(cost, audit, repaired rows) of rows (role, text, fault), by trying every edit at every place."""

    @cache
    def rest(i: int, last: str, inserts: int) -> tuple[int, str, tuple]:
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        follows = FOLLOWS[last]
        if inserts < 3:
            cost, audit, kept = rest(i, follows, inserts + 1)
            ways.append((cost + 5, "I" + audit, ((ROLES[follows], ""), *kept)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, audit, kept = rest(i + 1, last, 0)
            ways.append((cost + 2, "D" + audit, kept))
            if fault in ("sound", "truncated"):
                extra = 5 * (fault == "truncated")
                cost, audit, kept = rest(i + 1, follows, 0)
                ways.append((cost + extra + 1, "R" + audit, ((ROLES[follows], text), *kept)))
                if role[:1] == follows or role[:1] == "s" and not last:
                    cost, audit, kept = rest(i + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + audit, ((role, text), *kept)))
        return min(ways, key=lambda way: way[:2]) if ways else (10**9, "", ())

    return rest(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    """Gaps, faults, neighbours, cost, audit and repaired rows of one conversation's (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, found = set(), []
    for _, role, text in rows:
        visible = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen else "sound" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
        found.append((role or "", text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    faults = [sum(f == name for *_, f in found) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found[:-1], found[1:], strict=True))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *faults, illegal, *cheapest(found))


def repaired(spark, table: dict) -> dict:
    rows = spark.createDataFrame([(c, *row, "clash", "clash") for c, own in table.items() for row in own], SCHEMA).repartition(3)
    plans = materialize(conversations.plan_repairs(rows), "plans")
    kept = {}
    for r in conversations.apply_repairs(rows, plans).collect():
        kept.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    return {r.conv_id: (*tuple(r)[1:], tuple(row[1:] for row in sorted(kept.get(r.conv_id, [])))) for r in plans.collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    draw = np.random.default_rng(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Why?", "So.", "No! \n", "It breaks", " \t", "", None, "é."]
    table = {c: [(None if draw.random() < 0.1 else int(draw.integers(0, 12)), roles[min(4, int(draw.exponential(1.2)))], texts[int(draw.integers(0, 8))])
                 for _ in range(int(draw.integers(1, 9)))] for c in range(150)}
    table[None] = [(0, "user", "Who?"), (3, "user", "Who?")]
    assert repaired(spark, table) == {c: expected(rows) for c, rows in table.items()}


def test_sound_conversations_stay_as_they_are(spark):
    rows = [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")]
    assert repaired(spark, {5: rows}) == {5: (0, 0, 0, 0, 0, 0, "KKK", tuple(r[1:] for r in rows))}
    nothing = spark.createDataFrame([], SCHEMA)
    plans = conversations.plan_repairs(nothing)
    assert plans.count() == 0 and conversations.apply_repairs(nothing, plans).count() == 0


def test_giant_conversations_keep_their_steps_on_disk(monkeypatch):
    monkeypatch.setattr(conversations, "STEPS_IN_MEMORY", 1000)
    monkeypatch.setattr(conversations, "BLOCK", 64)
    plan = conversations.Plan()
    for turn in reversed(range(20_000)):
        plan.add(turn, conversations.USER if turn % 2 == 0 else conversations.ASSISTANT, conversations.BLANK if turn in (7, 8) else conversations.SOUND)
    assert plan.steps._rolled
    assert plan.row(1) == (1, 0, 2, 0, 0, 0, 4, "K" * 7 + "DD" + "K" * 19_991)
