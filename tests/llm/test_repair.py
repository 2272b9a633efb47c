"""Repaired conversations against a search of all edits.  The chat turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from haulwise.llm.repair import NEXT, repair_conversations, repair_report, repairs

MAY_FOLLOW = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def all_ways(messages, last="", cost=0, edits="", inserts=0):
    """Cost and initials of every way to repair the messages with at most two inserts in a row."""
    if not messages and last in ("", "a"):
        yield cost, edits
    if inserts < 2:
        yield from all_ways(messages, NEXT[last], cost + 3, edits + "I", inserts + 1)
    if messages:
        (role, _, fault), *rest = messages
        yield from all_ways(rest, last, cost + 4, edits + "D")
        if fault not in ("blank", "duplicate"):
            stays = cost + 3 * (fault == "truncated")
            if (last, role[:1]) in MAY_FOLLOW:
                yield from all_ways(rest, role[0], stays, edits + "K")
            yield from all_ways(rest, NEXT[last], stays + 3, edits + "R")


def test_edits_are_the_cheapest_and_first():
    r = random.Random(11)
    for _ in range(1500):
        faults = [None, None, None, "truncated", "blank", "duplicate"]
        messages = [(r.choice(["user", "assistant", "system", "tool"]), "x", r.choice(faults)) for _ in range(r.randint(0, 4))]
        edits = list(repairs(messages))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == min(all_ways(messages))
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.edit != "D"))


def test_settled_edits_leave_at_once():
    """Of a very long conversation, only a few messages are read ahead of the edits."""
    read = 0

    def messages():
        nonlocal read
        for k in range(50_000):
            read += 1
            fault = {0: "truncated", 3: "blank", 4: "blank"}.get(k % 11)
            yield ("user", "assistant")[k % 2], "x", fault

    ahead, given = 0, 0
    for edit in repairs(messages()):
        given += edit.edit != "I"
        ahead = max(ahead, read - given)
    assert given == 50_000 and ahead < 20


def test_ties_stay_open_over_a_long_stretch():
    """Roles that fit nowhere leave two ways open to the end, which are compared in full."""
    edits = "".join(e.edit for e in repairs(("tool", "x", None) for _ in range(20_001)))
    assert edits == "D" + "R" * 20_000  # 60,004; an insert before 20,001 new roles costs 60,006


def test_report(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 4, "assistant", "Hello and"),
        (2, None, None, None),
        (3, 5, "assistant", "Yes. \n"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    extra = table.selectExpr("*", "'x' as fault", "1 as step", "2L as cost")
    every = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(extra, every).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", digest("system:Be brief.\nuser:Hi!\nassistant:Hello and")),
        2: (0, 1, 0, 0, 0, 4, "D", digest("")),
        3: (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Yes. \n")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    kept = repair_conversations(extra).where("conv_id = 3 and edit != 'D'").orderBy("step").collect()
    assert [(r.role, r.text) for r in kept] == [("user", ""), ("assistant", "Yes. \n")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_conversations(empty).collect() == repair_report(empty, empty).collect() == []
