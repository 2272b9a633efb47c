"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty, or has a system message at most at its start, and then
pairs of a user's and an assistant's message.  The cheapest edits that make one are found
message by message: for each role that may stand last, one cheapest way to get there
survives.  The survivors form a tree of edits that knows how many ways continue each one.
Edits that all survivors share are final and leave the tree at once, so a conversation of
any length takes as much memory as its longest undecided stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Initials of the edits keep, insert, delete and give another role, and what each costs.
COST = {"K": 0, "I": 3, "D": 4, "R": 3}
#: What a message costs that stays although it breaks off.
TRUNCATED_COST = 3
#: The initial that has to follow each last one (none at the start), and the roles that edits can give.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: The most that a way with the first initial last pays to do what one with the second could do.
#: Inserts lead from one to the other; a later system message is deleted, not kept.
CATCH_UP = {
    ("", "s"): 0, ("", "u"): 3, ("", "a"): 0,
    ("s", ""): 6, ("s", "u"): 3, ("s", "a"): 6,
    ("u", ""): 7, ("u", "s"): 3, ("u", "a"): 3,
    ("a", ""): 4, ("a", "s"): 0, ("a", "u"): 3,
}
#: Edits written at a time.
ROWS_AT_ONCE = 1000

_BLANK = r"\x20\x09-\x0D"


class Edit(NamedTuple):
    edit: str
    role: str | None
    text: str | None
    cost: int


@dataclass(eq=False)
class _Node:
    """One message's edit, after any inserts before it; ``last`` is the initial that then stands last."""

    last: str
    edits: str = ""
    message: tuple = ()
    parent: _Node | None = None
    ways: list[_Node] = field(default_factory=list)


def _add(best: dict, last: str, option: tuple) -> None:
    if last not in best or option[:3] < best[last][:3]:
        best[last] = option


def _options(survivors: list[tuple[int, _Node]], message: tuple) -> dict[str, tuple]:
    """The cheapest way to each last initial: ``(cost, rank of the way before, edits, node before)``.

    Ranks order the ways so far as their complete edits would be, so that ties are settled
    as if these were compared in full.  No way begins with all of another's edits, since
    each ends with the edit of the same message.
    """
    role, _, fault = message
    stays = TRUNCATED_COST * (fault == "truncated")
    best: dict[str, tuple] = {}
    for rank, (cost, node) in enumerate(survivors):
        last = node.last
        for inserts in ("", "I", "II"):
            _add(best, last, (cost + COST["D"], rank, inserts + "D", node))
            if fault in (None, "truncated"):
                initial = (role or " ")[0]
                if initial == NEXT[last] or (initial, last) == ("s", ""):
                    _add(best, initial, (cost + stays, rank, inserts + "K", node))
                _add(best, NEXT[last], (cost + COST["R"] + stays, rank, inserts + "R", node))
            last, cost = NEXT[last], cost + COST["I"]
    return best


def _needless(last: str, place: tuple[int, int], others: dict[str, tuple[int, int]]) -> bool:
    """Whether another way can do all that this one can for less, or for as much with smaller edits."""
    return any((cost + CATCH_UP[other, last], rank) < place for other, (cost, rank) in others.items() if other != last)


def _forget(node: _Node) -> None:
    """Drop a way that nothing continues, up to the edit that another way shares."""
    while node.parent is not None and not node.ways:
        node.parent.ways.remove(node)
        node = node.parent


def _final(root: _Node, node: _Node) -> Iterator[Edit]:
    last = root.last
    for edit in node.edits:
        if edit == "I":
            last = NEXT[last]
            yield Edit("I", ROLES[last], "", COST["I"])
        elif edit == "D":
            yield Edit("D", node.message[0], node.message[1], COST["D"])
        else:
            role, text, fault = node.message
            yield Edit(edit, role if edit == "K" else ROLES[node.last], text, COST[edit] + TRUNCATED_COST * (fault == "truncated"))


def repairs(messages: Iterable[tuple[str | None, str | None, str | None]]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order; of equally cheap ones, the first by their initials.

    A message is ``(role, text, fault)``.  One that is ``blank`` or a ``duplicate`` has to
    be deleted; one that is ``truncated`` may stay at a cost.
    """
    root = _Node("")
    survivors = [(0, root)]
    for message in messages:
        best = _options(survivors, message)
        in_order = sorted(best, key=lambda last: best[last][1:3])
        places = {last: (best[last][0], rank) for rank, last in enumerate(in_order)}
        ahead = []
        for last in in_order:
            if not _needless(last, places[last], places):
                cost, _, edits, parent = best[last]
                node = _Node(last, edits, message, parent)
                parent.ways.append(node)
                ahead.append((cost, node))
        for _, node in survivors:
            _forget(node)
        survivors = ahead
        while len(root.ways) == 1:
            yield from _final(root, root.ways[0])
            root = root.ways[0]
            root.parent = None
    missing = {"": 0, "s": 2, "u": 1, "a": 0}
    _, _, chosen = min((cost + missing[node.last] * COST["I"], rank, node) for rank, (cost, node) in enumerate(survivors))
    path = []
    node = chosen
    while node is not root:
        path.append(node)
        node = node.parent
    for node in reversed(path):
        yield from _final(root, node)
        root = node
    last = chosen.last
    for _ in range(missing[last]):
        last = NEXT[last]
        yield Edit("I", ROLES[last], "", COST["I"])


def message_fault(role: Column, text: Column, earlier: Column) -> Column:
    """The first fault of a message: ``blank``, ``duplicate`` or ``truncated``; null if it has none.

    ``earlier`` counts the messages before it with the same role and text.
    """
    return (
        F.when(text.isNull() | ~text.rlike(f"[^{_BLANK}]"), "blank")
        .when(earlier > 0, "duplicate")
        .when(~text.rlike(rf"[.!?][{_BLANK}]*\z"), "truncated")
    )


def _in_order(turns: DataFrame) -> DataFrame:
    """Messages with their faults, each conversation in one piece and in order."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
        .repartition("conv_id")
        .withColumn("fault", message_fault(F.col("role"), F.col("text"), F.row_number().over(same) - 1))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each conversation's id and its messages ``(turn, role, text, fault)``, read as they are needed."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in own)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits = (
        (conv_id, step, *edit)
        for conv_id, messages in _conversations(batches)
        for step, edit in enumerate(repairs(m[1:] for m in messages))
    )
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    while rows := list(islice(edits, ROWS_AT_ONCE)):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        yield pa.record_batch(columns, names=["conv_id", "step", "edit", "role", "text", "cost"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that repair each conversation: ``conv_id, step, edit, role, text, cost``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The rows of a conversation
    that are not deleted (edit ``D``) are the repaired one, in order of ``step``.

    Messages stand by turn, null turns first and equal turns by role and text.  A null
    text is blank, and a null role fits nowhere.  Repeated rows are duplicates.  An empty
    table gives an empty result, and other columns are ignored.
    """
    return _in_order(turns).mapInArrow(
        _repaired, "conv_id long, step long, edit string, role string, text string, cost long"
    )


class _Tally:
    """Counts over the messages of a conversation as they pass by."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = None

    def count(self, messages: Iterable[tuple]) -> Iterator[tuple]:
        before = None
        for turn, role, text, fault in messages:
            if fault:
                self.faults[fault] += 1
            initial = (role or "")[:1]
            self.illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            yield role, text, fault

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def reports() -> Iterator[tuple]:
        for conv_id, messages in _conversations(batches):
            tally, cost, audit, digest, between = _Tally(), 0, [], hashlib.sha256(), ""
            for edit in repairs(tally.count(messages)):
                cost += edit.cost
                audit.append(edit.edit)
                if edit.edit != "D":
                    digest.update(f"{between}{edit.role}:{edit.text}".encode())
                    between = "\n"
            yield (conv_id, tally.gaps(), *tally.faults.values(), tally.illegal, cost, "".join(audit), digest.hexdigest())

    found = reports()
    while rows := list(islice(found, ROWS_AT_ONCE)):
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names=names)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    One row per conversation: missing turn numbers (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` messages, neighbours whose roles can't follow each other (``illegal``), the
    ``cost`` of the edits of :func:`repair_conversations`, their initials (``audit``) and a
    digest of the repaired messages.  Conversations of the second table without any message
    are listed as empty ones.
    """
    found = _in_order(turns).mapInArrow(
        _reported,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string",
    )
    if conversations is None:
        return found
    numbers = {c: 0 for c in found.columns[1:-2]}
    return (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        .distinct()
        .join(found, "conv_id", "left")
        .fillna(numbers | {"audit": ""})
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    )
