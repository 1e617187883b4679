"""Repair the turn structure of conversations at the lowest cost.

A trainable conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Damaged ones lack turns, repeat them, or have wrong
roles.  A repair keeps, re-roles, deletes or inserts turns, and the cheapest one is
a lightest derivation: an item ``(turns done, last role)`` stands for everything
that can still follow, each edit deduces one item from another, and an agenda pops
items by ``(cost, edits so far)``.  Every edit adds to both, so the first time an
item is popped, its derivation is the best one, and the search ends when the goal is.

Conversations are streamed in order through sorted partitions.  The agenda works on
``BLOCK_TURNS`` turns at a time and carries the few derivations that are still open
into the next block; what these agree on is written at once.  So a long conversation
needs little more memory than a block, as long as its derivations agree on how it began.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trialstar.llm.tables import TEXT_ROWS, slices

#: Turns that one run of the agenda handles.
BLOCK_TURNS = 256

#: What each edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: No derivation can catch up with one that is cheaper by more: an insertion and a deletion turn any last role into any other.
SLACK = COSTS["D"] + COSTS["I"]
#: Initials of the roles that may follow each other; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A conversation may end after an assistant turn or before any turn.
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_SPACE = "\x20\x09-\x0D"
_EDITS = "turn long, role string, text string, fault string, edit string, new_role string, cost int"


class Turn(NamedTuple):
    """A turn as it came; ``fault`` is blank, duplicate, truncated or None."""

    turn: int | None
    role: str | None
    text: str | None
    fault: str | None

    @property
    def initial(self) -> str:
        return (self.role or "")[:1]


class Edit(NamedTuple):
    """What happens to a turn; an inserted one has no ``source``."""

    name: str
    source: Turn | None
    role: str | None
    cost: int


class Derivation(NamedTuple):
    """The lightest way found to an item: its cost, its edits' initials and the edits."""

    cost: int
    audit: str
    edits: list[Edit]


_NO_TURN = Turn(None, None, None, None)
Open = dict[str, Derivation]
START: Open = {"": Derivation(0, "", [])}


def deductions(last: str, turn: Turn | None) -> Iterator[tuple[int, str, Edit]]:
    """What can follow an item: turns used, the new last role and the edit."""
    role = next(r for r in FOLLOWS[last] if r in ROLES)
    yield 0, role, Edit("I", None, ROLES[role], COSTS["I"])
    if turn is None:
        return
    yield 1, last, Edit("D", turn, None, COSTS["D"])
    if turn.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if turn.fault else 0
    if turn.initial and turn.initial in FOLLOWS[last]:
        yield 1, turn.initial, Edit("K", turn, turn.role, COSTS["K"] + extra)
    yield 1, role, Edit("R", turn, ROLES[role], COSTS["R"] + extra)


def lightest(turns: list[Turn], before: Open, ends: bool) -> Open:
    """The lightest derivations after ``turns``, by last role; only the goal's if the conversation ends there."""
    number = count()
    agenda = [(d.cost, d.audit, 0, last, next(number), None, None) for last, d in before.items()]
    heapq.heapify(agenda)
    done: dict[tuple[int, str], tuple] = {}
    goals: dict[str, tuple[int, str]] = {}
    while agenda and len(goals) < (1 if ends else len(FOLLOWS)):
        cost, audit, used, last, _, parent, edit = heapq.heappop(agenda)
        if (used, last) in done:
            continue
        done[used, last] = parent, edit
        if used == len(turns) and (last in FINAL or not ends):
            goals[last] = cost, audit
        for step, role, new in deductions(last, turns[used] if used < len(turns) else None):
            if (used + step, role) not in done:
                heapq.heappush(agenda, (cost + new.cost, audit + new.name, used + step, role, next(number),
                                        (used, last), new))

    def edits(last: str) -> list[Edit]:
        at, own = (len(turns), last), []
        while True:
            parent, edit = done[at]
            if edit is None:
                return before[at[1]].edits + own[::-1]
            own.append(edit)
            at = parent

    return {last: Derivation(cost, audit, edits(last)) for last, (cost, audit) in goals.items()}


def settled(found: Open) -> tuple[list[Edit], Open]:
    """The edits that all derivations worth following begin with, and these derivations without them."""
    least = min(d.cost for d in found.values())
    found = {last: d for last, d in found.items() if d.cost <= least + SLACK}
    n = len(os.path.commonprefix([d.audit for d in found.values()]))
    first = next(iter(found.values())).edits[:n]
    return first, {last: Derivation(d.cost - least, d.audit[n:], d.edits[n:]) for last, d in found.items()}


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that mend one conversation, in order; of equally cheap ones the first by initials."""
    state, block = START, []
    for turn in turns:
        block.append(turn)
        if len(block) == BLOCK_TURNS:
            first, state = settled(lightest(block, state, ends=False))
            block = []
            yield from first
    yield from next(iter(lightest(block, state, ends=True).values())).edits


def in_batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of limited size."""
    while part := list(islice(rows, TEXT_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Runs of rows with one value in the first column; each run must be read before the next."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in part.columns), strict=True) for part in slices(batches))
    held = next(rows, None)

    def run(key: object) -> Iterator[tuple]:
        nonlocal held
        while held is not None and held[0] == key:
            row, held = held, next(rows, None)
            yield row

    while held is not None:
        yield held[0], run(held[0])


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per edit, the rows of a conversation together and in order.

    Columns: ``<id_col>``, the turn as it came (``turn``, ``role``, ``text``; null for
    an inserted one), its ``fault``, the ``edit`` (K keep, R re-role, D delete, I
    insert), the role it has now (``new_role``, null if deleted) and its ``cost``.

    Turns are ordered by number, null numbers first, ties by role and text.  A turn
    without any character but white space, or with a null text, is blank; one whose role and text
    occurred before is a duplicate; both are deleted.  One that does not end in
    ``.``, ``!`` or ``?`` is truncated.  A null or unknown role cannot be kept.  Rows
    with a null id form one conversation; other columns are ignored; an empty table
    gives an empty result.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.coalesce(F.col("text").rlike(f"[^{_SPACE}]"), F.lit(False)), "blank")
             .when(copy > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    ordered = rows.repartition("id").withColumn("fault", fault).sortWithinPartitions("id", "turn", "role", "text")
    id_type = ordered.schema["id"].dataType
    names = [id_col, *[c.split()[0] for c in _EDITS.split(", ")]]
    types = [to_arrow_type(id_type), pa.int64(), *[pa.string()] * 5, pa.int32()]

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((key, *(e.source or _NO_TURN), e.name, e.role, e.cost)
                           for key, run in conversations(batches) for e in repair(Turn(*row[1:]) for row in run)),
                          types, names)

    return ordered.mapInArrow(mend, f"`{id_col}` {id_type.simpleString()}, {_EDITS}")


_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def report(edits: Iterable[tuple]) -> tuple:
    """One conversation's values of :func:`repair_reports`, from its rows of :func:`repaired_turns`."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    numbers, first, last = 0, None, None
    illegal = cost = 0
    before, joint = None, ""
    audit, repaired = [], hashlib.sha256()
    for _, turn, role, text, fault, edit, new_role, own in edits:
        cost += own
        audit.append(edit)
        if edit != "I":
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if fault:
                faults[fault] += 1
            initial = (role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if edit != "D":
            repaired.update(f"{joint}{new_role}:{text or ''}".encode())
            joint = "\n"
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`, read in the order in which that returns them.

    Columns: the id, ``gaps`` (missing turn numbers), the turns that were ``blank``,
    ``duplicate`` or ``truncated``, the ``illegal`` role changes, the repair's
    ``cost``, its edits' initials (``audit``) and the SHA-256 of the repaired
    conversation, one ``role:text`` a line.
    """
    key = repaired.schema[0]
    names = [key.name, *[c.split()[0] for c in _REPORT.split(", ")]]
    types = [to_arrow_type(key.dataType), *[pa.int64()] * 6, pa.string(), pa.string()]

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((k, *report(run)) for k, run in conversations(batches)), types, names)

    return repaired.mapInArrow(reports, f"`{key.name}` {key.dataType.simpleString()}, {_REPORT}")
