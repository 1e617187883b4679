"""Conversation repairs against a search over all edits; all turns are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from trialstar.llm import turns
from trialstar.llm.turns import Turn

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(rows, done=0, roles="", inserted=0):
    """The cheapest ``(cost, initials, roles)`` for the rows from ``done`` on, by trying every edit."""
    found = [(0, "", roles)] if done == len(rows) and LEGAL.fullmatch(roles) else []
    if not re.fullmatch(r"s?(ua)*u?", roles):
        return None
    steps = [("I", done, role, 3, inserted + 1) for role in "ua" if inserted < 2]
    if done < len(rows):
        row = rows[done]
        steps.append(("D", done + 1, "", 4, 0))
        if row.fault not in ("blank", "duplicate"):
            more = 3 if row.fault else 0
            steps += [("K", done + 1, row.initial or "?", more, 0), *[("R", done + 1, r, 3 + more, 0) for r in "ua"]]
    for name, after, role, cost, n in steps:
        rest = cheapest(rows, after, roles + role, n)
        if rest:
            found.append((cost + rest[0], name + rest[1], rest[2]))
    return min(found, default=None)


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_finds_the_cheapest_repair(monkeypatch, block):
    monkeypatch.setattr(turns, "BLOCK_TURNS", block)
    rng = random.Random(block)
    for _ in range(150):
        rows = [Turn(i, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), f"{i}.",
                     rng.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for i in range(rng.randrange(6))]
        edits = list(turns.repair(rows))
        cost, audit, roles = cheapest(rows)
        assert (sum(e.cost for e in edits), "".join(e.name for e in edits)) == (cost, audit)
        assert "".join(e.role[0] for e in edits if e.name != "D") == roles
        assert [e.source for e in edits if e.source] == rows


def test_long_conversation_is_settled_early():
    read = []
    rows = (read.append(i) or Turn(i, ("user", "assistant")[i % 2], "Yes.", None) for i in range(100_001))
    edits = turns.repair(rows)
    assert next(edits).source.turn == 0
    assert len(read) < 2 * turns.BLOCK_TURNS
    assert sum(e.cost for e in edits) == 3


def test_rows_and_reports(spark):
    rows = [(1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes. "), (1, 1, "assistant", "Yes. "), (1, 4, "user", "And"),
            (2, None, "assistant", None), (2, 3, None, "What?"), (None, 1, "user", " \t"), (3, 1, "system", "Be good.")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "id string, n int, who string, said string, cost int")
    edits = turns.repaired_turns(table, "id", "n", "who", "said")
    by_id = {}
    for r in edits.collect():
        by_id.setdefault(r.id, []).append((r.edit, r.fault, r.new_role, r.cost))
    assert by_id["1"] == [("K", None, "user", 0), ("K", None, "assistant", 0), ("D", "duplicate", None, 4),
                          ("D", "truncated", None, 4)]
    assert by_id[None] == [("D", "blank", None, 4)]
    reports = {r.id: tuple(r)[1:8] for r in turns.repair_reports(edits).collect()}
    assert reports == {"1": (2, 0, 1, 1, 1, 8, "KKDD"), "2": (0, 1, 0, 0, 1, 8, "DD"), None: (0, 1, 0, 0, 0, 4, "D"),
                       "3": (0, 0, 0, 0, 0, 4, "D")}
    assert turns.repair_reports(turns.repaired_turns(table.limit(0), "id", "n", "who", "said")).count() == 0
