"""Top-k search against plain scoring of every pair."""

from __future__ import annotations

import random

import pytest

from trialstar.llm import nearest


def plain_top_k(rows, asked, k):
    out = []
    for q, (query_id, query) in enumerate(rows):
        if (query_id, query) not in asked or query is None or None in query:
            continue
        found = [(-sum(a * b for a, b in zip(query, v, strict=False)), i is None, i or 0, i)
                 for r, (i, v) in enumerate(rows) if r != q and v is not None and None not in v]
        out += [(query_id, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(
            found, key=lambda x: x[:3])[:k], 1)]
    return out


@pytest.mark.parametrize("k", [1, 4, 100])
def test_matches_scoring_of_all_pairs(spark, monkeypatch, k):
    for name, value in (("CELL_ROWS", 12), ("GROUP_QUERIES", 9), ("SLICE_ROWS", 40)):
        monkeypatch.setattr(nearest, name, value)
    rng = random.Random(k)
    centres = [[rng.randrange(-60, 60) for _ in range(4)] for _ in range(6)]
    rows = [(i, [x + rng.randrange(-4, 5) for x in rng.choice(centres)]) for i in range(100)]
    rows += [(200 + i, [9, 9, 9, 9]) for i in range(40)]
    rows += [(5, rows[5][1]), (6, [1, 2, 3, 4]), (None, [50, 50, 50, 50]), (300, None), (301, [1, None, 2, 3]),
             (302, []), (303, [7]), (304, [0, 0, 0, 0]), (305, [2**40, 1, 1, 1])]
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, score string")
    asked = [r for r in rows if r[0] is not None and (r[0] % 5 == 0 or r[0] > 299)]
    got = nearest.top_k(data, data.where("vec_id % 5 = 0 or vec_id > 299"), k).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_top_k(rows, asked, k), key=str)


def test_small_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<int>")
    one = spark.createDataFrame([(1, [1, 2])], empty.schema)
    assert nearest.top_k(empty, empty, 3).collect() == []
    assert nearest.top_k(one, one, 3).collect() == []
    assert nearest.top_k(one, empty, 3).collect() == []
