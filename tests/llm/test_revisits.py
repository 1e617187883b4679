"""Revisit records against a plain look-back; all captures are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trialstar.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers array<struct<name:string,value:string>>, part int"
DAY = datetime(2025, 1, 1)


def plain_outcome(record, records):
    _, url, at, _, headers = record[:5]
    earlier = [r for r in records if r[3] == "response" and url and at and r[1] == url and r[2] and r[2] < at]
    if not earlier:
        return "missing", None
    base = max(earlier, key=lambda r: (r[2], r[0]))
    own, other = dict(headers or ()), dict(base[4] or ())
    for name in ("ETag", "Last-Modified"):
        if own.get(name) and other.get(name):
            same = own[name].removeprefix("W/") == other[name].removeprefix("W/")
            return "resolved" if same else "changed", base[0]
    return "unverified", base[0]


def test_matches_plain_look_back(spark):
    rng = random.Random(6)
    records = []
    for i in range(900):
        url = rng.choice([None, "http://hot.example/"] * 3 + [f"http://a{rng.randrange(40)}.example/x?y=1"])
        headers = [(n, v) for n, v in (("ETag", rng.choice(['"1"', 'W/"1"', '"2"'])), ("Last-Modified", rng.choice("ab")))
                   if rng.random() < 0.7]
        at = None if i % 50 == 7 else DAY + timedelta(hours=rng.randrange(200))
        records.append((i, url, at, rng.choice(["response", "revisit", "revisit", "request"]), headers or None, 1))
    records += [r for r in records[:20] if r[3] == "revisit"]
    got = revisits.resolve_revisits(spark.createDataFrame(records, SCHEMA).repartition(5)).collect()
    want = [(r[0], *plain_outcome(r, records)) for r in records if r[3] == "revisit"]
    assert sorted((r.record_id, r.outcome, r.refers_to) for r in got) == sorted(want, key=lambda w: w[:2])
    assert all((r.headers is None) == (r.outcome != "resolved") for r in got)
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []


def test_merged_headers(spark):
    stored = [("Content-Length", "9"), ("ETAG", "1"), ("Date", "Mon")]
    new = [("content-length", "0"), ("date", "Tue"), ("Vary", "x")]
    rows = [(1, "http://a/", DAY, "response", stored, 1), (2, "https://A:443#f", DAY + timedelta(1), "revisit", [*new, ("etag", "1")], 1)]
    got = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()
    assert {h.name: h.value for h in got.headers} == {"content-length": "9", "etag": "1", "date": "Tue", "vary": "x"}


def test_canonical_urls(spark):
    same = ["http://a.example/p?x=1", "HTTPS://user@A.example:443/p?x=1#top", "http://a.example/p?utm_source=f&x=1",
            "a.example:80/p?x=1&utm_campaign=z"]
    urls = spark.createDataFrame([(u,) for u in [*same, "http://a.example", "http://a.example?utm_a=b"]], "u string")
    got = [r[0] for r in urls.select(revisits.canonical_url(F.col("u"))).collect()]
    assert got == ["a.example/p?x=1"] * 4 + ["a.example/"] * 2
