"""Benchmark hits against a plain search for every window; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from trialstar.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_hits(text, items, size):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, content in items:
        parts = WORD.findall(lower(content))
        for i in range(max(1, len(parts) - size + 1) if parts else 0):
            window = parts[i:i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item) if item is not None else "")
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [4_000_000, 700])
def test_matches_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    vocabulary = ["a", "B", "été", "c3", "ñ", "De", "x"]
    make = lambda n: rng.choice([" ", ", ", "\n", "--"]).join(rng.choices(vocabulary, k=n))
    items = [(i, make(rng.randrange(1, 9))) for i in range(14)]
    items += [(3, make(6)), (20, None), (21, " ?! "), (None, "x x x x"), (22, items[5][1])]
    texts = [make(rng.randrange(0, 60)) for _ in range(60)] + [None, "", "!!", items[2][1], "x" * 50_000]
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, runs int")
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], None), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    got = decontaminate.contamination(docs, benchmark, window_words=4).collect()
    assert len(got) == len(rows)
    by_id = dict(enumerate(texts)) | {None: texts[0]}
    for r in got:
        hits = sum(run.end_word - run.first_word for run in r.runs)
        assert (r.n_words, hits, r["items"]) == plain_hits(by_id[r.doc_id], items, 4)
        for run in r.runs:
            cut = WORD.findall(lower(by_id[r.doc_id][run.start:run.end]))
            assert cut == WORD.findall(lower(by_id[r.doc_id]))[run.first_word:run.end_word]
    clean = decontaminate.without_contaminated(docs, benchmark, window_words=4)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(
        i for i, t, _ in rows if i is not None and not plain_hits(t, items, 4)[2])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, items).first().n_words == 2
    assert decontaminate.without_contaminated(docs, items).count() == 1
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
