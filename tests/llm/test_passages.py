"""Repeated passages in texts made up for the test."""

from __future__ import annotations

import random

from trialstar.llm import passages


def sentence(rng, n=None):
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n or rng.randrange(3, 14))]
    return " ".join(words).capitalize() + "."


def text(rng, n):
    return " ".join(sentence(rng) for _ in range(n))


def plain_removals(docs, least_words):
    """Every unit of every document against all units of the documents before it."""
    seen, out = set(), {}
    for doc_id, content in sorted(docs, key=lambda d: d[0]):
        own, spans = {}, []
        for digest, start, end in passages.units(content, least_words):
            if digest in seen or digest in own and start >= own[digest]:
                spans.append((start, end))
            own.setdefault(digest, end)
        seen |= set(own)
        out[doc_id] = passages.merged(spans)
    return out


def test_units_cover_the_text():
    rng = random.Random(1)
    for content in [text(rng, 30), sentence(rng, 400), "x " * 300, f"\n  {text(rng, 9)}\n\n{text(rng, 9)} ", "a b " * 99]:
        spans = [(a, b) for _, a, b in passages.units(content, 20)]
        assert passages.merged(spans) == [(0, len(content))]
        assert all(len(content[a:b].split()) >= 20 for a, b in spans)
    assert not [u for content in ("", " ", "a", "one two. " * 9, None) for u in passages.units(content, 20)]


def test_passages_of_fifty_words_are_found_anywhere():
    rng = random.Random(4)
    found = 0
    for _ in range(400):
        passage = " ".join(text(rng, 9).split()[:55])
        first, second = ({d for d, _, _ in passages.units(f"{text(rng, 4)} {sentence(rng, n)[:-1]} {passage} {text(rng, 4)}", 20)}
                         for n in (3, 7))
        found += bool(first & second)
    assert found >= 396


def test_long_sentences_are_cut_alike_anywhere():
    rng = random.Random(2)
    passage = sentence(rng, 90)[:-1].lower()
    first, second = ({d for d, _, _ in passages.units(f"{sentence(rng, n)[:-1]} {passage} {sentence(rng, 30)}", 20)}
                     for n in (11, 37))
    assert first & second


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(3)
    passage = text(rng, 9)
    docs = [(i, text(rng, 12)) for i in range(40)]
    for i in range(3, 40, 6):
        docs[i] = (i, f"{text(rng, 3)} {sentence(rng, 4)[:-1]} {passage} {text(rng, 4)}")
    docs[2] = (2, "One two three four. " * 40)
    docs += [(50, docs[0][1]), (51, f"{passage}\n{passage}"), (52, "short text. " * 3)]
    rows = [(i, t, "x") for i, t in docs] + [(60, None, None), (61, "", "x"), (None, docs[1][1], "x"), (2, docs[2][1], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = passages.without_repeated_passages(table).collect()
    assert len(got) == len(rows)
    want = plain_removals(docs, passages.LEAST_WORDS)
    originals = dict(docs)
    for r in got:
        if r.doc_id in want:
            spans = [(s.start, s.end) for s in r.removed]
            assert spans == want[r.doc_id]
            kept = [0, *(x for s in spans for x in s), len(originals[r.doc_id])]
            assert r.text == "".join(originals[r.doc_id][a:b] for a, b in zip(kept[::2], kept[1::2], strict=True))
    by_id = {r.doc_id: r for r in got}
    assert passage in by_id[3].text
    last = passage.split(". ")[-2]
    assert all(last not in by_id[i].text for i in (*range(9, 40, 6), 51))
    assert by_id[50].text == "" == by_id[None].text and by_id[60].text is None
    assert all(not by_id[i].removed for i in (0, 1, 4, 52, 61))
    assert by_id[2].text == "One two three four. " * 5


def test_every_repeated_line_goes(spark):
    """Lines are split and compared here without the operator's own units."""
    rng = random.Random(6)
    line = lambda: " ".join(text(rng, 9).split()[:rng.randrange(20, 45)])
    shared = [line() for _ in range(300)]
    docs = [(i, "\n".join([line(), shared[i % 300], sentence(rng, 6), line()])) for i in range(600)]
    got = {r.doc_id: r.text for r in passages.without_repeated_passages(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, removed int")).collect()}
    seen = set()
    for i, content in docs:
        again = [x for x in content.split("\n") if x in seen]
        assert len(again) == (i >= 300)
        assert not [x for x in again if x in got[i]]
        assert all(x in got[i] for x in content.split("\n") if x not in seen)
        seen.update(x for x in content.split("\n") if len(x.split()) >= 20)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_repeated_passages(docs).collect() == []
