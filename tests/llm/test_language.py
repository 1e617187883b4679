"""Language spans against an exhaustive path search, and accuracy on texts made up for the test."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from trialstar.llm import language

SYLLABLES = {"aa": "ka to mi re su no", "bb": "sch ung er ein pf lich", "cc": "при вет мо сто как", "dd": "eau oux ment que é"}


def words_of(lang, rng, n):
    parts = SYLLABLES[lang].split()
    return ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n)]


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(1)
    counts = np.array([0, 6, 1, 0, 5, 7, 3, 0])
    first = np.concatenate([[0], np.cumsum(counts)])
    for spread in (0.5, 2, 6):
        scores = rng.normal(0, spread, (counts.sum(), 3))
        path = language.best_paths(scores, first, 4.0)
        for a, b in zip(first, first[1:], strict=False):
            value = lambda p, a=a: sum(scores[a + i, x] for i, x in enumerate(p)) - 4 * sum(
                x != y for x, y in zip(p, p[1:], strict=False))
            if a < b:
                assert np.isclose(value(path[a:b]), max(map(value, product(range(3), repeat=b - a))))


def test_spans_of_mixed_texts(spark):
    rng = random.Random(3)
    known = [(lang, " ".join(words_of(lang, rng, 60)), 1) for lang in SYLLABLES for _ in range(40)]
    known += [(None, "x y", 1), ("aa", None, 1), ("bb", "", 1)]
    model = language.learn(spark.createDataFrame(known, "lang string, text string, score int"))
    assert model.languages == sorted(SYLLABLES)
    texts, want = [], []
    for a, b in product(SYLLABLES, repeat=2):
        one, two = (" ".join(words_of(x, rng, n)).capitalize() for x, n in ((a, 30), (b, 50)))
        texts.append(f"12 {one}. {two}!")
        want.append([(a, one), (b, two)] if a != b else [(a, f"{one}. {two}")])
    odd = [None, "", "123 !?", "İ" * 3, "漢字", "ka to mi " * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts + odd)) + [(None, texts[0])], "lang long, text string")
    got = language.language_spans(docs, model, id_col="lang").toPandas()
    assert len(got) == len(texts) + len(odd) + 1
    found = docs.join(language.language_spans(docs.withColumnRenamed("lang", "doc_id"), model), docs.lang.eqNullSafe(
        language.F.col("doc_id"))).select("doc_id", "text", "spans", "score", language.F.col("doc_id").isNull())
    rows = {r.doc_id: r for r in found.collect()}
    right = sum([(s.lang, texts[i][s.start:s.end]) for s in rows[i].spans] == want[i] for i in range(len(texts)))
    assert right >= len(texts) - 2
    assert all(not rows[len(texts) + i].spans for i in range(3))
    assert all(len(rows[len(texts) + i].spans) == 1 for i in range(3, 6))


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert language.language_spans(docs, language.learn(docs)).first()[1:3] == ("und", 0.0)
    assert language.language_spans(docs.limit(0), language.learn(docs)).collect() == []
