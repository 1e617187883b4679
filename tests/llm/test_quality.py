"""The additive model on values and texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from trialstar.llm import quality


def test_single_and_pair_effects_are_learned():
    rng = np.random.default_rng(2)
    values = rng.random((6_000, len(quality.MEASURES)))
    chance = np.where((values[:, 2] > 0.5) != (values[:, 5] > 0.4), 0.95, 0.05)
    chance = np.where(values[:, 7] > 0.8, 0.02, chance)
    labels = (rng.random(6_000) < chance).astype("f8")
    model = quality.AdditiveModel(values[:4_000], labels[:4_000])
    found = model.scores(values[4_000:])
    assert (2, 5) in model.pairs
    assert ((found > 0.5) == (chance[4_000:] > 0.5)).mean() > 0.95
    assert abs(found.mean() - labels[4_000:].mean()) < 0.03


def test_measures():
    assert len(quality.measure(None)) == len(quality.MEASURES)
    assert quality.measure(None) == quality.measure(b"")
    found = dict(zip(quality.MEASURES, quality.measure(b"AB ab ab 1%\n\nx"), strict=True))
    assert found["upper_share"] == 2 / 14
    assert found["symbol_share"] == found["digit_share"] == 1 / 14
    assert found["top_word_share"] == 3 / 5
    assert found["repeated_next"] == 2 / 5
    assert found["distinct_lines"] == 1


def test_held_out_documents(spark):
    rng = random.Random(4)
    words = ["the", "river", "of", "stone", "walks", "and", "green", "a", "morning"]
    good = lambda: " ".join(rng.choices(words, k=rng.randrange(5, 300))) + "."
    bad = lambda: rng.choice([str.upper, lambda t: t.replace(" ", "%% "), lambda t: t[:9] * 40])(good())
    rows = [(i, bad() if i % 4 == 0 else good(), "x") for i in range(1_200)]
    rows += [(2_000, None, "x"), (2_001, "", None), (None, "the river", "x"), (2_002, "word " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 != 0)) for i in range(900)] + [(2_000, 0), (5, None), (None, 1), (9_999, 1)],
        "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = quality.scores(docs, model).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    unseen = [(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in got if r.doc_id and 900 <= r.doc_id < 1_200]
    assert sum(unseen) / len(unseen) > 0.95
    kept = quality.without_low_quality(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score >= 0.5 for r in got)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert len({r.score for r in quality.scores(docs, quality.fit(docs, none)).collect()}) == 1
    assert quality.scores(docs.limit(0), quality.fit(docs.limit(0), none)).collect() == []
