"""Comparable studies against a plain version that compares all texts."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from trialstar.plans import precedents


def _plain(studies, conditions):
    """``study -> [(similarity, other), ...]`` of all its candidates, most similar first."""
    counts = {}
    for key, _, *texts in studies:
        text = unicodedata.normalize("NFC", " ".join(t or "" for t in texts)).lower()
        counts[key] = Counter(regex.findall(r"[\p{L}\p{Nd}]+", text))
    spread = Counter(t for c in counts.values() for t in c)
    weights = {s: {t: n * math.log(len(studies) / spread[t]) for t, n in c.items()} for s, c in counts.items()}
    length = {s: math.sqrt(sum(w * w for w in v.values())) for s, v in weights.items()}
    named = defaultdict(set)
    for study, condition in conditions:
        named[study].add(condition)
    out = {}
    for a, status, *_ in studies:
        if status != "RECRUITING":
            continue
        found = []
        for b, other, *_ in studies:
            if other == "COMPLETED" and named[a] & named[b]:
                dot = sum(w * weights[b].get(t, 0) for t, w in weights[a].items())
                found.append((dot / (length[a] * length[b]) if dot else 0.0, b))
        if found:
            out[a] = sorted(found, reverse=True)
    return out


@pytest.mark.parametrize("block_studies", [7, 512])
def test_the_most_similar_completed_studies_are_found(spark, block_studies):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(60)] + ["café", "cafe\u0301", "CAFÉ", "naïve-bayes", "trial"]
    status = ["RECRUITING", "COMPLETED", "COMPLETED", "WITHDRAWN", None]
    studies = [(f"s{i}", rng.choice(status), "trial", " ".join(rng.choices(words, k=rng.randrange(1, 30))),
                rng.choice([None, "", "Trial: word1, word2."])) for i in range(150)]
    studies += [("silent", "RECRUITING", None, None, None), ("common", "COMPLETED", "trial", "", None)]
    conditions = [(s[0], f"c{rng.randrange(rng.choice([1, 12]))}") for s in studies for _ in range(2)]
    table = spark.createDataFrame(studies, "study_key string, overall_status string, brief_title string, "
                                           "brief_summary string, detailed_description string")
    links = spark.createDataFrame(conditions, "study_key string, condition_key string")
    got = defaultdict(list)
    for r in precedents.comparable_studies(table, links, precedents.term_vectors(table), 10, block_studies).collect():
        got[r.study_key].append((r.rank, r.similarity, r.similar_study_key))
    expected = _plain(studies, conditions)
    assert got.keys() == expected.keys()
    for study, rows in got.items():
        plain = {b: s for s, b in expected[study]}
        assert [rank for rank, *_ in sorted(rows)] == list(range(1, min(10, len(plain)) + 1))
        assert len({b for *_, b in rows}) == len(rows)
        for (_, similarity, other), (best, _) in zip(sorted(rows), expected[study]):
            assert similarity == pytest.approx(best, abs=1e-9)
            assert similarity == pytest.approx(plain[other], abs=1e-9)
