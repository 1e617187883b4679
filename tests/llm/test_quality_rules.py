"""Measures against plain Python and verdicts on hand-made texts; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import data_dir
from trialstar.llm import quality_rules
from trialstar.llm.quality_rules import Rule
from trialstar.llm.queries import rule_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice(["a", "b", "é", "𝕏#", "|"]) + rng.choice([" ", "\n", "\t", "  ", "\x0b"])
                             for _ in range(n))
    texts = [make(rng.randrange(80)) for _ in range(200)]
    texts += [None, "", " \n\t", "x", "a b  c", "a b c d e f g h " * 2, "a " * 15, "one\n\none\none \n",
              "w " * 60_000, " ".join(map(str, range(60_000)))]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "a b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((tuple(r) for r in quality_rules.judge(docs).select("doc_id", *COUNTS).collect()), key=str)
    assert got == sorted(((i, *plain(t)) for i, t, _ in rows), key=str)


@pytest.mark.parametrize("text,failed", [
    ("the cat and the dog sat on the mat with a hat and it was a good day for all of them in the sun", []),
    ("of " + " ".join(f"word{i}***" for i in range(40)), ["symbols_per_word", "marks_per_word", "stop_word_share"]),
    ("the cat sat", ["n_words"]),
    ("the cat sat on the mat and\n" * 8, ["repeated_word_share", "repeated_line_share"]),
    (None, ["n_words", "mean_word_length", "stop_word_share"]),
])
def test_failed_rules_are_named(spark, text, failed):
    row = quality_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.failed == failed
    assert row.kept == (not failed)
    assert row.base_failed == bool({"n_words", "repeated_word_share"} & set(failed))


def test_other_tables_and_columns(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a")], "id long, body string")
    got = quality_rules.judge(docs, [Rule("n_words", 2, None)], [], id_col="id", text_col="body")
    assert {r.id: r.kept for r in got.collect()} == {1: True, 2: False}
    assert quality_rules.judge(docs.limit(0), id_col="id", text_col="body").count() == 0


def test_verdicts_agree_with_quality_labels(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = rule_verdicts(spark, root).join(labels, "doc_id").where("not base_failed").collect()
    good = [r.kept for r in found if r.quality == 1]
    bad = [r.kept for r in found if r.quality == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.05
