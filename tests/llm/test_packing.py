"""Token ids against the plain tokenizer, packings against their definition and plain best fit."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trialstar.llm import packing

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def plain_best_fit(lengths, capacity):
    rooms = []
    for x in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(rooms) if r >= x]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= x
        else:
            rooms.append(capacity - x)
    return len(rooms)


def test_word_by_word_ids_equal_whole_text_ids(path):
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ["", " ", "Don't stop, it's 12.5%... <|endoftext|> a<|startoftext|>b <b>x</b>", "École, ÉTÉ! ΣΑΣ ΟΔΟΣ.",
             "été é, İstanbul ñ.", "a\tb\r\nc d e\x1cf\x85g", "x" * 3_000, "它 是 ok_ok --",
             "I'LL we'Re 'S 's. it'", "́ a̸= ≠ 1́."]
    letters = "aBéİ'.,!? \n1<|Σ́ß"
    texts += ["".join(rng.choices(letters, k=60)) for _ in range(300)]
    encoder = packing.TextEncoder(tokenizer)
    for text in texts * 2:
        got = np.frombuffer(encoder.ids(text), "<u4").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("kind", ["small", "large", "mixed", "same", "few"])
def test_plans_are_valid_and_tight(kind):
    rng, capacity = random.Random(kind), 100
    lengths = {"small": [rng.randrange(1, 16) for _ in range(3_000)],
               "large": [rng.randrange(17, 90) for _ in range(2_000)],
               "mixed": [min(100, int(rng.expovariate(1 / 20)) + 1) for _ in range(3_000)],
               "same": [34] * 1_000, "few": [60, 50, 40, 30, 20]}[kind]
    counts = {x: lengths.count(x) for x in set(lengths)}
    best = packing.best_plan(counts, capacity)
    assert best.sequences <= plain_best_fit(lengths, capacity) * 1.01
    for parts in packing.LARGE_PARTS:
        check_plan(packing.Plan(counts, capacity, parts), counts, capacity)


def check_plan(plan, counts, capacity):
    found, numbers = {}, {x: [] for x in counts}
    for r in plan.runs:
        for i in range(r.count):
            numbers[r.length].append(r.first + i)
            found.setdefault(r.sequence + i // r.each, []).append((r.offset + i % r.each * r.length, r.length))
    assert all(sorted(numbers[x]) == list(range(n)) for x, n in counts.items())
    for pieces in found.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(found) == plan.sequences


def test_documents_come_back_whole(spark, path):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["river", "Stone,", "été", "12"], k=rng.choice([1, 5, 30, 200]))) for _ in range(150)]
    texts += [None, "", "river " * 5_000] + texts[:1] * 60
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    pieces = packing.token_pieces(docs, path, capacity=64, end_id=1, with_ids=True)
    got = packing.pack(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i // 2, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(texts))
    assert sum(r.length for r in got) == sum(len(ids) for _, ids in want)
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)
    long = [r for r in got if r.doc_id == 76 and r.piece == r.start // 64]
    assert max(r.start + r.length for r in long) == 5_001
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), path, 64, 1), 64).collect() == []
