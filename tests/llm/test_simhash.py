"""SimHash groups against direct comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from trialstar.llm import simhash


def plain_fingerprint(text: str | None, k: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(points: list[int], max_bits: int) -> list[int]:
    label = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(points):
            for j, q in enumerate(points):
                if (p ^ q).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_equal_the_definition():
    texts = [None, "", " \n", "One", "One two", "one TWO three", "É é a\tb\x0bc d e d e d e",
             "a b c " * 50, "a\x1cb \x85 c d e f"]
    for k in (1, 3, 5):
        for text in texts:
            got = simhash.fingerprint(text.encode() if text is not None else None, k)
            assert got == plain_fingerprint(text, k)


def test_tree_finds_every_link_in_dense_and_sparse_regions():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**64, 4, "u8")
    flips = np.left_shift(np.uint64(1), rng.integers(0, 64, (3_000, 3)).astype("u8"))
    dense = rng.choice(centre, 3_000) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]
    points = np.unique(np.concatenate([dense, rng.integers(0, 2**64, 2_000, "u8")]))
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    want = simhash.local_components(len(points), *np.nonzero(close))
    nodes = simhash.grow_tree(rng.choice(points, 800), 40, 2)
    a, b = zip(*(simhash.close_stars(here, 2) for _, here in simhash.shards_of(points, nodes, 2)),
               strict=True)
    a, b = np.searchsorted(points, np.concatenate(a)), np.searchsorted(points, np.concatenate(b))
    assert len(nodes) > 10
    assert (simhash.local_components(len(points), a, b) == want).all()


def test_groups_match_direct_comparison(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "  ", None, "x"]
    for _ in range(30):
        words = rng.choices(vocabulary, k=400)
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts.append(texts[5])
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)] + [(15, texts[5], "extra"), (None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs, 3, 2).collect()
    points = [plain_fingerprint(t, 3) for _, t, _ in rows]
    labels = plain_groups(points, 2)
    least = {x: min((r[0] for r, y in zip(rows, labels, strict=True) if y == x and r[0] is not None),
                    default=None) for x in labels}
    want = [(r[0], f"{p:016x}", least[x]) for r, p, x in zip(rows, points, labels, strict=True)]
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted(want, key=str)
    kept = simhash.keep_one_of_each_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(labels))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).withColumn("x", F.lit(1)).count() == 0
