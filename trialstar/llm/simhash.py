"""Near-duplicate documents by SimHash fingerprints joined through vantage-point trees.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Finding the close pairs:

1. Equal fingerprints collapse to one point, so any number of exact copies
   costs one point.
2. A vantage-point tree, grown on the driver from a sample of the points, cuts
   the Hamming space into shards.  A node holds a vantage point ``v`` and a
   radius ``m``: points within ``m`` of ``v`` go inside, the others outside.  By
   the triangle inequality an inside point can only be close to an outside one
   if its own distance exceeds ``m - max_bits``; just those boundary points are
   copied to the outer shard too, so every close pair meets in some shard.
3. Each shard repeats the cuts locally until few points are left, and compares
   those directly.

A shard reports its links as stars around one member, never as all pairs of a
dense group, and the groups are the connected components of these links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trialstar.llm.tables import hash_sample, slices, stored
from trialstar.operators.graph import connected_components

HASH_SEED = 42
#: Points that a shard should hold, and how many shards are made before shards grow instead.
SHARD_POINTS, LARGE_SHARD_POINTS, SHARDS = 1_000, 100_000, 4_096
#: Sampled points for each shard when the tree is grown.
SAMPLE_PER_SHARD = 32
#: A fingerprint is hot if more than one in so many documents has it.
HOT_SHARE = 1_000
#: Points that are compared directly.
DIRECT_POINTS = 512


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: lower-cased (A-Z) words, hashed in overlapping shingles."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.unpackbits(hashes.view("u1").reshape(count, 8), axis=1, bitorder="little")
    set_bits = np.add.reduce(ones, axis=0, dtype="u4") * 2 > count
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int):
    for batch in slices(batches):
        texts = batch.column(0).cast(pa.binary()).to_pylist()
        points = np.array([fingerprint(t, shingle_words) for t in texts], "u8")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(points.view("i8"))], [*batch.schema.names[1:], "point"])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, text_hash, point)`` per row: the fingerprint as a signed long.

    ``text_hash`` tells rows apart that share an id.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    schema = rows.select("id", "text_hash", F.lit(0).cast("long").alias("point")).schema
    return rows.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), schema)


def _cut(points: np.ndarray, max_bits: int, rng: np.random.Generator):
    """The vantage point and radius that leave the least pair work; None if none helps."""
    n = len(points)
    vantages = np.concatenate([rng.choice(points, 8), rng.integers(0, 2**64, 8, "u8")])
    best, choice = 0.9 * n * n, None
    for v in vantages:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ v), minlength=65))
        copied = within - np.concatenate([np.zeros(max_bits, "i8"), within[:-max_bits]])
        inside, outside = within.astype("f8"), (n - within + copied).astype("f8")
        work = inside**2 + outside**2
        work[np.maximum(inside, outside) > 0.9 * n] = np.inf
        radius = int(np.argmin(work))
        if work[radius] < best:
            best, choice = work[radius], (v, radius)
    return choice


def _divide(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int):
    """Masks of the points that belong inside and outside, boundary points in both."""
    far = np.bitwise_count(points ^ vantage).astype("i8")
    return far <= radius, far > radius - max_bits


def grow_tree(sample: np.ndarray, shards: int, max_bits: int, seed: int = 7) -> list[tuple]:
    """Nodes ``(vantage, radius, inside, outside)``; a child below zero is shard ``-child - 1``."""
    rng = np.random.default_rng(seed)
    least = max(2, len(sample) // max(1, shards))
    nodes: list[tuple] = []
    leaves = 0
    waiting = [(sample, None, 0)]
    while waiting:
        points, parent, side = waiting.pop()
        choice = _cut(points, max_bits, rng) if len(points) > 1.5 * least else None
        if choice is None:
            leaves += 1
            at = -leaves
        else:
            at = len(nodes)
            nodes.append((*choice, None, None))
            inside, outside = _divide(points, *choice, max_bits)
            waiting += [(points[inside], at, 2), (points[outside], at, 3)]
        if parent is not None:
            nodes[parent] = (*nodes[parent][:side], at, *nodes[parent][side + 1:])
    return nodes


def shards_of(points: np.ndarray, nodes: list[tuple], max_bits: int):
    """Every ``(shard, points)`` that the points fall into, boundary copies included."""
    waiting = [(0 if nodes else -1, points)]
    while waiting:
        at, here = waiting.pop()
        if not len(here):
            continue
        if at < 0:
            yield -at - 1, here
            continue
        vantage, radius, inner, outer = nodes[at]
        inside, outside = _divide(here, vantage, radius, max_bits)
        waiting += [(inner, here[inside]), (outer, here[outside])]


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0 to ``count - 1``, the smallest vertex that the links ``a - b`` reach."""
    label = np.arange(count)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label != (jumped := label[label])).any():
            label = jumped


def close_stars(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points (distinct ones) with a close partner to their group's least."""
    rng = np.random.default_rng(len(points))
    ends_a, ends_b = [np.empty(0, "i8")], [np.empty(0, "i8")]
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        here = points[rows]
        choice = _cut(rng.choice(here, 2_000) if len(here) > 2_000 else here, max_bits, rng) \
            if len(here) > DIRECT_POINTS else None
        if choice is not None:
            parts = [rows[mask] for mask in _divide(here, *choice, max_bits)]
            if max(map(len, parts)) < len(rows):
                waiting += parts
                continue
        for start in range(0, len(here), DIRECT_POINTS):
            block = here[start:start + DIRECT_POINTS]
            a, b = np.nonzero(np.bitwise_count(block[:, None] ^ here[None, start:]) <= max_bits)
            a, b = a[a < b], b[a < b]
            if len(a):
                label = local_components(len(here) - start, a, b)
                member = np.flatnonzero(label != np.arange(len(label)))
                ends_a.append(rows[member + start])
                ends_b.append(rows[label[member] + start])
    a, b = np.concatenate(ends_a), np.concatenate(ends_b)
    label = local_components(len(points), a, b)
    member = np.flatnonzero(label != np.arange(len(points)))
    return points[member], points[label[member]]


def close_links(points: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)`` links that connect all distinct ``point`` values within ``max_bits`` bits.

    The links span each group of close points without naming all its pairs.
    """
    total = points.count()
    shards = max(1, min(total // SHARD_POINTS, max(SHARDS, total // LARGE_SHARD_POINTS)))
    sample = hash_sample(points, ["point"], shards * SAMPLE_PER_SHARD, total).toPandas()
    nodes = grow_tree(sample["point"].to_numpy("i8").view("u8"), shards, max_bits)
    tree = points.sparkSession.sparkContext.broadcast(nodes)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, here in shards_of(frame["point"].to_numpy("i8").view("u8"), tree.value, max_bits):
                yield pd.DataFrame({"shard": shard, "point": here.view("i8")})

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = close_stars(frame["point"].to_numpy("i8").view("u8"), max_bits)
        return pd.DataFrame({"src": a.view("i8"), "dst": b.view("i8")})

    return (points.mapInPandas(route, "shard long, point long")
            .groupBy("shard").applyInPandas(solve, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(<id_col>, text_hash, fingerprint, component_id)``.

    ``fingerprint`` is 16 hex digits, ``component_id`` the smallest id of the
    group of documents linked, directly or through others, by fingerprints
    that differ in at most ``max_bits`` bits.  Null texts and texts without
    words have fingerprint zero and link like any other.  Repeated rows each
    keep their row.  A null id never names a group unless all its ids are null.
    Other columns of ``docs`` are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    points = stored(rows.groupBy("point").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")), "points")
    links = stored(close_links(points.select("point"), max_bits), "links")
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    groups = connected_components(ends, links).withColumnRenamed("id", "point")
    linked = groups.join(points, "point")
    least = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = points.join(linked.join(least, "component").select("point", "group_id"), "point", "left")
    named = stored(named.select("point", F.coalesce("group_id", "first_id").alias("component_id"), "n"), "groups")
    # Fingerprints of very many documents, no more than HOT_SHARE of them, are looked up where the documents are.
    total = points.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = F.broadcast(named.where(F.col("n") * HOT_SHARE > total))
    rest = rows.join(hot, "point", "left_anti").join(named, "point")
    return rows.join(hot, "point").unionByName(rest).select(
        F.col("id").alias(id_col), "text_hash",
        F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that with the smallest id.

    Of rows that share this id, one text stays; of wholly repeated rows, one.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_hash")
    chosen = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    chosen = chosen.agg(F.min(order).alias("first"))
    counts = found.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_text_hash"))
    counts = counts.agg(F.count(F.lit(1)).alias("_rows"))
    keep = stored(chosen.join(counts, F.col("first.id").eqNullSafe(F.col("_id"))
                              & (F.col("first.text_hash") == F.col("_text_hash")))
                  .select("_id", "_text_hash", "_rows"), "representatives")
    same = docs[id_col].eqNullSafe(keep["_id"]) & (F.xxhash64(docs[text_col]) == keep["_text_hash"])
    left = docs.join(keep.where("_rows = 1"), same, "left_semi")
    repeated = keep.where("_rows > 1")
    if repeated.isEmpty():
        return left
    return left.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
