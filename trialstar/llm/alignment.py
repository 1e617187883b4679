"""Align the tokens of two tokenizers on the same texts and count which ids go together.

Both tokenizers cut the same bytes, so the byte offsets where tokens of both end
split a text into the smallest groups that cover the same characters.  Tokens of
one group are linked, and how many documents link two ids tells which tokens of
the one vocabulary stand for which of the other.

Copies are common in large corpora, so texts are shuffled once and every distinct
text is tokenised once; its links then count for all its copies.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialstar.llm.tables import slices, stored

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts go through the slower of two byte-level tokenizers, whose stack holds any run of spaces.
LONG_TEXT = 250_000
#: Id pairs whose counts are broadcast; about 100 MB. More pairs are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: Links of one group that are listed before equal ones are merged.
PLAIN_LINKS = 4096


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves; all other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Group(NamedTuple):
    """Token ids of both sides that cover the same bytes."""

    first: list[int]
    second: list[int]


class Alignment(NamedTuple):
    """Tokens of both sides and, for each token, the number of its group."""

    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray
    second_group: np.ndarray

    @property
    def n_groups(self) -> int:
        return int(self.first_group[-1]) + 1 if len(self.first_group) else 0

    def groups(self) -> list[Group]:
        cuts = np.arange(1, self.n_groups)
        return [Group(a.tolist(), b.tolist()) for a, b in zip(
            np.split(self.first, np.searchsorted(self.first_group, cuts)),
            np.split(self.second, np.searchsorted(self.second_group, cuts)), strict=True)] if self.n_groups else []


_NONE = np.zeros(0, "i8")
NOT_ALIGNED = Alignment(_NONE, _NONE, _NONE, _NONE)


class Aligner:
    """A byte-level vocabulary (``tokenizers`` JSON) beside a ``sentencepiece`` model."""

    def __init__(self, byte_level_path: str, piece_path: str):
        with open(byte_level_path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described["added_tokens"]}
        bytes_of = byte_alphabet()
        ranks = {bytes(bytes_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.any_length = Tokenizer.from_file(byte_level_path)
        self.any_length.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.first_size, self.second_size = (np.array([len(t) for t in side]) for side in
                                             (self.first_bytes, self.second_bytes))
        # Every id as text before each mark that can follow it, two blocks for each side.
        n, m = len(self.first_bytes), len(self.second_bytes)
        self.marked = [f"{i}{mark}" for size, marks in ((n, ",|"), (m, ",;")) for mark in marks for i in range(size)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> Alignment:
        """The tokens of a space and the text, grouped; none when either side does not give back its bytes."""
        if not text:
            return NOT_ALIGNED
        spaced = f" {text}"
        first = (self.fast.encode_ordinary(spaced) if len(text) <= LONG_TEXT else
                 self.any_length.encode(spaced, add_special_tokens=False).ids)
        second = self.pieces.encode(text)
        raw = spaced.encode()
        if (b"".join(map(self.first_bytes.__getitem__, first)) != raw
                or b"".join(map(self.second_bytes.__getitem__, second)) != raw):
            return NOT_ALIGNED
        first, second = np.array(first), np.array(second)
        first_end, second_end = self.first_size[first].cumsum(), self.second_size[second].cumsum()
        shared = np.intersect1d(first_end, second_end, assume_unique=True)
        return Alignment(first, second, shared.searchsorted(first_end), shared.searchsorted(second_end))

    def written(self, found: Alignment) -> str:
        """All groups as text, such as ``5,7|12;3|9,4``."""
        if not found.n_groups:
            return ""
        per_first, per_second = np.bincount(found.first_group), np.bincount(found.second_group)
        ends = lambda group: np.append(np.diff(group) > 0, True)
        n, m = len(self.first_bytes), len(self.second_bytes)
        out = np.empty(len(found.first) + len(found.second), "i8")
        before_first = np.cumsum(per_second) - per_second
        out[np.arange(len(found.first)) + before_first[found.first_group]] = found.first + n * ends(found.first_group)
        out[np.arange(len(found.second)) + np.cumsum(per_first)[found.second_group]] = (
            2 * n + found.second + m * ends(found.second_group))
        return "".join(map(self.marked.__getitem__, out.tolist()))[:-1]


def links(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Linked id pairs, each as one number ``first << 32 | second``, and how often the text links them."""
    if not found.n_groups:
        return _NONE, _NONE
    per_first, per_second = np.bincount(found.first_group), np.bincount(found.second_group)
    large = np.flatnonzero(per_first * per_second > PLAIN_LINKS)
    first, group = found.first, found.first_group
    if len(large):
        small = ~np.isin(group, large)
        first, group = first[small], group[small]
    times = per_second[group]
    starts = (np.cumsum(per_second) - per_second)[group]
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - starts, times)
    pairs, counts = np.unique(np.repeat(first, times) << 32 | found.second[at], return_counts=True)
    if not len(large):
        return pairs, counts
    keys, totals = [pairs], [counts]
    for g in large:
        a, n_a = np.unique(found.first[found.first_group == g], return_counts=True)
        b, n_b = np.unique(found.second[found.second_group == g], return_counts=True)
        keys.append((a[:, None] << 32 | b).ravel())
        totals.append((n_a[:, None] * n_b).ravel())
    pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.zeros(len(pairs), "i8")
    np.add.at(counts, place, np.concatenate(totals))
    return pairs, counts


def text_key(text: Column) -> Column:
    """A text's SHA-256."""
    return F.unhex(F.sha2(text, 256)).alias("text_key")


def aligned_texts(docs: DataFrame, byte_level_path: str, piece_path: str, text_col: str = "text",
                  with_groups: bool = False) -> DataFrame:
    """One row per distinct text with tokens on both sides.

    Columns: ``text_key`` (its SHA-256), ``copies``, ``n_a``, ``n_b``,
    ``n_groups``, ``groups_sha256``, and ``pairs`` and ``times``: the linked id
    pairs (``first << 32 | second``) and how often each is linked.
    ``with_groups`` adds the groups themselves as text, which takes several times the room of the text.
    """
    texts = (docs.select(F.col(text_col).cast("string").alias("text")).where("text != ''").groupBy("text")
             .agg(F.count(F.lit(1)).alias("copies")).select(text_key(F.col("text")), "copies", "text"))
    columns = ["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, piece_path)
        for batch in slices(batches):
            rows = []
            for key, copies, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = aligner.align(text)
                if found.n_groups:
                    groups = aligner.written(found)
                    rows.append((key, copies, len(found.first), len(found.second), found.n_groups,
                                 hashlib.sha256(groups.encode()).hexdigest(), *links(found), groups))
            types = [pa.binary(), *[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2, pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 9, types, strict=True)]
            keep = 9 if with_groups else 8
            yield pa.RecordBatch.from_arrays(arrays[:keep], [*columns, "groups"][:keep])

    schema = ("text_key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, "
              "pairs array<long>, times array<long>" + (", groups string" if with_groups else ""))
    return texts.mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n_docs, is_best)``: documents that link the pair; whether no other pair of its first id has more."""
    counted = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.sum("copies").alias("n_docs"))
    # A first id has at most as many pairs as the second vocabulary has ids.
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counted.select("pair", "n_docs", (F.col("n_docs") == most).alias("is_best"))


def link_measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per text: its links, those to the best partners of their first id, and the sum of all links' counts."""
    rows = aligned.select("text_key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "text_key", "link.*").withColumnRenamed("pairs", "pair")
    partners = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    return rows.join(partners, "pair").groupBy("text_key").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its token counts, groups and links.

    Columns: ``<id_col>``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256``.  Null and empty texts, and texts whose
    bytes a tokenizer changes, have zeros and an empty hash.  Repeated rows each
    keep their row and count as documents; other columns are ignored; an empty
    table gives an empty result.
    """
    aligned = stored(aligned_texts(docs, byte_level_path, piece_path, text_col), "aligned-texts")
    counts = stored(pair_counts(aligned), "token-pairs")
    measures = aligned.select("text_key", "n_a", "n_b", "n_groups", "groups_sha256").join(
        link_measures(aligned, counts), "text_key")
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).select(
        "id", text_key(F.col("text"))).join(measures, "text_key", "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select(F.col("id").alias(id_col), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
