"""Find benchmark questions and answers inside training documents.

Documents and benchmark items are reduced to the same plain words: lower-case
letters and digits, anything beyond ASCII as it is, everything else a
separator.  Every run of ten words of an item is a pattern, and one
Aho-Corasick automaton finds all patterns in a single pass over each document.
Hits are mapped back to character offsets of the original text.

The automaton goes to every task, so its patterns are limited to
``BLOCK_BYTES``.  A larger benchmark is cut into several automata that the
documents pass one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.llm.tables import slices, stored, with_columns

WINDOW_WORDS = 10
#: Pattern text in one automaton; it takes some tens of bytes of memory for each byte here.
BLOCK_BYTES = 4_000_000
#: Automata that run in the same stage before the documents are stored in between.
BLOCKS_AT_ONCE = 4

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text that count for the comparison."""
    return text.translate(_WORD_BYTES).split() if text else []


def windows(text: bytes | None, size: int) -> set[bytes]:
    """All runs of ``size`` words; a shorter text with any word is one run."""
    words = plain_words(text)
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class Hits(NamedTuple):
    """Words in the text, the items found, and merged runs of hit words with their character offsets."""

    n_words: int
    items: set[str]
    runs: list[dict[str, int]]


class Matcher:
    """Finds patterns in texts; ``patterns`` are pairs of a word run and the item that has it."""

    def __init__(self, patterns: list[tuple[bytes, str]]):
        items = defaultdict(list)
        for window, item in patterns:
            items[window].append(item)
        self.automaton = ahocorasick.Automaton()
        for window, names in items.items():
            self.automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, names))
        if items:
            self.automaton.make_automaton()

    def find(self, text: bytes | None) -> Hits:
        words = plain_words(text)
        if not words or not len(self.automaton):
            return Hits(len(words), set(), [])
        line = f" {b' '.join(words).decode('latin-1')} "
        found = list(self.automaton.iter(line))
        if not found:
            return Hits(len(words), set(), [])
        gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), "u1") == 32)
        last = np.searchsorted(gaps, [end for end, _ in found])
        first = last - [size for _, (size, _) in found]
        change = np.zeros(len(words) + 1, "i8")
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        return Hits(len(words), {i for _, (_, names) in found for i in names},
                    _runs(text, np.cumsum(change[:-1]) > 0))


def _runs(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words: word numbers and character offsets, ends exclusive."""
    raw = np.frombuffer(text, "u1")
    inside = np.frombuffer(text.translate(_WORD_BYTES), "u1") != 32
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    characters = np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])
    starts, ends = characters[edge[::2]], characters[edge[1::2]]
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    return [{"first_word": int(a), "end_word": int(b), "start": int(starts[a]), "end": int(ends[b - 1])}
            for a, b in runs]


def merge_runs(runs: list[dict[str, int]]) -> list[dict[str, int]]:
    """The same words as runs that neither overlap nor touch."""
    out: list[dict[str, int]] = []
    for run in sorted(runs, key=lambda r: r["first_word"]):
        if out and run["first_word"] <= out[-1]["end_word"]:
            out[-1] = {**out[-1], **{k: max(out[-1][k], run[k]) for k in ("end_word", "end")}}
        else:
            out.append(run)
    return out


def _pattern_blocks(benchmark: DataFrame, size: int, id_col: str, text_col: str) -> Iterator:
    """Broadcast lists of distinct ``(window, item)`` pairs, each of limited size."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = sorted(windows(text, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array([item or ""] * len(found), pa.string())],
                    ["window", "item"])

    items = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             F.col(text_col).cast("string").cast("binary").alias("text"))
    pairs = stored(items.mapInArrow(cut, "window binary, item string").distinct(), "benchmark-windows")
    size_of = F.length("window") + F.length("item")
    total = pairs.agg(F.coalesce(F.sum(size_of), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_BYTES))
    for block in range(blocks):
        own = pairs.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(
            [(bytes(r.window), r.item) for r in own.toLocalIterator()])


def _pass_all(docs: DataFrame, blocks: Iterator, scan: Callable, schema) -> DataFrame:
    """``docs`` after ``scan`` with the matcher of each block."""
    def step(rows: DataFrame, numbered) -> DataFrame:
        number, block = numbered
        if number and number % BLOCKS_AT_ONCE == 0:
            rows = stored(rows, "scanned")
        return rows.mapInArrow(lambda batches: scan(slices(batches), Matcher(block.value)), schema)

    return reduce(step, enumerate(blocks), docs)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document: ``(<id_col>, n_words, items, runs)``.

    ``items`` lists the ids, as text, of the benchmark items that share a run
    of ``window_words`` words with the document (items of fewer words must
    occur whole).  ``runs`` holds the hit words, merged, each with word numbers
    ``first_word`` to ``end_word`` and character offsets ``start`` to ``end`` in the original
    text, ends exclusive.  Null texts have no words; items without words match
    nothing; an item without an id is called by the empty text.  Repeated rows
    each keep their row, and other columns are ignored.
    """
    run = "struct<first_word:long,end_word:long,start:long,end:long>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast("array<string>").alias("items"),
                       F.array().cast(f"array<{run}>").alias("runs"))
    schema = with_columns(rows.select("id", "text"), f"n_words long, items array<string>, runs array<{run}>")

    def scan(batches: Iterator[pa.RecordBatch], matcher: Matcher) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, items, runs = [], [], []
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for text, known, before in zip(texts, batch.column(3).to_pylist(), batch.column(4).to_pylist(),
                                           strict=True):
                found = matcher.find(text)
                counts.append(found.n_words)
                items.append(sorted(found.items.union(known)))
                runs.append(merge_runs(before + found.runs))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(items, batch.column(3).type),
                 pa.array(runs, batch.column(4).type)], batch.schema.names)

    blocks = _pattern_blocks(benchmark, window_words, item_col, text_col)
    found = _pass_all(rows, blocks, scan, schema)
    return found.select(F.col("id").alias(id_col), "n_words", "items", "runs")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                         text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose text shares no run of words with any item."""
    at = docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch], matcher: Matcher) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([not matcher.find(t).items for t in texts], pa.bool_()))

    return _pass_all(docs, _pattern_blocks(benchmark, window_words, item_col, text_col), scan, docs.schema)
