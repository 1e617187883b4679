"""Remove passages that earlier documents already hold, by hashing units of text.

Every line of ``LEAST_WORDS`` words or more is a unit.  Passages are also pasted into the
middle of a line or over several short ones, so there are further units: lines are cut
after words that a hash of their surroundings in the line picks, and a unit begins at every cut
and runs on, over as many cuts as it takes, until it has ``LEAST_WORDS`` words.  The
same line is therefore cut at the same places wherever it stands.

Units are normalised, and their digests are grouped over the
whole corpus.  The document with the smallest id keeps a unit; everywhere else it is
removed, and what is left keeps its offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trialstar.llm.tables import slices, stored, with_columns

#: Words that a repeated unit has at least; shorter repetitions are ordinary language.
LEAST_WORDS = 20
#: A line is cut after each word whose hash is the least among so many words on either side.
NEIGHBOURS = 4
#: Longer parts are cut evenly; a word repeated over and over makes such.
LONG_PART = 40
#: Of a unit's digest; two different units among 10**12 share one with a chance of some millionths.
DIGEST_BYTES = 12
_WORD = re.compile(r"\S+\s*")


def line_ends(words: list[str]) -> list[int]:
    """0 and the number of words up to each line's end; ``words`` come with the white space that follows them."""
    return sorted({0, len(words), *(i for i, w in enumerate(words, 1) if "\n" in w)})


def cuts(words: list[str], lines: list[int]) -> list[int]:
    """Numbers of the words that a part begins with, and the count of words at the end."""
    found = set(lines)
    if len(words) > 2 * NEIGHBOURS:
        hashes = np.array([crc32(w.rstrip().lower().encode()) for w in words])
        around = np.lib.stride_tricks.sliding_window_view(hashes, 2 * NEIGHBOURS + 1)
        at = np.flatnonzero(around.argmin(1) == NEIGHBOURS)
        # Words of other lines have no say in where a line is cut.
        line = np.searchsorted(lines, np.arange(len(words)), "right")
        found.update((at[line[at] == line[at + 2 * NEIGHBOURS]] + NEIGHBOURS + 1).tolist())
    even = [i for a, b in pairwise(sorted(found)) if b - a > LONG_PART for i in range(a, b, LEAST_WORDS)]
    return sorted(found.union(even))


def units(text: str | None, least_words: int) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and end of every line and of the unit that begins at each cut, if they have enough words.

    One more unit ends with the text, so that the last words belong to some unit too.
    """
    words = _WORD.findall(text or "")
    if len(words) < least_words:
        return
    lines = line_ends(words)
    at = np.array(cuts(words, lines))
    stop = np.searchsorted(at, at + least_words)
    spans = [(int(at[i]), int(at[j])) for i, j in enumerate(stop) if j < len(at)]
    if spans[-1][1] < len(words):
        spans.append((spans[-1][0], len(words)))
    spans = sorted({*spans, *((a, b) for a, b in pairwise(lines) if b - a >= least_words)})
    plain = [w.rstrip().lower() for w in words]
    ends = np.cumsum([len(text) - sum(map(len, words)), *map(len, words)]).tolist()
    for first, last in spans:
        yield xxh3_128_digest(" ".join(plain[first:last]))[:DIGEST_BYTES], ends[first] if first else 0, ends[last]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same offsets as spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                              text_col: str = "text", removed_col: str = "removed") -> DataFrame:
    """``docs``, all columns and rows, without the passages that documents of smaller id hold too.

    ``removed_col`` is added: the ``start`` and ``end`` offsets, in characters of the original
    text, of what was taken out.  Passages repeated within one document stay once.  A
    document whose whole text is repeated is left with an empty text.  Rows that share
    an id count as one document, null ids come last and count as one too.  Null
    texts stay null, and texts of fewer than ``least_words`` words stay as they are.
    A column of ``docs`` that is called ``removed_col`` is replaced.
    """
    docs = docs.drop(removed_col)
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"),
                       F.hash(text_col).alias("text_hash"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for row, text in enumerate(batch.column(0).to_pylist()):
                first_end: dict[bytes, int] = {}
                for digest, start, end in units(text, least_words):
                    # Of a text that repeats itself, units that overlap the first of their kind stay.
                    if start >= first_end.get(digest, start):
                        out.append((row, digest, start, end, digest in first_end))
                        first_end.setdefault(digest, end)
            row, digest, start, end, again = zip(*out, strict=True) if out else [()] * 5
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(at), batch.column(2).take(at), pa.array(digest, pa.binary()),
                 pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(again, pa.bool_())],
                ["id", "text_hash", "digest", "start", "end", "again"])

    schema = with_columns(rows.select("id", "text_hash"), "digest binary, start int, end int, again boolean")
    found = stored(rows.mapInArrow(cut, schema), "units")
    first = found.where("not again").groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    later = F.col("id").isNull() | (F.col("id") > F.col("first"))
    span = F.struct("start", "end").alias("span")
    elsewhere = found.where("not again").join(first, "digest").where(later).select("id", "text_hash", span)
    spans = (elsewhere.unionByName(found.where("again").select("id", "text_hash", span))
             .groupBy("id", "text_hash").agg(F.collect_set("span").alias("_spans"))
             .withColumnsRenamed({"id": "_id", "text_hash": "_text_hash"}))
    same = docs[id_col].eqNullSafe(spans["_id"]) & (F.hash(docs[text_col]) == spans["_text_hash"])
    joined = docs.join(spans, same, "left").select(*(docs[c] for c in docs.columns), spans["_spans"])
    return _take_out(joined, docs, text_col, removed_col)


def _take_out(joined: DataFrame, docs: DataFrame, text_col: str, removed_col: str) -> DataFrame:
    at = docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = batch.column(at).to_pylist(), []
            for row, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                gone = merged([(s["start"], s["end"]) for s in spans or ()])
                removed.append([{"start": a, "end": b} for a, b in gone])
                for start, end in reversed(gone):
                    texts[row] = texts[row][:start] + texts[row][end:]
            columns = [*batch.columns[:-1], pa.array(removed, kind)]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], removed_col])

    return joined.mapInArrow(run, with_columns(docs, f"`{removed_col}` array<struct<start:int,end:int>>"))
