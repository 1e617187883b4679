"""Pack tokenised documents into as few fixed-size sequences as possible.

Documents become token ids, and only those longer than a sequence are cut.
Where a piece goes depends on its length alone, so the packing is planned on
the Spark driver from the count of each length, a table no larger than the
sequence size whatever the corpus:

1. Linear grouping: the large pieces, in order of length, form groups of equal
   cardinality, and each group's lengths are rounded up to its largest.
2. With so few sizes left, the best mix of configurations (which sizes share a
   sequence) is a small linear program, solved by column generation.
3. The actual pieces take the places of the rounded ones, which frees some room.
4. The small pieces, and the few large ones that rounding the mix down left
   over, go best-fit into that room, longest first, before a new sequence is begun.

The plan is a list of runs: consecutive pieces of one length in consecutive
sequences.  The pieces, numbered within their length across the cluster, look up their run.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialstar.llm.tables import slices, stored, with_columns

#: Pieces longer than one such part of a sequence are large; every choice is planned, the best one kept.
LARGE_PARTS = (6, 3, 2)
#: Groups that the large pieces form.
GROUPS = 24
#: Numbered shares that the pieces of one length are counted in.
SHARES = 1_024
#: Word forms that a Python worker remembers, and the longest that it does.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 48
_MARKS = ".,;:!?%#&$*|)\"-"


class TextEncoder(dict):
    """Token ids of texts, as little-endian 32-bit bytes, remembered word by word.

    Meant for tokenizers that drop white space and never join what it
    separates; texts are cut at blanks and line breaks, so equal words are tokenised once.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.stems: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        # Marks after a letter are tokens of their own, unless "<" begins a special token.
        if stem and stem[-1].lower().isalpha() and "<" not in word:
            ids = self._stem(stem) + (self._stem(word[len(stem):]) if len(stem) < len(word) else b"")
        else:
            ids = self._encode(word)
        return self._remember(self, word, ids)

    def _stem(self, word: str) -> bytes:
        word = word.lower() if word.isascii() else word
        return self.stems.get(word) or self._remember(self.stems, word, self._encode(word))

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self.tokenizer.model.tokenize(word.lower())]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    @staticmethod
    def _remember(known: dict[str, bytes], word: str, ids: bytes) -> bytes:
        if len(word) <= LONGEST_REMEMBERED:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder, kept from task to task."""
    return TextEncoder(Tokenizer.from_str(vocabulary))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, piece, start, length, ids_crc32)``: each document's ids, cut at ``capacity``.

    ``end_id`` closes every document; a null text is empty.  ``piece`` counts from 0,
    ``start`` is the number of the document's ids before it, and ``ids_crc32``
    the CRC-32 of its ids as little-endian 32-bit numbers.  ``with_ids`` adds
    the ``ids`` themselves.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in slices(batches):
            out, ids_out = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    out.append((row, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                    if with_ids:
                        ids_out.append(np.frombuffer(own, "<u4").astype("i4"))
            table = np.array(out, "i8").reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1], pa.int32()),
                       *(pa.array(table[:, i]) for i in (2, 3, 4))]
            if with_ids:
                columns.append(pa.array(ids_out, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["id", *names, *["ids"] * with_ids])

    schema = with_columns(rows.select("id"), "piece int, start long, length long, ids_crc32 long"
                          + ", ids array<int>" * with_ids)
    found = rows.mapInArrow(run, schema)
    return found.select(F.col("id").alias(id_col), *found.columns[1:])


class Run(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of one length, ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int
    each: int = 1


def best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which mix of ``sizes`` so that the fewest sequences hold ``counts`` of them.

    Solves the linear relaxation: starting from sequences of a single size, it
    adds the mix that saves most at the current prices until none saves anything.
    """
    mixes = np.diag(capacity // sizes).astype("f8")
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(mixes)
        amounts, prices = inverse @ counts, inverse.sum(0)
        mix, value = _best_mix(sizes, prices, capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ mix
        limit = np.where(change > 1e-9, np.maximum(amounts, 0) / np.maximum(change, 1e-9), np.inf)
        mixes[:, int(limit.argmin())] = mix
    return [(mixes[:, i].astype("i8"), amounts[i]) for i in range(len(sizes))]


def _best_mix(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The mix of sizes with the highest total price that fits into one sequence."""
    value, taken = np.zeros(capacity + 1), []
    for _ in range(capacity // sizes.min()):
        options = np.full((len(sizes), capacity + 1), -np.inf)
        for i, size in enumerate(sizes):
            options[i, size:] = value[:capacity + 1 - size] + prices[i]
        best = options.argmax(0)
        more = options[best, np.arange(capacity + 1)]
        taken.append(np.where(more > value, best, -1))
        value = np.maximum(value, more)
    mix, room = np.zeros(len(sizes)), capacity
    for choice in reversed(taken):
        if choice[room] >= 0:
            mix[choice[room]] += 1
            room -= sizes[choice[room]]
    return mix, float(prices @ mix)


class Plan:
    """Places pieces by the number of pieces of each length; ``runs`` says where they go."""

    def __init__(self, counts: dict[int, int], capacity: int, large_parts: int):
        self.capacity = capacity
        self.runs: list[Run] = []
        self.sequences = 0
        # Sequences with room left, as (first, count) by how much room there is.
        self.room: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        large = {x: n for x, n in counts.items() if capacity // large_parts < x < capacity}
        left = [(x, 0, n) for x, n in counts.items() if x not in large]
        if large:
            left += self._place_large(large)
        for length, first, count in sorted(left, reverse=True):
            self._best_fit(length, first, count)

    def _open(self, sequence: int, count: int, room: int) -> None:
        if count and room:
            if room not in self.room:
                self.room[room] = []
                insort(self.rooms, room)
            self.room[room].append((sequence, count))

    def _place_large(self, counts: dict[int, int]) -> Iterator[tuple[int, int, int]]:
        """Place most large pieces; gives the length, first number and count of what is left over."""
        lengths = sorted(counts, reverse=True)
        ends = np.cumsum([counts[x] for x in lengths])
        begins = ends - [counts[x] for x in lengths]
        cuts = np.unique(np.linspace(0, ends[-1], min(GROUPS, ends[-1]) + 1).astype("i8"))
        sizes = np.array(lengths)[np.searchsorted(ends, cuts[:-1], "right")]
        # Neighbouring groups that are rounded up to the same length become one.
        keep = np.flatnonzero(np.diff(sizes, prepend=0))
        sizes, at, stop = sizes[keep], cuts[keep], np.append(cuts[keep[1:]], cuts[-1])
        for mix, amount in best_configurations(sizes, (stop - at).astype("f8"), self.capacity):
            used = mix > 0
            amount = min(int(amount + 1e-6), int(((stop - at)[used] // mix[used]).min()))
            if amount > 0:
                slots = np.concatenate([at[g] + amount * np.arange(mix[g]) for g in np.flatnonzero(used)])
                self._fill(slots, amount, lengths, begins, ends)
                at = at + amount * mix
        for first, last in zip(at, stop, strict=True):
            while first < last:
                k = int(np.searchsorted(ends, first, "right"))
                count = int(min(last, ends[k]) - first)
                yield lengths[k], int(first - begins[k]), count
                first += count

    def _fill(self, slots: np.ndarray, amount: int, lengths: list[int], begins: np.ndarray,
              ends: np.ndarray) -> None:
        """``amount`` sequences; their places hold the large pieces from the numbers ``slots`` on."""
        done = 0
        while done < amount:
            which = np.searchsorted(ends, slots + done, "right")
            count = int(min(amount - done, (ends[which] - slots - done).min()))
            offset = 0
            for slot, k in zip(slots, which, strict=True):
                first = int(slot + done - begins[k])
                self.runs.append(Run(lengths[k], first, count, self.sequences, offset))
                offset += lengths[k]
            self._open(self.sequences, count, self.capacity - offset)
            self.sequences += count
            done += count

    def _best_fit(self, length: int, first: int, wanted: int) -> None:
        while wanted > 0:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                count = -(-wanted // (self.capacity // length))
                self._open(self.sequences, count, self.capacity)
                self.sequences += count
                continue
            room = self.rooms[at]
            sequence, count = self.room[room].pop()
            if not self.room[room]:
                del self.room[room], self.rooms[at]
            each = room // length
            full = min(count, wanted // each)
            if not full:
                full, each = 1, wanted
            self.runs.append(Run(length, first, full * each, sequence, self.capacity - room, each))
            self._open(sequence, full, room - each * length)
            self._open(sequence + full, count - full, room)
            first += full * each
            wanted -= full * each


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences for so many pieces of each length."""
    return min((Plan(counts, capacity, parts) for parts in LARGE_PARTS), key=lambda p: p.sequences)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces``, all columns, with ``sequence_id`` and ``offset`` in sequences of ``capacity`` tokens.

    Lengths must lie between 1 and ``capacity``.  The pieces of a sequence
    follow each other without gaps from offset 0; only its end may stay empty.
    Columns of these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    share = F.pmod("_row", F.lit(SHARES)).alias("_share")
    length = F.col(length_col).cast("long").alias("_length")
    counts = {r[0]: r[1] for r in rows.groupBy(length).agg(F.count(F.lit(1))).collect()}
    runs = np.array(sorted(best_plan(counts, capacity).runs), "i8").reshape(-1, len(Run._fields))
    plan = rows.sparkSession.sparkContext.broadcast(runs)

    earlier = Window.partitionBy("_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(length, share).agg(F.count(F.lit(1)).alias("_n")).select(
        "_length", "_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_share = Window.partitionBy("_length", "_share").orderBy("_row")
    numbered = (rows.select("*", length, share).withColumn("_place", F.row_number().over(in_share) - 1)
                .join(before, ["_length", "_share"])
                .select("_length", (F.col("_before") + F.col("_place")).alias("_number"), *pieces.columns))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, _, sequences, offsets, each = plan.value.T
        keys = (lengths << 40) + firsts
        for batch in batches:
            size, number = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            run = np.searchsorted(keys, (size << 40) + number, "right") - 1
            turn, place = np.divmod(number - firsts[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(sequences[run] + turn), pa.array(offsets[run] + place * size)],
                [*batch.schema.names[2:], "sequence_id", "offset"])

    return numbered.mapInArrow(look_up, with_columns(pieces, "sequence_id long, offset long"))
