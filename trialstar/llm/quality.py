"""Document quality from a generalised additive model with pairwise interactions.

Each text is reduced to a few measures of its form (see ``MEASURES``).  The
model adds up one learned score per measure and one per chosen pair of
measures.  Training boosts shallow trees in cycles, one measure at a time, on
binned values; the trees only ever add to lookup tables, so scoring a document
means finding its bins and adding the table entries, for whole batches at once.

The model is fitted on the Spark driver from the measures of at most
``TRAINING_ROWS`` labelled documents.  Every text is then measured and scored in
one pass over the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.llm.tables import hash_sample, slices, with_columns

#: Most labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 40_000
MEASURES = (
    "log_bytes", "words_per_line", "bytes_per_word", "upper_share", "digit_share", "symbol_share",
    "stop_share", "other_share", "distinct_words", "top_word_share", "repeated_next", "short_words",
    "distinct_lines",
)
#: Bins for a single measure and for each side of a pair; pairs that the model may use.
BINS, PAIR_BINS, PAIRS = 32, 12, 6
ROUNDS, PAIR_ROUNDS, RATE, RIDGE = 120, 60, 0.15, 5.0


def _kinds() -> np.ndarray:
    """For each byte: 0 other, 1 upper case, 2 digit, 3 symbol, 4 sentence mark, 5 white space."""
    kinds = np.zeros(256, "i8")
    kinds[65:91], kinds[48:58] = 1, 2
    kinds[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3
    kinds[[ord(c) for c in ".,;:?'-\""]] = 4
    kinds[[9, 10, 11, 12, 13, 32]] = 5
    return kinds


_KINDS = _kinds()


def measure(text: bytes | None) -> tuple[float, ...]:
    """The ``MEASURES`` of one UTF-8 text; a null text counts as empty."""
    text = text or b""
    words = text.lower().split()
    lines = text.split(b"\n")
    size, count = max(1, len(text)), max(1, len(words))
    by_byte = np.bincount(np.frombuffer(text, "u1"), minlength=256)
    by_kind = np.bincount(_KINDS, by_byte, 6) / size
    seen = Counter(words)
    return (
        float(np.log1p(len(text))), len(words) / len(lines), len(text) / count,
        by_kind[1], by_kind[2], by_kind[3], by_kind[4], by_byte[128:].sum() / size,
        len(seen) / count, max(seen.values(), default=0) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count, sum(len(w) < 4 for w in words) / count,
        len(set(lines)) / len(lines),
    )


def _steps(gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """A shallow tree over ordered bins: its value in each bin, and how much it gains."""
    total = gradient.sum() ** 2 / (weight.sum() + RIDGE)
    if depth and len(gradient) > 1:
        left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        right, right_weight = gradient.sum() - left, weight.sum() - left_weight
        gain = left**2 / (left_weight + RIDGE) + right**2 / (right_weight + RIDGE) - total
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-9:
            (a, x), (b, y) = (_steps(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None)))
            return np.concatenate([a, b]), gain[cut - 1] + x + y
    return np.full(len(gradient), gradient.sum() / (weight.sum() + RIDGE)), 0.0


def _pair_steps(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two measures: one cut of the first, then one of the second on either side."""
    best = (np.zeros_like(gradient), 0.0)
    for cut in range(1, len(gradient)):
        sides = [_steps(gradient[s].sum(0), weight[s].sum(0), 1) for s in (slice(cut), slice(cut, None))]
        gain = sides[0][1] + sides[1][1]
        if gain > best[1]:
            best = np.repeat([sides[0][0], sides[1][0]], [cut, len(gradient) - cut], axis=0), gain
    return best


class AdditiveModel:
    """Lookup tables over binned measures; ``fit`` learns them, ``scores`` adds them up."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        n, width = values.shape
        share = (labels.sum() + 1) / (n + 2)
        self.base = float(np.log(share / (1 - share)))
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.empty(0)
                     for c in values.T]
        self.pair_cuts = [c[:: max(1, len(c) // (PAIR_BINS - 1) + 1)] for c in self.cuts]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if 0 < labels.sum() < n:
            self._fit(values, labels, width)

    def _fit(self, values: np.ndarray, labels: np.ndarray, width: int) -> None:
        total = np.full(len(labels), self.base)

        def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return np.bincount(bins, labels - chance, size), np.bincount(bins, chance * (1 - chance), size)

        bins = [np.searchsorted(c, v, "right") for c, v in zip(self.cuts, values.T, strict=True)]
        for _ in range(ROUNDS):
            for table, at in zip(self.tables, bins, strict=True):
                step = RATE * _steps(*sums(at, len(table)), 2)[0]
                table += step
                total += step[at]

        coarse = [np.searchsorted(c, v, "right") for c, v in zip(self.pair_cuts, values.T, strict=True)]
        shapes = {(i, j): (len(self.pair_cuts[i]) + 1, len(self.pair_cuts[j]) + 1)
                  for i, j in combinations(range(width), 2)}

        def tree(pair: tuple[int, int]) -> tuple[np.ndarray, float, np.ndarray]:
            shape = shapes[pair]
            at = coarse[pair[0]] * shape[1] + coarse[pair[1]]
            step, gain = _pair_steps(*(s.reshape(shape) for s in sums(at, shape[0] * shape[1])))
            return step, gain, at

        chosen = sorted(shapes, key=lambda p: -tree(p)[1])[:PAIRS]
        self.pairs = {p: np.zeros(shapes[p]) for p in chosen}
        for _ in range(PAIR_ROUNDS):
            for pair, table in self.pairs.items():
                step, _, at = tree(pair)
                table += RATE * step
                total += RATE * step.ravel()[at]

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The chance, 0 to 1, that each row's label is 1."""
        total = np.full(len(values), self.base)
        for cuts, table, column in zip(self.cuts, self.tables, values.T, strict=True):
            total += table[np.searchsorted(cuts, column, "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_cuts[i], values[:, i], "right"),
                           np.searchsorted(self.pair_cuts[j], values[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``label_col`` (0 or 1), fitted on at most ``most_rows`` labelled documents.

    Labels are taken in the order of a hash; null labels are left
    out.  Without labels of both kinds every document gets the same score.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    known = hash_sample(known, [id_col, "label"], most_rows, known.count())
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(known), id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [measure(t) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), batch.column(1)],
                                             ["values", "label"])

    measured = rows.select("text", F.col("label").cast("double").alias("label")).mapInArrow(
        run, "values array<double>, label double")
    sample = measured.orderBy(F.xxhash64("values"), "values", "label").limit(most_rows).toPandas()
    values = np.array(sample["values"].tolist(), "f8").reshape(-1, len(MEASURES))
    return AdditiveModel(values, sample["label"].to_numpy("f8"))


def _batch_scores(batch: pa.RecordBatch, at: int, model: AdditiveModel) -> np.ndarray:
    texts = batch.column(at).cast(pa.binary()).to_pylist()
    return model.scores(np.array([measure(t) for t in texts], "f8").reshape(-1, len(MEASURES)))


def scores(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``(<id_col>, score)`` for every row of ``docs``, repeated rows included.

    Null and empty texts are scored like any other; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_batch_scores(batch, 1, model))], ["id", "score"])

    found = rows.mapInArrow(run, with_columns(rows.select("id"), "score double"))
    return found.select(F.col("id").alias(id_col), "score")


def without_low_quality(docs: DataFrame, model: AdditiveModel, least_score: float = 0.3,
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least_score``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_batch_scores(batch, at, model) >= least_score))

    return docs.mapInArrow(run, docs.schema)
