"""Language spans of mixed-language text.

Every word gets a score for each language: the sum of log-probabilities of its
letter trigrams, learned from texts of known language.  The script of the word
narrows the candidates first, so a Cyrillic word is never compared with
languages written in Latin letters.  The labelling of a text is the path with
the highest total score, where each change of language costs
``SWITCH_PENALTY``; a Viterbi search finds it.  Most texts keep one language
throughout, which a bound on what any stretch could gain proves without a search.

The trigram tables are learned from about ``TRAINING_DOCS`` texts for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.llm.tables import slices, with_columns

#: Texts for each language that teach the model, chosen by a hash of their content.
TRAINING_DOCS = 2_000
#: Slots of the hashed trigram tables, and the count that every slot starts with.
SLOTS, SMOOTHING = 1 << 16, 0.5
#: What a change of language costs, in units of log-probability.
SWITCH_PENALTY = 12.0
#: Share of a language's letters that a script needs to count as one of its scripts.
SCRIPT_SHARE = 0.02
#: What a word loses for a language that is not written in its script.
WRONG_SCRIPT = -50.0
UNKNOWN = "und"

#: First and last code point of the letters of each script; letters elsewhere form one more group.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


def _letter_scripts() -> np.ndarray:
    """For every code point: 0 unless it is a letter, else the number of its script."""
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    groups = np.full(0x110000, len(SCRIPTS) + 1, "u1")
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            groups[first:last + 1] = number
    return groups * letters


class Words:
    """The words of many texts, with their letters' trigrams, as flat arrays."""

    scripts: np.ndarray | None = None

    def __init__(self, texts: list[str | None]):
        if Words.scripts is None:
            Words.scripts = _letter_scripts()
        # A line break after each text keeps its last word apart from the next text's first.
        lowered = [low if len(low := (t or "").lower()) == len(t or "") else t for t in texts]
        points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), "<u4")
        script = Words.scripts[points]
        self.text_start = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
        padded = np.concatenate([[0], np.where(script > 0, points, 0), [0]]).astype("u4")
        at = np.flatnonzero(script)
        mixed = padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA77) \
            ^ padded[at + 2] * np.uint32(0xC2B2AE3D)
        self.slot = (mixed ^ mixed >> np.uint32(15)) % np.uint32(SLOTS)
        self.letter_script = script[at]
        edges = np.flatnonzero(np.diff(script > 0, prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.first_letter = np.searchsorted(at, self.start)
        self.script = script[self.start]
        self.first_word = np.searchsorted(self.start, self.text_start)


class LanguageModel:
    """Trigram tables and scripts of each language, from their counts."""

    def __init__(self, languages: list[str], slots: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = slots + SMOOTHING
        logs = np.log(smooth / smooth.sum(1, keepdims=True)) if len(languages) else smooth
        self.table = np.ascontiguousarray((logs - logs.mean(0)).T if len(languages) else logs.T, "f4")
        used = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))
        self.by_script = np.where(used | ~used.any(0), 0, WRONG_SCRIPT).T.astype("f4")

    def word_scores(self, words: Words) -> np.ndarray:
        """A row for each word, a column for each language."""
        if not len(words.start):
            return np.zeros((0, len(self.languages)), "f4")
        return np.add.reduceat(self.table[words.slot], words.first_letter) + self.by_script[words.script]

    def label(self, texts: list[str | None]) -> tuple[Words, np.ndarray]:
        """The words of the texts and the number of each word's language."""
        words = Words(texts)
        return words, best_paths(self.word_scores(words), words.first_word, SWITCH_PENALTY)


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """For each word the language on its text's best path.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1] - 1``.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return np.zeros(0, "i8")
    some = np.flatnonzero(counts)
    totals = np.zeros((len(counts), scores.shape[1]))
    totals[some] = np.add.reduceat(scores.astype("f8"), first[some])
    best = totals.argmax(1)
    path = best[text]
    # A text may change language only where some stretch gains over half the penalty that way.
    gain = np.cumsum(scores - scores[np.arange(len(text)), path][:, None], axis=0, dtype="f8")
    before = gain[first[some]] - (scores[first[some]] - scores[first[some], best[some]][:, None])
    gain -= np.repeat(before, counts[some], axis=0)
    drop = text[:, None] * (np.abs(gain).max() * 2 + 1)
    lowest = np.minimum.accumulate(np.minimum(np.vstack([gain[:1] * 0, gain[:-1]]), 0) * (
        text == np.concatenate([[-1], text[:-1]]))[:, None] - drop, axis=0) + drop
    open_texts = np.unique(text[((gain - lowest) > penalty / 2).any(1)])
    if len(open_texts):
        open_texts = open_texts[np.argsort(-counts[open_texts], kind="stable")]
        _search(scores, first[open_texts], counts[open_texts], penalty, path)
    return path


def _search(scores: np.ndarray, first: np.ndarray, counts: np.ndarray, penalty: float,
            path: np.ndarray) -> None:
    """Viterbi over all texts at once, word by word; ``counts`` must not increase."""
    most = counts[0]
    active = np.searchsorted(-counts, -np.arange(1, most + 1), "right")
    value = scores[first].astype("f8")
    came_from: list[np.ndarray] = []
    own = np.arange(scores.shape[1])
    for step in range(1, most):
        now = value[:active[step]]
        top = now.argmax(1)
        switched = now[np.arange(len(now)), top][:, None] - penalty
        came_from.append(np.where(now >= switched, own, top[:, None]).astype("i2"))
        value[:active[step]] = np.maximum(now, switched) + scores[first[:active[step]] + step]
    at = value.argmax(1)
    for step in range(most - 1, -1, -1):
        n = active[step]
        path[first[:n] + step] = at[:n]
        if step:
            at[:n] = came_from[step - 1][np.arange(n), at[:n]]


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
          docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """A model of the languages named in ``docs``; rows without language or text teach nothing.

    Languages with more than ``docs_per_language`` rows teach with about that
    many, chosen by a hash of all columns of the row that are read.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    rows = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(rows)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, docs_per_language / rows[lang]))) \
        if languages else F.create_map(F.lit(""), F.lit(0.0))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    width = SLOTS + len(SCRIPTS) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), width), "i8")
        for batch in slices(batches):
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(names):
                words = Words(batch.column(1).filter(pa.array(names == lang)).to_pylist())
                row = totals[languages.index(lang)]
                row[:SLOTS] += np.bincount(words.slot, minlength=SLOTS)
                row[SLOTS:] += np.bincount(words.letter_script, minlength=width - SLOTS)
        lang, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(slot), pa.array(totals[lang, slot])],
                                         ["lang", "slot", "n"])

    counts = np.zeros((len(languages), width))
    found = chosen.mapInArrow(count, "lang long, slot long, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toPandas()
    counts[found["lang"].to_numpy("i8"), found["slot"].to_numpy("i8")] = found["n"]
    return LanguageModel(languages, counts[:, :SLOTS], counts[:, SLOTS:])


def language_spans(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(<id_col>, lang, score, spans)`` for every row of ``docs``, repeated rows included.

    ``spans`` lists the stretches of one language: ``lang`` and the character
    offsets ``start`` and ``end`` (exclusive) from its first to its last letter.  ``lang``
    is the language with the most letters, the first by name among equals, and
    ``score`` its share of all letters.  Texts that are null or have no letter have no
    spans, the language ``und`` and score 0, and so has any text if the model
    knows no language.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, shares, spans = [], [], []
            words, path = model.label(batch.column(1).to_pylist() if model.languages else [None] * len(batch))
            letters = words.end - words.start
            for text in range(len(batch)):
                own = slice(words.first_word[text], words.first_word[text + 1])
                if own.start == own.stop:
                    langs.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                by_language = np.bincount(path[own], letters[own])
                langs.append(model.languages[by_language.argmax()])
                shares.append(float(by_language.max() / by_language.sum()))
                change = np.flatnonzero(np.diff(path[own])) + own.start + 1
                firsts, lasts = [own.start, *change], [*(change - 1), own.stop - 1]
                spans.append([{"lang": model.languages[path[a]], "start": words.start[a] - words.text_start[text],
                               "end": words.end[b] - words.text_start[text]}
                              for a, b in zip(firsts, lasts, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, span)],
                ["id", "lang", "score", "spans"])

    schema = with_columns(rows.select("id"), "lang string, score double, "
                          "spans array<struct<lang:string,start:long,end:long>>")
    return rows.mapInArrow(run, schema).select(F.col("id").alias(id_col), "lang", "score", "spans")
