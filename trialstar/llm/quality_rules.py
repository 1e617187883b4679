"""Keep or drop documents by a table of thresholds, in one projection of built-in functions.

Every rule bounds one measure of a text: its length in words, the length of its
words, or the share of symbols, stop words, repeated lines and repeated
passages.  The table is compiled into plain column expressions, so a scan, one
projection and nothing else judges a corpus of any size: no shuffle, no Python
worker and no row that depends on another one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW_WORDS = 8
#: Characters that running text hardly ever holds.
SYMBOLS = "#*$%&|<>"
#: What shouting and broken markup add to these.
MARKS = SYMBOLS + "!?{}[]\\^~=_@"

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui",
    "der", "die", "das", "und", "den", "von", "ist", "mit", "nicht", "ein",
    "el", "los", "las", "del", "y", "en", "de", "se", "por", "con",
)


class Rule(NamedTuple):
    """A text fails when ``measure`` lies below ``least`` or above ``most``; None is no bound."""

    measure: str
    least: float | None
    most: float | None


#: What every text must fulfil, whatever the other rules say.
BASE_RULES = (
    Rule("n_words", 20, None),
    Rule("repeated_word_share", None, 0.30),
)
#: The further rules for running text.
TEXT_RULES = (
    Rule("mean_word_length", 2, 12),
    Rule("symbols_per_word", None, 0.10),
    Rule("marks_per_word", None, 0.30),
    Rule("stop_word_share", 0.05, 0.80),
    Rule("repeated_line_share", None, 0.30),
)

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are one of ``characters``."""
    escaped = "".join(f"\\{c}" for c in characters)
    return F.regexp_count(text, F.lit(f"[{escaped}]")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside a run of ``window`` words that the text holds twice or more, the first one included.

    The runs are compared by 64-bit hashes.  Only a text that repeats one pays for
    the sort that finds its places.
    """
    def places(runs: Column) -> Column:
        """Starts of the runs that have an equal one, in order."""
        ranked = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return _let(ranked, lambda x: F.sort_array(F.transform(
            F.filter(x, lambda own, i: F.coalesce(own["run"] == F.get(x, i - 1)["run"], F.lit(False))
                     | F.coalesce(own["run"] == F.get(x, i + 1)["run"], F.lit(False))),
            lambda own: own["at"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(window)),
                                                          F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def runs(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(
        runs(hashes), lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long"))
        .otherwise(_let(places(x), covered))))


def measures(text: Column) -> Column:
    """All measures of a text as one struct; a null text is measured as the empty one."""
    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))).isin(*STOP_WORDS)))
            .alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"))

    def of_text(t: Column) -> Column:
        return F.struct(
            _let(F.array_remove(F.split(t, _SPACE), ""), of_words).alias("words"),
            count_of(t, SYMBOLS).alias("n_symbols"),
            count_of(t, MARKS).alias("n_marks"),
            F.size(F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))).alias("n_lines"),
            repeated_lines(t).alias("n_dup_lines"))

    return _let(F.coalesce(text, F.lit("")), of_text)


def _ratios(found: Column) -> dict[str, Column]:
    """The measures that rules may name, by name."""
    words = F.greatest(found["words"]["n_words"], F.lit(1))
    return {
        "n_words": found["words"]["n_words"],
        "mean_word_length": found["words"]["word_chars"] / words,
        "symbols_per_word": found["n_symbols"] / words,
        "marks_per_word": found["n_marks"] / words,
        "stop_word_share": found["words"]["n_stop_words"] / words,
        "repeated_word_share": found["words"]["n_repeat_words"] / words,
        "repeated_line_share": found["n_dup_lines"] / F.greatest(found["n_lines"], F.lit(1)),
    }


def compiled(rules: Sequence[Rule], ratios: dict[str, Column]) -> Column:
    """The names of the failed rules, as one array expression."""
    failed = []
    for rule in rules:
        value, bad = ratios[rule.measure], F.lit(False)
        if rule.least is not None:
            bad = bad | (value < F.lit(rule.least))
        if rule.most is not None:
            bad = bad | (value > F.lit(rule.most))
        failed.append(F.when(bad, F.lit(rule.measure)))
    return F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")


def judge(docs: DataFrame, base_rules: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = TEXT_RULES,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts, failed rules and whether it is kept.

    Columns: ``<id_col>``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``failed``,
    the measures outside their bounds.  A document is kept when it passes both
    tables.  Null and empty texts have no words and fail the base rules; repeated
    rows are judged alike, each in its own row; other columns are ignored; an empty
    table gives an empty result.
    """
    found = docs.select(F.col(id_col), measures(F.col(text_col).cast("string")).alias("found"))
    ratios = _ratios(F.col("found"))
    base, more = compiled(base_rules, ratios), compiled(rules, ratios)
    return found.select(
        F.col(id_col), "found.words.n_words", "found.words.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.words.n_repeat_words", (F.size(base) > 0).alias("base_failed"),
        ((F.size(base) == 0) & (F.size(more) == 0)).alias("kept"), F.concat(base, more).alias("failed"))
