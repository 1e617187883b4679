"""Allow or block pages by their URL alone, before anything is fetched or parsed.

Site rules come first: a rule names a host and a path prefix, and covers the
host's subdomains.  URLs that no rule covers are judged by a weighted
vocabulary.  One Aho-Corasick automaton finds all its terms in a single pass
over the URL; a term counts only where it stands alone, not inside a longer
word.  One strict term blocks a URL, and so do several different soft ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.llm.tables import slices, with_columns

#: Terms that block a URL on their own: adult sites, gambling, drugs by mail, pirated goods, spam.
STRICT_TERMS = (
    "adult", "bdsm", "camgirl", "camgirls", "casino", "casinos", "cialis", "escort", "escorts", "hentai",
    "jackpot", "keygen", "milf", "nsfw", "nude", "nudes", "phentermine", "poker", "porn", "porno",
    "pornstar", "roulette", "slots", "spam", "sportsbook", "torrent", "torrents", "tramadol", "viagra",
    "warez", "webcamsex", "xanax", "xxx",
)
#: Terms that are harmless alone and suspect together: offers, betting, adverts, dating, loans.
SOFT_TERMS = (
    "ad", "ads", "adserver", "affiliate", "bet", "bets", "betting", "bonus", "cams",
    "cheap", "click", "clicks", "coupon", "coupons", "crack", "cracked", "dating", "deals",
    "discount", "download", "earn", "free", "girls", "hot", "loan", "loans", "lottery", "meds",
    "money", "payday", "pharmacy", "pills", "popup", "prize", "promo", "replica", "rich", "sex",
    "sexy", "singles", "spin", "track", "tracker", "tracking", "win", "winner", "wins",
)
#: How many different soft terms block a URL.
SOFT_LIMIT = 2

_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    """What to do with a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str | None) -> tuple[str, str]:
    """The URL's host, lower-cased, and its path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if found else ("", "")
    return host.translate(_LOWER), path


class SiteRules:
    """Finds the longest rule for a URL by looking up the host and each of its parent domains."""

    def __init__(self, rules: Iterable[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)

    def find(self, host: str, path: str) -> Rule | None:
        fitting, domain = [], host
        while domain:
            fitting += [r for r in self.by_host.get(domain, ()) if path.startswith(r.path)]
            domain = domain.partition(".")[2]
        return max(fitting, key=lambda r: (len(r.name), len(r.host)), default=None)


class Vocabulary:
    """Strict and soft terms in one automaton."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], soft_limit: int):
        self.automaton = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (soft_limit, strict)):
            for term in terms:
                self.automaton.add_word(term, (term, weight))
        self.limit = soft_limit
        if len(self.automaton):
            self.automaton.make_automaton()

    def blocks(self, url: str | None) -> bool:
        if not url or not len(self.automaton):
            return False
        text = url.lower()
        hits = set()
        for end, (term, weight) in self.automaton.iter(text):
            before, after = text[end - len(term):end - len(term) + 1], text[end + 1:end + 2]
            if end - len(term) < 0:
                before = ""
            if not before.isalnum() and not after.isalnum():
                hits.add((term, weight))
        return sum(weight for _, weight in hits) >= self.limit


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)`` for every row, repeated rows included.

    ``verdict`` is ``allow`` or ``block``; ``rule`` names the site rule that
    decided, and is null where the vocabulary did.  Null and empty URLs have an
    empty host and path and are allowed.  Other columns are ignored.
    """
    rules, strict, soft = tuple(rules), tuple(strict), tuple(soft)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites, vocabulary = SiteRules(rules), Vocabulary(strict, soft, soft_limit)
        for batch in slices(batches, 8_192):
            out = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule = sites.find(host, path)
                blocked = rule is None and vocabulary.blocks(url)
                verdict = rule.verdict if rule else "block" if blocked else "allow"
                out.append((host, path, rule.name if rule else None, verdict))
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                [batch.schema.names[0], "host", "path", "rule", "verdict"])

    rows = pages.select(id_col, F.col(url_col).cast("string").alias("url"))
    return rows.mapInArrow(judge, with_columns(
        rows.select(id_col), "host string, path string, rule string, verdict string"))
