"""URL verdicts on addresses made up for the test."""

from __future__ import annotations

from trialstar.llm.url_filter import Rule, host_and_path, judge_urls

RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"),
         Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def test_host_and_path():
    assert host_and_path("HTTP://A.Example.ORG:80/Ab/c?x#y") == ("a.example.org:80", "/Ab/c")
    assert host_and_path("http://a.org?x=/y") == ("a.org", "")
    assert host_and_path("x://y://z/") == ("y:", "//z/")
    for url in (None, "", "a.org/x", "mailto:a"):
        assert host_and_path(url) == ("", "")


def test_rules_come_before_the_vocabulary(spark):
    want = {
        "https://example.org/es/1": ("example.org/es/", "block"),
        "https://www.Example.org/en/12": ("example.org/en/1", "block"),
        "https://www.example.org/en/2": ("org/", "allow"),
        "https://notexample.org/es/1": ("org/", "allow"),
        "https://casino.example.com/fr/": ("com/fr/", "allow"),
        "https://a.com/de/": ("com/de/", "block"),
        "https://casino-win.example.com/en/": (None, "block"),
        "https://free-bets.example.com/en/": (None, "block"),
        "https://free-free.example.com/free": (None, "allow"),
        "https://occasino.example.com/winter/freedom": (None, "allow"),
        "bets for FREE": (None, "block"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(i, url, b"x") for i, url in enumerate(want)] + [(None, "", None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host binary")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(rows)
    assert {r.page_id: (r.rule, r.verdict) for r in got if r.page_id is not None} == \
        dict(enumerate(want.values()))


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
