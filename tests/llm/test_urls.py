"""Judging web addresses, on made-up ones."""

from __future__ import annotations

import re

import pytest

from txnlake.llm.url_filter import find_terms, judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
         ("block", "evil.net"), ("allow", "evil.net"), ("allow", "a.b/c"), ("block", "b/c/d")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("HTTPS://Www.Example.ORG/es/9?x=/y#z", "www.example.org", "/es/9", "example.org/es/", "block"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://casino.org/a://b", "casino.org", "/a://b", "org/", "allow"),
    ("x://casino.com?/fr/", "casino.com", "", None, "block"),
    ("http://a.com/fr/\nb#", "a.com", "/fr/\nb", "com/fr/", "allow"),
    ("http://www.evil.net", "www.evil.net", "", "evil.net", "block"),
    ("http://a.b/c/d", "a.b", "/c/d", "a.b/c", "allow"),
    ("http://ÄPP.net/Casino", "Äpp.net", "/Casino", None, "block"),
    ("http://casinos.net/sussex", "casinos.net", "/sussex", None, "allow"),
    ("http://free-stuff.net/free", "free-stuff.net", "/free", None, "allow"),
    ("http://free-stuff.net/pills", "free-stuff.net", "/pills", None, "block"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://long.net/" + "a-" * 100_000 + "xxx", "long.net", "/" + "a-" * 100_000 + "xxx", None, "block"),
])
def test_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(None, url, "x", "y"), (None, url, "x", "y")], "page_id long, url string, host string, rule string")
    got = judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict").collect()
    assert [tuple(row) for row in got] == [(None, host, path, rule, verdict)] * 2
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_terms():
    strict, soft = ("xxx", "bad-word"), ("free", "free-bets", "bets", "xxx", "")
    for text in ("free-bets", "freebets", "xxx.free/xxx", "a.xxxx/bad-word", "é" + "free", "free", "bad-words free_bets"):
        whole = lambda term: re.findall(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", text)
        want = sum(len(whole(term)) for term in strict), {term for term in soft if term and term not in strict and whole(term)}
        assert find_terms(text, strict, soft) == want
    assert find_terms("xxx", (), ()) == (0, set())
