"""Judges web addresses by rules for sites and by a vocabulary of unwanted terms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these terms is enough to reject an address.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "malware", "phishing", "porn", "porno", "sex", "spam", "viagra",
                "warez", "xxx")
#: Terms that are common in unwanted addresses, but also occur in others.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "buy", "cheap", "click", "coupon", "crack", "deal", "deals", "download", "free",
              "loan", "loans", "pharmacy", "pills", "poker", "prize", "replica", "slots", "torrent", "track", "tracker",
              "win", "winner")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def lowered(text: Column) -> Column:
    """``text`` with A to Z in lower case; other letters stay."""
    return F.translate(text, _UPPER, _LOWER)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    terms = ahocorasick.Automaton()
    for weight, words in ((1, soft), (2, strict)):  # a term in both lists is strict
        for word in words:
            if word:
                terms.add_word(word.lower(), (len(word), weight, word.lower()))
    terms.make_automaton()
    return terms


def find_terms(text: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, set[str]]:
    """How often strict terms occur in ``text``, and which soft ones do.

    A term counts only where no letter or digit touches it on either side.
    """
    terms = _automaton(strict, soft)
    hits, found = 0, set()
    for last, (length, weight, word) in terms.iter(text) if len(terms) else ():
        before, after = text[last - length:last - length + 1] if last >= length else "", text[last + 1:last + 2]
        if not before.isalnum() and not after.isalnum():
            if weight == 2:
                hits += 1
            else:
                found.add(word)
    return hits, found


def best_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule that fits, as (rule, verdict).

    ``rules`` has (path, verdict) pairs by host, the longest path first.
    """
    best, labels = (None, None), host
    while True:
        for start, verdict in rules.get(labels, ()):
            if path.startswith(start):
                if best[0] is None or len(labels + start) > len(best[0]):
                    best = labels + start, verdict
                break
        _, dot, labels = labels.partition(".")
        if not dot:
            return best


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Whether each address may be used, as ``verdict`` (allow or block), one row per row of ``pages``.

    ``rules`` are (verdict, site) pairs such as ``("block", "example.org/es/")``. A rule fits its host
    and all subdomains if the address's path starts with the rule's; the longest rule decides, of equally
    long ones that for the longer host, and of the same rule given twice the blocking one. Without a
    fitting rule, an address is blocked if it holds a strict term or ``soft_limit`` different soft ones.
    Rules and terms are lists small enough for every task to hold.

    Also returned: ``host`` (A to Z in lower case), ``path``, the deciding ``rule``, ``strict_hits`` and
    ``soft_terms`` (sorted). An address that is null or without ``://`` has an empty host and path,
    and its terms still count. Repeated rows and null ids are judged like all others; other
    columns are ignored.
    """
    strict, soft = tuple(strict), tuple(soft)
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, site in rules:
        host, slash, path = site.partition("/")
        by_host.setdefault(host.lower(), []).append((slash + path, verdict))
    for fitting in by_host.values():
        fitting.sort(key=lambda rule: (-len(rule[0]), rule[0], rule[1] != "block"))

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for urls, hosts, paths in batches:
            rows = []
            for url, host, path in zip(urls, hosts, paths):
                rule, verdict = best_rule(host, path, by_host)
                hits, found = find_terms(url, strict, soft)
                if verdict is None:
                    verdict = "block" if hits or len(found) >= soft_limit else "allow"
                rows.append((rule, verdict, hits, sorted(found)))
            yield pd.DataFrame(rows, columns=["rule", "verdict", "strict_hits", "soft_terms"])

    judged = F.pandas_udf(judge, "rule string, verdict string, strict_hits int, soft_terms array<string>")
    url = F.coalesce(F.col(url_column), F.lit(""))
    parts = pages.select(F.col(id_column), url.alias("_url"), lowered(F.regexp_extract(url, _ADDRESS, 1)).alias("host"),
                         F.regexp_extract(url, _ADDRESS, 2).alias("path"))
    return (parts.withColumn("_judged", judged(lowered(F.col("_url")), "host", "path"))
            .select(id_column, "host", "path", "_judged.*"))
