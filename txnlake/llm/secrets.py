"""Finds passwords, keys and other random strings in text.

Three patterns find assigned passwords and tokens, cloud access keys and long hexadecimal
strings. Beyond them, random strings give themselves away to a tokenizer: its vocabulary
holds the pieces of ordinary words and names, so ordinary text takes several characters a
token and random characters take less than two. This holds for whole strings and for the parts
between their separators, so that a key stands out after the words of a path.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
#: Names in programs: letters joined by underscores.
_IDENTIFIER = re.compile(r"_*[A-Za-z]{1,15}(_+[A-Za-z]{1,15})+_*")
#: Rare long words take down to 1.6 characters a token, and have more vowels than most random letters.
_WORD_RATIO, _WORD_VOWELS = 1.6, 0.3
_VOWEL = re.compile(r"[aeiouy]", re.IGNORECASE)
#: Published digests (MD5 and the SHA family) and UUIDs, which name things and open nothing.
_KNOWN = re.compile(
    r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_PART = re.compile(rf"(?<![A-Za-z0-9])(?:{_KNOWN.pattern})(?![A-Za-z0-9])|[A-Za-z0-9+]+")
#: How the rank files' vocabularies split text before encoding it.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _dense(string: str, vocabulary_path: str, max_ratio: float) -> bool:
    return len(string) <= max_ratio * len(_encoding(vocabulary_path).encode_ordinary(string))


def _is_random(string: str, vocabulary_path: str, max_ratio: float) -> bool:
    if len(string) < 16 or not _LETTER.search(string) or _KNOWN.fullmatch(string) or _IDENTIFIER.fullmatch(string):
        return False
    if not _DIGIT.search(string) and len(_VOWEL.findall(string)) >= _WORD_VOWELS * len(string):
        max_ratio = min(max_ratio, _WORD_RATIO)
    return _dense(string, vocabulary_path, max_ratio)


def _random_parts(string: str, vocabulary_path: str, max_ratio: float) -> Iterator[tuple[int, int]]:
    """Stretches of neighbouring parts that each have few characters a token, and are random together."""
    stretches, open_ = [], False
    for m in _PART.finditer(string):
        dense = not _KNOWN.fullmatch(m.group()) and _dense(m.group(), vocabulary_path, max_ratio)
        if dense and open_:
            stretches[-1].append(m.span())
        elif dense:
            stretches.append([m.span()])
        open_ = dense
    for parts in stretches:
        start, end = parts[0][0], parts[-1][1]
        # Dates and numbered folders are made of short parts only.
        if max(b - a for a, b in parts) >= 8 and _is_random(string[start:end], vocabulary_path, max_ratio):
            yield start, end


def _outside(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a stretch touches none of ``spans``, which are in order of their starts."""
    starts, ends = [], []
    for start, end in spans:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def outside(a: int, b: int) -> bool:
        after = bisect_right(ends, a)
        return after == len(ends) or starts[after] >= b
    return outside


def find_secrets(text: str, vocabulary_path: str, max_ratio: float = 2.0) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of each secret, by start and then by kind.

    ``random`` spans have at most ``max_ratio`` characters a token, hold letters,
    are no known digest, UUID, identifier or rare word, and do not overlap what the patterns found.
    """
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    free = _outside(sorted(span[1:] for span in found))
    for m in _STRING.finditer(text):
        string, at = m.group(), m.start()
        if free(*m.span()) and _is_random(string, vocabulary_path, max_ratio):
            found.append(("random", *m.span()))
        elif not string.isalnum() and not _KNOWN.fullmatch(string):
            found += [("random", at + a, at + b) for a, b in _random_parts(string, vocabulary_path, max_ratio)
                      if free(at + a, at + b)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secret_spans(text: Column, vocabulary_path: str, max_ratio: float = 2.0) -> Column:
    """The secrets of a text column as structs of kind, start and end; none for null."""
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span))
                              for span in find_secrets(t or "", vocabulary_path, max_ratio)] for t in texts],
                            dtype=object)

    return spans(text)


def redacted(text: Column, vocabulary_path: str, max_ratio: float = 2.0, mark: str = "[secret]") -> Column:
    """A text column with ``mark`` in place of each secret; overlapping ones share a mark. Null stays null."""
    @F.pandas_udf("string")
    def without(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t if t is None else _without(t, find_secrets(t, vocabulary_path, max_ratio), mark)
                             for t in texts], dtype=object)

    return without(text)


def _without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
