"""Token ids of whole documents, encoding each distinct word once per worker.

The vocabulary's rules never join text across ASCII white space, so a
document's ids are those of its words in order. Words repeat far more often
than the tokenizer could be called, so ids are kept by the word's hash.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from txnlake.llm.words import Words, ragged, split

#: Distinct words a worker remembers before it starts anew; bounds its memory.
KNOWN_WORDS = 1_000_000

#: Runs of letters remembered apart from the marks that follow them.
_KNOWN_PARTS = 100_000
#: Slots in either of the two tables that find known words; a power of two.
_SLOTS = 1 << 20

#: A run of letters, whose ids do not depend on what follows, and closing marks.
_PLAIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)")


def _byte_letters() -> dict[int, str]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of words under one ``tokenizers`` file, remembered between batches."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = False
        self._spell = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self._parts: dict[str, list[int]] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._words = 0
        self._keys = np.zeros((2, _SLOTS), np.uint64)
        self._places = np.zeros((2, _SLOTS), np.int32)

    def encode(self, word: str) -> list[int]:
        """Ids of one word, as the tokenizer gives them."""
        if plain := _PLAIN.fullmatch(word):
            return self._part(plain[1].lower()) + (self._part(plain[2]) if plain[2] else [])
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= _KNOWN_PARTS:
                self._parts.clear()
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            ids = self._parts[part] = [t.id for t in self._spell(spelled)]
        return ids

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice's documents, and where each document's ids begin and end."""
        if self._words > KNOWN_WORDS:
            self._forget()
        slots = [(words.hashes >> np.uint64(shift) & np.uint64(_SLOTS - 1)).astype(np.int64) for shift in (0, 32)]
        places = self._places[0][slots[0]].astype(np.int64)
        other = np.flatnonzero(self._keys[0][slots[0]] != words.hashes)
        places[other] = self._places[1][slots[1][other]]
        missed = other[self._keys[1][slots[1][other]] != words.hashes[other]]
        places[missed] = self._look_up(words, missed)
        taken = (self._keys[0][slots[0][missed]] != 0).astype(np.int64)  # then the word goes to the second table
        at = np.where(taken, slots[1][missed], slots[0][missed])
        self._keys[taken, at], self._places[taken, at] = words.hashes[missed], places[missed]
        starts = self._starts[places]
        lengths = self._starts[places + 1] - starts
        bounds = np.zeros(len(places) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return self._ids[ragged(starts, lengths)], bounds[words.first]

    def _look_up(self, words: Words, missed: np.ndarray) -> np.ndarray:
        """Encodes words that neither table has; returns where their ids are kept."""
        known: dict[int, int] = {}
        hashes, first = words.hashes[missed].tolist(), self._words
        text, ids, lengths = words.data.tobytes(), [], []
        for word, start, end in zip(hashes, words.starts[missed].tolist(), words.ends[missed].tolist()):
            if word not in known:
                known[word] = first + len(known)
                own = self.encode(text[start:end].decode("utf-8", "replace"))
                ids += own
                lengths.append(len(own))
        self._keep(ids, lengths)
        return np.fromiter(map(known.__getitem__, hashes), np.int64, len(hashes))

    def _keep(self, ids: list[int], lengths: list[int]) -> None:
        """Append the ids of new words, in the order in which they became known."""
        first, places = self._starts[self._words], self._words + 1
        self._words += len(lengths)
        while self._words >= len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        while first + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._starts[places:self._words + 1] = first + np.cumsum(lengths, dtype=np.int64)
        self._ids[first:first + len(ids)] = ids


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer; later tasks of the worker find its words known."""
    return WordTokenizer(path)


def tokenize(column: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of a text column: its first row, all ids, and the documents' bounds.

    ``end_id`` follows each document's own ids, also those of an empty or null text.
    """
    tokenizer = word_tokenizer(path)
    for words in split(column):
        ids, bounds = tokenizer.ids(words)
        longer = np.full(len(ids) + len(bounds) - 1, end_id, np.uint32)
        shift = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        longer[np.arange(len(ids)) + shift] = ids
        yield words.row, longer, bounds + np.arange(len(bounds))
