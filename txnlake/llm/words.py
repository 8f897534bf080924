"""Words and word windows of Arrow text columns, found and hashed as whole arrays.

A task receives its documents as Arrow batches. Splitting 100 million words
into Python strings would dominate every text operator, so this module works on
the UTF-8 bytes of many documents at once: word boundaries are changes of a
byte class, and hashes are differences of running polynomial sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; the arrays of one slice then stay near the CPU caches.
SLICE_BYTES = 1 << 19
#: Documents handled at once, so that a document number fits in ten bits.
SLICE_ROWS = 1 << 10

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _WORD_BASE)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
#: Keeps the first n of eight little-endian bytes.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed byte by byte, shorter ones eight bytes at a time.
_LONG = 64

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_WORD_BASE**i`` and ``_WORD_BASE**-i`` modulo 2**64 for i up to n."""
    if _powers and len(_powers[0][0]) > n:
        return _powers[0]
    size, pair = max(n, SLICE_BYTES) + 1, []
    for step in (int(_WORD_BASE), pow(int(_WORD_BASE), -1, 1 << 64)):
        steps = np.full(size, step, np.uint64)
        steps[0] = 1
        pair.append(np.cumprod(steps, dtype=np.uint64))
    if n <= SLICE_BYTES:  # the arrays of one giant document are not worth keeping
        _powers.append(tuple(pair))
    return tuple(pair)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial hash of ``values[start:end]`` for each pair of bounds."""
    up, down = _power(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive documents of a batch."""

    row: int                #: the first document's row in its batch
    data: np.ndarray        #: the documents' UTF-8 bytes, one after another
    bounds: np.ndarray      #: where each document begins in ``data``, and the end
    starts: np.ndarray      #: where each word begins in ``data``
    ends: np.ndarray
    first: np.ndarray       #: the first word of each document, and the end
    hashes: np.ndarray      #: 64 bits per word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        """The document, counted from 0 in this slice, that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int, lane: int = 0, values: np.ndarray | None = None,
                ) -> tuple[np.ndarray, np.ndarray]:
        """First word and 64-bit hash of each run of ``length`` words within a document.

        ``lane`` chooses one of two independent hashes; ``values`` replaces the words' own.
        """
        values = self.hashes if values is None else values
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(values))
        at = np.flatnonzero(room >= length)
        values = mix(values + np.uint64(lane + 1))
        return at, _spans(values, at, at + length)


def text_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each value's bounds in them; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8), offsets.astype(np.int64)


def split(column: pa.Array, wordlike: np.ndarray = SPACED, fold_case: bool = False,
          ) -> Iterator[Words]:
    """The words of a text column: runs of bytes that ``wordlike`` (256 flags) allows.

    Slices hold whole documents; a longer document than ``SLICE_BYTES`` has its own.
    """
    everything, offsets = text_bounds(column)
    row, rows = 0, len(column)
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, rows)
        bounds = offsets[row:end + 1] - offsets[row]
        data = everything[offsets[row]:offsets[end]]
        yield _words(row, data, bounds, wordlike[data], fold_case)
        row = end


def _words(row: int, data: np.ndarray, bounds: np.ndarray, inside: np.ndarray,
           fold_case: bool) -> Words:
    edges = np.zeros(len(data) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[bounds] = True  # words end with their document
    at = np.flatnonzero(edges)
    runs = inside[at[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = at[:-1][runs], at[1:][runs]
    return Words(row, data, bounds, starts, ends, np.searchsorted(starts, bounds),
                 hash_words(_FOLD[data] if fold_case else data, starts, ends))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(data) // 8 * 8 + 24, np.uint8)
    padded[:len(data)] = data
    eights = padded.view("<u8")

    def eight(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        shift = (at & 7).astype(np.uint64) * np.uint64(8)
        low = eights[at >> 3] >> shift
        high = eights[(at >> 3) + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return (low | high) & _KEEP[np.minimum(length, 8)]

    lengths = ends - starts
    hashes = mix(eight(starts, lengths) + lengths.astype(np.uint64) * _WORD_BASE)
    more = np.flatnonzero((lengths > 8) & (lengths <= _LONG))
    done = 8
    while len(more):
        hashes[more] = mix(hashes[more] * _WORD_BASE + eight(starts[more] + done, lengths[more] - done))
        done += 8
        more = more[lengths[more] > done]
    if len(long := np.flatnonzero(lengths > _LONG)):
        hashes[long] = _spans(_CODES[data], starts[long], ends[long])
    return hashes


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``length`` values each, in one array."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return np.arange(total) + shift
