"""A range asymmetric numeral system (rANS) for arrays of token ids.

One static frequency table, shared by all blocks of an archive, gives each token
``frequency / 2**SCALE`` of the code space. The ids of a block are dealt to
``LANES`` interleaved coders, so that each step codes one id per lane as a whole
array. After every ``STEPS`` steps the coders' states and the position in the
code are kept as a checkpoint; the stretches between checkpoints decode
independently, here side by side.

A block is, in little-endian order: ``b"RTB1"``, the number of ids and of code words and
the CRC-32 of the ids (as 32-bit integers) as 32-bit integers; for each checkpoint its
position in the code; each checkpoint's ``LANES`` 64-bit states; the 32-bit code words.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE = 18
LANES = 2048
STEPS = 256

_MAGIC = b"RTB1"
#: States lie between 2**20 and 2**52, where 64-bit floats are exact; their division is a vector operation.
_LOW = 1 << 20
_TOTAL, _WORD = float(1 << SCALE), float(1 << 32)


class Frequencies:
    """The shared table: scaled frequencies from counts, and what coding needs of them."""

    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.int64)
        self.before = np.cumsum(self.frequency) - self.frequency
        kind = np.uint16 if len(frequency) <= 1 << 16 else np.uint32
        self.slots = np.repeat(np.arange(len(frequency), dtype=kind), self.frequency)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Frequencies:
        """Frequencies in proportion to ``counts`` and summing to 2**SCALE; none that occurs is 0."""
        total = int(counts.sum())
        frequency = np.where(counts > 0, np.maximum(counts * (1 << SCALE) // max(total, 1), 1), 0)
        while total and (excess := int(frequency.sum()) - (1 << SCALE)):
            if excess < 0:
                frequency[int(frequency.argmax())] -= excess
            else:  # take from the frequent, in proportion
                spare = np.maximum(frequency - 1, 0)
                cut = np.minimum(-(-spare * excess // int(spare.sum())), spare)
                cut[np.cumsum(cut) - cut >= excess] = 0
                frequency = frequency - cut
        return cls(frequency)


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """One block holding ``ids``, each of which must have a frequency."""
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, float(_LOW))
    states, words = [], []
    frequency, before = table.frequency[ids].astype(float), table.before[ids].astype(float)
    limit = frequency * (_LOW / _TOTAL * _WORD)
    for step in range(steps - 1, -1, -1):
        own = slice(step * LANES, min((step + 1) * LANES, len(ids)))
        f, x = frequency[own], state[:own.stop - own.start]
        full = np.flatnonzero(x >= limit[own])
        long = x[full]
        rest = np.floor(long / _WORD)
        words.append((long - rest * _WORD).astype(np.uint32))
        x[full] = rest
        whole = np.floor(x / f)
        x += whole * (_TOTAL - f) + before[own]
        if step % STEPS == 0:
            states.append(state.astype("<u8").tobytes())
    words.reverse()
    positions = np.cumsum([0, *map(len, words)])[:-1][::STEPS]
    code = np.concatenate(words) if words else np.zeros(0, np.uint32)
    raw = ids.astype("<u4").tobytes()
    head = np.array([len(ids), len(code), zlib.crc32(raw)], "<u4").tobytes()
    return b"".join([_MAGIC, head, positions.astype("<u4").tobytes(), *states[::-1],
                     code.astype("<u4").tobytes()])


def decode(block: bytes, table: Frequencies) -> np.ndarray:
    """The ids of a block; raises ValueError when its checksum or end states are wrong."""
    if block[:4] != _MAGIC:
        raise ValueError("not a token block")
    size, words, checksum = np.frombuffer(block, "<u4", 3, 4).tolist()
    stretches = -(-size // (LANES * STEPS))
    at = 16
    positions = np.frombuffer(block, "<u4", stretches, at).astype(np.int64)
    at += 4 * stretches
    states = np.frombuffer(block, "<u8", stretches * LANES, at).reshape(stretches, LANES).astype(np.int64)
    code = np.frombuffer(block, "<u4", words, at + 8 * stretches * LANES).astype(np.int64)
    ids = np.zeros((stretches, STEPS * LANES), np.uint32)
    whole = size // (LANES * STEPS)
    if whole:
        _decode(ids[:whole], STEPS * LANES, positions[:whole], states[:whole], code, table)
    if stretches > whole:
        last = _decode(ids[whole:], size - whole * LANES * STEPS, positions[whole:], states[whole:], code, table)
        if (last != _LOW).any():
            raise ValueError("a token block's code is damaged")
    ids = ids.reshape(-1)[:size]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a token block's checksum is wrong")
    return ids


def _decode(ids: np.ndarray, size: int, positions: np.ndarray, states: np.ndarray, code: np.ndarray,
            table: Frequencies) -> np.ndarray:
    """Fill rows of ``ids``, one stretch each, with ``size`` ids; returns the end states."""
    ends = positions.tolist()
    for start in range(0, size, LANES):
        x = states[:, :min(LANES, size - start)]
        slot = x & ((1 << SCALE) - 1)
        token = table.slots[slot]
        x = table.frequency[token] * (x >> SCALE) + slot - table.before[token]
        short = x < _LOW
        begins, ends = ends, [e + n for e, n in zip(ends, short.sum(axis=1).tolist())]
        x[short] = (x[short] << 32) | np.concatenate([code[b:e] for b, e in zip(begins, ends)])
        states[:, :x.shape[1]] = x
        ids[:, start:start + x.shape[1]] = token
    return states
