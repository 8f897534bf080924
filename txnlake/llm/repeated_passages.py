"""Removes passages that occur more than once in a corpus, found with a count-min sketch.

Two equal windows of ``length`` words have the same smallest run of ``_ANCHOR`` words, their
anchor. So a window occurs at most as often as its anchor, of which there are far fewer.

1. Every task counts its anchors in a sketch; the sketches are merged cell by cell. A cell
   counts all anchors that fall into it, so the sketch may count too many, never too few.
2. Only windows whose anchor the sketch takes for repeated are grouped by their exact
   128-bit hashes. Those that turn out to occur once are noted with their document.
3. Each document's words are removed where a window covers them that was grouped and not noted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm.words import Words, mix, ragged, split

_ANCHOR = 8
#: Cells that one task merges as a whole.
_SEGMENT = 1 << 20
#: The sketch has 16 cells for each anchor, as long as its one bit a cell fits in 64 MB. In larger
#: corpora it takes more windows for repeated, which costs time in the second step and loses none.
_MOST_CELLS = 1 << 29
#: Cells that a task gathers before it passes them on.
_FLUSH = 1 << 20


def _extreme(values: np.ndarray, span: int, of) -> np.ndarray:
    """``of`` (np.minimum or np.maximum) over each run of ``span`` values, by doubling the runs."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and anchor hashes of all windows, and the hashes of all anchors' occurrences."""
    span = length - _ANCHOR + 1
    runs, hashes = words.windows(_ANCHOR)
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    at = np.flatnonzero(room >= length)
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    every = np.full(len(words.starts) + span, np.uint64(0xFFFFFFFFFFFFFFFF))
    every[runs] = hashes
    smallest = _extreme(every, span, np.minimum)[at]
    # A run of words is an anchor if it is the smallest of any window that holds it.
    found = np.zeros(len(words.starts) + span, np.uint64)
    found[at + span - 1] = smallest
    return at, smallest, hashes[_extreme(found, span, np.maximum)[runs] == hashes]


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's cell in either row of the sketch; a row is half of the cells."""
    half = np.uint64(cells // 2 - 1)
    return (hashes & half).astype(np.int64), ((mix(hashes) & half) + half + np.uint64(1)).astype(np.int64)


def _partial_sketch(length: int, cells: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            found = np.sort(np.concatenate(waiting))
            found = found[np.append([True, True], found[2:] != found[:-2])[:len(found)]]  # two are enough
            segments = np.arange(found[0] // _SEGMENT, found[-1] // _SEGMENT + 2)
            bounds = np.searchsorted(found, segments * _SEGMENT)
            parts = [(found[a:b] % _SEGMENT).astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
            return pa.RecordBatch.from_arrays([pa.array(segments[:-1], pa.int32()), pa.array(parts, pa.binary())],
                                              names=["segment", "cells"])

        for batch in batches:
            for words in split(batch.column(0)):
                waiting += _cells(_anchors(words, length)[2], cells)
                size += len(waiting[-1])
                if size > _FLUSH:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()
    return sketch


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each cell of a segment: whether it counted at least two."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = counts.setdefault(segment, np.zeros(_SEGMENT, np.uint8))
            at = np.frombuffer(cells.as_buffer(), "<u4")
            again = at[1:][at[1:] == at[:-1]]
            total[at] = np.minimum(total[at] + 1, 2)
            total[again] = 2
    yield pa.RecordBatch.from_arrays([
        pa.array(counts, pa.int32()),
        pa.array([np.packbits(c >= 2, bitorder="little").tobytes() for c in counts.values()], pa.binary())],
        names=["segment", "bits"])


def _sketch(texts: DataFrame, length: int) -> tuple[np.ndarray, int]:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = size / 6 * 2 / (length - _ANCHOR + 2)
    cells = min(max(1 << int(np.ceil(np.log2(16 * anchors + 1))), 2 * _SEGMENT), _MOST_CELLS)
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (texts.select("text").mapInArrow(_partial_sketch(length, cells), "segment int, cells binary")
              .repartition(partitions, "segment").mapInArrow(_merged, "segment int, bits binary"))
    bits = np.zeros(cells // 8, np.uint8)
    for segment, own in merged.toLocalIterator():
        bits[segment * _SEGMENT // 8:(segment + 1) * _SEGMENT // 8] = np.frombuffer(own, np.uint8)
    return bits, cells


def _suspects(words: Words, length: int, bits: np.ndarray, cells: int) -> np.ndarray:
    """First words of the windows that the sketch takes for repeated."""
    at, smallest, _ = _anchors(words, length)
    changes = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1])) if len(at) else at
    repeated = np.ones(len(changes), bool)
    for cell in _cells(smallest[changes], cells):
        repeated &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
    return at[np.repeat(repeated, np.diff(np.append(changes, len(at))))]


def _exact_windows(length: int, shared):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, cells = np.frombuffer(shared.value[0], np.uint8), shared.value[1]
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in split(batch.column(1)):
                found = _suspects(words, length, bits, cells)
                own = np.searchsorted(words.first, found, "right") - 1
                exact = []
                for lane in (0, 1):
                    at, hashes = words.windows(length, lane)
                    exact.append(pa.array(hashes[np.searchsorted(at, found)].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*exact, pa.array(keys[own + words.row]), pa.array(found - words.first[own])],
                    names=["h1", "h2", "key", "at"])
    return windows


def _without_repeats(length: int, shared, schema: T.StructType):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, cells = np.frombuffer(shared.value[0], np.uint8), shared.value[1]
        for batch in batches:
            single = batch.column(2)
            for words in split(batch.column(1)):
                rows, total = len(words.counts), len(words.starts)
                repeated = np.zeros(total + 1, np.int64)
                repeated[_suspects(words, length, bits, cells)] = 1
                own = single.slice(words.row, rows)
                sizes = own.value_lengths().fill_null(0).to_numpy()
                repeated[own.flatten().to_numpy() + np.repeat(words.first[:-1], sizes)] = 0
                repeated[length:] -= repeated[:-length].copy() if total >= length else 0
                covered = np.cumsum(repeated)[:total] > 0
                texts = _joined(words, ~covered)
                before = np.append(0, np.cumsum(covered))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.row, rows), pa.array(words.counts),
                    pa.array(before[words.first[1:]] - before[words.first[:-1]]), texts], names=schema.names)
    return kept


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by single spaces."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    out = np.append(words.data, np.uint8(0x20))[ragged(starts, lengths)]
    ends = np.append(0, np.cumsum(lengths))
    out[ends[1:] - 1] = 0x20
    bounds = ends[np.append(0, np.cumsum(keep))[words.first]].tolist()
    raw = memoryview(out.tobytes())
    return pa.array([raw[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Documents without the words that any repeated window of ``length`` words covers.

    A window is repeated if its words, taken unchanged and separated by ASCII white space,
    also start anywhere else in the corpus, the same document included; all copies are
    removed. Returns for each row the id, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by single spaces. A null text counts as empty and stays without words;
    repeated rows are copies of each other; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    bits, cells = _sketch(texts, length)
    shared = spark.sparkContext.broadcast((bits.tobytes(), cells))  # at most 64 MB
    keyed = texts.withColumn("key", F.xxhash64("id", "text"))
    single = (keyed.select("key", "text")
              .mapInArrow(_exact_windows(length, shared), "h1 long, h2 long, key long, at long")
              .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
              .where("n = 1").groupBy("key").agg(F.collect_list("at").alias("single")))
    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("text", T.StringType())])
    return (keyed.join(single, "key", "left").select("id", "text", "single")
            .mapInArrow(_without_repeats(length, shared, schema), schema))
