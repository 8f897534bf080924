"""Packs tokenized documents into training sequences of a fixed length.

Documents of equal length are interchangeable, so the packing is planned on the
number of documents of each length: at most ``capacity`` numbers, however large
the corpus. The plan names, for the first, second, ... document of each length,
its sequence and place; Spark numbers the documents of each length and looks
their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm.staging import staged
from txnlake.llm.tokens import tokenize


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequence contents as (lengths, number of such sequences) for ``counts[length]`` documents.

    A sequence is filled greedily with the longest documents that fit. If a gap
    remains, its smallest document gives way to two others that together fill the
    wider gap better. The sequence is then repeated while documents of its lengths
    last, so the plan stays small: each entry uses up the stock of some length.
    """
    left = counts.astype(np.int64).copy()
    capacity, plan = len(counts) - 1, []
    lengths = np.arange(len(counts))
    while left[1:].any():
        used = np.zeros_like(left)
        gap = capacity
        while len(fitting := np.flatnonzero(left[1:gap + 1] > used[1:gap + 1])):
            longest = int(fitting[-1]) + 1
            copies = min(gap // longest, int(left[longest] - used[longest]))
            used[longest] += copies
            gap -= copies * longest
        if gap:
            smallest = int(np.flatnonzero(used)[0])
            spare = left - used
            spare[0] = 0
            below = np.maximum.accumulate(np.where(spare > 0, lengths, 0))
            first = np.flatnonzero(spare[:gap + smallest]).astype(np.int64)
            second = below[np.minimum(gap + smallest - first, first)]
            alone = (second == first) & (spare[first] < 2)
            second = np.where(alone, below[np.maximum(first - 1, 0)], second)
            pairs = np.where(second > 0, first + second, 0)
            if len(pairs) and pairs.max() > smallest:
                best = int(pairs.argmax())
                used[smallest] -= 1
                used[first[best]] += 1
                used[second[best]] += 1
        held = np.flatnonzero(used)
        times = int((left[held] // used[held]).min())
        left -= times * used
        plan.append((np.repeat(held, used[held])[::-1].tolist(), times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of (length, first and end rank, first sequence, offset) that the plan gives out."""
    ranks: dict[int, int] = {}
    runs, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            runs.append((length, rank, rank + times, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    return runs


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids followed by ``end_id``, cut where they exceed ``capacity``.

    Returns per piece the document's id, ``piece`` (from 0), ``start``, ``length`` and the
    ``ids_crc32`` of its ids, with ``part`` and ``rank``: the piece is its task's
    ``rank``-th of that length.
    """
    id_type = documents.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.IntegerType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("part", T.IntegerType()),
        T.StructField("rank", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, ids, bounds in tokenize(batch.column(1), tokenizer_path, end_id):
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[document] - start, capacity)
                at = bounds[document] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                order = np.argsort(length, kind="stable")
                grouped = length[order]
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(grouped)) - np.searchsorted(grouped, grouped) + seen[grouped]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + document)), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int32()),
                    pa.array(sums, pa.int64()), pa.array(np.full(len(length), part), pa.int32()),
                    pa.array(rank, pa.int64())], names=schema.names)

    return documents.select(id_column, text_column).mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document's tokens go in as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: the document's id, ``piece``, ``start`` (its document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).
    Sequences have no gaps but at their end. A null or empty text is a piece holding only
    ``end_id``; rows with repeated or null ids are packed like all others; other columns
    are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = staged(token_pieces(documents, tokenizer_path, capacity, end_id, id_column, text_column),
                    "packing-pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("part", "length", "n",
                             F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    places = spark.createDataFrame(
        _places(best_two_fit(counts)),
        "length int, first_rank long, end_rank long, first_sequence long, offset long")
    at = F.col("rank") + F.col("before")
    return (pieces.join(by_part.drop("n"), ["part", "length"])
            .withColumn("at", at)
            .join(F.broadcast(places.withColumnRenamed("length", "fits")),  # bounded by the capacity
                  (F.col("length") == F.col("fits")) & (F.col("at") >= F.col("first_rank"))
                  & (F.col("at") < F.col("end_rank")))
            .select(id_column, "piece", "start", F.col("length").cast("long").alias("length"),
                    "ids_crc32",
                    (F.col("first_sequence") + F.col("at") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))
