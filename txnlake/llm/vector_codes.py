"""Compresses vectors to one byte per part, with codebooks fitted by rounds that compare only what moved."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.staging import staged

_STATE = "vec_id {id}, label {label}, vector array<int>, codes array<smallint>, distances array<bigint>"


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` values, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    height, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(height + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


def _nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest row of ``book`` for each vector, and the exact squared distance to it."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(book).max(initial=0))
    if 4 * book.shape[1] * int(largest) ** 2 < 1 << 53:  # whole numbers that float64 holds exactly
        x, y = vectors.astype(float), book.astype(float)
        squares = (x ** 2).sum(1)[:, None] - 2 * (x @ y.T) + (y ** 2).sum(1)
    else:
        squares = np.stack([((vectors - entry) ** 2).sum(1) for entry in book], axis=1)
    best = squares.argmin(1)
    return best, squares[np.arange(len(best)), best].astype(np.int64)


def reassign(vectors: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring the assignments of one part position up to date after the ``moved`` entries changed.

    Where the assigned entry stayed fixed, no other fixed entry can have become nearer, so only the
    moved ones are compared with the stored distance. All other vectors search the whole book.
    Ties go to the lower entry.
    """
    lost = moved[codes]
    if lost.any():
        codes[lost], distances[lost] = _nearest(vectors[lost], book)
    kept, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(kept) and len(active):
        best, squares = _nearest(vectors[kept], book[active])
        best = active[best]
        nearer = (squares < distances[kept]) | (squares == distances[kept]) & (best < codes[kept])
        codes[kept[nearer]], distances[kept[nearer]] = best[nearer], squares[nearer]


def _assigned(state: DataFrame, schema: str, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` after the entries flagged in ``moved`` changed; without codes yet, everything is searched."""
    parts, _, width = books.shape
    first = "codes" not in state.columns

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch.column(2), parts * width).astype(np.int64).reshape(-1, parts, width)
            codes = np.zeros((len(vectors), parts), np.int64) if first else _rows(batch.column(3), parts).astype(np.int64)
            distances = np.zeros((len(vectors), parts), np.int64) if first else _rows(batch.column(4), parts).copy()
            for part in range(parts):
                reassign(vectors[:, part], books[part], moved[part], codes[:, part], distances[:, part])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], _lists(codes.astype(np.int16)), _lists(distances)],
                names=["vec_id", "label", "vector", "codes", "distances"])

    return state.mapInArrow(update, schema)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean over the parts assigned to it, rounded down; unused entries stay."""
    parts, entries, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, 1 + width), np.int64)
        for batch in batches:
            vectors = _rows(batch.column(0), parts * width).astype(np.int64).reshape(-1, width)
            places = (_rows(batch.column(1), parts) + np.arange(parts) * entries).ravel()
            order = np.argsort(places, kind="stable")
            used, starts = np.unique(places[order], return_index=True)
            if len(used):
                total[used, 1:] += np.add.reduceat(vectors[order], starts)
                total[:, 0] += np.bincount(places, minlength=len(total))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], names=["place", "n", *sums])

    schema = ", ".join(f"{name} bigint" for name in ["place", "n", *sums])
    whole = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    books = books.copy()
    for place, n, *total in (state.select("vector", "codes").mapInArrow(add, schema).groupBy("place")
                             .agg(whole("n"), *map(whole, sums)).collect()):  # one row per entry of the codebooks
        books[place // entries, place % entries] = [int(t) // int(n) for t in total]
    return books


def compress_vectors(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``table`` (vec_id, embedding, label), and the codebooks that they refer to.

    Each component x becomes the whole number floor(256 * x). Vectors are cut into ``parts`` equal
    parts. A part position's codebook starts as that part of the ``entries`` vectors with the smallest
    ids and is fitted in ``rounds`` rounds. The table returned has vec_id, label, ``codes`` (an index
    per part) and ``error`` (squared distance to the coded vector); the codebooks are whole numbers
    by part, entry and place within the part.

    Left out are vectors that are null, hold nulls or non-finite values, or differ in length from
    most others whose length ``parts`` divides. Components so large that an error could pass 64 bits
    (beyond 2^19 in vectors of 64) are held at that bound. Rows with repeated or null ids are coded like all others (null ids come last in the order); other
    columns are ignored; a table without vectors gives no rows and empty codebooks.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    vectors = table.where(F.forall("embedding", finite) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else parts
    bound = float(math.isqrt((1 << 62) // length) // 2)
    held = lambda x: F.floor(F.greatest(F.least(x.cast("double") * 256, F.lit(bound)), F.lit(-bound))).cast("int")
    state = (vectors.where(F.size("embedding") == length)
             .select("vec_id", "label", F.transform("embedding", held).alias("vector")))
    first = [row.vector for row in state.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    schema = _STATE.format(id=table.schema["vec_id"].dataType.simpleString(), label=table.schema["label"].dataType.simpleString())
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds if first else 0):
        state = staged(_assigned(state, schema, books, moved), "vector-codes")
        before, books = books, _means(state, books)
        moved = (books != before).any(axis=2)
    state = staged(_assigned(state, schema, books, moved), "vector-codes")
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, d: total + d)
    return state.select("vec_id", "label", "codes", error.alias("error")), books
