"""Token ids of a corpus in a compact file format, in ascending order of the documents' ids.

An archive is a folder with two Parquet tables:

* ``frequencies`` (token, frequency): the one table that all blocks are coded with;
* ``blocks`` (part, block, ids, lengths, data): some whole documents each, with their
  ids and token counts; ``data`` is a block of ``txnlake.llm.rans``. Documents follow each
  other in the order of (part, block).

Any block decodes by itself with the frequency table, so readers work in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm.rans import Frequencies, decode, encode
from txnlake.llm.staging import staged
from txnlake.llm.tokens import tokenize

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 20


def _blocks_type(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("data", T.BinaryType())])


def _tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's id and ``data``, its token ids as plain numbers of ``width`` bytes: two where all fit, else four."""
    schema = T.StructType([T.StructField("id", documents.schema[0].dataType), T.StructField("width", T.IntegerType()),
                           T.StructField("data", T.BinaryType())])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, bounds in tokenize(batch.column(1), tokenizer_path, end_id):
                width = 2 if ids.max(initial=0) < 1 << 16 else 4
                data = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
                    None, pa.py_buffer((width * bounds).astype(np.int64)), pa.py_buffer(ids.astype(f"<u{width}"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(data)), pa.array(np.full(len(data), width, np.int32)),
                                                  data.cast(pa.binary())], names=schema.names)

    return documents.mapInArrow(tokens, schema)


def _coded_blocks(ordered: DataFrame, frequency) -> DataFrame:
    """Documents in order as blocks, coded with the shared table ``frequency``."""
    schema = _blocks_type(ordered.schema[0].dataType)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, block = Frequencies(frequency.value), TaskContext.get().partitionId(), 0
        names, tokens, size = [], [], 0

        def full(kind: pa.DataType) -> pa.RecordBatch:
            data = encode(np.concatenate(tokens), table)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([names], pa.list_(kind)),
                pa.array([[len(ids) for ids in tokens]], pa.list_(pa.int64())), pa.array([data], pa.binary())], names=schema.names)

        for batch in batches:
            for name, width, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                names.append(name)
                tokens.append(np.frombuffer(data.as_buffer(), f"<u{width}").astype(np.uint32))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield full(batch.column(0).type)
                    names, tokens, size, block = [], [], 0, block + 1
        if names:
            yield full(batch.column(0).type)

    return ordered.mapInArrow(blocks, schema)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for width, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens = np.frombuffer(data.as_buffer(), f"<u{width}")
            if len(counts) <= tokens.max(initial=0):
                counts = np.append(counts, np.zeros(int(tokens.max()) + 1 - len(counts), np.int64))
            np.add.at(counts, tokens, 1)
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], names=["token", "n"])


def write_archive(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                  id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, as an archive at ``path``.

    Documents without an id come first, rows with the same id stay side by side, a null or
    empty text is ``end_id`` alone, other columns are ignored, and an empty table gives an
    archive without blocks.
    """
    plain = staged(_tokenized(documents.select(id_column, text_column), tokenizer_path, end_id), "archive-tokens")
    counted = (plain.select("width", "data").mapInArrow(_count_tokens, "token long, n long")
               .groupBy("token").agg(F.sum("n").alias("n")).collect())  # at most the vocabulary
    counts = np.zeros(max([0, *(row["token"] + 1 for row in counted)]), np.int64)
    for token, n in counted:
        counts[token] = n
    table = Frequencies.of_counts(counts)
    spark = documents.sparkSession
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(table.frequency) if f],
                          "token int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table.frequency)  # one number for each token
    # Texts are tokenized before they are sorted: a task never holds the sort and the tokenizer's words together.
    ordered = plain.repartitionByRange("id").sortWithinPartitions("id")
    _coded_blocks(ordered, shared).write.option("compression", "none").parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The archive's documents: id, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    ``tokens`` holds the document's ids as little-endian unsigned 32-bit integers. A damaged
    block raises an error instead of giving wrong ids.
    """
    frequency = np.zeros(0, np.int64)
    for token, f in spark.read.parquet(f"{path}/frequencies").orderBy("token").collect():
        frequency = np.append(frequency, np.zeros(token + 1 - len(frequency), np.int64))
        frequency[token] = f
    shared = spark.sparkContext.broadcast(frequency)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each written partition, then one for each block of a partition.
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("at"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("at")).alias("start"))
    schema = T.StructType([T.StructField(id_column, blocks.schema["ids"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("tokens", T.BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies(shared.value)
        for batch in batches:
            for ids, lengths, data, start in zip(*(batch.column(i) for i in range(4))):
                raw = memoryview(decode(data.as_py(), table).astype("<u4").tobytes())
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())],
                             pa.binary())], names=schema.names)

    return (blocks.join(starts, ["part", "block"]).select("ids", "lengths", "data", "start")
            .mapInArrow(documents, schema))
